"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2016).

A text's spectrum is the set of its character n-grams up to a maximum length, hashed into slots.
The kernel of two texts is the number of shared slots divided by the geometric mean of their slot
counts. One-versus-rest kernel ridge regression is solved over a small set of landmark texts (the
Nystrom method), using normal equations that Spark aggregates over the training texts. The landmarks
are then collapsed into one weight matrix, so scoring a batch takes a single matrix product.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracetalk.llm.batches import lower_letters, map_texts, sanitize_text
from terracetalk.operators.ordering import top_n_per_group
from terracetalk.storage.scratch import store

log = logging.getLogger(__name__)

UNDETERMINED = "und"
CELLS_PER_PRODUCT = 1 << 21
TEXTS_PER_SUM = 1024
PARTIAL_SUMS = 16
LANDMARKS_PER_PRODUCT = 256
MAX_LANDMARKS = 2048
# Maximum number of elements in the weight matrix, and in the partial sums collected to the driver.
MAX_CELLS = 1 << 24
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Kernel:
    """Hyperparameters of the string kernel classifier.

    Training uses at most ``rows_per_language`` distinct, untruncated texts per language, sampled by
    hash, from the ``max_languages`` languages with the most texts. Other languages are skipped with
    a warning. With many languages, the landmark count grows beyond ``landmarks`` and the slot count
    shrinks to keep memory bounded.
    """

    longest_gram: int = 4
    slot_bits: int = 17
    landmarks: int = 256
    landmarks_per_language: int = 4
    rows_per_language: int = 2000
    max_languages: int = MAX_LANDMARKS
    ridge: float = 0.1

    def sized_for(self, languages: int) -> "Kernel":
        target_landmarks = min(self.landmarks_per_language * languages, MAX_LANDMARKS)
        slot_bits = min(
            self.slot_bits, (MAX_CELLS // max(languages, 1)).bit_length() - 1
        )
        return replace(
            self,
            landmarks=max(self.landmarks, target_landmarks, languages),
            slot_bits=slot_bits,
        )

    def spectrum(self, text: str) -> np.ndarray:
        """Hash n-grams of the lower-cased letters and word breaks into sorted, distinct slots."""
        letters = lower_letters(f" {text} ")
        hashes = [(letters + _HASH_FACTOR) * _HASH_FACTOR]
        for shift in range(1, self.longest_gram):
            hashes.append((hashes[-1][:-1] + letters[shift:]) * _HASH_FACTOR)
        slots = np.concatenate(hashes) >> (32 - self.slot_bits)
        slots.sort()
        return slots[np.append(True, slots[1:] != slots[:-1])]


@dataclass(frozen=True)
class SlotMatrix:
    """A matrix with one row per slot used by the landmarks, and a final zero row for the rest."""

    row_of_slot: np.ndarray
    matrix: np.ndarray

    def product(self, spectra: list[np.ndarray]) -> np.ndarray:
        """Multiply the spectra, encoded as L2-normalised presence vectors, by the matrix."""
        matrix = self.matrix.astype(np.float32, copy=False)
        products = []
        chunk_size = max(1, CELLS_PER_PRODUCT // len(matrix))
        for start in range(0, len(spectra), chunk_size):
            chunk = spectra[start : start + chunk_size]
            presence = np.zeros((len(chunk), len(matrix)), np.float32)
            for row, slots in zip(presence, chunk):
                row[self.row_of_slot.take(slots)] = 1
            products.append(presence @ matrix)
        return np.vstack(products) / np.sqrt([len(slots) for slots in spectra])[:, None]


@dataclass(frozen=True)
class LanguageModel:
    kernel: Kernel
    languages: tuple[str, ...]
    weights: SlotMatrix | None

    def predict(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        labels = np.full(len(strings), UNDETERMINED, object)
        scores = np.zeros(len(strings))
        valid_indices = [
            i for i, text in enumerate(strings) if any(map(str.isalpha, text))
        ]
        if valid_indices and self.languages:
            outputs = self.weights.product(
                [self.kernel.spectrum(strings[i]) for i in valid_indices]
            )
            labels[valid_indices] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[valid_indices] = outputs.max(axis=1).clip(0, 1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["name", "score"])


def train_language_model(
    documents: DataFrame, kernel: Kernel = Kernel()
) -> LanguageModel:
    """Train on documents that have a non-null ``lang`` and at least one letter in ``text``."""
    labelled = documents.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}"))
    # Count distinct texts: row counts would undersample or drop a language with many duplicates.
    counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    top_languages = (
        counts.orderBy(F.desc("texts"), "lang")
        .limit(kernel.max_languages + 1)
        .collect()
    )
    text_counts = dict(top_languages[: kernel.max_languages])
    if len(top_languages) > len(text_counts):
        log.warning(
            "only the %d languages with the most texts are learned", len(text_counts)
        )
    kernel = kernel.sized_for(len(text_counts))
    sample = store(_sample_by_language(labelled, text_counts, kernel))
    landmark_rows = sample.orderBy("position", "lang").limit(kernel.landmarks).toArrow()
    languages = tuple(sorted(set(landmark_rows["lang"].to_pylist())))
    if not languages:
        return LanguageModel(kernel, languages, None)

    landmarks = _extract_spectra(landmark_rows)
    accumulate = partial(_accumulate_normal_equations, landmarks, kernel, languages)
    num_partitions = min(
        max(MAX_CELLS // (len(landmarks) + len(languages)) ** 2 // 2, 1), PARTIAL_SUMS
    )
    partial_sums = (
        sample.coalesce(num_partitions).mapInArrow(accumulate, "sums binary").collect()
    )
    sums = sum(
        np.frombuffer(row.sums).reshape(len(landmarks), -1) for row in partial_sums
    )
    gram_matrix, moments = np.hsplit(sums, [len(landmarks)])
    regularised = gram_matrix + kernel.ridge * _compute_kernel_matrix(
        landmarks, landmarks, kernel
    )
    solution = np.linalg.lstsq(regularised, moments, rcond=1e-12)[0]
    weights = _sum_by_slot(
        landmarks, solution * _inverse_norms(landmarks)[:, None], kernel
    )
    quantized = replace(weights, matrix=_quantize_weights(weights.matrix))
    return LanguageModel(kernel, languages, quantized)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1), predicted from each row's full ``text``.

    Predictions are independent of other rows and columns. Existing columns with these names are
    overwritten, and ties are broken by language name. Texts that are null or contain no letters get
    ``und`` with score 0, as do all texts if the model has no languages.
    """
    prediction = map_texts(model.predict, "struct<name: string, score: double>")
    # Explode prevents Spark from re-evaluating the UDF when the result is filtered.
    return documents.withColumn(
        "lang_pred", F.explode(F.array(prediction))
    ).withColumns(
        {"lang_pred": F.col("lang_pred.name"), "lang_score": F.col("lang_pred.score")}
    )


def _sample_by_language(
    labelled: DataFrame, text_counts: dict[str, int], kernel: Kernel
) -> DataFrame:
    """Return ``lang``, ``position`` and ``spectrum`` for the lowest-hash texts of each language."""

    def compute_spectra(texts: pa.Array) -> pa.Array:
        slots = [kernel.spectrum(text).view(np.int32) for text in texts.to_pylist()]
        return pa.array(slots, pa.list_(pa.int32()))

    # Pre-filter to about twice the sample size to limit the rows that are shuffled and ranked.
    text_count = F.create_map(
        *(F.lit(item) for pair in text_counts.items() for item in pair)
    )[F.col("lang")]
    hash_fraction = F.xxhash64("text") / 2.0**64 + 0.5
    candidates = (
        labelled.filter(hash_fraction * text_count <= 2 * kernel.rows_per_language)
        if text_counts
        else labelled
    )
    sample = top_n_per_group(
        candidates.distinct(), ["lang"], [F.xxhash64("text")], kernel.rows_per_language
    )
    return sample.select(
        "lang", "position", map_texts(compute_spectra, "array<int>").alias("spectrum")
    )


def _extract_spectra(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [spectrum.values.to_numpy() for spectrum in rows["spectrum"]]


def _inverse_norms(spectra: list[np.ndarray]) -> np.ndarray:
    return 1 / np.sqrt([len(slots) for slots in spectra])


def _build_slot_index(
    spectra: list[np.ndarray], kernel: Kernel
) -> tuple[np.ndarray, int]:
    """Return the slot-to-row mapping and the row count. Unused slots all map to the last row."""
    used_slots = np.unique(np.concatenate(spectra))
    row_of_slot = np.full(1 << kernel.slot_bits, len(used_slots))
    row_of_slot[used_slots] = np.arange(len(used_slots))
    return row_of_slot, len(used_slots) + 1


def _sum_by_slot(
    landmarks: list[np.ndarray], values: np.ndarray, kernel: Kernel
) -> SlotMatrix:
    """For each slot, sum the ``values`` of the landmarks that contain it."""
    row_of_slot, num_rows = _build_slot_index(landmarks, kernel)
    sums = np.zeros((num_rows, values.shape[1]))
    for slots, landmark_values in zip(landmarks, values):
        sums[row_of_slot[slots]] += landmark_values
    return SlotMatrix(row_of_slot, sums)


def _compute_kernel_matrix(
    spectra: list[np.ndarray], landmarks: list[np.ndarray], kernel: Kernel
) -> np.ndarray:
    """Compute the text-by-landmark kernel matrix, with one product per chunk of landmarks."""
    blocks = []
    for start in range(0, len(landmarks), LANDMARKS_PER_PRODUCT):
        chunk = landmarks[start : start + LANDMARKS_PER_PRODUCT]
        row_of_slot, num_rows = _build_slot_index(chunk, kernel)
        presence = np.zeros((num_rows, len(chunk)), np.float32)
        for column, slots in zip(presence.T, chunk):
            column[row_of_slot[slots]] = 1
        blocks.append(SlotMatrix(row_of_slot, presence).product(spectra))
    return np.hstack(blocks) * _inverse_norms(landmarks)


def _accumulate_normal_equations(
    landmarks: list[np.ndarray],
    kernel: Kernel,
    languages: tuple[str, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's [K'K | K'Y], for landmark kernel matrix K and one-hot labels Y."""
    sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    for batch in batches:
        for start in range(0, len(batch), TEXTS_PER_SUM):
            chunk = batch.slice(start, TEXTS_PER_SUM)
            kernel_matrix = _compute_kernel_matrix(
                _extract_spectra(chunk), landmarks, kernel
            )
            targets = np.array(chunk["lang"].to_pylist())[:, None] == np.array(
                languages
            )
            sums += kernel_matrix.T @ np.hstack([kernel_matrix, targets])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Quantize weights so that float32 sums are exact and scores do not depend on batching."""
    step = 2.0 ** (np.ceil(np.log2(np.abs(weights).sum(axis=0).max())) - 23)
    return (np.rint(weights / step) * step).astype(np.float32)
