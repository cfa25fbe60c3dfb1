"""Document fingerprints for paragraph-level diffs between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) that maps
each paragraph's digest to its length. A paragraph is inserted into one cell in each of the table's
three sections. Subtracting two tables cancels all shared paragraphs, however many there are. The
rest are decoded by peeling: a pure cell yields its single entry, and removing that entry from its
other cells exposes more pure cells. If decoding fails, it is retried with larger tables.

A paragraph is a non-blank line stripped of surrounding whitespace. Duplicate paragraphs are
counted, but paragraph order is ignored. Null text is treated as empty. Texts are never truncated,
and fingerprint size is independent of text length.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from terracetalk.llm.batches import (
    CHUNK_BYTES,
    chunk_slices,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
)
from terracetalk.operators.joins import broadcast_if_small
from terracetalk.operators.ordering import top_n_per_group
from terracetalk.storage.scratch import store

CELLS = 12
SECTIONS = 3
GROWTH_FACTOR = 4
# Decoding fails if a table needs more peeling passes than this. Larger tables need fewer.
MAX_SWEEPS = 64

# The fields of a cell. Each is a sum modulo 2**32 over the paragraphs in the cell.
_FIELDS = _COUNT, _DIGEST_HIGH, _DIGEST_LOW, _LENGTH, _CHECKSUM = range(5)
_DIFFERENCE_SCHEMA = (
    "likeness: double, removed: array<long>, added: array<long>, cells: int"
)


def with_fingerprint(documents: DataFrame, cells: int = CELLS) -> DataFrame:
    """Add or replace a binary ``fingerprint`` column computed from ``text`` (20 bytes per cell).

    Rows are processed independently, regardless of their other columns.
    """
    fingerprint_fn = partial(_compute_fingerprints, width=_section_width(cells))
    return documents.withColumn("fingerprint", map_texts(fingerprint_fn, "binary"))


def fingerprint_difference(old: Column | str, new: Column | str) -> Column:
    """Return the diff of two equal-sized fingerprints as a struct, without reading their texts.

    ``removed`` and ``added`` are the sorted digests of paragraphs found only in the old or new
    text, respectively. ``likeness`` is the fraction of both texts' paragraph bytes that is shared,
    or 1 if both are empty. All three are null if there were too few ``cells`` to decode. A null
    fingerprint represents an empty text.
    """
    return F.arrow_udf(_diff_serialized_fingerprints, f"struct<{_DIFFERENCE_SCHEMA}>")(
        old, new
    )


def compare_versions(text: str, *versions: str, cells: int = CELLS) -> Column:
    """Compare a row's ``text`` with the other ``versions`` in that row, all given by column name.

    Returns a struct with the text's ``fingerprint`` and a nested struct named after each version,
    holding its ``fingerprint`` and the fields of :func:`fingerprint_difference`. No field is null:
    pairs that fail to decode are retried with more cells until they succeed.
    """
    width = _section_width(cells)

    def compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            row_sizes = sum(
                pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
            )
            for rows in chunk_slices(row_sizes, CHUNK_BYTES):
                baseline, *others = (_Paragraphs.of(texts[rows]) for texts in columns)
                fields = [_serialize_tables(baseline.tables(width))]
                fields += (_version(baseline, other, width) for other in others)
                yield pa.StructArray.from_arrays(fields, ["fingerprint", *versions])
        pa.default_memory_pool().release_unused()

    version_fields = (
        f"`{name}`: struct<fingerprint: binary, {_DIFFERENCE_SCHEMA}>"
        for name in versions
    )
    texts = (
        sanitize_text(name).alias(f"text_{n}")
        for n, name in enumerate((text, *versions))
    )
    schema = f"struct<{', '.join(['fingerprint: binary', *version_fields])}>"
    return F.arrow_udf(compare, schema)(F.struct(*texts))


def compare_snapshots(old: DataFrame, new: DataFrame, cells: int = CELLS) -> DataFrame:
    """Compute :func:`fingerprint_difference` for each ``doc_id`` across two corpus snapshots.

    Only fingerprints are joined. Documents that fail to decode are reread and fingerprinted with
    more cells until all succeed. A document missing from one snapshot is treated as empty there.
    Rows with a null ID are dropped and other columns are ignored. Duplicate IDs are resolved by
    keeping the text with the highest hash.
    """
    results = []
    while True:
        pairs = _fingerprint_by_doc_id(old, cells, "old").join(
            _fingerprint_by_doc_id(new, cells, "new"), "doc_id", "full"
        )
        difference = fingerprint_difference("old", "new").alias("difference")
        diffs = store(
            pairs.select("doc_id", difference).select("doc_id", "difference.*")
        )
        results.append(diffs.filter(F.col("likeness").isNotNull()))
        failed_ids = diffs.filter(F.col("likeness").isNull()).select("doc_id")
        if failed_ids.isEmpty():
            return reduce(DataFrame.union, results)
        failed_ids = broadcast_if_small(failed_ids)
        old, new = (
            snapshot.join(failed_ids, "doc_id", "left_semi") for snapshot in (old, new)
        )
        cells *= GROWTH_FACTOR


def changed_paragraphs(old: DataFrame, new: DataFrame, cells: int = CELLS) -> DataFrame:
    """Return each ``paragraph`` removed from or added to a ``doc_id`` between two snapshots.

    ``change`` is ``removed`` or ``added``, with one row per changed occurrence of the paragraph.
    Only the texts of changed documents are shuffled. Null IDs and texts, duplicate IDs and other
    columns are handled as in :func:`compare_snapshots`.
    """
    diffs = compare_snapshots(old, new, cells)
    paragraph = F.explode(
        F.arrow_udf(_lookup_paragraphs, "array<string>")(sanitize_text(), "digests")
    )

    def resolve_paragraphs(documents: DataFrame, change_type: str) -> DataFrame:
        changes = diffs.filter(F.size(change_type) > 0).withColumnRenamed(
            change_type, "digests"
        )
        changed_ids = broadcast_if_small(changes.select("doc_id"))
        texts = documents.select("doc_id", "text").join(
            changed_ids, "doc_id", "left_semi"
        )
        changed_docs = top_n_per_group(
            texts, ["doc_id"], [F.xxhash64("text").desc()], 1
        ).join(changes, "doc_id")
        return changed_docs.select(
            "doc_id", F.lit(change_type).alias("change"), paragraph.alias("paragraph")
        )

    return resolve_paragraphs(old, "removed").union(resolve_paragraphs(new, "added"))


def paragraphs_by_digest(text: bytes) -> dict[int, bytes]:
    """Return the paragraphs of a UTF-8 text, keyed by the digests used in fingerprint diffs."""
    paragraph_counts = Counter(filter(None, map(bytes.strip, text.split(b"\n"))))
    return {
        xxh3_64_intdigest(paragraph, occurrence) - 2**63: paragraph
        for paragraph, count in paragraph_counts.items()
        for occurrence in range(count)
    }


@dataclass(frozen=True)
class _Paragraphs:
    """Paragraph IBLT ``entries`` for a batch of texts, with each one's text index in ``owners``."""

    entries: np.ndarray
    owners: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "_Paragraphs":
        digests, lengths, counts = [], [], []
        for paragraphs in map(
            paragraphs_by_digest, texts.cast(pa.binary()).to_pylist()
        ):
            digests += paragraphs
            lengths += map(len, paragraphs.values())
            counts.append(len(paragraphs))
        entries = np.ones((len(digests), len(_FIELDS)), np.uint32)
        entries[:, [_DIGEST_LOW, _DIGEST_HIGH]] = np.array(digests, "<i8")[
            :, None
        ].view("<u4")
        entries[:, _LENGTH] = lengths
        entries[:, _CHECKSUM] = _hash_entries(entries, SECTIONS)
        return cls(entries, np.repeat(np.arange(len(counts)), counts), len(counts))

    def only(self, text_mask: np.ndarray) -> "_Paragraphs":
        entry_mask = text_mask[self.owners]
        new_indices = np.cumsum(text_mask) - 1
        return _Paragraphs(
            self.entries[entry_mask],
            new_indices[self.owners[entry_mask]],
            int(text_mask.sum()),
        )

    def tables(self, width: int) -> np.ndarray:
        """Build the IBLTs as an array indexed by text, section, cell and field."""
        tables = np.zeros((self.text_count, SECTIONS, width, len(_FIELDS)), np.uint32)
        _add_to_cells(tables, self.owners, self.entries, self.entries)
        return tables


def _section_width(cells: int) -> int:
    if cells <= 0 or cells % SECTIONS:
        raise ValueError(
            f"cells must be a positive multiple of {SECTIONS}, not {cells}"
        )
    return cells // SECTIONS


def _fingerprint_by_doc_id(
    documents: DataFrame, cells: int, output_col: str
) -> DataFrame:
    valid_docs = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    fingerprint = F.max_by("fingerprint", F.xxhash64("text")).alias(output_col)
    return with_fingerprint(valid_docs, cells).groupBy("doc_id").agg(fingerprint)


def _lookup_paragraphs(texts: pa.Array, digests: pa.Array) -> pa.Array:
    paragraphs = [
        list(
            map(
                paragraphs_by_digest(text.as_buffer().to_pybytes()).get,
                row_digests.as_py(),
            )
        )
        for text, row_digests in zip(texts, digests)
    ]
    return pa.array(paragraphs, pa.list_(pa.string()))


def _extract_digests(entries: np.ndarray) -> np.ndarray:
    return entries[:, _DIGEST_HIGH].astype(np.uint64) << 32 | entries[:, _DIGEST_LOW]


def _hash_entries(entries: np.ndarray, seed: int) -> np.ndarray:
    """Hash each entry with the SplitMix64 finaliser. Each ``seed`` gives an independent hash."""
    salts = entries[:, _LENGTH].astype(np.uint64) * (SECTIONS + 1) + seed
    mixed = _extract_digests(entries) + salts * 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return (mixed >> 32).astype(np.uint32)


def _add_to_cells(
    tables: np.ndarray,
    text_indices: np.ndarray,
    entries: np.ndarray,
    deltas: np.ndarray,
) -> None:
    """Add ``deltas`` in place to the cells that the corresponding ``entries`` hash to."""
    width = tables.shape[2]
    cells = tables.reshape(-1, len(_FIELDS))
    for section in range(SECTIONS):
        cell_indices = (text_indices * SECTIONS + section) * width + _hash_entries(
            entries, section
        ) % width
        for field in _FIELDS:
            np.add.at(cells[:, field], cell_indices, deltas[:, field])


def _peel(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Peel tables in place as far as possible. Return decoded text indices, entries and signs."""
    decoded = []
    for _ in range(MAX_SWEEPS):
        # An entry has one cell per section, so peeling section by section never decodes it twice.
        for cells in tables.swapaxes(0, 1):
            text_indices, cell_indices = np.nonzero(
                np.abs(cells[..., _COUNT].view(np.int32)) == 1
            )
            values = cells[text_indices, cell_indices]
            entries = values * values[:, [_COUNT]]
            is_pure = entries[:, _CHECKSUM] == _hash_entries(entries, SECTIONS)
            _add_to_cells(
                tables, text_indices[is_pure], entries[is_pure], -values[is_pure]
            )
            decoded.append(
                (
                    text_indices[is_pure],
                    entries[is_pure],
                    values[is_pure, _COUNT].view(np.int32),
                )
            )
        if not any(len(text_indices) for text_indices, _, _ in decoded[-SECTIONS:]):
            break
    return tuple(map(np.concatenate, zip(*decoded)))


def _diff_tables(old: np.ndarray, new: np.ndarray) -> pa.StructArray:
    residual = old - new
    text_indices, entries, signs = _peel(residual)
    failed = residual.any(axis=(1, 2, 3))
    changed_bytes = np.bincount(text_indices, entries[:, _LENGTH], len(old))
    total_bytes = sum(
        tables[:, 0, :, _LENGTH].sum(axis=1, dtype=np.int64) for tables in (old, new)
    )
    columns = {
        "likeness": pa.array(
            1 - changed_bytes / np.maximum(total_bytes, 1), mask=failed
        )
    }
    for name, entry_mask in (("removed", signs > 0), ("added", signs < 0)):
        entry_mask &= ~failed[text_indices]
        digests = _extract_digests(entries[entry_mask]).view(np.int64)
        offsets = lengths_to_offsets(
            np.bincount(text_indices[entry_mask], minlength=len(old))
        ).astype(np.int32)
        sorted_digests = digests[np.lexsort((digests, text_indices[entry_mask]))]
        columns[name] = pa.ListArray.from_arrays(
            offsets, sorted_digests, mask=pa.array(failed)
        )
    columns["cells"] = np.full(len(old), SECTIONS * old.shape[2], np.int32)
    return pa.record_batch(columns).to_struct_array()


def _diff_with_retry(old: _Paragraphs, new: _Paragraphs, width: int) -> pa.StructArray:
    diffs = _diff_tables(old.tables(width), new.tables(width))
    failed = diffs.field("likeness").is_null().to_numpy(zero_copy_only=False)
    if not failed.any():
        return diffs
    retried_diffs = _diff_with_retry(
        old.only(failed), new.only(failed), width * GROWTH_FACTOR
    )
    row_indices = np.where(
        failed, len(diffs) + np.cumsum(failed) - 1, np.arange(len(diffs))
    )
    return pa.concat_arrays([diffs, retried_diffs]).take(row_indices)


def _version(old: _Paragraphs, new: _Paragraphs, width: int) -> pa.StructArray:
    fields = pa.RecordBatch.from_struct_array(_diff_with_retry(old, new, width))
    return fields.add_column(
        0, "fingerprint", _serialize_tables(new.tables(width))
    ).to_struct_array()


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    return _serialize_tables(_Paragraphs.of(texts).tables(width))


def _serialize_tables(tables: np.ndarray) -> pa.Array:
    return pa.array(
        [table.tobytes() for table in tables.astype("<u4", copy=False)], pa.binary()
    )


def _diff_serialized_fingerprints(old: pa.Array, new: pa.Array) -> pa.Array:
    fingerprints = old.to_pylist() + new.to_pylist()
    sizes = {
        len(fingerprint) for fingerprint in fingerprints if fingerprint is not None
    }
    if len(sizes) > 1:
        raise ValueError(f"fingerprints of {sorted(sizes)} bytes cannot be subtracted")
    empty = bytes(max(sizes, default=SECTIONS * len(_FIELDS) * 4))
    cells = np.frombuffer(
        b"".join(fingerprint or empty for fingerprint in fingerprints), "<u4"
    )
    return _diff_tables(*cells.reshape(2, len(old), SECTIONS, -1, len(_FIELDS)))
