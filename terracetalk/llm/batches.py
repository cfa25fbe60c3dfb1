"""Helpers for running numpy code over a text column in chunks of bounded byte size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
SPACE = ord(" ")


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe for Python: nulls become empty and invalid UTF-8 is replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_identity() -> Column:
    """Build a null-safe join key from a row's id and text hash. Duplicate rows share a key."""
    # A nullable hash keeps its type when stored. A cast in a join would cost a shuffle.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("hash")).alias("document")


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices whose ``sizes``, excluding the last row's, sum to under ``limit``."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(starts // limit, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*boundaries, len(sizes)])]


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split a batch into chunks of about ``limit`` bytes without splitting any text."""
    return chunk_slices(pc.binary_length(texts).to_numpy(), limit)


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` as an Arrow UDF to each row's full text, after :func:`sanitize_text`."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_slices(texts):
                yield func(texts[chunk])
        # Workers are reused and would otherwise hold peak memory that the JVM needs for shuffles.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_in_chunks, result_type)(sanitize_text())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return each ``wanted`` value's index in the sorted ``keys``, or ``len(keys)`` if absent."""
    indices = np.searchsorted(keys, wanted)
    return (
        np.where(keys.take(indices, mode="clip") == wanted, indices, len(keys))
        if len(keys)
        else indices
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that keeps letters and combining marks and maps the rest to a space."""
    chars = (
        np.arange(0x40000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    return code_points(
        regex.sub(r"[^\p{L}\p{M}]+", lambda match: " " * len(match[0]), chars)
    )


_LETTERS = _build_letter_table()


def lower_letters(text: str) -> np.ndarray:
    """Return the code points of lowercased ``text``, with non-letters replaced by spaces."""
    return _LETTERS.take(code_points(text.lower()), mode="clip")
