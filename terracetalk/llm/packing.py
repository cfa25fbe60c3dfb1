"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for variable-size, variable-cost bin packing (Crainic et al., 2011). Each
document chunk goes into the open bin with the tightest fit, regardless of bin length. If none has
enough capacity, a new bin is opened with the lowest cost per token that fits the chunk. Finally,
each bin is resized to the cheapest length that fits its contents.

Chunks are hash-partitioned into groups of bounded size, each with a representative length
distribution, and the groups are packed independently. This only adds waste in the last few bins of
each group.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from terracetalk.operators.ordering import top_n_per_group
from terracetalk.storage.scratch import store

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PLACEMENT_COLUMNS = ("sequence_id", "sequence_length", "sequence_offset")


def compute_sequence_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: int = 64,
    model_width: int = 4096,
) -> dict[int, float]:
    """Return the training cost, in tokens, of one sequence of each length.

    Each sequence has a fixed ``overhead``, and causal attention adds a per-token cost that grows
    with sequence length (Kaplan et al., 2020).
    """
    return {
        length: overhead + length * (1 + length / (12 * model_width))
        for length in lengths
    }


def pack_sequences(
    documents: DataFrame,
    costs: Mapping[int, float],
    group_size: int = 20_000,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign documents to sequences by ``n_tokens``, given the ``costs`` of each allowed length.

    Only documents longer than the maximum length are split. Returns one row per chunk (``piece``)
    with its document's ``keys``, its ``token_start`` in that document, ``n_tokens``,
    ``sequence_id``, ``sequence_length`` and ``sequence_offset``. Sequence ids are unique but not
    consecutive.

    A document with a zero or null token count gets one row with no sequence. Rows are deduplicated
    on keys and token count, treating nulls as equal. Other columns are ignored. Ties in length are
    broken by key, so the result is deterministic for a given set of rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "there must be at least one sequence length, and all must be positive"
        )
    costs = dict(sorted(costs.items()))
    chunks = store(_split_documents(documents, keys, max(costs)))
    n_groups = max(1, ceil(chunks.count() / group_size))

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in (*keys, "piece")),
        ]
        group = group.drop_columns("group").sort_by(sort_keys)
        bin_ids, offsets, lengths = pack_best_fit(group["n_tokens"].to_pylist(), costs)
        return (
            group.append_column(
                "sequence_id", pa.array(bin_ids * n_groups + key[0].as_py())
            )
            .append_column("sequence_length", pa.array(lengths[bin_ids]))
            .append_column("sequence_offset", pa.array(offsets))
        )

    schema = StructType(
        [
            *chunks.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    has_tokens = F.col("n_tokens") > 0
    packed = (
        chunks.filter(has_tokens)
        .withColumn("group", F.pmod(F.xxhash64(*keys, "piece", "n_tokens"), n_groups))
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )
    return packed.unionByName(chunks.filter(~has_tokens), allowMissingColumns=True)


def fill_sequences(
    placements: DataFrame,
    documents: DataFrame,
    pad_id: int,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Build sequences from document token ``ids`` and the placements from :func:`pack_sequences`.

    Returns one row per ``sequence_id`` with its ``sequence_length``, padded ``ids`` and ordered
    ``pieces``, which record attention boundaries and token provenance. Documents are deduplicated
    on ``keys``, treating nulls as equal, so rows with the same keys must have the same token ids.
    Documents without tokens are omitted. Each aggregation group holds at most one sequence.
    """
    document_key = F.struct(*keys).alias("document")
    tokens = top_n_per_group(
        documents.select(document_key, "ids"), ["document"], ["document"], 1
    )
    assigned_chunks = placements.filter(F.col("n_tokens") > 0).withColumn(
        "document", document_key
    )
    chunk = F.struct(
        F.struct("sequence_offset", "n_tokens", *keys, "token_start").alias("piece"),
        F.slice("ids", F.col("token_start") + 1, F.col("n_tokens")).alias("ids"),
    )
    sequences = (
        assigned_chunks.join(tokens.select("document", "ids"), "document")
        .groupBy("sequence_id", "sequence_length")
        .agg(F.sort_array(F.collect_list(chunk)).alias("parts"))
        .withColumn("ids", F.flatten("parts.ids"))
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("sequence_length") - F.size("ids")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "sequence_length",
        F.concat("ids", padding).alias("ids"),
        F.col("parts.piece").alias("pieces"),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``sizes`` in order. Return each item's bin id and offset, and each bin's length."""
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    bin_ids, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = _smallest_fitting_length(size, by_unit_cost)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    lengths = [_smallest_fitting_length(load, by_cost) for load in bin_loads]
    return (
        np.array(bin_ids, np.int64),
        np.array(offsets, np.int64),
        np.array(lengths, np.int64),
    )


def _smallest_fitting_length(size: int, lengths: list[int]) -> int:
    return next(length for length in lengths if length >= size)


def _split_documents(
    documents: DataFrame, keys: Sequence[str], max_length: int
) -> DataFrame:
    total_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    counts = documents.select(*keys, total_tokens.alias("total")).distinct()
    last_chunk = F.greatest(F.ceil(F.col("total") / max_length) - 1, F.lit(0))
    start = F.col("piece") * max_length
    return counts.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_chunk))
    ).select(
        *keys,
        "piece",
        start.alias("token_start"),
        F.least(F.col("total") - start, F.lit(max_length)).alias("n_tokens"),
    )
