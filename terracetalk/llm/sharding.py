"""Balanced sharding that co-locates linked documents, using balanced label propagation.

The method follows Ugander and Backstrom (2013). Linked documents start evenly distributed. In each
iteration, joins find the shard to which each document has the highest edge weight. Proposed moves
are aggregated into batches, whose number depends only on the shard count, and the highest-gain
batches that fit the shard size bounds are approved. Unlinked documents never cut an edge, so they
are assigned last to balance the shards: large ones first, then small ones for the remaining skew.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracetalk.operators.joins import skew_aware_join
from terracetalk.storage.scratch import IterationCheckpoint, store

log = logging.getLogger(__name__)

# Prefix sums are computed within this many hash buckets, so no task holds a whole shard.
BUCKETS = 4096
# Proposed moves are batched by source and target shard, by gain level, and by hash into about
# MOVE_BATCHES buckets in total.
GAIN_LEVELS = 16
MOVE_BATCHES = 16384
# Rows are assigned from three queues: linked, unlinked above the mean size, and other unlinked.
LINES = LINKED, COARSE, FINE = range(3)


@dataclass(frozen=True)
class PropagationConfig:
    """Label propagation settings. ``slack`` is the allowed relative deviation from the mean size.

    Propagation stops after a pair of iterations that each gain less than the fraction ``min_gain``
    of the total link weight, or after ``max_passes``.
    """

    slack: float = 0.01
    min_gain: float = 0.002
    max_passes: int = 30


@dataclass(frozen=True)
class ShardBounds:
    """Shard size bounds. ``ballast`` is the total size of unlinked documents left for balancing."""

    floor: float
    ceiling: float
    ballast: int


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    num_shards: int,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add a ``shard`` column and a ``slot``, the row's shuffled zero-based index in its shard.

    ``documents`` has a ``doc_id`` and a ``size``, and should be narrow; ``links`` has a ``doc_id``,
    a ``linked_id`` and a ``weight``, and is undirected. A shard's size differs from the mean by at
    most the slack plus two documents.

    All rows and columns are preserved, except that existing ``shard`` and ``slot`` columns are
    replaced. A null or negative size counts as zero. Linked rows that share an id move together.
    Weights of duplicate links are summed, and links with a null or unknown endpoint or without a
    positive weight are ignored. The result is independent of row order and partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    edges = store(_symmetrise_links(links))
    size = F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size")
    rows = documents.drop("shard", "slot").select(
        "doc_id", size, F.struct("*").alias("row")
    )
    rows = store(_with_queue_offsets(rows, edges))
    total_sizes = [0] * len(LINES)
    max_sizes = [0] * len(LINES)
    for queue, total_size, max_size in (
        rows.groupBy("line").agg(F.sum("size"), F.max("size")).collect()
    ):
        total_sizes[queue], max_sizes[queue] = total_size, max_size
    linked, coarse, fine = (rows.filter(F.col("line") == queue) for queue in LINES)
    mean_load = sum(total_sizes) / num_shards
    tolerance = max(config.slack * mean_load, max_sizes[LINKED])
    bounds = ShardBounds(
        mean_load - tolerance,
        mean_load + tolerance,
        total_sizes[COARSE] + total_sizes[FINE],
    )

    nodes = linked.groupBy("doc_id").agg(F.sum("size"), F.min("before"))
    nodes = nodes.toDF("doc_id", "size", "before")
    nodes = store(
        _balance_shards(nodes, np.zeros(num_shards), total_sizes[LINKED]).drop("before")
    )
    nodes, loads = _propagate_labels(nodes, edges, num_shards, bounds, config)
    coarse = _balance_shards(coarse, loads, total_sizes[COARSE])
    fine = _balance_shards(
        fine, loads + _compute_shard_loads(coarse, num_shards), total_sizes[FINE]
    )
    assigned = (
        linked.join(nodes.drop("size"), "doc_id").unionByName(coarse).unionByName(fine)
    )
    numbered = _with_prefix_sum(store(assigned), "shard", F.lit(1))
    return numbered.select("row.*", "shard", F.col("before").alias("slot"))


def link_duplicates(documents: DataFrame, key: Column) -> DataFrame:
    """Link each duplicate document to the one with the smallest id for the same ``key``."""
    keyed = documents.select("doc_id", key.alias("key"))
    representatives = keyed.groupBy("key").agg(
        F.min("doc_id").alias("linked_id"), F.count("*").alias("rows")
    )
    linked = skew_aware_join(keyed, representatives.filter(F.col("rows") > 1), "key")
    return linked.select("doc_id", "linked_id", F.lit(1).alias("weight"))


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the assigned documents as Parquet, partitioned by shard and sorted by slot.

    Raises ``ValueError`` if either table has a null or duplicate id, as its position is ambiguous.
    """
    for df in (documents, assignment):
        if (
            not df.groupBy("doc_id")
            .count()
            .filter("doc_id IS NULL OR count > 1")
            .isEmpty()
        ):
            raise ValueError("every document needs an id of its own")
    assigned = documents.drop("shard", "slot").join(
        assignment.select("doc_id", "shard", "slot"), "doc_id"
    )
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def approve_moves(
    move_batches: pa.Table, loads: np.ndarray, bounds: ShardBounds
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the batches that may move from ``shard`` to ``target``, and the new loads.

    All batches start approved, so that opposing moves offset each other. Those with the lowest gain
    per unit of size are then revoked until no shard grows beyond the upper bound and the unlinked
    documents can fill every shard to the lower bound.
    """
    sources, targets, sizes, gains = (
        move_batches[name].to_numpy() for name in ("shard", "target", "size", "gain")
    )
    approved = np.ones(len(move_batches), bool)
    new_loads = loads.copy()
    np.add.at(new_loads, targets, sizes)
    np.subtract.at(new_loads, sources, sizes)
    outgoing = [[] for _ in loads]
    incoming = [[] for _ in loads]
    for batch_idx in np.argsort(-gains / np.maximum(sizes, 1), kind="stable").tolist():
        outgoing[sources[batch_idx]].append(batch_idx)
        incoming[targets[batch_idx]].append(batch_idx)

    max_loads = np.maximum(loads, bounds.ceiling)
    initial_deficits = np.maximum(bounds.floor - loads, 0)
    while True:
        deficits = np.maximum(bounds.floor - new_loads, 0)
        if (new_loads > max_loads).any():
            batch_idx = incoming[(new_loads - max_loads).argmax()].pop()
        elif deficits.sum() > max(bounds.ballast, initial_deficits.sum()):
            batch_idx = outgoing[(deficits - initial_deficits).argmax()].pop()
        else:
            return approved, new_loads
        if approved[batch_idx]:
            approved[batch_idx] = False
            new_loads[targets[batch_idx]] -= sizes[batch_idx]
            new_loads[sources[batch_idx]] += sizes[batch_idx]


def _symmetrise_links(links: DataFrame) -> DataFrame:
    endpoints = [("doc_id", "linked_id"), ("linked_id", "doc_id")]
    directions = [
        F.struct(F.col(src).alias("doc_id"), F.col(dst).alias("linked_id"))
        for src, dst in endpoints
    ]
    valid_links = links.filter(
        (F.col("doc_id") != F.col("linked_id")) & (F.col("weight") > 0)
    )
    return valid_links.select(
        F.inline(F.array(*directions)), F.col("weight").cast("double")
    )


def _with_queue_offsets(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each row's queue (``line``) and the total size of the rows ahead of it (``before``)."""
    (mean_size,) = df.agg(F.zeroifnull(F.sum("size") / F.count("*"))).first()
    linked_ids = edges.select("doc_id", F.lit(LINKED).alias("line")).distinct()
    queue = F.coalesce(
        "line", F.when(F.col("size") > mean_size, COARSE).otherwise(FINE)
    )
    queued = skew_aware_join(df, linked_ids, "doc_id", "left").withColumn("line", queue)
    return _with_prefix_sum(queued, "line", F.col("size"))


def _compute_shard_loads(df: DataFrame, num_shards: int) -> np.ndarray:
    loads = np.zeros(num_shards, np.int64)
    for shard, load in df.groupBy("shard").agg(F.sum("size")).collect():
        loads[shard] = load
    return loads


def _with_prefix_sum(df: DataFrame, group_col: str, value: Column) -> DataFrame:
    """Set ``before`` to the exclusive prefix sum of ``value`` within each group, in hash order."""
    df = df.withColumn("bucket", F.pmod(F.xxhash64("doc_id", group_col), BUCKETS))
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_totals = df.groupBy(group_col, "bucket").agg(F.sum(value).alias("total"))
    bucket_offset = F.sum("total").over(
        preceding.partitionBy(group_col).orderBy("bucket")
    )
    offsets = bucket_totals.select(
        group_col, "bucket", F.zeroifnull(bucket_offset).alias("base")
    )
    local_sum = F.sum(value).over(
        preceding.partitionBy(group_col, "bucket").orderBy("doc_id", "size")
    )
    prefix_sum = F.col("base") + F.zeroifnull(local_sum)
    return (
        df.join(offsets, [group_col, "bucket"])
        .withColumn("before", prefix_sum)
        .drop("bucket", "base")
    )


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    num_shards: int,
    bounds: ShardBounds,
    config: PropagationConfig,
) -> tuple[DataFrame, np.ndarray]:
    spark = nodes.sparkSession
    loads = _compute_shard_loads(nodes, num_shards)
    (total_weight,) = edges.agg(F.zeroifnull(F.sum("weight")) / 2).first()
    checkpoint, gains = IterationCheckpoint(spark), []
    for iteration in range(config.max_passes):
        proposals = checkpoint.replace(
            _with_proposed_moves(nodes, edges, num_shards, iteration)
        )
        move_batches = proposals.filter(F.col("gain") > 0).groupBy(
            "parcel", "shard", "target"
        )
        move_batches = move_batches.agg(
            F.sum("size").alias("size"), F.sum("gain").alias("gain")
        )
        move_batches = move_batches.toArrow().sort_by("parcel")
        approved, loads = approve_moves(move_batches, loads, bounds)
        approved_ids = spark.createDataFrame(
            move_batches.filter(approved).select(["parcel"])
        )
        nodes = proposals.join(
            F.broadcast(approved_ids.withColumn("moves", F.lit(True))), "parcel", "left"
        )
        shard = F.when(F.col("moves"), F.col("target")).otherwise(F.col("shard"))
        nodes = nodes.select("doc_id", "size", shard.alias("shard"))
        gains.append(move_batches["gain"].to_numpy()[approved].sum())
        if (
            iteration > 0
            and iteration % 2 == 0
            and max(gains[-2:]) <= config.min_gain * total_weight
        ):
            break
    else:
        log.warning(
            "the search for better shards was ended after %d passes", config.max_passes
        )
    return nodes, loads


def _with_proposed_moves(
    nodes: DataFrame, edges: DataFrame, num_shards: int, iteration: int
) -> DataFrame:
    """Add each node's best ``target`` shard, the move's ``gain`` and its batch id (``parcel``)."""
    neighbours = nodes.select(
        F.col("doc_id").alias("linked_id"), F.col("shard").alias("target")
    )
    shard_weights = (
        edges.join(neighbours, "linked_id")
        .groupBy("doc_id", "target")
        .agg(F.sum("weight").alias("pull"), F.min("linked_id").alias("least"))
    )
    # Neighbours would oscillate if both always moved. A node may always move towards a smaller id,
    # but towards a larger id only in one of each pair of iterations after the first.
    parity = F.pmod(F.xxhash64("doc_id", F.lit((iteration + 1) // 2)), 2)
    allow_larger_id = F.lit(iteration > 0) & (parity == iteration % 2)
    is_current_shard = F.col("target") == F.col("shard")
    can_move = ~is_current_shard & (
        (F.col("least") < F.col("doc_id")) | allow_larger_id
    )
    candidate = F.struct("pull", F.xxhash64("least").alias("lot"), "target")
    proposals = (
        nodes.join(shard_weights, "doc_id", "left")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(F.when(can_move, candidate)).alias("best"),
            F.zeroifnull(F.max(F.when(is_current_shard, F.col("pull")))).alias("hold"),
        )
        .withColumn("gain", F.col("best.pull") - F.col("hold"))
        .select("doc_id", "size", "shard", "best.target", "gain")
    )
    gain_level = F.width_bucket(
        F.log2((F.col("size") + 1) / F.col("gain")), F.lit(0), F.lit(32), GAIN_LEVELS
    )
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(iteration), "doc_id"), max(1, MOVE_BATCHES // num_shards**2)
    )
    batch_id = F.when(
        F.col("gain") > 0, F.xxhash64("shard", "target", gain_level, hash_bucket)
    )
    return proposals.withColumn("parcel", batch_id)


def _balance_shards(queued: DataFrame, loads: np.ndarray, total_size: int) -> DataFrame:
    """Split a queue of rows into ranges that fill the least loaded shards to a common load."""
    target_load = (
        (total_size + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    ).min()
    boundaries = F.lit(
        np.cumsum(np.maximum(target_load - loads, 0))[:-1].tolist()
    ).cast("array<double>")
    midpoint = F.col("before") + F.col("size") / 2
    return queued.withColumn(
        "shard", F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint))
    )
