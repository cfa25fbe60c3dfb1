"""Build a prefix trie of conversation turns using van Emde Boas recursion.

Sequences are split at half the trie's height, and the prefix above each split point (``cut``) is
hashed to a node id. The upper halves form an upper trie, and the lower halves form a forest under
each split point. These half-height subproblems stay in one DataFrame and are split in parallel
until each segment is a single turn, and therefore a single node. The number of steps is logarithmic
in the depth rather than linear.

Each forest's totals are then propagated to the path that leads to its split point in the upper
trie. The forests below a node partition its descendants, so one aggregation covers all levels.

Digests are shuffled instead of text. A node id is SHA-256 truncated to 128 bits, and arrays hold at
most one block of turns. Prefixes shared by many conversations are pre-aggregated before every
shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from terracetalk.operators.joins import skew_aware_join
from terracetalk.storage.scratch import store

ROOT_DIGEST = bytes(16)
BLOCK_BITS = 10
# Number of salt values for the child-to-parent join, one per bit of a long.
SIBLING_GROUPS = 64
DIGESTS_PER_BATCH = 10_000
# Ids that differ only in this many low bits are serialised as one range.
ID_RANGE_BITS = 10


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row per prefix in ``nodes``. ``endings`` maps ``conv_id`` to last ``node``.

    Each node has an id (``node``), a ``depth``, and the references ``parent`` and
    ``parent_conv_id``, both null at the root. Its members are the conversations that start with its
    prefix: ``n_convs`` is their count, ``conv_id`` is their minimum id, and ``n_ends`` counts those
    that end at the node. ``n_children`` counts its direct children. Two totals cover the node and
    its descendants: ``n_leaves`` and ``saved_tokens``, the number of code points that prefix
    sharing avoids reprocessing.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    block_bits: int = BLOCK_BITS,
) -> PrefixTrie:
    """Build a trie from rows with ``conv_id``, ``turn`` (turn number), ``role`` and ``text``.

    Turns match if their role and full text are equal, treating null as empty. Null turn numbers
    sort first, ties are broken by digest, and duplicate rows count as separate turns. Rows with a
    null ``conv_id`` and extra columns are ignored. Ids found only in ``conv_ids`` are treated as
    empty conversations that end at the root. With no conversations, the trie has no nodes, not even
    a root.

    Sequences are stored in blocks of ``2 ** block_bits`` turns. Block size affects only node ids.
    """
    turns = store(_hash_turns(conversations))
    turn_counts = turns.groupBy("conv_id").count()
    max_depth = turn_counts.agg(F.max("count")).first()[0] or 0
    prefixes = _hash_prefixes(with_depth(turns, "digest"), max_depth, block_bits)
    members = store(prefixes.unionByName(_build_root_members(turns, conv_ids)))
    is_terminal = F.size("below") == 0
    nodes = store(
        members.groupBy("node", "depth", "tokens", "above").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.count_if(is_terminal).alias("n_ends"),
        )
    )
    return PrefixTrie(
        _with_parents(store(_with_subtree_totals(nodes, members))),
        members.filter(is_terminal).select("conv_id", "node"),
    )


def with_depth(turns: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add ``depth``, the 1-based row number per conversation, by ``turn`` then ``tie_breakers``.

    Ranges of turn numbers are sorted separately to distribute long conversations across tasks.
    """
    turn_range = F.coalesce(
        F.shiftright(F.col("turn").cast("long"), BLOCK_BITS), F.lit(-(2**63))
    )
    keys = ["conv_id", "stretch"]
    rows = turns.withColumn("stretch", turn_range)
    offset = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("stretch")
    ) - F.col("count")
    offsets = (
        rows.groupBy(keys)
        .count()
        .select(*keys, offset.alias("before"))
        .filter("before > 0")
    )
    row_number = F.row_number().over(
        Window.partitionBy(keys).orderBy("turn", *tie_breakers)
    )
    depth = (F.zeroifnull("before") + row_number).alias("depth")
    return rows.join(offsets, keys, "left").select(*turns.columns, depth)


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids ending at each.

    SHA-256 cannot be merged from partial results. Each node's ids are therefore sorted and
    serialised in ranges across the cluster, and a single task only hashes the resulting stream.
    """
    is_integral = isinstance(trie.endings.schema["conv_id"].dataType, IntegralType)
    id_range = (
        F.shiftright("conv_id", ID_RANGE_BITS) if is_integral else F.col("conv_id")
    )
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    ranges = trie.endings.groupBy("node", id_range.alias("range")).agg(ids.alias("ids"))
    sorted_ranges = (
        ranges.repartition("node").sortWithinPartitions("node", "range").drop("range")
    )
    digests = sorted_ranges.mapInArrow(
        _digest_endings, "node binary, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )


def _digest(*columns: Column) -> Column:
    return F.substring(F.sha2(F.concat(*columns), 256), 1, 2 * len(ROOT_DIGEST))


def _node_id_array(*node_ids: bytes) -> Column:
    return F.array(*map(F.lit, node_ids)).cast("array<binary>")


def _hash_turns(conversations: DataFrame) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        _digest(F.hex(role), F.lit(":"), text).alias("digest"),
        F.length(text).alias("tokens"),
    )


def _build_root_members(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    all_ids = turns.select("conv_id", F.lit(True).alias("has_turns"))
    if conv_ids is not None:
        all_ids = all_ids.union(conv_ids.select("conv_id", F.lit(False)).dropna())
    below = (
        F.when(F.max("has_turns"), _node_id_array(ROOT_DIGEST))
        .otherwise(_node_id_array())
        .alias("below")
    )
    root_columns = {
        "node": F.lit(ROOT_DIGEST),
        "depth": F.lit(0),
        "tokens": F.lit(0),
        "above": _node_id_array(),
    }
    return all_ids.groupBy("conv_id").agg(below).withColumns(root_columns)


def _hash_prefixes(steps: DataFrame, max_depth: int, block_bits: int) -> DataFrame:
    """Compute each sequence step's ``node`` id and the split points ``above`` and ``below`` it.

    ``above`` lists the forests that contain the node, ending with the one under its parent.
    ``below`` lists the forests this sequence enters on leaving an upper trie containing the node.
    """
    block = (F.shiftright(F.col("depth") - 1, block_bits) + 1).alias("block")
    sorted_turns = F.sort_array(F.collect_list(F.struct("depth", "digest", "tokens")))
    blocks = steps.groupBy("conv_id", block).agg(sorted_turns.alias("turns"))
    if max_depth.bit_length() <= block_bits:
        initial_columns = {
            "node": F.lit(None).cast("binary"),
            "above": _node_id_array(ROOT_DIGEST),
            "below": _node_id_array(),
        }
        return _bisect_segments(
            blocks.withColumns(initial_columns), 1 << max_depth.bit_length()
        )
    # Higher-level splits fall on block boundaries, so recurse with each block as a single step.
    blocks = store(blocks)
    block_steps = blocks.withColumns(
        {
            "depth": F.col("block"),
            "digest": _digest(_concat_digests(F.col("turns"))),
            "tokens": F.lit(0),
        }
    )
    block_prefixes = _hash_prefixes(
        block_steps, ((max_depth - 1) >> block_bits) + 1, block_bits
    )
    segments = blocks.join(
        block_prefixes.withColumnRenamed("depth", "block"), ["conv_id", "block"]
    )
    return _bisect_segments(segments, 1 << block_bits)


def _concat_digests(turns: Column) -> Column:
    return F.array_join(turns["digest"], "")


def _bisect_segments(segments: DataFrame, height: int) -> DataFrame:
    """Recursively halve segments of up to ``height`` turns.

    ``node`` is the id of the prefix at the end of a full segment.
    """
    if height == 1:
        turn = F.col("turns")[0]
        turn_columns = turn["depth"].alias("depth"), turn["tokens"].alias("tokens")
        return segments.select("conv_id", "node", "above", "below", *turn_columns)
    half = height // 2
    length = F.size("turns")
    split_node = F.col("cut")
    upper_turns = F.slice("turns", 1, half)
    has_lower = length > half
    node_id = F.unhex(
        _digest(F.hex(F.element_at("above", -1)), _concat_digests(upper_turns))
    )
    upper = F.struct(
        upper_turns.alias("turns"),
        split_node.alias("node"),
        "above",
        F.when(has_lower, F.concat("below", F.array(split_node)))
        .otherwise(F.col("below"))
        .alias("below"),
    )
    lower = F.struct(
        F.slice("turns", half + 1, half).alias("turns"),
        "node",
        F.concat("above", F.array(split_node)).alias("above"),
        "below",
    )
    halves = F.inline(
        F.when(has_lower, F.array(upper, lower)).otherwise(F.array(upper))
    )
    hashed_segments = segments.withColumn("cut", F.when(length >= half, node_id))
    return _bisect_segments(hashed_segments.select("conv_id", halves), half)


def _sibling_group() -> Column:
    return F.pmod(F.hash("node"), SIBLING_GROUPS)


def _with_subtree_totals(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Add subtree totals and ``sibling_groups``, a bitmask of the children's salt values."""
    node_metrics = {
        "n_leaves": (F.col("n_ends") == F.col("n_convs")).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("tokens"),
    }
    nodes = nodes.withColumn("parent", F.try_element_at("above", F.lit(-1)))
    is_direct_child = F.col("cut") == F.col("parent")
    group_bit = F.call_function("shiftleft", F.lit(1).cast("long"), _sibling_group())
    forest_totals = (
        nodes.withColumn("cut", F.explode("above"))
        .groupBy("cut")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count_if(is_direct_child).alias("n_children"),
            F.bit_or(F.when(is_direct_child, group_bit)).alias("sibling_groups"),
            *(F.sum(value).alias(name) for name, value in node_metrics.items()),
        )
    )
    # A forest's members share the path to its split point, so the minimum conv_id represents them.
    paths = members.select("conv_id", "node", F.explode("below").alias("cut"))
    is_split_node = F.col("cut") == F.col("node")
    descendant_totals = (
        skew_aware_join(paths, forest_totals, ["conv_id", "cut"])
        .groupBy("node")
        .agg(
            F.max(F.when(is_split_node, F.col("n_children"))).alias("n_children"),
            F.max(F.when(is_split_node, F.col("sibling_groups"))).alias(
                "sibling_groups"
            ),
            *(F.sum(name).alias(name) for name in node_metrics),
        )
    )
    return nodes.join(descendant_totals, "node", "left").select(
        *("node", "parent", "depth", "conv_id", "n_convs", "n_ends", "sibling_groups"),
        F.zeroifnull("n_children").alias("n_children"),
        *(
            (value + F.zeroifnull(name)).alias(name)
            for name, value in node_metrics.items()
        ),
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` using a salted join, since most nodes may be children of the root."""
    salted_parents = (
        nodes.filter(F.col("n_children") > 0)
        .withColumn("group", F.explode(F.lit(list(range(SIBLING_GROUPS)))))
        .filter(F.bit_get("sibling_groups", "group") == 1)
        .select(
            F.col("node").alias("parent"),
            "group",
            F.col("conv_id").alias("parent_conv_id"),
        )
    )
    children = nodes.drop("sibling_groups")
    salted_children = children.withColumn("group", _sibling_group())
    joined = salted_children.join(salted_parents, ["parent", "group"], "left")
    return joined.select(*children.columns, "parent_conv_id")


def _digest_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for node, ranges in groupby(rows, itemgetter(0)):
            digest = sha256(next(ranges)[1].encode())
            for _, ids in ranges:
                digest.update(f",{ids}".encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    digest_rows = iter_digests()
    while batch_rows := list(islice(digest_rows, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)
