"""Exact string similarity join for edit distances up to two, without comparing all pairs.

Each string is split into segments. Two edits affect at most two segments, so any near match
contains the others unchanged, offset only by the insertions and deletions. Both sides get a
blocking key that hashes each choice of unchanged segments, and only strings in the same block are
compared (based on Li et al., "Pass-Join", 2011).

Strings with a long common substring produce oversized blocks. They can only differ in the omitted
segments, so an oversized block is split recursively by applying the same method to those segments.
"""

from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracetalk.operators.joins import skew_aware_join
from terracetalk.storage.scratch import materialize

MAX_EDIT_DISTANCE = 2
BLOCK_SPLIT_THRESHOLD = 256

# More segments give smaller blocks but more rows per string. Within groups, the minimum is enough.
SEGMENTS = 5
SEGMENTS_WITHIN_GROUPS = MAX_EDIT_DISTANCE + 1


class _GapLayout(NamedTuple):
    """Segment bounds of two gaps, and each gap's length difference (probe minus candidate)."""

    first_start: int
    first_end: int
    second_start: int
    second_end: int
    first_growth: int
    second_growth: int


def find_near_matches(
    probes: DataFrame,
    probe_col: str,
    candidates: DataFrame,
    candidate_col: str,
    within: str | None = None,
    crowded_block: int = BLOCK_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return all distinct probe-candidate pairs within :data:`MAX_EDIT_DISTANCE` of each other.

    The result has the columns of both inputs, whose names must not overlap, and the ``distance`` in
    code points. ``within`` is an optional column that must match on both sides and is not returned.
    """
    group_key = F.col(within) if within else F.lit(0)

    def assign_initial_block(
        df: DataFrame, text_col: str, group_alias: str
    ) -> DataFrame:
        passthrough_cols = (name for name in df.columns if name != within)
        blocking_cols = (
            group_key.alias(group_alias),
            F.xxhash64(group_key).alias("_block"),
            F.col(text_col).alias("_rest"),
        )
        return df.select(*passthrough_cols, *blocking_cols)

    pairs = _generate_candidate_pairs(
        assign_initial_block(probes, probe_col, "_probe_group"),
        assign_initial_block(candidates, candidate_col, "_candidate_group"),
        SEGMENTS_WITHIN_GROUPS if within else SEGMENTS,
        crowded_block,
    )
    same_group = F.col("_probe_group") == F.col("_candidate_group")
    return (
        pairs.withColumn(
            "distance", F.levenshtein(probe_col, candidate_col, MAX_EDIT_DISTANCE)
        )
        .filter(same_group & (F.col("distance") >= 0))
        .drop("_block", "_probe_group", "_candidate_group")
        .distinct()
    )


def _generate_candidate_pairs(
    probes: DataFrame, candidates: DataFrame, num_segments: int, crowded_block: int
) -> DataFrame:
    """Refine both sides' blocks and join on them, recursively splitting oversized blocks."""
    layouts = _layouts(num_segments)
    probes = _refine_blocks(probes, num_segments, layouts)
    unshifted_layouts = [
        layout for layout in layouts if layout.first_growth == layout.second_growth == 0
    ]
    candidates = _refine_blocks(candidates, num_segments, unshifted_layouts)
    oversized_blocks = materialize(
        candidates.filter(F.length("_rest") > MAX_EDIT_DISTANCE)
        .groupBy("_block")
        .count()
        .filter(F.col("count") > crowded_block)
    )
    if oversized_blocks.isEmpty():
        return _join_on_block(probes, candidates)

    small_block_candidates = candidates.join(oversized_blocks, "_block", "left_anti")
    probes_to_refine = materialize(probes.join(oversized_blocks, "_block", "left_semi"))
    probed_blocks = probes_to_refine.select("_block").distinct()
    candidates_to_refine = materialize(
        skew_aware_join(candidates, probed_blocks, "_block", "left_semi")
    )
    refined_pairs = _generate_candidate_pairs(
        probes_to_refine, candidates_to_refine, SEGMENTS, crowded_block
    )
    return _join_on_block(probes, small_block_candidates).unionByName(refined_pairs)


def _join_on_block(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark's size estimates ignore the explode, so a broadcast is unsafe.
    return probes.drop("_rest").join(candidates.drop("_rest").hint("merge"), "_block")


def _layouts(num_segments: int) -> list[_GapLayout]:
    """List the gap layouts for two edits. Adjacent segments form one gap that can contain both."""
    layouts = []
    for first, second in combinations(range(num_segments), 2):
        if second == first + 1:
            bounds = first, first, first, second + 1
            length_deltas = product(
                [0], range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
            )
        else:
            bounds = first, first + 1, second, second + 1
            length_deltas = product((-1, 0, 1), repeat=2)
        layouts += [_GapLayout(*bounds, *deltas) for deltas in length_deltas]
    return layouts


def _refine_blocks(
    df: DataFrame, num_segments: int, layouts: list[_GapLayout]
) -> DataFrame:
    """Explode by layout, hashing unchanged segments into ``_block`` with the gaps as ``_rest``."""
    layouts_sql = ", ".join(f"array{tuple(layout)}" for layout in layouts)
    *bounds, first_delta, second_delta = (F.col("_layout")[index] for index in range(6))
    total_delta = first_delta + second_delta
    candidate_length = F.length("_rest") - total_delta
    split_offsets = {
        f"_cut{index}": F.floor(bound * candidate_length / num_segments).cast("int")
        + shift
        for index, (bound, shift) in enumerate(
            zip(bounds, (0, first_delta, first_delta, total_delta))
        )
    }
    a, b, c, d = map(F.col, split_offsets)

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("_rest", start + 1, end - start)

    unchanged_segments = (
        slice_text(F.lit(0), a),
        slice_text(b, c),
        slice_text(d, F.length("_rest")),
    )
    block_key = F.xxhash64("_block", candidate_length, *bounds, *unchanged_segments)
    return (
        df.withColumn("_layout", F.explode(F.expr(f"array({layouts_sql})")))
        .withColumns(split_offsets)
        .filter((candidate_length >= 0) & (a <= b) & (c <= d))
        .withColumns(
            {"_block": block_key, "_rest": F.concat(slice_text(a, b), slice_text(c, d))}
        )
        .select(*df.columns)
    )
