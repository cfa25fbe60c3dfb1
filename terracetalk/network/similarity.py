"""Neighbourhood similarity of entities in the co-mention graph, e.g. to find squad mates.

An entity's *neighbourhood* is the set of entities it is co-mentioned with. Candidate pairs are
generated by prefix filtering (Xiao et al., 2008): sufficiently similar neighbourhoods must share
one of their rarest members. This avoids generating pairs from hubs, with no false negatives.

Entities in wide tweets are never expanded per neighbourhood. They stay grouped by class, and each
class is one *part* of a neighbourhood, weighted by how many of its members are neighbours.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.network.graph import (
    WIDE_TWEET_THRESHOLD,
    CoMentionGraph,
    WideClasses,
    to_directed_edges,
)
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.ordering import with_rank
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import materialize


def approx_similar_entities(
    spark: SparkSession,
    source: Source,
    min_jaccard: Fraction = Fraction(1, 2),
    min_neighbours: int = 5,
    chunk_size: int = 1024,
    wide_tweet: int = WIDE_TWEET_THRESHOLD,
) -> DataFrame:
    """Return entity pairs whose neighbourhood Jaccard similarity is at least ``min_jaccard``."""

    def meets_threshold(intersection_size: Column, union_size: Column) -> Column:
        return (
            min_jaccard.denominator * intersection_size
            >= min_jaccard.numerator * union_size
        )

    graph = CoMentionGraph(open_tables(spark, source), wide_tweet)
    edges = to_directed_edges(materialize(graph.narrow_pairs()))
    classes = None if graph.wide is None else graph.wide_classes()
    if classes is not None:
        edges = materialize(classes.further(edges))
    neighbourhoods = materialize(
        _with_neighbourhood_sizes(
            _build_neighbourhood_parts(edges, classes), min_neighbours
        )
    )
    smaller, larger = (
        neighbourhoods.select("entity_id", "part", "size", "rest").toDF(
            side, "part", f"{side}_size", f"{side}_rest"
        )
        for side in ("small", "large")
    )
    total_size = F.col("small_size") + F.col("large_size")

    # Positional filter: both sides need enough members from their rarest common one onwards.
    max_overlap = F.least("small_rest", "large_rest")
    candidates = (
        smaller.filter(
            meets_threshold(
                F.col("small_rest"), 2 * F.col("small_size") - F.col("small_rest")
            )
        )
        .join(
            larger.filter(meets_threshold(F.col("large_rest"), F.col("large_size"))),
            "part",
        )
        .filter(F.array("small_size", "small") < F.array("large_size", "large"))
        .filter(meets_threshold(max_overlap, total_size - max_overlap))
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )
    common_count = F.col("common_partners")
    if classes is None:
        overlaps = _count_common_neighbours(candidates, neighbourhoods, chunk_size)
    else:
        candidates = materialize(candidates)
        explicit_neighbours = skew_aware_join(
            edges, neighbourhoods.select("entity_id", "size").distinct(), "entity_id"
        )
        explicit_neighbours = explicit_neighbours.withColumnRenamed("partner", "part")
        overlaps = _count_common_neighbours(candidates, explicit_neighbours, chunk_size)
        overlaps = overlaps.unionByName(
            _count_common_in_classes(candidates, neighbourhoods, edges)
        )
    return (
        overlaps.groupBy(*candidates.columns)
        .agg(F.sum(common_count).alias("common_partners"))
        .filter(meets_threshold(common_count, total_size - common_count))
        .select(
            F.least("small", "large").alias("entity_a"),
            F.greatest("small", "large").alias("entity_b"),
            common_count,
            (common_count / (total_size - common_count)).alias("jaccard"),
        )
    )


def _count_common_neighbours(
    pairs: DataFrame, neighbourhoods: DataFrame, chunk_size: int
) -> DataFrame:
    """Count common neighbours by intersecting arrays, hashed into chunks of about ``chunk_size``.

    The number of chunks is always a power of two, so each chunk of the larger neighbourhood joins
    at most one chunk of the smaller.
    """

    def get_chunk_id(hash_value: Column, size_col: str) -> Column:
        exponent = F.ceil(F.log2(F.ceil(F.col(size_col) / chunk_size)))
        return F.pmod(hash_value, F.pow(F.lit(2), exponent).cast("long"))

    chunk_id = get_chunk_id(F.xxhash64("part"), "size")
    chunks = neighbourhoods.groupBy("entity_id", chunk_id).agg(F.collect_list("part"))
    return (
        pairs.join(chunks.toDF("large", "large_chunk", "large_members"), "large")
        .withColumn("chunk", get_chunk_id(F.col("large_chunk"), "small_size"))
        .join(chunks.toDF("small", "chunk", "small_members"), ["small", "chunk"])
        .withColumn(
            "common_partners",
            F.size(F.array_intersect("small_members", "large_members")),
        )
        .select(*pairs.columns, "common_partners")
    )


def _count_common_in_classes(
    pairs: DataFrame, neighbourhoods: DataFrame, residual_edges: DataFrame
) -> DataFrame:
    """Count common neighbours in classes that at least one neighbourhood fully contains."""
    parts = neighbourhoods.filter("is_class").select(
        "entity_id", "part", "weight", "whole_size"
    )
    small, large = (
        parts.toDF(side, "part", f"{side}_weight", f"{side}_whole")
        for side in ("small", "large")
    )
    common_count = (
        F.when(F.col("small_whole").isNull(), F.col("small_weight"))
        .when(F.col("large_whole").isNull(), F.col("large_weight"))
        .otherwise(F.col("small_weight") + F.col("large_weight") - F.col("small_whole"))
    )
    class_overlaps = (
        pairs.join(small, "small")
        .join(large, ["large", "part"])
        .filter(F.coalesce("small_whole", "large_whole").isNotNull())
        .select(*pairs.columns, common_count.alias("common_partners"))
    )
    # If a residual edge links the pair, each entity was counted in its own class above even though
    # it is not a common neighbour.
    overcount = F.size(F.array_compact(F.array("class", "other")))
    edge_corrections = residual_edges.select("entity_id", "partner", -overcount)
    corrections = pairs.join(
        edge_corrections.toDF("small", "large", "common_partners"), ["small", "large"]
    )
    return class_overlaps.unionByName(corrections)


def _build_neighbourhood_parts(
    edges: DataFrame, classes: WideClasses | None
) -> DataFrame:
    """Return neighbourhood parts with a ``weight``, plus ``whole_size`` for complete classes."""
    if classes is None:
        return edges.select(
            "entity_id", F.col("partner").alias("part"), F.lit(1).alias("weight")
        )
    part = F.coalesce("other", "partner")
    is_class = F.col("other").isNotNull()
    residual_groups = edges.groupBy(
        "entity_id", part.alias("part"), is_class.alias("is_class")
    )
    complete_classes = classes.members.join(classes.meeting, "class").select(
        "entity_id",
        F.col("other").alias("part"),
        F.lit(True).alias("is_class"),
        (F.col("other_size") - (F.col("other") == F.col("class")).cast("int")).alias(
            "weight"
        ),
        F.col("other_size").alias("whole_size"),
    )
    return complete_classes.unionByName(
        residual_groups.agg(F.count("*").alias("weight")), allowMissingColumns=True
    )


def _with_neighbourhood_sizes(parts: DataFrame, min_neighbours: int) -> DataFrame:
    """Add the neighbourhood ``size`` and ``rest``, the number of members at least as frequent."""
    sizes = parts.groupBy("entity_id").agg(F.sum("weight").alias("size"))
    frequencies = parts.groupBy("part").agg(F.count("*").alias("popularity"))
    members = skew_aware_join(parts, frequencies, "part")
    members = skew_aware_join(
        members, sizes.filter(F.col("size") >= min_neighbours), "entity_id"
    )
    ranked = with_rank(members, ["entity_id"], -F.col("popularity"), "rarity", "weight")
    suffix_size = F.col("size") - F.col("rarity") + 1
    return ranked.select(*parts.columns, "size", suffix_size.alias("rest"))
