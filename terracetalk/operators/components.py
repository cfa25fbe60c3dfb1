"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count grows with the logarithm of a component's size, not with its diameter. Each
step aggregates a minimum per node and joins it back, so a hub's neighbours are never collected in
one task and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracetalk.operators.joins import skew_aware_join
from terracetalk.storage.scratch import IterationCheckpoint


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node id) and the component ``size``.

    ``nodes`` has one column of distinct ids. ``edges`` has two id columns and is undirected.
    """
    roots = find_component_roots(edges)
    labelled = (
        nodes.toDF("node")
        .join(roots, "node", "left")
        .select("node", F.coalesce("root", "node").alias("component"))
    )
    leaf_counts = roots.groupBy(F.col("root").alias("component")).count()
    with_counts = skew_aware_join(labelled, leaf_counts, "component", "left")
    return with_counts.select(
        "node", "component", (F.zeroifnull("count") + 1).alias("size")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component."""
    non_loop_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    checkpoint = IterationCheckpoint(edges.sparkSession)
    stars = checkpoint.replace(
        non_loop_edges.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(stars):
        stars = checkpoint.replace(_small_star(_large_star(stars)))
    return stars.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = skew_aware_join(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    child = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_aware_join(edges, min_neighbours, "high")
    return joined.select(child.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
