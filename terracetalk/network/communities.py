"""Louvain community detection on the co-mention graph (Blondel et al., 2008).

Each node moves to the neighbouring community with the highest modularity gain. Communities are then
collapsed into single nodes, and the process repeats on the coarsened graph. Nodes move in parallel,
with two guards against oscillation: a singleton only joins a larger community, and a hash-selected
fraction of the other nodes is skipped in each sweep. The result is deterministic across runs.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.network.graph import CoMentionGraph, to_directed_edges
from terracetalk.operators.joins import skew_aware_join
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import IterationCheckpoint, store

SKIP_NODE_MODULUS = 5


def co_mention_communities(
    spark: SparkSession, source: Source, tolerance: float = 1e-4
) -> DataFrame:
    """Assign a community to each entity that shares at least two tweets with another entity.

    Sweeps and coarsening levels both stop once their modularity gain is at most ``tolerance``.
    """
    pairs = store(CoMentionGraph(open_tables(spark, source)).repeated_pairs())
    edges = to_directed_edges(pairs).toDF("node", "partner", "weight")
    members = _run_louvain(edges, tolerance)
    communities = members.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    return skew_aware_join(members, communities, "community").select(
        F.col("node").alias("entity_id"), "degree", "community_id", "community_size"
    )


def _run_louvain(edges: DataFrame, tolerance: float) -> DataFrame:
    """Return each ``node`` with its weighted ``degree`` and final ``community``."""
    edge_checkpoint = IterationCheckpoint(edges.sparkSession)
    member_checkpoint = IterationCheckpoint(edges.sparkSession)
    nodes = members = _init_singleton_communities(edges)
    (total_degree,) = nodes.agg(F.coalesce(F.sum("degree"), F.lit(1))).first()
    sweep_counter = count()
    while True:
        nodes, gain = _optimise_modularity(
            nodes, edges, total_degree, sweep_counter, tolerance
        )
        if gain <= tolerance:
            return members
        members = member_checkpoint.replace(
            members.join(nodes.toDF("community", "moved_to"), "community").select(
                "node", "degree", F.col("moved_to").alias("community")
            )
        )
        edges = edge_checkpoint.replace(_coarsen_graph(edges, nodes))
        nodes = _init_singleton_communities(edges)


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    """Assign each node to its own community."""
    nodes = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    return store(nodes.withColumn("community", F.col("node")))


def _optimise_modularity(
    nodes: DataFrame,
    edges: DataFrame,
    total_degree: int,
    sweep_counter: Iterator[int],
    tolerance: float,
) -> tuple[DataFrame, float]:
    """Sweep until convergence and return each ``node``'s best community and the modularity gain.

    Each sweep scores the assignment it starts from, so the last one is only a convergence check.
    """
    checkpoint = IterationCheckpoint(edges.sparkSession)
    scores = []
    nodes = nodes.withColumn("home", F.col("community"))
    while len(scores) < 2 or scores[-1] - scores[-2] > tolerance:
        nodes = checkpoint.replace(
            _move_nodes(nodes, edges, total_degree, next(sweep_counter))
        )
        degree_volume_product = F.col("degree").cast("decimal(19, 0)") * F.col(
            "home_volume"
        )
        internal_weight, squared_volume_sum = nodes.agg(
            *map(F.zeroifnull, (F.sum("hold"), F.sum(degree_volume_product)))
        ).first()
        scores.append(
            internal_weight / total_degree - int(squared_volume_sum) / total_degree**2
        )
    best_community = F.col("home" if scores[-1] >= scores[-2] else "former_home").alias(
        "community"
    )
    return nodes.select("node", best_community), max(scores[-2:]) - scores[0]


def _move_nodes(
    nodes: DataFrame, edges: DataFrame, total_degree: int, sweep: int
) -> DataFrame:
    """Run one sweep to choose each node's next ``community``.

    ``home`` is the node's current community and ``hold`` is its edge weight to the other members.
    """
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    nodes_with_volume = skew_aware_join(nodes, volumes, "community")
    # A node may join the community of any neighbour, or stay in its own.
    candidate_communities = (
        edges.filter(F.col("node") != F.col("partner"))
        .join(
            nodes_with_volume.select(
                F.col("node").alias("partner"), "community", "volume"
            ),
            "partner",
        )
        .unionByName(
            nodes_with_volume.withColumn("weight", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("node", "community", "volume")
        .agg(F.sum("weight").alias("pull"))
    )
    assignments = nodes_with_volume.select(
        "node", "degree", "home", "community", "volume"
    )
    assignments = assignments.toDF(
        "node", "degree", "former_home", "home", "home_volume"
    )
    candidate_moves = skew_aware_join(candidate_communities, assignments, "node")

    degree = F.col("degree")
    volume = F.col("volume")
    community = F.col("community")
    is_current = community == F.col("home")
    # Break ties by hash. With ids, all nodes in a chain would move in the same direction and only
    # one pair would merge.
    tiebreaker = F.xxhash64(community)
    is_larger = (volume > degree) | (
        (volume == degree) & (tiebreaker > F.xxhash64("home"))
    )
    is_active = F.pmod(F.xxhash64("node", F.lit(sweep)), SKIP_NODE_MODULUS) != 0
    is_allowed = is_current | F.when(
        F.col("home_volume") == degree, is_larger
    ).otherwise(is_active)
    gain = F.col("pull") - degree / total_degree * F.when(
        is_current, volume - degree
    ).otherwise(volume)
    best_community = F.max_by(community, F.struct(gain, is_current, tiebreaker)).alias(
        "community"
    )
    internal_weight = F.sum(F.when(is_current, F.col("pull"))).alias("hold")
    return (
        candidate_moves.filter(is_allowed)
        .groupBy(*assignments.columns)
        .agg(best_community, internal_weight)
    )


def _coarsen_graph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collapse each community into a single node whose internal edges become a self-loop."""
    communities = nodes.select("node", "community")
    return (
        edges.join(communities.toDF("node", "from"), "node")
        .join(communities.toDF("partner", "to"), "partner")
        .groupBy("from", "to")
        .agg(F.sum("weight"))
        .toDF("node", "partner", "weight")
    )
