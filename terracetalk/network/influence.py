"""Weighted PageRank on the co-mention graph.

The graph is undirected, so the eigenvalues of a PageRank step are real and Chebyshev acceleration
applies (Golub and Varga, 1961). It needs less than a third of the steps of plain power iteration.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.network.graph import CoMentionGraph, to_directed_edges
from terracetalk.operators.joins import skew_aware_join
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import IterationCheckpoint, materialize

DAMPING = 0.85
STEPS_PER_CHECK = 4


def co_mention_influence(
    spark: SparkSession, source: Source, tolerance: float = 1e-3
) -> DataFrame:
    """Return each entity's PageRank in the co-mention graph, scaled to a mean of 1."""
    return compute_page_rank(CoMentionGraph(open_tables(spark, source)), tolerance)


def compute_page_rank(graph: CoMentionGraph, tolerance: float) -> DataFrame:
    """Compute each entity's ``partners`` and its ``influence`` within a relative ``tolerance``."""
    edges = to_directed_edges(materialize(graph.narrow_pairs()))
    weights = edges.select("entity_id", "weight")
    if graph.wide is not None:
        weights = weights.union(graph.wide.select("entity_id", F.col("width") - 1))
    nodes = materialize(
        weights.groupBy("entity_id").agg(F.sum("weight").alias("strength"))
    )

    # Undamped PageRank is proportional to strength (weighted degree), so initialise from that.
    (mean_strength,) = nodes.agg(F.coalesce(F.avg("strength"), F.lit(1.0))).first()
    initial_rank = 1 - DAMPING + DAMPING * F.col("strength") / mean_strength
    ranks = nodes.withColumns({"influence": initial_rank, "previous": initial_rank})
    # Zero-weight self-loops carry each node's state forward, so a step reads the ranks only once.
    edges_with_loops = edges.union(nodes.select("entity_id", "entity_id", F.lit(0)))

    checkpoint = IterationCheckpoint(nodes.sparkSession)
    step_weights = _chebyshev_weights()
    while True:
        for step, step_weight in enumerate(islice(step_weights, STEPS_PER_CHECK), 1):
            ranks = _step(ranks, edges_with_loops, graph.wide, step_weight)
            # With wide tweets a step reads the ranks three times, so checkpoint every step.
            if step == STEPS_PER_CHECK or graph.wide is not None:
                ranks = checkpoint.replace(ranks)
        if _error_bound(ranks) <= tolerance:
            influence = ranks.select("entity_id", F.col("plain").alias("influence"))
            return graph.partner_counts(edges).join(influence, "entity_id")


def _chebyshev_weights() -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - DAMPING**2 * weight / 4)
        yield weight


def _step(
    ranks: DataFrame,
    edges_with_loops: DataFrame,
    wide_appearances: DataFrame | None,
    step_weight: float,
) -> DataFrame:
    """Run one ``plain`` PageRank step, then extrapolate using the ranks from two steps earlier."""
    contribution = F.col("influence") / F.col("strength")
    state_cols = ("strength", "influence", "previous")
    messages = skew_aware_join(edges_with_loops, ranks, "entity_id").select(
        F.col("partner").alias("entity_id"),
        (F.col("weight") * contribution).alias("inflow"),
        *(F.when(F.col("weight") == 0, F.col(name)).alias(name) for name in state_cols),
    )
    if wide_appearances is not None:
        # In a wide tweet, each entity receives the sum of all contributions minus its own.
        contributions = wide_appearances.join(ranks, "entity_id").select(
            "tweet_id", "entity_id", contribution.alias("own")
        )
        tweet_totals = contributions.groupBy("tweet_id").agg(F.sum("own").alias("pool"))
        wide_messages = skew_aware_join(contributions, tweet_totals, "tweet_id").select(
            "entity_id", (F.col("pool") - F.col("own")).alias("inflow")
        )
        messages = messages.unionByName(wide_messages, allowMissingColumns=True)
    plain_rank = 1 - DAMPING + DAMPING * F.sum("inflow")
    return messages.groupBy("entity_id").agg(
        F.max("strength").alias("strength"),
        (step_weight * plain_rank + (1 - step_weight) * F.max("previous")).alias(
            "influence"
        ),
        F.max("influence").alias("previous"),
        plain_rank.alias("plain"),
    )


def _error_bound(ranks: DataFrame) -> float:
    """Return an upper bound on the relative error of every ``plain`` value.

    A residual of at most ``e * (1 - DAMPING)`` bounds the error by ``e`` times the true value, and
    a residual of at most ``e * (1 - DAMPING) * strength`` bounds it by ``e * strength``. With
    strength scaled to stay below influence, the combined bound suits low-degree nodes and hubs.
    """
    (scale,) = ranks.agg(F.min(F.col("plain") / F.col("strength"))).first()
    if scale is None:
        return 0.0
    normaliser = (1 - DAMPING) * (1 + scale * F.col("strength"))
    (max_residual,) = ranks.agg(
        F.max(F.abs(F.col("plain") - F.col("previous")) / normaliser)
    ).first()
    return 2 * max_residual / (1 - max_residual) if max_residual < 1 else float("inf")
