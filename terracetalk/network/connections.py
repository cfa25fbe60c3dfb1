"""Connected components and shortest paths in the co-mention graph."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.tags import TEAM
from terracetalk.network.graph import (
    PAIR_COLUMNS,
    CoMentionGraph,
    to_directed_edges,
    tweet_union_count,
)
from terracetalk.operators.components import connected_components
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import store

# A tie is strong if the Jaccard similarity of its entities' tweets is at least 1 / this value.
STRONG_TIE_THRESHOLD = 20


def co_mention_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entity's connected component in the graph of strong ties."""
    tables = open_tables(spark, source)
    graph = CoMentionGraph(tables)
    pairs = graph.with_tweet_counts(graph.repeated_pairs())
    strong_ties = pairs.filter(
        STRONG_TIE_THRESHOLD * F.col("shared_tweets") >= tweet_union_count()
    )
    components = connected_components(
        tables.entities.select("entity_id"), strong_ties.select(*PAIR_COLUMNS)
    )
    return components.toDF("entity_id", "component_id", "component_size")


def nearest_team_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Find each entity's nearest team, in hops between entities that share at least two tweets.

    Runs a multi-source breadth-first search from all teams. Ties are broken by the lowest team id.
    Entities that cannot reach a team get nulls.
    """
    tables = open_tables(spark, source)
    edges = to_directed_edges(store(CoMentionGraph(tables).repeated_pairs()))
    teams = tables.entities.filter(F.col("entity_type") == TEAM)
    frontier = teams.select("entity_id", "entity_id", F.lit(0)).toDF(
        "entity_id", "team_id", "hops"
    )
    levels = [frontier]
    while not frontier.isEmpty():
        # In an undirected graph, any visited neighbour is in the current or previous level.
        visited = reduce(DataFrame.unionByName, levels[-2:])
        frontier = store(
            edges.join(frontier, "entity_id")
            .groupBy(F.col("partner").alias("entity_id"))
            .agg(F.min("team_id").alias("team_id"), (F.min("hops") + 1).alias("hops"))
            .join(visited, "entity_id", "left_anti")
        )
        levels.append(frontier)
    reachable = reduce(DataFrame.unionByName, levels)
    return tables.entities.select("entity_id").join(reachable, "entity_id", "left")
