"""Detect duplicate teams and people, whose mentions are split across several entity ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.tags import derive_team_name
from terracetalk.functions.text import name_key
from terracetalk.operators.components import connected_components
from terracetalk.operators.entities import get_named_entities
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.mentions import (
    cross_entity_aggregates,
    get_dated_mentions,
    aggregate_per_tweet,
)
from terracetalk.operators.near_matches import find_near_matches
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import materialize
from terracetalk.windows import TimeWindow


def duplicate_entity_metrics(
    spark: SparkSession, source: Source, window: TimeWindow
) -> DataFrame:
    """Return combined mention counts in ``window`` for each name shared by several entities."""
    tables = open_tables(spark, source)
    entities = get_named_entities(tables.entities)
    dup_names = (
        entities.groupBy("name_key")
        .agg(
            F.min("entity_id").alias("canonical_id"), F.count("*").alias("entity_count")
        )
        .filter(F.col("entity_count") > 1)
    )
    dup_tables = tables.about(
        skew_aware_join(entities, dup_names, "name_key"), "canonical_id"
    )
    totals = (
        aggregate_per_tweet(
            get_dated_mentions(dup_tables, window), "canonical_id", "entity_id"
        )
        .groupBy("canonical_id")
        .agg(*cross_entity_aggregates())
        .withColumnRenamed("entity_count", "mentioned_entities")
    )
    count_columns = [
        "mentioned_entities",
        "total_mentions",
        "positive_mentions",
        "negative_mentions",
        "tweet_count",
    ]
    joined = dup_names.join(totals, "canonical_id", "left")
    return joined.select(*dup_names.columns, *count_columns).fillna(0, count_columns)


def duplicate_entity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster likely duplicates as connected components of fuzzy name matches within a team.

    Entities with identical keys are linked to the lowest id among them, and only that entity is
    fuzzy-matched, so the cost of a heavily duplicated name stays linear in its row count.
    """
    tables = open_tables(spark, source)
    keys = ["team_key", "name_key"]
    entities = materialize(
        tables.entities.select(
            "entity_id",
            name_key(derive_team_name()).alias("team_key"),
            name_key("entity_name").alias("name_key"),
        )
    )
    matchable = entities.filter((F.col("team_key") != "") & (F.col("name_key") != ""))
    names = matchable.groupBy(*keys).agg(F.min("entity_id").alias("first_id"))
    candidates = names.toDF("team_key", "other_key", "other_id")
    exact_matches = skew_aware_join(matchable, names, keys).select(
        "entity_id", "first_id"
    )
    fuzzy_matches = find_near_matches(
        names, "name_key", candidates, "other_key", within="team_key"
    )
    edges = exact_matches.union(fuzzy_matches.select("first_id", "other_id"))
    clusters = connected_components(entities.select("entity_id"), edges)
    return clusters.toDF("entity_id", "canonical_id", "cluster_size")
