"""Pre-game, live and post-game snapshots of watchlist entities."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.operators.ordering import with_position
from terracetalk.sources.literals import create_literal_df
from terracetalk.sources.tables import Source, open_tables
from terracetalk.windows import as_utc

# The ids of the entities shown in the demo.
DEMO_ENTITY_IDS = (3191, 1238, 19704, 19705, 19703, 762, 3476, 825, 841)

IDENTITY_COLUMNS = ("entity_id", "entity_name", "entity_type", "entity_sport")
PRE_GAME_COLUMNS = (*IDENTITY_COLUMNS, "geo_country", "geo_state", "geo_city", "tag")

# The metric columns of the live and post-game schema, with their data types.
LIVE_METRICS = {
    "mentions_count": "int",
    "posts_count": "int",
    "engagement_total": "bigint",
    "avg_sentiment": "double",
}


def generated_at(as_of: datetime | None = None) -> Column:
    """Return the snapshot timestamp column: ``as_of`` if given, otherwise the current time."""
    timestamp = F.current_timestamp() if as_of is None else F.lit(as_utc(as_of))
    return timestamp.alias("demo_generated_at")


def build_snapshot(
    entities: DataFrame,
    entity_ids: Sequence[int],
    columns: Sequence[Column | str],
    as_of: datetime | None = None,
) -> DataFrame:
    """Select ``columns`` for the given entities, timestamped and numbered by type and name.

    Unknown ids are skipped, and duplicate ids produce duplicate rows.
    """
    ids_df = create_literal_df(entities.sparkSession, zip(entity_ids), "entity_id long")
    # The filter is redundant with the join, but enables predicate pushdown.
    matched = entities.filter(F.col("entity_id").isin(*entity_ids)).join(
        ids_df, "entity_id"
    )
    sort_keys = [
        F.asc_nulls_last("entity_type"),
        F.asc_nulls_last("entity_name"),
        "entity_id",
    ]
    return with_position(matched.select(*columns, generated_at(as_of)), sort_keys)


def pre_game_snapshot(
    spark: SparkSession,
    source: Source,
    entity_ids: Sequence[int] = DEMO_ENTITY_IDS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the given entities' attributes and geography, timestamped ``as_of`` (default: now)."""
    return build_snapshot(
        open_tables(spark, source).entities, entity_ids, PRE_GAME_COLUMNS, as_of
    )


def live_post_snapshot(
    spark: SparkSession,
    source: Source,
    entity_ids: Sequence[int] = DEMO_ENTITY_IDS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the given entities in the live schema, with zeros as placeholder metrics.

    :func:`terracetalk.insights.games.game_phase_metrics` computes the actual values.
    """
    placeholders = (
        F.lit(0).cast(dtype).alias(name) for name, dtype in LIVE_METRICS.items()
    )
    columns = [*IDENTITY_COLUMNS, "geo_country", "tag", *placeholders]
    return build_snapshot(
        open_tables(spark, source).entities, entity_ids, columns, as_of
    )


def watchlist_snapshots(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Build pre-game snapshots for all games: one row per watchlist entry with a known entity."""
    tables = open_tables(spark, source)
    enriched = tables.watchlists.join(tables.entities, "entity_id")
    return enriched.select(
        "game_id", "kickoff_at", *PRE_GAME_COLUMNS, generated_at(as_of)
    )
