"""Standalone queries for each stage of a league report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from terracetalk.functions.scores import sentiment_trend
from terracetalk.leagues import BUNDESLIGA, CHAMPIONS_LEAGUE, get_league
from terracetalk.operators.entities import get_league_members, filter_by_tags
from terracetalk.operators.lineups import clean_lineup, reconcile
from terracetalk.operators.mentions import (
    avg_confidence,
    get_dated_mentions,
    compute_mention_totals,
)
from terracetalk.operators.ordering import with_position
from terracetalk.operators.scoring import score_hype, with_interest_metrics
from terracetalk.operators.window_totals import HALF_COUNTS, compute_window_totals
from terracetalk.plans.reports import report_order
from terracetalk.schemas import INTEREST_COLUMNS, METRIC_COLUMNS
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.windows import TimeWindow


def compute_tagged_metrics(
    tables: Tables, window: TimeWindow, patterns: Sequence[str]
) -> DataFrame:
    """Compute unsorted counts and sums for each mentioned entity that matches the tag patterns."""
    entities = filter_by_tags(tables.entities, patterns)
    totals = compute_mention_totals(
        get_dated_mentions(tables.about(entities), window), "entity_id"
    )
    enriched = totals.join(entities, "entity_id").withColumn(
        "avg_confidence", avg_confidence()
    )
    return enriched.select(*METRIC_COLUMNS)


def league_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active entities that match each league's tag patterns, with their teams."""
    return get_league_members(open_tables(spark, source).entities)


def league_metrics(
    spark: SparkSession,
    source: Source,
    window: TimeWindow,
    patterns: Sequence[str] = CHAMPIONS_LEAGUE.tag_patterns,
) -> DataFrame:
    """Return each entity's mention, label, tweet and engagement totals and report ``position``."""
    metrics = compute_tagged_metrics(open_tables(spark, source), window, patterns)
    return with_position(metrics, report_order("team_name"))


def single_pattern_metrics(
    spark: SparkSession,
    source: Source,
    window: TimeWindow,
    pattern: str = BUNDESLIGA.tag_patterns[0],
) -> DataFrame:
    """Compute :func:`league_metrics` for a league defined by a single tag pattern."""
    return league_metrics(spark, source, window, [pattern])


def interest_metrics(
    spark: SparkSession,
    source: Source,
    window: TimeWindow,
    patterns: Sequence[str] = CHAMPIONS_LEAGUE.tag_patterns,
) -> DataFrame:
    """Compute each entity's net sentiment, engagement, label percentages and interest rate."""
    metrics = compute_tagged_metrics(open_tables(spark, source), window, patterns)
    return with_interest_metrics(metrics).select(
        "entity_id", "total_mentions", *INTEREST_COLUMNS
    )


def hype_scores(
    spark: SparkSession,
    source: Source,
    window: TimeWindow,
    patterns: Sequence[str] = CHAMPIONS_LEAGUE.tag_patterns,
) -> DataFrame:
    """Compute each entity's hype score from mention recency, sentiment trend and mention volume."""
    tables = open_tables(spark, source)
    totals = compute_window_totals(
        tables.about(filter_by_tags(tables.entities, patterns)), [window]
    )
    return score_hype(totals).select(
        "entity_id", "total_mentions", "recent_mentions", "hype_score"
    )


def half_window_comparison(
    spark: SparkSession, source: Source, window: TimeWindow
) -> DataFrame:
    """Compute each mentioned entity's half-window counts and sentiment trend."""
    totals = compute_window_totals(open_tables(spark, source), [window])
    return totals.select(
        "entity_id", *HALF_COUNTS, sentiment_trend().alias("sentiment_trend")
    )


def apply_lineup(
    spark: SparkSession,
    source: Source,
    window: TimeWindow,
    league: str = CHAMPIONS_LEAGUE.name,
) -> DataFrame:
    """Filter mentioned entities by a league's lineup, assigning lineup team and report position."""
    tables = open_tables(spark, source)
    metrics = compute_tagged_metrics(tables, window, get_league(league).tag_patterns)
    output_columns = [
        "team_name",
        "entity_id",
        "entity_name",
        "entity_type",
        "total_mentions",
    ]
    rows = metrics.select(*output_columns, metrics.team_name.alias("tag_team"))
    reconciled = reconcile(rows, clean_lineup(tables.lineups), league)
    return with_position(reconciled, report_order()).drop("tag_team")
