"""Score, reconcile and audit count sheets from external sources.

Counts arrive as strings and may be malformed, and the rows have no entity type.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.operators.activity import format_audit_line, summarise_activity
from terracetalk.operators.lineups import clean_lineup, match_lineup
from terracetalk.operators.scoring import with_hype_score, with_interest_metrics
from terracetalk.schemas import ACTIVITY_COUNTS, INTEREST_COLUMNS
from terracetalk.sources.tables import Source, open_tables
from terracetalk.windows import TimeWindow


def sheet_interest_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sheet row's parsed counts and interest scores."""
    scored = with_interest_metrics(open_tables(spark, source).sheets)
    return scored.select("row_id", *ACTIVITY_COUNTS, *INTEREST_COLUMNS)


def sheet_hype_scores(
    spark: SparkSession, source: Source, window: TimeWindow
) -> DataFrame:
    """Score each sheet row's hype from its own total and its entity's mentions in ``window``."""
    tables = open_tables(spark, source)
    scored = with_hype_score(tables.sheets, tables, window)
    return scored.select("row_id", "entity_id", "recent_mentions", "hype_score")


def untyped_lineup_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sheet rows that match a player or team in their league's lineup."""
    tables = open_tables(spark, source)
    matched = match_lineup(tables.sheets, clean_lineup(tables.lineups))
    return matched.select("row_id", "sheet", "team_name", "entity_name", "matched_by")


def zero_activity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sheet's zero-activity row count, the first affected teams and a summary line."""
    return summarise_activity(
        open_tables(spark, source).sheets, "sheet", ["row_id"]
    ).select(
        "sheet",
        "row_count",
        "zero_rows",
        F.array_join("zero_teams", ", ").alias("zero_teams"),
        format_audit_line("sheet").alias("line"),
    )
