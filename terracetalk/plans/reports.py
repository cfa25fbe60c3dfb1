"""Build complete league reports: aggregate, score and reconcile with the lineups."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.leagues import LEAGUES, League
from terracetalk.operators.activity import (
    format_audit_line,
    fill_missing_labels,
    report_status,
    summarise_activity,
)
from terracetalk.operators.entities import filter_by_leagues, get_league_members
from terracetalk.operators.lineups import clean_lineup, match_lineup
from terracetalk.operators.mentions import avg_confidence
from terracetalk.operators.scoring import score_hype, with_interest_metrics
from terracetalk.operators.window_totals import compute_window_totals
from terracetalk.schemas import REPORT_COLUMNS, WINDOW_BOUNDS
from terracetalk.sources.literals import create_literal_df
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.windows import CUTOFF_HOUR, WINDOW_KINDS, TimeWindow, daily_cutoff


@dataclass(frozen=True)
class ReportSpec:
    """Specification of a report for one league and one time window."""

    name: str
    league: League
    window: TimeWindow


def build_daily_specs(
    as_of: datetime,
    cutoff_hour: int = CUTOFF_HOUR,
    leagues: Iterable[League] = LEAGUES.values(),
) -> list[ReportSpec]:
    """Build one report spec per league and window kind for a run at ``as_of``."""
    cutoff = daily_cutoff(as_of, cutoff_hour)
    return [
        ReportSpec(f"{league.name}_{kind}", league, build_window(cutoff))
        for league in leagues
        for kind, build_window in WINDOW_KINDS.items()
    ]


def get_distinct_leagues(specs: Iterable[ReportSpec]) -> list[League]:
    """Return the distinct leagues in ``specs``."""
    return list(dict.fromkeys(spec.league for spec in specs))


def build_spec_table(spark: SparkSession, specs: Iterable[ReportSpec]) -> DataFrame:
    """Build a DataFrame with each report's name, league and window bounds."""
    return create_literal_df(
        spark,
        (
            (spec.name, spec.league.name, spec.window.start, spec.window.end)
            for spec in specs
        ),
        "report string, league string, window_start_utc timestamp, window_end_utc timestamp",
    )


def report_order(team_col: str = "tag_team") -> list[Column]:
    """Return ascending sort keys that order a report by team (nulls last), then most mentions.

    Sorting uses the team derived from the tags, so a transfer does not move a player's row.
    """
    return [
        F.col(team_col).isNull(),
        F.col(team_col),
        -F.col("total_mentions"),
        F.col("entity_id"),
    ]


def build_reports(
    tables: Tables, specs: Sequence[ReportSpec], roster: DataFrame
) -> DataFrame:
    """Build reports for a roster from :func:`build_league_roster` in one pass over the mentions.

    A league only filters entities and never changes their metrics, so mentions are aggregated once
    per window and entity. Besides the report columns, the result has each row's ``report`` and the
    ``tag_team`` that :func:`report_order` needs.
    """
    filtered_tables = tables.about(
        filter_by_leagues(tables.entities, get_distinct_leagues(specs))
    )
    totals = compute_window_totals(filtered_tables, (spec.window for spec in specs))
    return assemble_reports(totals, roster, specs).select(
        "report", *REPORT_COLUMNS, "tag_team"
    )


def build_league_roster(
    tables: Tables,
    leagues: Iterable[League] = LEAGUES.values(),
    lineup: DataFrame | None = None,
) -> DataFrame:
    """Return the entities eligible for each league's reports, with teams taken from its lineup.

    ``lineup`` defaults to the cleaned ``lineups`` table.
    """
    members = get_league_members(tables.entities, leagues).withColumn(
        "tag_team", F.col("team_name")
    )
    return match_lineup(
        members, clean_lineup(tables.lineups) if lineup is None else lineup
    )


def score_totals(totals: DataFrame) -> DataFrame:
    """Add the mean confidence and all scores to totals by window and entity."""
    return score_hype(
        with_interest_metrics(totals.withColumn("avg_confidence", avg_confidence()))
    )


def assemble_reports(
    totals: DataFrame, roster: DataFrame, specs: Sequence[ReportSpec]
) -> DataFrame:
    """Score totals by window and entity, and join them to the roster and report specs."""
    return (
        score_totals(totals)
        .join(roster, "entity_id")
        .join(build_spec_table(totals.sparkSession, specs), ["league", *WINDOW_BOUNDS])
    )


def audit_reports(reports: DataFrame, specs: Iterable[ReportSpec]) -> DataFrame:
    """Return one summary row per report in ``specs``, including empty reports."""
    names = build_spec_table(reports.sparkSession, specs).select("report")
    return fill_missing_labels(
        summarise_activity(reports, "report", report_order()), names
    ).select(
        "report",
        "row_count",
        "team_count",
        "zero_rows",
        report_status().alias("status"),
        format_audit_line("report").alias("line"),
    )


def all_reports(
    spark: SparkSession, source: Source, as_of: datetime, cutoff_hour: int = CUTOFF_HOUR
) -> DataFrame:
    """Return a run's four reports as one DataFrame, identified by the ``report`` column."""
    tables = open_tables(spark, source)
    specs = build_daily_specs(as_of, cutoff_hour)
    return build_reports(tables, specs, build_league_roster(tables)).drop("tag_team")


def report_audit(
    spark: SparkSession, source: Source, as_of: datetime, cutoff_hour: int = CUTOFF_HOUR
) -> DataFrame:
    """Count each daily report's rows, teams and zero-activity rows, and flag empty reports."""
    tables = open_tables(spark, source)
    specs = build_daily_specs(as_of, cutoff_hour)
    return audit_reports(
        build_reports(tables, specs, build_league_roster(tables)), specs
    )
