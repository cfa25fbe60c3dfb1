"""Detection and summaries of zero-activity rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from terracetalk.operators.ordering import top_n_per_group
from terracetalk.operators.scoring import numeric_counts
from terracetalk.storage.scratch import materialize

# Audit line template and the maximum number of affected teams it lists.
AUDIT_LINE_FORMAT = "%s: %s rows | zero-rows: %s"
MAX_LISTED_TEAMS = 10

# Log2 of the theta sketch capacity. The distinct count is exact below 2**bits teams.
TEAM_SKETCH_BITS = 16

OK = "OK"
WARNING = "WARNING"
FAILED = "FAILED"


def zero_activity_flag(rows: DataFrame) -> Column:
    """Flag rows whose count columns sum to 0. Always false if there are no count columns."""
    counts = list(numeric_counts(rows).values())
    return sum(counts[1:], start=counts[0]) == 0 if counts else F.lit(False)


def summarise_activity(
    rows: DataFrame,
    label_col: str,
    order: Sequence[Column | str],
    team_col: str = "team_name",
) -> DataFrame:
    """Compute ``row_count``, ``team_count``, ``zero_rows`` and ``zero_teams`` per ``label_col``.

    ``zero_teams`` is an array of the first teams with a zero-activity row, ascending by ``order``.
    """
    team_name = F.col(team_col) if team_col in rows.columns else F.lit(None)
    per_team = materialize(
        rows.withColumn("is_zero", zero_activity_flag(rows))
        .groupBy(label_col, team_name.cast("string").alias("team"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_zero").alias("zero_rows"),
            F.min(F.when(F.col("is_zero"), F.struct(*order))).alias("first_zero"),
        )
    )
    totals = per_team.groupBy(label_col).agg(
        F.sum("row_count").alias("row_count"),
        F.count("team").alias("team_count"),
        F.sum("zero_rows").alias("zero_rows"),
    )
    affected_teams = per_team.filter(
        F.col("team").isNotNull() & (F.col("zero_rows") > 0)
    )
    sorted_teams = F.sort_array(F.collect_list(F.struct("position", "team")))["team"]
    listed_teams = (
        top_n_per_group(affected_teams, [label_col], ["first_zero"], MAX_LISTED_TEAMS)
        .groupBy(label_col)
        .agg(sorted_teams.alias("zero_teams"))
    )
    return _fill_summary_nulls(totals.join(listed_teams, label_col, "left"))


class ObservedActivity:
    """Collects activity metrics for the dataset ``name`` during an action on :attr:`rows`."""

    def __init__(
        self, rows: DataFrame, name: str, order: Sequence[Column | str]
    ) -> None:
        self._plain = rows
        self._name = name
        self._order = order
        self._observation = Observation()
        team_hash = F.when(F.col("team_name").isNotNull(), F.xxhash64("team_name"))
        self.rows = rows.observe(
            self._observation,
            F.count("*").alias("row_count"),
            F.theta_sketch_estimate(
                F.theta_sketch_agg(team_hash, TEAM_SKETCH_BITS)
            ).alias("team_count"),
            F.count_if(zero_activity_flag(rows)).alias("zero_rows"),
        )

    def summary(self) -> dict[str, int | str]:
        """Return the exact ``row_count``, ``team_count``, ``zero_rows`` and audit ``line``.

        Call this after the action. It triggers another job only to list the teams with
        zero-activity rows, or if the sketch has reached capacity.
        """
        counts = self._observation.get
        if counts["zero_rows"] == 0 and counts["team_count"] < 2**TEAM_SKETCH_BITS:
            return counts | {
                "line": AUDIT_LINE_FORMAT % (self._name, counts["row_count"], 0)
            }
        labelled = self._plain.withColumn("label", F.lit(self._name))
        summary = summarise_activity(labelled, "label", self._order)
        return (
            summary.select(*counts, format_audit_line("label").alias("line"))
            .first()
            .asDict()
        )


def fill_missing_labels(summary: DataFrame, labels: DataFrame) -> DataFrame:
    """Add zero-filled summary rows for ``labels`` that had no input rows."""
    return _fill_summary_nulls(labels.join(summary, labels.columns, "left"))


def format_audit_line(label_col: str) -> Column:
    """Format a summary row as one line, with an ellipsis if zero rows outnumber listed teams."""
    listed_count = F.size("zero_teams")
    ellipsis = F.when(F.col("zero_rows") > listed_count, "…").otherwise("")
    team_list = F.format_string("(%s%s)", F.array_join("zero_teams", ", "), ellipsis)
    counts = F.format_string(AUDIT_LINE_FORMAT, label_col, "row_count", "zero_rows")
    return F.concat_ws(" ", counts, F.when(listed_count > 0, team_list))


def report_status() -> Column:
    """Return ``WARNING`` for an empty report and ``OK`` otherwise."""
    return F.when(F.col("row_count") == 0, WARNING).otherwise(OK)


def _fill_summary_nulls(summary: DataFrame) -> DataFrame:
    filled = summary.fillna(0, ["row_count", "team_count", "zero_rows"])
    return filled.withColumn("zero_teams", F.coalesce("zero_teams", F.array()))
