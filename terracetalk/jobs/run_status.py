"""Record the status of a daily run as machine-readable JSON and human-readable Markdown."""

import json
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.operators.activity import FAILED, OK, WARNING
from terracetalk.storage.files import Folder

# Step name recorded when a run fails before report generation starts.
CONNECT = "db_connect"

_STORED_COLUMNS = """
    run_id string, started_at timestamp, db_connected boolean,
    steps map<string, struct<status: string, rows: long, seconds: double, error: string>>
"""


@dataclass(frozen=True)
class Outcome:
    """The result of one step. ``kept`` is true if it reused the output of an earlier attempt."""

    status: str
    rows: int = 0
    teams: int = 0
    zero_rows: int = 0
    seconds: float = 0.0
    line: str | None = None
    kept: bool = False
    error: str | None = None

    @classmethod
    def failure(cls, error: Exception) -> "Outcome":
        return cls(FAILED, error=str(error) or repr(error))


@dataclass
class DailyRun:
    """The state of a daily run: each step's outcome and the DataFrames of completed reports."""

    run_id: str
    cutoff_hour: int
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    db_connected: bool = False
    outcomes: dict[str, Outcome] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def status(self) -> str:
        """The most severe step status, or ``FAILED`` if no steps were recorded."""
        statuses = {outcome.status for outcome in self.outcomes.values()}
        if FAILED in statuses or not statuses:
            return FAILED
        return WARNING if WARNING in statuses else OK

    @property
    def summary(self) -> list[str]:
        """One summary line per completed report."""
        return [
            outcome.line for _, outcome in sorted(self.outcomes.items()) if outcome.line
        ]

    def to_json(self) -> str:
        record = {
            "run_id": self.run_id,
            "cutoff_hour": self.cutoff_hour,
            "started_at": self.started_at.isoformat(),
            "seconds": round((datetime.now(UTC) - self.started_at).total_seconds(), 3),
            "db_connected": self.db_connected,
            "status": self.status,
            "steps": {
                name: asdict(outcome) for name, outcome in sorted(self.outcomes.items())
            },
        }
        return json.dumps(record, indent=2, ensure_ascii=False)

    def to_markdown(self) -> str:
        lines = [
            f"# Run {self.run_id}: {self.status}\n",
            f"Started at {self.started_at:%Y-%m-%d %H:%M:%S} UTC.\n",
            "| Step | Status | Rows | Seconds | Error |",
            "| --- | --- | ---: | ---: | --- |",
        ]
        for name, step in sorted(self.outcomes.items()):
            error = (step.error or "").strip().partition("\n")[0].replace("|", "\\|")
            lines.append(
                f"| {name} | {step.status} | {step.rows} | {step.seconds:.3f} | {error} |"
            )
        return "\n".join(lines) + "\n"

    def write_status(self, folder: Folder) -> None:
        """Write ``run_status_{run_id}``, archiving any previous status as ``earlier_status_...``."""
        for suffix, text in ((".json", self.to_json()), (".md", self.to_markdown())):
            name = f"run_status_{self.run_id}{suffix}"
            if folder.exists(name):
                folder.rename(
                    name, folder.free_name(f"earlier_status_{self.run_id}", suffix)
                )
            folder.write_text(name, text)


def read_run_statuses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest status of each daily run in ``output_dir``, with one row per run and step."""
    runs = spark.read.json(
        f"{output_dir}/run_status_*.json", _STORED_COLUMNS, multiLine=True
    )
    steps = F.posexplode(F.sort_array(F.map_entries("steps"))).alias("index", "step")
    outcome = F.col("step.value")
    return runs.select("*", steps).select(
        "run_id",
        F.col("step.key").alias("step"),
        (F.col("index") + 1).alias("step_no"),
        "started_at",
        "db_connected",
        (outcome["status"] != FAILED).alias("ok"),
        outcome["rows"].alias("row_count"),
        outcome["seconds"].alias("seconds"),
        F.coalesce(outcome["error"], F.lit("")).alias("error"),
    )
