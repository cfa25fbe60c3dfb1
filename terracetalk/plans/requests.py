"""Queries on report requests, each with its own as-of time and parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import latest_cutoff, window_midpoint, window_start
from terracetalk.functions.text import normalize_like_patterns
from terracetalk.operators.entities import get_active_entities
from terracetalk.operators.mentions import avg_confidence
from terracetalk.operators.window_totals import compute_window_totals
from terracetalk.schemas import METRIC_COLUMNS, WINDOW_BOUNDS
from terracetalk.sources.tables import Source, open_tables
from terracetalk.windows import CUTOFF_HOUR, TimeWindow, from_micros


def with_windows(requests: DataFrame) -> DataFrame:
    """Add each request's window bounds, which are null if its cutoff hour is invalid."""
    end = latest_cutoff("as_of", F.coalesce("cutoff_hour", F.lit(CUTOFF_HOUR)))
    start = window_start(F.col("window_kind"), "window_end_utc")
    return requests.withColumn("window_end_utc", end).withColumn(
        "window_start_utc", start
    )


def get_distinct_windows(requests: DataFrame) -> list[TimeWindow]:
    """Collect the distinct requested windows to the driver.

    At most 48 windows end on any one day, regardless of the number of requests.
    """
    bounds = requests.select(*map(F.unix_micros, WINDOW_BOUNDS)).dropna().distinct()
    return sorted(TimeWindow(*map(from_micros, row)) for row in bounds.collect())


def report_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the start, midpoint and end of each request's window."""
    return with_windows(open_tables(spark, source).requests).select(
        "request_id",
        "window_start_utc",
        window_midpoint(*WINDOW_BOUNDS).alias("midpoint_utc"),
        "window_end_utc",
    )


def requested_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-entity metrics for each request, using its window and tag patterns.

    Mentions are joined once for all requests, and patterns are evaluated only against entities
    mentioned in the request's window.
    """
    tables = open_tables(spark, source)
    requests = (
        with_windows(tables.requests)
        .withColumn("patterns", normalize_like_patterns("patterns"))
        .filter(F.array_size("patterns") > 0)
    )
    return (
        compute_window_totals(tables, get_distinct_windows(requests))
        .join(get_active_entities(tables.entities), "entity_id")
        .join(requests, list(WINDOW_BOUNDS))
        .filter(F.exists("patterns", lambda pattern: F.like("tags", pattern)))
        .withColumn("avg_confidence", avg_confidence())
        .select("request_id", *METRIC_COLUMNS)
    )
