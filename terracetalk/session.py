"""SparkSession setup and the library's recommended Spark configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect query execution only, never the results.
RUNTIME_DEFAULTS = {
    # Optimize a skewed join even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HotSpot does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96, this type has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs rerun the same stages in every batch, and the default codegen cache cannot hold them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply each of :data:`RUNTIME_DEFAULTS` that is not already set on the session."""
    defaults = dict(RUNTIME_DEFAULTS)
    if is_local_session(spark):
        # Spark's default of 200 partitions adds task and file overhead to every shuffle.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` override the library's defaults."""
    builder = SparkSession.builder.appName("terracetalk")
    builder = builder.config(map={**SESSION_DEFAULTS, **(settings or {})})
    return apply_defaults(builder.getOrCreate())
