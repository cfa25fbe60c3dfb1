"""Integrity checks for source rows that the reports silently drop, miscount or double-count."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.labels import (
    has_known_label,
    has_negative_counter,
    has_valid_confidence,
)
from terracetalk.operators.joins import skew_aware_join
from terracetalk.schemas import ENTITIES, LINKS, MENTION_TABLES, SENTIMENTS, TWEETS
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.scratch import new_scratch_path


def source_integrity_audit(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Run every check, quarantine the failing rows and return the failure count per check.

    Each table gets a quarantine folder in ``output_dir``. Rows are written with two extra columns:
    ``check_name`` and ``copies``, the number of identical failing rows that each one represents.
    """
    tables = open_tables(spark, source)
    tables.verify(MENTION_TABLES)
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    summaries = []
    for table, checks in find_failing_rows(tables).items():
        check_dfs = (
            df.withColumn("check_name", F.lit(name)) for name, df in checks.items()
        )
        failures = reduce(DataFrame.unionByName, check_dfs)
        failures.write.parquet(f"{output_dir}/{table}")
        quarantine = spark.read.schema(failures.schema).parquet(f"{output_dir}/{table}")
        summaries.append(
            _summarise_checks(list(checks), tables.read(table), quarantine)
        )
    return reduce(DataFrame.unionByName, summaries)


def find_failing_rows(tables: Tables) -> dict[str, dict[str, DataFrame]]:
    """Return the failing rows with their ``copies`` count, keyed by table and check name."""
    entities, tweets, links, sentiments = map(
        tables.read, (ENTITIES, TWEETS, LINKS, SENTIMENTS)
    )
    return {
        TWEETS: {
            "tweet_repeated": _find_key_duplicates(tweets, "id"),
            "tweet_undated": _with_unit_count(
                tweets.filter(F.col("tweet_date").isNull())
            ),
            "tweet_negative_count": _with_unit_count(
                tweets.filter(has_negative_counter())
            ),
            "tweet_unlinked": _find_orphans(tweets, "id", links, "tweet_id"),
        },
        LINKS: {
            "link_without_tweet": _find_orphans(links, "tweet_id", tweets, "id"),
            "link_without_entity": _find_orphans(links, "entity_id", entities, "id"),
            "link_unscored": _find_orphans(
                links, "id", sentiments, "tweet_about_entity_id"
            ),
            "link_repeated": _find_key_duplicates(links, "tweet_id", "entity_id"),
        },
        SENTIMENTS: {
            "sentiment_without_link": _find_orphans(
                sentiments, "tweet_about_entity_id", links, "id"
            ),
            "sentiment_repeated": _find_exact_duplicates(sentiments),
            "sentiment_odd_label": _with_unit_count(
                sentiments.filter(~has_known_label())
            ),
            "sentiment_bad_confidence": _with_unit_count(
                sentiments.filter(~has_valid_confidence())
            ),
        },
    }


def _with_unit_count(df: DataFrame) -> DataFrame:
    return df.withColumn("copies", F.lit(1).cast("long"))


def _count_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _find_orphans(
    df: DataFrame, join_key: str, other_df: DataFrame, other_key: str
) -> DataFrame:
    keys = other_df.select(F.col(other_key).alias(join_key)).distinct()
    return _with_unit_count(
        skew_aware_join(df, keys, join_key, "left_anti").select(*df.columns)
    )


def _find_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return exact duplicates, with ``copies`` counting every occurrence but one."""
    return (
        _count_copies(df)
        .withColumn("copies", F.col("copies") - 1)
        .filter(F.col("copies") > 0)
    )


def _find_key_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    """Return all but the minimum row for each non-null key, without sorting within a key."""
    duplicate_keys = df.groupBy(*keys).count().filter(F.col("count") > 1)
    versions = _count_copies(skew_aware_join(df, duplicate_keys, keys, "left_semi"))
    row_struct = F.struct(*df.columns)
    min_rows = versions.groupBy(*keys).agg(F.min(row_struct).alias("keeper"))
    duplicate_count = F.col("copies") - (row_struct == F.col("keeper")).cast("long")
    return (
        skew_aware_join(versions, min_rows, keys)
        .select(*df.columns, duplicate_count.alias("copies"))
        .filter(F.col("copies") > 0)
    )


def _summarise_checks(
    check_names: list[str], df: DataFrame, quarantine: DataFrame
) -> DataFrame:
    total_df = df.agg(F.count("*").alias("checked_rows"))
    failure_counts = quarantine.groupBy("check_name").agg(
        F.sum("copies").alias("bad_rows")
    )
    return (
        total_df.select(
            F.explode(F.lit(check_names)).alias("check_name"), "checked_rows"
        )
        .join(failure_counts, "check_name", "left")
        .fillna(0, ["bad_rows"])
    )
