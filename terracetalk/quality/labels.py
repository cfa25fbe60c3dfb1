"""Quality metrics for the sentiment classifier: label distribution, coverage and rescoring."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracetalk.functions.calendar import utc_date
from terracetalk.functions.labels import LABELS, has_valid_confidence, label_or_other
from terracetalk.functions.numbers import share_within
from terracetalk.operators.dealing import (
    repartition_by_keys,
    estimate_partitions_by_key,
)
from terracetalk.operators.labels import get_first_and_last_labels
from terracetalk.operators.ordering import top_n_per_group
from terracetalk.sources.tables import Source, open_tables

NULL_LABEL = "(null)"


def sentiment_label_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily raw label shares and confidence, flagging labels that no column counts."""
    sentiments = open_tables(spark, source).sentiments.select(
        "sentiment_id",
        utc_date("scored_at").alias("scored_day"),
        F.coalesce("sentiment", F.lit(NULL_LABEL)).alias("raw_label"),
        F.when(has_valid_confidence(), F.col("confidence")).alias("confidence"),
    )
    return (
        sentiments.distinct()
        .groupBy("scored_day", "raw_label")
        .agg(
            F.col("raw_label").isin(*LABELS).alias("counted"),
            F.count("*").alias("sentiments"),
            share_within("scored_day", F.count("*")).alias("share"),
            F.count("confidence").alias("valid_confidences"),
            F.avg("confidence").alias("avg_confidence"),
        )
    )


def scoring_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily counts of scored and rescored links, with scoring latency percentiles.

    The percentiles are exact. They are computed from a histogram with one-second bins, so no task
    has to hold all of a day's links.
    """
    tables = open_tables(spark, source)
    scorings = tables.sentiments.groupBy("link_id").agg(
        F.min("scored_at").alias("scored_at"),
        (F.min("sentiment_id") != F.max("sentiment_id")).alias("rescored"),
    )
    elapsed_micros = F.unix_micros("scored_at") - F.unix_micros("linked_at")
    latency_seconds = F.when(elapsed_micros < 0, 0).otherwise(
        F.floor(elapsed_micros / 1_000_000)
    )
    day_window = Window.partitionBy("link_day")
    histogram = (
        tables.links.join(scorings, "link_id", "left")
        .groupBy(utc_date("linked_at").alias("link_day"), latency_seconds.alias("wait"))
        .agg(
            F.count("*").alias("links"),
            F.count("scored_at").alias("scored"),
            F.count_if("rescored").alias("rescored"),
        )
        .withColumn("scored_so_far", F.sum("scored").over(day_window.orderBy("wait")))
        .withColumn("scored_in_all", F.sum("scored").over(day_window))
    )

    def latency_percentile(percent: int) -> Column:
        meets_threshold = 100 * F.col("scored_so_far") >= percent * F.col(
            "scored_in_all"
        )
        return F.min(F.when(meets_threshold, F.col("wait")))

    return histogram.groupBy("link_day").agg(
        F.sum("links").alias("links"),
        F.sum("scored").alias("scored_links"),
        F.sum("rescored").alias("rescored_links"),
        (F.sum("scored") / F.sum("links")).alias("coverage"),
        latency_percentile(50).alias("median_wait_s"),
        latency_percentile(95).alias("p95_wait_s"),
    )


def rescored_label_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the transitions from first label to last label among rescored links."""
    links = get_first_and_last_labels(open_tables(spark, source).sentiments).filter(
        "rescored"
    )
    return (
        links.withColumns(
            {"first_label": F.col("first.label"), "last_label": F.col("last.label")}
        )
        .groupBy("first_label", "last_label")
        .agg(
            F.count("*").alias("links"),
            share_within("first_label", F.count("*")).alias("share"),
            F.avg("first.confidence").alias("avg_first_confidence"),
            F.avg("last.confidence").alias("avg_last_confidence"),
        )
    )


def label_review_sample(
    spark: SparkSession, source: Source, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Return a sample of sentiments stratified by day and label, with sampling weights.

    Each stratum is sampled uniformly by taking the ids with the smallest hashes, so the sample
    depends only on the ids and ``seed``.
    """
    stratum_keys = ["scored_day", "label"]
    sentiments = open_tables(spark, source).sentiments.select(
        "sentiment_id",
        "link_id",
        utc_date("scored_at").alias("scored_day"),
        label_or_other().alias("label"),
        "confidence",
    )
    num_partitions = estimate_partitions_by_key(sentiments, "sentiment_id")
    population = repartition_by_keys(
        sentiments, num_partitions, "sentiment_id"
    ).distinct()
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    sample_hash = F.xxhash64("sentiment_id", F.lit(seed))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return (
        top_n_per_group(
            population, stratum_keys, [sample_hash, "sentiment_id"], per_stratum
        )
        .join(stratum_sizes, stratum_keys)
        .select(*sentiments.columns, "stratum_size", weight.alias("weight"))
    )
