"""Segments of entities with similar mention patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.scores import log_scale, mention_share, total_engagement
from terracetalk.models.linear import feature_vector
from terracetalk.operators.mentions import (
    collapse_fetches,
    join_mentions,
    compute_mention_totals,
)
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.scratch import materialize

FEATURES = ("log_mentions", "positive_share", "negative_share", "log_engagement")


def entity_segments(
    spark: SparkSession,
    source: Source,
    segments: int = 5,
    min_mentions: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Cluster entities by volume, sentiment and engagement, with k-means on standardised features.

    Segments are numbered in ascending order of mention volume.
    """
    profiles = materialize(
        _build_entity_profiles(open_tables(spark, source), min_mentions)
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    points = profiles.select("*", feature_vector(_standardise_features(profiles)))
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01).fit(points)
    volumes = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_volume = sorted(range(len(volumes)), key=volumes.__getitem__)
    segment = F.array_position(F.lit(clusters_by_volume), F.col("prediction")) - 1
    return model.transform(points).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )


def _build_entity_profiles(tables: Tables, min_mentions: int) -> DataFrame:
    mentions = join_mentions(
        tables.links, tables.sentiments, collapse_fetches(tables.tweets)
    )
    return (
        compute_mention_totals(mentions, "entity_id")
        .filter(F.col("total_mentions") >= min_mentions)
        .join(tables.entities, "entity_id")
        .select(
            "entity_id",
            F.log("total_mentions").alias("log_mentions"),
            mention_share(F.col("positive_mentions")).alias("positive_share"),
            mention_share(F.col("negative_mentions")).alias("negative_share"),
            log_scale(total_engagement() / F.col("mention_rows")).alias(
                "log_engagement"
            ),
        )
    )


def _standardise_features(profiles: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = (F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in FEATURES)
    return [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            FEATURES, profiles.agg(*stats).first()
        )
    ]
