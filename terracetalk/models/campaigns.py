"""Classification of partner feed bursts as campaigns or organic, trained on moderator verdicts.

Both are sudden and can be one-sided. Campaigns are distinguished by their engagement pattern: no
reactions, likes only, or a disproportionate number of retweets.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracetalk.functions.calendar import utc_date
from terracetalk.functions.labels import COUNTERS, count_by_sentiment
from terracetalk.functions.scores import net_sentiment
from terracetalk.models.linear import fit_probability
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import materialize

HOLDOUT_MODULUS = 5
# Each entity's history is smoothed with this many pseudo-posts with average reactions.
PRIOR_POSTS = 10

_DAY_KEYS = ["entity_id", "day"]
_REACTIONS = ("likes", "retweets_per_like", "replies_per_like")


def partner_campaign_detection(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability of manipulation for each entity and day with partner posts.

    The label, ``manipulated``, is each reviewed day's latest conclusive verdict. A fifth of the
    entities are marked ``held_out`` and excluded from training for use in evaluation.
    """
    tables = open_tables(spark, source)
    daily_stats = materialize(_aggregate_daily_posts(tables.partner_posts))
    dataset = materialize(
        daily_stats.withColumns(_reaction_deviations(daily_stats))
        .join(_get_latest_verdicts(tables.reviews), _DAY_KEYS, "left")
        .withColumn("held_out", F.pmod(F.xxhash64("entity_id"), HOLDOUT_MODULUS) == 0)
    )
    hinge_terms = [
        F.greatest(sign * F.col(name), F.lit(0))
        for name in _REACTIONS
        for sign in (1, -1)
    ]
    features = [
        *(F.log("total_mentions"), 1 / F.col("total_mentions"), F.abs(net_sentiment())),
        *(F.log1p(F.pow(term, power)) for term in hinge_terms for power in (1, 4)),
    ]
    train_df = dataset.filter(F.col("manipulated").isNotNull() & ~F.col("held_out"))
    return dataset.select(
        *_DAY_KEYS,
        F.col("total_mentions").alias("posts"),
        "manipulated",
        "held_out",
        fit_probability(train_df, "manipulated", features).alias("probability"),
    )


def _aggregate_daily_posts(posts: DataFrame) -> DataFrame:
    """Aggregate distinct posts per entity and day, with the sum and count of each log reaction."""
    retweets, likes, replies = (
        F.when(F.col(name) >= 0, F.log1p(name)) for name in COUNTERS
    )
    reactions = dict(
        zip(_REACTIONS, (likes, retweets - likes, replies - likes), strict=True)
    )
    return (
        posts.dropna(subset=["entity_id", "posted_at"])
        .distinct()
        .groupBy("entity_id", utc_date("posted_at").alias("day"))
        .agg(
            *count_by_sentiment(),
            *(
                F.zeroifnull(F.sum(value)).alias(f"{name}_sum")
                for name, value in reactions.items()
            ),
            *(
                F.count(value).alias(f"{name}_posts")
                for name, value in reactions.items()
            ),
        )
    )


def _reaction_deviations(daily_stats: DataFrame) -> dict[str, Column]:
    """Return each reaction's deviation from the entity's other days, weighted by sample size."""
    columns = [f"{name}_{suffix}" for name in _REACTIONS for suffix in ("sum", "posts")]
    pooled = daily_stats.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in columns)
    ).first()
    window = Window.partitionBy("entity_id")
    deviations = {}
    for name in _REACTIONS:
        total = F.col(f"{name}_sum")
        posts = F.col(f"{name}_posts")
        prior = PRIOR_POSTS * pooled[f"{name}_sum"] / max(pooled[f"{name}_posts"], 1)
        other_posts = F.sum(posts).over(window) - posts + PRIOR_POSTS
        residual = (
            F.try_divide(total, posts)
            - (F.sum(total).over(window) - total + prior) / other_posts
        )
        deviations[name] = residual * F.sqrt(
            posts * other_posts / (posts + other_posts)
        )
    return deviations


def _get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    conclusive_reviews = reviews.filter(F.col("verdict").isin("genuine", "manipulated"))
    is_manipulated = F.max_by("verdict", "review_id") == "manipulated"
    by_day = conclusive_reviews.groupBy("entity_id", utc_date("day_start").alias("day"))
    return by_day.agg(is_manipulated.alias("manipulated"))
