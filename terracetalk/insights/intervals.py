"""Bootstrap confidence intervals for report scores."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.scores import total_engagement
from terracetalk.operators.mentions import aggregate_per_tweet, sums
from terracetalk.operators.resampling import compute_bootstrap_sums
from terracetalk.operators.scoring import score_hype, with_interest_metrics
from terracetalk.operators.window_totals import HALF_COUNTS, SLICE_KEYS, WindowSet
from terracetalk.plans.reports import (
    build_daily_specs,
    build_league_roster,
    build_spec_table,
)
from terracetalk.schemas import WINDOW_BOUNDS
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.scratch import store
from terracetalk.windows import CUTOFF_HOUR, TimeWindow

# With this many resamples, 99.9% of 5th-percentile estimates fall between the 2nd and the 8th.
RESAMPLES = 800
PERCENTILES = {"low": 5, "high": 95}

_KEYS = [*WINDOW_BOUNDS, "entity_id"]
_SCORES = {"interest": "interest_rate", "hype": "hype_score"}
_MEASURES = (
    *(
        "tweet_count",
        "total_mentions",
        "positive_mentions",
        "negative_mentions",
        "engagement",
    ),
    *HALF_COUNTS,
)


def score_confidence_intervals(
    spark: SparkSession,
    source: Source,
    as_of: datetime,
    cutoff_hour: int = CUTOFF_HOUR,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Compute 90% bootstrap intervals for the interest rate and hype score of each daily report row.

    Each resample draws ``tweet_count`` tweets from the row's tweets, with replacement. A sampled
    tweet contributes all its mentions and engagement, and both scores use the report's formulas.
    The bounds are deterministic, and equal the score when the row has a single tweet.
    """
    tables = open_tables(spark, source)
    specs = build_daily_specs(as_of, cutoff_hour)
    roster = store(build_league_roster(tables).select("league", "entity_id"))
    filtered_tables = tables.about(roster.select("entity_id").distinct())
    tweets = store(
        _aggregate_by_tweet(filtered_tables, (spec.window for spec in specs))
    )
    observed_scores = _with_scores(tweets.groupBy(_KEYS).agg(*sums(_MEASURES)))
    bounds = _compute_percentiles(
        _with_scores(compute_bootstrap_sums(tweets, _KEYS, _MEASURES, resamples))
    )
    scores_with_bounds = observed_scores.join(bounds, _KEYS).join(roster, "entity_id")
    score_columns = (
        name
        for prefix, score in _SCORES.items()
        for name in (score, f"{prefix}_low", f"{prefix}_high")
    )
    report_rows = scores_with_bounds.join(
        build_spec_table(spark, specs), ["league", *WINDOW_BOUNDS]
    )
    return report_rows.select("report", "entity_id", "tweet_count", *score_columns)


def _aggregate_by_tweet(tables: Tables, windows: Iterable[TimeWindow]) -> DataFrame:
    """Compute each tweet's contribution to the totals per window and entity."""
    window_set = WindowSet(windows)
    totals = window_set.add_up(
        aggregate_per_tweet(window_set.mentions(tables), *SLICE_KEYS), "tweet_id"
    )
    return totals.withColumn("engagement", total_engagement()).select(
        *_KEYS, *_MEASURES
    )


def _with_scores(totals: DataFrame) -> DataFrame:
    # The scores use only the sum of the three counters, so assign all engagement to one of them.
    counters = {"total_likes": F.col("engagement")}
    counters |= dict.fromkeys(["total_retweets", "total_replies"], F.lit(0))
    return score_hype(with_interest_metrics(totals.withColumns(counters)))


def _compute_percentiles(resampled_scores: DataFrame) -> DataFrame:
    sorted_scores = (
        F.sort_array(F.collect_list(score)).alias(name)
        for name, score in _SCORES.items()
    )
    bounds = (
        F.element_at(name, F.ceil(F.size(name) * percentile / 100).cast("int")).alias(
            f"{name}_{suffix}"
        )
        for name in _SCORES
        for suffix, percentile in PERCENTILES.items()
    )
    return resampled_scores.groupBy(_KEYS).agg(*sorted_scores).select(*_KEYS, *bounds)
