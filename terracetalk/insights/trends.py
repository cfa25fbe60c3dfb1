"""Hourly, daily and weekly mention trends.

Each query pre-aggregates mentions by period, so its window functions process at most one row per
period for each entity or team, regardless of mention volume.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracetalk.functions.calendar import (
    floor_time,
    match_week,
    next_cutoff,
    period_number,
    utc_date,
    utc_hour,
)
from terracetalk.functions.numbers import share_within
from terracetalk.functions.scores import net_sentiment
from terracetalk.leagues import LEAGUES
from terracetalk.operators.dealing import (
    repartition_by_keys,
    get_partition_hint,
    estimate_partitions_by_key,
)
from terracetalk.operators.entities import (
    get_club_members,
    filter_by_leagues,
    get_league_members,
)
from terracetalk.operators.mentions import (
    count_mentions,
    get_dated_mentions,
    compute_mention_totals,
    sums,
)
from terracetalk.operators.ordering import with_rank
from terracetalk.schemas import MENTION_COUNTS
from terracetalk.sources.literals import create_literal_df
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import materialize
from terracetalk.windows import CUTOFF_HOUR, DAY, HOUR, WEEK

BASELINE_HOURS = WEEK // HOUR


def daily_rank_movers(
    spark: SparkSession, source: Source, cutoff_hour: int = CUTOFF_HOUR
) -> DataFrame:
    """Rank entities by mentions per league and reporting day, with the day-over-day rank change."""
    tables = open_tables(spark, source)
    filtered_tables = tables.about(filter_by_leagues(tables.entities))
    mentions = get_dated_mentions(
        filtered_tables, window_end_utc=next_cutoff("tweet_date", cutoff_hour)
    )
    num_partitions = get_partition_hint(mentions)
    daily_counts = materialize(
        repartition_by_keys(
            count_mentions(mentions, "entity_id", "window_end_utc"),
            num_partitions,
            "entity_id",
        )
        .join(
            repartition_by_keys(
                get_league_members(tables.entities), num_partitions, "entity_id"
            ),
            "entity_id",
        )
        .select("league", "window_end_utc", "entity_id", "total_mentions")
    )
    league_day_keys = ["league", "window_end_utc"]
    ranked = with_rank(
        daily_counts,
        league_day_keys,
        F.col("total_mentions"),
        "day_rank",
        tasks=num_partitions,
    )
    entity_window = Window.partitionBy("league", "entity_id")
    previous_day_window = entity_window.orderBy(
        period_number("window_end_utc", DAY)
    ).rangeBetween(-1, -1)
    return (
        repartition_by_keys(ranked, num_partitions, "league", "entity_id")
        .withColumn("previous_rank", F.max("day_rank").over(previous_day_window))
        .withColumn("rank_gain", F.col("previous_rank") - F.col("day_rank"))
    )


def rolling_week_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each entity's mentions and net sentiment over a trailing seven-day window."""
    tables = open_tables(spark, source)
    daily_counts = count_mentions(
        get_dated_mentions(tables, day=utc_date("tweet_date")), "entity_id", "day"
    )
    end_day_mentions = F.when(F.col("age") == 0, F.col("total_mentions")).otherwise(0)
    # Repartition by entity first, so the seven exploded rows per day are aggregated in the same task.
    return (
        repartition_by_keys(
            daily_counts,
            estimate_partitions_by_key(tables.links, "link_id"),
            "entity_id",
        )
        .withColumn("age", F.explode(F.lit(list(range(WEEK.days)))))
        .groupBy("entity_id", F.date_add("day", "age").alias("end_day"))
        .agg(
            F.sum(end_day_mentions).alias("day_mentions"),
            F.count("*").alias("active_days"),
            *sums(MENTION_COUNTS),
        )
        .select(
            "entity_id",
            "end_day",
            "day_mentions",
            F.col("total_mentions").alias("week_mentions"),
            "active_days",
            net_sentiment().alias("week_sentiment"),
        )
    )


def match_week_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate mentions of each club and its members by match week, with growth and running total."""
    tables = open_tables(spark, source)
    club_tables = tables.about(get_club_members(tables.entities), "team_name")
    mentions = get_dated_mentions(club_tables, week_start_utc=match_week("tweet_date"))
    team_window = Window.partitionBy("team_name").orderBy(
        period_number("week_start_utc", WEEK)
    )
    previous_mentions = F.zeroifnull(
        F.sum("total_mentions").over(team_window.rangeBetween(-1, -1))
    )
    return compute_mention_totals(mentions, "team_name", "week_start_utc").select(
        "team_name",
        "week_start_utc",
        "total_mentions",
        "tweet_count",
        net_sentiment().alias("net_sentiment"),
        previous_mentions.alias("previous_mentions"),
        F.try_divide(
            F.col("total_mentions") - previous_mentions, previous_mentions
        ).alias("growth"),
        F.sum("total_mentions").over(team_window).alias("running_mentions"),
    )


def mention_spikes(
    spark: SparkSession, source: Source, min_mentions: int = 5, deviations: int = 4
) -> DataFrame:
    """Detect hourly spikes in each entity's mentions against a baseline of the preceding week.

    Hours without mentions count as 0 in the baseline. The comparison uses exact integer arithmetic,
    so rounding error never flags an hour that is exactly on the threshold.
    """
    hour = floor_time("tweet_date", HOUR)
    mentions = get_dated_mentions(open_tables(spark, source), hour_start_utc=hour)
    entity_window = Window.partitionBy("entity_id").orderBy(
        period_number("hour_start_utc", HOUR)
    )

    def sum_over_baseline(value: Column) -> Column:
        # Subtract two running sums, because Spark recomputes a sliding frame for every row.
        sum_to_end, sum_before_start = (
            F.zeroifnull(
                F.sum(value).over(
                    entity_window.rangeBetween(Window.unboundedPreceding, -offset)
                )
            )
            for offset in (1, BASELINE_HOURS + 1)
        )
        return sum_to_end - sum_before_start

    count = F.col("total_mentions").cast("decimal(15, 0)")
    baseline_total = F.col("total")
    # The deviation from the mean is scaled by BASELINE_HOURS, and the variance by its square.
    scaled_deviation = BASELINE_HOURS * count - baseline_total
    scaled_variance = (
        BASELINE_HOURS * F.col("squares") - baseline_total * baseline_total
    )
    hourly_counts = count_mentions(mentions, "entity_id", "hour_start_utc")
    return (
        repartition_by_keys(hourly_counts, get_partition_hint(mentions), "entity_id")
        .withColumns(
            {
                "total": sum_over_baseline(count),
                "squares": sum_over_baseline(count * count),
            }
        )
        .filter(
            (count >= min_mentions)
            & (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > deviations**2 * scaled_variance)
        )
        .select(
            "entity_id",
            "hour_start_utc",
            F.col("total_mentions").alias("mentions"),
            "negative_mentions",
            (baseline_total.cast("double") / BASELINE_HOURS).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / BASELINE_HOURS).alias("baseline_sd"),
        )
    )


def weekday_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count each league's mentions for each of the 168 hours of the week, in UTC."""
    tables = open_tables(spark, source)
    mentions = get_dated_mentions(
        tables.about(get_league_members(tables.entities), "league"),
        iso_weekday=F.weekday(utc_date("tweet_date")) + 1,
        utc_hour=utc_hour("tweet_date"),
    )
    hour_spine = create_literal_df(
        spark,
        product(LEAGUES, range(1, 8), range(24)),
        "league string, iso_weekday int, utc_hour int",
    )
    count_columns = [
        "total_mentions",
        "positive_mentions",
        "negative_mentions",
        "tweet_count",
    ]
    return (
        hour_spine.join(
            compute_mention_totals(mentions, *hour_spine.columns),
            hour_spine.columns,
            "left",
        )
        .select(*hour_spine.columns, *count_columns)
        .fillna(0, count_columns)
        .withColumn("share", share_within("league", F.col("total_mentions")))
    )
