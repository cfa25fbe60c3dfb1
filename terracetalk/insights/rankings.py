"""Leaderboards and top-N rankings of teams, people and tweets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.scores import net_sentiment
from terracetalk.functions.tags import is_team_row
from terracetalk.functions.text import name_key
from terracetalk.operators.mentions import (
    get_dated_mentions,
    aggregate_per_tweet,
    sums,
    with_mention_share,
)
from terracetalk.operators.ordering import top_n_per_group, with_rank
from terracetalk.plans.reports import all_reports
from terracetalk.schemas import MENTION_COUNTS
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import materialize
from terracetalk.windows import TimeWindow


def hype_leaderboard(
    spark: SparkSession, source: Source, as_of: datetime, places: int = 10
) -> DataFrame:
    """Return the top teams and the top people by hype score in each daily report."""
    board = F.when(is_team_row(), "teams").otherwise("people")
    report_rows = all_reports(spark, source, as_of).withColumn("board", board)
    sort_order = [F.desc("hype_score"), F.desc("total_mentions"), "entity_id"]
    return top_n_per_group(report_rows, ["report", "board"], sort_order, places).select(
        "report",
        "board",
        "position",
        "entity_id",
        "entity_name",
        "team_name",
        "total_mentions",
        "hype_score",
        "interest_rate",
    )


def team_share_of_voice(
    spark: SparkSession, source: Source, as_of: datetime
) -> DataFrame:
    """Aggregate each daily report by team, including players, and add share of voice and rank."""
    club_mentions = F.when(is_team_row(), F.col("total_mentions")).otherwise(0)
    teams = materialize(
        all_reports(spark, source, as_of)
        .groupBy("report", name_key("team_name").alias("team_key"))
        .agg(
            F.count("*").alias("entity_count"),
            F.sum(club_mentions).alias("club_mentions"),
            *sums([*MENTION_COUNTS, "total_engagement"]),
        )
        .select(
            "report",
            "team_key",
            "entity_count",
            "total_mentions",
            "club_mentions",
            "total_engagement",
            net_sentiment().alias("net_sentiment"),
        )
    )
    ranked = with_rank(teams, ["report"], F.col("total_mentions"), "voice_rank")
    team_shares = with_mention_share(ranked, teams, ["report"], "share_of_voice")
    return team_shares.select(*teams.columns, "share_of_voice", "voice_rank")


def top_players_per_team(
    spark: SparkSession, source: Source, as_of: datetime, places: int = 3
) -> DataFrame:
    """Return each team's top people by interest rate, including ties, with squad mention share."""
    squad_keys = ["report", "team_key"]
    people = materialize(
        all_reports(spark, source, as_of)
        .filter(~is_team_row())
        .withColumn("team_key", name_key("team_name"))
        .select(
            *squad_keys, "entity_id", "entity_name", "interest_rate", "total_mentions"
        )
    )
    ranked = with_rank(people, squad_keys, F.col("interest_rate"), "interest_rank")
    top_people = ranked.filter(F.col("interest_rank") <= places)
    return with_mention_share(top_people, people, squad_keys, "squad_share")


def top_tweets_per_entity(
    spark: SparkSession, source: Source, window: TimeWindow, places: int = 3
) -> DataFrame:
    """Return each entity's top tweets by engagement, with their net sentiment label."""
    tweets = aggregate_per_tweet(
        get_dated_mentions(open_tables(spark, source), window), "entity_id"
    )
    return top_n_per_group(
        tweets, ["entity_id"], [F.desc("peak_engagement"), "tweet_id"], places
    ).select(
        "entity_id",
        "position",
        "tweet_id",
        "tweet_date",
        F.col("peak_engagement").alias("engagement"),
        (F.col("positive_mentions") - F.col("negative_mentions")).alias("net_label"),
    )
