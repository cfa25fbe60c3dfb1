"""Schemas of the source tables and reports."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ENTITIES = "entities"
TWEETS = "vw_tweets"
LINKS = "tweet_about_entities"
SENTIMENTS = "twitter_sentiments"
LINEUPS = "lineups"
LINEUP_FILES = "lineup_files"
WATCHLISTS = "watchlists"
METRIC_SHEETS = "metric_sheets"
REPORT_REQUESTS = "report_requests"
GAMES = "games"
PARTNER_POSTS = "partner_posts"
REVIEWS = "buzz_reviews"

FACT_TABLES = (TWEETS, LINKS, SENTIMENTS)
MENTION_TABLES = (ENTITIES, *FACT_TABLES)
# The foreign key column and parent table of each fact table that has no event date of its own.
FOREIGN_KEYS = {
    LINKS: ("tweet_id", TWEETS),
    SENTIMENTS: ("tweet_about_entity_id", LINKS),
}

MENTION_COUNTS = (
    "total_mentions",
    "positive_mentions",
    "negative_mentions",
    "neutral_mentions",
)
ENGAGEMENT_SUMS = ("total_retweets", "total_likes", "total_replies")
ACTIVITY_COUNTS = (*MENTION_COUNTS, *ENGAGEMENT_SUMS, "tweet_count")
WINDOW_BOUNDS = ("window_start_utc", "window_end_utc")

SOURCE_SCHEMAS = {
    ENTITIES: _build_schema(
        id=_LONG,
        name=_TEXT,
        entity_type=_TEXT,
        tags=_TEXT,
        ingestion_active=BooleanType(),
        entity_sport=_TEXT,
        geo_country=_TEXT,
        geo_state=_TEXT,
        geo_city=_TEXT,
        tag=_TEXT,
    ),
    TWEETS: _build_schema(
        id=_LONG,
        tweet_date=_TIME,
        retweet_count=_LONG,
        like_count=_LONG,
        reply_count=_LONG,
        fetched_at=_TIME,
    ),
    LINKS: _build_schema(id=_LONG, tweet_id=_LONG, entity_id=_LONG, linked_at=_TIME),
    SENTIMENTS: _build_schema(
        id=_LONG,
        tweet_about_entity_id=_LONG,
        sentiment=_TEXT,
        confidence=_DOUBLE,
        scored_at=_TIME,
    ),
    LINEUPS: _build_schema(
        line_no=_LONG, league=_TEXT, team_name=_TEXT, player_name=_TEXT
    ),
    LINEUP_FILES: _build_schema(
        file_id=_LONG, league=_TEXT, content=_TEXT, received_at=_TIME
    ),
    WATCHLISTS: _build_schema(game_id=_LONG, entity_id=_LONG, kickoff_at=_TIME),
    METRIC_SHEETS: _build_schema(
        row_id=_LONG,
        sheet=_TEXT,
        league=_TEXT,
        team_name=_TEXT,
        entity_id=_LONG,
        entity_name=_TEXT,
        **dict.fromkeys(ACTIVITY_COUNTS, _TEXT),
    ),
    REPORT_REQUESTS: _build_schema(
        request_id=_LONG,
        league=_TEXT,
        patterns=ArrayType(_TEXT),
        window_kind=_TEXT,
        as_of=_TIME,
        cutoff_hour=IntegerType(),
    ),
    GAMES: _build_schema(
        game_id=_LONG,
        kickoff_at=_TIME,
        home_entity_id=_LONG,
        away_entity_id=_LONG,
        home_goals=IntegerType(),
        away_goals=IntegerType(),
    ),
    PARTNER_POSTS: _build_schema(
        post_id=_LONG,
        entity_id=_LONG,
        posted_at=_TIME,
        sentiment=_TEXT,
        retweet_count=_LONG,
        like_count=_LONG,
        reply_count=_LONG,
    ),
    REVIEWS: _build_schema(
        review_id=_LONG, entity_id=_LONG, day_start=_TIME, verdict=_TEXT
    ),
}

# Arrival timestamp columns. The reports do not need them, so a source may omit them.
ARRIVAL_TIME_COLUMNS = {
    TWEETS: "fetched_at",
    LINKS: "linked_at",
    SENTIMENTS: "scored_at",
    LINEUP_FILES: "received_at",
}

REPORT_SCHEMA = _build_schema(
    team_name=_TEXT,
    entity_id=_LONG,
    entity_name=_TEXT,
    entity_type=_TEXT,
    total_mentions=_LONG,
    positive_mentions=_LONG,
    negative_mentions=_LONG,
    neutral_mentions=_LONG,
    avg_confidence=_DOUBLE,
    total_retweets=_LONG,
    total_likes=_LONG,
    total_replies=_LONG,
    tweet_count=_LONG,
    sentiment_score=_DOUBLE,
    total_engagement=_LONG,
    avg_engagement_per_tweet=_DOUBLE,
    engagement_score=_DOUBLE,
    positive_sentiment_pct=_DOUBLE,
    negative_sentiment_pct=_DOUBLE,
    interest_rate=_DOUBLE,
    hype_score=_DOUBLE,
    league=_TEXT,
    window_start_utc=_TIME,
    window_end_utc=_TIME,
)
REPORT_COLUMNS = tuple(REPORT_SCHEMA.names)
METRIC_COLUMNS = REPORT_COLUMNS[: REPORT_COLUMNS.index("sentiment_score")]
INTEREST_COLUMNS = REPORT_COLUMNS[
    len(METRIC_COLUMNS) : REPORT_COLUMNS.index("hype_score")
]

# Schema of a table that combines the rows of several reports.
NAMED_REPORT_SCHEMA = StructType([StructField("report", _TEXT), *REPORT_SCHEMA])
