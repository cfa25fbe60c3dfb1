"""Extract a self-contained subset of the source for a time window or a league."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.leagues import BUNDESLIGA, get_league
from terracetalk.operators.entities import filter_by_leagues
from terracetalk.operators.joins import skew_aware_join, range_pruned_semi_join
from terracetalk.operators.reduction import apply_bloom_filter
from terracetalk.schemas import ENTITIES, LINKS, MENTION_TABLES, SENTIMENTS, TWEETS
from terracetalk.sources.parquet import ParquetFolder
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.scratch import new_scratch_path
from terracetalk.windows import TimeWindow

# Extracted after the tweets, in order: (table, join key, extracted parent table, parent key).
_DEPENDENT_TABLES = (
    (LINKS, "tweet_id", TWEETS, "id"),
    (SENTIMENTS, "tweet_about_entity_id", LINKS, "id"),
    (ENTITIES, "id", LINKS, "entity_id"),
)
# Same format, for the tables extracted after a league's entities.
_LEAGUE_TABLES = (
    (LINKS, "entity_id", ENTITIES, "id"),
    (SENTIMENTS, "tweet_about_entity_id", LINKS, "id"),
    (TWEETS, "id", LINKS, "tweet_id"),
)


def source_window_extract(
    spark: SparkSession,
    source: Source,
    window: TimeWindow,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy the window's tweets and their links, sentiments and entities without modification.

    Writes one Parquet directory per table to ``output_dir``, which can itself be used as a source.
    Returns one row of summary statistics per table written.
    """
    tables = open_tables(spark, source)
    tables.verify(MENTION_TABLES)
    extract = ParquetFolder(output_dir or new_scratch_path(spark, "extract"))
    tables = tables.narrowed_to(window)

    tables.read(TWEETS).filter(window.covers("tweet_date")).write.parquet(
        extract.location(TWEETS)
    )
    for table, join_key, parent, parent_key in _DEPENDENT_TABLES:
        keys_df = extract.read(spark, parent).select(F.col(parent_key).alias(join_key))
        df = tables.read(table)
        matched_df = range_pruned_semi_join(df, keys_df, join_key).select(*df.columns)
        matched_df.write.parquet(extract.location(table))

    return describe_tables(Tables(spark, extract))


def league_source_extract(
    spark: SparkSession,
    source: Source,
    league: str = BUNDESLIGA.name,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy a league's entities and their links, sentiments and tweets for all dates, unmodified.

    The output format matches :func:`source_window_extract`. A league's rows span the whole id
    range, so each table is prefiltered with a Bloom filter before the shuffle for the exact join.
    """
    tables = open_tables(spark, source)
    tables.verify(MENTION_TABLES)
    extract = ParquetFolder(output_dir or new_scratch_path(spark, "league-extract"))
    league_tables = tables.replace(
        {ENTITIES: filter_by_leagues(tables.entities, [get_league(league)])}
    )
    league_tables.declared(ENTITIES).write.parquet(extract.location(ENTITIES))
    for table, join_key, parent, parent_key in _LEAGUE_TABLES:
        keys_df = extract.read(spark, parent).select(F.col(parent_key).alias(join_key))
        candidates_df = apply_bloom_filter(
            tables.declared(table), keys_df, join_key, keys_df.count()
        )
        matched_df = skew_aware_join(
            candidates_df, keys_df.distinct(), join_key, "left_semi"
        )
        matched_df.select(*candidates_df.columns).write.parquet(extract.location(table))
    return describe_tables(Tables(spark, extract))


def describe_tables(tables: Tables) -> DataFrame:
    """Return the row count, distinct id count and min/max id of each of the four source tables."""
    summaries = (_describe(table, tables.read(table)) for table in MENTION_TABLES)
    return reduce(DataFrame.unionByName, summaries)


def _describe(table: str, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(table).alias("relation"),
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("id_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
