"""Build a fact table of joined mentions for downstream queries.

The table is plain Parquet, partitioned by ``tweet_day``, so any engine can read it and prune
partitions.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terracetalk.functions.calendar import utc_date
from terracetalk.operators.mentions import join_mentions
from terracetalk.schemas import MENTION_TABLES
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.files import Folder
from terracetalk.storage.scratch import new_scratch_path
from terracetalk.windows import calendar_days_window

FACT_COLUMNS = """
    sentiment_id long, link_id long, tweet_id long, entity_id long, entity_type string,
    tweet_date timestamp, tweet_day date, sentiment string, confidence double,
    retweet_count long, like_count long, reply_count long
"""

# Replaced partitions are archived here. Readers ignore directories with a leading underscore.
REPLACED = "_replaced"


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the mention fact table. Undated rows have a null ``tweet_day``."""
    schema = StructType.fromDDL(FACT_COLUMNS)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def mention_fact_table(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write all mentions of known entities, including duplicates, and return the table.

    If ``day`` is set, only that day's tweets are read and only its partition is overwritten.
    """
    tables = open_tables(spark, source)
    tables.verify(MENTION_TABLES)
    if day is not None:
        tables = tables.during(calendar_days_window(day, day))
    mentions = join_mentions(tables.links, tables.sentiments, tables.tweets)
    enriched_df = mentions.join(
        tables.entities.select("entity_id", "entity_type"), "entity_id"
    )
    facts = enriched_df.withColumn("tweet_day", utc_date("tweet_date"))
    folder = Folder(spark, output_dir or new_scratch_path(spark, "mention-facts"))
    _replace_days(facts.select(*StructType.fromDDL(FACT_COLUMNS).names), folder, day)
    return read_facts(spark, folder.path)


def _replace_days(facts: DataFrame, folder: Folder, day: date | None) -> None:
    """Overwrite one day's partition, or all partitions, once the new data is fully staged."""
    prefix = f"tweet_day={day or ''}"
    archive_dir = f"{REPLACED}/{uuid.uuid4().hex}"
    with folder.workspace() as workspace:
        staging_dir = f"{workspace}/facts"
        facts.hint("rebalance", "tweet_day").write.partitionBy("tweet_day").parquet(
            folder / staging_dir
        )
        existing = set(folder.names())
        staged = set(folder.names(staging_dir))
        for name in sorted(
            name for name in existing | staged if name.startswith(prefix)
        ):
            if name in existing:
                folder.rename(name, f"{archive_dir}/{name}")
            if name in staged:
                folder.rename(f"{staging_dir}/{name}", name)
