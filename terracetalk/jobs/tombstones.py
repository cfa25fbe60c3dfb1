"""Exclude erased tweets from a mirror, even though the source keeps delivering them.

A mirror stores only the ids of the tweets and links that were erased from it. These tombstones are
published in the same version as the rows they apply to.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.reduction import prefiltered_semi_join
from terracetalk.schemas import LINKS, FOREIGN_KEYS, TWEETS
from terracetalk.sources.literals import create_literal_df
from terracetalk.sources.mirror import TOMBSTONES, Mirror
from terracetalk.storage.scratch import store


def read_erased_ids(spark: SparkSession, mirror: Mirror, table: str) -> DataFrame:
    """Return the ``id`` of each tombstoned tweet or link, which the mirror must not ingest."""
    if TOMBSTONES[table] in mirror.tables:
        return mirror.read(spark, TOMBSTONES[table])
    return create_literal_df(spark, [], "id long")


def new_tombstones(
    mirror: Mirror, ids_by_table: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the tombstones to publish: each table's distinct ids that are not yet recorded."""
    tombstones = {}
    for table, ids_df in ids_by_table.items():
        new_ids = store(
            ids_df.toDF("id").subtract(
                read_erased_ids(ids_df.sparkSession, mirror, table)
            )
        )
        if not new_ids.isEmpty():
            tombstones[TOMBSTONES[table]] = new_ids
    return tombstones


def apply_tombstones(
    mirror: Mirror, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Drop rows of erased tweets from the source ``tables`` and tombstone those tweets' new links.

    This also excludes the sentiments of such a link, however late they arrive. A sentiment copied
    before its link arrived is orphaned, and remains until the mirror is repaired.
    """
    if TOMBSTONES[TWEETS] not in mirror.tables:
        return dict(tables)
    erased_ids = {
        table: read_erased_ids(tables[table].sparkSession, mirror, table)
        for table in TOMBSTONES
    }
    late_links = prefiltered_semi_join(
        tables[LINKS], erased_ids[TWEETS].toDF("tweet_id"), "tweet_id"
    )
    updates = new_tombstones(mirror, {LINKS: late_links.select("id")})
    erased_ids[LINKS] = reduce(DataFrame.union, updates.values(), erased_ids[LINKS])
    for table, (key, parent) in ({TWEETS: ("id", TWEETS)} | FOREIGN_KEYS).items():
        filtered_df = skew_aware_join(
            tables[table], erased_ids[parent].toDF(key), key, "left_anti"
        )
        updates[table] = filtered_df.select(*tables[table].columns)
    return {**tables, **updates}
