"""Tests that nested and arrival-date partitions are pruned without dropping matching rows."""

import re
import shutil
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terracetalk import ParquetFolder, open_tables
from terracetalk.functions.calendar import utc_date
from terracetalk.jobs.mirror import source_mirror_sync
from terracetalk.schemas import ARRIVAL_TIME_COLUMNS, FACT_TABLES, TWEETS
from terracetalk.sources.partitions import NULL_PARTITION, TimePartitions
from terracetalk.windows import WEEK
from tests.samples import SYNC_WATERMARKS, TRAILING_WINDOW, jan_utc, write_rows
from tests.support import assert_matches_definition, physical_plan

ZONES = [
    "UTC",
    "Europe/Berlin",
    "America/St_Johns",
    "Pacific/Kiritimati",
    "Antarctica/Troll",
]
TIMES = [
    jan_utc(time)
    for time in ("03 12:00", "28 08:59", "28 09:00", "29 08:59", "29 09:00")
]


def write_tweets(source_dir, layout: str) -> None:
    for tweet_id, timestamp in enumerate(
        [*TIMES, datetime(2023, 12, 28, 12, tzinfo=UTC)]
    ):
        path = (
            source_dir
            / f"{TWEETS}.parquet"
            / timestamp.strftime(layout)
            / f"part-{tweet_id}.parquet"
        )
        write_rows(path, TWEETS, [(tweet_id, timestamp, 0, 0, 0, timestamp)])


@settings(deadline=None)
@given(
    st.datetimes(datetime(2012, 1, 1), datetime(2037, 1, 1), timezones=st.just(UTC)),
    st.sampled_from(ZONES),
)
@example(datetime(2023, 10, 29, 0, 30, tzinfo=UTC), "Europe/Berlin")
@example(datetime(2023, 10, 29, 1, 30, tzinfo=UTC), "Europe/Berlin")
@example(datetime(2023, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC), "UTC")
def test_timestamp_falls_within_its_partition_bounds(time, zone):
    for date_format in (
        "%Y",
        "%Y-%m",
        "%Y/%m/%d",
        "%Y%m%d",
        "%Y-%m-%d/%H",
        "%Y/%m/%d/%H",
    ):
        partition = tuple(
            time.astimezone(ZoneInfo(zone)).strftime(date_format).split("/")
        )
        for layout in (TimePartitions([], zone), TimePartitions([])):
            assert layout.can_hold(partition, lambda start, end: start <= time <= end)
            assert not layout.can_hold(
                partition, lambda _, end: time + 53 * WEEK <= end
            )


def test_only_recognized_time_and_null_partitions_are_pruned():
    partition_values = [
        "28",
        "2401",
        "202401",
        "2024-13",
        "latest",
        "2024-01",
        NULL_PARTITION,
    ]
    unpruned_values = [
        value
        for value in partition_values
        if TimePartitions([]).can_hold((value,), lambda *_: False)
    ]
    assert unpruned_values == partition_values[:-2]


@pytest.mark.parametrize(
    ("layout", "files"),
    [
        ("year=%Y/month=%m/day=%d", 4),
        ("dt=%Y%m%d/hour=%H", 2),
        ("month=%Y-%m", 5),
        ("start=%Y-%m-%d 00%%3A00%%3A00", 6),
    ],
)
def test_window_read_lists_only_overlapping_partitions(spark, tmp_path, layout, files):
    write_tweets(tmp_path, layout)
    partition_columns = re.sub("=[^/]*", "", layout)
    tables = open_tables(spark, ParquetFolder(str(tmp_path), partition_columns, "UTC"))
    tables.verify([TWEETS])
    tweets_df = tables.narrowed_to(TRAILING_WINDOW).tweets
    assert len(tweets_df.inputFiles()) == files
    assert "PartitionFilters: []" not in physical_plan(tweets_df)
    assert tweets_df.columns == tables.tweets.columns
    assert sorted(
        row[0]
        for row in tweets_df.filter(TRAILING_WINDOW.covers("tweet_date")).collect()
    ) == [2, 3]


def test_misnamed_partition_column_raises_instead_of_returning_no_rows(spark, tmp_path):
    write_tweets(tmp_path, "year=%Y/mon=%m")
    with pytest.raises(ValueError, match="year=2024 lacks month="):
        ParquetFolder(str(tmp_path), "year/month").during((TRAILING_WINDOW,)).read(
            spark, TWEETS
        )


def test_mirror_sync_prunes_arrival_day_partitions(spark, awkward_source, tmp_path):
    ignore_fact_tables = shutil.ignore_patterns(
        *(f"{table}.*" for table in FACT_TABLES)
    )
    source_dir = shutil.copytree(
        awkward_source, tmp_path / "copy", ignore=ignore_fact_tables
    )
    source = ParquetFolder(str(source_dir), day_zone="UTC")
    for table in FACT_TABLES:
        df = open_tables(spark, awkward_source).read(table)
        with_arrival_day_df = df.withColumn(
            "arrival_day", utc_date(ARRIVAL_TIME_COLUMNS[table])
        )
        with_arrival_day_df.write.partitionBy("arrival_day").parquet(
            source.location(table)
        )
        # Corrupt a partition after the last watermark so the read fails unless it is pruned.
        (source_dir / f"{table}.parquet/arrival_day=2024-01-30").mkdir(exist_ok=True)
        (
            source_dir / f"{table}.parquet/arrival_day=2024-01-30/part-9.parquet"
        ).write_text("damaged")

    last_sync_tables = open_tables(spark, source).as_known_at(
        SYNC_WATERMARKS[2], since=SYNC_WATERMARKS[1]
    )
    for table in FACT_TABLES:
        scanned_days = {
            re.search("=2024-01-(..)", path)[1]
            for path in last_sync_tables.read(table).inputFiles()
        }
        assert scanned_days == {"28", "29"}
    summary_df = source_mirror_sync(spark, source, SYNC_WATERMARKS)
    assert_matches_definition(summary_df, awkward_source, "source_mirror_sync")
