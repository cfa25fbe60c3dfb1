"""Test mirror repair after in-place source changes, and that erased tweets are not restored."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from terracetalk import Mirror, SourceError, cli, open_tables
from terracetalk.jobs.backfill import report_backfill
from terracetalk.jobs.erasure import erase_tweets
from terracetalk.jobs.mirror import sync_mirror
from terracetalk.jobs.repair import repair_mirror
from terracetalk.schemas import FACT_TABLES, LINKS, SENTIMENTS, TWEETS
from tests.samples import SYNC_WATERMARKS, jan_utc, golden_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    run_sql,
    read_source_rows,
    stopping_before_file,
)

WATERMARK = SYNC_WATERMARKS[-1]


def read_mirrored_rows(spark, mirror, table) -> Counter:
    return Counter(collect_rows(open_tables(spark, mirror).read(table)))


def test_repair_matches_reference_sql(spark, awkward_source, make_source, tmp_path):
    tweets, links, sentiments = (
        read_source_rows(awkward_source, table) for table in FACT_TABLES
    )
    old_source = make_source(
        vw_tweets=[
            row if n % 40 else (row[0], None, *row[2:]) for n, row in enumerate(tweets)
        ],
        tweet_about_entities=[row for n, row in enumerate(links) if n % 90],
        twitter_sentiments=sentiments + sentiments[::70] * 2,
    )
    sync_mirror(spark, old_source, str(tmp_path), WATERMARK)
    with pytest.raises(Stopped), stopping_before_file("0000000002.json"):
        repair_mirror(spark, awkward_source, str(tmp_path))
    repairs = repair_mirror(spark, awkward_source, str(tmp_path))

    names = zip(("earlier_tweets", "earlier_links", "earlier_sentiments"), FACT_TABLES)
    old_tables = {
        name: pq.read_table(f"{old_source}/{table}.parquet") for name, table in names
    }
    expected = run_sql(awkward_source, "FROM {{mirror_repairs}}", **old_tables)
    assert set(expected["relation"].to_pylist()) == set(FACT_TABLES)
    assert_same_rows(repairs, expected)
    for table in FACT_TABLES:
        expected_rows = (
            row
            for row in read_source_rows(awkward_source, table)
            if row[-1] < WATERMARK
        )
        assert read_mirrored_rows(spark, tmp_path, table) == Counter(expected_rows)

    mtimes = get_file_mtimes(tmp_path)
    assert repair_mirror(spark, awkward_source, str(tmp_path)).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes
    with pytest.raises(SourceError, match="not a mirror"):
        repair_mirror(spark, awkward_source, old_source)


def test_repair_rewrites_only_changed_partitions_from_start_date(
    spark, make_source, tmp_path
):
    def make_tweet(day, retweets=5, likes=None):
        return (
            day,
            jan_utc(f"{day} 12:00"),
            retweets,
            likes,
            None,
            jan_utc(f"{day} 12:05"),
        )

    old_source = make_source(
        vw_tweets=[*map(make_tweet, (20, 21, 22, 23)), (1, None, *make_tweet(22)[2:])]
    )
    new_source = make_source(
        vw_tweets=[
            make_tweet(21),
            make_tweet(22, None, 5),
            make_tweet(24),
            make_tweet(30),
        ]
    )
    old_mirror = sync_mirror(spark, old_source, str(tmp_path), WATERMARK)
    assert sorted(
        collect_rows(repair_mirror(spark, new_source, str(tmp_path), date(2024, 1, 21)))
    ) == [
        (TWEETS, date(2024, 1, 22), 1, 1, 1),
        (TWEETS, date(2024, 1, 23), 0, 0, 1),
        (TWEETS, date(2024, 1, 24), 1, 1, 0),
    ]
    new_mirror = Mirror.latest(spark, str(tmp_path))
    assert [p.day for p in old_mirror.pieces if p not in new_mirror.pieces] == [
        "2024-01-22",
        "2024-01-23",
    ]
    assert sorted(row[0] for row in read_mirrored_rows(spark, tmp_path, TWEETS)) == [
        1,
        20,
        21,
        22,
        24,
    ]

    assert (
        cli.main(
            ["repair", "--source", new_source, "--output-dir", str(tmp_path)], spark
        )
        == 0
    )
    assert sorted(row[0] for row in read_mirrored_rows(spark, tmp_path, TWEETS)) == [
        21,
        22,
        24,
    ]


def test_sync_and_repair_do_not_restore_erased_tweets(spark, make_source, tmp_path):
    tables = golden_tables()
    first_arrival = jan_utc("30 10:00")
    second_arrival = jan_utc("31 10:00")
    tables[TWEETS] += [
        (tweet_id, jan_utc("29 09:00"), 200, 200, 200, first_arrival)
        for tweet_id in (13, 14, 15)
    ]
    tables[LINKS] += [
        (200, 13, 2, first_arrival),
        (201, 14, 2, first_arrival),
        (202, None, 2, first_arrival),
    ]
    tables[SENTIMENTS] += [
        (link_id, link_id, "neutral", 0.5, second_arrival)
        for link_id in (103, 200, 201, 202)
    ]
    source = make_source(**tables)
    mirror = f"{tmp_path}/mirror"
    reports = f"{tmp_path}/reports"
    sync_mirror(spark, source, mirror, jan_utc("30 09:00"))
    report_backfill(
        spark, mirror, date(2024, 1, 30), date(2024, 1, 30), output_dir=reports
    )
    ids = spark.sql("VALUES (13), (15)").toDF("tweet_id")
    erase_tweets(spark, ids, mirror, reports, f"{tmp_path}/erasure")

    for watermark in (jan_utc("31 09:00"), jan_utc("31 23:00")):
        sync_mirror(spark, source, mirror, watermark)
    assert repair_mirror(spark, source, mirror).isEmpty()
    for table, key_index, erased_ids in (
        (TWEETS, 0, {13, 15}),
        (LINKS, 1, {13}),
        (SENTIMENTS, 1, {103, 200}),
    ):
        retained = (row for row in tables[table] if row[key_index] not in erased_ids)
        assert read_mirrored_rows(spark, mirror, table) == Counter(retained)
