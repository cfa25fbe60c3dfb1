"""Test mirror syncs, partition pruning by day and tweet erasure."""

import json
import re
import shutil
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from terracetalk import Mirror, SourceError, cli, open_tables
from terracetalk.jobs.backfill import backfill_table, report_backfill
from terracetalk.jobs.erasure import SUMMARY, erase_tweets, invalid_or_deleted_tweets
from terracetalk.jobs.mirror import mirrored_report_run, source_mirror_sync, sync_mirror
from terracetalk.schemas import ENTITIES, FACT_TABLES, LINKS, SENTIMENTS, TWEETS
from terracetalk.windows import DAY, HOUR
from tests.samples import RUN_TIME, SYNC_WATERMARKS, TRAILING_WINDOW, jan_utc, entity
from tests.support import (
    Stopped,
    assert_matches_definition,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    run_sql,
    read_source_rows,
    stopping_before_commit,
    stopping_before_file,
)

AFTER_ALL_ARRIVALS = RUN_TIME + 60 * DAY
DAYS = date(2024, 1, 28), date(2024, 1, 29)
CUTOFFS = (
    "cutoffs (cutoff) AS (VALUES (TIMESTAMP '2024-01-28 09:00'), ('2024-01-29 09:00'))"
)


def scanned_days(df) -> set[str]:
    return {re.search("row_day=2024-01-(..)", path)[1] for path in df.inputFiles()}


def rows_on_disk(mirror, table) -> Counter:
    files = (
        pq.ParquetFile(path).read() for path in (mirror / table).rglob("*.parquet")
    )
    return Counter(row[0] for file in files for row in collect_rows(file))


def test_sync_resumes_after_failure_and_is_idempotent(spark, awkward_source, tmp_path):
    def assert_synced_up_to(watermark):
        mirrored = open_tables(spark, tmp_path)
        for table in FACT_TABLES:
            expected = (
                row
                for row in read_source_rows(awkward_source, table)
                if row[-1] < watermark
            )
            assert Counter(collect_rows(mirrored.read(table))) == Counter(expected)

    with pytest.raises(Stopped), stopping_before_file("0000000002.json"):
        source_mirror_sync(spark, awkward_source, SYNC_WATERMARKS, str(tmp_path))
    assert_synced_up_to(SYNC_WATERMARKS[0])

    sync_summary = source_mirror_sync(
        spark, awkward_source, SYNC_WATERMARKS, str(tmp_path)
    )
    assert_matches_definition(sync_summary, awkward_source, "source_mirror_sync")
    assert_synced_up_to(SYNC_WATERMARKS[-1])

    mtimes = get_file_mtimes(tmp_path)
    rerun_summary = source_mirror_sync(
        spark, awkward_source, SYNC_WATERMARKS, str(tmp_path)
    )
    assert_same_rows(rerun_summary, sync_summary)
    assert get_file_mtimes(tmp_path) == mtimes

    reports = mirrored_report_run(
        spark, awkward_source, RUN_TIME, mirror_dir=str(tmp_path)
    )
    assert_matches_definition(reports, awkward_source, "mirrored_report_run")


def test_window_scans_only_matching_days_and_partitions_referencing_them(
    spark, make_source, tmp_path
):
    noon = {day: jan_utc(f"{day} 12:00") for day in range(20, 31)}
    late_row = (99, 128, "negative", 1.0, noon[30] + DAY)
    source = make_source(
        entities=[entity(1, "Old Name")],
        vw_tweets=[(day, time, 0, 0, 0, time) for day, time in noon.items()],
        tweet_about_entities=[(100 + day, day, 1, time) for day, time in noon.items()],
        twitter_sentiments=[
            *((d, 100 + d, "", 1.0, time) for d, time in noon.items()),
            late_row,
        ],
    )
    sync_mirror(spark, source, str(tmp_path), AFTER_ALL_ARRIVALS)
    tables = (
        open_tables(spark, tmp_path)
        .as_known_at(AFTER_ALL_ARRIVALS)
        .during(TRAILING_WINDOW)
    )
    assert scanned_days(tables.tweets) == scanned_days(tables.links) == {"28", "29"}
    assert scanned_days(tables.sentiments) == {"28", "29", "31"}
    assert sorted(row.sentiment_id for row in tables.sentiments.collect()) == [28, 99]

    updated_source = make_source(entities=[entity(1, "New Name")])
    sync_mirror(spark, updated_source, str(tmp_path), AFTER_ALL_ARRIVALS + HOUR)
    assert collect_rows(open_tables(spark, tmp_path).read(ENTITIES)) == [
        entity(1, "New Name")
    ]
    assert (
        tables.entities.first().entity_name == "Old Name"
    ), "an open mirror stays at its version"


def test_erasure_in_two_batches_resumes_after_failures(spark, awkward_source, tmp_path):
    mirror = tmp_path / "mirror"
    reports = str(tmp_path / "reports")
    sync_mirror(spark, awkward_source, str(mirror), AFTER_ALL_ARRIVALS)
    report_backfill(spark, awkward_source, *DAYS, output_dir=reports)
    ids = invalid_or_deleted_tweets(spark, awkward_source)
    source_mtimes = get_file_mtimes(awkward_source)
    assert_matches_definition(ids, awkward_source, "invalid_or_deleted_tweets")

    def erase_batch(batch: int):
        batch_ids = ids.filter(f"tweet_id % 2 = {batch}")
        requested_ids = batch_ids.union(batch_ids).union(
            spark.sql("VALUES (NULL), (-77)")
        )
        return erase_tweets(
            spark, requested_ids, str(mirror), reports, str(tmp_path / f"lot{batch}")
        )

    failure_points = map(
        stopping_before_file, ("places/_SUCCESS", "0000000002.json", SUMMARY)
    )
    for failure_point in (
        next(failure_points),
        stopping_before_commit(1),
        *failure_points,
    ):
        with pytest.raises(Stopped), failure_point:
            erase_batch(0)
    first_batch_cte = (
        "erased AS (FROM {{invalid_or_deleted_tweets}} WHERE tweet_id % 2 = 0)"
    )
    expected_log = run_sql(
        awkward_source,
        f"WITH {first_batch_cte}, {CUTOFFS} " + "FROM {{erasure_change_log}}",
    )
    assert set(expected_log["outcome"].to_pylist()) == {"removed", "restated"}
    assert_same_rows(erase_batch(0), expected_log)
    erase_batch(1)
    mtimes = get_file_mtimes(tmp_path)
    assert_same_rows(erase_batch(0), expected_log)
    assert (get_file_mtimes(tmp_path), get_file_mtimes(awkward_source)) == (
        mtimes,
        source_mtimes,
    )

    retained_sql = (
        "FROM {{mention_rows}} ANTI JOIN {{invalid_or_deleted_tweets}} USING (tweet_id)"
    )
    expected_sql = (
        f"WITH mentions AS ({retained_sql}), {CUTOFFS} " + "FROM {{cutoff_reports}}"
    )
    assert_same_rows(
        backfill_table(spark, reports).read(), run_sql(awkward_source, expected_sql)
    )
    summaries = [
        json.loads((tmp_path / f"lot{batch}" / SUMMARY).read_text()) for batch in (0, 1)
    ]
    tweet_ids = {tweet_id for (tweet_id,) in ids.collect()}
    link_ids = {
        row[0] for row in read_source_rows(awkward_source, LINKS) if row[1] in tweet_ids
    }
    for table, key_index, erased_ids in (
        (TWEETS, 0, tweet_ids),
        (LINKS, 1, tweet_ids),
        (SENTIMENTS, 1, link_ids),
    ):
        rows = read_source_rows(awkward_source, table)
        retained = Counter(row[0] for row in rows if row[key_index] not in erased_ids)
        assert rows_on_disk(mirror, table) == retained
        assert (
            sum(summary["erased_rows"][table] for summary in summaries)
            == len(rows) - retained.total()
        )
        days = Mirror.latest(spark, str(mirror)).days
        assert (
            sum(day.row_count for day in days if day.table == table) == retained.total()
        )


def test_erasure_lists_folders_from_previous_runs_and_preserves_unaffected_reports(
    spark, golden_source, tmp_path
):
    sync_mirror(spark, golden_source, str(tmp_path / "original"), AFTER_ALL_ARRIVALS)
    mirror = shutil.copytree(tmp_path / "original", tmp_path / "mirror")
    reports = tmp_path / "past"
    report_backfill(
        spark, mirror, date(2024, 1, 29), date(2024, 1, 30), output_dir=str(reports)
    )
    report_table = backfill_table(spark, str(reports))
    unaffected_files = {
        path for path in report_table.read().inputFiles() if "2024-01-29T" in path
    }
    (tmp_path / "ids.txt").write_text("13\n")
    command = f"erase --tweet-ids {tmp_path}/ids.txt --reports-dir {reports} --mirror-dir {mirror}"
    assert cli.main([*command.split(), "--output-dir", f"{tmp_path}/out"], spark) == 0

    assert unaffected_files < set(report_table.read().inputFiles())
    change_log = pq.read_table(tmp_path / "out/change_log").to_pylist()
    assert sorted(
        (row["outcome"], row["old_total_engagement"]) for row in change_log
    ) == [
        ("removed", 300),
        ("restated", 338),
    ]
    summary = json.loads((tmp_path / "out" / SUMMARY).read_text())
    assert summary["erased_rows"] == dict.fromkeys(FACT_TABLES, 1)
    assert [path.split("/")[-3] for path in summary["folders_to_delete"]] == list(
        FACT_TABLES
    )
    assert 13 in rows_on_disk(mirror, TWEETS)
    assert open_tables(spark, mirror).tweets.filter("tweet_id = 13").isEmpty()

    erased_ids = spark.sql("SELECT 13 AS tweet_id")
    mtimes = get_file_mtimes(mirror) | get_file_mtimes(reports)
    assert erase_tweets(
        spark, erased_ids, str(mirror), str(reports), f"{tmp_path}/again"
    ).isEmpty()
    assert get_file_mtimes(mirror) | get_file_mtimes(reports) == mtimes
    with pytest.raises(SourceError, match="not a mirror"):
        erase_tweets(
            spark, erased_ids, golden_source, str(reports), f"{tmp_path}/refused"
        )
