"""Tests for versioned tables, shared scratch storage and source validation."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from terracetalk import SourceError, open_tables
from terracetalk.plans.metrics import single_pattern_metrics
from terracetalk.schemas import ARRIVAL_TIME_COLUMNS, ENTITIES, MENTION_TABLES, TWEETS
from terracetalk.sources.literals import create_literal_df
from terracetalk.storage import versioned
from terracetalk.storage.files import Folder
from terracetalk.storage.scratch import (
    IterationCheckpoint,
    new_scratch_path,
    ensure_checkpoint_dir,
    store,
    working_tables,
)
from terracetalk.storage.versioned import VersionedTable, aggregate_on
from tests.samples import golden_tables
from tests.support import Stopped, collect_rows, stopping_before_commit

SCHEMA = "shelf string, amount long"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, F.col("shelf"))


@pytest.fixture
def rows(spark):
    return lambda **amounts: create_literal_df(spark, amounts.items(), SCHEMA)


def test_updates_modify_only_affected_partitions(spark, tmp_path, table, rows):
    reader = VersionedTable(spark, str(tmp_path))
    assert table.read().isEmpty()
    table.replace(rows(a=1, b=2, c=3))
    snapshot_df = table.read()
    table.merge(
        rows(a=10, d=4), aggregate_on(["shelf"], F.sum("amount").alias("amount"))
    )
    table.replace(rows(), ["b"])
    table.append(rows(c=5))
    assert sorted(collect_rows(reader.read())) == [
        ("a", 11),
        ("c", 3),
        ("c", 5),
        ("d", 4),
    ]
    assert sorted(collect_rows(snapshot_df)) == [("a", 1), ("b", 2), ("c", 3)]
    assert [folder[-1] for folder in table.unused_folders()] == ["a", "b"]


def test_updates_are_atomic_and_idempotent(table, rows):
    table.append(rows(a=1), mark=0)
    with stopping_before_commit(1), pytest.raises(Stopped):
        table.replace(rows(a=2), mark=1)
    table.append(rows(a=1), mark=0)
    assert (collect_rows(table.read()), table.mark) == ([("a", 1)], 0)


def test_fragmented_partitions_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FRAGMENTS", 3)
    for amount in range(5):
        table.append(rows(a=amount))
    assert sorted(collect_rows(table.read())) == [("a", amount) for amount in range(5)]
    assert len(table.read().inputFiles()) <= 3


def test_partition_values_support_special_characters(table, rows):
    amounts_by_partition = {"50%: a/b": 1, "x=[y]*": 2}
    table.append(rows(**amounts_by_partition))
    assert table.partitions == sorted(amounts_by_partition)
    assert collect_rows(table.read(["50%: a/b"])) == [("50%: a/b", 1)]


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("notes/a.txt", "größer")
    with pytest.raises(FileExistsError):
        folder.write_text("notes/a.txt", "other")
    assert folder.read_text("notes/a.txt") == "größer"
    assert folder.names() == ["notes"]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_iteration_checkpoint_keeps_only_latest_iteration(spark):
    checkpoint = IterationCheckpoint(spark)
    first_df = checkpoint.replace(spark.range(3))
    second_df = checkpoint.replace(first_df.filter("id > 0"))
    assert second_df.count() == 2
    assert not any(Folder(spark, path).exists() for path in first_df.inputFiles())


def test_working_tables_cleans_up_only_its_own_scope_on_failure(spark):
    outer_df = store(spark.range(3))
    outer_checkpoint = IterationCheckpoint(spark)
    with pytest.raises(Stopped), working_tables(spark):
        scoped_dfs = [store(outer_df), IterationCheckpoint(spark).replace(outer_df)]
        result_df = outer_checkpoint.replace(scoped_dfs[0].union(scoped_dfs[1]))
        raise Stopped
    assert not any(
        Folder(spark, path).exists() for df in scoped_dfs for path in df.inputFiles()
    )
    assert (outer_df.count(), result_df.count(), store(result_df).count()) == (3, 6, 6)


def test_open_tables_does_not_modify_session_config(spark, golden_source):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert open_tables(session, golden_source).tweets.count() == 4
    assert session.conf.getAll == original_conf


def test_source_error_lists_missing_columns(spark, make_source):
    source = make_source(**golden_tables())
    path = f"{source}/{TWEETS}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["like_count", "fetched_at"]), path)
    with pytest.raises(SourceError, match="like_count$"):
        open_tables(spark, source).verify(MENTION_TABLES)
    with pytest.raises(SourceError, match="like_count, fetched_at$"):
        open_tables(spark, source).verify([TWEETS], stamped=True)
