"""Helpers for comparing results with SQL and pure Python reference implementations."""

import csv
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from terracetalk.definitions import expand_includes, load_sql_definition
from terracetalk.schemas import SOURCE_SCHEMAS
from terracetalk.storage.files import Folder
from terracetalk.storage.versioned import VersionedTable


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(number: int) -> Iterator[None]:
    """Fail the ``number``-th commit across all tables, after its data files are written."""
    original_publish = VersionedTable._publish
    commit_counter = count(1)

    def publish_or_fail(*args):
        if next(commit_counter) == number:
            raise Stopped
        original_publish(*args)

    with mock.patch.object(VersionedTable, "_publish", publish_or_fail):
        yield


@contextmanager
def stopping_before_file(ending: str) -> Iterator[None]:
    """Fail a job just before it writes a text file whose name ends with ``ending``."""
    original_write_text = Folder.write_text

    def write_or_fail(folder, name, text):
        if name.endswith(ending):
            raise Stopped
        original_write_text(folder, name, text)

    with mock.patch.object(Folder, "write_text", write_or_fail):
        yield


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def checkpointed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan before each checkpoint truncates its lineage."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def capture_plan(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    with mock.patch.object(df_class, "checkpoint", capture_plan):
        yield plans


@contextmanager
def written_plans() -> Iterator[dict[str, str]]:
    """Capture the physical plan of each Parquet write in the block, keyed by output path."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def capture_plan(writer, path, **options):
        plans[path] = physical_plan(writer._df)
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan):
        yield plans


def run_sql(source: str, statement: str, **overrides: pa.Table) -> pa.Table:
    """Run a statement in DuckDB over a source folder. ``overrides`` replaces or adds tables."""
    with duckdb.connect() as connection:
        tables = {
            table: pq.read_table(f"{source}/{table}.parquet")
            for table in SOURCE_SCHEMAS
        }
        for table, rows in (tables | overrides).items():
            connection.register("arrow_rows", rows)
            connection.execute(f"CREATE TABLE {table} AS FROM arrow_rows")
        return connection.sql(expand_includes(statement)).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timezone-aware timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [tuple(row.values()) for row in table.to_pylist()]


def read_source_rows(source: str, table: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{source}/{table}.parquet"))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name}: {actual_col.type} is not {expected_col.type}"
        assert actual_col.null_count == expected_col.null_count, name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-10, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_matches_definition(actual: DataFrame, source: str, name: str) -> None:
    expected = run_sql(source, load_sql_definition(name))
    assert expected.num_rows > 0, "the sample tables leave nothing to compare"
    assert_same_rows(actual, expected)


def read_report(folder: Path) -> list[dict[str, str]]:
    """Read the rows of a report's CSV part files, in order."""
    rows = []
    for part_file in sorted(folder.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> set[tuple[int, int, int]]:
    """Return (node, smallest node in its component, component size) for each node."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        (node, min(component), len(component)) for node, component in components.items()
    }
