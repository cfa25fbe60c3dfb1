"""Versioned Parquet tables with atomic, partition-level updates.

Every update writes its partitions to a new folder under ``data/`` and then adds a manifest to
``commits/`` that lists the folders in the table. Data files are immutable, so a job that fails at
any point leaves the previous version readable. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terracetalk.sources.literals import create_literal_df
from terracetalk.storage.files import COMPRESSION, Folder
from terracetalk.storage.scratch import materialize

MAX_FRAGMENTS = 64

_PARTITION = "part"

Watermark = int | list
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class VersionedTable:
    """A Parquet table backed by a commit log. Readers need only its ``path``.

    Writers also pass the schema as ``columns`` and a ``partition`` expression, such as a date. The
    expression must be non-null and low-cardinality, since partition names are held in memory.

    An update can carry a monotonically increasing watermark, ``mark``, such as a batch ID or a list
    of offsets. It is committed with the data, and an update at or below the committed watermark is
    skipped, which makes replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType | str | None = None,
        partition: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._declared = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )
        self._partition = (
            F.lit("all") if partition is None else partition.cast("string")
        )
        self._version = 0
        self._commit = {"mark": None, "schema": None, "partitions": {}}
        if commits := self._folder.names("commits"):
            self._load(int(commits[-1].removesuffix(".json")))

    @property
    def mark(self) -> Watermark | None:
        """The most recently committed watermark, if any."""
        return self._latest()["mark"]

    @property
    def partitions(self) -> list[str]:
        """The sorted names of all committed partitions, including empty ones."""
        return sorted(self._latest()["partitions"])

    @property
    def schema(self) -> StructType:
        if self._declared is not None:
            return self._declared
        if schema_json := self._latest()["schema"]:
            return StructType.fromJson(schema_json)
        raise FileNotFoundError(f"no table has been written to {self._folder.path}")

    def has_reached(self, mark: Watermark | None) -> bool:
        """Return whether the committed watermark is at or past ``mark``."""
        committed_mark = self.mark
        return (
            mark is not None and committed_mark is not None and mark <= committed_mark
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions. Later updates do not affect it."""
        manifest = self._latest()["partitions"]
        names = (
            manifest.keys()
            if partitions is None
            else manifest.keys() & map(str, partitions)
        )
        paths = [
            self._folder / folder for name in sorted(names) for folder in manifest[name]
        ]
        if not paths:
            return create_literal_df(self._spark, [], self.schema)
        return self._spark.read.schema(self.schema).parquet(*paths)

    def partitions_from(self, start_date: date) -> list[str]:
        """Return the partitions on or after ``start_date`` in a date-partitioned table."""
        return [name for name in self.partitions if name >= start_date.isoformat()]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partitions that ``rows`` belong to."""
        return [name for (name,) in rows.select(self._partition).distinct().collect()]

    def append(
        self,
        rows: DataFrame,
        replacing: Iterable[object] = (),
        mark: Watermark | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append ``rows`` after dropping the partitions in ``replacing``.

        Fragmented partitions are compacted in the same commit. Disable ``rebalance`` to avoid a
        shuffle when the rows are evenly distributed across tasks and span few partitions.
        """
        if self.has_reached(mark):
            return
        manifest = self._commit["partitions"]
        dropped = set(map(str, replacing))
        retained = {
            name: folders for name, folders in manifest.items() if name not in dropped
        }
        if fragmented := [
            name for name, folders in retained.items() if len(folders) >= MAX_FRAGMENTS
        ]:
            rows = rows.select(*self.schema.names).union(self.read(fragmented))
            retained |= {name: [] for name in fragmented}
        written = self._write(rows, rebalance or bool(fragmented))
        updated = {
            name: retained.get(name, []) + folders for name, folders in written.items()
        }
        self._publish(retained | updated, mark)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object] = (),
        mark: Watermark | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the rest of ``partitions``."""
        if not self.has_reached(mark):
            truncated = {str(name): [] for name in partitions}
            self._publish(
                self._commit["partitions"] | truncated | self._write(rows), mark
            )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: MergeFunction,
        mark: Watermark | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        if self.has_reached(mark):
            return
        affected_partitions = []
        if self.partitions:
            updates_df = materialize(updates_df)
            affected_partitions = self.partitions_of(updates_df)
        self.replace(
            merge_fn(self.read(affected_partitions), updates_df),
            affected_partitions,
            mark,
        )

    def unused_folders(self) -> list[str]:
        """List folders unused by the current version. Delete them only when no writer is active."""
        referenced = {
            folder
            for folders in self._latest()["partitions"].values()
            for folder in folders
        }
        return [
            self._folder / folder
            for update_id in self._folder.names("data")
            for folder in self._partition_folders(f"data/{update_id}").values()
            if folder not in referenced
        ]

    def _write(self, rows: DataFrame, rebalance: bool = True) -> dict[str, list[str]]:
        update_dir = f"data/{uuid.uuid4().hex}"
        columns = (F.col(field.name).cast(field.dataType) for field in self.schema)
        projected_df = rows.select(*columns, self._partition.alias(_PARTITION))
        # Rebalancing splits a large partition into many files and coalesces a small one into one.
        output_df = (
            projected_df.hint("rebalance", _PARTITION) if rebalance else projected_df
        )
        writer = output_df.write.partitionBy(_PARTITION)
        writer.parquet(self._folder / update_dir, compression=COMPRESSION)
        return {
            name: [folder]
            for name, folder in self._partition_folders(update_dir).items()
        }

    def _partition_folders(self, update_dir: str) -> dict[str, str]:
        prefix = f"{_PARTITION}="
        entries = (
            entry
            for entry in self._folder.names(update_dir)
            if entry.startswith(prefix)
        )
        return {
            unquote(entry.removeprefix(prefix)): f"{update_dir}/{entry}"
            for entry in entries
        }

    def _publish(
        self, partitions: dict[str, list[str]], mark: Watermark | None
    ) -> None:
        commit = {
            "mark": self._commit["mark"] if mark is None else mark,
            "schema": self.schema.jsonValue(),
            "partitions": partitions,
        }
        self._folder.write_text(_commit_file(self._version + 1), json.dumps(commit))
        self._version, self._commit = self._version + 1, commit

    def _latest(self) -> dict:
        while self._folder.exists(_commit_file(self._version + 1)):
            self._load(self._version + 1)
        return self._commit

    def _load(self, version: int) -> None:
        self._commit = json.loads(self._folder.read_text(_commit_file(version)))
        self._version = version


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"


def aggregate_on(keys: Sequence[str], *aggregates: Column) -> MergeFunction:
    """Build a :meth:`VersionedTable.merge` function that aggregates old and new rows by key."""

    def merge_fn(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(updates_df, allowMissingColumns=True)
        return combined_df.groupBy(*keys).agg(*aggregates)

    return merge_fn
