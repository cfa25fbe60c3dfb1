"""Base class for streaming jobs: query startup, exactly-once writes and checkpoint recovery."""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from terracetalk.sources.parquet import ParquetFolder
from terracetalk.sources.tables import SourceError, Tables
from terracetalk.storage.files import COMPRESSION, Folder
from terracetalk.storage.versioned import VersionedTable
from terracetalk.windows import HOUR

CHECKPOINT = "checkpoint"
MAX_DELAY = 6 * HOUR


class StreamJob(ABC):
    """A streaming query and the tables it maintains, all stored under ``output_dir``.

    ``static_tables`` supplies the non-streaming inputs, which must not change while the job runs.
    For order-sensitive jobs, ``max_delay`` is the allowed lateness relative to the latest
    timestamp. Rows that exceed it are never dropped; each job documents how it handles them.

    Every table commits the batch ID atomically with its rows. On restart, Spark retries the
    unfinished batch and tables that already committed it skip it, so a new job on the same folder
    resumes without data loss or duplicates.
    """

    streamed: ClassVar[tuple[str, ...]]

    def __init__(
        self, static_tables: Tables, output_dir: str, max_delay: timedelta = MAX_DELAY
    ) -> None:
        self.spark = static_tables.spark
        self.at_rest = static_tables
        self.folder = Folder(self.spark, output_dir)
        self.max_delay = max_delay

    @abstractmethod
    def transform(self, streams: Tables) -> DataFrame:
        """Build the output stream from the input streams of the :attr:`streamed` tables."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a non-empty micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def final_result(self) -> DataFrame:
        """Return the output as if the streams ended now. Writes nothing, so they can continue."""
        return self.result()

    def start(self, streams: Tables, **trigger: str | bool) -> StreamingQuery:
        """Start the query on any streaming source. ``trigger`` goes to ``DataStreamWriter.trigger``."""
        writer = self.transform(streams).writeStream.foreachBatch(self._stage_and_store)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=self.folder / CHECKPOINT)

    def file_feeds(self, landing_dir: str, **options: str) -> Tables:
        """Open a file stream on ``{table}.parquet`` in ``landing_dir`` for each streamed table."""
        if not Folder(self.spark, landing_dir).exists():
            raise SourceError(f"the landing folder {landing_dir} does not exist")
        landing = ParquetFolder(landing_dir)
        streams = {
            name: landing.read_stream(self.spark, name, **options)
            for name in self.streamed
        }
        return Tables(self.spark, frames=streams)

    def catch_up(self, landing_dir: str, **options: str) -> StreamingQuery:
        """Process the files that have landed since the last run and return the terminated query."""
        query = self.start(self.file_feeds(landing_dir, **options), availableNow=True)
        query.awaitTermination()
        return query

    def table(
        self, name: str, schema: StructType | str, partition: Column | None = None
    ) -> VersionedTable:
        """Open a versioned table in the job's output directory."""
        return VersionedTable(self.spark, self.folder / name, schema, partition)

    def _stage_and_store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging the batch runs its stateful operators only once, provides size statistics for join
        # planning, and lets the main session read it, where adaptive execution is not disabled.
        with self.folder.workspace() as workspace:
            path = self.folder / f"{workspace}/batch"
            batch_df.write.parquet(path, compression=COMPRESSION)
            read_schema = StructType(
                [StructField(field.name, field.dataType) for field in batch_df.schema]
            )
            staged_df = self.spark.read.schema(read_schema).parquet(path)
            if not staged_df.isEmpty():
                self.store(staged_df, batch_id)
