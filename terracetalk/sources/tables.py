"""Access to the source tables, with columns renamed to the library's standard join keys."""

import operator
import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from typing import Protocol, Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from terracetalk import schemas
from terracetalk.operators.dealing import salted_join
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.reduction import is_broadcastable, prefilter_by_keys
from terracetalk.sources.buckets import LAYOUT_FILE, BucketedFolder
from terracetalk.sources.database import Database
from terracetalk.sources.mirror import Mirror
from terracetalk.sources.parquet import ParquetFolder
from terracetalk.storage.files import Folder
from terracetalk.windows import TimeWindow, as_utc

# Every primary key is named "id". Giving each key one distinct name allows joining by column name.
JOIN_ALIASES = {
    schemas.ENTITIES: {"id": "entity_id", "name": "entity_name"},
    schemas.TWEETS: {"id": "tweet_id"},
    schemas.LINKS: {"id": "link_id"},
    schemas.SENTIMENTS: {"id": "sentiment_id", "tweet_about_entity_id": "link_id"},
}


class SourceError(RuntimeError):
    """Raised when a source table is unreadable or is missing a required column."""


class Store(Protocol):
    """A storage backend for source tables."""

    def columns(self, spark: SparkSession, table: str) -> list[str]:
        """Return the columns actually present in the stored table."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table with its declared schema."""

    def during(self, windows: tuple[TimeWindow, ...]) -> Self:
        """Return a view that may prune tweets outside ``windows`` and the rows referencing them."""


def with_join_aliases(table: str, df: DataFrame) -> DataFrame:
    """Rename a source table's columns using :data:`JOIN_ALIASES`. This is idempotent."""
    return df.withColumnsRenamed(JOIN_ALIASES.get(table, {}))


def join_columns(table: str) -> list[str]:
    """Return a source table's declared column names after :func:`with_join_aliases`."""
    aliases = JOIN_ALIASES.get(table, {})
    return [
        aliases.get(column, column) for column in schemas.SOURCE_SCHEMAS[table].names
    ]


def _table_property(table: str) -> property:
    return property(lambda tables: with_join_aliases(table, tables.read(table)))


@dataclass(frozen=True)
class Tables:
    """The tables of one source, each opened lazily on first access.

    DataFrames in ``frames`` override tables in ``store``, or supply all tables if it is ``None``.
    """

    spark: SparkSession
    store: Store | None = None
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _subjects: tuple[DataFrame, ...] = field(default=(), repr=False)
    _filters: tuple[tuple[str, Column], ...] = field(default=(), repr=False)

    tweets = _table_property(schemas.TWEETS)
    sentiments = _table_property(schemas.SENTIMENTS)
    lineups = _table_property(schemas.LINEUPS)
    lineup_files = _table_property(schemas.LINEUP_FILES)
    watchlists = _table_property(schemas.WATCHLISTS)
    sheets = _table_property(schemas.METRIC_SHEETS)
    requests = _table_property(schemas.REPORT_REQUESTS)
    games = _table_property(schemas.GAMES)
    partner_posts = _table_property(schemas.PARTNER_POSTS)
    reviews = _table_property(schemas.REVIEWS)

    @property
    def entities(self) -> DataFrame:
        """The entities table, with ``tags`` serialized to JSON if it was supplied as an array."""
        df = with_join_aliases(schemas.ENTITIES, self.read(schemas.ENTITIES))
        if isinstance(df.schema["tags"].dataType, ArrayType):
            return df.withColumn("tags", F.to_json("tags"))
        return df

    @property
    def links(self) -> DataFrame:
        """The links table, with any entity filters from :meth:`about` applied."""
        return self.links_in(None)

    def links_in(self, num_partitions: int | None) -> DataFrame:
        """Return :attr:`links`, using ``num_partitions`` partitions for the entity joins."""
        links = with_join_aliases(schemas.LINKS, self.read(schemas.LINKS))
        for entities in self._subjects:
            join_type = "left_semi" if entities.columns == ["entity_id"] else "inner"
            links = salted_join(
                links, entities, num_partitions, ["entity_id"], ["link_id"], join_type
            )
        return links

    @property
    def is_bucketed(self) -> bool:
        """Whether tweets and links are stored in matching buckets."""
        return isinstance(self.store, BucketedFolder) and self.store.is_bucketed(
            schemas.TWEETS, schemas.LINKS
        )

    def links_of(self, tweets: DataFrame) -> DataFrame:
        """Join :attr:`links` to ``tweets``, avoiding a shuffle if both are bucketed."""
        if not self.is_bucketed:
            return skew_aware_join(self.links, tweets, "tweet_id")
        joined_df = replace(self, _subjects=()).links.join(tweets, "tweet_id")
        for entities in self._subjects:
            # Avoid a semi-join: Spark would push it below the tweet join and shuffle all links.
            lookup_df = (
                entities.distinct() if entities.columns == ["entity_id"] else entities
            )
            joined_df = skew_aware_join(joined_df, lookup_df, "entity_id")
        return joined_df

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema and original column names."""
        if table in self.frames:
            return self.frames[table]
        if table not in self._opened:
            self._opened[table] = self._store_of(table).read(self.spark, table)
        df = self._opened[table]
        for condition in (
            condition for name, condition in self._filters if name == table
        ):
            df = df.filter(condition)
        return df

    def declared(self, table: str) -> DataFrame:
        """Conform a table to its declared schema for copying. A missing arrival column is null."""
        df = with_join_aliases(table, self.read(table))
        arrival_col = schemas.ARRIVAL_TIME_COLUMNS.get(table)
        if table == schemas.ENTITIES:
            df = self.entities
        elif arrival_col and arrival_col not in df.columns:
            df = df.withColumn(arrival_col, F.lit(None))
        columns = zip(join_columns(table), schemas.SOURCE_SCHEMAS[table])
        return df.select(
            *(F.col(name).cast(c.dataType).alias(c.name) for name, c in columns)
        )

    def replace(self, frames: Mapping[str, DataFrame]) -> Self:
        """Return a copy with the given tables overridden by ``frames``."""
        return replace(self, frames={**self.frames, **frames})

    def about(self, entities: DataFrame, *columns: str) -> Self:
        """Return a copy with links filtered to the ``entity_id`` values in ``entities``.

        Any ``columns`` are joined onto the links, producing one row per matching entity row.
        """
        return replace(
            self, _subjects=(*self._subjects, entities.select("entity_id", *columns))
        )

    def narrowed_to(self, *windows: TimeWindow) -> Self:
        """Return a view whose store may prune data that is not needed for ``windows``."""
        if (
            self.store is None
            or not windows
            or self.frames.keys() & set(schemas.FACT_TABLES)
        ):
            return self
        return replace(self, store=self.store.during(windows), _opened={})

    def during(self, *windows: TimeWindow) -> Self:
        """Return a copy with tweets filtered to those dated within any of ``windows``.

        For a database source, the filtering of links and sentiments is pushed down.
        """
        in_windows = reduce(
            operator.or_, (w.covers("tweet_date") for w in windows), F.lit(False)
        )
        pruned = self.narrowed_to(*windows)
        if pruned is not self and isinstance(self.store, Database):
            return pruned.replace(
                {schemas.TWEETS: pruned.read(schemas.TWEETS).filter(in_windows)}
            )
        return pruned.with_tweets(in_windows)

    def with_tweets(self, condition: Column) -> Self:
        """Return a copy with tweets filtered by ``condition``.

        Links and sentiments have no date to filter on, so they are prefiltered by join key against
        the matching tweets and the entities from :meth:`about`, before any join shuffles them.
        """
        tweets = self.tweets.filter(condition)
        all_links = with_join_aliases(schemas.LINKS, self.read(schemas.LINKS))
        links = prefilter_by_keys(all_links, tweets, "tweet_id")
        for entities in () if is_broadcastable(all_links) else self._subjects:
            links = prefilter_by_keys(links, entities, "entity_id")
        sentiments = prefilter_by_keys(self.sentiments, links, "link_id")
        return self.replace(dict(zip(schemas.FACT_TABLES, (tweets, links, sentiments))))

    def as_known_at(self, watermark: datetime, since: datetime | None = None) -> Self:
        """Return a copy with only tweets, links and sentiments that arrived before ``watermark``.

        If given, ``since`` is an inclusive lower bound on the arrival time.
        """
        store = self.store
        frames = dict(self.frames)
        filters = list(self._filters)
        for table in schemas.FACT_TABLES:
            arrival_time = F.col(schemas.ARRIVAL_TIME_COLUMNS[table])
            arrival_filter = arrival_time < F.lit(as_utc(watermark))
            if since is not None:
                arrival_filter &= arrival_time >= F.lit(as_utc(since))
            filters.append((table, arrival_filter))
            if table in frames:
                frames[table] = frames[table].filter(arrival_filter)
        snapshot = replace(self, frames=frames, _filters=tuple(filters))
        if isinstance(store, Database | ParquetFolder):
            return replace(
                snapshot, store=replace(store, since=since, mark=watermark), _opened={}
            )
        return snapshot

    def reached_mark(self, mark: datetime) -> datetime:
        """Return the watermark ``mark``, lowered if a database may still receive earlier rows."""
        if isinstance(self.store, Database):
            return min(as_utc(mark), self.store.latest_mark(self.spark))
        return as_utc(mark)

    def arrivals(self, tables: Iterable[str]) -> DataFrame:
        """Return the arrival time of every row in ``tables`` as epoch microseconds (``micros``)."""
        arrival_dfs = (
            self.read(table).select(
                F.unix_micros(schemas.ARRIVAL_TIME_COLUMNS[table]).alias("micros")
            )
            for table in tables
        )
        return reduce(DataFrame.union, arrival_dfs)

    def verify(self, tables: Iterable[str], stamped: bool = False) -> None:
        """Raise :class:`SourceError` if any table is unreadable or is missing required columns.

        Reading with an explicit schema would silently fill a missing Parquet column with nulls.
        Arrival timestamp columns are required only if ``stamped`` is set.
        """
        for table in tables:
            aliases = JOIN_ALIASES.get(table, {})
            actual = {
                aliases.get(column, column) for column in self._stored_columns(table)
            }
            if not stamped:
                actual.add(schemas.ARRIVAL_TIME_COLUMNS.get(table))
            expected = schemas.SOURCE_SCHEMAS[table].names
            if missing := [
                column
                for column in expected
                if aliases.get(column, column) not in actual
            ]:
                raise SourceError(
                    f"table {table} lacks the column(s) {', '.join(missing)}"
                )

    def has(self, table: str) -> bool:
        """Return whether a table is readable and has all required columns."""
        try:
            self.verify([table])
        except SourceError:
            return False
        return True

    def _stored_columns(self, table: str) -> list[str]:
        if table in self.frames:
            return self.frames[table].columns
        try:
            return self._store_of(table).columns(self.spark, table)
        except (PySparkException, Py4JJavaError) as error:
            raise SourceError(f"table {table} cannot be read: {error}") from error

    def _store_of(self, table: str) -> Store:
        if self.store is None:
            raise SourceError(f"table {table} was not given")
        return self.store


Source = str | os.PathLike | Store | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a database, or a directory containing Parquet tables, a mirror or a bucketed copy.

    The result is pinned to a single watermark or version. The session config is not modified.
    """
    if isinstance(source, Tables):
        return source
    if isinstance(source, str | os.PathLike):
        return Tables(spark, _open_store(spark, os.fspath(source)))
    return Tables(spark, source.unpinned() if isinstance(source, Database) else source)


def _open_store(spark: SparkSession, path: str) -> Store:
    try:
        if Folder(spark, path).exists(LAYOUT_FILE):
            return BucketedFolder.open(spark, path)
        mirror = Mirror.latest(spark, path)
    except (PySparkException, Py4JJavaError) as error:
        raise SourceError(f"{path} cannot be read: {error}") from error
    return mirror if mirror.version else ParquetFolder(path)
