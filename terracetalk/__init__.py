"""Spark analytics on social media mentions of football teams and players.

Every query is a function ``(spark, source, ...) -> DataFrame``. ``source`` is a directory of
Parquet tables, a mirror or a bucketed copy, a :class:`Database`, or a :class:`Tables` object
wrapping your own DataFrames.
"""

from terracetalk.leagues import LEAGUES, League
from terracetalk.session import build_session
from terracetalk.sources.database import Database
from terracetalk.sources.mirror import Mirror
from terracetalk.sources.parquet import ParquetFolder
from terracetalk.sources.tables import SourceError, Tables, open_tables
from terracetalk.windows import TimeWindow

__all__ = [
    "LEAGUES",
    "Database",
    "League",
    "Mirror",
    "ParquetFolder",
    "SourceError",
    "Tables",
    "TimeWindow",
    "build_session",
    "open_tables",
]
