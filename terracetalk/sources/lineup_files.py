"""Parsing of raw lineup CSV files, which have inconsistent headers and per-league separators.

Each file is one row of a table, so any number of files can be validated and parsed in parallel
without a shuffle, and an invalid file does not affect the others. A league's full lineup file on
disk is instead read as one row per record.
"""

from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracetalk.functions.csv_text import cell_text, has_open_quote, split_records
from terracetalk.functions.text import is_present, name_key
from terracetalk.leagues import LEAGUES, get_league
from terracetalk.sources.csv_records import assemble_records

OK = "ok"
# The records of a file on disk are validated and numbered in chunks of this size.
RECORDS_PER_STRETCH = 250_000

# Header aliases accepted for each required column when its canonical name is absent.
HEADER_ALIASES = {
    "team_name": ("team", "teamname"),
    "player_name": ("player", "playername"),
}


class LineupFileError(ValueError):
    """Raised when a lineup file that a report depends on is unreadable or invalid."""


def parse_lineup_files(files: DataFrame) -> DataFrame:
    """Add each file's ``status``, its ``record_count`` and its complete ``listings``.

    The status is ``ok`` or the first error that applies: ``unknown_league``, ``empty``,
    ``missing_column``, ``ambiguous_column`` or ``malformed`` (an unclosed quote, or a record
    with more cells than the header). The other two columns are null for a rejected file.
    """
    records_by_league = (
        F.when(
            F.col("league") == name,
            split_records(F.col("content"), league.lineup_separator),
        )
        for name, league in LEAGUES.items()
    )
    is_valid = F.col("status") == OK
    return _with_status(
        files.withColumn("records", F.coalesce(*records_by_league))
    ).select(
        *files.columns,
        "status",
        F.when(is_valid, F.size("records") - 1).cast("long").alias("record_count"),
        F.when(is_valid, _extract_listings()).alias("listings"),
    )


def explode_listings(parsed_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the listings of valid files, with row numbers, name keys and ``extra_columns``."""
    # Exploding the bare column would make Spark add a filter that parses each file again.
    listings = F.posexplode(F.coalesce("listings", F.array())).alias("index", "listing")
    return parsed_files.select("file_id", "league", *extra_columns, listings).select(
        "file_id",
        (F.col("index") + 1).cast("long").alias("row_no"),
        "league",
        "listing.team_name",
        "listing.player_name",
        name_key("listing.team_name").alias("team_key"),
        name_key("listing.player_name").alias("player_key"),
        *extra_columns,
    )


def combine_lineup_files(parsed_files: DataFrame) -> DataFrame:
    """Combine the valid files into one lineup whose ``line_no`` sorts by file, then by row."""
    return explode_listings(parsed_files).withColumn(
        "line_no", F.struct("file_id", "row_no")
    )


def scan_lineup_csv(spark: SparkSession, path: str, league: str) -> DataFrame:
    """Read a league's lineup from one CSV file, raising :class:`LineupFileError` if invalid."""
    try:
        lines = spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        raise LineupFileError(
            f"lineup file {path} of {league} cannot be read: {error}"
        ) from error
    league_config = get_league(league)
    if (
        len(lines.inputFiles()) > 1
        and lines.select("_metadata.file_path").distinct().count() > 1
    ):
        raise LineupFileError(
            f"{path} holds several files; load them as the lineup_files table"
        )
    records, has_unclosed_quote = assemble_records(
        lines, league_config.lineup_separator
    )
    header_df = (
        records.orderBy("record_no")
        .limit(1)
        .withColumn("league", F.lit(league_config.name))
    )
    header_row = _with_status(header_df.withColumn("records", F.array("cells"))).first()
    status = (
        header_row.status
        if header_row
        else "malformed" if has_unclosed_quote else "empty"
    )
    if status != OK:
        raise LineupFileError(f"lineup file {path} is rejected: {status}")

    data_records = records.filter(F.col("record_no") > header_row.record_no).select(
        "record_no",
        F.floor(F.col("record_no") / RECORDS_PER_STRETCH).alias("stretch"),
        (F.size("cells") > len(header_row.header)).alias("too_wide"),
        cell_text(F.get("cells", header_row.team_places[0])).alias("team_name"),
        cell_text(F.get("cells", header_row.player_places[0])).alias("player_name"),
    )
    is_complete = is_present(F.col("team_name")) & is_present(F.col("player_name"))
    chunk_stats = (
        data_records.groupBy("stretch")
        .agg(F.count_if(is_complete), F.max("too_wide"))
        .collect()
    )
    if has_unclosed_quote or any(too_wide for _, _, too_wide in chunk_stats):
        raise LineupFileError(f"lineup file {path} is rejected: malformed")

    lineup = data_records.filter(is_complete).select(
        F.lit(0).cast("long").alias("file_id"),
        _listing_row_number({chunk: count for chunk, count, _ in chunk_stats}).alias(
            "row_no"
        ),
        F.lit(league_config.name).alias("league"),
        "team_name",
        "player_name",
        name_key("team_name").alias("team_key"),
        name_key("player_name").alias("player_key"),
    )
    return lineup.withColumn("line_no", F.struct("file_id", "row_no"))


def _listing_row_number(listing_counts: dict[int, int]) -> Column:
    """Return a listing's row number within its file, given the listing count of each chunk."""
    chunk_sizes = (
        listing_counts.get(chunk, 0) for chunk in range(max(listing_counts, default=0))
    )
    chunk_offsets = F.lit(list(accumulate(chunk_sizes, initial=0))).cast("array<long>")
    row_in_chunk = F.row_number().over(
        Window.partitionBy("stretch").orderBy("record_no")
    )
    return F.get(chunk_offsets, F.col("stretch").cast("int")) + row_in_chunk


def _with_status(files: DataFrame) -> DataFrame:
    """Add each file's ``header``, required column positions and ``status`` from its ``records``."""
    return (
        files.withColumn(
            "header", F.transform(F.get("records", 0), _normalize_header_name)
        )
        .withColumn("team_places", _header_positions("team_name"))
        .withColumn("player_places", _header_positions("player_name"))
        .withColumn("status", _file_status())
    )


def _normalize_header_name(cell: Column) -> Column:
    """Trim and lowercase a header name, and only then remove its byte-order marks."""
    return F.replace(name_key(cell_text(cell)), F.lit("\ufeff"))


def _header_positions(column: str) -> Column:
    """Return the positions of ``column`` in the header, falling back to its aliases."""

    def find_positions(names: tuple[str, ...]) -> Column:
        matches = F.transform(
            "header", lambda name, index: F.when(name.isin(*names), index)
        )
        return F.array_compact(matches)

    positions = find_positions((column,))
    return F.when(F.size(positions) > 0, positions).otherwise(
        find_positions(HEADER_ALIASES[column])
    )


def _file_status() -> Column:
    match_counts = F.size("team_places"), F.size("player_places")
    # An unclosed quote extends to the end of the file, so only the last cell can have one.
    has_unclosed_quote = has_open_quote(F.element_at(F.element_at("records", -1), -1))
    too_wide = F.exists("records", lambda record: F.size(record) > F.size("header"))
    return (
        F.when(
            ~F.coalesce(F.col("league").isin(*LEAGUES), F.lit(False)), "unknown_league"
        )
        .when(F.col("header").isNull(), "empty")
        .when(F.least(*match_counts) == 0, "missing_column")
        .when(F.greatest(*match_counts) > 1, "ambiguous_column")
        .when(has_unclosed_quote | too_wide, "malformed")
        .otherwise(OK)
    )


def _extract_listings() -> Column:
    """Extract the team and player from each data record that has both."""
    pairs = F.transform(
        F.slice("records", 2, F.size("records")),
        lambda record: F.struct(
            cell_text(F.get(record, F.get("team_places", 0))).alias("team_name"),
            cell_text(F.get(record, F.get("player_places", 0))).alias("player_name"),
        ),
    )
    return F.filter(
        pairs, lambda pair: is_present(pair.team_name) & is_present(pair.player_name)
    )
