"""Parallel parsing of a single CSV file of any size whose cells may contain line breaks.

Spark's CSV reader parses a multiline file in a single task and does not report unclosed quotes.
Here each block of lines is scanned for both possible start states: inside and outside quotes. One
row per block is collected to the driver to resolve its actual start state and record offset.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracetalk.functions.csv_text import ends_in_quotes, split_cells
from terracetalk.sources.literals import create_literal_df
from terracetalk.storage.scratch import store


def assemble_records(lines: DataFrame, separator: str) -> tuple[DataFrame, bool]:
    """Return the parsed records and whether the file ends inside quotes.

    Each record has its ``cells`` and an increasing ``record_no``. ``lines`` is a single file, read
    as text and split on line feeds. A record's trailing carriage return is stripped. Empty lines
    and a final record with an unclosed quote are dropped.
    """
    line_states = store(_with_quote_states(lines, separator))
    block_starts, record_count, has_unclosed_quote = _resolve_block_start_states(
        line_states
    )
    record_no = F.col("first_record") + F.get("courses", "begins_open")["ended_before"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "serial", "value")))
    record = F.regexp_replace(F.array_join(sorted_lines["value"], "\n"), r"\r\z", "")
    records = (
        line_states.join(F.broadcast(block_starts), "block")
        .withColumn("record_no", record_no)
        .filter(F.col("record_no") < record_count)
        .groupBy("record_no")
        .agg(record.alias("record"))
        .filter(F.col("record") != "")
        .select("record_no", split_cells(F.col("record"), separator).alias("cells"))
    )
    return store(records), has_unclosed_quote


def _with_quote_states(lines: DataFrame, separator: str) -> DataFrame:
    """Add ``courses``: each line's parser state if its block starts outside or inside quotes."""
    block_window = Window.partitionBy("block").orderBy("serial")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = F.col("opens")
    stays_open = F.col("stays_open")
    # A line preserves the quote state, toggles it, or resets it regardless of the previous state.
    reset_state = F.when(
        opens_quote == stays_open, opens_quote.cast("int") + F.col("flips")
    )

    def build_quote_state(begins_open: int) -> Column:
        ends_open = (F.coalesce("settled", F.lit(begins_open)) + F.col("flips")) % 2
        preceding_records = F.count_if(ends_open == 0).over(preceding_window)
        return F.struct(
            ends_open.alias("ends_open"), preceding_records.alias("ended_before")
        )

    return (
        lines.select(
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            "value",
            ends_in_quotes(F.col("value"), separator).alias("opens"),
            ends_in_quotes(F.concat(F.lit('"'), "value"), separator).alias(
                "stays_open"
            ),
        )
        .withColumn("flips", F.count_if(opens_quote & ~stays_open).over(running_window))
        .withColumn(
            "settled", F.last(reset_state, ignorenulls=True).over(running_window)
        )
        .select(
            "block",
            "serial",
            "value",
            F.array(build_quote_state(0), build_quote_state(1)).alias("courses"),
        )
    )


def _resolve_block_start_states(line_states: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return the block start states, the complete record count and whether a quote is unclosed."""
    last_lines = line_states.groupBy("block").agg(F.max_by("courses", "serial"))
    block_starts, in_quotes, record_count = [], 0, 0
    for block, end_states in sorted(last_lines.collect()):
        block_starts.append((block, in_quotes, record_count))
        in_quotes, preceding_records = end_states[in_quotes]
        record_count += preceding_records + 1 - in_quotes
    schema = "block long, begins_open int, first_record long"
    return (
        create_literal_df(line_states.sparkSession, block_starts, schema),
        record_count,
        bool(in_quotes),
    )
