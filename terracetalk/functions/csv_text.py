"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader requires the same header and separator across its input, and ``from_csv`` parses
a single record. These expressions parse whole files, each with its own header and separator.

All quantifiers are possessive, so matching takes linear time and constant stack space regardless
of cell length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'


def _cell_pattern(separator: str) -> str:
    """Build the regex for a cell: an optional quoted section followed by unquoted text.

    An unclosed quote extends to the end of the input.
    """
    return rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+'


def split_records(text: Column, separator: str) -> Column:
    """Split a file's text into records, each an array of raw cells with quotes preserved.

    Records end in LF or CRLF. Empty lines and a leading byte-order mark are skipped.
    """
    cell_pattern = _cell_pattern(separator)
    delimiter = re.escape(separator)
    record_pattern = F.lit(
        rf"({cell_pattern}(?:{delimiter}{cell_pattern})*+)(?:\r?\n|\z)"
    )
    text_without_bom = F.regexp_replace(text, rf"\A{_BYTE_ORDER_MARK}", "")
    records = F.regexp_extract_all(text_without_bom, record_pattern)
    return F.transform(
        F.array_remove(records, ""), lambda record: split_cells(record, separator)
    )


def split_cells(record: Column, separator: str) -> Column:
    """Split a record into raw cells, preserving quotes."""
    pattern = F.lit(rf"{re.escape(separator)}({_cell_pattern(separator)})")
    return F.regexp_extract_all(F.concat(F.lit(separator), record), pattern)


def ends_in_quotes(line: Column, separator: str) -> Column:
    """Check whether a record's first line ends inside quotes, making it a multiline record."""
    return line.rlike(
        rf'\A(?:{_cell_pattern(separator)}{re.escape(separator)})*+"{_INSIDE_QUOTES}\z'
    )


def cell_text(cell: Column) -> Column:
    """Unquote and unescape a raw cell. Any text after the closing quote is appended."""
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def has_open_quote(cell: Column) -> Column:
    """Check whether a raw cell has an unclosed quote."""
    return cell.rlike(rf'\A"{_INSIDE_QUOTES}\z')
