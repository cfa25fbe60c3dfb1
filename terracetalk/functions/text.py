"""Expressions for name normalization, missing values and LIKE patterns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the ideographic space has the highest code point.
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

# Tokens that spreadsheets and pandas use for missing values in CSV files.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def name_key(name: Column | str) -> Column:
    """Normalize a name for matching by trimming whitespace and lowercasing.

    Accents and internal spaces are preserved. Null stays null, so it never matches.
    """
    return F.lower(F.btrim(name, F.lit(WHITE_SPACE)))


def is_present(cell: Column) -> Column:
    """Check that a raw, untrimmed cell is neither null nor a missing-value token."""
    return cell.isNotNull() & ~cell.isin(*MISSING_VALUE_TOKENS)


def normalize_like_patterns(patterns: Column | str) -> Column:
    """Normalize an array of LIKE patterns to valid Spark syntax.

    Input patterns may escape any character, as in PostgreSQL, whereas Spark only allows escaping
    a wildcard or a backslash. Nulls and patterns that end in an unescaped backslash can never
    match and are dropped.
    """
    valid_patterns = F.filter(
        patterns, lambda pattern: pattern.rlike(r"(?s)\A(?:[^\\]|\\.)*+\z")
    )
    return F.array_distinct(F.transform(valid_patterns, without_idle_escapes))


def without_idle_escapes(pattern: Column) -> Column:
    """Remove redundant escapes of non-special characters from a LIKE pattern."""
    return F.regexp_replace(pattern, r"(?s)(\\[\\%_])|\\(.)", "$1$2")
