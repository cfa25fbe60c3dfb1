"""Expressions that derive entity attributes from the entity type and JSON tags."""

import operator
from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from terracetalk.functions.text import without_idle_escapes

TEAM = "team"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LEADING_NUMBER = r"^\s*\[\s*(-?\d[\d.eE+-]*)"


def tag_list(tags: Column | str) -> Column:
    """Parse a JSON array into an array of strings, or null if the input is not a valid array."""
    # Spark stops parsing at the closing bracket and ignores trailing text. Wrap the input in both
    # an object and a single-element array to reject it: no trailing text is valid in both.
    wrapped_json = F.concat(F.lit('{"tags":'), tags, F.lit("}"))
    is_single_value = F.json_array_length(F.concat(F.lit("["), tags, F.lit("]"))) == 1
    return F.when(
        is_single_value,
        F.from_json(wrapped_json, "tags array<string>", _STRICT_JSON)["tags"],
    )


def string_tags(tags: Column | str) -> Column:
    """Return the distinct string elements of a JSON array, ignoring all other types."""
    variants = F.try_variant_get(F.try_parse_json(tags), "$", "array<variant>")
    strings = F.zip_with(
        tag_list(tags),
        variants,
        lambda text, variant: F.when(F.schema_of_variant(variant) == "STRING", text),
    )
    return F.array_distinct(F.array_compact(strings))


def first_tag(tags: Column | str) -> Column:
    """Return a JSON array's first element as a string, or null. Numbers keep their formatting."""
    number_literal = F.regexp_extract(tags, _LEADING_NUMBER, 1)
    head = F.transform(
        F.slice(tag_list(tags), 1, 1),
        lambda text: F.coalesce(F.nullif(number_literal, F.lit("")), text),
    )
    return F.get(head, 0)


def tags_match(patterns: Iterable[str]) -> Column:
    """Check whether the raw ``tags`` string matches any of the LIKE patterns (case-sensitive)."""
    matches = (
        F.like("tags", without_idle_escapes(F.lit(pattern))) for pattern in patterns
    )
    return reduce(operator.or_, matches, F.lit(False))


@cache
def derive_team_name() -> Column:
    """Return an entity's team name: its own name if it is a team, otherwise its first tag."""
    return F.when(F.col("entity_type") == TEAM, F.col("entity_name")).otherwise(
        first_tag("tags")
    )


def is_team_row() -> Column:
    """Check whether a report row is a team. Case-insensitive, unlike :func:`derive_team_name`."""
    return F.lower("entity_type").eqNullSafe(TEAM)
