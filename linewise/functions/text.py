"""String splitting and matching. Lengths and positions are measured in Unicode code points."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    left,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    split,
    split_part,
    substr,
    when,
)


def matches(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def get_field(text: Column, separator: str, index: int) -> Column:
    """Return the field at a 0-based index of a delimited string, or "" if out of range."""
    return split_part(text, lit(separator), lit(index + 1))


def split_chars(text: Column) -> Column:
    """Split a string into code points, returning an empty array for null or empty input."""
    return when(text != "", split(text, "")).otherwise(array().cast("array<string>"))


def split_halves(text: Column) -> tuple[Column, Column]:
    """Split a string in half. For odd lengths, the second half gets the extra character."""
    midpoint = shiftright(length(text), 1)
    return left(text, midpoint), substr(text, midpoint + 1)


def fixed_width_cells(text: Column, width: int) -> Column:
    """Split a string into ``width``-character chunks in one pass; the last may be shorter."""
    return regexp_extract_all(text, lit(rf"(?s).{{1,{width}}}+"), 0)
