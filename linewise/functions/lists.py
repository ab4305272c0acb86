"""Array column helpers: slicing, top-N selection, aggregation and strict JSON parsing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    from_json,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from linewise.functions.text import matches

# JSON grammar for an integer array. Possessive quantifiers avoid stack overflows on long arrays.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*+)"
_INTEGER_ARRAY_PATTERN = rf"{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_INTEGER_PATTERN}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}{_INTEGER_PATTERN}{_WHITESPACE_PATTERN})*+)?\]"


def take_last(items: Column, count: Column | int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(items, greatest(size(items) - count, lit(0)) + 1, count)


def drop_last(items: Column, count: Column | int) -> Column:
    """Return all but the last ``count`` elements, or an empty array if there are fewer."""
    return F.slice(items, 1, greatest(size(items) - count, lit(0)))


def take_largest(items: Column, count: int) -> Column:
    """Return the ``count`` largest elements in descending order, keeping duplicates."""
    return F.slice(sort_array(items, asc=False), 1, count)


def list_sum(items: Column) -> Column:
    """Sum an array of integers as a BIGINT."""
    return aggregate(items, lit(0).cast("long"), lambda acc, x: acc + x)


def scan_left(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return ``initial`` and each subsequent state. Steps copy the array, so keep inputs short."""

    def append_next_state(states: Column, item: Column) -> Column:
        return concat(states, array(step(element_at(states, -1), item)))

    return aggregate(items, array(initial), append_next_state)


def collect_in_order(value: Column | str, *order_by: Column | str) -> Column:
    """Collect a group's values in ascending ``order_by`` order. The group must fit in one row."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct(*order_by, value.alias("_value"))))["_value"]


def decode_int_list(json: Column) -> Column:
    """Strictly parse a JSON array of INTs. Null input gives an empty array, invalid input null.

    The input is validated first because ``from_json`` accepts null elements and trailing text.
    """
    text = coalesce(json, lit("[]"))
    return when(
        matches(text, _INTEGER_ARRAY_PATTERN + _WHITESPACE_PATTERN),
        from_json(text, "array<int>"),
    )
