"""Record headers: an ordered array of key/binary-value pairs that allows duplicate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    get,
    lit,
    sha2,
    struct,
    to_json,
    try_validate_utf8,
)

HEADERS_TYPE = "array<struct<key:string,value:binary>>"
MESSAGE_ID = "MESSAGE_ID"


def make_header(key: str, value: Column) -> Column:
    """Build a header struct with a UTF-8 encoded value."""
    return struct(lit(key).alias("key"), value.cast("binary").alias("value"))


def add_header(headers: Column, key: str, value: Column) -> Column:
    """Append a header, treating a null array as empty."""
    return array_append(
        coalesce(headers, array().cast(HEADERS_TYPE)), make_header(key, value)
    )


def first_header(headers: Column, key: str) -> Column:
    """Return the binary value of the first header with exactly this key, or null."""
    return get(F.filter(headers, lambda header: header["key"] == key), 0)["value"]


def first_header_text(headers: Column, key: str) -> Column:
    """Return ``first_header`` as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(first_header(headers, key).cast("string"))


def message_id(*key_cols: str) -> Column:
    """Hash a message's key columns into a deterministic id that is stable across retries."""
    return sha2(to_json(struct(*key_cols)), 256)
