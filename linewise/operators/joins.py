"""Joins that handle skewed keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from linewise.functions.numbers import floor_div
from linewise.functions.times import epoch_micros, micros

BROADCAST_ROW_LIMIT = 100_000

# Watermarks start at the Unix epoch, so shift event times until even year 1 falls after 1970.
_EVENT_TIME_OFFSET = timedelta(days=2000 * 365)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``limit`` rows.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skew.
    """
    return broadcast(df) if df.limit(limit + 1).count() <= limit else df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, splitting each key's rows by ``salt``.

    Lookup rows are replicated only for the salt values present for their key, so small keys add
    no overhead. ``salt`` must be a deterministic, non-null expression over ``df``.

    Both sides grow with the input, so neither is broadcast. Spark estimates exploded arrays at the
    size of their packed rows, and could otherwise collect all of ``df`` for a broadcast.
    """
    salted_df = df.withColumn("_salt", salt)
    replicated_df = (
        salted_df.select(*on, "_salt")
        .distinct()
        .join(lookup_df.hint("merge"), list(on))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def hash_salt(*columns: str, buckets: int = 1024) -> Column:
    """Return a hash-based salt for rows that have no ordering column to split on."""
    return pmod(xxhash64(*columns), lit(buckets))


def band_join(
    dfs: Sequence[DataFrame],
    on: Sequence[str],
    time_col: str,
    band: timedelta,
    lateness: timedelta = timedelta(0),
) -> DataFrame:
    """Join two or more tables or streams on equal keys and timestamps at most ``band`` apart.

    Inputs are joined from left to right, and a joined row takes the later of the two timestamps.
    Time buckets are added to the join key, so only rows close in time are compared and a hot key
    is spread across many tasks.

    Args:
        dfs: Inputs with distinct column names, apart from ``on`` and ``time_col``.
        on: The join key columns.
        time_col: A TIMESTAMP_NTZ column.
        band: The maximum absolute time difference, inclusive.
        lateness: For streams, how far a row may lag behind the latest one and still be joined.
            Rows are evicted from the join state once the watermark passes their band.
    """

    def with_event_time(df: DataFrame, event_time_col: str) -> DataFrame:
        shifted_micros = epoch_micros(col(time_col)) + micros(_EVENT_TIME_OFFSET)
        df = df.withColumn(event_time_col, timestamp_micros(shifted_micros))
        # Rows exactly at the watermark are also dropped; the extra millisecond retains them.
        delay = f"{micros(lateness) // 1000 + 1} milliseconds"
        return df.withWatermark(event_time_col, delay) if df.isStreaming else df

    anchor_time = col("_anchor")
    right_time = col("_clock")
    joined_df = with_event_time(dfs[0], "_anchor")
    for position, df in enumerate(dfs[1:], start=1):
        # A stream keeps one event time, the first input's; each join can drift one more band.
        max_drift = band * position
        bucket_width = max(2 * micros(max_drift), 1)
        buckets = [
            floor_div(unix_micros(bound), bucket_width)
            for bound in (right_time - max_drift, right_time + max_drift)
        ]
        left = joined_df.withColumn(
            "_bucket", floor_div(unix_micros(anchor_time), bucket_width)
        )
        right = (
            with_event_time(df, "_clock")
            .withColumnRenamed(time_col, "_time")
            .withColumn("_bucket", explode(sequence(*buckets)))
        )
        joined_df = (
            left.join(right, [*on, "_bucket"])
            .filter(
                right_time.between(anchor_time - max_drift, anchor_time + max_drift)
            )
            .filter(F.abs(col("_time") - col(time_col)) <= lit(band))
            .withColumn(time_col, greatest(time_col, "_time"))
            .drop("_bucket", "_clock", "_time")
        )
    return joined_df.drop("_anchor")
