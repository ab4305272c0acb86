"""Keyed topic records with ``record_id``, ``topic``, ``rec_key``, ``rec_value``, ``ts``, headers.

``record_id`` increases in arrival order. The functions support batch and streaming DataFrames.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from linewise.functions.numbers import parse_integer, sum_or_zero
from linewise.functions.text import first_matching_name
from linewise.operators.folds import Fold, BlockPrefixScan
from linewise.operators.joins import band_join

ITEM_TOPICS = ("items_a", "items_b", "items_c")
KEY = ["rec_key"]
TOPIC_KEY = ["topic", "rec_key"]

PAIR_BAND = timedelta(seconds=10)
TRIPLE_BAND = timedelta(seconds=1)
RECENT_SPAN = timedelta(seconds=4)
SMALL_TOTAL_LIMIT = 100_000


def filter_topics(records: DataFrame, *topics: str) -> DataFrame:
    """Filter records to the given topics."""
    return records.filter(col("topic").isin(*topics))


def drop_incomplete(records: DataFrame) -> DataFrame:
    """Drop records with a null key or value."""
    return records.filter(col("rec_key").isNotNull() & col("rec_value").isNotNull())


def keyed_amounts(records: DataFrame) -> DataFrame:
    """Return keyed ``amounts`` records with a valid INT value, cast to a BIGINT ``amount``."""
    amount = parse_integer(col("rec_value")).cast("long").alias("amount")
    amounts = drop_incomplete(filter_topics(records, "amounts")).select(
        "record_id", "rec_key", amount
    )
    return amounts.filter(col("amount").isNotNull())


def decode_amounts(records: DataFrame) -> DataFrame:
    """Decode ``amounts`` records into a nullable BIGINT ``key_number`` and INT ``amount``.

    ``reason`` names the field, ``key`` or ``value``, that is non-null but fails to parse.
    """
    key, value = col("rec_key"), col("rec_value")
    key_number = parse_integer(key, "bigint")
    amount = parse_integer(value)
    reason = first_matching_name(
        {
            "key": key.isNotNull() & key_number.isNull(),
            "value": value.isNotNull() & amount.isNull(),
        }
    )
    return filter_topics(records, "amounts").withColumns(
        {"key_number": key_number, "amount": amount, "reason": reason}
    )


def key_totals(amounts: DataFrame) -> DataFrame:
    """Aggregate ``keyed_amounts`` output into ``total`` and ``n_amounts`` per key."""
    return amounts.groupBy(*KEY).agg(
        F.sum("amount").alias("total"), count("*").alias("n_amounts")
    )


def sum_small_totals(
    totals: DataFrame, limit: int, weight: Column | int = 1
) -> DataFrame:
    """Return one row with the key count and the count and sum of totals strictly below ``limit``.

    A row with a ``weight`` of -1 retracts that row's earlier contribution.
    """
    passing_weight = (col("total") < limit).cast("int") * weight
    return totals.agg(
        sum_or_zero(lit(weight)).alias("n_keys"),
        sum_or_zero(passing_weight).alias("n_passing"),
        sum_or_zero(passing_weight * col("total")).alias("passing_total"),
    )


def match_items(records: DataFrame, ids: Sequence[str], band: timedelta) -> DataFrame:
    """Band join the first ``len(ids)`` item topics on key and time, keeping the last topic's value.

    ``ids`` gives the output column name for each joined topic's ``record_id``.
    """
    topic_dfs = [
        drop_incomplete(filter_topics(records, topic)).select(
            col("record_id").alias(name),
            *KEY,
            "ts",
            *(["rec_value"] if name == ids[-1] else []),
        )
        for name, topic in zip(ids, ITEM_TOPICS[: len(ids)], strict=True)
    ]
    return band_join(topic_dfs, KEY, "ts", band).select(*ids, *KEY, "rec_value", "ts")


# (balance floored at zero, number of amounts, number of amounts that would have made it negative)
_BalanceState = tuple[int, int, int]


def _apply_amount(account: _BalanceState, amount: int) -> _BalanceState:
    balance, n_amounts, n_floored = account
    return max(balance + amount, 0), n_amounts + 1, n_floored + (balance + amount < 0)


def _sum_and_min_prefix(amounts: list[int]) -> tuple[int, int]:
    return sum(amounts), min(accumulate(amounts))


def _apply_block_summary(
    account: _BalanceState, summary: tuple[int, int]
) -> _BalanceState:
    """Return the next block's initial state. The zero floor offsets any running-sum deficit."""
    total, min_prefix = summary
    return max(account[0], -min_prefix) + total, 0, 0


FLOORED_BALANCE = Fold(
    start=lambda: (0, 0, 0),
    step=_apply_amount,
    leap=BlockPrefixScan(_sum_and_min_prefix, _apply_block_summary),
    merge=lambda earlier, later: (
        later[0],
        earlier[1] + later[1],
        earlier[2] + later[2],
    ),
    finish=tuple,
    schema="balance bigint, n_amounts bigint, n_floored bigint",
)
