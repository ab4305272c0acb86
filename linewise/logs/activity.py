"""User activity: rows of ``event_id``, ``ts``, ``user_id``, ``event_type`` and ``value``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_date, when

from linewise.functions.intervals import Interval
from linewise.functions.numbers import to_cents
from linewise.operators.blocks import Ordering, distinct_in_blocks
from linewise.operators.intervals import interval_join
from linewise.operators.segments import segment_totals
from linewise.operators.windows import distinct_runs

USER_KEY = ["user_id"]
_EVENT_ORDERING = Ordering(USER_KEY, "event_id")


def sum_event_segments(events: DataFrame, delimiter: str) -> DataFrame:
    """Sum each user's values in ``cents`` per ``segment`` between events of the delimiter type.

    Rows are not deduplicated. A delimiter takes effect after other events with the same ``event_id``.
    """
    is_delimiter = col("event_type").eqNullSafe(delimiter)
    entries = events.groupBy(
        *USER_KEY, "event_id", is_delimiter.alias("is_delimiter")
    ).agg(
        count_if(is_delimiter).alias("opens"),
        F.sum(when(~is_delimiter, to_cents(col("value")))).alias("amount"),
    )
    totals = segment_totals(
        entries, _EVENT_ORDERING.fitted_to(events), ties=["is_delimiter"]
    )
    return totals.select(*USER_KEY, "segment", col("total").alias("cents"))


def find_first_distinct_runs(events: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Find the ``end_pos`` and ``event_id`` ending each user's first run of ``n`` distinct types.

    Events are deduplicated by user, ID and type; ties on ``event_id`` are broken by type.
    """
    ordering = _EVENT_ORDERING.fitted_to(events)
    typed_events = events.filter(col("event_type").isNotNull()).select(
        *USER_KEY, "event_id", "event_type"
    )
    runs = distinct_runs(
        distinct_in_blocks(typed_events, ordering),
        ordering,
        "event_type",
        lengths,
        ["event_type"],
    )
    return runs.groupBy(*USER_KEY, "n").agg(
        F.min("end_pos").alias("end_pos"), F.min("event_id").alias("event_id")
    )


def compare_spans(events: DataFrame, first_type: str, second_type: str) -> DataFrame:
    """Compare the date ranges of two event types for each user.

    Returns ``<type>_days`` for both types, ``overlap_days`` and ``is_contained``.
    """

    def get_date_spans(event_type: str) -> DataFrame:
        day = unix_date(col("ts").cast("date"))
        return (
            events.filter((col("event_type") == event_type) & col("ts").isNotNull())
            .groupBy(*USER_KEY)
            .agg(
                F.min(day).alias(f"{event_type}_lo"),
                F.max(day).alias(f"{event_type}_hi"),
            )
        )

    a = Interval.named(first_type)
    b = Interval.named(second_type)
    return interval_join(
        get_date_spans(first_type), get_date_spans(second_type), USER_KEY, a, b
    ).select(
        *USER_KEY,
        a.length.cast("int").alias(f"{first_type}_days"),
        b.length.cast("int").alias(f"{second_type}_days"),
        col("overlap_length").cast("int").alias("overlap_days"),
        "is_contained",
    )
