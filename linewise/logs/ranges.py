"""Range logs: lines such as ``12-40,33-58``, each a pair of closed integer ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, inline, struct, substring_index

from linewise.functions.intervals import Interval
from linewise.functions.text import matches
from linewise.logs.kind import LINE_KEY, LOG_KEY, LogKind, columns, rejection_reason

ENDPOINT_COLUMNS = ("a_lo", "a_hi", "b_lo", "b_hi")
_PAIR_PATTERN = "[0-9]+-[0-9]+,[0-9]+-[0-9]+"


def _parse_endpoints(line: Column) -> list[Column]:
    """Parse the four endpoints of a well-formed line; values that overflow INT become null."""
    return [
        substring_index(
            substring_index(line, ",", range_index), "-", endpoint_index
        ).try_cast("int")
        for range_index in (1, -1)
        for endpoint_index in (1, -1)
    ]


def _rejection_reason(line: Column) -> Column:
    a_lo, a_hi, b_lo, b_hi = (endpoint.isNull() for endpoint in _parse_endpoints(line))
    return rejection_reason(
        line, matches(line, _PAIR_PATTERN), overflows=a_lo | a_hi | b_lo | b_hi
    )


RANGE = LogKind("range", 4, columns("n_contained", "n_overlapping"), _rejection_reason)


def pair_intervals() -> tuple[Interval, Interval]:
    """Return the intervals that reference the first and second range of a parsed pair."""
    return Interval.named("a"), Interval.named("b")


def _with_endpoints(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    endpoints = [
        col.cast("long").alias(name)
        for name, col in zip(ENDPOINT_COLUMNS, _parse_endpoints(line), strict=True)
    ]
    return lines.select(
        *LINE_KEY, _rejection_reason(line).isNull().alias("is_pair"), *endpoints
    )


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Parse valid lines into deduplicated pairs with the four ``ENDPOINT_COLUMNS``."""
    return _with_endpoints(lines).filter("is_pair").drop("is_pair").distinct()


def explode_ranges(lines: DataFrame) -> DataFrame:
    """Explode each pair into two rows of ``range_lo`` and ``range_hi``."""
    range_structs = [
        struct(interval.lo.alias("range_lo"), interval.hi.alias("range_hi"))
        for interval in pair_intervals()
    ]
    return parse_pairs(lines).select(*LOG_KEY, inline(array(*range_structs)))


def classify_pairs(lines: DataFrame) -> DataFrame:
    """Flag every line with ``is_pair``, ``is_contained`` and ``is_overlapping``."""
    a, b = pair_intervals()
    is_pair = F.col("is_pair")
    return _with_endpoints(lines).select(
        *LINE_KEY,
        is_pair,
        (is_pair & a.nests_with(b)).alias("is_contained"),
        (is_pair & a.overlaps(b)).alias("is_overlapping"),
    )


def count_relations(relations: DataFrame) -> DataFrame:
    """Aggregate distinct ``classify_pairs`` rows, batch or streaming, into the ``summarize`` result."""
    return relations.groupBy(*LOG_KEY).agg(
        count_if("is_pair").alias("n_pairs"),
        count_if("is_contained").alias("n_contained"),
        count_if("is_overlapping").alias("n_overlapping"),
    )


def summarize(lines: DataFrame) -> DataFrame:
    """Return ``n_pairs``, ``n_contained`` and ``n_overlapping`` for each log."""
    return count_relations(classify_pairs(lines).distinct())
