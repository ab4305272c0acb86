"""Signal logs: a single sequence of symbols, split into lines at arbitrary positions.

A marker is a run of distinct symbols. By default, a run of 4 starts a packet and 14 a message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from linewise.logs.kind import LINE_ORDERING, LogKind
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.operators.symbols import first_distinct_runs


def signal_kind(parameters: Parameters) -> LogKind:
    """Build the ``LogKind`` whose two answers are the marker end positions for ``run_lengths``."""

    def marker_end_columns() -> list[Column]:
        return [when(col("n") == n, col("end_pos")) for n in parameters.run_lengths]

    return LogKind("signal", 6, marker_end_columns, has_row_per_log=False)


SIGNAL = signal_kind(DEFAULTS)


def summarize(lines: DataFrame, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Return the ``end_pos`` of the first marker, if any, for each log and run length ``n``."""
    return first_distinct_runs(
        lines, LINE_ORDERING, "line", sorted(set(parameters.run_lengths))
    )
