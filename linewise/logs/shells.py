"""Shell logs: transcripts of ``$ cd NAME`` and ``$ cd ..`` commands and ``SIZE NAME`` file entries.

``$ cd /`` enters a subdirectory named ``/``, like any other name. All other lines are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, substring_index, when

from linewise.functions.numbers import (
    WIDE_DECIMAL,
    try_cast_bigint,
    parse_integer,
    sum_or_zero,
)
from linewise.logs.kind import LINE_ORDERING, LINE_KEY, LOG_KEY, LogKind, columns
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.operators import hierarchy
from linewise.session import checkpoint

SHELL = LogKind("shell", 7, columns("small_total", "delete_total"))


def parse_events(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse ``cd`` commands and file entries into ``hierarchy`` events; files have ``file_size``.

    Set ``keep_text`` to also include the raw ``line``.
    """
    line = col("line")
    target_dir = regexp_extract(line, r"\A\$ cd ([^ ]+)", 1)
    size = parse_integer(substring_index(line, " ", 1), "bigint")
    step = (
        when(size.isNotNull(), hierarchy.LEAF)
        .when(target_dir == "..", hierarchy.POP)
        .when(target_dir != "", hierarchy.PUSH)
    )
    text_cols = [line] if keep_text else []
    events = lines.select(
        *LINE_KEY,
        step.alias("step"),
        target_dir.alias("name"),
        size.alias("file_size"),
        *text_cols
    )
    return events.filter(col("step").isNotNull())


def resolve_files(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Return each file that is inside a directory, with its ``path`` as an array of names."""
    return hierarchy.resolve_paths(parse_events(lines, keep_text), LINE_ORDERING)


def directory_totals(lines: DataFrame) -> DataFrame:
    """Roll up a ``WIDE_DECIMAL`` ``total`` and ``n_leaves`` per directory (``node``).

    Directories with no descendant files are omitted.
    """
    return hierarchy.rollup_events(parse_events(lines), LINE_ORDERING, "file_size")


def as_directories(nodes: DataFrame) -> DataFrame:
    """Rename node columns to file system terms and cast sums to BIGINT, or null on overflow."""
    bigint_cols = {
        name: try_cast_bigint(name)
        for name, data_type in nodes.dtypes
        if data_type == WIDE_DECIMAL
    }
    return nodes.withColumns(bigint_cols).withColumnsRenamed(
        {"node": "dir_path", "n_leaves": "n_files"}
    )


def summarize_totals(
    logs: DataFrame, totals: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Compute ``summarize``'s result for ``logs`` from all of their stored directory totals."""
    small_dirs = totals.filter(col("total") < parameters.small_limit)
    dirs_to_delete = hierarchy.smallest_above(
        totals, LOG_KEY, parameters.used_space_limit
    )
    return as_directories(
        logs.select(*LOG_KEY)
        .unionByName(
            small_dirs.select(*LOG_KEY, col("total").alias("small")),
            allowMissingColumns=True,
        )
        .unionByName(
            dirs_to_delete.select(*LOG_KEY, col("total").alias("chosen")),
            allowMissingColumns=True,
        )
        .groupBy(*LOG_KEY)
        .agg(
            sum_or_zero("small").alias("small_total"),
            F.max("chosen").alias("delete_total"),
        )
    )


def summarize(lines: DataFrame, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Compute each log's total size of small directories and size of the directory to delete."""
    return summarize_totals(lines, checkpoint(directory_totals(lines)), parameters)
