"""Amount logs: one integer per line, with empty lines between segments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, struct

from linewise.functions.numbers import SIGNED_INTEGER_PATTERN, parse_integer
from linewise.functions.text import matches
from linewise.logs.kind import (
    LINE_ORDERING,
    LINE_KEY,
    LOG_KEY,
    LogKind,
    columns,
    rejection_reason,
)
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.operators import segments
from linewise.operators.blocks import distinct_in_blocks

ANSWER_COLUMNS = ("largest_total", "top_three_total")
DIGEST_TYPE = "array<struct<seq:bigint,opens:boolean,amount:bigint,n_omitted:bigint>>"


def _get_rejection_reason(line: Column) -> Column:
    overflows = (line != "") & parse_integer(line).isNull()
    return rejection_reason(
        line, matches(line, f"(?:{SIGNED_INTEGER_PATTERN})?"), overflows
    )


AMOUNT = LogKind(
    "amount", 1, columns(*ANSWER_COLUMNS), _get_rejection_reason, has_row_per_log=False
)


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse delimiters (``opens``) and INT amounts; drop other lines without ending the segment."""
    line = col("line")
    entries = lines.select(
        *LINE_KEY, (line == "").alias("opens"), parse_integer(line).alias("amount")
    )
    return entries.filter(col("opens") | col("amount").isNotNull())


def deduplicate_entries(lines: DataFrame) -> DataFrame:
    """Return the parsed entries, deduplicated and partitioned by block."""
    return distinct_in_blocks(parse_entries(lines), LINE_ORDERING)


def segment_totals(lines: DataFrame) -> DataFrame:
    """Return ``total``, ``n_amounts``, ``first_seq`` and ``last_seq`` for each ``segment``."""
    return segments.segment_totals(deduplicate_entries(lines), LINE_ORDERING)


def build_block_digests(
    entries: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Reduce each block of deduplicated entries to the digest needed to find the top segments."""
    return segments.block_digests(entries, LINE_ORDERING, max(parameters.top_counts))


def merge_digests(digests: DataFrame, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Merge consecutive partial digests into one digest per log."""
    return segments.build_digest(digests, LOG_KEY, "seq", max(parameters.top_counts))


def pack_digests(digests: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collect each group's digest entries into a ``digest`` array column for storage."""
    entry = struct("seq", "opens", "amount", "n_omitted")
    return digests.groupBy(*group_cols).agg(collect_list(entry).alias("digest"))


def _top_counts_by_answer(parameters: Parameters) -> dict[str, int]:
    return dict(zip(ANSWER_COLUMNS, parameters.top_counts, strict=True))


def summarize_digest(digest: DataFrame, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Compute the same result as ``summarize`` from each log's merged digest."""
    return segments.digest_summary(digest, LOG_KEY, **_top_counts_by_answer(parameters))


def summarize(lines: DataFrame, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Return ``n_segments`` and the two top-N segment sums for each log that has a segment."""
    return segments.top_segments(
        deduplicate_entries(lines), LINE_ORDERING, **_top_counts_by_answer(parameters)
    )
