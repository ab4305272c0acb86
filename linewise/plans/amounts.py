"""Jobs for amount logs: split logs into segments at empty lines and rank them by total."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, zeroifnull

from linewise.logs import amounts
from linewise.logs.amounts import AMOUNT
from linewise.logs.analysis import analyse
from linewise.logs.kind import LINE_ORDERING, LINE_KEY, LOG_KEY
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.logs.refresh import SegmentStore
from linewise.operators import ranking, segments
from linewise.sinks.outputs import Outputs
from linewise.sinks.tables import KeyedTable
from linewise.sources.tables import read_table
from linewise.streaming import amounts as live
from linewise.streaming.backfill import Backfill, backfill
from linewise.streaming.job import StreamJob
from linewise.streaming.lines import read_last_seen_seq
from linewise.streaming.reorder import release_in_order
from linewise.streaming.tallies import maintain_line_counts

TOP_SEGMENTS_LIMIT = 100
PERCENTILES = (25, 50, 75, 90, 99)


def top_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Report each log's largest segment total and the sum of its three largest."""
    lines_df = read_table(spark, data_dir, AMOUNT.table)
    summarize = partial(amounts.summarize, parameters=parameters)
    return analyse(AMOUNT, summarize, lines_df, Outputs(spark, output), strict)


def segment_by_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a segment number to every amount."""
    entries_df = amounts.deduplicate_entries(read_table(spark, data_dir, AMOUNT.table))
    segmented_df = segments.segment_by_delimiter(entries_df, LINE_ORDERING).filter(
        ~col("opens")
    )
    return segmented_df.select(*LINE_KEY, "segment", col("amount").cast("long"))


def top_k(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return each log's three largest segments, breaking ties by earliest segment."""
    totals_df = amounts.segment_totals(read_table(spark, data_dir, AMOUNT.table))
    sort_order = [desc("total"), asc("segment")]
    ranked_df = ranking.top_k(
        totals_df, LOG_KEY, sort_order, max(parameters.top_counts)
    )
    return ranked_df.select(*LOG_KEY, "place", "segment", "total", "n_amounts")


def top_segments_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest segments across all logs, with their ranks and line ranges."""
    totals_df = amounts.segment_totals(read_table(spark, data_dir, AMOUNT.table)).drop(
        "n_amounts"
    )
    sort_order = [desc("total"), asc("log_id"), asc("segment")]
    return ranking.top_k_overall(totals_df, sort_order, TOP_SEGMENTS_LIMIT)


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of all segment totals as a baseline for the top segments."""
    totals_df = amounts.segment_totals(read_table(spark, data_dir, AMOUNT.table))
    percentiles_df = ranking.approx_percentiles(totals_df, "total", PERCENTILES)
    return percentiles_df.withColumnsRenamed(
        {"n_values": "n_segments", "estimate": "approx_total"}
    )


def refresh_top_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Load lines in weekly increments and return each log's answers after each of its loads."""
    store = SegmentStore(Outputs(spark, output), parameters)
    store.load_weekly(read_table(spark, data_dir, AMOUNT.table))
    return store.revisions.read()


def stream_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update all segment totals as lines arrive, including the open segment."""
    return backfill(
        spark, data_dir, AMOUNT.table, live.keep_segments, output, order="seq"
    ).read()


def stream_top_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Incrementally update each log's largest segment total and top-three sum as lines arrive."""
    start_query = partial(live.keep_top_segments, parameters=parameters)
    return backfill(
        spark, data_dir, AMOUNT.table, start_query, output, order="seq"
    ).read()


def stream_reordered_top_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Update the top segments from out-of-order lines, buffering lines after a sequence gap.

    Every log is reported, with its counts of released and still-buffered lines.
    """
    with Backfill(spark, data_dir, {AMOUNT.table: "ts"}, output) as job:
        lines_df = job.streams[AMOUNT.table]
        received_counts = maintain_line_counts(job, lines_df)
        released_lines = release_in_order(job, lines_df)
        top_segments_table = live.keep_top_segments(
            job, released_lines.stream(), parameters
        )
        # Released sequence numbers are contiguous from 0, so the count is the last one plus 1.
        line_count = (col("last_seen") + 1).alias("count")
        last_seen_df = read_last_seen_seq(job, live.TOPS_QUERY)
        released_counts = job.upsert(
            "released_counts", last_seen_df.select(*LOG_KEY, line_count), LOG_KEY
        )
        job.run()
    n_released = zeroifnull("count")
    # Use sort-merge joins: all three tables have one row per log, so none is safe to broadcast.
    return (
        received_counts.read()
        .join(released_counts.read().hint("merge"), LOG_KEY, "left")
        .join(top_segments_table.read().hint("merge"), LOG_KEY, "left")
        .select(
            *LOG_KEY,
            n_released.alias("n_released"),
            (col("n_lines") - n_released).alias("n_held"),
            zeroifnull("n_segments").alias("n_segments"),
            *amounts.ANSWER_COLUMNS,
        )
    )


def stage_through(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write segment updates to a staging table and summarize each log in a second query."""

    def start_queries(job: StreamJob, lines_df: DataFrame) -> KeyedTable:
        return live.summarize_stage(job, live.stage_segments(job, lines_df).stream())

    return backfill(
        spark, data_dir, AMOUNT.table, start_queries, output, order="seq"
    ).read()
