"""Jobs on range logs: overlap, containment and coverage."""

from pyspark.sql import DataFrame, SparkSession

from linewise.functions.intervals import Interval
from linewise.logs import ranges
from linewise.logs.analysis import analyse
from linewise.logs.kind import LINE_ORDERING, LINE_KEY, LOG_KEY
from linewise.logs.ranges import RANGE
from linewise.operators import intervals
from linewise.sinks.json_records import JsonRecords
from linewise.sinks.outputs import Outputs
from linewise.sources.tables import read_table
from linewise.streaming.backfill import backfill
from linewise.streaming.tallies import keep_pair_counts


def interval_pair_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Count, per log, the pairs in which one range contains the other and those that overlap."""
    lines = read_table(spark, data_dir, RANGE.table)
    return analyse(RANGE, ranges.summarize, lines, Outputs(spark, output), strict)


def label_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's pair counts as labelled rows in the shared answer table's schema."""
    return RANGE.label(ranges.summarize(read_table(spark, data_dir, RANGE.table)))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each range pair into four endpoint columns."""
    return ranges.parse_pairs(read_table(spark, data_dir, RANGE.table))


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap length and the overlap and containment flags for each range pair."""
    compared = intervals.compare_intervals(
        split_fields(spark, data_dir), *ranges.pair_intervals()
    )
    return compared.drop(*ranges.ENDPOINT_COLUMNS)


def interval_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each first range, the second ranges on other lines of its log that overlap it."""
    counts = intervals.count_overlaps(
        split_fields(spark, data_dir), LINE_ORDERING, *ranges.pair_intervals()
    )
    return counts.withColumnRenamed("n_overlaps", "n_conflicts")


def explode_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each log's ranges into integer points and count the ranges covering each point."""
    ranges_df = ranges.explode_ranges(read_table(spark, data_dir, RANGE.table))
    points = intervals.point_coverage(ranges_df, LOG_KEY, Interval.named("range"))
    return points.withColumnsRenamed({"point": "point_no", "n_intervals": "n_ranges"})


def merge_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each log's overlapping or adjacent ranges into disjoint intervals."""
    ranges_df = ranges.explode_ranges(read_table(spark, data_dir, RANGE.table))
    merged = intervals.merge_intervals(ranges_df, LOG_KEY, Interval.named("range"))
    return merged.withColumnRenamed("n_intervals", "n_ranges")


def write_json_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the pairs as keyed JSON records with stable message IDs, and read them back."""
    pairs = split_fields(spark, data_dir)
    sink = JsonRecords(
        spark, Outputs(spark, output).path("range_pairs"), pairs.schema, LINE_KEY
    )
    sink.publish(pairs)
    return sink.read()


def stream_interval_pair_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each log's pair counts, allowing out-of-order lines."""
    return backfill(spark, data_dir, RANGE.table, keep_pair_counts, output).read()
