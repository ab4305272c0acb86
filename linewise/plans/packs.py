"""Jobs for pack logs: find the items common to both halves of a line or to a group of lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    explode,
    posexplode,
    sort_array,
)

from linewise.functions import text
from linewise.functions.letters import letter_weight
from linewise.logs import packs
from linewise.logs.analysis import analyse
from linewise.logs.kind import LINE_KEY, LOG_KEY
from linewise.logs.packs import GROUP_SIZE, PACK
from linewise.operators import sets
from linewise.sinks.outputs import Outputs
from linewise.sources.tables import read_table
from linewise.streaming.backfill import backfill
from linewise.streaming.tallies import keep_item_weights


def _read_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PACK.table).select(*LINE_KEY, "line").distinct()


def shared_item_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum, per log, the weights of items common to each line's halves and each three-line group."""
    lines_df = read_table(spark, data_dir, PACK.table)
    return analyse(PACK, packs.summarize, lines_df, Outputs(spark, output))


def common_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct items that occur in both halves of a line, with their weights."""
    left, right = (text.split_chars(half) for half in text.split_halves(col("line")))
    common_df = sets.common_items(
        read_table(spark, data_dir, PACK.table), LINE_KEY, left, right
    )
    return common_df.withColumn("weight", letter_weight(col("item")))


def group_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items found in all three lines of a group, with their weights."""
    lines_df = read_table(spark, data_dir, PACK.table)
    common_df = sets.group_intersection(
        lines_df, LOG_KEY, "seq", text.split_chars(col("line")), GROUP_SIZE
    )
    return common_df.withColumn("weight", letter_weight(col("item")))


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's total occurrences and the lines and logs that contain it."""
    return packs.item_frequencies(read_table(spark, data_dir, PACK.table))


def split_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into two halves."""
    first_half, second_half = text.split_halves(col("line"))
    lines_df = _read_distinct_lines(spark, data_dir)
    return lines_df.select(
        *LINE_KEY, first_half.alias("first_half"), second_half.alias("second_half")
    )


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each line to ``assortment``, a string of its distinct items sorted by code point."""
    distinct_items = array_join(
        sort_array(array_distinct(text.split_chars(col("line")))), ""
    )
    return _read_distinct_lines(spark, data_dir).select(
        *LINE_KEY, distinct_items.alias("assortment")
    )


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line and distinct item."""
    items = explode(array_distinct(text.split_chars(col("line"))))
    return _read_distinct_lines(spark, data_dir).select(*LINE_KEY, items.alias("item"))


def explode_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item of every line, with its 0-based position in the line."""
    items = posexplode(text.split_chars(col("line")))
    return _read_distinct_lines(spark, data_dir).select(
        *LINE_KEY, items.alias("pos", "item")
    )


def chunk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line to a group of three and a slot within that group."""
    lines_df = read_table(spark, data_dir, PACK.table).select(*LINE_KEY).distinct()
    return sets.chunk_rows(lines_df, "seq", GROUP_SIZE)


def stream_shared_item_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each log's shared-item weights; groups may span micro-batches."""
    return backfill(spark, data_dir, PACK.table, keep_item_weights, output).read()
