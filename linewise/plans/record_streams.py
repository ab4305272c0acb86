"""Streaming jobs on keyed topic records. Each runs until all available input is processed."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, posexplode

from linewise.functions.lists import list_sum
from linewise.functions.numbers import sum_or_zero
from linewise.logs import records
from linewise.logs.records import ITEM_TOPICS, KEY, filter_topics
from linewise.sources.tables import stream_table
from linewise.streaming import lateness
from linewise.streaming import records as live
from linewise.streaming.backfill import backfill
from linewise.streaming.job import StreamJob

_TABLE = "topic_records"


def read_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read ``amounts`` as a typed stream, quarantining records that fail to decode."""
    return backfill(spark, data_dir, _TABLE, live.read_amounts, output).read()


def write_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each record to its topic's directory exactly once, and read the output back."""
    result = backfill(spark, data_dir, _TABLE, live.deliver_by_topic, output).read()
    return result.withColumn("n_headers", array_size("headers")).drop("headers")


def merge_streams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the three item streams into one output without deduplicating."""
    streams = [
        filter_topics(stream_table(spark, data_dir, _TABLE), topic)
        for topic in ITEM_TOPICS
    ]
    merged = reduce(DataFrame.unionByName, streams).select("rec_key", "rec_value", "ts")
    with StreamJob(spark, output) as job:
        table = job.append("merged_items", merged)
        job.catch_up()
    return table.read()


def stream_running_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running sum and count of amounts per key."""
    return backfill(spark, data_dir, _TABLE, live.keep_key_totals, output).read()


def stream_latest_per_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the latest value per topic and key."""
    return backfill(spark, data_dir, _TABLE, live.keep_latest_values, output).read()


def stream_top_k(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top three amounts and their sum per key."""
    result = backfill(spark, data_dir, _TABLE, live.keep_largest_amounts, output).read()
    return result.select("*", posexplode("amounts").alias("index", "amount")).select(
        *KEY,
        (col("index") + 1).alias("place"),
        "amount",
        list_sum(col("amounts")).alias("top_sum"),
    )


def stream_retracting_total(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the sum of per-key totals below a limit, retracting or re-adding keys as needed."""
    latest = backfill(
        spark, data_dir, _TABLE, live.keep_small_total, output
    ).read_last()
    # Aggregate the single published row so that a stream with no amounts still returns zeros.
    return latest.agg(
        *[sum_or_zero(col_name).alias(col_name) for col_name in latest.columns]
    )


def stream_distinct_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered records by message ID."""
    return backfill(
        spark, data_dir, _TABLE, live.drop_resent, output, order="record_id"
    ).read()


def stream_time_band_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join two item streams on key within ten seconds of event time, across micro-batches."""
    start_query = partial(
        live.append_matches, ids=["left_id", "right_id"], band=records.PAIR_BAND
    )
    return backfill(spark, data_dir, _TABLE, start_query, output, order="ts").read()


def stream_multiway_band_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join three item streams on key with chained one-second band joins, across micro-batches."""
    start_query = partial(
        live.append_matches, ids=["a_id", "b_id", "c_id"], band=records.TRIPLE_BAND
    )
    return backfill(spark, data_dir, _TABLE, start_query, output, order="ts").read()


def stream_sliding_reduce(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each item's four-second sliding window of values, with no grace period for late data."""
    start_query = lateness.append_recent_values
    return backfill(
        spark, data_dir, _TABLE, start_query, output, order="record_id"
    ).read()


def stream_drop_late(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop late records whose ten-second window has closed, and count kept and dropped records."""
    return backfill(
        spark, data_dir, _TABLE, lateness.drop_late, output, order="record_id"
    ).read()


def stream_running_min_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each arriving record whose amount equals the running minimum for its key."""
    start_query = live.append_record_lows
    return backfill(
        spark, data_dir, _TABLE, start_query, output, order="record_id"
    ).read()


def stream_containment_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the keys whose item set in one stream is a superset of their set in the other."""
    return backfill(spark, data_dir, _TABLE, live.keep_nested_keys, output).read()
