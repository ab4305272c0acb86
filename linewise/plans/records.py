"""Batch jobs on keyed topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    reverse,
    size,
    sort_array,
    to_json,
)

from linewise.functions import letters, lists
from linewise.functions.headers import add_header, first_header_text
from linewise.functions.numbers import sum_or_zero
from linewise.logs import records
from linewise.logs.records import (
    ITEM_TOPICS,
    KEY,
    TOPIC_KEY,
    drop_incomplete,
    filter_topics,
)
from linewise.operators import folds, keyed, ranking, sets, windows
from linewise.operators.blocks import Ordering
from linewise.sinks.outputs import Outputs
from linewise.sources.tables import read_table

KEY_HEADER = "index"
LIST_END_SIZE = 3


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def _read_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.keyed_amounts(_read_records(spark, data_dir))


def _read_int_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    items = lists.decode_int_list(col("rec_value")).alias("items")
    return filter_topics(_read_records(spark, data_dir), "lists").select(
        "record_id", items
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debits: ``amounts`` records with a non-null key and a negative amount."""
    return _read_amounts(spark, data_dir).filter(col("amount") < 0)


def rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey item records by concatenating key and value, dropping those where either is null."""
    items = drop_incomplete(filter_topics(_read_records(spark, data_dir), *ITEM_TOPICS))
    new_key = concat_ws("_", "rec_key", "rec_value").alias("new_key")
    return items.select("record_id", "topic", new_key, "rec_value")


def letter_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item record's letter weight, or null if its value is not a single letter."""
    items = filter_topics(_read_records(spark, data_dir), *ITEM_TOPICS)
    weight = letters.letter_weight(col("rec_value")).alias("weight")
    return items.select("record_id", "rec_value", weight)


def route(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write item records partitioned by their first matching branch, dropping unmatched records."""
    branches = {
        "keyless": col("rec_key").isNull(),
        "lowercase": col("rec_value").rlike(r"\A[a-z]"),
        "uppercase": col("rec_value").rlike(r"\A[A-Z]"),
    }
    routed = keyed.route(
        filter_topics(_read_records(spark, data_dir), *ITEM_TOPICS), branches
    )
    return Outputs(spark, output).publish(
        "branches",
        routed.select("record_id", "branch", "rec_key", "rec_value"),
        ["branch"],
    )


def record_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each record's key as a header, then rekey by the first header with that name."""
    headers = add_header(col("headers"), KEY_HEADER, col("rec_key"))
    return _read_records(spark, data_dir).select(
        "record_id",
        first_header_text(headers, KEY_HEADER).alias("new_key"),
        size(headers).alias("n_headers"),
    )


def json_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the integer lists, then serialize each list and its three largest values to JSON."""
    items = col("items")
    return _read_int_lists(spark, data_dir).select(
        "record_id",
        items.isNotNull().alias("is_valid"),
        array_size(items).alias("n_items"),
        to_json(items).alias("list_json"),
        to_json(lists.take_largest(items, LIST_END_SIZE)).alias("top_three_json"),
    )


def list_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and reverse each valid list, and split it into its last three values and the rest."""
    items = col("items")
    valid_lists = _read_int_lists(spark, data_dir).filter(items.isNotNull())
    return valid_lists.select(
        "record_id",
        to_json(sort_array(items)).alias("sorted_json"),
        to_json(reverse(items)).alias("reversed_json"),
        to_json(lists.drop_last(items, LIST_END_SIZE)).alias("rest_json"),
        to_json(lists.take_last(items, LIST_END_SIZE)).alias("last_three_json"),
    )


def keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count amounts per key."""
    return records.key_totals(_read_amounts(spark, data_dir))


def keyed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per topic and key."""
    keyed_records = _read_records(spark, data_dir).filter(col("rec_key").isNotNull())
    return keyed_records.groupBy(*TOPIC_KEY).agg(count("*").alias("n_records"))


def global_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count amounts across all keys."""
    amounts = _read_amounts(spark, data_dir)
    return amounts.agg(
        sum_or_zero("amount").alias("total"), count("*").alias("n_amounts")
    )


def filtered_reaggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the per-key totals that are below ``SMALL_TOTAL_LIMIT``."""
    return records.sum_small_totals(
        keyed_sum(spark, data_dir), records.SMALL_TOTAL_LIMIT
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest value per topic and key."""
    complete_records = drop_incomplete(_read_records(spark, data_dir))
    return keyed.first_and_latest(complete_records, TOPIC_KEY, "record_id", "rec_value")


def distinct_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's record count, exact distinct key count and most frequent key."""
    return keyed.distinct_key_count(
        _read_records(spark, data_dir), ["topic"], "rec_key"
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys per topic, for each day and overall."""
    keyed_records = _read_records(spark, data_dir).filter(col("rec_key").isNotNull())
    with_date = keyed_records.withColumn("span", col("ts").cast("date"))
    estimates = keyed.approx_key_count(with_date, ["topic"], "span", "rec_key")
    return estimates.withColumn(
        "span", coalesce(col("span").cast("string"), lit("all"))
    )


def running_min_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose amount equals the running minimum for their key."""
    amounts = _read_amounts(spark, data_dir)
    arrival_order = Ordering(KEY, "record_id").fitted_to(amounts)
    return ranking.running_min_filter(amounts, arrival_order, "amount")


def ordered_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each key's amounts in arrival order into a balance floored at zero after each step."""
    amounts = _read_amounts(spark, data_dir)
    arrival_order = Ordering(KEY, "record_id").fitted_to(amounts)
    return folds.ordered_fold(amounts, arrival_order, "amount", records.FLOORED_BALANCE)


def containment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys whose item set in one of two topics is a superset of their set in the other."""
    items_a, items_b = (
        drop_incomplete(filter_topics(_read_records(spark, data_dir), topic))
        for topic in ITEM_TOPICS[:2]
    )
    return sets.containment_join(items_a, items_b, KEY, "rec_value")


def time_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two item topics on key within ten seconds of event time."""
    id_cols = ["left_id", "right_id"]
    return records.match_items(
        _read_records(spark, data_dir), id_cols, records.PAIR_BAND
    )


def multiway_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join three item topics on key with chained one-second band joins."""
    id_cols = ["a_id", "b_id", "c_id"]
    return records.match_items(
        _read_records(spark, data_dir), id_cols, records.TRIPLE_BAND
    )


def sliding_time_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each key's values in time order over a four-second window ending at each record."""
    items = drop_incomplete(
        filter_topics(_read_records(spark, data_dir), ITEM_TOPICS[0])
    )
    return windows.sliding_time_reduce(
        items,
        KEY,
        time="ts",
        span=records.RECENT_SPAN,
        value="rec_value",
        ties=["record_id"],
        n_values=lambda values: size(values).cast("long"),
        joined=lambda values: array_join(values, ""),
    ).select("record_id", *KEY, "n_values", "joined")
