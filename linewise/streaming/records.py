"""Streaming jobs on keyed records: delivery, aggregates, deduplication and joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, collect_list, desc, explode, lit

from linewise.functions.headers import MESSAGE_ID, first_header
from linewise.functions.lists import take_largest
from linewise.logs import records
from linewise.logs.records import KEY, TOPIC_KEY
from linewise.operators import sets
from linewise.operators.blocks import Ordering
from linewise.operators.keyed import latest_per_key
from linewise.operators.ranking import running_min_filter, top_k
from linewise.session import cached, checkpoint
from linewise.sinks.tables import AppendTable, KeyedTable
from linewise.streaming.carry import StateSpec, start_stateful_query
from linewise.streaming.gains import AdditiveMetrics
from linewise.streaming.job import StreamJob


def read_amounts(job: StreamJob, stream: DataFrame) -> AppendTable:
    """Append the decoded ``amounts`` records and route invalid ones to ``skipped_records``."""
    decoded_table = job.outputs.table(
        "decoded_amounts",
        "record_id bigint, key_number bigint, amount int, ts timestamp_ntz",
    )
    skipped_table = job.outputs.table(
        "skipped_records",
        "record_id bigint, rec_key string, rec_value string, reason string",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            decoded_table.append_batch(
                batch_df.filter(col("reason").isNull()), batch_id
            )
            skipped_table.append_batch(
                batch_df.filter(col("reason").isNotNull()), batch_id
            )

    job.for_each_batch(
        "decoded_amounts", records.decode_amounts(stream).drop("headers"), write_batch
    )
    return decoded_table


def deliver_by_topic(job: StreamJob, stream: DataFrame) -> AppendTable:
    """Write every record unchanged and exactly once, partitioned by topic."""
    return job.append("delivered_records", stream, partition_by=["topic"])


def keep_key_totals(job: StreamJob, stream: DataFrame) -> KeyedTable:
    """Maintain the running ``total`` and ``n_amounts`` for each key."""
    return job.upsert(
        "key_totals", records.key_totals(records.keyed_amounts(stream)), KEY
    )


def keep_latest_values(job: StreamJob, stream: DataFrame) -> KeyedTable:
    """Upsert the latest complete record, by ``record_id``, for each topic and key."""
    updates = records.drop_incomplete(stream).select(
        *TOPIC_KEY, "record_id", "rec_value", "ts"
    )
    return job.upsert(
        "latest_values", latest_per_key(updates, TOPIC_KEY, "record_id"), TOPIC_KEY
    )


def keep_largest_amounts(job: StreamJob, stream: DataFrame, k: int = 3) -> KeyedTable:
    """Maintain the top ``k`` ``amounts`` per key, upserting only the lists that change."""
    table = job.outputs.keyed_table(
        "largest_amounts", "rec_key string, amounts array<bigint>", KEY
    )

    def update_state(batch_df: DataFrame, state_df: DataFrame, _: int) -> DataFrame:
        previous_top = state_df.select(
            *KEY, explode("amounts").alias("amount"), lit(False)
        )
        candidates = batch_df.withColumn("is_new", lit(True)).union(previous_top)
        return (
            top_k(candidates, KEY, [desc("amount"), asc("is_new")], k)
            .groupBy(*KEY)
            .agg(
                take_largest(collect_list("amount"), k).alias("amounts"),
                bool_or("is_new").alias("is_changed"),
            )
            .filter("is_changed")
        )

    start_stateful_query(
        job,
        "largest_amounts",
        records.keyed_amounts(stream).select(*KEY, "amount"),
        StateSpec(KEY, "amounts array<bigint>"),
        update_state,
        lambda changed_df, _: table.upsert(changed_df),
    )
    return table


def keep_small_total(
    job: StreamJob, stream: DataFrame, limit: int = records.SMALL_TOTAL_LIMIT
) -> AppendTable:
    """Append the result of ``records.sum_small_totals`` after every batch.

    The last output row is updated incrementally: for each key in the batch, the previous
    contribution is retracted and the new one is added.
    """
    output_table = job.outputs.table(
        "small_total", "n_keys bigint, n_passing bigint, passing_total bigint"
    )

    def update_state(
        batch_df: DataFrame, state_df: DataFrame, batch_id: int
    ) -> DataFrame:
        previous = state_df.select(*KEY, "total")
        totals = checkpoint(
            records.key_totals(batch_df.union(previous)).select(*KEY, "total")
        )
        changes = totals.withColumn("sign", lit(1)).union(
            previous.withColumn("sign", lit(-1))
        )
        partial_sums = records.sum_small_totals(changes, limit, col("sign")).union(
            output_table.read_last()
        )
        summary = partial_sums.agg(
            *[F.sum(name).alias(name) for name in partial_sums.columns]
        )
        output_table.append_batch(summary, batch_id)
        return totals

    amounts = records.keyed_amounts(stream).select(*KEY, "amount")
    start_stateful_query(
        job, "small_total", amounts, StateSpec(KEY, "total bigint"), update_state
    )
    return output_table


def drop_resent(job: StreamJob, stream: DataFrame) -> AppendTable:
    """Deduplicate by topic and message id, appending the first record and all records with no id.

    Records must arrive in ``record_id`` order. ``dropDuplicates`` would keep an arbitrary
    duplicate within a batch, so the state holds each id's smallest ``record_id`` instead.
    """
    output_table = job.outputs.table(
        "first_deliveries",
        "record_id bigint, topic string, rec_key string, rec_value string",
    )
    with_message_id = stream.select(
        *output_table.schema.names, first_header(col("headers"), MESSAGE_ID).alias("id")
    )
    min_record_ids = (
        with_message_id.filter(col("id").isNotNull())
        .groupBy("topic", "id")
        .agg(F.min("record_id").alias("first_id"))
        .select("first_id")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            incoming = batch_df.filter(col("record_id").isNotNull())
            first_ids = batch_df.select(col("first_id").alias("record_id"))
            deduplicated = incoming.join(first_ids, "record_id", "semi")
            output_table.append_batch(
                deduplicated.union(incoming.filter(col("id").isNull())), batch_id
            )

    combined = with_message_id.unionByName(min_record_ids, allowMissingColumns=True)
    job.for_each_batch("first_deliveries", combined, write_batch, "update")
    return output_table


def append_matches(
    job: StreamJob, stream: DataFrame, ids: Sequence[str], band: timedelta
) -> AppendTable:
    """Append each row of ``records.match_items`` once. Records must arrive in ``ts`` order."""
    return job.append(f"matches_of_{len(ids)}", records.match_items(stream, ids, band))


def append_record_lows(job: StreamJob, stream: DataFrame) -> AppendTable:
    """Append the amounts that set or equal their key's running minimum.

    The state holds only the minimum per key. Records must arrive in ``record_id`` order.
    """
    output_table = job.outputs.table(
        "record_lows", "record_id bigint, rec_key string, amount bigint"
    )

    def update_state(
        batch_df: DataFrame, state_df: DataFrame, batch_id: int
    ) -> DataFrame:
        previous = state_df.select("last_seen", *KEY, "lowest", lit(False))
        combined = batch_df.withColumn("is_new", lit(True)).union(previous)
        minima = running_min_filter(
            combined, Ordering(KEY, "record_id").fitted_to(batch_df), "amount"
        )
        output_table.append_batch(minima.filter("is_new"), batch_id)
        return combined.groupBy(*KEY).agg(F.min("amount").alias("lowest"))

    state_spec = StateSpec(KEY, "lowest bigint", order="record_id")
    start_stateful_query(
        job, "record_lows", records.keyed_amounts(stream), state_spec, update_state
    )
    return output_table


def keep_nested_keys(job: StreamJob, stream: DataFrame) -> KeyedTable:
    """Maintain ``sets.containment_join`` of the first two item topics, in any arrival order.

    The state has one row per key and item, so set size is not limited. A key that stops
    qualifying is deleted from the table, and is reinserted if it qualifies again.
    """
    sizes_schema = "rec_key string, a_size bigint, b_size bigint, union_size bigint"
    metrics = AdditiveMetrics(job, "set_gains", sizes_schema, KEY)

    def update_state(
        batch_df: DataFrame, state_df: DataFrame, batch_id: int
    ) -> DataFrame:
        tagged = batch_df.union(state_df.select(batch_df.columns))
        merged = checkpoint(sets.merge_sides(tagged, KEY, "rec_value"))
        metrics.add(
            sets.set_sizes(merged, KEY), batch_id, less=sets.set_sizes(state_df, KEY)
        )
        return merged

    a, b = (
        records.drop_incomplete(records.filter_topics(stream, topic))
        for topic in records.ITEM_TOPICS[:2]
    )
    state_spec = StateSpec([*KEY, "rec_value"], "in_a boolean, in_b boolean")
    start_stateful_query(
        job,
        "set_members",
        sets.tag_sides(a, b, KEY, "rec_value"),
        state_spec,
        update_state,
    )
    return job.upsert(
        "nested_keys", sets.relate_sizes(metrics.totals(), KEY), KEY, needs="relation"
    )
