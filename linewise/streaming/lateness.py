"""Late-data handling with per-key event clocks. Records must arrive in ``record_id`` order.

A key's clock is the maximum event time of its earlier records. Spark's watermark is unsuitable: it
is global across keys and only advances between batches, so results would depend on batch
boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    size,
    struct,
    zeroifnull,
)

from linewise.logs import records
from linewise.logs.records import KEY, TOPIC_KEY
from linewise.operators.blocks import (
    BLOCK,
    PrefixAggregate,
    Ordering,
    with_prefix_aggregates,
)
from linewise.operators.windows import sliding_time_reduce
from linewise.session import checkpoint
from linewise.sinks.tables import AppendTable, KeyedTable
from linewise.streaming.carry import StateSpec, start_stateful_query
from linewise.streaming.job import StreamJob

WINDOW = timedelta(seconds=10)

_RECORD_LIST = "array<struct<record_id:bigint,ts:timestamp_ntz,rec_value:string>>"


def _with_event_clock(
    new_records: DataFrame, state_records: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union new records with those from state, adding an ``is_new`` flag and a ``clock`` column."""
    rows = new_records.withColumn("is_new", lit(True)).unionByName(
        state_records.withColumn("is_new", lit(False)), allowMissingColumns=True
    )
    arrival_order = Ordering(keys, "record_id").fitted_to(new_records)
    return with_prefix_aggregates(
        rows, arrival_order, clock=PrefixAggregate.max(col("ts"))
    ).drop(BLOCK)


def drop_late(
    job: StreamJob, stream: DataFrame, window: timedelta = WINDOW
) -> KeyedTable:
    """Append keyed records at most ``window`` behind their key's clock to ``kept_records``.

    Returns a table of ``n_kept``, ``n_dropped`` and ``clock_ts`` per topic and key.
    """
    state_schema = "n_kept bigint, n_dropped bigint, clock_ts timestamp_ntz"
    clocks_table = job.outputs.keyed_table(
        "clocks", f"topic string, rec_key string, {state_schema}", TOPIC_KEY
    )
    on_time_table = job.outputs.table("kept_records", stream.schema)

    def update_state(
        rows: DataFrame, previous_state: DataFrame, batch_id: int
    ) -> DataFrame:
        state_records = previous_state.withColumnsRenamed(
            {"last_seen": "record_id", "clock_ts": "ts"}
        )
        with_clock = checkpoint(_with_event_clock(rows, state_records, TOPIC_KEY))
        is_late = coalesce(col("clock") > col("ts") + window, lit(False))
        is_on_time = col("is_new") & ~is_late
        on_time_table.append_batch(with_clock.filter(is_on_time), batch_id)
        return with_clock.groupBy(*TOPIC_KEY).agg(
            (zeroifnull(F.max("n_kept")) + count_if(is_on_time)).alias("n_kept"),
            (zeroifnull(F.max("n_dropped")) + count_if(is_late)).alias("n_dropped"),
            F.max("ts").alias("clock_ts"),
        )

    start_stateful_query(
        job,
        "clocks",
        stream.filter(col("rec_key").isNotNull()),
        StateSpec(TOPIC_KEY, state_schema, order="record_id"),
        update_state,
        lambda changed, _: clocks_table.upsert(changed),
    )
    return clocks_table


def append_recent_values(
    job: StreamJob,
    stream: DataFrame,
    topic: str = records.ITEM_TOPICS[0],
    span: timedelta = records.RECENT_SPAN,
) -> AppendTable:
    """For each record not behind its key's clock, append the key's values from the last ``span``.

    ``joined`` concatenates the values in arrival order, and ``n_values`` counts them. Each key's
    state is the sliding window of its latest record.
    """
    output_table = job.outputs.table(
        "recent_values",
        "record_id bigint, rec_key string, n_values bigint, joined string",
    )
    fields = ["record_id", "ts", "rec_value"]

    def update_state(
        rows: DataFrame, previous_state: DataFrame, batch_id: int
    ) -> DataFrame:
        with_clock = _with_event_clock(
            rows, previous_state.select(*KEY, inline("recent")), KEY
        )
        on_time = with_clock.filter(col("ts") == greatest("ts", "clock"))
        windowed = sliding_time_reduce(
            on_time.withColumn("entry", struct(*fields)),
            KEY,
            time="ts",
            span=span,
            value="entry",
            recent=lambda entries: F.filter(
                entries, lambda entry: entry["record_id"] <= col("record_id")
            ),
        )
        new_windows = checkpoint(
            windowed.filter("is_new").select("record_id", *KEY, "recent")
        )
        output_columns = {
            "n_values": size("recent"),
            "joined": array_join("recent.rec_value", ""),
        }
        output_table.append_batch(new_windows.withColumns(output_columns), batch_id)
        return new_windows.groupBy(*KEY).agg(
            max_by("recent", "record_id").alias("recent")
        )

    start_stateful_query(
        job,
        "recent_values",
        records.drop_incomplete(records.filter_topics(stream, topic)).select(
            *KEY, *fields
        ),
        StateSpec(KEY, f"recent {_RECORD_LIST}", order="record_id"),
        update_state,
    )
    return output_table
