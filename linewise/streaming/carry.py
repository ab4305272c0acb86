"""Stateful processing that persists a small state per key across micro-batches.

``applyInPandasWithState`` would send all of a key's new rows through one Python task. Here each
micro-batch is processed by the batch operators instead, which split large keys into blocks. Only
each key's state (the ``carry`` column), such as its current path or open total, is persisted.

Each batch appends its updated state to a table. The same query reads that table as a second
source and aggregates it to the latest state per key. Lookups are therefore served by Spark's state
store, and a batch's cost scales with the keys it touches rather than with all keys ever seen.
Spark plans a batch only after the previous one has finished, so it always sees that batch's state.
This would not hold with the ``availableNow`` trigger, which fixes its input in advance.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count,
    current_timestamp,
    lit,
    max_by,
    struct,
)
from pyspark.sql.types import StructType

from linewise.operators.joins import hash_salt, salted_join
from linewise.session import cached
from linewise.streaming.job import BatchAction, StreamJob

StateUpdateFn = Callable[[DataFrame, DataFrame, int], DataFrame]


@dataclass(frozen=True)
class StateSpec:
    """Describes a query's per-key state.

    Attributes:
        keys: Non-null columns that form the state key.
        schema: The state schema, as DDL.
        order: An optional integer column that defines each key's arrival order. If set, the state
            includes ``last_seen``, the column's high-water mark from earlier batches. Rows at or
            below it are duplicates or late, and are routed to the table ``discarded/<name>``.
    """

    keys: Sequence[str]
    schema: str
    order: str | None = None


def _lookup_state(
    stream: DataFrame, stored_states: DataFrame, spec: StateSpec
) -> DataFrame:
    """Emit one ``_state`` struct for each key present in a micro-batch of the stream."""
    batch_time = current_timestamp()
    position = col(spec.order) if spec.order else lit(None).cast("long")
    # Invert the position so that max(request) selects the lowest position in the latest batch.
    request = struct(batch_time.alias("at"), bitwise_not(position).alias("reversed"))
    states = (
        stream.select(*spec.keys, request.alias("request"), position.alias("position"))
        .unionByName(stored_states, allowMissingColumns=True)
        .groupBy(*spec.keys)
        .agg(
            F.max("request").alias("request"),
            F.max("position").alias("reached"),
            F.max("last_seen").alias("last_seen"),
            max_by("carry", "batch_id").alias("carry"),
        )
    )
    has_stale_rows = bitwise_not("request.reversed") <= col("last_seen")
    state = struct(
        *spec.keys, "reached", "last_seen", "carry", has_stale_rows.alias("has_copies")
    )
    return states.where(col("request.at") >= batch_time).select(state.alias("_state"))


def _split_new_and_old(
    rows: DataFrame, states: DataFrame, spec: StateSpec
) -> list[DataFrame]:
    high_water_marks = states.where("has_copies").select(*spec.keys, "last_seen")
    joined = salted_join(
        rows, high_water_marks, spec.keys, hash_salt(spec.order), "left"
    )
    is_new = col("last_seen").isNull() | (col(spec.order) > col("last_seen"))
    return [
        joined.where(condition).select(*rows.columns) for condition in (is_new, ~is_new)
    ]


def start_stateful_query(
    job: StreamJob,
    name: str,
    stream: DataFrame,
    spec: StateSpec,
    update_state: StateUpdateFn,
    publish: BatchAction | None = None,
) -> None:
    """Start a query that processes each micro-batch together with the state of its keys.

    Args:
        job: The job to start the query in.
        name: The name of the query and its state table.
        stream: The input stream.
        spec: The state keys and schema.
        update_state: Takes the batch's rows, the previous state of its keys and the batch id, and
            returns at most one new state row per key. Omitted keys retain their previous state.
        publish: Called with the updated state and the batch id after the state is persisted.
    """
    state_schema = StructType.fromDDL(spec.schema)
    table_schema = StructType(list(stream.select(*spec.keys).schema))
    table_schema.add("last_seen", "long").add("batch_id", "long").add(
        "carry", state_schema
    )
    state_table = job.outputs.table(f"carries/{name}", table_schema)
    has_state = col("carry").isNotNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rows = batch.where(col("_state").isNull()).drop("_state")
            states = batch.where(col("_state").isNotNull()).select("_state.*")
            # This action evaluates every partition, which the state stores need in order to commit.
            n_keys, has_stale_rows = states.agg(
                count("*"), bool_or("has_copies")
            ).first()
            if n_keys == 0:
                return
            if has_stale_rows:
                rows, stale_rows = _split_new_and_old(rows, states, spec)
                job.outputs.table(f"discarded/{name}", stale_rows.schema).append_batch(
                    stale_rows, batch_id
                )
            previous_state = states.where(has_state).select(
                *spec.keys, "last_seen", "carry.*"
            )
            updated_state = update_state(rows, previous_state, batch_id).select(
                *spec.keys,
                lit(batch_id).alias("batch_id"),
                struct(*state_schema.names).alias("carry"),
            )
            high_water_marks = states.select(
                *spec.keys, col("reached").alias("last_seen")
            ).dropna()
            state_table.append_batch(
                updated_state.unionByName(high_water_marks, allowMissingColumns=True),
                batch_id,
            )
        if publish:
            changed = state_table.read_batch(batch_id).where(has_state)
            publish(changed.select(*spec.keys, "carry.*"), batch_id)

    rows_and_states = stream.unionByName(
        _lookup_state(stream, state_table.stream(), spec), allowMissingColumns=True
    )
    job.for_each_batch(name, rows_and_states, process_batch, "update")
