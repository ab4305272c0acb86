"""Order-dependent Python transformations, for logic that built-in aggregates cannot express."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linewise.operators.blocks import (
    BLOCK,
    ROWS,
    Ordering,
    pack_blocks,
    repartition_fixed,
)

_OUTPUT_BATCH_ROWS = 4096
_CHUNK_ROWS = 2048


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list in bulk, much faster than ``to_pylist`` on nested types."""
    if pa.types.is_list(column.type):
        items = _to_python_list(column.values)
        values = [
            items[start:end]
            for start, end in pairwise(column.offsets.to_numpy().tolist())
        ]
    elif pa.types.is_struct(column.type):
        values = list(zip(*map(_to_python_list, column.flatten()), strict=True))
    elif pa.types.is_integer(column.type):
        values = column.fill_null(0).to_numpy().tolist()
    elif pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    else:
        return column.to_pylist()
    for index in np.flatnonzero(column.is_null()):
        values[index] = None
    return values


def _map_records(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition; it yields the keys, then the ``schema`` fields."""
    output_schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*map(_to_python_list, batch.columns), strict=True)
        )
        for chunk in batched(transform(records), _OUTPUT_BATCH_ROWS):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return df.mapInArrow(map_partition, output_schema)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    scan: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``scan`` to each key's ``values`` in order and return its output with the key columns.

    Spark sorts the rows and streams them in Arrow batches, so a task holds only the state that
    ``scan`` retains. Each key is still processed by a single task, so pass blocks or block
    summaries as input. Structs are passed as tuples.
    """
    n_keys = len(keys)

    def scan_groups(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(records, lambda record: record[:n_keys]):
            yield from (
                (*key, *result) for result in scan(record[n_keys:] for record in group)
            )

    sorted_df = repartition_fixed(df, *keys).sortWithinPartitions(*keys, order)
    return _map_records(sorted_df.select(*keys, *values), keys, scan_groups, schema)


def scan_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    salt: str,
    scan: Callable[[Sequence[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``scan`` to bounded chunks of full rows; it yields the keys and ``schema`` fields.

    The ``salt`` column spreads a key's rows across partitions. They are contiguous within each
    partition, so ``scan`` can partially aggregate them.
    """

    def scan_chunks(records: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in batched(records, _CHUNK_ROWS):
            yield from scan(chunk)

    partitioned_df = repartition_fixed(df, *keys, salt).sortWithinPartitions(*keys)
    return _map_records(partitioned_df, keys, scan_chunks, schema)


@dataclass(frozen=True)
class BlockPrefixScan[State, Value, Summary]:
    """A prefix scan that derives each block's initial state without replaying earlier blocks.

    Attributes:
        summarize: Reduces a block's ordered values to a compact summary.
        over: Returns the next block's initial state from this block's initial state and summary.
    """

    summarize: Callable[[list[Value]], Summary]
    over: Callable[[State, Summary], State]


@dataclass(frozen=True)
class Fold[State, Value]:
    """An aggregate whose step need not be commutative. States must use built-in Python types.

    Attributes:
        start: Creates the initial state.
        step: Returns the state after one more value; it may mutate and return its argument.
        finish: Converts the final state to a tuple of results.
        schema: Names and types of the results, as DDL.
        merge: Combines the states of two adjacent, independently folded segments, earlier first.
            It allows the blocks of a large key to be folded in parallel; without it, a key's
            values stream through a single task.
        leap: Computes each block's actual initial state, for a fold with a ``merge``. Without it,
            every block is folded from ``start``.
    """

    start: Callable[[], State]
    step: Callable[[State, Value], State]
    finish: Callable[[State], tuple]
    schema: str
    merge: Callable[[State, State], State] | None = None
    leap: BlockPrefixScan | None = None


def _with_initial_states(
    blocks: DataFrame, ordering: Ordering, fold: Fold
) -> DataFrame:
    """Add each block's pickled initial state as ``opening``; null means ``fold.start()``."""
    if fold.leap is None:
        return blocks.withColumn("opening", lit(None).cast("binary"))

    def summarize(records: Iterator[tuple]) -> list[tuple]:
        return [(pickle.dumps(fold.leap.summarize(values)),) for (values,) in records]

    def scan_summaries(records: Iterator[tuple]) -> Iterator[tuple]:
        state = fold.start()
        for (_, summary), (block, _) in pairwise(records):
            state = fold.leap.over(state, pickle.loads(summary))
            yield block, pickle.dumps(state)

    summaries = scan_in_order(
        blocks, ordering.block_keys, BLOCK, ["values"], summarize, "summary binary"
    )
    schema = f"{BLOCK} bigint, opening binary"
    initial_states = scan_in_order(
        summaries, ordering.keys, BLOCK, [BLOCK, "summary"], scan_summaries, schema
    )
    return blocks.join(initial_states, ordering.block_keys, "left")


def ordered_fold(
    df: DataFrame, ordering: Ordering, value_col: str, fold: Fold
) -> DataFrame:
    """Apply a ``Fold`` to each key's values in order, returning one row per key."""

    def fold_key(records: Iterator[tuple]) -> list[tuple]:
        values = (item for (items,) in records for item in items)
        return [fold.finish(reduce(fold.step, values, fold.start()))]

    def fold_block(records: Iterator[tuple]) -> Iterator[tuple]:
        for values, initial_state in records:
            state = pickle.loads(initial_state) if initial_state else fold.start()
            yield (pickle.dumps(reduce(fold.step, values, state)),)

    def merge_blocks(records: Iterator[tuple]) -> list[tuple]:
        return [
            fold.finish(
                reduce(fold.merge, (pickle.loads(state) for (state,) in records))
            )
        ]

    blocks = pack_blocks(
        df.select(*ordering.keys, ordering.order, col(value_col).alias("values")),
        ordering,
    )
    blocks = blocks.select(*ordering.block_keys, f"{ROWS}.values")
    if fold.merge is None:
        return scan_in_order(
            blocks, ordering.keys, BLOCK, ["values"], fold_key, fold.schema
        )
    initialized_df = _with_initial_states(blocks, ordering, fold)
    input_cols = ["values", "opening"]
    states = scan_in_order(
        initialized_df,
        ordering.block_keys,
        BLOCK,
        input_cols,
        fold_block,
        "state binary",
    )
    return scan_in_order(
        states, ordering.keys, BLOCK, ["state"], merge_blocks, fold.schema
    )
