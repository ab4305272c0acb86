"""User-defined stateful processing, applied to each key's rows in order."""

import pickle
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, zeroifnull
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegralType, StructType

_OUTPUT_BATCH_ROWS = 4096


def keyed_processor[State](
    stream: DataFrame,
    keys: Sequence[str],
    order_by: str,
    init_state: Callable[[tuple], State],
    process_row: Callable[[State, tuple], tuple[State, Iterable[tuple]]],
    schema: str,
) -> DataFrame:
    """Apply ``process_row`` to every row, keeping per-key state in Spark's state store.

    A single task holds a key's state and all its rows in a micro-batch, so add a block number to
    the keys if any one key can grow large.

    Args:
        stream: The input stream.
        keys: Columns that form the state key.
        order_by: The column used to sort each key's rows within a micro-batch.
        init_state: Builds the initial state from the key values. State must use built-in types.
        process_row: Takes the state and a row's non-key columns as a named tuple, with None for
            null, and returns the next state and any number of output tuples.
        schema: The schema of the output tuples, as DDL.

    Returns:
        An append-mode stream of the keys and the output tuples.
    """
    output_schema = StructType(
        [*stream.select(*keys).schema, *StructType.fromDDL(schema)]
    )
    output_columns = output_schema.names
    value_columns = [name for name in stream.columns if name not in keys]
    record_type = namedtuple("Record", value_columns)

    def to_records(pdf: pd.DataFrame) -> Iterator[tuple]:
        columns = [
            pdf[name].astype(object).mask(pdf[f"_no_{name}"], None)
            for name in value_columns
        ]
        return map(record_type, *[column.tolist() for column in columns])

    def process_group(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state = (
            pickle.loads(group_state.get[0]) if group_state.exists else init_state(key)
        )
        output_rows = []
        for row in sorted(
            chain.from_iterable(map(to_records, pdf_iter)), key=attrgetter(order_by)
        ):
            state, results = process_row(state, row)
            output_rows.extend((*key, *result) for result in results)
            if len(output_rows) >= _OUTPUT_BATCH_ROWS:
                yield pd.DataFrame(output_rows, columns=output_columns, dtype=object)
                output_rows = []
        group_state.update((pickle.dumps(state),))
        if output_rows:
            yield pd.DataFrame(output_rows, columns=output_columns, dtype=object)

    # pandas casts integer columns containing nulls to float, so pass nulls as separate flag columns.
    integer_columns = [
        name
        for name in value_columns
        if isinstance(stream.schema[name].dataType, IntegralType)
    ]
    with_null_flags = stream.withColumns(
        {f"_no_{name}": isnull(name) for name in value_columns}
    )
    zero_filled = with_null_flags.withColumns(
        {name: zeroifnull(name) for name in integer_columns}
    )
    return zero_filled.groupBy(*keys).applyInPandasWithState(
        process_group,
        output_schema,
        "state binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
