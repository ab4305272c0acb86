"""Backfills that run streaming jobs over stored tables until all rows are processed."""

import math
from collections.abc import Callable, Mapping
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampNTZType

from linewise.folders import Folder
from linewise.functions.times import epoch_micros
from linewise.logs.kind import LINE_ORDERING
from linewise.operators.joins import hash_salt
from linewise.session import run_concurrently
from linewise.sources.replay import Replay
from linewise.sources.tables import batch_bytes, read_table, stream_table, table_path
from linewise.streaming.job import StreamJob

MIN_SLICES_SETTING = "spark.linewise.minReplaySlices"
_DEFAULT_MIN_SLICES = 2

# Each state store writes a few files per batch, so small inputs use fewer state partitions than
# the session's shuffle partition count.
_INPUT_BYTES_PER_STATE_STORE = 1 << 20

# A cluster reports two cores while its executors are starting, and a checkpoint permanently fixes
# the number of state partitions.
_MIN_ASSUMED_CORES = 8

_LOG_HASH_BUCKETS = 1 << 20


def _state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Return a query's state partition count: one per core, or fewer for a small input.

    Every stateful task reports a metric for each of the query's state stores, so a batch's task
    results grow quadratically with the partition count. Larger inputs are split into more batches
    instead, each with a bounded size per core.
    """
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max(spark.sparkContext.defaultParallelism, _MIN_ASSUMED_CORES),
        input_bytes // _INPUT_BYTES_PER_STATE_STORE + 2,
    )


def _replay_order(df: DataFrame, column: str) -> Column:
    """Return a numeric sort key that is monotonically non-decreasing in the given column.

    Line numbers only order lines within a log, so ties are spread out by a hash of the log key.
    """
    if df.schema[column].dataType == TimestampNTZType():
        return epoch_micros(col(column))
    if column == LINE_ORDERING.order:
        return (
            col(column)
            + hash_salt(*LINE_ORDERING.keys, buckets=_LOG_HASH_BUCKETS)
            / _LOG_HASH_BUCKETS
        )
    return col(column)


class Backfill(StreamJob):
    """A streaming job whose ``streams`` read from the tables in a data folder.

    Args:
        spark: The Spark session.
        data_dir: The folder containing the tables.
        order_columns: Maps each table to stream to the column that defines its arrival order.
            A table mapped to None is streamed in place; an ordered table is copied into slices.
        output: The job's output folder. Reuse it to resume an interrupted backfill.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        order_columns: Mapping[str, str | None],
        output: str | None = None,
    ) -> None:
        table_sizes = {
            name: Folder(spark, table_path(data_dir, name)).size()
            for name in order_columns
        }
        state_partitions = _state_partitions(spark, max(table_sizes.values()))
        super().__init__(
            spark, output, state_partitions=state_partitions, is_live=False
        )
        min_slices = int(spark.conf.get(MIN_SLICES_SETTING, str(_DEFAULT_MIN_SLICES)))

        def create_replay(name: str) -> Replay:
            df = read_table(spark, data_dir, name)
            order = _replay_order(df, order_columns[name])
            n_slices = max(
                math.ceil(table_sizes[name] / batch_bytes(spark)), min_slices
            )
            n_files = _state_partitions(spark, table_sizes[name] // n_slices)
            # Colocate each block's lines in one file so they are merged before any shuffle.
            block_keys = (
                [*LINE_ORDERING.keys, LINE_ORDERING.block(df)]
                if LINE_ORDERING.order in df.columns
                else []
            )
            folder = self.outputs.path(f"replays/{name}")
            return Replay(df, order, folder, n_slices, n_files, together=block_keys)

        ordered_tables = [name for name, order in order_columns.items() if order]
        self._replays = run_concurrently(
            spark, [partial(create_replay, name) for name in ordered_tables]
        )
        self.streams = {
            **{
                name: stream_table(spark, data_dir, name)
                for name in order_columns
                if name not in ordered_tables
            },
            **{
                name: replay.stream()
                for name, replay in zip(ordered_tables, self._replays, strict=True)
            },
        }

    def run(self) -> None:
        """Process all input rows through the started queries."""
        for _ in zip_longest(*[replay.releases() for replay in self._replays]):
            self.drain()
        self.catch_up()


def backfill[Table](
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_queries: Callable[[StreamJob, DataFrame], Table],
    output: str | None = None,
    order: str | None = None,
) -> Table:
    """Run a streaming job function over an entire table and return its output table."""
    with Backfill(spark, data_dir, {table: order}, output) as job:
        output_table = start_queries(job, job.streams[table])
        job.run()
    return output_table
