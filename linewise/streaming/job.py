"""A set of streaming queries that share an output folder and are stopped together."""

import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linewise.folders import Folder
from linewise.functions.times import micros
from linewise.session import is_local, settings
from linewise.sinks.outputs import Outputs
from linewise.sinks.tables import AppendTable, KeyedTable

BatchAction = Callable[[DataFrame, int], None]

_STREAMING = "org.apache.spark.sql.execution.streaming"
_LOOKUP_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# A query copies the session's settings on startup, so queries must start one at a time.
_STARTING = threading.Lock()


def _filter_unset_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def _default_settings(
    spark: SparkSession, folder: str, is_live: bool
) -> dict[str, str]:
    """Return default settings for new queries, excluding any already set on the session."""
    defaults = {}
    if is_live:
        # An idle query would otherwise list its folders a hundred times a second.
        defaults["spark.sql.streaming.pollingDelay"] = "250ms"
    if not is_local(spark):
        # RocksDB keeps large state off the heap and uploads only each batch's changes.
        prefix = "spark.sql.streaming.stateStore"
        defaults[f"{prefix}.providerClass"] = (
            f"{_STREAMING}.state.RocksDBStateStoreProvider"
        )
        defaults[f"{prefix}.rocksdb.changelogCheckpointing.enabled"] = "true"
    if Folder(spark, folder).uri.startswith("file:"):
        # On a mounted disk, the default checkpoint file manager spawns several processes per rename.
        manager_class = (
            f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    return _filter_unset_settings(spark, defaults)


class StreamJob:
    """Starts named queries, each with its own checkpoint under ``<folder>/checkpoints``.

    Args:
        spark: The Spark session.
        folder: The location of checkpoints and tables. Defaults to a new one in the shared folder.
        state_partitions: The number of state partitions for new queries. Defaults to the session's
            shuffle partition count. An existing checkpoint retains its original count.
        is_live: Whether the job is mostly idle waiting for input, and so should poll less often.

    Attributes:
        answers: The table that queries write labelled answers to. This is the shared answers
            table unless ``throttle_answers`` has replaced it with a buffer table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        state_partitions: int | None = None,
        is_live: bool = True,
    ) -> None:
        self.spark = spark
        self.outputs = Outputs(spark, folder)
        self.answers = self.outputs.answers
        self.queries: dict[str, StreamingQuery] = {}
        self._periodic: dict[str, Callable[[], None]] = {}
        self._periodic_turn = threading.Lock()
        self._is_stopping = False
        self._source_settings = ExitStack()
        self._settings = _default_settings(spark, self.outputs.folder, is_live)
        if state_partitions:
            self._settings["spark.sql.shuffle.partitions"] = str(state_partitions)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def tune_sources(self, defaults: Mapping[str, str]) -> None:
        """Apply settings until the job stops, skipping any already set on the session.

        A file source reads the session's settings on every batch, not its query's copy of them.
        """
        with _STARTING:
            settings_context = settings(
                self.spark, _filter_unset_settings(self.spark, defaults)
            )
            self._source_settings.enter_context(settings_context)

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        action: BatchAction,
        output_mode: str = "append",
        interval: timedelta | None = None,
    ) -> None:
        """Start a query that calls ``action`` with each batch and its id. Batches may be retried."""
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(action)
        if interval:
            writer = writer.trigger(processingTime=f"{micros(interval)} microseconds")
        # A file source lists each batch's files again, by default with one task per file.
        self.tune_sources(
            {_LOOKUP_TASKS_SETTING: str(self.spark.sparkContext.defaultParallelism)}
        )
        with _STARTING, settings(self.spark, self._settings):
            checkpoint_path = self.outputs.path(f"checkpoints/{name}")
            self.queries[name] = writer.start(checkpointLocation=checkpoint_path)

    def append(
        self, name: str, stream: DataFrame, partition_by: Sequence[str] = ()
    ) -> AppendTable:
        """Append a stream's rows to a table with exactly-once semantics."""
        table = self.outputs.table(name, stream.schema, partition_by)
        self.for_each_batch(name, stream, table.append_batch)
        return table

    def upsert(
        self, name: str, stream: DataFrame, key: Sequence[str], needs: str | None = None
    ) -> KeyedTable:
        """Upsert the changed rows of a streaming aggregate into a ``KeyedTable``."""
        table = self.outputs.keyed_table(name, stream.schema, key, needs)
        self.for_each_batch(name, stream, lambda rows, _: table.upsert(rows), "update")
        return table

    def every(self, name: str, interval: timedelta, action: Callable[[], None]) -> None:
        """Run an action periodically, even without new input, and at the end of ``catch_up``."""

        def run_action(*_: object) -> None:
            with self._periodic_turn:
                if not self._is_stopping:
                    action()

        self._periodic[name] = run_action
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        self.for_each_batch(name, ticks, run_action, interval=interval)

    def drain(self) -> None:
        """Block until each non-periodic query has processed all available input, in start order."""
        for name, query in self.queries.items():
            if name not in self._periodic:
                query.processAllAvailable()

    def catch_up(self) -> None:
        """Process all available input, then run the periodic actions so every output is current."""
        self.drain()
        for action in self._periodic.values():
            action()

    def await_termination(
        self, poll_interval: timedelta = timedelta(seconds=1)
    ) -> None:
        """Block until any query terminates, raising its exception if it failed."""
        while self.queries:
            for query in self.queries.values():
                if query.awaitTermination(poll_interval.total_seconds()):
                    return

    def stop(self) -> None:
        """Stop all queries once any running periodic action finishes. Checkpoints are retained."""
        with self._periodic_turn:
            self._is_stopping = True
        with self._source_settings:
            for query in self.queries.values():
                query.stop()
