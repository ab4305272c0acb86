"""Output tables with atomic, retry-safe writes.

A table is a directory of *commits*, named ``commit=<version>-<tag>``. Each commit is written to a
hidden staging directory and then renamed, so readers never see partial writes. Like Spark's
streaming checkpoints, this requires a file system with atomic renames. The cost of a write depends
only on the rows written, and existing data is never overwritten.
"""

import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from linewise.folders import Folder
from linewise.operators.joins import hash_salt, salted_join
from linewise.operators.keyed import latest_per_key
from linewise.sources.streams import file_stream

# A keyed table is compacted once a read has to merge more commits than this.
COMMITS_PER_COMPACTION = 32

# The compaction tag sorts after all other tags, which are ``batch`` or hexadecimal.
_BATCH, _COMPACTED = "batch", "then-compacted"


def _commit_name(version: int, tag: str) -> str:
    return f"commit={version:018d}-{tag}"


def _parse_version(commit_name: str) -> int:
    return int(commit_name.removeprefix("commit=").partition("-")[0])


class _Table:
    """A directory of commits. Rows are cast to ``schema`` by column name on write.

    ``partition_by`` lists the partition columns, which must be non-null strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._partition_by = list(partition_by)
        self._format = file_format
        self._newest: int | None = None
        # Locking ensures that threads sharing a table see its commits in version order.
        self._turn = threading.RLock()
        self._compacting = threading.Lock()

    def _commits(self) -> list[str]:
        with self._turn:
            return Folder(self.spark, self.path).names()

    def _next_version(self) -> int:
        """Return an increasing, timestamp-based version above all those found on first write."""
        if self._newest is None:
            self._newest = max(self.versions(), default=0)
        self._newest = max(self._newest + 1, time.time_ns() // 1000)
        return self._newest

    def _commit(
        self, df: DataFrame, version: int | None = None, tag: str | None = None
    ) -> None:
        attempt_id = uuid.uuid4().hex
        staging_path = f"{self.path}/_{attempt_id}"
        typed_df = df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )
        typed_df.write.save(staging_path, self._format, partitionBy=self._partition_by)
        with self._turn:
            version = self._next_version() if version is None else version
            name = _commit_name(version, tag or attempt_id)
            Folder(self.spark, staging_path).publish_as(
                Folder(self.spark, f"{self.path}/{name}")
            )

    def _read(self, commits: Sequence[str]) -> DataFrame:
        """Read the given commits, adding each row's commit version as ``version``."""
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField("commit", StringType())])
        )
        if commits:
            reader = reader.option("basePath", self.path)
        df = reader.load([f"{self.path}/{name}" for name in commits], self._format)
        # Spark writes empty strings and nulls to the same default partition directory.
        df = df.fillna("", self._partition_by) if self._partition_by else df
        version = substring_index("commit", "-", 1).cast("long")
        return df.select(*self.schema.names, version.alias("version"))

    def versions(self) -> list[int]:
        """List the commit versions, oldest first, excluding compactions."""
        return [
            _parse_version(name)
            for name in self._commits()
            if not name.endswith(_COMPACTED)
        ]

    def history(self, after: int = -1) -> DataFrame:
        """Return all rows written after version ``after``, each with its commit ``version``."""
        write_commits = (
            name for name in self._commits() if not name.endswith(_COMPACTED)
        )
        return self._read(
            [name for name in write_commits if _parse_version(name) > after]
        )


class AppendTable(_Table):
    """An append-only table that supports one writer at a time and can be read as a stream."""

    def append(self, df: DataFrame) -> None:
        """Append rows as a new commit."""
        self._commit(df)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently append a micro-batch, using ``batch_id`` as its version."""
        if Folder(self.spark, f"{self.path}/{_commit_name(batch_id, _BATCH)}").exists():
            # A retried micro-batch must still be executed, or its state stores would not commit.
            df.write.format("noop").mode("append").save()
        else:
            self._commit(df, batch_id, _BATCH)

    def merge(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows whose key is not already in the table."""
        self.append(df.join(self.read(), list(key), "anti") if self.versions() else df)

    def read(self) -> DataFrame:
        """Return all rows committed so far."""
        return self.history().drop("version")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by ``append_batch`` for ``batch_id``."""
        return self._read([_commit_name(batch_id, _BATCH)]).drop("version")

    def read_last(self) -> DataFrame:
        """Return the rows of the latest commit."""
        return self._read(self._commits()[-1:]).drop("version")

    def stream(self) -> DataFrame:
        """Stream the table from its first commit. Only unpartitioned tables are supported."""
        Folder(self.spark, self.path).create()
        reader = file_stream(self.spark).schema(self.schema)
        return reader.load(self.path, self._format, recursiveFileLookup=True)


class KeyedTable(_Table):
    """A merge-on-read table with one current row per key. Writers must use disjoint keys.

    An upsert appends the changed rows, and a read selects the latest row per key. If ``needs``
    names a column, a row with a null in that column is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        needs: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key, self._needs = list(key), needs

    def _live_commits(self) -> list[str]:
        commits = self._commits()
        compaction_indices = [
            index for index, name in enumerate(commits) if name.endswith(_COMPACTED)
        ]
        return commits[max(compaction_indices, default=0) :]

    def _current(
        self, commits: Sequence[str], only: DataFrame | None = None
    ) -> DataFrame:
        df = self._read(commits)
        if only is not None and set(only.columns) == set(self.key):
            # A key-derived salt cannot reduce skew in a full-key join and would add a second scan.
            df = df.join(only.hint("merge"), self.key, "semi")
        elif only is not None:
            df = salted_join(df, only, only.columns, hash_salt(*self.key), "semi")
        if len(commits) > 1:
            df = latest_per_key(df, self.key, "version")
        return (df.dropna(subset=self._needs) if self._needs else df).select(
            *self.schema.names
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        self._commit(df)
        self.compact(above=COMMITS_PER_COMPACTION)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``only`` on its key columns."""
        return self._current(self._live_commits(), only)

    def compact(self, above: int = 1) -> None:
        """Compact the current rows into one commit if a read would merge more than ``above``.

        Later reads start from the compacted commit. It reuses the last merged version, so newer
        writes still take precedence.
        """
        with self._compacting:
            if len(commits := self._live_commits()) > above:
                self._commit(
                    self._current(commits), _parse_version(commits[-1]), _COMPACTED
                )
