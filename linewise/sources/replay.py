"""Replay stored rows as an ordered stream to backfill order-dependent jobs."""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    percentile_approx,
    pmod,
    when,
)

from linewise.folders import Folder
from linewise.sources.streams import file_stream


def slice_number(df: DataFrame, order: Column, n_slices: int) -> Column:
    """Return each row's slice index by binary search over approximate quantiles of ``order``."""
    fractions = from_json(
        lit(str([n / n_slices for n in range(n_slices)])), "array<double>"
    )
    quantiles_df = df.agg(
        percentile_approx(order, fractions, 10 * n_slices).alias("cuts")
    )
    boundaries = from_json(
        lit(str((quantiles_df.first()[0] or [])[1:])),
        quantiles_df.schema["cuts"].dataType,
    )

    def advance_search(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) < order, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in reversed(range(n_slices.bit_length()))]
    return aggregate(lit(steps), lit(0), advance_search)


class Replay:
    """Range-partitions rows by ``order`` into slices and releases them to a stream one at a time.

    Every row in a slice sorts after all rows in earlier slices. Rows within a slice are unordered,
    because multiple tasks write and read it. Opening a replay on an existing replay's ``folder``
    resumes from the unreleased slices.

    Each slice is hash-partitioned into ``n_files`` files for read parallelism. Rows with the same
    values for ``together``, which defaults to ``order``, are written to the same file.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Column,
        folder: str,
        n_slices: int,
        n_files: int = 1,
        together: Sequence[Column | str] = (),
    ) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        self._waiting = f"{folder}/waiting"
        self._released = f"{folder}/released"
        pending_dir = Folder(self._spark, self._waiting)
        if not pending_dir.exists():
            staging_path = f"{folder}/_{uuid.uuid4().hex}"
            sliced_df = df.withColumn("slice", slice_number(df, order, n_slices))
            file_index = pmod(F.hash(*(together or [order])), lit(n_files))
            partitioned_df = sliced_df.repartitionById(
                n_slices * n_files, col("slice") * n_files + file_index
            )
            partitioned_df.write.partitionBy("slice").parquet(staging_path)
            Folder(self._spark, staging_path).publish_as(pending_dir)
        Folder(self._spark, self._released).create()

    def stream(self) -> DataFrame:
        """Return the stream of released rows. A micro-batch always contains complete slices."""
        reader = file_stream(self._spark).schema(self._schema)
        return reader.parquet(self._released, recursiveFileLookup=True)

    def releases(self) -> Iterator[str]:
        """Release one pending slice per iteration and yield its name."""
        slice_names = Folder(self._spark, self._waiting).names()
        for name in sorted(
            slice_names, key=lambda name: int(name.removeprefix("slice="))
        ):
            slice_dir = Folder(self._spark, f"{self._waiting}/{name}")
            slice_dir.publish_as(Folder(self._spark, f"{self._released}/{name}"))
            yield name
