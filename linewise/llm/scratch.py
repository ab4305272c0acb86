"""Materialize intermediate DataFrames in shared storage so they survive executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from linewise.session import checkpoint, new_folder, settings

_STEP_SPARK_CONF = {
    # Shuffle files are not needed once a result is materialized, so delete them right away.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches sent to Python are copied several times off-heap, and text makes them large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class ScratchDir:
    """Temporary directory for an operator's intermediate results, deleted on context exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_folder(spark, purpose)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet for use inside the ``with`` block.

        This also gives Spark accurate size statistics for the result.
        """
        path = f"{self._folder}/{next(self._numbers)}"
        with settings(self._spark, _STEP_SPARK_CONF):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame so it remains usable after the ``with`` block."""
        with settings(self._spark, _STEP_SPARK_CONF):
            return checkpoint(df)
