"""A job's output directory and the tables shared by all analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linewise.session import new_folder
from linewise.sinks.tables import AppendTable, KeyedTable

ANSWER_SCHEMA = "log_id string, label string, answer string"
ANSWER_KEY = ("log_id", "label")


class Outputs:
    """Named tables under ``folder``, which defaults to a new path in the shared directory.

    Attributes:
        answers: Labelled answers for each log. Upserting a null answer deletes it.
        quarantine: Rejected lines with the rejection reason. File-level entries have no ``seq``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_folder(spark, "outputs")
        self.answers = self.keyed_table(
            "answers", ANSWER_SCHEMA, ANSWER_KEY, needs="answer"
        )
        self.quarantine = self.keyed_table(
            "quarantine",
            "kind string, log_id string, seq bigint, line string, reason string",
            key=["kind", "log_id", "seq"],
        )

    def path(self, name: str) -> str:
        """Return the path of a named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, schema: str | StructType, partition_by: Sequence[str] = ()
    ) -> AppendTable:
        """Open an append-only table."""
        return AppendTable(self.spark, self.path(name), schema, partition_by)

    def keyed_table(
        self,
        name: str,
        schema: str | StructType,
        key: Sequence[str],
        needs: str | None = None,
    ) -> KeyedTable:
        """Open a table with one current row per key."""
        return KeyedTable(self.spark, self.path(name), schema, key, needs)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the latest version of a named output, and return the written rows."""
        table = self.table(name, df.schema, partition_by)
        table.append(df)
        return table.read_last()
