"""A sink that publishes typed rows as keyed JSON records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, struct, to_json
from pyspark.sql.types import StructType

from linewise.functions.headers import (
    HEADERS_TYPE,
    MESSAGE_ID,
    first_header_text,
    make_header,
    message_id,
)
from linewise.sinks.tables import AppendTable


class JsonRecords:
    """A directory of JSON Lines records, each with a ``key``, a JSON ``payload`` and ``headers``.

    Args:
        spark: The Spark session.
        path: The output directory.
        schema: The schema of the input rows.
        key: The primary key columns; the remaining columns form the payload.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self._key = list(key)
        self._payload = StructType([field for field in schema if field.name not in key])
        key_type = StructType([schema[name] for name in key]).simpleString()
        record_schema = f"key {key_type}, payload string, headers {HEADERS_TYPE}"
        self._table = AppendTable(spark, path, record_schema, file_format="json")

    def publish(self, df: DataFrame) -> None:
        """Write a record with a ``MESSAGE_ID`` header for each row whose key is not yet stored."""
        records_df = df.select(
            struct(*self._key).alias("key"),
            to_json(struct(*self._payload.names)).alias("payload"),
            array(make_header(MESSAGE_ID, message_id(*self._key))).alias("headers"),
        )
        self._table.merge(records_df, ["key"])

    def read(self) -> DataFrame:
        """Return the key columns, ``message_id``, ``payload``, and the parsed payload columns."""
        decoded_df = self._table.read().withColumns(
            {
                "message_id": first_header_text(col("headers"), MESSAGE_ID),
                "fields": from_json("payload", self._payload),
            }
        )
        return decoded_df.select("key.*", "message_id", "payload", "fields.*")
