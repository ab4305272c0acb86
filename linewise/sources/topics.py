"""Message topics for numbered lines and their answers, backed by Kafka or a directory.

Both backends store records with ``topic``, binary ``key`` and ``value``, and ``headers``.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, substr
from pyspark.sql.types import StructType

from linewise.folders import Folder
from linewise.functions.headers import (
    HEADERS_TYPE,
    MESSAGE_ID,
    first_header_text,
    make_header,
    message_id,
)
from linewise.functions.text import matches
from linewise.sources.streams import file_stream

RECORD_SCHEMA = f"topic string, key binary, value binary, headers {HEADERS_TYPE}"
SEQ_HEADER = "seq"
LABEL_HEADER = "label"
VERSION_HEADER = "version"
ANSWER_TOPIC = "answers"
TOPIC_PREFIX = "lines-"
ALL_LINE_TOPICS = f"{TOPIC_PREFIX}.*"


class KafkaTopics:
    """Topics on a Kafka cluster. Requires the ``spark-sql-kafka`` connector."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def publish(self, records_df: DataFrame) -> None:
        """Publish each record to its topic with at-least-once delivery."""
        records_df.write.format("kafka").options(**self._options).save()

    def consume(self, pattern: str) -> DataFrame:
        """Stream the topics whose name fully matches ``pattern``, from the earliest offset."""
        options = {
            "subscribePattern": pattern,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        reader = self._spark.readStream.format("kafka").options(
            **options | self._options
        )
        return reader.load().select("topic", "key", "value", "headers")


class FolderTopics:
    """Topics stored as Parquet files, for deployments without a broker."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._schema = StructType.fromDDL(RECORD_SCHEMA)

    def publish(self, records_df: DataFrame) -> None:
        """Append records. Consumers may receive them across multiple micro-batches."""
        typed_df = records_df.select(
            *[col(field.name).cast(field.dataType) for field in self._schema]
        )
        # Writers to one directory would share Spark's staging area and delete each other's files.
        typed_df.write.parquet(f"{self._folder}/{uuid.uuid4().hex}")

    def consume(self, pattern: str) -> DataFrame:
        """Stream the topics whose name fully matches ``pattern``, from the first record."""
        Folder(self._spark, self._folder).create()
        reader = file_stream(self._spark).schema(self._schema)
        records_df = reader.parquet(self._folder, recursiveFileLookup=True)
        return records_df.filter(matches(col("topic"), pattern))


Topics = KafkaTopics | FolderTopics


def lines_to_records(lines_df: DataFrame) -> DataFrame:
    """Serialize lines to one topic per ``kind``, keyed by ``log_id``, with a ``seq`` header."""
    headers = array(
        make_header(MESSAGE_ID, message_id("log_id", "seq")),
        make_header(SEQ_HEADER, col("seq").cast("string")),
    )
    return lines_df.select(
        concat(lit(TOPIC_PREFIX), "kind").alias("topic"),
        col("log_id").cast("binary").alias("key"),
        col("line").cast("binary").alias("value"),
        headers.alias("headers"),
    )


def records_to_lines(records_df: DataFrame) -> DataFrame:
    """Deserialize records from ``lines_to_records`` into ``log_id, kind, seq, line``."""
    return records_df.select(
        col("key").cast("string").alias("log_id"),
        substr("topic", lit(len(TOPIC_PREFIX) + 1)).alias("kind"),
        first_header_text(col("headers"), SEQ_HEADER).try_cast("long").alias("seq"),
        col("value").cast("string").alias("line"),
    )


def answers_to_records(answers_df: DataFrame) -> DataFrame:
    """Serialize answers for their topic, keyed by ``log_id``, with label and version headers."""
    headers = array(
        make_header(MESSAGE_ID, message_id("log_id", "label", "version")),
        make_header(LABEL_HEADER, col("label")),
        make_header(VERSION_HEADER, col("version").cast("string")),
    )
    return answers_df.select(
        lit(ANSWER_TOPIC).alias("topic"),
        col("log_id").cast("binary").alias("key"),
        col("answer").cast("binary").alias("value"),
        headers.alias("headers"),
    )


def records_to_answers(records_df: DataFrame) -> DataFrame:
    """Deserialize answers, with the version as ``published``. A null answer is a tombstone."""
    return records_df.select(
        col("key").cast("string").alias("log_id"),
        first_header_text(col("headers"), LABEL_HEADER).alias("label"),
        col("value").cast("string").alias("answer"),
        first_header_text(col("headers"), VERSION_HEADER)
        .try_cast("long")
        .alias("published"),
    )
