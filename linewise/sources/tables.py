"""Input tables and their schemas. Each is stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from linewise.functions.headers import HEADERS_TYPE
from linewise.sources.streams import file_stream

LINE_KINDS = ("amount", "round", "pack", "range", "yard", "signal", "shell")
LINE_SCHEMA = "log_id string, seq bigint, line string, ts timestamp_ntz"

SCHEMAS = {
    **{f"{kind}_lines": LINE_SCHEMA for kind in LINE_KINDS},
    "input_files": "log_id string, kind string, body string, ts timestamp_ntz",
    "topic_records": (
        "record_id bigint, topic string, rec_key string, rec_value string, ts timestamp_ntz, "
        f"headers {HEADERS_TYPE}"
    ),
    "score_rules": "context string, action_code string, outcome string, score int",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
    "pages": "page_id bigint, url string, html string",
}

_BATCH_BYTES_PER_CORE = 256 << 20


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, sized for about two scan tasks per core."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in place, in size-limited micro-batches with no guaranteed order."""
    reader = file_stream(spark).option("maxBytesPerTrigger", batch_bytes(spark))
    # The file source requires a directory or a glob, and a glob can also match a single file.
    return reader.schema(SCHEMAS[name]).parquet(table_path(data_dir, f"{{{name}}}"))
