"""The base reader for all file streams."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_MAX_FILE_AGE = "365000d"


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age.

    By default Spark ignores files more than a week older than the newest file. That could skip
    files moved into a directory, because they keep their original modification time.
    """
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
