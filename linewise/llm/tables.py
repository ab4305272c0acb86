"""Readers for the corpus tables, each stored as ``<name>.parquet`` in a data directory.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``, for a subset of documents: doc_id, quality, toxic (each 0 or 1)
- ``benchmark``: item_id, text
- ``embeddings``: vec_id, embedding
- ``conversations``: conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from linewise.folders import Folder
from linewise.sources.tables import table_path

_SCAN_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_with_min_parallelism(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if too small to use all cores."""
    df = read_corpus_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, table_path(data_dir, name)).size()
        < num_cores * _SCAN_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if is_small else df
