"""Read directories of UTF-8 text files as logs of numbered lines.

The layout is ``<folder>/<kind>/<log_id>``, and both names may be percent-encoded. Lines end with
LF, CRLF or a lone CR. Everything else is preserved, including empty lines and a byte order mark.

Small files are read whole and numbered without a shuffle. Large files are read as parallel input
splits, and each split's line numbers are offset by the total line count of the preceding splits.
Both paths produce the same lines. Spark cannot read names that begin with ``_`` or ``.``;
percent-encode that first character, and see ``list_hidden_files``.
"""

import codecs
from collections.abc import Collection
from functools import partial, reduce
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    try_url_decode,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from linewise.folders import Folder, first_bytes, is_hidden
from linewise.operators.blocks import PrefixAggregate, Ordering, with_prefix_aggregates
from linewise.session import run_concurrently
from linewise.sources.streams import file_stream
from linewise.sources.tables import batch_bytes

WHOLE_FILE_BYTES = 32 << 20

# By default Spark gives a task at most 32 files, however small, and each task writes its own files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

_BYTE_ORDER_MARK = "\ufeff"
_HIDDEN_FILE_GLOB = "{[_.]*,*._COPYING_}"


def split_lines(files_df: DataFrame, body_col: str) -> DataFrame:
    """Explode ``body_col`` into one row per ``line``, with a zero-based line number ``seq``."""
    line_pattern = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"
    lines = posexplode(regexp_extract_all(body_col, lit(line_pattern), 1)).alias(
        "seq", "line"
    )
    return files_df.select(
        *[name for name in files_df.columns if name != body_col], lines
    )


def _scan_files(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    whole_text: bool,
    limit: int,
) -> DataFrame:
    text_df = reader.text(folder, wholetext=whole_text, recursiveFileLookup=True)
    file_size = col("_metadata.file_size")
    return text_df.filter(
        file_size <= limit if whole_text else file_size > limit
    ).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        lit(whole_text).alias("is_whole"),
        make_valid_utf8("value").alias("text"),
    )


def scan_text_files(
    spark: SparkSession, folder: str, limit: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read files of up to ``limit`` bytes whole and larger ones by line, for ``number_lines``."""
    scans = [
        _scan_files(spark.read, folder, whole_text, limit)
        for whole_text in (True, False)
    ]
    return reduce(DataFrame.union, scans)


def watch_text_files(
    spark: SparkSession, folder: str, limit: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Stream ``scan_text_files``. Each file must appear atomically and is read in one batch."""
    max_bytes = batch_bytes(spark)
    readers = [
        file_stream(spark).option("maxBytesPerTrigger", max_bytes) for _ in range(2)
    ]
    return _scan_files(readers[0], folder, True, limit).union(
        _scan_files(readers[1], folder, False, limit)
    )


def _number_split_lines(lines_df: DataFrame) -> DataFrame:
    """Number the lines of large files, and restore the BOM that Spark's line reader strips."""
    spark = lines_df.sparkSession
    split_ordering = Ordering(["uri"], "split", width=1)
    # A single task reads each split sequentially, so these IDs follow line order even on retries.
    indexed_df = lines_df.withColumn("arrival", monotonically_increasing_id())
    numbered_df = with_prefix_aggregates(
        indexed_df, split_ordering, ties=["arrival"], seq=PrefixAggregate.count()
    )

    # Collects one row per large file, a subset of the file listing the driver already holds.
    uris = [
        row.uri
        for row in lines_df.filter(col("split") == 0).select("uri").distinct().collect()
    ]
    read_actions = [
        partial(first_bytes, spark, uri, len(codecs.BOM_UTF8)) for uri in uris
    ]
    prefixes = run_concurrently(spark, read_actions)
    bom_uris = [
        uri
        for uri, prefix in zip(uris, prefixes, strict=True)
        if prefix == codecs.BOM_UTF8
    ]
    if not bom_uris:
        return numbered_df.select("uri", "seq", "text")
    bom_df = spark.createDataFrame(pa.table({"uri": bom_uris})).withColumns(
        {"seq": lit(0), "mark": lit(_BYTE_ORDER_MARK)}
    )
    restored_text = concat_ws("", "mark", "text")
    return numbered_df.join(bom_df, ["uri", "seq"], "left").select(
        "uri", "seq", restored_text
    )


def _percent_decode(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def number_lines(scanned_df: DataFrame, folder: str) -> DataFrame:
    """Convert a scan of ``folder``, or one micro-batch of it, to ``log_id, kind, seq, line``."""
    small_files_df = split_lines(
        scanned_df.filter("is_whole").select("uri", "text"), "text"
    )
    large_files_df = _number_split_lines(scanned_df.filter(~col("is_whole")))
    depth = (
        urlsplit(Folder(scanned_df.sparkSession, folder).uri)
        .path.rstrip("/")
        .count("/")
    )
    uri_pattern = rf"\A[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/(?:(.*)/)?([^/]+)\z"

    def extract_name(group: int) -> Column:
        # Decode twice: once for the URI encoding and once for the encoded name on disk.
        return _percent_decode(
            _percent_decode(regexp_extract("uri", uri_pattern, group))
        )

    return small_files_df.union(large_files_df).select(
        extract_name(2).alias("log_id"), extract_name(1).alias("kind"), "seq", "line"
    )


def read_numbered_lines(
    spark: SparkSession, folder: str, limit: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a directory of text files as ``log_id, kind, seq, line``; ``seq`` is zero-based."""
    return number_lines(scan_text_files(spark, folder, limit), folder)


def _parse_kind_and_log_id(relative_path: str) -> tuple[str, str]:
    kind, _, log_id = relative_path.rpartition("/")
    return unquote(kind), unquote(log_id)


def list_hidden_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """List (kind, log_id) for the directories and files that Spark skips as hidden."""
    root = Folder(spark, folder)
    paths = root.matching(_HIDDEN_FILE_GLOB) + root.matching(
        f"[!_.]*/{_HIDDEN_FILE_GLOB}"
    )
    return [
        _parse_kind_and_log_id(path)
        for path in paths
        if is_hidden(path.rpartition("/")[2])
    ]


def empty_files(
    spark: SparkSession, folder: str, skip: Collection[str]
) -> list[tuple[str, str]]:
    """List (kind, log_id) for empty files, excluding the kinds in ``skip``."""
    root = Folder(spark, folder)
    names = [name for name in root.names() if unquote(name) not in skip]
    kind_dirs = [Folder(spark, f"{root.uri}/{name}") for name in names]
    prefix = f"{root.uri}/"
    return [
        _parse_kind_and_log_id(uri.removeprefix(prefix))
        for kind_dir in kind_dirs
        for uri in kind_dir.empty_files()
    ]
