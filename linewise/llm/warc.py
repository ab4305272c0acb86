"""Build WARC derivatives: a metadata record and a plain-text record for each response.

Records are processed independently, so no shuffle is needed. Record ids are derived
deterministically from the source record, so a retried task writes identical bytes.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, substr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from linewise.llm.batches import MAX_BATCH_BYTES, split_batch_by_bytes
from linewise.llm.html_text import ParsedPage, parse_page
from linewise.llm.warc_records import (
    RECORD_END,
    Message,
    build_record,
    is_digest_mismatch,
    decode_body,
    compute_digest,
    split_records,
    dechunk_body,
)

_TEXT_COLUMNS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "source_payload_digest",
    "block_digest",
    "problem",
)
_DERIVED_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _TEXT_COLUMNS), ("record", pa.binary())]
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_GZIP_MAGIC = b"\x1f\x8b"


class _ParsedResponse:
    """A parsed response record with its page, if any, and its digest and decoding errors."""

    def __init__(self, record: Message) -> None:
        self._record = record
        self._http = Message(record.body)
        self._block_digest = record.get("warc-block-digest") or compute_digest(
            record.body
        )
        self._payload_digest = record.get("warc-payload-digest") or compute_digest(
            self._http.body
        )
        self._problems: list[str] = []
        if is_digest_mismatch(self._block_digest, record.body):
            self._problems.append("block digest differs")
        payloads = (self._http.body, dechunk_body(self._http))
        if all(
            is_digest_mismatch(self._payload_digest, payload) for payload in payloads
        ):
            self._problems.append("payload digest differs")
        try:
            self._page = self._read_page()
        except ValueError as error:
            self._page = None
            self._problems.append(str(error))

    def _read_page(self) -> ParsedPage | None:
        media_type = self._http.get("content-type").partition(";")[0].strip().lower()
        if media_type in _HTML_TYPES:
            return parse_page(decode_body(self._http))
        return (
            ParsedPage(decode_body(self._http)) if media_type == "text/plain" else None
        )

    def _envelope(self) -> dict:
        response = {"Status-Line": self._http.first_line, "Headers": self._http.fields}
        if self._page is not None:
            head = {"Title": self._page.title, "Metas": self._page.metas}
            response["HTML-Metadata"] = {"Head": head, "Links": self._page.links}
        return {
            "Format": self._record.first_line,
            "WARC-Header-Metadata": self._record.fields,
            "Payload-Metadata": {
                "Block-Digest": self._block_digest,
                "Payload-Digest": self._payload_digest,
                "HTTP-Response-Metadata": response,
            },
        }

    def _derive(self, kind: str, text: str, concurrent_to: str = "") -> dict:
        source_id = self._record.get("warc-record-id")
        uri = self._record.get("warc-target-uri")
        uuid_name = f"{kind} {source_id} {uri} {self._block_digest}"
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
        block = text.encode(errors="replace")
        digest = compute_digest(block)
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Date": self._record.get("warc-date"),
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Block-Digest": digest,
            "Content-Type": _CONTENT_TYPES[kind],
        }
        return {
            "warc_type": kind,
            "record_id": record_id,
            "refers_to": source_id or None,
            "target_uri": uri or None,
            "source_payload_digest": self._payload_digest,
            "block_digest": digest,
            "problem": "; ".join(self._problems) or None,
            "record": build_record(headers.items(), block),
        }

    def derivatives(self) -> list[dict]:
        """Return the metadata record and, for a page, the conversion record that it links to."""
        metadata = json.dumps({"Envelope": self._envelope()})
        if self._page is None:
            return [self._derive("metadata", metadata)]
        conversion = self._derive("conversion", self._page.text)
        return [self._derive("metadata", metadata, conversion["record_id"]), conversion]


def _derive_records(data: bytes) -> list[dict]:
    try:
        record = Message.of_record(data)
    except ValueError as error:
        return [{"problem": str(error)}]
    return (
        _ParsedResponse(record).derivatives()
        if record.get("warc-type") == "response"
        else []
    )


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source_batch in split_batch_by_bytes(batch, "record", MAX_BATCH_BYTES):
            rows_per_source = [
                _derive_records(record) for record in source_batch["record"].to_pylist()
            ]
            source_indices = pa.array(
                [i for i, rows in enumerate(rows_per_source) for _ in rows], pa.int64()
            )
            passthrough = source_batch.take(source_indices).drop_columns("record")
            derived = pa.RecordBatch.from_pylist(
                [row for rows in rows_per_source for row in rows], _DERIVED_SCHEMA
            )
            yield pa.record_batch(
                passthrough.columns + derived.columns,
                passthrough.column_names + _DERIVED_SCHEMA.names,
            )


def build_derivatives(
    records: DataFrame, *, record_column: str = "record", keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each response to a ``metadata`` record and, if it is text, a ``conversion`` record.

    Both reference the response by id and copy its URI and date. The metadata record is JSON with
    all WARC and HTTP headers in order, the digests, and the page's title, meta tags and links. The
    conversion record contains the full, untruncated page text and is emitted even if that is empty.

    Digest mismatches and decoding errors are reported in ``problem``. A null, empty or malformed
    record yields one row in which ``problem`` is the only non-null derived column. Other record
    types are skipped, duplicate records yield duplicate rows, and empty input yields empty output.

    Args:
        records: A DataFrame with one complete WARC record per row.
        record_column: The binary column containing the record.
        keep: Columns to pass through, unless they collide with an output column name. All other
            columns are dropped.

    Returns:
        The passthrough columns, ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``,
        ``source_payload_digest``, ``block_digest``, ``problem`` and the new ``record``.
    """
    keep = [name for name in keep if name.lower() not in _DERIVED_SCHEMA.names]
    source_df = records.select(*keep, coalesce(record_column, lit(b"")).alias("record"))
    schema = StructType(
        source_df.schema.fields[:-1] + from_arrow_schema(_DERIVED_SCHEMA).fields
    )
    return source_df.mapInArrow(_derive_batches, schema)


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    archive = io.BytesIO(content)
    try:
        yield from split_records(
            gzip.open(archive) if content[:2] == _GZIP_MAGIC else archive
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("path", pa.string()), ("position", pa.int64()), ("record", pa.binary())]
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for position, record in enumerate(_iter_records(content.as_py())):
                rows.append({"path": path, "position": position, "record": record})
                buffered_bytes += len(record or b"")
                if buffered_bytes >= MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives as rows of ``path``, ``position`` and ``record``.

    Each file must fit in a task's memory at its on-disk size, and is decompressed record by record.
    Invalid data between records gets its own row, and a null record marks where decompression
    failed.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read_files, "path string, position bigint, record binary")


def write_archives(derivatives: DataFrame, path: str) -> None:
    """Write derived records as gzipped archives to a new directory, partitioned by record type."""
    record = col("record")
    unterminated_record = substr(record, lit(1), length(record) - len(RECORD_END)).cast(
        "string"
    )
    (
        derivatives.where(record.isNotNull())
        .select("warc_type", unterminated_record)
        .write.partitionBy("warc_type")
        .text(path, compression="gzip", lineSep=RECORD_END.decode())
    )
