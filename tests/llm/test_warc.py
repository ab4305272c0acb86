"""Tests for WARC derivatives. All pages and records are synthetic, some deliberately malformed."""

import base64
import gzip
import hashlib
import json

import pytest

from linewise.llm.html_text import parse_page
from linewise.llm.warc import build_derivatives, read_archives, write_archives
from tests.compare import assert_rows, rows_of
from tests.llm.corpus import with_conflicting_columns

PAGE = (
    "<!DOCTYPE html><title>Caf&eacute;</title><meta name=a content='b > c'>"
    '<script>x = "</p>"</script><!-- <p>hidden --><H1>Crème\n brûlée</h1>'
    '<p>1 < 2 <a HREF="/m?a=1&amp;b">me<b>nu</b></a><br><td>x<td>y'
)
TEXT = "Café\nCrème brûlée\n1 < 2 menu\nx y"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(
    number, body, http_headers="Content-Type: text/html", kind="response", digest=None
):
    block = (
        f"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n{http_headers}\r\n\r\n".encode()
        + body
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        f"WARC-Date: 2024-02-01T00:00:00Z\r\nWARC-Target-URI: http://example.com/{number}\r\n"
        f"X-Note: folded\r\n line\r\nWARC-Payload-Digest: {digest or sha1(body)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_derived_record(record):
    """Validate a derived record's framing and digest, and return its header fields and text."""
    header, content = bytes(record).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert content[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert fields["WARC-Block-Digest"] == sha1(content[:-4])
    return fields, content[:-4].decode()


def make_derivatives_df(spark, records):
    records_df = spark.createDataFrame(
        list(enumerate(records)), "number int, record binary"
    )
    return build_derivatives(
        with_conflicting_columns(records_df), keep=["number", "record"]
    )


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    derived_df = make_derivatives_df(spark, [make_response_record(1, PAGE.encode())])
    conversion, metadata = derived_df.orderBy("warc_type").collect()
    text_fields, text = parse_derived_record(conversion.record)
    metadata_fields, metadata_json = parse_derived_record(metadata.record)
    envelope = json.loads(metadata_json)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]

    assert text == TEXT
    assert (
        metadata_fields["WARC-Refers-To"]
        == text_fields["WARC-Refers-To"]
        == "<urn:test:1>"
    )
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == text_fields["WARC-Record-ID"]
        != metadata.record_id
    )
    assert (
        metadata_fields["WARC-Target-URI"]
        == conversion.target_uri
        == "http://example.com/1"
    )
    assert ["X-Note", "folded line"] in envelope["WARC-Header-Metadata"]
    assert envelope["Payload-Metadata"]["Payload-Digest"] == sha1(PAGE.encode())
    assert http_metadata["Headers"][:2] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "a", "content": "b > c"}]},
        "Links": [{"path": "A@/href", "url": "/m?a=1&b"}],
    }


def test_decodes_payloads_and_reports_errors(spark):
    gzipped = gzip.compress(PAGE.encode())
    chunked_body = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    html_header = "Content-Type: text/html"
    gzip_header = "\r\nContent-Encoding: gzip"
    cases = [
        (
            make_response_record(
                0,
                chunked_body,
                f"{html_header}{gzip_header}\r\nTransfer-Encoding: chunked",
            ),
            TEXT,
            None,
        ),
        (
            make_response_record(
                1, PAGE.encode("latin-1"), f"{html_header}; charset=ISO-8859-1"
            ),
            TEXT,
            None,
        ),
        (
            make_response_record(
                2, b"<b> \xff", "Content-Type: text/plain; charset=none"
            ),
            "<b> �",
            None,
        ),
        (make_response_record(3, b""), "", None),
        (
            make_response_record(4, b"<p>word" * 300_000),
            "\n".join(["word"] * 300_000),
            None,
        ),
        (
            make_response_record(5, b"x", digest=sha1(b"y")),
            "x",
            "payload digest differs",
        ),
        (make_response_record(6, b"\x89PNG", "Content-Type: image/png"), None, None),
        (
            make_response_record(7, b"plain", html_header + gzip_header),
            None,
            "broken gzip content",
        ),
        (make_response_record(8, b"cut short")[:-9], None, "record is cut short"),
        *[
            (invalid_record, None, "not a WARC record")
            for invalid_record in (None, b"", b"\xff\r\n\r\n")
        ],
    ]
    rows = make_derivatives_df(
        spark,
        [case[0] for case in cases] + [make_response_record(9, b"", kind="request")],
    ).collect()
    texts = {
        row.number: parse_derived_record(row.record)[1]
        for row in rows
        if row.warc_type == "conversion"
    }
    actual = {row.number: (texts.get(row.number), row.problem) for row in rows}
    assert actual == {number: case[1:] for number, case in enumerate(cases)}


def test_duplicate_records_yield_identical_rows_and_empty_input_yields_none(spark):
    duplicated_df = make_derivatives_df(
        spark, [make_response_record(1, b"x")] * 2
    ).drop("number")
    assert_rows(duplicated_df, rows_of(duplicated_df.distinct()) * 2)
    assert_rows(make_derivatives_df(spark, []), [])


@pytest.mark.parametrize("opening", ["<", "<a ", "<!--", "<script>", "<a b='", "&#1"])
def test_parser_terminates_on_malformed_html(opening):
    assert parse_page("start " + opening * 100_000 + "1" * 5000).text.startswith(
        "start"
    )


def test_archive_round_trip_preserves_record_boundaries(spark, tmp_path):
    records = [
        make_response_record(1, PAGE.encode()),
        make_response_record(2, b"\r\n\r\n" + make_response_record(3, b"nested")),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(records[0] + b"junk\n" + records[1])
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records)) + b"\x1f\x8b"
    )
    source_df = read_archives(spark, str(tmp_path / "in"))
    assert_rows(
        source_df.select("record"),
        [(record,) for record in [*records, *records, b"junk\n", None]],
    )

    derived_df = build_derivatives(source_df)
    write_archives(derived_df, str(tmp_path / "out"))
    written_df = read_archives(spark, str(tmp_path / "out")).select("record")
    assert_rows(written_df, rows_of(derived_df.select("record").dropna()))
