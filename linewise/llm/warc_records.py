"""Parse and build WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, Self

RECORD_END = b"\r\n\r\n"

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_HEADER_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_META_PRESCAN_BYTES = 1024


class Message:
    """A WARC record or HTTP response, parsed into a start line, header fields and a body."""

    def __init__(self, data: bytes) -> None:
        header, *body = _HEADER_END_PATTERN.split(data, maxsplit=1)
        first_line, *field_lines = _LINE_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        field_parts = (line.partition(":") for line in field_lines)
        self.first_line = first_line.strip()
        self.fields = [(name.strip(), value.strip()) for name, _, value in field_parts]
        self.body = b"".join(body)
        self._by_name = {name.lower(): value for name, value in self.fields}

    def get(self, name: str) -> str:
        """Return a header field's last value, or an empty string. ``name`` must be lowercase."""
        return self._by_name.get(name, "")

    @property
    def declared_length(self) -> int | None:
        """The Content-Length header as an integer, or None if it is missing or invalid."""
        length = self.get("content-length")
        return int(length) if re.fullmatch(r"[0-9]{1,18}", length) else None

    @classmethod
    def of_record(cls, record: bytes) -> Self:
        """Parse a WARC record into a message whose body is the record's content block.

        Raises:
            ValueError: If the input is not a WARC record or is truncated.
        """
        message = cls(record)
        length = message.declared_length
        if not message.first_line.startswith("WARC/") or length is None:
            raise ValueError("not a WARC record")
        if len(message.body) < length:
            raise ValueError("record is cut short")
        message.body = message.body[:length]
        return message


def split_records(archive: BinaryIO) -> Iterator[bytes]:
    """Split an archive by Content-Length, yielding each record and any malformed data in between."""
    lines: list[bytes] = []
    while line := archive.readline():
        if line.startswith(b"WARC/") and lines:
            yield b"".join(lines)
            lines = []
        if lines or line.strip():
            lines.append(line)
        if lines and lines[0].startswith(b"WARC/") and not line.strip():
            remaining = Message(b"".join(lines)).declared_length or 0
            while remaining and (chunk := archive.read(min(remaining, 1 << 20))):
                lines.append(chunk)
                remaining -= len(chunk)
            yield b"".join(lines) + (b"" if remaining else RECORD_END)
            lines = []
    if lines:
        yield b"".join(lines)


def compute_digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def is_digest_mismatch(labelled_digest: str, data: bytes) -> bool:
    """Return whether a Base32 or hex digest uses a known algorithm and does not match the data."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return False
    return expected.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


def build_record(fields: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize header fields and a content block as a WARC record, omitting empty fields."""
    lines = [f"{name}: {value}" for name, value in fields if value]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def dechunk_body(response: Message) -> bytes:
    """Decode chunked transfer encoding, returning the body as is if it is not actually chunked."""
    body, offset, chunks = response.body, 0, []
    if "chunked" not in response.get("transfer-encoding").lower():
        return body
    while (chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset)) and (
        size := int(chunk_header[1], 16)
    ):
        offset = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : offset])
    return b"".join(chunks) if chunks or chunk_header else body


def decode_body(response: Message) -> str:
    """Decode a response body using the Content-Type charset, else the page's charset, else UTF-8.

    Raises:
        ValueError: If the content encoding is unsupported or decompression fails.
    """
    body = dechunk_body(response)
    content_encoding = response.get("content-encoding").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        try:
            body = zlib.decompress(body, zlib.MAX_WBITS | 32)
        except zlib.error as error:
            raise ValueError(f"broken {content_encoding} content") from error
    elif content_encoding not in ("", "identity"):
        raise ValueError(f"unknown content coding {content_encoding}")
    charset_hints = (
        response.get("content-type").encode() + b";" + body[:_META_PRESCAN_BYTES]
    )
    charset_match = _CHARSET_PATTERN.search(charset_hints)
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return text.removeprefix("\ufeff")
