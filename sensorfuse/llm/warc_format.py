"""Write and parse WARC 1.1 (ISO 28500) records, using Arrow's file systems for I/O on executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, urlsplit

from pyarrow import fs

VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
RECORD_END = 2 * LINE_END
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
MAX_HEADER_BYTES = 1 << 24
READ_CHUNK_BYTES = 1 << 20


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI, whose path is not percent-encoded, to an Arrow file system and path."""
    scheme, authority = urlsplit(uri)[:2]
    path = re.sub(r"^[\w+.-]+:(//[^/]*)?", "", uri)
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}{quote(path)}"
    )


def open_file(uri: str) -> BinaryIO:
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Write a file atomically via a temporary file, so that a retried task can safely rewrite it."""
    filesystem, path = _locate(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=READ_CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    size: int,
    digest: str,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record with the payload or, if ``refers_to`` is set, a revisit with only the HTTP header."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http_header + payload if refers_to is None else http_header
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-Id": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id(refers_to, digest),
            "Refers-To-Page-Id": refers_to,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join((VERSION, LINE_END, header.encode(), LINE_END, block, RECORD_END))


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a WARC or HTTP header's first line. Names are lowercased; duplicates keep the last value."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.strip().lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def read_header(stream: BinaryIO) -> bytes | None:
    """Read the next record's raw header, including its terminating blank line. Return None at the end of the stream."""
    while (line := stream.readline(MAX_HEADER_BYTES)) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with WARC/")
    header = bytearray(line)
    while line.strip():
        line = stream.readline(MAX_HEADER_BYTES)
        header += line
        if not line.endswith(b"\n") or len(header) > MAX_HEADER_BYTES:
            raise ValueError("a record's head does not end")
    return bytes(header)


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield the record's content block in chunks to bound memory use, reading exactly Content-Length bytes."""
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, READ_CHUNK_BYTES))
        if not chunk:
            raise ValueError("a record is cut short")
        remaining -= len(chunk)
        yield chunk
