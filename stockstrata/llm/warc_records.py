"""WARC record serialisation and parsing, and file I/O helpers for executor tasks."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote, urlsplit

from pyarrow import fs

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated WARC record."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting header ``fields`` whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + RECORD_END
    )


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at end of stream."""
    while (version := stream.readline(64)) in (b"\r\n", b"\n"):
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record begins with {version[:16]!r}")
    header, fields = bytearray(version), {}
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a header does not end")
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no length")
    return bytes(header + line), fields


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the body if the block is an HTTP message, otherwise the whole block."""
    return (
        block.partition(RECORD_END)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )


def compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record_id(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}').urn}>"


def target_uri(url: str | None, page_id: int) -> str:
    """Percent-encode the URL for use in a header, falling back to a page id URN if the URL is missing."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]") if url else f"urn:page:{page_id}"


def open_file(path: str) -> BinaryIO:
    filesystem, file_path = fs.FileSystem.from_uri(arrow_uri(path))
    return filesystem.open_input_file(file_path)


@contextmanager
def publish_file(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success, so a retried task leaves one complete file."""
    filesystem, file_path = fs.FileSystem.from_uri(arrow_uri(path))
    folder = file_path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    )
    try:
        with stream:
            yield stream
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, file_path)


def arrow_uri(path: str) -> str:
    """Convert a Spark path, which is unescaped and uses Hadoop schemes, to a URI that ``pyarrow.fs`` accepts."""
    return (
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
        if urlsplit(path).scheme
        else path
    )
