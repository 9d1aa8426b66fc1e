"""WARC utilities: write pages, normalise whole-file gzip to per-record gzip, and read records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially. Normalisation
decompresses it once, rewrites each record as a separate gzip member and stores the member offsets in a sidecar index.
Any number of tasks can then read the archive in parallel, and fetching a single record takes one seek.

Tasks stream files through ``pyarrow.fs``, so the folders must be on a filesystem that it supports and that all
executors share. File names are derived from the content or source path, so a retried task overwrites its own output.
"""

import gzip
import hashlib
import io
import itertools
import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockstrata.llm.corpus import deduplicate_by_id, stored
from stockstrata.llm.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    compute_digest,
    format_record,
    open_file,
    extract_payload,
    publish_file,
    read_header,
    make_record_id,
    target_uri,
)
from stockstrata.operators.joins import lookup_join
from stockstrata.sources.storage import Storage, get_parallelism

ARCHIVE_BYTES = 2**30
SPLIT_BYTES = 2**24

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_FORMAT = 31
_CHUNK_BYTES = 2**20
_ROW_BATCH_SIZE = 128


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as whole-file gzip archives and return the ``path`` of each.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest id becomes a response record and the rest become revisits that refer to it.
    Output rolls over to a new archive at ``archive_bytes`` uncompressed. Records are dated ``fetched_at``, which
    defaults to the current time.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select(
        col("page_id").cast("bigint"), col("url").cast("string"), payload
    )
    pages = deduplicate_by_id(pages, "page_id")
    large_pages = pages.where(length("payload") >= min_revisit_bytes)
    digests = stored(
        large_pages.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
    )
    canonical_ids = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = (
        lookup_join(digests, canonical_ids, ["digest"])
        .where("page_id > refers_to")
        .drop("digest")
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    sorted_pages = (
        pages.repartition("page_id")
        .join(revisits, "page_id", "left")
        .sortWithinPartitions("page_id")
    )
    write_partition = partial(
        _write_pages, _qualify_path(pages.sparkSession, folder), archive_bytes, date
    )
    return stored(_map_rows(sorted_pages, write_partition, "path string"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc.gz`` file under ``folder``."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path")


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each file in ``archives (path)`` to ``folder`` with one gzip member per record and a sidecar index.

    Returns ``(source, path, n_records, error)``. The index is written to ``<path>.idx`` and has one JSON line per
    record with its ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``. Records are copied byte for byte
    in chunks, so memory use does not depend on record or file size. For a corrupt file, the records before the
    corruption are kept and ``error`` describes the failure. Null paths are skipped and duplicates are processed once.
    """
    spark = archives.sparkSession
    paths = (
        archives.select("path")
        .dropna()
        .repartition(get_parallelism(spark), "path")
        .distinct()
    )
    normalize_partition = partial(_normalize_files, _qualify_path(spark, folder))
    return stored(
        _map_rows(
            paths,
            normalize_partition,
            "source string, path string, n_records bigint, error string",
        )
    )


def read_index(normalized_archives: DataFrame) -> DataFrame:
    """Return ``(path, offset, length, record_type, record_id, url)`` per record in ``normalized_archives (path)``."""
    schema = "path string, offset bigint, length bigint, record_type string, record_id string, url string"
    return _map_rows(normalized_archives.select("path"), _read_sidecars, schema)


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records listed in ``index``, which may be pre-filtered, in file splits of ``split_bytes``.

    Returns ``(record_id, record_type, url, page_id, refers_to, payload, payload_digest)``. The digest is computed
    from the bytes read. A revisit has an empty payload, and its ``refers_to`` is the id of the original record.
    """
    # Repartition explicitly, or Spark would size tasks by the small index rows rather than the records they point to.
    num_tasks = get_parallelism(index.sparkSession)
    splits = index.select("path", "offset", "length").repartition(
        num_tasks, "path", expr(f"offset DIV {split_bytes}")
    )
    schema = """record_id string, record_type string, url string, page_id bigint, refers_to string, payload binary,
        payload_digest string"""
    return _map_rows(
        splits.sortWithinPartitions("path", "offset"), _read_gzip_members, schema
    )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    return Storage(spark, str(folder)).qualified(str(folder))


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of dicts, in small batches to limit Python memory use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROW_BATCH_SIZE)
            for batch in batches
            for i in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        results = func(row for chunk in chunks for row in chunk.to_pylist())
        while output_rows := list(itertools.islice(results, _ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _write_pages(
    folder: str, archive_bytes: int, date: str, pages: Iterator[dict]
) -> Iterator[dict]:
    for first_page in pages:
        path = f"{folder}/pages-{first_page['page_id']}.warc.gz"
        with publish_file(path) as file, gzip.GzipFile(
            "", "wb", 1, file, mtime=0
        ) as stream:
            bytes_written = 0
            for page in itertools.chain([first_page], pages):
                bytes_written += stream.write(_format_page_record(date, **page))
                if bytes_written >= archive_bytes:
                    break
        yield {"path": path}


def _format_page_record(
    date: str, page_id: int, url: str | None, payload: bytes, refers_to: int | None
) -> bytes:
    is_revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url, page_id),
        "WARC-Payload-Digest": f"sha1:{compute_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(refers_to) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _normalize_files(folder: str, archives: Iterator[dict]) -> Iterator[dict]:
    for source in (archive["path"] for archive in archives):
        stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
        path = f"{folder}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
        record_count, error = _normalize_file(source, path)
        if error:
            # The corrupt record was partially written, so rewrite the file with only the complete records.
            _normalize_file(source, path, record_count)
        yield {
            "source": source,
            "path": path,
            "n_records": record_count,
            "error": error,
        }


def _normalize_file(
    source: str, path: str, max_records: int | None = None
) -> tuple[int, str | None]:
    """Normalise one archive and return the number of records written and the error message, if any."""
    record_count = 0
    with open_file(source) as file, publish_file(
        f"{path}.idx"
    ) as sidecar, publish_file(path) as archive:
        decompressed = gzip.GzipFile(fileobj=file, mode="rb")
        try:
            while record_count != max_records and (
                parsed_header := read_header(decompressed)
            ):
                (header, fields), offset = parsed_header, archive.tell()
                _write_gzip_member(
                    header, int(fields["content-length"]), decompressed, archive
                )
                entry = {
                    "offset": offset,
                    "length": archive.tell() - offset,
                    **_extract_record_metadata(fields),
                }
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                record_count += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            return record_count, str(exc)
    return record_count, None


def _write_gzip_member(
    header: bytes, remaining_bytes: int, decompressed: BinaryIO, archive: BinaryIO
) -> None:
    compressor = zlib.compressobj(wbits=_GZIP_FORMAT)
    archive.write(compressor.compress(header))
    while remaining_bytes:
        if not (chunk := decompressed.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise CorruptArchiveError("a record is cut short")
        archive.write(compressor.compress(chunk))
        remaining_bytes -= len(chunk)
    archive.write(compressor.compress(RECORD_END) + compressor.flush())


def _extract_record_metadata(fields: dict[str, str]) -> dict[str, str | None]:
    column_to_field = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {column: fields.get(field) for column, field in column_to_field.items()}


def _read_sidecars(archives: Iterator[dict]) -> Iterator[dict]:
    for archive in archives:
        with open_file(f"{archive['path']}.idx") as sidecar:
            yield from (
                archive | json.loads(line)
                for line in io.BufferedReader(sidecar, _CHUNK_BYTES)
            )


def _read_gzip_members(entries: Iterator[dict]) -> Iterator[dict]:
    for path, file_entries in itertools.groupby(
        entries, key=lambda entry: entry["path"]
    ):
        with io.BufferedReader(open_file(path), _CHUNK_BYTES) as archive:
            for entry in file_entries:
                archive.seek(entry["offset"])
                record = io.BytesIO(
                    zlib.decompress(archive.read(entry["length"]), _GZIP_FORMAT)
                )
                _, fields = read_header(record)
                payload = extract_payload(
                    fields, record.read(int(fields["content-length"]))
                )
                yield _extract_record_metadata(fields) | {
                    "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                    "refers_to": fields.get("warc-refers-to"),
                    "payload": payload,
                    "payload_digest": compute_digest(payload),
                }
