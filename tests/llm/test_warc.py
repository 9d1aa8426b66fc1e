import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

from stockstrata.llm import warc
from stockstrata.llm.queries import archived_pages
from stockstrata.llm.warc_records import arrow_uri, format_record, publish_file
from tests.llm.corpora import collect_by_id, make_df, with_edge_cases, generate_text

# Synthetic pages, some of which mimic WARC headers.
PAGES = [
    (5, "https://example.org/a", "<p>süß</p>"),
    (-3, "https://example.org/ü x\r\nWARC-Type: revisit", "<p>süß</p>"),
    (7, None, None),
    (8, "", ""),
    (9, "https://example.org/b", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"),
    (10, "https://example.org/long", generate_text("long", 400_000)),
    *[
        (page_id, "https://example.org/missing", "Not found")
        for page_id in range(20, 120)
    ],
]


def make_pages(spark, rows):
    return make_df(
        spark,
        pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}),
        rows,
    )


def read_gzip_members(path):
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    data = remaining = Path(path.removeprefix("file:")).read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        content = decompressor.decompress(remaining)
        yield len(data) - len(remaining), len(remaining) - len(
            decompressor.unused_data
        ), content
        assert decompressor.eof
        remaining = decompressor.unused_data


def test_edge_case_pages_round_trip_with_duplicates_as_revisit_records(
    spark, as_at_scale, tmp_path
):
    with_edge_cases(make_pages(spark, PAGES)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected, first_id_by_payload = {}, {}
    for page_id, _, html in sorted(PAGES):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id] = (
            len(payload),
            digest,
            *(("response", None) if first_id == page_id else ("revisit", first_id)),
        )
    assert collect_by_id(archived_pages(spark, str(tmp_path))) == expected


def test_normalize_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    archives_df = warc.write_archives(
        make_pages(spark, PAGES),
        tmp_path / "whole 100%",
        min_revisit_bytes=10,
        archive_bytes=9000,
    )
    normalized_df = warc.normalize_archives(
        warc.list_archives(spark, str(tmp_path / "whole 100%")), tmp_path / "indexed"
    )
    assert normalized_df.count() == archives_df.count() > 3
    for source, path, n_records, error in normalized_df.collect():
        ((_, _, stream),), members = read_gzip_members(source), list(
            read_gzip_members(path)
        )
        index = [
            json.loads(line)
            for line in Path(f"{path.removeprefix('file:')}.idx")
            .read_text()
            .splitlines()
        ]
        assert b"".join(content for _, _, content in members) == stream
        assert [(entry["offset"], entry["length"]) for entry in index] == [
            member[:2] for member in members
        ]
        assert (n_records, error) == (len(members), None)

    responses_df = warc.read_records(
        warc.read_index(normalized_df).filter("record_type = 'response'"),
        split_bytes=1000,
    )
    expected_payloads = {
        page_id: (html or "").encode() for page_id, _, html in PAGES if page_id != 5
    }
    assert collect_by_id(responses_df.select("page_id", "payload")) == expected_payloads


def test_normalize_recovers_complete_records_from_corrupt_files_and_is_idempotent(
    spark, tmp_path
):
    # The archives are intentionally corrupted.
    records = [
        format_record({"WARC-Type": "resource"}, generate_text(i, 3000).encode())
        for i in range(3)
    ]
    files = {
        "members": b"".join(map(gzip.compress, records)),
        "cut_stream": gzip.compress(b"".join(records))[:-2000],
        "cut_record": gzip.compress(b"".join(records)[:-100]),
        "junk": gzip.compress(records[0] + b"junk" + records[1]),
        "plain": records[0],
        "empty": b"",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    paths_df = spark.createDataFrame(
        [(str(tmp_path / name),) for name in files] * 2 + [(None,)], "path string"
    )

    normalized = warc.normalize_archives(paths_df, tmp_path / "out").collect()
    assert {
        Path(row.source).name: (row.n_records, bool(row.error)) for row in normalized
    } == {
        "members": (3, False),
        "cut_stream": (2, True),
        "cut_record": (2, True),
        "junk": (1, True),
        "plain": (0, True),
        "empty": (0, False),
    }
    assert all(
        [content for _, _, content in read_gzip_members(row.path)]
        == records[: row.n_records]
        for row in normalized
    )
    contents_before = {file: file.read_bytes() for file in (tmp_path / "out").iterdir()}
    warc.normalize_archives(paths_df, tmp_path / "out")
    assert {
        file: file.read_bytes() for file in (tmp_path / "out").iterdir()
    } == contents_before


def test_empty_table(spark, tmp_path):
    make_pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_converts_spark_paths_to_arrow_uris():
    assert (
        arrow_uri("s3a://example/crawl 1/ü.warc.gz")
        == "s3://example/crawl%201/%C3%BC.warc.gz"
    )
    assert arrow_uri("hdfs://example.org:8020/100%") == "hdfs://example.org:8020/100%25"
    assert arrow_uri("/crawl 1/s3a:") == "/crawl 1/s3a:"


def test_failed_write_preserves_existing_file_and_removes_temp_file(tmp_path):
    path = tmp_path / "pages.warc.gz"
    with publish_file(str(path)) as file:
        file.write(b"whole")
    with pytest.raises(ConnectionError), publish_file(str(path)) as file:
        file.write(b"half")
        raise ConnectionError
    assert list(tmp_path.iterdir()) == [path] and path.read_bytes() == b"whole"
