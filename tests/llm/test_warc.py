"""Synthetic pages round-trip through WARC archives, and filtered-out records are never decoded."""

import gzip
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from hashlib import sha256
from http.client import parse_headers
from io import BytesIO

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import datasource as source
from pyspark.sql.types import StructType

from stockwright.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from stockwright.llm.warc import read_pages, read_warc, write_pages
from stockwright.llm.warc_format import (
    MalformedArchiveError,
    encode_gzip_record,
    read_records,
    split_block,
)
from stockwright.llm.warc_source import WarcReader, WarcWriter
from tests.llm.samples import (
    get_executed_plan,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTTP_CONTENT_TYPE = "application/http; msgtype=response"
CHUNKED_RESPONSE = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
GZIPPED_RECORDS = [
    encode_gzip_record({"WARC-Type": "warcinfo"}, b"WARC/1.1\r\n\r\n"),
    encode_gzip_record(
        {
            "WARC-Type": "response",
            "WARC-Target-URI": "http://a",
            "Content-Type": HTTP_CONTENT_TYPE,
        },
        CHUNKED_RESPONSE,
    ),
    encode_gzip_record({"warc-type": "resource", "WARC-Target-URI": "ftp://b"}, b""),
]
UNCOMPRESSED_WARC = gzip.decompress(b"".join(GZIPPED_RECORDS))


def make_reader(path, partition_bytes=10**6):
    schema = StructType().add("record_type", "string").add("payload", "binary")
    return WarcReader(str(path), schema, partition_bytes, 1)


def rows_of(reader):
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize(
    "content",
    [b"".join(GZIPPED_RECORDS), UNCOMPRESSED_WARC, gzip.compress(UNCOMPRESSED_WARC)],
    ids=["by record", "plain", "whole"],
)
def test_reads_or_skips_blocks_in_each_compression_mode(content):
    assert [
        split_block(record) for record in read_records(BytesIO(content), len(content))
    ] == [
        (None, None, b"WARC/1.1\r\n\r\n"),
        (404, {"transfer-encoding": "chunked"}, b"abc"),
        (None, None, b""),
    ]
    record_types = [
        record.headers["warc-type"]
        for record in read_records(BytesIO(content), len(content))
    ]
    assert record_types == ["warcinfo", "response", "resource"]


@pytest.mark.parametrize(
    "content",
    [
        GZIPPED_RECORDS[1][:-20],
        UNCOMPRESSED_WARC[:200],
        gzip.compress(UNCOMPRESSED_WARC)[:-30],
        b"<html>",
    ],
)
def test_malformed_archive_error_includes_file_name(tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(MalformedArchiveError, match="broken.warc"):
        rows_of(make_reader(tmp_path))


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    # The end of this record is deliberately corrupted, so decompressing it would fail.
    record = encode_gzip_record(
        {"WARC-Type": "resource"}, generate_text(200_000, 1).encode()
    )
    (tmp_path / "a.warc.gz").write_bytes(
        record[:-50_000] + b"\xff" * 50_000 + GZIPPED_RECORDS[1]
    )
    reader = make_reader(tmp_path)
    with pytest.raises(MalformedArchiveError):
        rows_of(reader)
    type_filter = source.EqualTo(("record_type",), "response")
    payload_filter = source.IsNotNull(("payload",))
    assert reader.pushFilters([type_filter, payload_filter]) == [payload_filter]
    assert rows_of(reader) == [{"record_type": "response", "payload": b"abc"}]


def test_files_roll_over_and_task_retries_are_idempotent(tmp_path):
    batch = pa.record_batch(
        {"record_type": ["resource"] * 6, "block": [b"%d" % n for n in range(6)]}
    )
    writer = WarcWriter(str(tmp_path), file_bytes=1)
    writer.write(iter([batch]))
    writer.abort([writer.write(iter([batch])), None])
    assert rows_of(make_reader(tmp_path)) == []
    writer.commit([writer.write(iter([batch]))])

    reader = make_reader(
        tmp_path, 2 * max(file.stat().st_size for file in tmp_path.iterdir())
    )
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2, 2]
    assert (
        sorted(row["payload"] for row in rows_of(reader)) == batch["block"].to_pylist()
    )


def test_filter_pushdown_follows_sql_semantics(spark, tmp_path):
    (tmp_path / "a b.warc").write_bytes(UNCOMPRESSED_WARC)
    for condition, expected_types in {
        "record_type IN ('warcinfo', 'resource') AND content_length > 0": ["warcinfo"],
        "NOT target_uri LIKE 'http%'": ["resource"],
        "NOT target_uri <=> 'ftp://b'": ["warcinfo", "response"],
    }.items():
        filtered_df = read_warc(spark, str(tmp_path / "a b.warc"), condition)
        assert [row.record_type for row in filtered_df.collect()] == expected_types
        assert not re.search(
            "Filter .*(record_type|content_length|target_uri)",
            get_executed_plan(filtered_df),
        )


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(UNCOMPRESSED_WARC)
    types_df = read_warc(spark, str(tmp_path), blocks=False).select("record_type")
    union_df = types_df.filter("record_type = 'warcinfo'").union(
        types_df.filter("record_type = 'resource'")
    )
    assert_rows_equal(union_df, [("warcinfo",), ("resource",)])
    assert types_df.count() == 3


def test_edge_case_rows_round_trip(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    long_html = generate_text(200_000, "long")
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0𝄞"
    rows = [
        (7, "http://a/é", large_html, "revisit", 3),
        (3, "http://b", large_html, "response", None),
        (3, "http://b", large_html, "response", None),
        (None, None, large_html, "revisit", 3),
        (4, "http://c\r\nWARC-Type: revisit", small_html, "response", None),
        (5, "http://c", small_html, "response", None),
        (6, "http://d", None, "response", None),
        (8, "http://e", warc_like_html, "response", None),
        (-9, "http://f", long_html, "response", None),
    ]
    archive_dir = f"file://{tmp_path}/web archives"
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    )
    write_pages(
        pages.selectExpr("*", "1 AS digest"),
        archive_dir,
        datetime(2024, 5, 6, tzinfo=UTC),
    )
    assert_rows_equal(
        read_pages(spark, archive_dir).select(
            "page_id", "url", "html", "record_type", "refers_to"
        ),
        [
            (
                page_id,
                url and url.replace("\r\n", "%0D%0A"),
                html or "",
                record_type,
                refers_to,
            )
            for page_id, url, html, record_type, refers_to in rows
        ],
    )
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert warc_bytes.count(large_html.encode()) == 2
    assert warc_bytes.count(b"WARC-Date: 2024-05-06T00:00:00Z\r\n") == len(rows)


def test_archived_pages_match_reference_sql(spark, small_dir):
    statement = (
        f"WITH pages AS (FROM '{small_dir}/pages.parquet') FROM ({ARCHIVED_PAGES_SQL})"
    )
    assert_matches_sql(archived_pages(spark, small_dir), small_dir, statement)


def test_writes_empty_table_from_another_thread(spark, out_dir):
    with ThreadPoolExecutor(1) as pool:
        pool.submit(write_pages, create_df(spark, PAGES_SCHEMA, []), out_dir).result()
    assert read_pages(spark, out_dir).collect() == []


def test_archives_are_readable_by_independent_parser(spark, small_dir, tmp_path):
    pages = sorted(read_stored_rows(small_dir, "pages", "page_id", "url", "html"))
    pages += [
        (9000 + index, url, html) for index, (_, url, html) in enumerate(pages[:5])
    ]
    write_pages(create_df(spark, PAGES_SCHEMA, pages), str(tmp_path))

    records = {}
    for archive in tmp_path.glob("*.warc.gz"):
        with gzip.open(archive) as stream:
            while version := stream.readline():
                headers = parse_headers(stream)
                block = stream.read(int(headers["Content-Length"]))
                assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
                records[int(headers["Page-Id"])] = (
                    headers,
                    block.partition(b"\r\n\r\n")[2],
                )

    assert len(records) == len(pages)
    first_id_by_html = {}
    for page_id, url, html in pages:
        (headers, payload), first_id = records[page_id], first_id_by_html.setdefault(
            html, page_id
        )
        assert headers["WARC-Target-URI"] == url
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha256:{sha256(html.encode()).hexdigest()}"
        )
        assert (headers["WARC-Type"], headers["WARC-Refers-To"], payload) == (
            ("response", None, html.encode())
            if first_id == page_id
            else ("revisit", records[first_id][0]["WARC-Record-ID"], b"")
        )


def test_path_without_scheme_is_fully_qualified_for_executors(
    spark, tmp_path, monkeypatch
):
    write_pages(
        create_df(spark, PAGES_SCHEMA, [(1, "http://a", "x")]), str(tmp_path / "a b")
    )
    assert read_pages(spark, str(tmp_path / "a b")).first().html == "x"

    captured_paths = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, path: captured_paths.append(path)
    )
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda _, path, **options: captured_paths.append(path) or spark.range(0),
    )
    write_pages(create_df(spark, PAGES_SCHEMA, []), "/crawl")
    read_warc(spark, "/crawl")
    assert captured_paths == ["file:/crawl"] * 2
