"""Tests that WARC archives round-trip exactly for any byte-range split size."""

import gzip
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from starmill.crosscheck import render_query
from starmill.llm import jobs, warc
from starmill.llm.warc_files import Archive, compress_record
from starmill.session import changed_settings, create_local_dataframe
from tests.llm.support import generate_text
from tests.support import NO_BROADCAST_CONF, to_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string, payload string"


def record(record_id: int, block: bytes) -> bytes:
    return compress_record(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<x:{record_id}>"}, block
    )


def members(data: bytes, range_bytes: int) -> list:
    archive = Archive(pa.BufferReader(data))
    starts = range(0, len(data), range_bytes)
    return [
        member
        for start in starts
        for member in archive.members(start, start + range_bytes)
    ]


@pytest.mark.parametrize("range_bytes", [997, 20_000, 1 << 30])
def test_ignores_gzip_magic_bytes_and_nested_archives_in_payloads(range_bytes):
    random_bytes = Random(1).randbytes
    nested_archive = b"".join(record(100 + n, random_bytes(3000)) for n in range(40))
    false_magic = random_bytes(5000) + b"\x1f\x8b\x08" * 3
    blocks = [
        b"",
        false_magic,
        nested_archive,
        gzip.compress(random_bytes(900)),
        random_bytes(70_000),
    ]
    stored_members = [
        gzip.compress(gzip.decompress(record(n, b)), 0) for n, b in enumerate(blocks)
    ]
    assert nested_archive[:20_000] in stored_members[2]
    assert [
        m.records[0].block for m in members(b"".join(stored_members), range_bytes)
    ] == blocks


@pytest.mark.parametrize("range_bytes", [1, 7, 150, 1 << 30])
def test_reports_corruption_once_and_preserves_valid_records(range_bytes):
    # Synthetic corruption: leading garbage, a flipped bit and a truncated final record.
    intact = [record(n, generate_text(n, 40).encode()) for n in range(5)]
    corrupted = intact[2][:60] + bytes([intact[2][60] ^ 1]) + intact[2][61:]
    parts = [b"junk", intact[0], intact[1], corrupted, intact[3], intact[4][:-9]]
    parsed_members = members(b"".join(parts), range_bytes)
    assert [member.end - member.offset for member in parsed_members] == [
        *map(len, parts)
    ]
    assert [len(member.records) for member in parsed_members] == [0, 1, 1, 0, 1, 0]


def test_reads_third_party_archives(spark, tmp_path):
    headers = "WARC/1.0\r\nwarc-type: Request\r\nWARC-Record-ID: <a>\r\nNote: one\r\n\ttwo\r\n"
    raw_record = f"{headers}Content-Length: 2\r\n\r\nhi\r\n\r\n".encode()
    (tmp_path / "as a whole.warc.gz").write_bytes(gzip.compress(raw_record * 2))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(b"no archive"))
    records_df = warc.read_archives(spark, str(tmp_path), range_bytes=16)
    assert to_multiset(
        records_df.select("record_type", "headers.note", "payload")
    ) == to_multiset([("request", "one two", b"hi")] * 2 + [(warc.DAMAGED, None, None)])


def test_edge_case_pages_round_trip(spark, tmp_path, hot_from):
    large_html = generate_text(1, 200_000)
    boundary_html = "é" * 500
    pages = [
        *[(n, f"https://a.example/{n}", large_html, "clash") for n in (5, 9, 7, None)],
        *[(n, "https://a.example/e", boundary_html, None) for n in (20, 21, 21)],
        *[(n, "https://a.example/s", boundary_html[1:] + "e", None) for n in (30, 31)],
        (40, None, None, None),
        (41, "https://a.example/x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n", None),
    ]
    hot_from(2)
    with changed_settings(spark, NO_BROADCAST_CONF):
        assert warc.write_archives(
            create_local_dataframe(spark, pages, PAGES_SCHEMA), str(tmp_path)
        ) == len(pages)
        records_df = warc.read_archives(spark, str(tmp_path), range_bytes=50_000)
        records_df = records_df.withColumn(
            "page_id", col("headers.`warc-page-id`").cast("bigint")
        )
        resolved_rows = warc.resolve_revisits(
            records_df, "page_id", "payload"
        ).collect()
    original_ids = {5: 9, 7: 9, None: 9, 20: 21}
    assert to_multiset(
        (
            r.page_id,
            r.record_type,
            r.original and r.original.page_id,
            (r.original or r).payload,
        )
        for r in resolved_rows
    ) == to_multiset(
        (
            n,
            "revisit" if n in original_ids else "response",
            original_ids.get(n),
            (html or "").encode(),
        )
        for n, _, html, _ in pages
    )
    assert {gzip.decompress(f.read_bytes())[:8] for f in tmp_path.glob("*.gz")} == {
        b"WARC/1.1"
    }
    with pytest.raises(FileExistsError):
        warc.write_archives(
            create_local_dataframe(spark, pages, PAGES_SCHEMA), str(tmp_path)
        )


def test_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    def fail_on_first_attempt(
        date, page_id, *page_fields, build_record=warc._page_record
    ):
        if page_id % 10 == 9 and not TaskContext.get().attemptNumber():
            raise OSError("made up for the test")
        return build_record(date, page_id, *page_fields)

    monkeypatch.setattr(warc, "_page_record", fail_on_first_attempt)
    pages_df = spark.range(30, numPartitions=3).selectExpr(
        "id AS page_id", "'u' AS url", "'' AS html"
    )
    warc.write_archives(pages_df, str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == 30


def test_empty_input_produces_no_records(spark, tmp_path):
    create_local_dataframe(spark, [], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert jobs.archived_pages(spark, str(tmp_path)).isEmpty()


def test_archived_sample_pages_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as db:
        db.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = db.sql(render_query("archived_pages")).fetchall()
    assert to_multiset(jobs.archived_pages(spark, sample_dir)) == to_multiset(expected)
