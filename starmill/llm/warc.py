"""Write web pages to WARC archives, and read archives of any size in parallel.

The reader needs no index. Each task scans its byte range for the gzip magic number, validates each
candidate member by decoding its header, and emits the records that start in that range. Tasks open
files through Arrow, so shared disks, HDFS and object stores are all supported.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from math import ceil
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    length,
    md5,
    sha1,
    struct,
    to_json,
    when,
)

from starmill.llm.frames import (
    BATCH_BYTES,
    arrow_schema,
    limit_arrow_batch_size,
    to_valid_text,
)
from starmill.llm.warc_files import Archive, Record, compress_record, resolve_filesystem
from starmill.operators.reconcile import reconcile
from starmill.operators.skew import auto_salted_join, hot_keys, salted_join
from starmill.sources.files import HadoopFileSystem
from starmill.sources.scratch import materialize, working_scope

DAMAGED = "damaged"
PAGE_ID_FIELD = "WARC-Page-ID"
RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, record_id string, "
    "refers_to string, url string, headers map<string, string>, http_head string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")


@working_scope()
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured: datetime | None = None,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the rest as revisits that refer to it. Null ids sort lowest, the
    larger url breaks ties, and duplicate rows produce duplicate records. A null html becomes an
    empty payload, and a null url becomes ``about:blank``. Other columns are ignored.

    ``folder`` must be new or empty. Each task writes one temporary file and renames it when done,
    so failed or retried tasks add no extra records. ``_SUCCESS`` marks a completed write.
    """
    fs = HadoopFileSystem(pages.sparkSession, folder)
    if fs.glob("*"):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder("")
    records = pages.select(
        struct("page_id", col("url").cast("string").alias("url")).alias("page"),
        to_valid_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    digests = materialize(
        records.select("page", "digest", length("payload").alias("n_bytes"))
    )
    originals = materialize(
        digests.filter(col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    hot_digests = hot_keys(digests.select("digest"))
    is_revisit = expr("original IS NOT NULL AND NOT original <=> page")
    output_records = salted_join(
        records, originals, "digest", hot_digests, spread_by=["page"]
    ).select(
        "page.page_id",
        to_valid_text("page.url").alias("url"),
        "digest",
        "payload",
        _record_hash("page").alias("record_hash"),
        when(is_revisit, _record_hash("original")).alias("original_hash"),
    )
    date = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    limit_arrow_batch_size(pages.sparkSession)
    write_counts = output_records.mapInArrow(
        partial(_write_file, fs.uri, date), "n_records bigint"
    )
    (n_records,) = write_counts.selectExpr("zeroifnull(sum(n_records))").first()
    reconcile("records written", digests.count(), n_records)
    fs.create_text("_SUCCESS", "")
    return n_records


def read_archives(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Read ``.warc.gz`` files from a folder or glob into a DataFrame with ``RECORD_SCHEMA``.

    Files are split into ranges of ``range_bytes``, by default a few per core and at most 128 MB
    each. The split size does not affect the result. ``offset`` and ``length`` locate a record's
    gzip member. ``payload`` is its content block without any ``http_head``, and is empty for a
    revisit.

    Corrupt byte ranges, such as a truncated tail, are reported as rows of type ``DAMAGED``, and
    reading resumes after them. Empty files and folders produce no rows. A file compressed as a
    whole is a single gzip member and must fit in one task's memory.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    files = reader.load(path).select("path", "length").filter("length > 0")
    (n_bytes,) = files.selectExpr("zeroifnull(sum(length))").first()
    target_range_bytes = n_bytes // (4 * spark.sparkContext.defaultParallelism)
    range_bytes = range_bytes or min(max(target_range_bytes, 1 << 20), 128 << 20)
    return (
        files.selectExpr(
            "path", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
        )
        .repartitionByRange(max(1, ceil(n_bytes / range_bytes)), "path", "start")
        .mapInArrow(
            partial(_read_ranges, range_bytes, arrow_schema(RECORD_SCHEMA)),
            RECORD_SCHEMA,
        )
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the response a record ``refers_to``, or null.

    The input is materialized to a working table first, so drop unneeded columns beforehand.
    """
    records = materialize(records.drop("original"))
    revisits = records.filter("refers_to IS NOT NULL")
    non_revisits = records.filter("refers_to IS NULL")
    responses = (
        records.filter("record_type = 'response'")
        .select(col("record_id").alias("refers_to"), struct(*columns).alias("original"))
        .join(revisits.select("refers_to").distinct(), "refers_to", "semi")
        .groupBy("refers_to")
        .agg(F.max("original").alias("original"))
    )
    resolved = auto_salted_join(
        revisits, materialize(responses), "refers_to", "record_id"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _record_hash(page_col: str) -> Column:
    return md5(concat(to_json(page_col), "digest"))


def _write_file(folder: str, date: str, batches: Iterable[pa.RecordBatch]) -> Iterator:
    fs, path = resolve_filesystem(folder)
    temp_path = f"{path}/_pending-{uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as file:
        for batch in batches:
            for page in zip(*[column.to_pylist() for column in batch.columns]):
                file.write(_page_record(date, *page))
            n_records += len(batch)
    if n_records:
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    else:
        fs.delete_file(temp_path)
    yield pa.record_batch({"n_records": [n_records]})


def _page_record(
    date, page_id, url, digest, payload, record_hash, original_hash
) -> bytes:
    def format_record_id(hex_digest: str) -> str:
        return f"<{UUID(hex_digest, version=3).urn}>"

    def escape_header_value(value: object) -> str:
        return _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), str(value))

    headers = {
        "WARC-Type": "revisit" if original_hash else "response",
        "WARC-Record-ID": format_record_id(record_hash),
        "WARC-Date": date,
        "WARC-Target-URI": escape_header_value(url) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Refers-To": original_hash and format_record_id(original_hash),
        "WARC-Profile": original_hash and _REVISIT_PROFILE,
        PAGE_ID_FIELD: None if page_id is None else escape_header_value(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD.format(len(payload)).encode()
    return compress_record(headers, http_head if original_hash else http_head + payload)


def _read_ranges(
    range_bytes: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ranges = (byte_range for batch in batches for byte_range in batch.to_pylist())
    rows, n_bytes = [], 0
    for row in (
        row
        for byte_range in ranges
        for row in _read_range_rows(range_bytes, **byte_range)
    ):
        rows.append(row)
        n_bytes += len(row.get("payload", b"")) + 2048
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_range_rows(range_bytes: int, path: str, start: int) -> Iterator[dict]:
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        for offset, end, records in Archive(file).members(start, start + range_bytes):
            for fields in (
                map(_parse_record_fields, records)
                if records
                else [{"record_type": DAMAGED}]
            ):
                yield {"file": path, "offset": offset, "length": end - offset, **fields}


def _parse_record_fields(record: Record) -> dict:
    headers, payload, http_head = *record, None
    if headers.get("content-type", "").lower().startswith("application/http"):
        head, *body = _BLANK_LINE.split(payload, maxsplit=1)
        http_head = head.decode("latin-1")
        payload = b"".join(body)
    return {
        "record_type": headers["warc-type"].lower(),
        "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_head": http_head,
        "payload": payload,
    }
