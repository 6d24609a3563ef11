"""Deduplication that distinguishes exact duplicates from conflicting rows with the same key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from starmill.operators.bloom import build_bloom_filter
from starmill.session import fits_broadcast
from starmill.sources.scratch import materialize

FINGERPRINT = "fingerprint"


def with_row_hash(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a 64-bit hash of the non-key columns, treating null as distinct from every value.

    Hashes are compared only between rows with the same key, so the probability of mistaking two
    different rows for duplicates is one in 2^64, regardless of table size.
    """
    fields = [
        f"{column}, isnull({column})" for column in df.columns if column not in key_cols
    ]
    return df.selectExpr("*", f"xxhash64({', '.join(fields)}) AS {FINGERPRINT}")


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Reduce ``with_row_hash`` output to one row per key, adding ``n_rows`` and ``conflicting``.

    A key is conflicting if its rows differ, in which case its other columns are meaningless.
    Partial aggregation reduces a hot key to one row per task. Only columns used downstream are
    shuffled; if none of them is a string, the aggregation also avoids a sort.
    """
    value_cols = [
        column for column in df.columns if column not in (*key_cols, FINGERPRINT)
    ]
    return df.groupBy(*key_cols).agg(
        *[expr(f"max({column}) AS {column}") for column in value_cols],
        expr("count(*) AS n_rows"),
        expr(f"min({FINGERPRINT}) != max({FINGERPRINT}) AS conflicting"),
    )


def deduplicate_and_drop_conflicts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, dropping keys with conflicting rows entirely."""
    deduplicated = deduplicate_by_key(with_row_hash(df, key_cols), key_cols)
    return deduplicated.filter("NOT conflicting").selectExpr(*df.columns)


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique key and those that may be duplicates.

    Only key hashes are shuffled. That overhead is not worthwhile for a small table, so all its
    rows are returned as duplicate candidates.
    """
    if not fits_broadcast(df):
        hashed = df.withColumn("_hash", xxhash64(key))
        duplicate_hashes = materialize(
            hashed.groupBy("_hash").count().filter("count > 1")
        )
        if bloom := build_bloom_filter(duplicate_hashes, ["_hash"]):
            return bloom.ruled_out(hashed).drop("_hash"), bloom.passed(hashed).drop(
                "_hash"
            )
    return df.limit(0), df


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late duplicates arrive.

    Spark shuffles every duplicate to the task that holds the key's state. Deduplicating within
    each Arrow batch first cuts that task's input for a hot key to one row in thousands.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key_cols))
