"""Tests for the helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmill.llm.arrays import TokenizedBatch
from starmill.llm.frames import (
    BATCH_BYTES,
    PART_BYTES,
    bounded_sample,
    to_valid_text,
    with_computed_columns,
)
from tests.llm.support import split_words
from tests.support import to_multiset, get_physical_plan


@given(st.lists(st.text("ab é\t\n\x0b\x1c ", max_size=12), min_size=1, max_size=6))
def test_tokenization_splits_on_ascii_whitespace(texts):
    batch = TokenizedBatch.of(pa.array(["cut off", *texts])[1:])
    actual = zip(batch.owners.tolist(), batch.spellings.take(batch.codes).to_pylist())
    assert list(actual) == [
        (n, word) for n, text in enumerate(texts) for word in split_words(text)
    ]


def test_kernel_runs_once_and_allows_predicate_pushdown(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    df = with_computed_columns(
        docs, lambda ids: (ids, ids), "a bigint, LANG bigint", "doc_id"
    )
    plan = get_physical_plan(
        df.filter("a > 1 AND lang > 2 AND doc_id < 9").select("a", "lang")
    )
    assert df.columns == ["doc_id", "text", "source", "n_chars", "a", "LANG"]
    assert plan.count(") ArrowEvalPython") == 1
    assert "LessThan(doc_id,9)" in plan and "ReadSchema: struct<doc_id:bigint>" in plan


def test_batches_respect_byte_limit(spark):
    df = spark.range(40, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )
    sizes = with_computed_columns(
        df, lambda t: [np.full(len(t), t.nbytes)], "n bigint", "text"
    )
    assert sizes.agg(F.max("n")).first()[0] < BATCH_BYTES + 1_100_000


def test_chunked_kernel_processes_each_row_once_within_byte_limit(spark):
    df = spark.range(70, numPartitions=1).selectExpr(
        "id", "repeat('x', 300000) AS text"
    )

    def kernel(ids, texts):
        return ids, np.full(len(ids), texts.nbytes)

    result = with_computed_columns(
        df, kernel, "seen bigint, n bigint", "id", "text", in_parts=True
    )
    actual = result.selectExpr("id", "seen", f"n <= {PART_BYTES}")
    assert to_multiset(actual) == to_multiset((n, n, True) for n in range(70))


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert df.select(to_valid_text("text")).first()[0] == "a�b"


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_multiset(bounded_sample(spark.range(5000, numPartitions=n), 100, "id"))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
