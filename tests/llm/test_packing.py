"""Test chunking against the `tokenizers` library and packing against brute-force subset sums."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starmill.llm import jobs
from starmill.llm.packing import assemble, plan_packing_patterns, pack
from starmill.llm.tokenizing import ByteLevelTokenizer, chunk_documents
from starmill.llm.vocabularies import tokenizer_file
from starmill.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import to_multiset


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelTokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def build_expected_chunks(ids: list[int], chunk_size: int) -> list[tuple]:
    boundaries = [0, *reversed(range(len(ids), 0, -chunk_size))]
    spans = enumerate(pairwise(boundaries))
    return [
        (n, start, end - start, np.array(ids[start:end], "<u4").tobytes())
        for n, (start, end) in spans
    ]


def count_valid_sequences(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("the s'1.é—ß \t\n\x1c\x85\xa0   　"), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, ids_of, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [*map(ids_of, texts)]


def test_encodes_very_long_whitespace_run(tokenizer):
    assert (
        len(tokenizer.encode(pa.array([" " * 1_100_000 + "x"])).flatten()) == 1_100_000
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        ByteLevelTokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (50, " a" * 63), (51, " a" * 64)], []]
)
def test_every_token_is_packed_into_exactly_one_sequence(
    spark, tokenizer, ids_of, rows
):
    docs = documents(spark, rows, clashing=["length", "ids", "offset"])
    packed_df = pack(chunk_documents(docs, tokenizer, 64, end_id=2), 64)
    packed_rows = packed_df.collect()
    expected = [
        (n, *chunk)
        for n, text in rows
        for chunk in build_expected_chunks([*ids_of(text), 2], 64)
    ]
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    sequences = dict(assemble(packed_df).select("sequence_id", "ids").collect())
    assert len(sequences) == count_valid_sequences(packed_rows, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_pattern_maximizes_fill_given_longest_remaining_chunk(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in plan_packing_patterns(remaining, 20):
        for _ in range(repeats):
            longest, *rest = sorted(remaining.elements(), reverse=True)
            sums = {
                longest + sum(s)
                for n in range(len(rest) + 1)
                for s in combinations(rest, n)
            }
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == max(
                total for total in sums if total <= 20
            )
            remaining = remaining - pattern
    assert not remaining


def test_subset_sum_packing_outperforms_greedy_packing():
    assert [*plan_packing_patterns({4: 200, 3: 400}, 10)] == [(Counter([4, 3, 3]), 200)]


def test_packing_handles_skewed_lengths_regardless_of_partitioning(spark):
    def collect_packed_rows(n_partitions: int):
        chunks_df = spark.range(9000, numPartitions=n_partitions)
        chunks_df = chunks_df.selectExpr(
            "id AS row", "IF(id % 3 = 0, 30, 1 + id % 100) AS length"
        )
        return pack(chunks_df.withColumn("turn", lit("clash")), 100).collect()

    packed_rows = collect_packed_rows(1)
    assert to_multiset(packed_rows) == to_multiset(collect_packed_rows(5))
    # Uniformly distributed lengths pair up exactly; the 3000 extra 30-token chunks fit 3 per sequence.
    assert count_valid_sequences(packed_rows, 100) <= 3030 + 1000


def test_chunks_with_invalid_lengths_are_left_unassigned(spark):
    packed_df = pack(
        create_local_dataframe(spark, [(None,), (0,), (11,), (10,)], "length int"), 10
    )
    assert to_multiset(packed_df) == to_multiset(
        [(None, None, None), (0, None, None), (11, None, None), (10, 0, 0)]
    )


def test_sample_documents_are_packed_efficiently(spark, sample_dir, ids_of):
    packed_rows = jobs.packed_pieces(spark, sample_dir).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (doc.doc_id, *chunk_metadata, crc32(ids))
        for doc in jobs.read_table(spark, sample_dir, "documents").collect()
        for *chunk_metadata, ids in build_expected_chunks([*ids_of(doc.text), 2], 1024)
    )
    assert (
        count_valid_sequences(packed_rows, 1024)
        < 1.01 * sum(row.length for row in packed_rows) / 1024
    )
