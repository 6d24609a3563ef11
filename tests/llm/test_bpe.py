"""Test BPE encoding against tiktoken, and decoding and editing with exact round trips."""

from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, expr, lit, overlay

from starmill.llm import bpe, jobs
from starmill.llm.vocabularies import SPLIT_PATTERN, tokenizer_file
from starmill.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import to_multiset

TEXTS = st.text("abc '\n1é", max_size=25)


def build_tiktoken_encoding(ranks: dict) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.BpeVocabulary.from_rank_file(
        tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    encoding = build_tiktoken_encoding(vocabulary.ranks)
    return lambda text: tuple(encoding.encode_ordinary(text or ""))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=20),
)
def test_prefix_encodings_match_tiktoken_for_any_rank_order(tokens, word):
    all_tokens = [*(bytes([value]) for value in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(all_tokens)}
    vocabulary = bpe.BpeVocabulary(ranks)
    encoding = build_tiktoken_encoding(ranks)
    table = vocabulary.extend([], word.encode())
    for prefix in (word[:end] for end in range(1, len(word) + 1)):
        assert vocabulary.read_back(table, prefix.encode()) == encoding.encode_ordinary(
            prefix
        )


@settings(max_examples=300, deadline=None)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_encoding_matches_full_encoding(
    vocabulary, ids_of, prefix, old, new, suffix
):
    _, table = bpe._update_encoding(vocabulary, "", [], prefix + old + suffix)
    ids, updated_table = bpe._update_encoding(
        vocabulary, prefix + old + suffix, table, prefix + new + suffix
    )
    assert tuple(ids) == ids_of(prefix + new + suffix)
    assert (
        updated_table
        == bpe._update_encoding(vocabulary, "", [], prefix + new + suffix)[1]
    )


def test_splitting_matches_tiktoken_across_unicode_versions(vocabulary, ids_of):
    characters = map(chr, [*range(0, 0xD800, 7), *range(0xE000, 0x40000, 23)])
    text = "".join(f"{character}'s " for character in characters)
    assert tuple(bpe._update_encoding(vocabulary, "", [], text)[0]) == ids_of(text)


def test_append_computes_only_new_entries(vocabulary, monkeypatch):
    text = "some words and " + "ab" * 5000
    computed_counts = []
    _, table = bpe._update_encoding(vocabulary, "", [], text)

    def spy_extend(cached_entries, piece, original_extend=vocabulary.extend):
        computed_counts.append(len(piece) - len(cached_entries))
        return original_extend(cached_entries, piece)

    monkeypatch.setattr(vocabulary, "extend", spy_extend)
    bpe._update_encoding(vocabulary, text, table, text + "cd ef")
    assert 0 < sum(computed_counts) <= len("cd ef")


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "only null", "empty"]
)
def test_encode_decode_round_trip(spark, vocabulary, ids_of, rows):
    encoded = bpe.encode(
        documents(spark, rows, clashing=["ids", "decoded"]), vocabulary
    )
    actual = bpe.decode(encoded, vocabulary).collect()
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.decoded) for row in actual
    ) == to_multiset(
        (doc_id, ids_of(text), (text or "").encode()) for doc_id, text in rows
    )


def test_reencode_handles_appends_and_edits(spark, vocabulary, ids_of):
    df = bpe.encode_for_editing(documents(spark, EDGE_CASE_ROWS), vocabulary)
    for edit in (concat("text", lit("'s more")), overlay("text", lit("é 1"), 4, 2)):
        df = bpe.reencode(df.withColumn("edited", edit), vocabulary, "edited")
        df = df.withColumn("last_tokens", expr("IF(doc_id = 7, NULL, last_tokens)"))
    actual = df.select("text", "ids").collect()
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        tuple(ids) == ids_of(text) for text, ids in actual
    )


def test_unknown_ids_decode_to_null(spark, vocabulary, ids_of):
    id_lists = [None, [], [1, None], ids_of("é"), [-1], [10**6]]
    df = create_local_dataframe(spark, enumerate(id_lists), "n int, ids array<int>")
    actual = [row.decoded for row in bpe.decode(df.coalesce(1), vocabulary).collect()]
    assert actual == [None, b"", None, "é".encode(), None, None]


def test_sample_documents_match_tiktoken(spark, sample_dir, ids_of):
    def compute_count_and_digests(text: str) -> tuple:
        joined_ids = ",".join(map(str, ids_of(text)))
        return len(ids_of(text)), *[
            sha256(data.encode()).hexdigest() for data in (joined_ids, text)
        ]

    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    actual = jobs.token_round_trips(spark, sample_dir)
    assert to_multiset(actual) == to_multiset(
        (doc.doc_id, *compute_count_and_digests(doc.text)) for doc in docs
    )
