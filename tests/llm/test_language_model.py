"""Test the lattice against brute-force segmentation and the baseline against reference counts."""

import struct
from collections import Counter
from math import log, log10, prod
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmill.llm import jobs, language_model
from starmill.llm.lattice import UnigramVocabulary
from starmill.session import changed_settings
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import NO_BROADCAST_CONF, to_multiset

WEIGHTS = {
    b" ": 3,
    b"a": 5,
    b"b": 2,
    b"ab": 4,
    b" a": 6,
    b"bab": 1,
    b"a a": 9,
    "é".encode(): 2,
}
ALL_WEIGHTS = {bytes([value]): 1 for value in range(256)} | WEIGHTS
PIECES = UnigramVocabulary.from_weights(WEIGHTS)
WORDS = ["a", "abab", "babab", "éz", "b"]


def enumerate_segmentations(data: bytes) -> list[list[bytes]]:
    prefixes = [piece for piece in ALL_WEIGHTS if data.startswith(piece)]
    return (
        [
            [p, *rest]
            for p in prefixes
            for rest in enumerate_segmentations(data[len(p) :])
        ]
        if data
        else [[]]
    )


def probability(path: list[bytes]) -> float:
    return prod(ALL_WEIGHTS[piece] / sum(ALL_WEIGHTS.values()) for piece in path)


def compute_marginal_probability(word: str) -> float:
    return sum(map(probability, enumerate_segmentations(f" {word}".encode())))


def compute_expected_baseline(train_texts: list, text: str | None) -> tuple:
    counts = Counter(
        token for doc in train_texts for token in [*split_words(doc, lower=True), None]
    )
    tokens = [*split_words(text, lower=True), None]
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    base_score = round(
        sum(log10((counts[token] + 0.1) / denominator) for token in tokens), 4
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        counts.total(),
        base_score,
    )


def collect_baseline_scores(scored_df, *extra_columns):
    count_columns = "n_tokens", "n_known", "train_tokens"
    return to_multiset(
        scored_df.select(*extra_columns, *count_columns, F.round("base_score", 4))
    )


def test_forward_algorithm_sums_over_all_segmentations():
    assert PIECES.log_marginals(pa.array(WORDS)) == pytest.approx(
        [log(compute_marginal_probability(w)) for w in WORDS]
    )


def test_expected_counts_weight_segmentations_by_posterior_probability():
    expected = Counter()
    for count, word in enumerate(WORDS, 1):
        for path in enumerate_segmentations(f" {word}".encode()):
            for piece in path:
                expected[piece] += (
                    count * probability(path) / compute_marginal_probability(word)
                )
    actual = PIECES.expected_counts(pa.array(WORDS), np.arange(1, 6))
    assert actual == pytest.approx([expected[piece] for piece in ALL_WEIGHTS])


def test_very_long_word_does_not_underflow():
    actual = PIECES.log_marginals(pa.array(["b", "z" * 140_000, "b"]))
    long_log_prob = log(probability([b" "])) + 140_000 * log(probability([b"z"]))
    assert actual == pytest.approx(
        [
            log(compute_marginal_probability("b")),
            long_log_prob,
            log(compute_marginal_probability("b")),
        ]
    )


def test_expected_counts_cover_every_byte_of_text_without_spaces():
    words = pa.array(["ababézbab" * 100_000, "ab" * 2000])
    n_bytes = PIECES.expected_counts(words, np.array([1, 2])) @ PIECES.lengths
    assert n_bytes == pytest.approx(1_000_001 + 2 * 4001, rel=1e-10)


def test_sentencepiece_unigram_scores_load_as_log_probabilities(tmp_path):
    def serialize_piece(piece: bytes, score: float, piece_type: int) -> bytes:
        """One piece in the protocol buffer of a SentencePiece model, made up for the test."""
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece),
            piece,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    probs = {"▁": 0.1, "a": 0.2, "▁a": 0.3, "ab": 0.4}
    normal_type = 1
    unknown_type = 2
    entries = [
        serialize_piece(piece.encode(), log(prob), normal_type)
        for piece, prob in probs.items()
    ]
    (tmp_path / "unigram.model").write_bytes(
        b"".join([serialize_piece(b"<unk>", 0, unknown_type), *entries])
    )
    actual = UnigramVocabulary.from_sentencepiece(tmp_path / "unigram.model")
    expected = UnigramVocabulary.from_weights({b" ": 1, b"a": 2, b" a": 3, b"ab": 4})
    assert actual.log_probs == pytest.approx(expected.log_probs)


def test_document_likelihood_is_product_of_word_and_end_probabilities(spark):
    docs = documents(spark, [(1, "ABAB  b\néz"), (2, None)])
    scored_df = language_model.score(docs, language_model.fit(docs, PIECES, em_steps=0))
    end_prob = 3 / 7
    words_prob = prod(
        (1 - end_prob) * compute_marginal_probability(word)
        for word in ("abab", "b", "éz")
    )
    assert to_multiset(scored_df.select("doc_id", "score")) == to_multiset(
        [(1, log10(words_prob * end_prob)), (2, log10(end_prob))]
    )


@pytest.mark.parametrize("common_bytes", [0, 500, 1 << 20])
def test_baseline_is_exact_for_any_common_word_budget(spark, hot_from, common_bytes):
    train_texts = [generate_text(n) for n in range(30)] + [
        "one TWO",
        None,
        "x" * 20_000,
    ]
    docs = documents(
        spark, EDGE_CASE_ROWS, clashing=["score", "row", "word", "count", "n_words"]
    )
    hot_from(3)
    with changed_settings(spark, NO_BROADCAST_CONF):
        model = language_model.fit(
            documents(spark, enumerate(train_texts)), PIECES, em_steps=0
        )
        actual = collect_baseline_scores(
            language_model.score(docs, model, common_bytes), "doc_id", "row"
        )
    assert actual == to_multiset(
        (n, "clash", *compute_expected_baseline(train_texts, text))
        for n, text in EDGE_CASE_ROWS
    )


def test_fit_and_score_handle_empty_input(spark):
    model = language_model.fit(documents(spark, []), PIECES)
    assert language_model.score(documents(spark, []), model).isEmpty()
    text_only_df = documents(spark, [(1, "a b")]).select("text")
    assert collect_baseline_scores(
        language_model.score(text_only_df, model)
    ) == to_multiset([(3, 0, 0, 0.0)])


def test_training_increases_likelihood_of_held_out_text(spark):
    train_df = documents(spark, [(n, generate_text(n)) for n in range(50)])
    trained_vocab = language_model.fit(train_df, PIECES).pieces
    held_out_words = pa.array(split_words(generate_text(99)))
    assert (
        trained_vocab.log_marginals(held_out_words).sum()
        > 0.7 * PIECES.log_marginals(held_out_words).sum()
    )


def test_held_out_junk_scores_lower_than_clean_text_on_sample_data(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents")
    rows = jobs.likelihoods(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    junk_score, clean_score = (
        np.mean(
            [
                r.score / r.n_tokens
                for r in rows
                if r.held_out and ("$$$" in r.text) == is_junk
            ]
        )
        for is_junk in (True, False)
    )
    assert junk_score < clean_score - 1
