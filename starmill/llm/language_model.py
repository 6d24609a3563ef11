"""Score document likelihood with a subword lattice model and a word-level unigram baseline.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS)
token. The lattice model takes its subword pieces and initial weights from an existing vocabulary.
The pieces are fixed, while expectation maximisation (EM) fits their weights to the corpus. Pieces
never cross word boundaries, so a document's marginal probability is the product of its word
marginals, and training needs only the distinct words and their counts.

Word counts grow with the corpus, so they stay in a table. Tasks receive only the most frequent
words, up to a fixed byte limit, which removes the hot keys from the join that looks up the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from starmill.llm.arrays import TokenizedBatch
from starmill.llm.frames import (
    map_batches,
    to_valid_text,
    unwrap_struct,
    with_computed_columns,
)
from starmill.llm.lattice import UnigramVocabulary
from starmill.operators.skew import auto_salted_join
from starmill.sources.scratch import materialize

# Additive smoothing for the baseline, applied to both seen and unseen words.
SMOOTHING = 0.1
# Total pseudocount given to the initial vocabulary weights, so no piece gets zero probability.
PRIOR_PIECES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A weighted vocabulary and a materialized table of each training ``word`` and ``count``."""

    pieces: UnigramVocabulary
    words: DataFrame
    n_words: int
    n_spellings: int
    n_docs: int


def fit(
    docs: DataFrame,
    pieces: UnigramVocabulary,
    em_steps: int = 2,
    text_col: str = "text",
) -> LanguageModel:
    """Count the words in the corpus and fit the weights of ``pieces`` with EM.

    With ``em_steps=0`` the vocabulary keeps its initial scores. Null texts are treated as empty,
    duplicate rows are counted each time, and empty input gives a model with no known words.
    """
    texts = docs.select(to_valid_text(text_col).alias("text"))
    batch_counts = map_batches(texts, _count_words, "word string, count bigint")
    word_counts = materialize(
        batch_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_distinct_words = word_counts.selectExpr(
        "zeroifnull(sum(count))", "count(*)"
    ).first()
    prior = PRIOR_PIECES * np.exp(pieces.log_probs)
    for _ in range(em_steps):
        pieces = pieces.reweighted(prior + _expected_counts(word_counts, pieces))
    return LanguageModel(pieces, word_counts, n_words, n_distinct_words, texts.count())


def score(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = 8 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with base-10 log probability scores for the full text.

    ``score`` comes from the lattice model and ``base_score`` from smoothed word counts.
    ``n_tokens`` counts words plus EOS, ``n_known`` counts those seen in training, and
    ``train_tokens`` is the training token total. ``max_broadcast_bytes`` limits the size of the
    word counts sent to tasks and does not affect results.

    Returns one row per input row, including duplicates. A null or empty text is scored as EOS only.
    Other columns are preserved, including nulls, unless an output column has the same name.
    """
    score_batch = partial(
        _score_words,
        model.pieces,
        _collect_frequent_words(model.words, max_broadcast_bytes),
    )
    schema = (
        "n_words bigint, log_marginal double, n_known bigint, gain double, "
        "rare array<struct<word: string, n: bigint>>"
    )
    passthrough = struct("*").withField(text_col, lit("")).alias("others")
    input_df = docs.select(passthrough, to_valid_text(text_col).alias("text"))
    # Materialize the nondeterministic row IDs so they stay stable across task retries.
    scored_df = materialize(
        with_computed_columns(input_df, score_batch, schema, "text")
        .drop("text")
        .withColumn("row", monotonically_increasing_id())
    )
    rare_totals_df = (
        auto_salted_join(
            scored_df.select("row", inline("rare")), model.words, "word", "row"
        )
        .filter("count IS NOT NULL")
        .groupBy("row")
        .agg(
            F.sum("n").alias("rare_known"),
            F.sum(col("n") * F.log10(1 + col("count") / SMOOTHING)).alias("rare_gain"),
        )
    )
    totals_df = scored_df.drop("rare").join(rare_totals_df, "row", "left")
    return unwrap_struct(totals_df, "others", _document_scores(model)).drop(text_col)


def _document_scores(model: LanguageModel) -> dict[str, Column]:
    """Build the score columns. *Gain* is the baseline log10 probability ratio to unseen tokens."""
    train_tokens = model.n_words + model.n_docs
    eos_is_known = int(model.n_docs > 0)
    oov_log_prob = log10(
        SMOOTHING / (train_tokens + SMOOTHING * (model.n_spellings + eos_is_known + 1))
    )
    gain = col("gain") + zeroifnull("rare_gain") + log10(1 + model.n_docs / SMOOTHING)
    n_words = col("n_words")
    eos_prob = (model.n_docs + 1) / (train_tokens + 2)
    return {
        "n_tokens": n_words + 1,
        "n_known": col("n_known") + zeroifnull("rare_known") + eos_is_known,
        "train_tokens": lit(train_tokens).cast("bigint"),
        "base_score": gain + (n_words + 1) * oov_log_prob,
        "score": col("log_marginal") / log(10)
        + n_words * log10(1 - eos_prob)
        + log10(eos_prob),
    }


def _expected_counts(word_counts: DataFrame, pieces: UnigramVocabulary) -> np.ndarray:
    def compute_batch_counts(words: pa.Array, counts: pa.Array) -> tuple:
        piece_counts = pieces.expected_counts(words, counts.to_numpy())
        return np.flatnonzero(piece_counts), piece_counts[piece_counts != 0]

    batch_counts = map_batches(
        word_counts.select("word", "count"),
        compute_batch_counts,
        "piece bigint, count double",
    )
    piece_ids, counts = batch_counts.groupBy("piece").sum("count").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), counts.to_numpy(), len(pieces.log_probs))


def _collect_frequent_words(word_counts: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the whole frequency buckets that fit in ``max_bytes``, most frequent first."""
    bucket = floor(4 * log2("count"))
    bucket_sizes = (
        word_counts.groupBy(bucket).agg(F.sum(octet_length("word") + 12)).collect()
    )
    selected_buckets = []
    for bucket_id, n_bytes in sorted(bucket_sizes, reverse=True):
        if n_bytes <= max_bytes:
            selected_buckets.append(bucket_id)
            max_bytes -= n_bytes
    return word_counts.filter(bucket.isin(selected_buckets)).toArrow()


def _count_words(texts: pa.Array) -> tuple:
    batch = TokenizedBatch.of(pc.ascii_lower(texts))
    return batch.spellings, np.bincount(batch.codes)


def _score_words(pieces: UnigramVocabulary, common: pa.Table, texts: pa.Array) -> tuple:
    batch = TokenizedBatch.of(pc.ascii_lower(texts))
    indices = pc.index_in(batch.spellings, common["word"].cast(batch.spellings.type))
    counts = common["count"].take(indices).fill_null(0).to_numpy()
    return (
        batch.count(),
        batch.total(pieces.log_marginals(batch.spellings)),
        batch.total(counts > 0),
        batch.total(np.log10(1 + counts / SMOOTHING)),
        _count_selected_words(batch, counts[batch.codes] == 0),
    )


def _count_selected_words(batch: TokenizedBatch, mask: np.ndarray) -> pa.Array:
    """Return the distinct words selected by ``mask`` and their counts for each text."""
    packed_keys = batch.owners[mask].astype(np.int64) << 32 | batch.codes[mask]
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    fields = [batch.spellings.take(packed_keys & 0xFFFFFFFF), counts]
    offsets = np.searchsorted(packed_keys >> 32, np.arange(batch.n_texts + 1))
    return pa.LargeListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["word", "n"])
    )
