"""Multiple-instance toxicity classifier that learns sentence scores from document labels.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a logistic
score from its features, and the scores are combined with a noisy-OR:

    P(toxic) = 1 - (1 - leak) * product of (1 - sentence score)

Features are words plus their prefixes and suffixes, so inflected forms also match. Weights are
non-negative, and a sentence with no features scores 0, so no amount of benign text can dilute an
insult or accumulate into a toxic score. The leak probability is capped at 0.5, so a mostly toxic
training set cannot cause a document with no toxic sentences to be flagged.

A single insult is enough to explain a label, so maximum likelihood alone would underweight those
that usually co-occur with others. Each weight is therefore regularised towards a prior based on
its feature's marginal association with the label.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, log, xxhash64

from starmill.llm.arrays import (
    TokenizedBatch,
    lengths_to_offsets,
    offsets_to_segment_ids,
    from_utf8_buffer,
    to_utf8_buffer,
)
from starmill.llm.frames import (
    bounded_sample,
    map_batches,
    to_valid_text,
    with_computed_columns,
)
from starmill.session import union_by_name
from starmill.sources.scratch import materialize

THRESHOLD = 0.7
# Slices of a word wrapped in ``<`` and ``>``: the whole word, four prefixes and one suffix.
_FEATURE_SLICES = ((0, 64), (0, 5), (0, 6), (0, 7), (0, 8), (-7, None))
# Feature selection thresholds: toxic document count, G statistic and odds ratio.
_MIN_TOXIC_TEXTS = 3
_MIN_EVIDENCE = 10.0
_MIN_ODDS_RATIO = 5.0
# A word yields several features, so each prior is at most this fraction of its log odds ratio.
_PRIOR_SHARE = 0.7
# Discount the priors of incidental features: a prior is halved if the feature occurs in this
# fraction of the toxic documents, and is positive only above this G statistic.
_RARE, _DOUBTFUL = 0.01, 15.0
# L2 regularisation strength, applied to half the squared distance between weights and priors.
_SHRINKAGE = 0.15
_TRAINING_STEPS = 400


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Features and weights. ``bias`` (per sentence) and ``leak`` (per document) are log odds."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    leak: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 20_000,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples up to ``max_per_class`` full documents per class and reweights them to the original
    class distribution. Spark selects the ``max_features`` most informative features, and only
    their occurrences are collected to the driver. Texts are deduplicated. Null ids and ids with
    null or conflicting labels are dropped. With no labels or features, every document scores the
    smoothed toxic base rate, capped at 0.5.
    """
    valid_labels = materialize(
        labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("highest"))
        .filter("toxic = highest")
    )
    n_labelled = _class_sizes(valid_labels)
    sampled_labels = union_by_name(
        bounded_sample(
            valid_labels.filter(col("toxic") == label), max_per_class, "doc_id", n_rows
        )
        for label, n_rows in enumerate(n_labelled)
    )
    sample = materialize(
        docs.select("doc_id", to_valid_text("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("toxic", "text")
        .distinct()
    )
    n_sampled = _class_sizes(sample)
    features, priors = _select_features(sample, *n_sampled, max_features)
    schema = "sentences array<binary>"
    bags = with_computed_columns(
        sample, partial(_build_feature_bags, features), schema, "text", in_parts=True
    )
    bags = bags.select(
        "toxic", "sentences", xxhash64("text", "toxic").alias("order")
    ).toArrow()
    class_weights = np.maximum(n_labelled, 1) / np.maximum(
        np.minimum(n_labelled, max_per_class), 1
    )
    return _fit(
        features, priors, bags.sort_by("order"), class_weights / class_weights.min()
    )


def score(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add each document's ``score`` (0 to 1), ``predicted`` label and ``offending`` sentences.

    For documents scoring at least ``threshold``, ``offending`` lists the sentences that score at
    least 0.5 or half the document's highest sentence score, with ``start`` and exclusive ``end``
    offsets in code points. Requires no shuffle.

    Returns one row per input row, including duplicates. Null or empty text scores the model's leak
    probability. Other columns pass through, nulls included, unless a new column has the same name.
    """
    schema = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    kernel = partial(_score, model, threshold)
    scored = with_computed_columns(
        docs, kernel, schema, to_valid_text(text), in_parts=True
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _class_sizes(df: DataFrame) -> tuple[int, int]:
    return tuple(df.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first())


def _select_features(
    sample: DataFrame, n_clean: int, n_toxic: int, max_features: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the features overrepresented in toxic documents (G-test) and their prior weights."""
    toxic_rate = (n_toxic + 0.5) / (n_clean + n_toxic + 1)
    toxic_count = col("toxic")
    clean_count = col("n_texts") - col("toxic")
    g_statistic = 2 * sum(
        observed * log(greatest(observed, lit(1)) / (col("n_texts") * expected_rate))
        for observed, expected_rate in (
            (toxic_count, toxic_rate),
            (clean_count, 1 - toxic_rate),
        )
    )
    counts = map_batches(
        sample, _count_features, "feature string, toxic bigint, n_texts bigint"
    )
    selected = (
        counts.groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n_texts").alias("n_texts"))
        .filter((toxic_count >= _MIN_TOXIC_TEXTS) & (g_statistic >= _MIN_EVIDENCE))
        .filter(
            toxic_count / toxic_rate >= _MIN_ODDS_RATIO * clean_count / (1 - toxic_rate)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
    )
    log_ratio = log(
        (toxic_count / toxic_rate + 1) / (clean_count / (1 - toxic_rate) + 1)
    )
    confidence = (
        toxic_count / (toxic_count + _RARE * n_toxic) * (1 - _DOUBTFUL / g_statistic)
    )
    prior = _PRIOR_SHARE * log_ratio * confidence
    features, priors = (
        selected.select("feature", prior).toArrow().sort_by("feature").columns
    )
    return features.combine_chunks().cast(pa.large_string()), priors.to_numpy()


def _extract_features(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract every token's features, returning parallel arrays of token ids and features."""
    split = pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+")
    is_word = pc.not_equal(split.flatten(), "")
    start_marker, end_marker, separator = pa.array(["<", ">", ""], vocabulary.type)
    wrapped = pc.binary_join_element_wise(
        start_marker, split.flatten().filter(is_word), end_marker, separator
    )
    token_ids = np.tile(
        pc.list_parent_indices(split).filter(is_word), len(_FEATURE_SLICES)
    )
    return token_ids, pa.concat_arrays(
        [pc.utf8_slice_codeunits(wrapped, *bounds) for bounds in _FEATURE_SLICES]
    )


def _occurrences(
    tokens: TokenizedBatch,
    group_ids: np.ndarray,
    token_ids: np.ndarray,
    feature_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (group id, feature id) pairs found in the tokens, as parallel arrays."""
    order = np.argsort(token_ids, kind="stable")
    offsets = lengths_to_offsets(
        np.bincount(token_ids, minlength=len(tokens.spellings))
    )
    token_features = pa.LargeListArray.from_arrays(offsets, feature_ids[order]).take(
        tokens.codes
    )
    pairs = np.repeat(
        group_ids.astype(np.int64) << 32, pc.list_value_length(token_features)
    )
    pairs |= token_features.flatten().to_numpy()
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.int32)


def _count_features(labels: pa.Array, texts: pa.Array) -> list[pa.Array]:
    """Count toxic and total documents per feature.

    Each word expands to several features, so the batch is processed in eight chunks.
    """
    partial_counts = []
    for row_indices in filter(len, np.array_split(np.arange(len(texts)), 8)):
        tokens = TokenizedBatch.of(texts.take(row_indices))
        token_ids, features = _extract_features(tokens.spellings)
        encoded = features.dictionary_encode()
        text_ids, feature_ids = _occurrences(
            tokens, tokens.owners, token_ids, encoded.indices.to_numpy()
        )
        n_toxic = np.bincount(
            feature_ids, labels.take(row_indices).to_numpy()[text_ids]
        ).astype(np.int64)
        partial_counts.append(
            [encoded.dictionary, pa.array(n_toxic), pa.array(np.bincount(feature_ids))]
        )
    return [pa.concat_arrays(column) for column in zip(*partial_counts)]


class _Sentences:
    """The sentences in a batch that contain at least one of the given features.

    A sentence ends at a line break or after a token ending in a full stop, ``!`` or ``?``.
    """

    def __init__(self, texts: pa.Array, features: pa.Array):
        self._data, self._texts_at = to_utf8_buffer(texts)
        tokens = self._words = TokenizedBatch.of(texts)
        ends_sentence = np.asarray(
            pc.match_substring_regex(tokens.spellings, r"""[.!?。！？]["'»”)\]]*$""")
        )
        is_boundary = np.append(True, ends_sentence[tokens.codes])
        breaks = np.append(np.flatnonzero(self._data == ord("\n")), self._texts_at)
        is_boundary[np.searchsorted(tokens.starts, breaks)] = True
        self._words_at = np.flatnonzero(is_boundary)

        token_ids, extracted = _extract_features(tokens.spellings)
        feature_ids = pc.index_in(extracted, features).fill_null(-1).to_numpy()
        matched = token_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]
        sentence_ids, self.features = _occurrences(
            tokens, offsets_to_segment_ids(self._words_at), *matched
        )
        self._numbers, first_indices = np.unique(sentence_ids, return_index=True)
        self.features_at = np.append(first_indices, len(sentence_ids))
        self.owners = tokens.owners[self._words_at[self._numbers]]

    def spans(self, mask: np.ndarray) -> list[np.ndarray]:
        """Return each selected sentence's start and end as code point offsets into its text."""
        sentence_ids = self._numbers[mask]
        first_token = self._words_at[sentence_ids]
        last_token = self._words_at[sentence_ids + 1] - 1
        n_bytes = np.diff(to_utf8_buffer(self._words.spellings)[1])[
            self._words.codes[last_token]
        ]
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self._texts_at[self.owners[mask]],
                self._words.starts[first_token],
                self._words.starts[last_token] + n_bytes,
            )
        )
        return [start - text_start, end - text_start]


def _group_by_text(values: pa.Array, text_ids: np.ndarray, n_texts: int) -> pa.Array:
    return pa.LargeListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(n_texts + 1)), values
    )


def _build_feature_bags(features: pa.Array, texts: pa.Array) -> list[pa.Array]:
    """Return a list of sentences per text, each encoded as packed 32-bit feature ids."""
    sentences = _Sentences(texts, features)
    encoded = from_utf8_buffer(
        sentences.features, 4 * sentences.features_at, pa.large_binary()
    )
    return [_group_by_text(encoded, sentences.owners, len(texts))]


def _score(model: ToxicityModel, threshold: float, texts: pa.Array) -> tuple:
    sentences = _Sentences(texts, model.features)
    log_odds = model.bias + np.bincount(
        offsets_to_segment_ids(sentences.features_at), model.weights[sentences.features]
    )
    scores = -np.expm1(
        -_hazards(_softplus(log_odds), model.leak, sentences.owners, len(texts))
    )
    sentence_scores = _logistic(log_odds)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, sentences.owners, sentence_scores)
    is_offending = (scores[sentences.owners] >= threshold) & (
        sentence_scores >= max_scores[sentences.owners] / 2
    )
    fields = [*sentences.spans(is_offending), sentence_scores[is_offending]]
    offending = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
    return scores, _group_by_text(offending, sentences.owners[is_offending], len(texts))


def _softplus(log_odds):
    """Return ``-log(1 - p)``, where ``p`` is the probability with the given log odds."""
    return np.logaddexp(0, log_odds)


def _logistic(log_odds):
    return np.exp(-_softplus(-log_odds))


def _hazards(
    sentence_hazards: np.ndarray, leak: float, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Compute the noisy-OR in log space, returning ``-log(P(clean))`` for each text."""
    return _softplus(leak) + np.bincount(text_ids, sentence_hazards, n_texts)


def _fit(
    features: pa.Array, priors: np.ndarray, bags: pa.Table, class_weights: np.ndarray
) -> ToxicityModel:
    """Maximise the penalised likelihood of the labels with sign-based gradient steps (Rprop)."""
    labels = bags["toxic"].to_numpy()
    sentences = pc.list_flatten(bags["sentences"])
    text_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(bags["sentences"]))
    )
    # Near-duplicate documents share sentences, so score each distinct sentence only once.
    distinct = pc.unique(sentences)
    inverse_indices, (data, offsets) = pc.index_in(
        sentences, distinct
    ).to_numpy(), to_utf8_buffer(distinct)
    sentence_ids = offsets_to_segment_ids(offsets // 4).astype(np.intp)
    feature_ids = data.view(np.int32).astype(np.intp)

    def compute_gradient(leak: float, bias: float, weights: np.ndarray) -> np.ndarray:
        log_odds = bias + np.bincount(sentence_ids, weights[feature_ids])
        hazards = _hazards(
            _softplus(log_odds)[inverse_indices], leak, text_ids, len(labels)
        ).clip(max=50)
        text_grad = class_weights[labels] * np.where(labels, -1 / np.expm1(hazards), 1)
        sentence_grad = np.bincount(inverse_indices, text_grad[text_ids]) * _logistic(
            log_odds
        )
        weight_grad = np.bincount(
            feature_ids, sentence_grad[sentence_ids], len(weights)
        )
        # A pseudocount of 0.5 per class keeps the leak finite; a weak prior does so for the bias.
        leak_grad = text_grad.sum() * _logistic(leak) + _logistic(leak) - 0.5
        bias_grad = sentence_grad.sum() + 0.1 * (bias + 5)
        return np.append(
            [leak_grad, bias_grad], weight_grad + _SHRINKAGE * (weights - priors)
        )

    params = np.append([-3.0, -5.0], np.zeros(len(features)))
    step_sizes = np.full(len(params), 0.05)
    prev_signs = np.zeros(len(params))
    for _ in range(_TRAINING_STEPS):
        signs = np.sign(compute_gradient(*params[:2], params[2:]))
        signs[2:][(params[2:] == 0) & (signs[2:] > 0)] = 0
        agreement = signs * prev_signs
        step_sizes = (
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1)
        ).clip(1e-4, 0.5)
        prev_signs = np.where(agreement < 0, 0, signs)
        params -= step_sizes * prev_signs
        params[0], params[2:] = min(params[0], 0), params[2:].clip(min=0)
    is_active = params[2:] > 0
    return ToxicityModel(
        features.filter(is_active), params[2:][is_active], params[1], params[0]
    )
