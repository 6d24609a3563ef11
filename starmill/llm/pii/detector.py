"""PII detection and redaction, using boosted trees to classify candidate spans.

Well-formed values are always detected. The model adds what strict patterns miss, such as national
phone numbers, obfuscated addresses or concatenated numbers, and rejects dates, versions and ids.
Candidate generation, scoring and redaction run in one pass over the texts, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, pmod, when, xxhash64

from starmill.llm.frames import (
    bounded_sample,
    map_batches,
    to_valid_text,
    with_computed_columns,
)
from starmill.llm.pii.boosting import BoostedTrees
from starmill.llm.pii.candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_strict_spans,
    extract_span_features,
    find_candidate_spans,
)
from starmill.sources.scratch import materialize

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, certain: boolean, score: double>>"
# Search grid for each kind's decision threshold, in log odds.
_CANDIDATE_THRESHOLDS = np.arange(-40, 41) / 10
_SPAN_BATCH_SIZE = 10_000


@dataclass(frozen=True, eq=False)
class Detector:
    """A boosted-tree model and, per kind, the minimum log odds to classify a candidate as PII."""

    trees: BoostedTrees
    thresholds: np.ndarray


def train(
    examples: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 1.5
) -> Detector:
    """Train a detector on ``text`` labelled with all its ``spans`` (``kind``, ``start``, ``end``).

    The trees are fitted on at most ``max_candidates`` candidates from 75% of the texts. All
    candidates from the held-out 25% are used to pick each kind's lowest-cost threshold, where one
    false negative costs as much as ``false_negative_cost`` false positives. Null spans are treated
    as empty. With no examples, the detector finds only well-formed values.
    """
    input_df = examples.select(
        to_valid_text("text").alias("text"), "spans", xxhash64("text").alias("id")
    )
    schema = "source bigint, place bigint, kind int, label boolean, features binary"
    candidates = materialize(map_batches(input_df, _labelled_candidates, schema))
    is_held_out = pmod("source", lit(4)) == 0
    train_df = candidates.filter(~is_held_out).withColumn(
        "draw", xxhash64("source", "place")
    )
    sample = bounded_sample(train_df, max_candidates, "draw").toArrow().sort_by("draw")
    trees = BoostedTrees.fit(
        _decode_feature_matrix(sample["features"].to_pylist()),
        np.asarray(sample["label"]),
    )
    if not len(sample):
        return Detector(trees, np.full(len(KINDS), np.inf))
    return Detector(
        trees, _calibrate(candidates.filter(is_held_out), trees, false_negative_cost)
    )


def find(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """Add a ``spans`` column with the PII found in each full text, sorted by start, then kind.

    Offsets are in code points, and the end is exclusive. ``certain`` spans are strict matches and
    may overlap; overlaps among the other spans are resolved by keeping the highest score.

    Returns one row per input row, including duplicates. Null or empty texts have no spans. Other
    columns pass through, including nulls, but an existing ``spans`` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> list[list]:
        spans_by_row = _detect(detector, texts)
        return [[spans_by_row.get(row, []) for row in range(len(texts))]]

    return with_computed_columns(
        docs, detect_batch, f"spans {SPANS_SCHEMA}", to_valid_text(text)
    )


def redact(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """Replace the spans that ``find`` detects with placeholders such as ``[EMAIL]``.

    Adds the placeholder count as ``n_redacted``. Overlapping spans are merged into one
    placeholder. Null texts and texts without PII are left unchanged.
    """

    def redact_batch(texts: pa.Array) -> tuple:
        redacted = texts.to_pylist()
        counts = np.zeros(len(texts), np.int64)
        for row, spans in _detect(detector, texts.fill_null("")).items():
            parts, position = [], 0
            for kind, start, end, *_ in spans:
                if start >= position:
                    parts.append(f"{redacted[row][position:start]}[{kind.upper()}]")
                position = max(position, end)
            redacted[row], counts[row] = "".join(
                [*parts, redacted[row][position:]]
            ), len(parts)
        return redacted, counts

    texts = when(isnotnull(text), to_valid_text(text))
    return with_computed_columns(
        docs, redact_batch, f"`{text}` string, n_redacted bigint", texts
    )


def _encode_features(text: str, span: Span) -> bytes:
    return bytes(min(value, 255) for value in extract_span_features(text, span))


def _decode_feature_matrix(encoded: Iterable[bytes]) -> np.ndarray:
    n_features = len(extract_span_features("", Span(0, 0, 0)))
    return np.frombuffer(b"".join(encoded), np.uint8).reshape(-1, n_features)


def _labelled_candidates(*columns: pa.Array) -> list:
    rows = []
    for text, spans, source_id in zip(*[column.to_pylist() for column in columns]):
        true_spans = {
            (span["start"], span["kind"], span["end"])
            for span in filter(None, spans or ())
        }
        for span_index, span in enumerate(find_candidate_spans(text)):
            label = (span.start, KINDS[span.kind], span.end) in true_spans
            rows.append(
                (source_id, span_index, span.kind, label, _encode_features(text, span))
            )
    return list(zip(*rows)) or [[]] * 5


def _bin_scores(trees: BoostedTrees, features: pa.Array) -> list[np.ndarray]:
    return [
        np.searchsorted(
            _CANDIDATE_THRESHOLDS,
            trees.log_odds(_decode_feature_matrix(features.to_pylist())),
            "right",
        )
    ]


def _calibrate(
    candidates: DataFrame, trees: BoostedTrees, false_negative_cost: float
) -> np.ndarray:
    """Pick each kind's lowest-cost threshold, breaking near-ties towards zero log odds."""
    binned_df = with_computed_columns(
        candidates, partial(_bin_scores, trees), "band bigint", "features"
    )
    losses = np.zeros((len(KINDS), len(_CANDIDATE_THRESHOLDS) + 1))
    for kind, score_bin, label, n_spans in (
        binned_df.groupBy("kind", "band", "label").count().collect()
    ):
        losses[kind, score_bin] += n_spans * (false_negative_cost if label else -1)
    return _CANDIDATE_THRESHOLDS[
        (losses.cumsum(axis=1)[:, :-1] + np.abs(_CANDIDATE_THRESHOLDS)).argmin(axis=1)
    ]


def _detect(detector: Detector, texts: pa.Array) -> dict[int, list[tuple]]:
    """Return the detected spans by row index, for the rows that pass the prefilter."""
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    texts_by_row = dict(zip(row_indices.tolist(), texts.take(row_indices).to_pylist()))
    candidates = (
        (row, span)
        for row, text in texts_by_row.items()
        for span in find_candidate_spans(text)
    )
    accepted_by_row = defaultdict(list)
    while chunk := list(islice(candidates, _SPAN_BATCH_SIZE)):
        features = _decode_feature_matrix(
            _encode_features(texts_by_row[row], span) for row, span in chunk
        )
        for (row, span), log_odds in zip(chunk, detector.trees.log_odds(features)):
            if log_odds >= detector.thresholds[span.kind]:
                accepted_by_row[row].append((1 / (1 + np.exp(-log_odds)), span))
    return {
        row: _select_spans(text, accepted_by_row[row])
        for row, text in texts_by_row.items()
    }


def _select_spans(text: str, scored_spans: list[tuple[float, Span]]) -> list[tuple]:
    """Select all strict spans, then greedily add predicted spans by descending score.

    A predicted span must cover new characters and not overlap a previously selected prediction.
    """
    uncovered, strict, predicted = b"\0", b"\1", b"\2"
    selected, coverage = [], bytearray(len(text))
    for span in find_strict_spans(text):
        selected.append((span, True, 1.0))
        coverage[span.start : span.end] = strict * (span.end - span.start)
    for score, span in sorted(scored_spans, reverse=True):
        if (
            uncovered in (span_coverage := coverage[span.start : span.end])
            and predicted not in span_coverage
        ):
            selected.append((span, False, score))
            coverage[span.start : span.end] = predicted * (span.end - span.start)
    return [
        (KINDS[kind], start, end, *rest)
        for (start, kind, end), *rest in sorted(selected)
    ]
