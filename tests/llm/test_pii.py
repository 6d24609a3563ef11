"""Finding and redacting personal data. Every address and number here is made up for the test."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import jobs
from starmill.llm.pii import detector
from starmill.llm.pii.boosting import BoostedTrees
from starmill.llm.pii.candidates import KINDS, find_strict_spans, find_candidate_spans
from starmill.llm.pii.supervision import generate_synthetic_examples
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset

REFERENCE_PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
FRAGMENTS = [
    *"a_@.-+ (é\n1",
    "b.c",
    "256",
    "0255.",
    "1.2.3.4",
    "4111111111111111",
    "555 0100",
]


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: int, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        checksum = sum(
            2 * d - 9 * (d > 4) if n % 2 else d for n, d in enumerate(digits)
        )
        if KINDS[kind] == "ip":
            return max(map(int, value.split("."))) <= 255
        if KINDS[kind] == "card":
            return 14 <= len(digits) <= 19 and checksum % 10 == 0
        return KINDS[kind] == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, p in enumerate(REFERENCE_PATTERNS)
        for m in re.finditer(p, text)
    )
    return sorted(
        (m.start(), kind, m.end()) for kind, m in matches if is_valid(kind, m[0])
    )


@pytest.fixture(scope="module")
def trained(spark):
    return detector.train(
        generate_synthetic_examples(
            documents(spark, [(n, generate_text(n)) for n in range(40)])
        )
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, "a@b.c"]), max_size=20).map("".join))
def test_strict_spans_match_reference_patterns(text):
    assert find_strict_spans(text) == find_reference_spans(text)


@pytest.mark.parametrize("run", ["a", "7", "a.", "1.", "+1", "@", "f:", "(", " at "])
def test_pathological_input_is_scanned_in_linear_time(run):
    text = "@ " + run * 100_000
    assert len(find_strict_spans(text)) + sum(
        1 for _ in find_candidate_spans(text)
    ) <= len(text)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(10, size=(3000, 4)).astype(np.uint8)
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], n_trees=20, depth=3)
    assert ((trees.log_odds(features[2000:]) > 0) == labels[2000:]).all()


def test_redacts_pii_and_preserves_hard_negatives(spark, trained):
    redactions = {
        "👩 write to ann.lee@mail.example.com, please": "👩 write to [EMAIL], please",
        "oder müller@mail.example.org hier": "oder [EMAIL] hier",
        "try ann [at] example [dot] org today": "try [EMAIL] today",
        "from 203.0.113.7 and 2001:db8::8a2e:37 too": "from [IP] and [IP] too",
        "ring (212) 555-0142 or 212-555-0143.": "ring [PHONE] or [PHONE].",
        "phone: 2125550142 now": "phone: [PHONE] now",
        "so +1 (212) 555-0142 4111111111111111 ends": "so [PHONE] [CARD] ends",
        "two 4111111111111111 5555555555554444 cards": "two [CARD] [CARD] cards",
    }
    hard_negatives = [
        "on 2021-03-14 12:30:45 and in 1990-1995 we sold 1 250 000 of them",
        "order no. 2125550142 has ISBN 978-0-306-40615-7 and is in version 2.0.",
        "commit 9b0b3c6a43eb78aa99cbd7049c572391524f37a8 costs 3.14159265",
    ]
    expected = redactions | dict(zip(hard_negatives, hard_negatives))
    redacted_df = detector.redact(
        documents(spark, enumerate(expected)), trained
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [*expected.values()]


def test_model_detects_most_held_out_spans_missed_by_strict_patterns(spark, trained):
    held_out_df = generate_synthetic_examples(
        documents(spark, [(n, generate_text(n)) for n in range(100, 120)]), 2000
    )
    rows = detector.find(
        held_out_df.withColumnRenamed("spans", "planted"), trained
    ).collect()
    true_spans = {(n, *span) for n, row in enumerate(rows) for span in row.planted}
    strict_spans, model_spans = (
        {
            (n, *s[:3])
            for n, row in enumerate(rows)
            for s in row.spans
            if s.certain == is_strict
        }
        for is_strict in (True, False)
    )
    assert len(model_spans & true_spans) > 0.9 * max(
        len(true_spans - strict_spans), len(model_spans)
    )


def test_edge_case_rows_pass_through_unchanged(spark, trained):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=["spans", "n_redacted"])
    assert to_multiset(
        detector.redact(docs, trained).select("doc_id", "text")
    ) == to_multiset(EDGE_CASE_ROWS)
    assert [row.spans for row in detector.find(docs, trained).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert generate_synthetic_examples(docs, 160).count() == 160


def test_untrained_detector_finds_only_strict_spans(spark):
    untrained = detector.train(generate_synthetic_examples(documents(spark, [])))
    assert detector.find(documents(spark, []), untrained).isEmpty()
    docs = documents(spark, [(1, "a@b.example or (212) 555-0142")])
    assert detector.redact(docs, untrained).first().text == "[EMAIL] or (212) 555-0142"


def test_reports_all_strict_spans_in_sample_documents(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents")
    for row in (
        jobs.personal_data(spark, sample_dir).join(docs, "doc_id", "right").collect()
    ):
        expected_spans = [
            f"{KINDS[kind]}:{start}:{end}"
            for start, kind, end in find_reference_spans(row.text)
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in KINDS] == [
            ",".join(expected_spans).count(k) for k in KINDS
        ]
        assert set(expected_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]{2}", row.text)
