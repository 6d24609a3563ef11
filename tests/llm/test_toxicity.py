"""The classifier on held-out labels. The insults are nonsense words made up for the test."""

import pytest

from starmill.llm import jobs, toxicity
from starmill.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ("grobnik", "Grobnikish", "zwarg")


def text(doc_id: int) -> str:
    toxic_sentence = f"Lo {TOXIC_WORDS[doc_id % 3]} mi." if doc_id % 5 == 0 else ""
    return f"{generate_text(doc_id, 40)}\n{toxic_sentence} {generate_text(-doc_id, 40)}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (5, 1),
    ]
    docs = documents(spark, [(n, text(n)) for n in range(300)], clashing=["toxic"])
    return toxicity.train(docs, create_local_dataframe(spark, labels, LABELS_SCHEMA))


def test_classifies_held_out_documents(spark, model):
    held_out_ids = range(300, 500)
    scored_df = toxicity.score(
        documents(spark, [(n, text(n)) for n in held_out_ids]), model
    )
    assert to_multiset(scored_df.select("doc_id", "predicted")) == to_multiset(
        (n, n % 5 == 0) for n in held_out_ids
    )


def test_locates_toxic_sentences_in_long_document(spark, model):
    sentences = ["Ñu ör GROBNIKS, ka!", "zé,zwarg"]
    long_text = f"{generate_text(7, 50_000)}. 👩 ka. {sentences[0]} Lo mi.\n {sentences[1]} \nka"
    scored_row = toxicity.score(documents(spark, [(1, long_text)]), model).first()
    assert [long_text[start:end] for start, end, _ in scored_row.offending] == sentences


def test_detects_toxic_word_that_always_cooccurs_with_another_in_training(spark):
    def build_text(n: int) -> str:
        return (
            f"{generate_text(n, 40)}\n"
            + "Lo grobnik mi.\n" * (n < 60)
            + "Ka zwarg." * (n < 30)
        )

    docs = documents(spark, [(n, build_text(n)) for n in range(300)])
    labels = create_local_dataframe(
        spark, [(n, int(n < 60)) for n in range(300)], LABELS_SCHEMA
    )
    test_df = documents(spark, [(1, "Ka zwarg. Lo mi. Zwarg, ne zwarg! Sa zwarg.")])
    assert toxicity.score(test_df, toxicity.train(docs, labels)).first().predicted


def test_edge_case_and_very_long_clean_texts_score_low(spark, model):
    scored_df = toxicity.score(
        documents(spark, EDGE_CASE_ROWS, clashing=["score", "predicted"]), model
    )
    result_df = scored_df.selectExpr(
        "doc_id", "score BETWEEN 0 AND 0.3", "predicted", "size(offending)"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, True, 0, 0) for n, _ in EDGE_CASE_ROWS
    )
    assert toxicity.score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels, share", [([], 0.5), ([(0, 0), (3, 0)], 0.125), ([(0, 1)], 0.5)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored_df = toxicity.score(
        docs, toxicity.train(docs, create_local_dataframe(spark, labels, LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [share] * len(EDGE_CASE_ROWS), 0.01
    )


def test_precision_and_recall_on_held_out_sample_labels(spark, large_dir):
    labels = jobs.read_table(spark, large_dir, "labels")
    scored_df = (
        jobs.toxicity_scores(spark, large_dir).filter("held_out").join(labels, "doc_id")
    )
    confusion_matrix = to_multiset(scored_df.select("toxic", "predicted"))
    tp = confusion_matrix[1, 1]
    fn = confusion_matrix[1, 0]
    fp = confusion_matrix[0, 1]
    # The sample has only 300 toxic training documents, too few to learn its rarest toxic terms.
    assert tp > 0.9 * (tp + fp) and tp > 0.85 * (tp + fn)
