"""The stages on a corpus whose insults, junk, copies and addresses are made up for the test."""

import pytest

import corpus_pipeline
from starmill.session import create_local_dataframe
from starmill.sources.scratch import materialize
from tests.llm.support import generate_text
from tests.support import to_multiset

CONFLICTING_COLUMNS = ("score", "kept", "doc", "fingerprint", "n_redacted", "length")
DOCUMENTS_SCHEMA = "doc_id bigint, text string, n_chars bigint, " + ", ".join(
    f"{c} int" for c in CONFLICTING_COLUMNS
)


def row(doc_id: int | None, text: str | None) -> tuple:
    return (
        doc_id,
        text,
        None if text is None else len(text),
        *range(len(CONFLICTING_COLUMNS)),
    )


def write_corpus(spark, data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    create_local_dataframe(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    clean = [row(n, generate_text(n)) for n in range(150)] + [
        row(None, generate_text(-1, 40_000))
    ]
    toxic = [row(n, f"{generate_text(n)}\nLo grobnik mi.") for n in range(200, 250)]
    low_quality = [
        row(300, None),
        row(301, ""),
        row(302, generate_text(302).replace(" ", " ### ")),
    ]
    duplicates = [
        clean[3],
        row(400, generate_text(4)),
        row(401, generate_text(5).replace(" k", "  K")),
    ]
    pii_row, redacted_row = (
        row(500, f"{generate_text(500)} {x}")
        for x in ("ann@mail.example.com", "[EMAIL]")
    )
    labels = [(doc[0], int(doc in toxic)) for doc in clean + toxic]
    data_dir = write_corpus(
        spark, tmp_path, [*clean, *toxic, *low_quality, *duplicates, pii_row], labels
    )
    extra_rows_by_stage = [
        [*low_quality, *duplicates, pii_row],
        [*duplicates, pii_row],
        [pii_row],
        [redacted_row],
    ]

    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), extra_rows in zip(corpus_pipeline.STAGES, extra_rows_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes and to_multiset(docs) == to_multiset(
            clean + extra_rows
        ), name
    packed_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert to_multiset(packed_df.filter("piece = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )
    assert packed_df.filter(
        "crc32(ids) != ids_crc32 OR offset + length > 1024"
    ).isEmpty()


def test_keeps_clean_documents_when_all_labels_are_toxic(spark, tmp_path):
    clean = [row(n, generate_text(n)) for n in range(20)]
    toxic = [row(n, f"{generate_text(n)}\nLo grobnik mi.") for n in range(200, 250)]
    data_dir = write_corpus(
        spark, tmp_path, clean + toxic, [(doc[0], 1) for doc in toxic]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert to_multiset(
        corpus_pipeline.drop_toxic(spark, docs, data_dir).filter("doc_id < 200")
    ) == to_multiset(clean)


@pytest.mark.parametrize(
    "docs", [[], [row(1, generate_text(1))]], ids=["empty", "one document"]
)
def test_pipeline_handles_empty_and_single_document_corpora(spark, tmp_path, docs):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, [])
    ).count() == len(docs)
