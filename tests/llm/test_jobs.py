"""Every job on whole tables that are awkward or empty. Their content is made up for the test."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from starmill.llm import jobs
from starmill.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from tests.support import to_multiset

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
TEXTS = [
    *EDGE_CASE_ROWS,
    (-(2**63), generate_text(1)),
    (2**63 - 1, generate_text(1)),
    *[(20, generate_text(2))] * 2,
]
URLS = [None, "", "https://a.example/1", "https://a.example/2", "no address\r\n"]
VECTORS = [
    None,
    [],
    [0, 0],
    [1, None],
    [float("nan"), 1],
    [float("inf"), 1],
    [1, 2],
    [2, 1],
    [3],
]
EDGE_CASE_TABLES = {
    "documents": [(doc_id, text, None, None, None) for doc_id, text in TEXTS],
    "labels": [
        (None, None, 1),
        (3, 1, None),
        (4, 0, 1),
        (4, 0, 0),
        (5, None, 0),
        (8, 1, 1),
    ]
    * 2,
    "pages": [
        (page_id, URLS[i % len(URLS)], text) for i, (page_id, text) in enumerate(TEXTS)
    ],
    "embeddings": [(20 * n, vector) for n, vector in enumerate(VECTORS)] * 2
    + [(None, [1, 1])],
}
# Names that collide with the operators' output and intermediate columns, including case variants.
CONFLICTING_COLUMNS = (
    "Score predicted kept failures n_words fingerprint component_id held_out ids decoded spans "
    "length offset sequence_id row doc place first address lines neighbours payload digest id rank"
).split()
EXPECTED_ROW_COUNTS = {
    jobs.archived_pages: len(TEXTS),
    jobs.likelihoods: len(TEXTS),
    jobs.nearest_embeddings: 3 * 2,
    jobs.quality_verdicts: len(TEXTS),
    jobs.packed_pieces: len(TEXTS),
    jobs.personal_data: len(TEXTS),
    jobs.main_texts: len(TEXTS),
    jobs.toxicity_scores: len(TEXTS),
    jobs.duplicate_groups: len(TEXTS),
    jobs.token_round_trips: len(TEXTS),
    corpus_pipeline.run: 3,
}


def write_tables(spark, data_dir, tables: dict, extra_columns=()) -> str:
    for name, schema in SCHEMAS.items():
        df = create_local_dataframe(spark, tables.get(name, []), schema).coalesce(2)
        df = df.select("*", *[lit("clash").alias(column) for column in extra_columns])
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("plain"), EDGE_CASE_TABLES)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("crowded"),
        EDGE_CASE_TABLES,
        [*CONFLICTING_COLUMNS, "a.b c"],
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS)
def test_job_handles_edge_case_rows_and_ignores_extra_columns(
    spark, plain, crowded, job
):
    def collect_rounded_results(data_dir: str):
        df = job(spark, data_dir)
        rounded_columns = {
            name: F.round(name, 4) for name, dtype in df.dtypes if dtype == "double"
        }
        return df.withColumns(rounded_columns).collect()

    rows = collect_rounded_results(plain)
    assert (
        sum(not row.asDict().get("piece") for row in rows) == EXPECTED_ROW_COUNTS[job]
    )
    assert to_multiset(collect_rounded_results(crowded)) == to_multiset(rows)


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS)
def test_job_returns_no_rows_for_empty_tables(spark, empty, job):
    assert job(spark, empty).collect() == []
