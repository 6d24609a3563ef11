"""Test SimHash against a bitwise majority vote and clustering against all-pairs comparison."""

from random import Random

import pytest
from xxhash import xxh64_intdigest

from starmill.llm import jobs, simhash
from starmill.session import changed_settings, create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import NO_BROADCAST_CONF, to_multiset


def fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, has_edge) -> set[frozenset]:
    components = set()
    for node in nodes:
        adjacent = {
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        }
        components = components - adjacent | {frozenset([node]).union(*adjacent)}
    return components


def compute_expected_components(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    component_ids = {}
    for component in find_connected_components(
        {fp for _, fp in doc_fingerprints}, lambda a, b: (a ^ b).bit_count() <= 3
    ):
        doc_ids = [
            doc_id
            for doc_id, fp in doc_fingerprints
            if fp in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [(doc_id, fp, component_ids[fp]) for doc_id, fp in doc_fingerprints]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    "distance, segment_bits, lane_points, pairs_per_row",
    [(3, 2, 2048, 300), (3, 2, 16, 0.01), (3, 8, 16, 300), (5, 4, 2048, 300)],
)
def test_grid_join_components_match_brute_force(
    spark, monkeypatch, distance, segment_bits, lane_points, pairs_per_row
):
    rng = Random(distance)
    fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(40)]]
    fingerprints += [fingerprints[5] ^ rng.getrandbits(9) << 20 for _ in range(150)]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), distance + rng.randint(-1, 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints_df = create_local_dataframe(
        spark,
        [(to_signed_int64(fp),) for fp in set(fingerprints)],
        "fingerprint bigint",
    )
    monkeypatch.setattr(simhash, "_PAIRS_PER_ROW", pairs_per_row)
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edges = simhash.find_spanning_edges(
            fingerprints_df, distance, segment_bits, lane_points
        ).collect()
    edge_set = {frozenset(fp % 2**64 for fp in edge) for edge in edges}
    assert find_connected_components(
        set(fingerprints), lambda a, b: {a, b} in edge_set
    ) == find_connected_components(
        set(fingerprints), lambda a, b: (a ^ b).bit_count() <= distance
    )


@pytest.fixture(scope="module")
def copied_rows():
    near_duplicates = [
        (100 + n, f"{generate_text(1, 900)} {generate_text(n, 6)}") for n in range(30)
    ]
    return [
        *EDGE_CASE_ROWS,
        (None, "no id"),
        *near_duplicates,
        *[(200 + n // 2, generate_text(2)) for n in range(30)],
    ]


def test_component_id_is_minimum_doc_id(spark, hot_from, copied_rows):
    docs = documents(
        spark, copied_rows, clashing=["fingerprint", "component_id", "place"]
    )
    hot_from(5)
    with changed_settings(spark, NO_BROADCAST_CONF):
        actual = to_multiset(simhash.near_duplicates(docs))
    assert actual == to_multiset(
        (doc_id, to_signed_int64(fp), min_id)
        for doc_id, fp, min_id in compute_expected_components(copied_rows)
    )


def test_deduplication_keeps_one_row_per_component(spark, copied_rows):
    docs = documents(
        spark, copied_rows, clashing=["fingerprint", "row", "place", "turn"]
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    expected = {
        (doc_id, fp)
        for doc_id, fp, min_id in compute_expected_components(copied_rows)
        if doc_id == min_id
    }
    assert deduped_df.columns == docs.columns
    assert to_multiset(
        (row.doc_id, fingerprint(row.text)) for row in deduped_df.collect()
    ) == to_multiset(expected)


def test_empty_input_returns_no_components(spark):
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()


def test_sample_document_components_match_brute_force(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(jobs.duplicate_groups(spark, sample_dir)) == to_multiset(
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in compute_expected_components(rows)
    )
