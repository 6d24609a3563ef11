"""Test nearest-neighbour search against a brute-force reference."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from starmill.llm import jobs, neighbours
from starmill.llm.stable_hashes import StableHashes
from starmill.session import create_local_dataframe
from tests.support import to_multiset


def table(spark, rows):
    rows = [(vec_id, vector, "clash", "clash") for vec_id, vector in rows]
    schema = "vec_id bigint, embedding array<double>, id string, score string"
    return create_local_dataframe(spark, rows, schema)


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            n: float(np.dot(vectors[query_id], v))
            for n, v in vectors.items()
            if n != query_id
        }
        top_k = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    return results


def recall(actual, expected) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_buckets_are_probed_in_distance_order():
    hashes = StableHashes.draw(4, 1, 3, 1.0)
    point = np.array([0.3, -0.8, 0.5])
    projections = hashes.directions[:, 0] @ point + hashes.shifts[:, 0]

    def score_perturbation(deltas):
        return sum(
            {-1: x, 0: 0, 1: 1 - x}[delta] ** 2
            for delta, x in zip(deltas, projections % 1)
        )

    slots = np.floor(projections).astype(np.int64) + sorted(
        product((-1, 0, 1), repeat=4), key=score_perturbation
    )
    assert [*hashes.probes(point[None], 20)[0, 0]] == [
        *slots[:20] @ hashes.multipliers[:, 0]
    ]


def test_small_buckets_achieve_high_recall_on_clusters_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(100, 16)).repeat(20, 0) + 0.1 * rng.normal(
        size=(2000, 16)
    )
    vectors = dict(enumerate(points * rng.uniform(0.8, 1.2, (2000, 1))))
    vectors_df = table(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    index = neighbours.build_index(vectors_df, queries_df, k=5, sample_queries=100)
    actual = neighbours.search(index, queries_df).collect()
    assert len(index.hashes.shifts) >= 8 and len(actual) == 1000
    assert recall(actual, brute_force_knn(vectors, range(0, 2000, 10), 5)) >= 0.9
    assert [r.score for r in actual] == pytest.approx(
        [vectors[r[0]] @ vectors[r[2]] for r in actual]
    )


def test_exact_search_matches_brute_force_with_tiling_ties_and_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = {
        n: [3.0, 3.0, 3.0] if n % 3 else rng.integers(1, 5, 3) * 1.0 for n in range(300)
    }
    vectors_df = table(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    index = neighbours.build_index(vectors_df, queries_df, k=4, tile_bytes=500)
    expected = brute_force_knn(vectors, range(0, 300, 5), 4)
    assert to_multiset(neighbours.exact_search(index, queries_df)) == to_multiset(
        expected
    )
    narrow_bucket_index = replace(
        index, hashes=StableHashes.draw(2, 1, 4, 0.01), n_probes=1
    )
    assert neighbours.search(narrow_bucket_index, queries_df).count() == len(expected)


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [5.0, 0.0]),
        (2, [-3.0]),
        (3, [0.0, 1.0, 7.0]),
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = neighbours.search(
        neighbours.build_index(vectors_df, vectors_df, k=20), vectors_df
    )
    padded_vectors = {1: [1, 2, 0], 2: [-3, 0, 0], 3: [0, 1, 7]}
    assert to_multiset(result_df) == to_multiset(
        brute_force_knn(padded_vectors, padded_vectors, 20)
    )


def test_empty_index_returns_no_neighbours(spark):
    index = neighbours.build_index(table(spark, []), table(spark, []), k=3)
    assert neighbours.search(index, table(spark, [(1, [1.0, 2.0])])).isEmpty()


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = jobs.read_table(spark, large_dir, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    expected = brute_force_knn(vectors, [n for n in vectors if n % 20 == 0], 20)
    actual = jobs.nearest_embeddings(spark, large_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
