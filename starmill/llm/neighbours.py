"""Approximate maximum inner product search (MIPS) using multiprobe p-stable LSH.

An extra coordinate maps all vectors onto a sphere, where maximising the inner product is the same
as minimising Euclidean distance. Each vector is assigned to one bucket per hash table. A query
probes its own bucket and the most likely nearby ones, and the candidates from all tables are
merged and ranked by exact score.

Buckets are grouped into cells, and indexed vectors and queries are shuffled by cell. No unbounded
data is broadcast, and all-pairs comparisons happen only inside matrix products. Oversized cells
are split into tiles.

Inputs have an integer ``vec_id`` and an ``embedding``. Rows are dropped if the ID is null or the
vector is null, zero, or has a null or non-finite component. Duplicate IDs keep the vector that
sorts first, and shorter vectors are zero-padded. Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    expr,
    inline,
    row_number,
    struct,
)

from starmill.llm.arrays import lengths_to_offsets
from starmill.llm.frames import bounded_sample, with_computed_columns
from starmill.llm.stable_hashes import StableHashes
from starmill.operators.joins import lookup_join
from starmill.sources.scratch import materialize

_MAX_HASHES = 48
# LSH slot width, as a multiple of the typical distance between neighbours.
_SLOT_WIDTH = 3
_BLOCK_QUERIES = 64
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``vectors`` and the LSH configuration for finding ``k`` nearest neighbours."""

    vectors: DataFrame
    n_vectors: int
    n_dims: int
    max_norm: float
    k: int
    hashes: StableHashes
    n_probes: int
    tile_rows: int
    # Fraction of true neighbours retrieved for the sampled queries.
    recall: float = 1.0


def build_index(
    df: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    n_tables: int = 8,
    n_probes: int = 64,
    sample_queries: int = 256,
    tile_bytes: int = 32 << 20,
) -> VectorIndex:
    """Build an index with the smallest buckets that still meet ``target_recall``.

    Recall is measured on at most ``sample_queries`` of the ``queries``, with ground truth from one
    full scan. Each task holds about ``tile_bytes`` of vectors from each side.

    Ties are broken by the smaller ID, so only the first ``k + 1`` rows with an identical vector can
    appear in any result. The index drops the remaining duplicates without affecting results.
    """
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    vectors = materialize(
        _prepare_vectors(df)
        .withColumn("turn", duplicate_rank)
        .filter(col("turn") <= k + 1)
    )
    n_vectors, n_dims, max_norm = vectors.selectExpr(
        "count(*)", "nvl(max(size(vector)), 1)", "nvl(max(norm), 1D)"
    ).first()
    single_bucket_hashes = StableHashes.draw(0, 1, n_dims + 1, 1.0)
    tile_rows = ceil(tile_bytes / (8 * n_dims))
    index = VectorIndex(
        vectors,
        n_vectors,
        n_dims,
        max_norm,
        k,
        single_bucket_hashes,
        n_probes,
        tile_rows,
    )

    sample = materialize(
        bounded_sample(_prepare_vectors(queries), sample_queries, "id")
    )
    ground_truth = _search(index, sample).join(
        sample.selectExpr("id AS query_id", "vector"), "query_id"
    )
    pairs = vectors.selectExpr("id AS vec_id", "vector AS found").join(
        broadcast(ground_truth), "vec_id"
    )
    pairs = pairs.select("query_id", "vector", "found").toArrow()
    return (
        _tune_hash_count(index, pairs, n_tables, target_recall) if len(pairs) else index
    )


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return the top ``k`` matches found per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact double-precision inner product, with ties broken by the smaller ID. A
    query never matches its own ID. Queries with fewer than ``k`` candidates are retried with larger
    buckets, so they return fewer only if the index is exhausted. Empty inputs return no rows.
    """
    return _search_with_fallback(index, materialize(_prepare_vectors(queries)))


def exact_search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Run ``search`` as a tiled brute-force comparison of every query with every vector."""
    return search(replace(index, hashes=index.hashes.narrowed(0)), queries)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding") if is_float32 else col("embedding").cast("array<double>")
    norm = expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)) AS norm")
    return (
        df.select(col("vec_id").cast("bigint").alias("id"), vector.alias("vector"))
        .select("*", norm)
        .filter("id IS NOT NULL AND norm > 0 AND norm < double('inf')")
        .groupBy("id")
        .agg(F.min(struct("vector", "norm")).alias("least"))
        .select("id", "least.*")
    )


def _tune_hash_count(
    index: VectorIndex, pairs: pa.Table, n_tables: int, target_recall: float
) -> VectorIndex:
    """Choose the largest hash count that meets ``target_recall`` on the ground-truth pairs."""
    _, first_indices, query_indices = np.unique(
        pairs["query_id"], return_index=True, return_inverse=True
    )
    queries = _project_to_unit_sphere(
        pairs["vector"].take(first_indices), index.n_dims, None
    )
    neighbours = _project_to_unit_sphere(pairs["found"], index.n_dims, index.max_norm)
    distance = np.quantile(
        np.linalg.norm(queries[query_indices] - neighbours, axis=1), 0.9
    )
    width = _SLOT_WIDTH * max(distance, 1e-3)
    hashes = StableHashes.draw(_MAX_HASHES, n_tables, index.n_dims + 1, width)

    def estimate_recall(n_hashes: int) -> float:
        hash_subset = hashes.narrowed(n_hashes)
        collisions = hash_subset.probes(queries, index.n_probes)[
            query_indices
        ] == hash_subset.probes(neighbours, 1)
        return float(collisions.any(axis=(1, 2)).mean())

    n_hashes = bisect_left(
        range(1, _MAX_HASHES + 1),
        True,
        key=lambda n: estimate_recall(n) < target_recall,
    )
    return replace(
        index, hashes=hashes.narrowed(n_hashes), recall=estimate_recall(n_hashes)
    )


def _search_with_fallback(index: VectorIndex, queries: DataFrame) -> DataFrame:
    matches = materialize(_search(index, queries))
    n_hashes = len(index.hashes.shifts)
    complete_ids = matches.filter(col("rank") == index.k).selectExpr("query_id AS id")
    retry_queries = materialize(queries.join(complete_ids, "id", "anti"))
    if not n_hashes or retry_queries.isEmpty():
        return matches
    fallback_index = replace(index, hashes=index.hashes.narrowed(n_hashes // 2))
    complete_matches = matches.join(
        retry_queries.selectExpr("id AS query_id"), "query_id", "anti"
    )
    return complete_matches.unionByName(
        _search_with_fallback(fallback_index, retry_queries)
    )


def _search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    row_cells = _assign_cells(index, index.vectors, index.max_norm, n_probes=1)
    query_cells = _assign_cells(index, queries, None, index.n_probes)
    all_cells = row_cells.selectExpr("cell", "true AS is_row").union(
        query_cells.selectExpr("cell", "false")
    )
    oversized_cells = materialize(
        all_cells.groupBy("cell")
        .agg(
            F.ceil(count_if("is_row") / index.tile_rows).alias("row_lanes"),
            F.ceil(count_if(~col("is_row")) / index.tile_rows).alias("query_lanes"),
        )
        .filter("greatest(row_lanes, query_lanes) > 1")
    )

    def group_by_tile(df: DataFrame, salted_side: str, replicated_side: str):
        return (
            lookup_join(df, oversized_cells, "cell", "left")
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64(id), greatest({salted_side}_lanes, 1)) AS {salted_side}_lane",
                f"explode(sequence(0L, greatest({replicated_side}_lanes, 1) - 1)) AS {replicated_side}_lane",
            )
            .groupBy("cell", "row_lane", "query_lane")
        )

    k, n_dims = index.k, index.n_dims
    candidates = (
        group_by_tile(query_cells, "query", "row")
        .cogroup(group_by_tile(row_cells, "row", "query"))
        .applyInArrow(
            lambda query_tile, row_tile: _search_tile(query_tile, row_tile, k, n_dims),
            _MATCH_SCHEMA,
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = candidates.repartition("query_id").distinct().withColumn("rank", rank)
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _assign_cells(
    index: VectorIndex, df: DataFrame, max_norm: float | None, n_probes: int
) -> DataFrame:
    """Return one row per vector and ``cell``, listing the vector's ``buckets`` in that cell."""
    hashes, n_dims = index.hashes, index.n_dims
    n_cells = max(1, ceil(index.n_vectors / index.tile_rows))

    def assign_batch(vectors: pa.Array) -> list[pa.Array]:
        points = _project_to_unit_sphere(vectors, n_dims, max_norm)
        blocks = np.array_split(points, ceil(len(points) / 1024))
        return [
            pa.concat_arrays(
                [
                    _group_buckets_by_cell(hashes.probes(b, n_probes), n_cells)
                    for b in blocks
                ]
            )
        ]

    schema = "visits array<struct<cell: bigint, buckets: array<bigint>>>"
    assigned_df = materialize(
        with_computed_columns(df.select("id", "vector"), assign_batch, schema, "vector")
    )
    return assigned_df.select("id", "vector", inline("visits"))


def _group_buckets_by_cell(buckets: np.ndarray, n_cells: int) -> pa.Array:
    n_points, n_tables, n_probes = buckets.shape
    cells = (buckets >> 32) % n_cells + n_cells * np.arange(n_tables)[:, None]
    order = np.argsort(cells, kind="stable")
    cells, buckets = (
        np.take_along_axis(values, order, -1) for values in (cells, buckets)
    )
    is_cell_start = np.diff(cells, prepend=-1) != 0
    offsets = np.append(np.flatnonzero(is_cell_start), cells.size)
    bucket_lists = pa.LargeListArray.from_arrays(offsets, buckets.ravel())
    assignments = pa.StructArray.from_arrays(
        [cells[is_cell_start], bucket_lists], ["cell", "buckets"]
    )
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(is_cell_start.sum(axis=(1, 2))), assignments
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Zero-pad or truncate to ``n_dims`` columns. Extra components would only multiply zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :n_dims]


def _project_to_unit_sphere(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int, max_norm: float | None
) -> np.ndarray:
    """Scale vectors and append a coordinate that gives them unit norm.

    Indexed vectors are divided by ``max_norm``. Queries (``max_norm=None``) are L2-normalised, so
    their extra coordinate is zero.
    """
    points = _to_matrix(vectors, n_dims)
    points /= max_norm or np.linalg.norm(points, axis=1, keepdims=True).clip(min=1e-300)
    extra_coords = np.sqrt((1 - (points**2).sum(axis=1)).clip(min=0))
    return np.column_stack([points, extra_coords])


def _search_tile(queries: pa.Table, rows: pa.Table, k: int, n_dims: int) -> pa.Table:
    """Return each query's top ``k`` rows in its probed buckets, plus any within rounding error."""
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    query_matrix = _to_matrix(queries["vector"], n_dims)
    row_matrix = _to_matrix(rows["vector"], n_dims)
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.abs(row_matrix).max(initial=0)
        * n_dims**0.5
    )
    top_scores = np.full((len(query_matrix), k), -np.inf)
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_indices, row_indices in _match_buckets(queries, rows):
        bucket_matrix = row_matrix[row_indices].T
        for block in np.array_split(
            query_indices, ceil(len(query_indices) / _BLOCK_QUERIES)
        ):
            scores = query_matrix[block] @ bucket_matrix
            scores[query_ids[block, None] == row_ids[row_indices]] = -np.inf
            top_scores[block] = np.partition(
                np.hstack([top_scores[block], scores]), -k
            )[:, -k:]
            q, r = np.nonzero(
                scores > (top_scores[block, 0] - tolerance[block])[:, None]
            )
            candidates.append((block[q], row_indices[r], scores[q, r]))
    q, r, scores = map(np.concatenate, zip(*candidates))
    above_cutoff = scores > top_scores[q, 0] - tolerance[q]
    q, r = q[above_cutoff], r[above_cutoff]
    # Sum in a fixed order so a pair's score is identical across hash tables and machines.
    exact_scores = sum(
        query_matrix[q, dim] * row_matrix[r, dim] for dim in range(n_dims)
    )
    return pa.table(
        {"query_id": query_ids[q], "vec_id": row_ids[r], "score": exact_scores}
    )


def _match_buckets(
    queries: pa.Table, rows: pa.Table
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the query indices and row indices for each bucket present on both sides."""

    def group_by_bucket(table: pa.Table) -> dict[int, np.ndarray]:
        buckets = pc.list_flatten(table["buckets"]).to_numpy()
        parent_indices = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["buckets"])
        )
        order = np.argsort(buckets)
        bucket_ids, starts = np.unique(buckets[order], return_index=True)
        return dict(
            zip(bucket_ids.tolist(), np.split(parent_indices[order], starts[1:]))
        )

    query_groups = group_by_bucket(queries)
    row_groups = group_by_bucket(rows)
    return [
        (query_groups[bucket], row_groups[bucket])
        for bucket in query_groups
        if bucket in row_groups
    ]
