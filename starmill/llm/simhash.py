"""Near-duplicate detection using a grid join on the segment popcounts of SimHash fingerprints.

Each fingerprint is split into segments, whose popcounts form the coordinates of a point. Flipping
a bit changes one coordinate by 1, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints.

Each unit step crosses one cell boundary. The boundaries are partitioned into classes, and each
grid drops a different combination of ``max_distance`` classes. Points within that distance are
separated by at most that many classes, so they share a cell in at least one grid. Within a cell,
pairs that pass the Manhattan bound are verified by exact Hamming distance. No match is missed, and
candidate pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starmill.llm.frames import to_valid_text, with_computed_columns
from starmill.operators.components import connected_components
from starmill.operators.joins import lookup_join
from starmill.operators.skew import auto_salted_join
from starmill.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Shuffling one row takes about as long as comparing this many pairs.
_PAIRS_PER_ROW = 300


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add each full text's 64-bit SimHash ``fingerprint``, a bitwise majority of shingle hashes.

    Shingles are ASCII-lowercased word n-grams, hashed with XXH64 and weighted by frequency. A text
    with fewer than ``shingle_words`` words is one shingle. Null or blank texts get fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        buffer = b"".join(_fingerprint(data.as_py(), shingle_words) for data in texts)
        return [np.frombuffer(buffer, np.int64)]

    return with_computed_columns(
        docs,
        fingerprint_batch,
        "fingerprint bigint",
        to_valid_text(text).cast("binary"),
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Documents are linked transitively when their fingerprints are within Hamming distance
    ``max_distance``, including null and empty texts. ``component_id`` is the minimum id in the
    connected component. Rows with null ids are linked too, but ``component_id`` is null only if
    the component has no other id. Duplicate rows are preserved. All other columns are ignored.
    """
    fingerprints_df = materialize(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint")
    )
    groups_df = _find_duplicate_groups(
        fingerprints_df.withColumn("place", col("doc_id")), max_distance
    )
    return auto_salted_join(fingerprints_df, groups_df, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` group, with all its columns unchanged.

    The row with the minimum id is kept. Null ids sort last, and a row hash breaks ties.
    """
    sort_key = expr(
        "struct(isnull(doc_id) AS unnamed, doc_id, xxhash64(text) AS digest)"
    )
    keyed_df = docs.select(sort_key.alias("place"), "text")
    fingerprints_df = materialize(
        with_fingerprints(keyed_df, shingle_words).drop("text")
    )
    # The lookup only needs the keys of dropped or repeated rows, usually a small fraction.
    duplicate_keys_df = materialize(
        auto_salted_join(
            fingerprints_df,
            _find_duplicate_groups(fingerprints_df, max_distance),
            "fingerprint",
            "place",
        )
        .filter("first IS NOT NULL")
        .groupBy("place")
        .agg(expr("count_if(place <=> first) AS n_first"))
        .filter("n_first != 1")
    )
    rows_df = docs.select(struct("*").alias("row"), sort_key.alias("place"))
    unique_df = lookup_join(rows_df, duplicate_keys_df, "place", "anti").select("row")
    tied_keys_df = duplicate_keys_df.filter("n_first > 1")
    if tied_keys_df.isEmpty():
        return unique_df.select("row.*")
    row_number = F.row_number().over(
        Window.partitionBy("place").orderBy(xxhash64(to_json("row")))
    )
    resolved_ties_df = (
        lookup_join(rows_df, tied_keys_df, "place", "semi")
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return unique_df.union(resolved_ties_df.select("row")).select("row.*")


def find_spanning_edges(
    points_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = 2,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each near-duplicate group of distinct ``fingerprint`` values.

    Narrower segments distinguish more fingerprints, which keeps cells small in a large corpus. A
    cell with more than ``bucket_size`` points is split into hash buckets (``lane``), and each pair
    of buckets is searched as one tile. Each tile emits a spanning forest, so it produces fewer
    edges than points regardless of density.
    """
    if (
        segment_bits not in (1, 2, 4, 8, 16)
        or not 0 <= max_distance < 64 // segment_bits
    ):
        raise ValueError(
            "A fingerprint must divide into more segments than max_distance"
        )
    grid_masks = _build_grid_masks(points_df.count(), max_distance, segment_bits)
    cells = array(
        *[xxhash64(lit(mask), col("counts").bitwiseAND(mask)) for mask in grid_masks]
    )
    counts = segment_counts("fingerprint", segment_bits).alias("counts")
    cells_df = points_df.select("fingerprint", counts).withColumn(
        "cell", explode(cells)
    )
    bucket_counts_df = cells_df.groupBy("cell").agg(
        ceil(count("*") / bucket_size).alias("n_lanes")
    )
    tiled_df = (
        lookup_join(
            cells_df,
            materialize(bucket_counts_df.filter("n_lanes > 1")),
            "cell",
            "left",
        )
        .fillna(1, "n_lanes")
        .selectExpr("*", "pmod(xxhash64(fingerprint), n_lanes) AS lane")
        .selectExpr("*", "explode(sequence(0, n_lanes - 1)) AS other")
        .filter("other != lane OR n_lanes = 1")
        .selectExpr(
            "*", "xxhash64(cell, least(lane, other), greatest(lane, other)) AS tile"
        )
    )
    return (
        tiled_df.select("tile", "counts", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(partial(_link_tiles, max_distance), "a bigint, b bigint")
    )


def segment_counts(fingerprint: str, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its unary-encoded popcount.

    Each bit indicates which side of one cell boundary the point is on, so the Manhattan distance
    between two points equals the Hamming distance between their encodings.
    """
    segment_mask = (1 << segment_bits) - 1
    unary_counts = [
        expr(
            f"((1L << bit_count({fingerprint} >>> {start} & {segment_mask})) - 1) << {start}"
        )
        for start in range(0, 64, segment_bits)
    ]
    return reduce(Column.bitwiseOR, unary_counts)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _find_duplicate_groups(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint in a multi-row group to the group's minimum ``place``, as ``first``."""
    aggregates = F.min("place").alias("first"), count("*").alias("n_rows")
    points_df = materialize(fingerprints_df.groupBy("fingerprint").agg(*aggregates))
    components_df = connected_components(
        materialize(find_spanning_edges(points_df, max_distance))
    )
    members_df = materialize(
        points_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter("component IS NOT NULL OR n_rows > 1")
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_keys_df = materialize(
        members_df.groupBy("component").agg(F.min("first").alias("first"))
    )
    groups_df = auto_salted_join(
        members_df.drop("first"), min_keys_df, "component", "fingerprint"
    )
    return materialize(groups_df.select("fingerprint", "first"))


def _build_grid_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return each grid's cell-boundary bitmask. More classes mean smaller cells but more grids."""
    n_segments = 64 // segment_bits
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(n_classes: int) -> float:
        points_per_cell = n_points * collision_prob ** (
            n_segments * (1 - max_distance / n_classes)
        )
        return comb(n_classes, max_distance) * (_PAIRS_PER_ROW + points_per_cell / 2)

    n_classes = min(range(max_distance + 1, n_segments + 1), key=estimate_cost)
    boundary_classes = np.arange(64) // segment_bits % n_classes
    return [
        int(
            np.packbits(~np.isin(boundary_classes, removed), bitorder="little").view(
                "<i8"
            )[0]
        )
        for removed in combinations(range(n_classes), max_distance)
    ]


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning-forest edges from batches sorted by tile.

    Each batch's last tile is buffered because it may continue in the next batch.
    """
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, np.stack([column.to_numpy() for column in batch.columns])]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _spanning_forest(*complete, max_distance)
    yield _spanning_forest(*pending, max_distance)


def _spanning_forest(
    tiles: np.ndarray, counts: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest by comparing rows at each ``offset``, vectorized across all tiles."""
    a = np.arange(len(tiles))
    roots = np.arange(len(tiles))
    n_following = np.searchsorted(tiles, tiles, "right") - a - 1
    for offset in range(1, n_following.max(initial=0) + 1):
        a = a[n_following[a] >= offset]
        candidates = a[_hamming_distance(counts, a, offset) <= max_distance]
        matches = candidates[
            _hamming_distance(fingerprints, candidates, offset) <= max_distance
        ]
        roots = _union_sets(roots, matches, matches + offset)
    is_edge = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"a": fingerprints[roots][is_edge], "b": fingerprints[is_edge]}
    )


def _hamming_distance(values: np.ndarray, rows: np.ndarray, offset: int) -> np.ndarray:
    return np.bitwise_count((values[rows] ^ values[rows + offset]).view(np.uint64))


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of paired rows, compressing every path to its set's minimum index."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
