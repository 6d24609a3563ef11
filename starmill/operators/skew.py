"""Hot key detection and salted joins for skewed data.

Adaptive query execution detects skew by compressed size, so it misses hot keys whose rows
compress well, such as a large group of duplicates. This module detects skew by row count instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from starmill.operators.reconcile import count_table_rows
from starmill.session import fits_broadcast, get_shuffle_partitions, union_by_name

# A key is hot once its row count reaches this fraction of an average partition...
HOT_SHARE = 0.5
# ...unless it has so few rows that splitting them would cost more than it saves.
MAX_WHOLE_GROUP = 100_000
_HOT_KEY_SAMPLE_ROWS = 100

# Maps each column with hot keys to (salt count, key hashes) pairs.
HotKeys = Mapping[str, Sequence[tuple[int, Sequence[int]]]]


def hot_keys(*tables: DataFrame) -> HotKeys:
    """Find the hot keys in each column of ``tables`` and the number of salts they need.

    Regardless of table size, a column has at most about two hot keys and a dozen salts per shuffle
    partition. They are estimated from a sample of 200 rows per partition, and affect only how
    work is distributed, never the result.
    """
    n_partitions = get_shuffle_partitions(tables[0].sparkSession)
    salt_count_dfs = []
    for df, n_rows in zip(tables, count_table_rows(*tables)):
        threshold = max(MAX_WHOLE_GROUP, HOT_SHARE * n_rows / n_partitions)
        if n_rows >= threshold:
            salt_count_dfs.append(_compute_hot_key_salt_counts(df, threshold))
    hot_key_map: dict[str, list] = {}
    if salt_count_dfs:
        hashes_by_salt_count = (
            union_by_name(salt_count_dfs)
            .groupBy("column", "n_salts")
            .agg(collect_set("hash"))
        )
        for column, n_salts, hashes in sorted(
            hashes_by_salt_count.collect(), reverse=True
        ):
            hot_key_map.setdefault(column, []).append((n_salts, sorted(hashes)))
    return hot_key_map


def _compute_hot_key_salt_counts(df: DataFrame, threshold: float) -> DataFrame:
    """Estimate a power-of-two salt count per hot key, for at most ``threshold / 2`` rows per salt."""
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / threshold)
    hashes = [xxhash64(column).alias(column) for column in df.columns]
    return (
        df.sample(fraction, seed=0)
        .unpivot([], hashes, "column", "hash")
        .groupBy("column", "hash")
        .agg((count("*") / (fraction * threshold)).alias("load"))
        .filter("load >= 1")
        .selectExpr("column", "hash", "shiftleft(2, int(ceil(log2(load)))) AS n_salts")
    )


def salt_count_expr(key: str, hot_key_map: HotKeys) -> Column:
    """Return the salt count for each row's key. Non-hot keys get 1 after a single set lookup."""

    def key_hash_in(hashes: Sequence[int]) -> Column:
        return expr(
            f"xxhash64({key}) IN ({', '.join(f'{value}L' for value in hashes)})"
        )

    if key not in hot_key_map:
        return lit(1)
    non_hot_case = when(
        ~key_hash_in([value for _, hashes in hot_key_map[key] for value in hashes]), 1
    )
    return reduce(
        lambda acc, group: acc.when(key_hash_in(group[1]), group[0]),
        hot_key_map[key],
        non_hot_case,
    )


def replicate_with_salts(
    lookup_df: DataFrame, key: str, hot_key_map: HotKeys
) -> DataFrame:
    """Replicate each lookup row once per ``_salt`` of its key, for use in a shuffle join.

    Spark's size estimate ignores the replication, so the merge hint prevents a broadcast.
    """
    salts = explode(sequence(lit(0), salt_count_expr(key, hot_key_map) - 1))
    return lookup_df.withColumn("_salt", salts).hint("merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_key_map: HotKeys,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join a large ``df`` to ``lookup_df``, which has one or a few rows per key.

    Rows with a hot key are distributed across its salts, and its lookup rows are replicated to
    each. The salt hashes the ``spread_by`` columns and, to separate duplicate rows, the source
    partition ID; a retried task assigns the same salts. Falls back to a plain join if no key is
    hot, or if ``lookup_df`` is small enough to broadcast, since ``df`` is then not shuffled.
    """
    if key not in hot_key_map or fits_broadcast(lookup_df):
        return df.join(lookup_df, key, "left")
    salt = pmod(
        F.hash(*spread_by, spark_partition_id()), salt_count_expr(key, hot_key_map)
    )
    replicated_df = replicate_with_salts(lookup_df, key, hot_key_map)
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [key, "_salt"], "left")
        .drop("_salt")
    )


def auto_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, *spread_by: str
) -> DataFrame:
    """Detect hot keys and run ``salted_join``. Use when the key column is cheap to scan."""
    hot_key_map = {} if fits_broadcast(lookup_df) else hot_keys(df.select(key))
    return salted_join(df, lookup_df, key, hot_key_map, spread_by)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, hot_key_map: HotKeys
) -> DataFrame:
    """Inner-join distinct rows where either or both sides may be skewed on the join key.

    Each hot key's cross product is split into a square grid of tiles, and each input row is
    replicated across one row or column of that grid.
    """
    if key not in hot_key_map:
        return left.join(right, key)
    grid_size = ceil(sqrt(salt_count_expr(key, hot_key_map)))

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        df = df.withColumn(hashed_axis, pmod(F.hash(*df.columns), grid_size))
        return df.withColumn(
            replicated_axis, explode(sequence(lit(0), grid_size - 1))
        ).hint("merge")

    tile_cols = "_row", "_column"
    return (
        assign_tiles(left, *tile_cols)
        .join(assign_tiles(right, *tile_cols[::-1]), [key, *tile_cols])
        .drop(*tile_cols)
    )
