"""Many-to-one joins that let Spark apply automatic broadcast and skew join optimisations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from starmill.operators.bloom import build_bloom_filter
from starmill.session import fits_broadcast, union_by_name


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality. Lookup keys must be unique.

    There is no broadcast hint: Spark broadcasts the lookup table if it is under the threshold,
    and otherwise shuffles and splits skewed partitions. Skew splitting requires that both sides
    come directly from a shuffle and that nothing reuses the join's partitioning, which rules out
    a plain join to a lookup table that was just grouped by the join key. Null-safe equality
    shuffles on a different expression, so skew splitting is always available.
    """
    aliases = {key: f"_member_{key}" for key in _normalize_join_keys(on)}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def prefiltered_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti ``lookup_join``, shuffling only rows that may match.

    Both sides are read more than once, so they should be cheap to read.
    """
    bloom = (
        None
        if fits_broadcast(lookup_df)
        else build_bloom_filter(lookup_df, _normalize_join_keys(on))
    )
    if bloom is None:
        return lookup_join(df, lookup_df, on, how)
    joined = lookup_join(bloom.passed(df), lookup_df, on, how)
    return (
        union_by_name([joined, bloom.ruled_out(df)])
        if how in ("left", "anti")
        else joined
    )


def join_with_duplicate_counts(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join the distinct rows of ``df`` to ``lookup_df``, adding each row's count as ``n_copies``.

    Duplicates are counted before any shuffle, so they do not cause skew. If the lookup table is
    small enough to broadcast, unmatched rows are dropped before counting.
    """
    if fits_broadcast(lookup_df):
        df = lookup_join(df, lookup_df, on, "semi")
    return lookup_join(
        df.groupBy(*df.columns).agg(count("*").alias("n_copies")), lookup_df, on
    )


def prefiltered_join_with_duplicate_counts(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run ``join_with_duplicate_counts``, dropping most unmatched rows before the shuffle.

    ``lookup_df`` should be file-backed.
    """
    candidates = (
        df if fits_broadcast(lookup_df) else try_prefilter_by_keys(df, lookup_df, on)
    )
    return join_with_duplicate_counts(candidates, lookup_df, on)


def narrowed(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Pre-filter ``df`` to the keys in ``keys_df``, which must be unique.

    The result may include false positives, so follow it with an exact operation. Key hashes are
    compared directly if they fit under the broadcast threshold; otherwise a Bloom filter is used.
    ``df`` is shuffled only if the keys exceed the Bloom filter's capacity.
    """
    key_hash = f"xxhash64({', '.join(_normalize_join_keys(on))})"
    hashes = keys_df.selectExpr(f"{key_hash} AS _wanted")
    if not fits_broadcast(hashes) and (
        bloom := build_bloom_filter(keys_df, _normalize_join_keys(on))
    ):
        return bloom.passed(df)
    return df.join(hashes, expr(f"{key_hash} = _wanted"), "semi")


def try_prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Like ``narrowed``, but allow duplicate keys and skip filtering if there are too many keys."""
    bloom = build_bloom_filter(keys_df, _normalize_join_keys(on))
    return bloom.passed(df) if bloom else df


def left_join_stored_tables(
    batch: DataFrame, on: Sequence[str], *tables: DataFrame
) -> DataFrame:
    """Left-join a batch to much larger stored tables. Join keys must be unique in every input.

    The preserved side of an outer join cannot be broadcast, so a plain left join would shuffle a
    whole table. Semi-joining it to the batch's keys first needs only a scan, provided those keys
    are few enough to broadcast.
    """
    keys_df = batch.select(*on)
    for table in tables:
        batch = batch.join(table.join(keys_df, list(on), "semi"), list(on), "left")
    return batch


def _normalize_join_keys(on: str | Sequence[str]) -> Sequence[str]:
    return [on] if isinstance(on, str) else on
