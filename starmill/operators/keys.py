"""Surrogate key generation without a global counter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, lit, pmod, row_number, xxhash64

from starmill.schemas import Table

NUM_KEY_BUCKETS = 1 << 16
# Allows about four trillion rows in each of two million ranges.
KEYS_PER_RANGE = 1 << 42


def surrogate_key(table: Table, key_range: int = 0) -> Column:
    """Generate a unique positive key within ``key_range``. Rows must be unique by natural key.

    Rows are bucketed by a hash of their natural key and numbered within each bucket; bucket ``b``
    gets the offsets ``b, b + NUM_KEY_BUCKETS, b + 2 * NUM_KEY_BUCKETS, ...``. The keys depend only
    on the set of natural keys, so they are deterministic across task retries, clusters and row
    orderings. They are nearly dense for large tables.
    """
    bucket = pmod(xxhash64(*table.natural_key), lit(NUM_KEY_BUCKETS))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*table.natural_key)) - 1
    )
    return (
        row_index.cast("bigint") * NUM_KEY_BUCKETS
        + bucket
        + (key_range * KEYS_PER_RANGE + 1)
    )


def with_surrogate_key(df: DataFrame, table: Table) -> DataFrame:
    """Add surrogate keys for a full load of the table."""
    return df.withColumn(table.primary_key, surrogate_key(table))


def fill_missing_surrogate_keys(
    df: DataFrame, table: Table, metadata: dict
) -> DataFrame:
    """Assign previously unused surrogate keys to rows that have none.

    Each call allocates the next key range and records it in ``metadata``, which must be published
    with the rows. This avoids scanning the stored table for its maximum key.
    """
    key = table.primary_key
    metadata_key = f"{table.name}_key_range"
    metadata[metadata_key] = metadata.get(metadata_key, 0) + 1
    new_key = surrogate_key(table, metadata[metadata_key])
    return df.withColumn(key, coalesce(key, new_key) if key in df.columns else new_key)
