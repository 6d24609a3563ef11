"""Run Arrow kernels over DataFrames and sample rows for model training.

A *kernel* takes one Arrow array per input column and returns one array, or a value convertible
to one, per output column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Kernel memory scales with input size, so this limit and the largest row bound worker memory.
BATCH_BYTES = 8 << 20
# Approximate sub-batch size for kernels that allocate several numbers per word.
PART_BYTES = 2 << 20

Kernel = Callable[..., Sequence]


def to_valid_text(column: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already set."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, str(BATCH_BYTES)))


def with_computed_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column | str,
    in_parts: bool = False,
) -> DataFrame:
    """Add the columns computed by ``kernel``, replacing existing columns with the same names.

    The outputs are unpacked by a generator expression, so the kernel runs once however often
    downstream filters and projections use them, and filters on other columns are still pushed down.
    With ``in_parts``, the kernel receives sub-batches of about ``PART_BYTES``, split between rows.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def compute(*arrays: pa.Array) -> pa.Array:
        parts = _parts(arrays) if in_parts else [arrays]
        return pa.concat_arrays(
            [_as_batch(kernel(*p), output_schema).to_struct_array() for p in parts]
        )

    computed = arrow_udf(compute, schema)(*inputs)
    temp_names = [
        f"{name}_{max(map(len, df.columns)) * '_'}" for name in output_schema.names
    ]
    return (
        df.select("*", inline(F.array(computed)).alias(*temp_names))
        .drop(*output_schema.names)
        .withColumnsRenamed(dict(zip(temp_names, output_schema.names)))
    )


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch of ``df``. It may return any number of rows."""
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_as_batch(kernel(*batch.columns), output_schema) for batch in batches)

    return df.mapInArrow(compute, schema)


def _parts(arrays: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    n_rows = len(arrays[0])
    n_bytes = sum(array.nbytes for array in arrays)
    step = max(1, n_rows * PART_BYTES // max(n_bytes, 1))
    return (
        [array.slice(start, step) for array in arrays]
        for start in range(0, n_rows, step)
    )


def _as_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(arrow_type)
            if isinstance(column, pa.Array)
            else pa.array(column, arrow_type)
        )
        for column, arrow_type in zip(columns, schema.types, strict=True)
    ]
    # Arrow's pool would otherwise retain the kernel's scratch memory in every worker on an executor.
    pa.default_memory_pool().release_unused()
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def unwrap_struct(
    df: DataFrame, struct_col: str, new_fields: Mapping[str, Column]
) -> DataFrame:
    """Flatten the struct that wraps the caller's columns, adding or overwriting ``new_fields``."""
    merged = reduce(
        lambda acc, field: acc.withField(*field), new_fields.items(), col(struct_col)
    )
    return df.select(merged.alias(struct_col)).select(f"{struct_col}.*")


def bounded_sample(
    df: DataFrame, limit: int, key: str, n_rows: int | None = None
) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest ``key`` hashes, regardless of partitioning.

    Rows are prefiltered by hash so that each task emits only its share of the sample.
    Pass ``n_rows``, if known, to avoid a count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    key_hash = xxhash64(key)
    if n_rows > 2 * limit:
        df = df.where(key_hash / 2.0**64 + 0.5 < 2 * limit / n_rows)
    return df.orderBy(key_hash, *df.columns).limit(limit)
