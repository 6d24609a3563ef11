"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from starmill.functions.numbers import integer_divide
from starmill.operators.joins import lookup_join
from starmill.sources.scratch import materialize

Position = Callable[[Column], Column]
MAX_SORTED_ROWS = 100_000


def quantile_position(numerator: int, denominator: int) -> Position:
    """Return a function mapping group size to the rank ``ceil(size * numerator / denominator)``."""
    return lambda size: integer_divide(
        size * numerator + (denominator - 1), denominator
    )


def compute_order_statistics(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    bins: Sequence[Column],
    **positions: Position,
) -> DataFrame:
    """Return the values at the given 1-based positions of each group's sorted non-null values.

    ``bins`` are progressively finer, order-preserving bins of the value. A histogram locates the
    bin containing each position, and large bins are refined by the next histogram. Only the
    distinct values in the final bins are sorted, so no task holds a whole group, unlike with
    Spark's exact ``percentile``. ``df`` is read several times and should be materialised.
    """
    df = df.filter(isnotnull(value_col)).select(*group, value_col)
    partition_cols = list(group)
    for depth, bin_expr in enumerate(bins, start=1):
        bin_col = f"_bin{depth}"
        df = df.withColumn(bin_col, bin_expr)
        counts = _build_histogram(df.drop(value_col), partition_cols, bin_col)
        if depth == 1:
            size = F.sum("_n").over(Window.partitionBy(*group))
            counts = counts.withColumns(
                {name: position_fn(size) for name, position_fn in positions.items()}
            )
        partition_cols.append(bin_col)
        target_bins = materialize(
            counts.filter(" OR ".join(map(_bin_contains_position, positions)))
        )
        bin_offsets = target_bins.selectExpr(
            *partition_cols, *[f"{name} - _before AS {name}" for name in positions]
        )
        df = lookup_join(df.drop(*positions), bin_offsets, partition_cols)
        if (
            depth == len(bins)
            or target_bins.filter(f"_n > {MAX_SORTED_ROWS}").isEmpty()
        ):
            break
    agg_exprs = [
        expr(f"max(IF({_bin_contains_position(name)}, {value_col}, NULL)) AS {name}")
        for name in positions
    ]
    return (
        _build_histogram(df, partition_cols, value_col).groupBy(*group).agg(*agg_exprs)
    )


def _build_histogram(
    df: DataFrame, partition_cols: Sequence[str], bin_col: str
) -> DataFrame:
    """Count the rows in each bin (``_n``) and in its partition's preceding bins (``_before``)."""
    cumulative_count = F.sum("_n").over(
        Window.partitionBy(*partition_cols).orderBy(bin_col)
    )
    counts = df.groupBy(*df.columns).agg(count("*").alias("_n"))
    return counts.withColumn("_before", cumulative_count - col("_n"))


def _bin_contains_position(position: str) -> str:
    return f"({position} > _before AND {position} <= _before + _n)"
