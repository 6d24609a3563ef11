"""Running aggregates over groups that are too large for one task.

A plain window sends each group to a single task. Here a group is split into consecutive slices:
one window runs within each slice, a second runs over one summary row per slice, and the two
results are combined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from starmill.operators.skew import hot_keys
from starmill.sources.scratch import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the rows strictly before, or strictly after, the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = asc

    def over(self, partition_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(self.direction, order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a running sum over all preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda within_slice, carry: zeroifnull(within_slice) + zeroifnull(carry),
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Define a running maximum over all preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Define a running minimum over all following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, least, desc)


def get_slice_column_if_skewed(
    rows: DataFrame, group: str, slice_by: Column
) -> Column | None:
    """Return ``slice_by`` if any group is too large for a single task, otherwise ``None``.

    Checking for skew is much cheaper than slicing groups unnecessarily.
    """
    return slice_by if hot_keys(rows.select(group)) else None


def with_running(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    slice_by: Column | None,
    **running: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per ``group``, in ascending ``order``.

    ``slice_by`` must be non-decreasing in that order, and neither it nor the group may be null.
    Choose it so that both the rows per slice and the slices per group fit in one task, such as
    the day of a timestamp. Pass ``None`` to skip slicing when groups are known to be small.
    """

    def build_running_column(
        partition_cols: Sequence[str], name: str, carry: Column
    ) -> Column:
        spec = running[name]
        within_slice = spec.aggregate(spec.value).over(spec.over(partition_cols, order))
        return spec.combine(within_slice, carry).alias(name)

    if slice_by is None:
        return rows.select(
            "*", *[build_running_column(group, name, lit(None)) for name in running]
        )

    sliced_df = rows.withColumn(SLICE, slice_by)
    slice_keys = [*group, SLICE]
    carry_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            *[spec.aggregate(spec.value).alias(name) for name, spec in running.items()]
        )
        .select(
            *slice_keys,
            *[
                spec.aggregate(name)
                .over(spec.over(group, [SLICE]))
                .alias(f"_carried_{name}")
                for name, spec in running.items()
            ],
        )
        .filter(" OR ".join(f"_carried_{name} IS NOT NULL" for name in running))
    )
    return sliced_df.join(carry_df, slice_keys, "left").select(
        *rows.columns,
        *[
            build_running_column(slice_keys, name, col(f"_carried_{name}"))
            for name in running
        ],
    )


def with_range_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``SLICE`` column by range partitioning on ``order``, for data with no natural slice key.

    The range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(SLICE, spark_partition_id())
    )
