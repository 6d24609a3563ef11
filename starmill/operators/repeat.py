"""Row replication based on a count column."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column.

    Large counts are first split into chunks and repartitioned across the cluster.
    """
    columns = [column for column in df.columns if column != count_col]
    return (
        df.filter(f"{count_col} > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, {count_col} - 1, {chunk}L)) AS _emitted"
        )
        .repartition(*columns, "_emitted")
        .selectExpr(
            *columns, f"explode(sequence(1L, least({count_col} - _emitted, {chunk})))"
        )
        .selectExpr(*columns)
    )
