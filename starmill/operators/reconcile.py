"""Reconciliation of control totals, which must match before a load is published."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.session import union_by_name


class ReconciliationError(Exception):
    """Row counts or monetary totals differ between two pipeline steps."""


def reconcile(check_name: str, expected: object, actual: object) -> None:
    """Raise ``ReconciliationError`` if the actual value differs from the expected value."""
    if expected != actual:
        raise ReconciliationError(f"{check_name}: expected {expected}, found {actual}")


def count_table_rows(*tables: DataFrame) -> list[int]:
    """Return the row count of each table, computed in a single query."""
    tagged_df = union_by_name(
        df.selectExpr(f"{i} AS table_no") for i, df in enumerate(tables)
    )
    counts = dict(tagged_df.groupBy("table_no").count().collect())
    return [counts.get(i, 0) for i in range(len(tables))]
