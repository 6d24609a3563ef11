"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def differences(
    before: DataFrame, after: DataFrame, key: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Each key of either table with its ``old`` and ``new`` row, and the ``action`` between them.

    The action is inserted, deleted, unchanged, or updated if a ``compared`` column differs.
    """

    def packed(rows: DataFrame, name: str) -> DataFrame:
        rest = ", ".join(column for column in rows.columns if column not in key)
        return rows.selectExpr(*key, f"struct({rest}) AS {name}")

    same = " AND ".join(f"old.{column} <=> new.{column}" for column in compared)
    action = f"""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                      WHEN {same} THEN 'unchanged' ELSE 'updated' END"""
    both = packed(before, "old").join(packed(after, "new"), list(key), "full")
    return both.selectExpr("*", f"{action} AS action")
