"""Change data capture (CDC) helpers for late, duplicate and out-of-order events.

Changes are ordered by position: ``changed_at``, then ``change_id``. Precedence depends only on
position, so the result is independent of how the log is batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from starmill.functions.text import is_not_blank
from starmill.operators.joins import left_join_stored_tables
from starmill.schemas import ID, TIME, Table

POSITION = dict(changed_at=TIME, change_id="bigint")
INSERT, UPDATE, DELETE = "I", "U", "D"


def define_position_table(name: str, key: str) -> Table:
    """Define a table that tracks a consumer's last applied change position for each key."""
    return Table(name, {key: ID, **POSITION}, natural_key=(key,))


def with_null_position(df: DataFrame) -> DataFrame:
    """Add null position columns, which sort before every change."""
    return df.selectExpr(
        "*", *[f"CAST(NULL AS {dtype}) AS {c}" for c, dtype in POSITION.items()]
    )


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each non-blank key."""
    value_cols = [
        column for column in changes.columns if column not in (key, *POSITION)
    ]
    return (
        changes.filter(is_not_blank(key))
        .groupBy(key)
        .agg(F.max(struct(*POSITION, *value_cols)).alias("latest"))
        .selectExpr(key, "latest.*")
    )


def get_unapplied_changes(
    changes: DataFrame, applied: DataFrame, key: str
) -> DataFrame:
    """Return the latest change for each key if it is newer than the position in ``applied``.

    The key's row in ``applied``, if any, is included as the ``stored`` struct column.
    """
    position = f"struct({', '.join(POSITION)})"
    stored = applied.selectExpr(key, f"{position} AS _applied", "struct(*) AS stored")
    return (
        left_join_stored_tables(get_latest_changes(changes, key), [key], stored)
        .filter(f"_applied IS NULL OR {position} > _applied")
        .drop("_applied")
    )
