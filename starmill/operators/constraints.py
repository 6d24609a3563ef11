"""Primary key, unique, required-column and foreign-key checks, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from starmill.schemas import Table
from starmill.session import union_by_name

PRIMARY = "primary key"
UNIQUE = "unique key"
REQUIRED = "required columns"


class ConstraintViolation(Exception):
    """Rows violate declared constraints; ``broken`` maps each constraint to its violation count."""

    def __init__(self, violations: dict[str, int]):
        self.broken = violations
        super().__init__(
            "; ".join(f"{name}: {n} violation(s)" for name, n in violations.items())
        )


@dataclass(frozen=True)
class KeyCounts:
    """Row and key counts for a single table constraint."""

    n_rows: int = 0
    n_keys: int = 0
    n_repeated: int = 0
    n_used: int = 0
    n_orphans: int = 0


Check = tuple[Table, str]
KeyCountsByCheck = dict[Check, KeyCounts]


class _KeyEntry(NamedTuple):
    """SQL expressions for the two-integer key that a row owns or references in a check."""

    check: Check
    key: tuple[str, str] = ("0", "0")
    when: str = "true"
    owned: bool = True


def collect_key_counts(
    read: Callable[[Table], DataFrame], tables: Sequence[Table]
) -> KeyCountsByCheck:
    """Count the keys of ``tables`` and their foreign key references in one aggregation.

    Each row emits its own keys and its foreign keys, so grouping by key detects both duplicates
    and orphans. Partial aggregation reduces a hot foreign key to one row per task before the
    shuffle. Natural keys are shuffled as hashes, which cannot hide a duplicate. Valid tables are
    scanned once; any sign of a duplicate or orphan triggers a second, per-key count.
    """
    entries = {
        parent: [_KeyEntry((parent, PRIMARY), (parent.primary_key, "0"))]
        for table in tables
        for parent in table.parents
    }
    entries |= {table: list(_key_entries(table)) for table in tables}
    checks = [
        (table, kind) for table in entries for kind in (PRIMARY, UNIQUE, REQUIRED)
    ]

    def stack_key_entries(table: Table) -> DataFrame:
        row_exprs = [
            f"IF({when}, {checks.index(check)}, NULL), bigint({high}), bigint({low}), {int(owned)}"
            for check, (high, low), when, owned in entries[table]
        ]
        stack_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (check_no, high, low, owned)"
        return read(table).selectExpr(stack_expr)

    entries_df = union_by_name(map(stack_key_entries, entries)).filter(
        "check_no IS NOT NULL"
    )
    counts = _bitmap_counts_if_valid(entries_df)
    if counts is None:
        counts = _counts_by_key(entries_df)
    return {
        check: counts.get(check_no, KeyCounts())
        for check_no, check in enumerate(checks)
    }


def enforce(
    read: Callable[[Table], DataFrame], tables: Sequence[Table]
) -> KeyCountsByCheck:
    """Raise ``ConstraintViolation`` unless the tables meet all their declared constraints."""
    counts = collect_key_counts(read, tables)
    violations = {}
    for table in tables:
        unique = ", ".join(table.natural_key)
        required = ", ".join(_required_columns(table))
        violations[f"{table.name} {PRIMARY} ({table.primary_key})"] = counts[
            table, PRIMARY
        ].n_repeated
        violations[f"{table.name} {UNIQUE} ({unique})"] = counts[
            table, UNIQUE
        ].n_repeated
        violations[f"{table.name} {REQUIRED} ({required})"] = counts[
            table, REQUIRED
        ].n_rows
        for parent in table.parents:
            n_orphans = counts[parent, PRIMARY].n_orphans
            violations[f"{table.name} foreign key ({parent.primary_key})"] = n_orphans
    if any(violations.values()):
        raise ConstraintViolation({name: n for name, n in violations.items() if n})
    return counts


def _bitmap_counts_if_valid(entries_df: DataFrame) -> dict[int, KeyCounts] | None:
    """Return counts per check if bitmaps rule out duplicate and orphan keys, otherwise ``None``.

    Surrogate keys are nearly dense, so up to 64 of them are packed into one shuffled row.
    """
    bit = "shiftleft(1L, int(high & 63))"
    count_rows = (
        entries_df.groupBy("check_no", shiftright("high", 6))
        .agg(
            expr("sum(owned) AS owners"),
            expr(f"bit_or(IF(owned = 1, {bit}, 0)) AS held"),
            expr(f"bit_or(IF(owned = 0, {bit}, 0)) AS mentioned"),
        )
        .groupBy("check_no")
        .agg(
            expr("sum(owners) AS n_rows"),
            expr("sum(bit_count(held)) AS n_keys"),
            expr("sum(bit_count(mentioned)) AS n_mentioned"),
            expr("sum(bit_count(mentioned & held)) AS n_used"),
        )
        .collect()
    )
    if any(
        row.n_keys != row.n_rows or row.n_used != row.n_mentioned for row in count_rows
    ):
        return None
    return {
        row.check_no: KeyCounts(row.n_rows, row.n_keys, n_used=row.n_used)
        for row in count_rows
    }


def _counts_by_key(entries_df: DataFrame) -> dict[int, KeyCounts]:
    count_rows = (
        entries_df.groupBy("check_no", "high", "low")
        .agg(expr("sum(owned) AS owners"), expr("sum(1 - owned) AS mentions"))
        .groupBy("check_no")
        .agg(
            expr("sum(owners) AS n_rows"),
            expr("count_if(owners > 0) AS n_keys"),
            expr("count_if(owners > 1) AS n_repeated"),
            expr("count_if(owners > 0 AND mentions > 0) AS n_used"),
            expr("sum(IF(owners = 0, mentions, 0)) AS n_orphans"),
        )
        .collect()
    )
    return {check_no: KeyCounts(*counts) for check_no, *counts in count_rows}


def _key_entries(table: Table) -> Iterator[_KeyEntry]:
    if table.primary_key:
        yield _KeyEntry((table, PRIMARY), (table.primary_key, "0"))
    if table.natural_key:
        columns = ", ".join(table.natural_key)
        yield _KeyEntry(
            (table, UNIQUE), (f"xxhash64(1, {columns})", f"xxhash64(2, {columns})")
        )
    if required := _required_columns(table):
        yield _KeyEntry(
            (table, REQUIRED), when=" OR ".join(f"{c} IS NULL" for c in required)
        )
    for parent in table.parents:
        key = parent.primary_key
        yield _KeyEntry(
            (parent, PRIMARY), (key, "0"), when=f"{key} IS NOT NULL", owned=False
        )


def _required_columns(table: Table) -> list[str]:
    return [
        column
        for column in (table.primary_key, *table.natural_key, *table.required)
        if column
    ]
