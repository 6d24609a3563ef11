"""Update the stored fact table in place, preserving its grain and surrogate keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from starmill.operators.constraints import ConstraintViolation, enforce
from starmill.operators.joins import narrowed, prefiltered_lookup_join
from starmill.operators.keys import fill_missing_surrogate_keys
from starmill.schemas import FACT_SALES, GRAIN
from starmill.sources.scratch import materialize
from starmill.sources.store import LoadTransaction
from starmill.star.fact import LINE_COLUMNS, PURCHASE_MONTH


class DuplicateLoad(ConstraintViolation):
    """Raised when order lines to append are already stored or are duplicated within the batch."""

    def __init__(self, n_conflicts: int, example_key: tuple):
        self.n_conflicts = n_conflicts
        super().__init__(
            {
                f"{FACT_SALES.name} unique key {GRAIN}, such as {example_key}": n_conflicts
            }
        )


def with_sales_keys(
    load: LoadTransaction, lines: DataFrame, replaced_rows: DataFrame | None = None
) -> DataFrame:
    """Build fact rows from valid lines, reusing the surrogate keys of matching ``replaced_rows``.

    If ``replaced_rows`` is given, ``lines`` may be scanned twice, so it should be file-backed.
    """
    lines = lines.selectExpr(*LINE_COLUMNS)
    if replaced_rows is not None:
        lines = prefiltered_lookup_join(
            lines, replaced_rows.select(*GRAIN, "sales_key"), GRAIN, "left"
        )
    return fill_missing_surrogate_keys(lines, FACT_SALES, load.notes)


def get_stored_order_lines(load: LoadTransaction, orders: DataFrame) -> DataFrame:
    """Return the grain, date and surrogate keys of the stored lines of the given distinct orders."""
    keys = load.read(FACT_SALES).select(*GRAIN, "date_key", "sales_key")
    return materialize(
        prefiltered_lookup_join(keys, orders.select("order_id"), "order_id", "semi")
    )


def exclude_lines(lines: DataFrame, excluded_lines: DataFrame) -> DataFrame:
    """Anti-join ``lines`` against ``excluded_lines`` on the fact table's grain."""
    return prefiltered_lookup_join(lines, excluded_lines.select(*GRAIN), GRAIN, "anti")


def get_purchase_months(fact_rows: DataFrame) -> list[int]:
    """Collect the distinct purchase months. The calendar limits the result to a few dozen."""
    return [
        month for (month,) in fact_rows.selectExpr(PURCHASE_MONTH).distinct().collect()
    ]


def append_lines(load: LoadTransaction, lines: DataFrame) -> None:
    """Append valid lines, or raise ``DuplicateLoad`` before writing if they violate the grain."""
    incoming_keys = lines.select(*GRAIN)
    existing_keys = (
        load.read(FACT_SALES).select(*GRAIN).join(incoming_keys, list(GRAIN), "semi")
    )
    n_conflicts, example_key = (
        incoming_keys.unionByName(existing_keys)
        .groupBy(*GRAIN)
        .count()
        .filter("count > 1")
        .agg(count("*"), F.min(struct(*GRAIN)))
        .first()
    )
    if n_conflicts:
        raise DuplicateLoad(n_conflicts, tuple(example_key))
    load.append(FACT_SALES, with_sales_keys(load, lines))


def replace_lines(
    load: LoadTransaction, stale_rows: DataFrame, new_rows: DataFrame
) -> None:
    """Delete ``stale_rows`` and insert ``new_rows``, rewriting only month partitions with deletes.

    The write skips rebalancing: retained rows are copied from file to file, and new rows are
    written from the partitions in which their surrogate keys were assigned.
    """
    months = get_purchase_months(stale_rows)
    retained_rows = exclude_lines(load.read_partitions(FACT_SALES, months), stale_rows)
    load.append(
        FACT_SALES,
        retained_rows.unionByName(new_rows),
        replacing=months,
        rebalance=False,
    )


def check_fact(
    load: LoadTransaction, orders: DataFrame, foreign_keys: bool = True
) -> None:
    """Enforce the fact table's constraints on all stored rows of the given distinct orders.

    New surrogate keys are allocated from a separate range, so they cannot collide with other rows.
    """
    fact_rows = narrowed(load.read(FACT_SALES), orders, "order_id")
    fact_table = FACT_SALES if foreign_keys else replace(FACT_SALES, parents=())
    enforce(
        lambda table: fact_rows if table is fact_table else load.read(table),
        [fact_table],
    )
