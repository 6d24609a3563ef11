"""Load the star schema from staging: dimensions first, then the fact table, then validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmill.incremental.fact_loads import WATERMARK
from starmill.operators.constraints import PRIMARY, KeyCountsByCheck, enforce
from starmill.operators.keys import with_surrogate_key
from starmill.operators.reconcile import reconcile, count_table_rows
from starmill.quality.cleaning import apply_cleaning_rules
from starmill.schemas import (
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_SALES,
    STAR,
    STG_ITEMS,
    Table,
)
from starmill.session import run_concurrently, create_local_dataframe
from starmill.sources.scratch import materialize, working_scope
from starmill.sources.staging import Staging
from starmill.sources.store import LoadTransaction, Snapshot, Store
from starmill.star import dimensions, fact
from starmill.star.calendar import build_calendar

STAR_COUNTS = Table(
    "star_load_counts",
    dict(table_name="string", n_rows="bigint", n_keys="bigint", n_used="bigint"),
)


def load_star(
    load: LoadTransaction, staging: Staging, of_orders: DataFrame | None = None
) -> None:
    """Rebuild the star schema from raw staging. A failed check raises, so nothing is published.

    Pass ``of_orders`` to skip resolving other orders. Its order IDs must be distinct and cover
    every staged line.
    """
    staging = apply_cleaning_rules(staging)
    write_dimensions(load, staging)
    write_fact_and_quarantines(load, staging, of_orders)
    check_star(load, staging)


def write_fact_and_quarantines(
    load: LoadTransaction, staging: Staging, of_orders: DataFrame | None = None
) -> None:
    """Write the fact table and all quarantine tables. The dimensions must already be written."""
    run_concurrently(
        load.spark,
        [
            partial(_write_fact_and_rejects, load, staging, of_orders),
            *[
                partial(write_dimension_rejects, load, staging, d)
                for d in dimensions.STAGING_TABLE_BY_DIMENSION
            ],
        ],
    )


def check_star(load: LoadTransaction, staging: Staging) -> None:
    """Enforce all constraints, reconcile line counts with staging, and write ``STAR_COUNTS``."""
    line_dfs = staging[STG_ITEMS], load.read(FACT_SALES), load.read(fact.FACT_REJECTS)
    key_counts, _ = run_concurrently(
        load.spark,
        [partial(enforce, load.read, STAR), partial(reconcile_lines, *line_dfs)],
    )
    table_counts = [_get_key_counts(key_counts, table) for table in STAR]
    load.replace(
        STAR_COUNTS,
        create_local_dataframe(load.spark, table_counts, STAR_COUNTS.schema),
    )


@working_scope()
def write_star(load: LoadTransaction, staging: Staging) -> None:
    """Write the seven star schema tables, without quarantine tables or validation."""
    write_dimensions(load, staging)
    lines = fact.accepted(fact.keyed_lines(staging, load))
    _write_fact(load, materialize(lines.selectExpr(*fact.LINE_COLUMNS, "purchased_at")))


def create_temp_star_store(staging: Staging) -> Store:
    """Create a scratch store with only the star schema tables, for jobs that need them as input."""
    store = Store(staging.spark)
    with store.load() as load:
        write_star(load, staging)
    return store


def build_validated_star(staging: Staging) -> Snapshot:
    """Run ``load_star`` in a new scratch store and return the validated snapshot."""
    with Store(staging.spark).load() as load:
        load_star(load, staging)
    return load


def write_dimensions(load: LoadTransaction, staging: Staging) -> None:
    """Overwrite all six dimensions concurrently."""
    run_concurrently(
        load.spark, [partial(write_dimension, load, staging, d) for d in DIMENSIONS]
    )


def write_dimension(load: LoadTransaction, staging: Staging, dimension: Table) -> None:
    """Overwrite one dimension. Surrogate keys are regenerated, so the fact table must be rebuilt."""
    if dimension is DIM_DATE:
        load.replace(DIM_DATE, build_calendar(load.spark))
    else:
        members = dimensions.MEMBER_BUILDERS[dimension](staging)
        load.replace(dimension, with_surrogate_key(members, dimension))


def write_dimension_rejects(
    load: LoadTransaction, staging: Staging, dimension: Table
) -> None:
    """Write a loaded dimension's rejected rows and, for products, counts of unparseable numbers."""
    staged = staging[dimensions.STAGING_TABLE_BY_DIMENSION[dimension]]
    quality_tables = {
        "rejects": dimensions.find_rejected_rows(staged, load.read(dimension))
    }
    if dimension is DIM_PRODUCT:
        quality_tables["unreadable_numbers"] = dimensions.count_unparseable_measures(
            staged
        )
    load.replace_all(
        {f"{dimension.name}_{suffix}": df for suffix, df in quality_tables.items()}
    )


def reconcile_lines(
    staged: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> None:
    """Fail unless the accepted and rejected line counts add up to the staged count."""
    n_staged, n_accepted, n_rejected = count_table_rows(staged, accepted, rejected)
    reconcile("lines accepted or rejected", n_staged, n_accepted + n_rejected)


def _write_fact(load: LoadTransaction, lines: DataFrame) -> None:
    """Overwrite the fact table with the materialized ``lines``.

    The latest purchase time is recorded as the watermark for incremental loads.
    """
    agg_exprs = expr("count(*) AS n_lines"), expr("string(max(purchased_at)) AS latest")
    monthly_stats = lines.groupBy(expr(fact.PURCHASE_MONTH)).agg(*agg_exprs).collect()
    fact_df = fact.assign_sales_keys_by_month(
        lines, {month: n_lines for month, n_lines, _ in monthly_stats}
    )
    load.replace(FACT_SALES, fact_df, rebalance=False)
    load.notes[WATERMARK] = max((row.latest for row in monthly_stats), default=None)


@working_scope()
def _write_fact_and_rejects(
    load: LoadTransaction, staging: Staging, of_orders: DataFrame | None
) -> None:
    """Validate each line once and write it to either the fact table or the quarantine table."""
    lines = fact.with_rejection_reason(fact.keyed_lines(staging, load, of_orders))
    classified_lines = materialize(
        lines.selectExpr(*fact.LINE_COLUMNS, "purchased_at", "n_rows", "reason")
    )

    def write_rejects() -> None:
        load.replace(
            fact.FACT_REJECTS,
            fact.find_rejected_lines(staging[STG_ITEMS], classified_lines),
        )

    write_fact = partial(_write_fact, load, classified_lines.filter("reason IS NULL"))
    run_concurrently(load.spark, [write_fact, write_rejects])


def _get_key_counts(
    key_counts: KeyCountsByCheck, table: Table
) -> tuple[str, int, int, int]:
    """Return ``(table_name, n_rows, n_keys, n_used)`` for a table.

    ``n_used`` counts referenced members for a dimension, and non-orphan rows for the fact table.
    """
    pk_counts = key_counts[table, PRIMARY]
    n_orphans = sum(key_counts[parent, PRIMARY].n_orphans for parent in table.parents)
    n_used = pk_counts.n_rows - n_orphans if table.parents else pk_counts.n_used
    return table.name, pk_counts.n_rows, pk_counts.n_keys, n_used
