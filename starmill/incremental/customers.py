"""Apply CDC records to the customer dimension as SCD Type 1 upserts or SCD Type 2 history."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, isnotnull, struct, when

from starmill.functions.text import is_not_blank
from starmill.functions.times import hour_number, time_literal
from starmill.operators import windows
from starmill.operators.as_of import as_of_join
from starmill.operators.changes import (
    DELETE,
    POSITION,
    with_null_position,
    get_unapplied_changes,
    define_position_table,
)
from starmill.operators.constraints import ConstraintViolation
from starmill.operators.joins import lookup_join, narrowed
from starmill.operators.keys import with_surrogate_key, fill_missing_surrogate_keys
from starmill.schemas import DIM_CUSTOMER, GRAIN, ID, TIME, Table
from starmill.session import run_concurrently
from starmill.sources.scratch import materialize
from starmill.sources.store import LoadTransaction, Store
from starmill.star.dimensions import CUSTOMER_ATTRIBUTES, customer_attributes
from starmill.star.sales import Sales

ACCOUNT_KEY = "customer_id"
APPLIED_CHANGES = define_position_table("dim_customer_applied_changes", ACCOUNT_KEY)
HISTORY = Table(
    "dim_customer_history",
    dict(
        customer_key="bigint",
        customer_id=ID,
        version_no="int",
        **{
            attribute: DIM_CUSTOMER.declared[attribute]
            for attribute in CUSTOMER_ATTRIBUTES
        },
        valid_from=TIME,
        valid_to=TIME,
        is_current="boolean",
    ),
    primary_key="customer_key",
    natural_key=(ACCOUNT_KEY, "version_no"),
)


def upsert_customers(store: Store, changes: DataFrame) -> None:
    """Upsert each customer's latest change (SCD Type 1), preserving existing surrogate keys.

    Deletes are ignored because existing fact rows reference the dimension members.
    """
    with store.load() as load:
        overwrite_members(load, changes)


def overwrite_members(load: LoadTransaction, changes: DataFrame) -> DataFrame:
    """Upsert customers within a load transaction; return the written ids with an ``is_new`` flag."""
    upserts = changes.filter(f"op != '{DELETE}'").select(
        ACCOUNT_KEY, *POSITION, *customer_attributes()
    )
    unapplied = get_unapplied_changes(upserts, load.read(APPLIED_CHANGES), ACCOUNT_KEY)
    latest_changes = materialize(unapplied.drop("stored"))
    existing_keys = load.read(DIM_CUSTOMER).select(ACCOUNT_KEY, "customer_key")
    keyed_changes = materialize(
        latest_changes.join(
            narrowed(existing_keys, latest_changes, ACCOUNT_KEY), ACCOUNT_KEY, "left"
        )
    )
    if not latest_changes.isEmpty():
        members = fill_missing_surrogate_keys(keyed_changes, DIM_CUSTOMER, load.notes)
        run_concurrently(
            load.spark,
            [
                partial(load.upsert, DIM_CUSTOMER, members),
                partial(load.upsert, APPLIED_CHANGES, latest_changes),
            ],
        )
    return keyed_changes.selectExpr(ACCOUNT_KEY, "customer_key IS NULL AS is_new")


def initial_states(members: DataFrame) -> DataFrame:
    """Convert dimension members to initial states, marked by a null change timestamp."""
    return with_null_position(
        members.select(ACCOUNT_KEY, struct(*CUSTOMER_ATTRIBUTES).alias("state"))
    )


def states_from_changes(changes: DataFrame) -> DataFrame:
    """Return the cleaned customer state after each change; the state is null after a delete."""
    state = when(col("op") != DELETE, struct(*customer_attributes()))
    return changes.filter(is_not_blank(ACCOUNT_KEY)).select(
        ACCOUNT_KEY, *POSITION, state.alias("state")
    )


def all_states(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Union each customer's initial state with the state after each change."""
    return initial_states(members).unionByName(states_from_changes(changes))


def build_scd2_versions(states: DataFrame) -> DataFrame:
    """Build non-overlapping SCD Type 2 versions from each customer's states.

    Only the last state per timestamp is kept, and consecutive duplicates are dropped. Each
    remaining state closes the open version and, unless it is a delete, opens a new one.
    """
    changes = states.filter("changed_at IS NOT NULL")
    with_running_aggs = partial(
        windows.with_running,
        group=[ACCOUNT_KEY],
        order=["valid_from"],
        slice_by=windows.get_slice_column_if_skewed(
            changes, ACCOUNT_KEY, hour_number("valid_from")
        ),
    )
    deduplicated = states.groupBy(
        ACCOUNT_KEY, col("changed_at").alias("valid_from")
    ).agg(expr("max(struct(change_id, state)).state AS state"))
    transitions = (
        with_running_aggs(
            deduplicated, previous=windows.max_before(struct("valid_from", "state"))
        )
        .filter("state IS DISTINCT FROM previous.state")
        .drop("previous")
    )
    opens_version = isnotnull("state")
    n_earlier = windows.sum_before(opens_version.cast("int"))
    return (
        with_running_aggs(
            transitions, n_earlier=n_earlier, valid_to=windows.min_after("valid_from")
        )
        .filter(opens_version)
        .selectExpr(
            ACCOUNT_KEY,
            "int(n_earlier + 1) AS version_no",
            "state.*",
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def write_history(
    load: LoadTransaction, members: DataFrame, changes: DataFrame
) -> None:
    """Rebuild the history table from the initial members and full CDC log, then validate it."""
    load.replace(
        HISTORY,
        with_surrogate_key(build_scd2_versions(all_states(members, changes)), HISTORY),
    )
    check_history(load.read(HISTORY))


def check_history(history: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if a customer's versions overlap or several are current."""
    windowed = windows.with_running(
        history,
        [ACCOUNT_KEY],
        ["valid_from"],
        windows.get_slice_column_if_skewed(
            history, ACCOUNT_KEY, hour_number("valid_from")
        ),
        covered_until=windows.max_before(coalesce("valid_to", time_literal(date.max))),
        n_current=windows.sum_before(col("is_current").cast("int")),
    )
    valid_from = coalesce("valid_from", time_literal(date.min))
    violation_counts = windowed.agg(
        count_if(valid_from < col("covered_until")).alias("overlapping versions"),
        expr("count_if(is_current AND n_current > 0)").alias(
            "several current versions"
        ),
    ).first()
    if violations := {
        f"{HISTORY.name} {check}": n
        for check, n in violation_counts.asDict().items()
        if n
    }:
        raise ConstraintViolation(violations)


def sales_as_of(sales: Sales, history: DataFrame) -> DataFrame:
    """Join each sale to its customer's version at purchase time and current state of residence."""
    version_columns = ("version_no", "ville", "etat")
    inputs = (
        sales.lines(*GRAIN, ACCOUNT_KEY, "purchased_at", "montant_total"),
        history.selectExpr(
            ACCOUNT_KEY, "valid_from AS purchased_at", "valid_to", *version_columns
        ),
    )
    lines, versions = run_concurrently(
        history.sparkSession, [partial(materialize, df) for df in inputs]
    )
    current = versions.filter("valid_to IS NULL").selectExpr(
        ACCOUNT_KEY, "etat AS etat_actuel"
    )
    versions = lookup_join(versions, current, ACCOUNT_KEY, "left")
    return as_of_join(lines, versions, ACCOUNT_KEY, "purchased_at").selectExpr(
        *GRAIN,
        ACCOUNT_KEY,
        *[
            f"IF(valid_to <= purchased_at, NULL, {name}) AS {name}"
            for name in version_columns
        ],
        "etat_actuel",
        "montant_total",
    )
