"""Maintain the SCD Type 2 customer history from the change stream."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from starmill.incremental.customers import (
    ACCOUNT_KEY,
    HISTORY,
    states_from_changes,
    build_scd2_versions,
    initial_states,
)
from starmill.operators.changes import POSITION
from starmill.operators.joins import lookup_join, narrowed
from starmill.operators.keys import with_surrogate_key, fill_missing_surrogate_keys
from starmill.schemas import ID, Table
from starmill.session import run_concurrently
from starmill.sources.scratch import materialize
from starmill.sources.store import LoadTransaction, get_target_partitions
from starmill.star.dimensions import CUSTOMER_ATTRIBUTES
from starmill.streaming.runner import StreamJob, bucket_partition_spec

# All observed states, including no-op updates, which a late-arriving change can make significant.
STATES = Table(
    "customer_states",
    dict(
        customer_id=ID,
        **POSITION,
        state=f"struct<{', '.join(f'{name}: string' for name in CUSTOMER_ATTRIBUTES)}>",
    ),
    folders=bucket_partition_spec(ACCOUNT_KEY),
)
VERSIONS = replace(HISTORY, folders=STATES.folders)


def initialize_history(load: LoadTransaction, members: DataFrame) -> None:
    """Seed the history with one open-ended current version per dimension member."""
    load.replace(STATES, initial_states(members))
    validity_exprs = ("NULL AS valid_from", "NULL AS valid_to", "true AS is_current")
    versions = load.read(STATES).selectExpr(
        ACCOUNT_KEY, "1 AS version_no", "state.*", *validity_exprs
    )
    load.replace(VERSIONS, with_surrogate_key(versions, VERSIONS))


def customer_history(changes: DataFrame) -> StreamJob:
    """Return a job that rebuilds the history of each batch's accounts from all their states.

    A version keeps its surrogate key as long as its account has a version with that ``valid_from``.
    Each batch reads only the state and version buckets that contain its accounts.
    """
    return StreamJob("customer_history", states_from_changes(changes), _merge_states)


def _merge_states(load: LoadTransaction, batch: DataFrame) -> None:
    accounts = load.append(STATES, batch).select(ACCOUNT_KEY).distinct()
    buckets = get_target_partitions(STATES, accounts)
    stored_dfs = [load.read_partitions(table, buckets) for table in (STATES, VERSIONS)]
    affected_dfs = [narrowed(df, accounts, ACCOUNT_KEY) for df in stored_dfs]
    states, old_versions = run_concurrently(
        load.spark, [partial(materialize, df) for df in affected_dfs]
    )

    lookup_key = [ACCOUNT_KEY, "valid_from"]
    merge_key = list(VERSIONS.natural_key)
    new_versions = lookup_join(
        build_scd2_versions(states),
        old_versions.select(*lookup_key, "customer_key"),
        lookup_key,
        "left",
    )
    versions = fill_missing_surrogate_keys(new_versions, VERSIONS, load.notes).join(
        old_versions.select(*merge_key), merge_key, "full"
    )
    load.upsert(VERSIONS, versions, removed="customer_key IS NULL")
