"""Ingest CSV files into staging, with every record either loaded or quarantined."""

from __future__ import annotations

import warnings
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, isnotnull, isnull

from starmill.operators.joins import lookup_join
from starmill.operators.reconcile import (
    ReconciliationError,
    reconcile,
    count_table_rows,
)
from starmill.schemas import DATASETS, Table
from starmill.session import run_concurrently, create_local_dataframe, union_by_name
from starmill.sources.delimited import BAD_NUMBER, BAD_WIDTH, run_on_records
from starmill.sources.landing import LandingZone, is_continuation
from starmill.sources.scratch import materialize
from starmill.sources.store import LoadTransaction

LOAD_COUNTS = Table(
    "staging_load_counts",
    dict(
        dataset="string",
        n_files="bigint",
        n_records="bigint",
        n_loaded="bigint",
        n_rejected="bigint",
    ),
)
UNREAD_FILES = Table("unread_files", dict(file_name="string", reason="string"))
_REJECTED_RECORD_COLUMNS = dict(file_name="string", reason="string", record="string")
QUARANTINE_TABLES = {
    dataset: Table(f"{table.name}_rejects", _REJECTED_RECORD_COLUMNS)
    for dataset, table in DATASETS.items()
}


def land_dataset(load: LoadTransaction, landing: LandingZone, dataset: str) -> int:
    """Overwrite a dataset's staging and quarantine tables and count its records in one pass."""
    table = DATASETS[dataset]

    def write_records(records: DataFrame) -> int:
        observation = Observation()
        records = records.selectExpr(
            *table.columns,
            "IF(reason IS NULL, NULL, file_name) AS file_name",
            "reason",
            "record",
        ).observe(observation, count("*").alias("n_records"))
        load.route(
            records,
            {table: isnull("reason"), QUARANTINE_TABLES[dataset]: isnotnull("reason")},
        )
        return observation.get["n_records"]

    return run_on_records(landing, dataset, write_records)


def report_unread_files(
    load: LoadTransaction, landing: LandingZone, strict: bool = False
) -> None:
    """Record and warn about CSV files that no dataset reads, or raise if ``strict`` is set."""
    if unread := landing.unread_files():
        message = (
            f"{len(unread)} CSV file(s) are not read, such as {': '.join(unread[0])}"
        )
        if strict:
            raise ReconciliationError(message)
        warnings.warn(
            f"{message}. The table {UNREAD_FILES.name} lists them.", stacklevel=2
        )
        load.replace(
            UNREAD_FILES,
            create_local_dataframe(load.spark, unread, UNREAD_FILES.schema),
        )


def ingest_all_datasets(load: LoadTransaction, landing: LandingZone) -> None:
    """Overwrite all eight staging tables, and fail if the record counts do not reconcile."""

    def count_files() -> dict[str, int]:
        file_count = count_distinct("file_name")
        return dict(landing.files().groupBy("dataset").agg(file_count).collect())

    ingest_actions = [
        partial(land_dataset, load, landing, dataset) for dataset in DATASETS
    ]
    n_files, *n_records = run_concurrently(load.spark, [count_files, *ingest_actions])
    output_tables = [*DATASETS.values(), *QUARANTINE_TABLES.values()]
    n_rows = dict(
        zip(
            output_tables, count_table_rows(*map(load.read, output_tables)), strict=True
        )
    )
    counts = []
    for dataset, n_read in zip(DATASETS, n_records, strict=True):
        n_loaded = n_rows[DATASETS[dataset]]
        n_rejected = n_rows[QUARANTINE_TABLES[dataset]]
        reconcile(f"{dataset} records", n_read, n_loaded + n_rejected)
        counts.append((dataset, n_files.get(dataset, 0), n_read, n_loaded, n_rejected))
    load.replace(
        LOAD_COUNTS, create_local_dataframe(load.spark, counts, LOAD_COUNTS.schema)
    )


def audit_files(landing: LandingZone) -> DataFrame:
    """Count the lines, records and validation outcomes in each source file."""

    def count_outcomes(dataset: str, records: DataFrame) -> DataFrame:
        outcomes = records.withColumn("outcome", expr("coalesce(reason, 'loaded')"))
        return materialize(
            union_by_name([landing.lines(dataset), outcomes])
            .groupBy("file_path", "file_name", "outcome", "multiline")
            .agg(count("*").alias("n"))
        )

    return (
        landing.over_datasets(
            lambda name: run_on_records(landing, name, partial(count_outcomes, name))
        )
        .withColumn("n_added", is_continuation().cast("int"))
        .groupBy("dataset", "file_name")
        .agg(
            expr("sum(IF(outcome IS NULL, n - n_added, 0)) AS n_lines"),
            expr("sum(IF(outcome IS NOT NULL, n, 0)) AS n_records"),
            expr("sum(IF(multiline, n, 0)) AS n_multiline"),
            expr(f"sum(IF(outcome = '{BAD_WIDTH}', n, 0)) AS n_bad_width"),
            expr(f"sum(IF(outcome = '{BAD_NUMBER}', n, 0)) AS n_bad_number"),
            expr("sum(IF(outcome = 'loaded', n, 0)) AS n_loaded"),
        )
    )


def find_redeliveries(landing: LandingZone) -> DataFrame:
    """Count each file's valid records that duplicate an earlier file's, grouped by original file.

    Files are ordered by name. Records are compared by value, regardless of quoting.
    """

    def count_digests(dataset: str, records: DataFrame) -> DataFrame:
        digest = f"unhex(sha1(to_json(struct({', '.join(DATASETS[dataset].columns)})))) AS digest"
        valid_records = records.filter("reason IS NULL").selectExpr("file_name", digest)
        return materialize(valid_records.groupBy("file_name", "digest").count())

    join_keys = ["dataset", "digest"]
    digest_counts = landing.over_datasets(
        lambda name: run_on_records(landing, name, partial(count_digests, name))
    )
    duplicates = (
        digest_counts.groupBy(*join_keys)
        .agg(
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .filter("first_file != last_file")
    )
    return (
        lookup_join(digest_counts, duplicates, join_keys)
        .filter("file_name != first_file")
        .groupBy("dataset", "file_name", "first_file")
        .agg(F.sum("count").alias("n_records"))
    )
