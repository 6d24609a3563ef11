"""Helpers for building small test inputs and comparing results regardless of row order."""

import csv
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starmill import schemas
from starmill.crosscheck import render_query
from starmill.session import changed_settings, create_local_dataframe
from starmill.sources.staging import Staging

INPUT_TABLES = (
    *schemas.DATASETS.values(),
    schemas.STG_GEOLOCATION,
    schemas.CDC_ORDERS,
    schemas.CDC_CUSTOMERS,
    schemas.CSV_LINES,
)
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
# Force shuffle joins, with more tasks per stage than can run concurrently.
MANY_PARTITIONS_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": str(2 * os.cpu_count()),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    schemas.AMOUNT: pa.decimal128(12, 2),
    schemas.TIME: pa.timestamp("us"),
}


def write_tables(output_dir: Path, tables: dict) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for table in INPUT_TABLES:
        schema = pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
        )
        records = [
            dict(zip(table.columns, row, strict=True)) for row in tables.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def create_df(spark, table, rows):
    return create_local_dataframe(spark, rows, table.schema)


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, rounding floats to 10 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


@contextmanager
def losing_shuffle_output(spark, jobs_apart: int = 3):
    """Simulate executor loss by unregistering all shuffle output every `jobs_apart` jobs.

    Asserts on exit that at least one stage was retried.
    """
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status = spark.sparkContext.statusTracker()
    finished = Event()
    existing_job_ids = set(status.getJobIdsForGroup())

    def drop_shuffle_output() -> None:
        next_drop_job_id = 0
        while not finished.wait(0.002):
            if (
                job_id := max(status.getActiveJobsIds(), default=-1)
            ) >= next_drop_job_id:
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                next_drop_job_id = job_id + jobs_apart

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            finished.set()
        future.result()
    jobs = filter(
        None, map(status.getJobInfo, set(status.getJobIdsForGroup()) - existing_job_ids)
    )
    stages = (
        status.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert any(stage and stage.currentAttemptId for stage in stages)


def measure_shuffle_bytes(spark, action) -> int:
    """Run an action with auto-broadcast disabled and return the total shuffle bytes written."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    finished = Event()

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}

    def poll_file_sizes() -> None:
        """Record sizes during the action, as Spark may clean up completed shuffles at any time."""
        is_final_poll = False
        while not is_final_poll:
            is_final_poll = finished.wait(0.2)
            for file in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size

    with ThreadPoolExecutor(1) as pool, changed_settings(spark, NO_BROADCAST_CONF):
        future = pool.submit(poll_file_sizes)
        try:
            action()
        finally:
            finished.set()
        future.result()
    return sum(file_sizes.values())


def run_sql(query_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a reference query in DuckDB and return its column names and rows."""
    with duckdb.connect() as db:
        for table in INPUT_TABLES:
            db.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(table.name)
        result = db.sql(render_query(query_name))
        return result.columns, result.fetchall()


def fetch_sql_records(query_name: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql(query_name, data_dir)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def order(
    order_id,
    purchased="2017-03-05 10:00:00",
    status="delivered",
    customer="c1",
    delivered=None,
    promised=None,
):
    return (order_id, customer, status, purchased, None, None, delivered, promised)


def item(
    order_id, position=1, price="10.00", freight="1.00", product="p1", seller="s1"
):
    amounts = [
        None if amount is None else Decimal(amount) for amount in (price, freight)
    ]
    return (order_id, position, product, seller, None, *amounts)


def make_cdc_row(change_id, op, changed_at, row):
    timestamp = datetime.fromisoformat(changed_at)
    return (change_id, op, timestamp, timestamp, *row)


def build_shop_tables(orders=(), items=(), payments=(), reviews=()) -> dict:
    """Build staging table data from the given rows plus one valid customer, seller and product."""
    return {
        schemas.STG_CUSTOMERS: [("c1", "u1", "01001", "Vila Alta", "AA")],
        schemas.STG_SELLERS: [("s1", "02002", "Porto Baixo", "BB")],
        schemas.STG_PRODUCTS: [("p1", "livros", *["1"] * 7)],
        schemas.STG_ORDERS: orders,
        schemas.STG_ITEMS: items,
        schemas.STG_PAYMENTS: payments,
        schemas.STG_REVIEWS: reviews,
    }


def build_shop_staging(spark, *args, **kwargs) -> Staging:
    return staged(spark, build_shop_tables(*args, **kwargs))


def staged(spark, tables: dict) -> Staging:
    return Staging(spark, lambda table: create_df(spark, table, tables.get(table, [])))


def write_csv_files(output_dir: Path, tables: dict) -> str:
    """Write one CSV file per dataset to a single directory, mimicking a source extract."""
    output_dir.mkdir()
    for dataset, table in schemas.DATASETS.items():
        with open(
            output_dir / f"shop_{dataset}_2018.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([table.columns, *tables.get(table, [])])
    return str(output_dir)


def get_physical_plan(df) -> str:
    """Return the formatted physical plan, which is the final AQE plan once `df` is collected."""
    explain_conf = {"spark.sql.maxPlanStringLength": "10m"}
    with changed_settings(df.sparkSession, explain_conf), redirect_stdout(
        StringIO()
    ) as output:
        df.explain("formatted")
    return output.getvalue()
