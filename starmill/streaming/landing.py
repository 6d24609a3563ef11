"""Streaming ingestion of CSV files into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from starmill.schemas import DATASETS, Table
from starmill.sources.delimited import run_on_records
from starmill.sources.ingest import QUARANTINE_TABLES
from starmill.sources.landing import MAX_FILE_BYTES, LandingZone
from starmill.sources.store import LoadTransaction
from starmill.streaming.runner import StreamJob

# Limits the paths collected to the driver per micro-batch; remaining files go to the next one.
FILES_PER_BATCH = 10_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def build_landing_table(dataset: str) -> Table:
    """Return the dataset's staging table definition with a source file name column added."""
    staging_table = DATASETS[dataset]
    return Table(staging_table.name, {"file_name": "string", **staging_table.declared})


def csv_landing(
    spark: SparkSession, folder: str, dataset: str, max_file_bytes: int = MAX_FILE_BYTES
) -> StreamJob:
    """Build a job that appends each new file's valid records to staging and quarantines the rest.

    The stream supplies only file paths. Files are read with the declared schema as in a batch
    load, so large files are split and records of any width can be quarantined.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    file_stream = reader.load(
        folder, recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    )

    def merge_batch(load: LoadTransaction, batch: DataFrame) -> None:
        new_files = LandingZone(
            spark, folder, only={dataset: [path for (path,) in batch.collect()]}
        )
        is_valid = isnull("reason")
        routes = {
            build_landing_table(dataset): is_valid,
            QUARANTINE_TABLES[dataset]: ~is_valid,
        }

        def append_records(records: DataFrame) -> None:
            load.route(records.drop("file_path", "multiline"), routes, append=True)

        run_on_records(
            new_files.cut_large_files(max_file_bytes), dataset, append_records
        )

    return StreamJob(f"{dataset}_landing", file_stream.select("path"), merge_batch)
