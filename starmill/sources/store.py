"""A Parquet table store with atomic commits, following the write-audit-publish pattern.

Every write goes to a new folder. A small versioned manifest lists each table's folders, along with
metadata (``notes``) such as a watermark. Publishing a load creates the next manifest, so its tables
and metadata change atomically, and a load that is interrupted or fails a check has no effect.

A store supports one writer at a time. This module never deletes data; ``superseded_folders`` lists
the unreferenced folders for a retention job.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from itertools import groupby
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, max_by, struct, when
from pyspark.sql.types import StructType

from starmill.operators.joins import prefiltered_lookup_join
from starmill.schemas import Table
from starmill.session import run_concurrently, create_local_dataframe
from starmill.sources.files import HadoopFileSystem, escape_glob
from starmill.sources.scratch import new_scratch_path

REMOVED = "_removed"
MAX_PENDING_APPENDS = 32
MAX_PENDING_UPSERTS = 8
REWRITE_SHARE = 0.1
# String IDs account for most of a table's size, and Snappy barely compresses them.
COMPRESSION = "zstd"


class Store:
    """Versioned tables under ``root``, which defaults to a new path in the checkpoint folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        manifest_folder: str = "_published",
    ):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root or new_scratch_path(spark, "store"))
        self._manifests = manifest_folder
        self._last_seen = 0

    def draft(self, name: str) -> Store:
        """Return a store with the same root but its own manifests, for work spanning loads."""
        return Store(self.spark, self.files.root, f"_drafts/{name}")

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot, which is isolated from later loads."""
        manifest_path = self._latest_manifest()
        if manifest_path is None:
            return Snapshot(self, version=0, tables={}, notes={})
        snapshot = Snapshot(self, **json.loads(self.files.read_text(manifest_path)))
        self._last_seen = snapshot.version
        return snapshot

    def read(self, table: Table | str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def load(self, fresh: bool = False) -> Iterator[LoadTransaction]:
        """Open a transaction and publish its writes atomically if the block exits without error.

        A ``fresh`` load starts with no tables or metadata, so it replaces all published state.
        """
        base = self.snapshot()
        tables, notes = ({}, {}) if fresh else deepcopy((base.tables, base.notes))
        txn = LoadTransaction(self, base.version + 1, tables, notes)
        yield txn
        if (txn.tables, txn.notes) != (base.tables, base.notes):
            manifest = dict(version=txn.version, tables=txn.tables, notes=txn.notes)
            self.files.create_text(
                self._manifest(txn.version), json.dumps(manifest, indent=1)
            )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the table ``name`` and return the stored table."""
        with self.load() as txn:
            txn.replace(Table.like(name, df), df)
        return txn.read(name)

    def superseded_folders(self) -> list[str]:
        """List folders from old, failed or unfinished loads that no published table references."""
        snapshot = self.snapshot()
        referenced_folders = {
            "/".join(folder.split("/")[:2])
            for entry in snapshot.tables.values()
            for folder in (*entry["folders"], *entry["upserts"])
        }
        return [
            self.files.path(f)
            for f in self.files.glob("*/load-*")
            if f not in referenced_folders
        ]

    def _manifest(self, version: int) -> str:
        return f"{self._manifests}/{version:012d}.json"

    def _latest_manifest(self) -> str | None:
        """Find the latest manifest, probing from the last seen version, if any, to avoid listing."""
        version = self._last_seen
        if not self.files.exists(self._manifest(version)):
            return self.files.last(f"{escape_glob(self._manifests)}/*.json")
        while self.files.exists(self._manifest(version + 1)):
            version += 1
        return self._manifest(version)


class Snapshot:
    """The tables and metadata of a store at a specific version."""

    def __init__(
        self, store: Store | Snapshot, version: int, tables: dict, notes: dict
    ):
        self.spark = store.spark
        self.files = store.files
        self.version = version
        self.tables = tables
        self.notes = notes

    def read(self, table: Table | str, with_levels: bool = False) -> DataFrame:
        """Read a table, merging pending upserts. A declared table that was never written is empty.

        ``with_levels`` includes the derived partition columns, which exist only in folder names.
        Filtering on these columns enables partition pruning.
        """
        entry = self._entry(table)
        base_df = self._scan(
            entry["folders"], entry["schema"], entry.get("levels", ()), with_levels
        )
        if not entry["upserts"]:
            return base_df
        upserts_df = (
            self._latest_upserts(entry)
            .filter(f"NOT {REMOVED}")
            .selectExpr(*base_df.columns)
        )
        if not entry["folders"]:
            return upserts_df
        changed_keys_df = self._upserts(entry).select(*entry["key"]).dropna()
        return upserts_df.unionByName(
            prefiltered_lookup_join(base_df, changed_keys_df, entry["key"], "anti")
        )

    def with_partitions(self, table: Table | str, partitions: Collection) -> Snapshot:
        """Return a snapshot with a table pruned to ``partitions``; the others are never listed.

        Multi-level partition values are joined with slashes, e.g. ``"2017/11"``.
        """
        name = getattr(table, "name", table)
        entry = self._entry(table)
        selected_folders = {
            kind: [
                folder for folder in entry[kind] if _in_partitions(folder, partitions)
            ]
            for kind in ("folders", "upserts")
        }
        return Snapshot(
            self,
            self.version,
            {**self.tables, name: entry | selected_folders},
            self.notes,
        )

    def read_partitions(self, table: Table | str, partitions: Collection) -> DataFrame:
        """Read only the given partitions of a table."""
        return self.with_partitions(table, partitions).read(table)

    def _entry(self, table: Table | str) -> dict:
        if isinstance(table, str):
            return self.tables[table]
        return self.tables.get(table.name) or _build_table_entry(table, [])

    def _upserts(self, entry: dict) -> DataFrame:
        schema = f"{entry['schema']}, {REMOVED} boolean, _turn int"
        return self._scan(
            entry["upserts"], schema, entry.get("levels", ()), with_levels=True
        )

    def _latest_upserts(self, entry: dict) -> DataFrame:
        if _count_pending_upserts(entry) == 1:
            return self._upserts(entry)
        latest_record = max_by(struct("*"), "_turn").alias("latest")
        return (
            self._upserts(entry)
            .groupBy(*entry["key"])
            .agg(latest_record)
            .select("latest.*")
        )

    def _scan(
        self,
        folders: list[str],
        schema: str,
        partition_columns: Collection = (),
        with_levels: bool = False,
    ) -> DataFrame:
        schema_columns = StructType.fromDDL(schema).names if partition_columns else ()
        derived_columns = [
            column for column in partition_columns if column not in schema_columns
        ]
        schema += "".join(f", {column} int" for column in derived_columns)
        if not folders:
            df = create_local_dataframe(self.spark, [], schema)
        elif not partition_columns:
            return self.spark.read.schema(schema).parquet(
                *map(self.files.path, folders)
            )
        else:
            # Paths have a non-partition load folder between the table root and the partitions.
            base_path = self.files.path(folders[0].split("/")[0])
            reader = self.spark.read.options(
                basePath=base_path, ignoreInvalidPartitionPaths=True
            )
            df = reader.schema(schema).parquet(*map(self.files.path, folders))
            df = df.select(*schema_columns, *derived_columns)
        return df if with_levels else df.drop(*derived_columns)


class LoadTransaction(Snapshot):
    """Uncommitted writes on top of a snapshot. Reads include the transaction's own writes."""

    def replace(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the table with ``df``, cast to the declared schema.

        ``rebalance`` can be disabled if ``df`` is already partitioned like the table.
        """
        self.tables[table.name] = _build_table_entry(
            table, self._write(table, df, rebalance=rebalance)
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several derived tables, keyed by name, concurrently."""
        run_concurrently(
            self.spark,
            [
                partial(self.replace, Table.like(name, df), df)
                for name, df in tables.items()
            ],
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        replacing: Collection = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Append ``df``, overwriting the partitions in ``replacing``, and return the written rows.

        Other partitions are left untouched unless they have accumulated enough appends to compact.
        Without ``rebalance`` there is no shuffle: each task writes one file per table partition
        in its data.
        """
        if self._entry(table)["upserts"]:
            self.compact(table)
        retained_folders = [
            f for f in self._entry(table)["folders"] if not _in_partitions(f, replacing)
        ]
        new_folders = self._write(table, df, rebalance=rebalance)
        self.tables[table.name] = _build_table_entry(
            table, self._merge_appends(table, retained_folders) + new_folders
        )
        return self._scan(new_folders, table.schema, table.folders)

    def upsert(self, table: Table, df: DataFrame, removed: str = "false") -> None:
        """Upsert rows by non-null natural key, deleting those matching the ``removed`` predicate.

        Only the batch is written, so the cost scales with batch size rather than table size.
        Upserts are merged on read until enough accumulate to justify compaction. Rows must not
        move between partitions, so partition values may depend only on the key.
        """
        entry = self._entry(table)
        partition_tokens = re.findall(r"\w+", " ".join(table.folders.values()))
        if (
            set(table.columns)
            .intersection(partition_tokens)
            .difference(table.natural_key)
        ):
            raise ValueError(
                f"{table.name} is not partitioned by key: replace partitions instead"
            )
        if entry.get("levels", []) != list(table.folders):
            raise ValueError(
                f"{table.name} is stored in other partitions: compact it first"
            )
        metadata_exprs = (
            f"{removed} AS {REMOVED}",
            f"{_count_pending_upserts(entry)} AS _turn",
        )
        upsert_folders = entry["upserts"] + self._write(table, df, *metadata_exprs)
        self.tables[table.name] = {
            **entry,
            "key": [*table.natural_key],
            "upserts": upsert_folders,
        }
        if _count_pending_upserts(self.tables[table.name]) >= MAX_PENDING_UPSERTS:
            self._settle_upserts(table)

    def compact(self, table: Table) -> None:
        """Rewrite a table to merge the small files left by appends and upserts."""
        self.replace(table, self.read(table))

    def route(
        self, df: DataFrame, routes: Mapping[Table, Column], append: bool = False
    ) -> None:
        """Write each row to the first table whose condition it matches, in one pass over ``df``."""
        folder = self._new_folder(next(iter(routes)))
        destination = coalesce(
            *[when(condition, table.name) for table, condition in routes.items()]
        )
        df.withColumn("to", destination).write.partitionBy("to").parquet(
            self.files.path(folder)
        )
        for table in routes:
            retained_folders = (
                self._merge_appends(table, self._entry(table)["folders"])
                if append
                else []
            )
            new_folders = self.files.glob(f"{folder}/to={table.name}")
            self.tables[table.name] = _build_table_entry(
                table, retained_folders + new_folders
            )

    def adopt(self, draft: Snapshot) -> None:
        """Add the tables from a draft of the same store without copying their files."""
        self.tables.update(draft.tables)

    def _merge_appends(self, table: Table, folders: list[str]) -> list[str]:
        """Compact the smaller half of the folders in each partition that has too many."""
        partition_groups = [
            [*group]
            for _, group in groupby(
                sorted(folders, key=_parse_partition_values), _parse_partition_values
            )
        ]
        partition_groups = partition_groups if table.folders else [folders]
        small_folders = [
            folder
            for group in partition_groups
            if len(group) >= MAX_PENDING_APPENDS
            for folder in sorted(group, key=self.files.size)[: len(group) // 2 + 1]
        ]
        if not small_folders:
            return folders
        df = self._scan(small_folders, table.schema, table.folders)
        return [
            folder for folder in folders if folder not in small_folders
        ] + self._write(table, df)

    def _settle_upserts(self, table: Table) -> None:
        """Compact the table if upserts reach ``REWRITE_SHARE`` of its size, else only the upserts."""
        entry = self._entry(table)
        base_bytes, upsert_bytes = (
            sum(map(self.files.size, entry[k])) for k in ("folders", "upserts")
        )
        if upsert_bytes >= REWRITE_SHARE * base_bytes:
            self.compact(table)
        else:
            compacted_folders = self._write(
                table, self._latest_upserts(entry), REMOVED, "0 AS _turn"
            )
            self.tables[table.name] = {**entry, "upserts": compacted_folders}

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/load-{self.version:06d}-{uuid4().hex[:12]}"

    def _write(
        self, table: Table, df: DataFrame, *extra_exprs: str, rebalance: bool = True
    ) -> list[str]:
        folder = self._new_folder(table)
        defaults = {
            name: value
            for name, value in table.defaults.items()
            if name not in df.columns
        }
        df = df.selectExpr(
            *[
                f"CAST({defaults.get(c, c)} AS {data_type}) AS {c}"
                for c, data_type in table.types.items()
            ],
            *[
                f"{expr} AS {column}"
                for column, expr in table.folders.items()
                if column != expr
            ],
            *extra_exprs,
        )
        if not table.folders:
            df.write.parquet(self.files.path(folder), compression=COMPRESSION)
            return [folder]
        # Rebalancing splits large partitions and coalesces small ones to even out file sizes.
        df = df.hint("rebalance", *table.folders) if rebalance else df
        writer = df.write.partitionBy(*table.folders)
        writer.parquet(self.files.path(folder), compression=COMPRESSION)
        return self.files.glob(folder + "/*=*" * len(table.folders))


def get_target_partitions(table: Table, df: DataFrame) -> list[str]:
    """Return the table partitions that ``df`` would be written to."""
    partition_expr = f"concat_ws('/', {', '.join(table.folders.values())})"
    return [value for (value,) in df.selectExpr(partition_expr).distinct().collect()]


def _build_table_entry(table: Table, folders: list[str]) -> dict:
    layout = dict(
        schema=table.schema, key=list(table.natural_key), levels=list(table.folders)
    )
    return dict(layout, folders=folders, upserts=[])


def _count_pending_upserts(entry: dict) -> int:
    """Count the pending upsert batches, each of which may span several partitions."""
    return len({folder.split("/")[1] for folder in entry["upserts"]})


def _parse_partition_values(folder: str) -> str:
    return "/".join(segment.partition("=")[2] for segment in folder.split("/")[2:])


def _in_partitions(folder: str, partitions: Collection) -> bool:
    return _parse_partition_values(folder) in map(str, partitions)
