"""Storage-independent access to the staging tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.joins import narrowed
from starmill.schemas import Table
from starmill.session import create_local_dataframe
from starmill.sources.files import HadoopFileSystem
from starmill.sources.store import Snapshot


@dataclass(frozen=True)
class Staging:
    """Lazily loaded raw tables, keyed by table definition: ``staging[STG_ORDERS]``."""

    spark: SparkSession
    read: Callable[[Table], DataFrame]

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Staging:
        """Create a staging layer that reads tables from ``<folder>/<table name>.parquet``."""

        def read_table(table: Table) -> DataFrame:
            path = f"{folder}/{table.name}.parquet"
            if table.optional and not HadoopFileSystem(spark, path).exists():
                return create_local_dataframe(spark, [], table.schema)
            return spark.read.schema(table.schema).parquet(path)

        return cls(spark, read_table)

    @classmethod
    def from_store(cls, snapshot: Snapshot) -> Staging:
        """Create a staging layer that reads tables from a store snapshot."""
        return cls(snapshot.spark, snapshot.read)

    def __getitem__(self, table: Table) -> DataFrame:
        return self.read(table)

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Staging:
        """Return a staging layer with the given tables overridden."""
        return Staging(
            self.spark,
            lambda table: overrides[table] if table in overrides else self[table],
        )

    def for_orders(self, orders_df: DataFrame) -> Staging:
        """Prefilter the staging tables to the given distinct orders to reduce later shuffles.

        The filter is approximate: a few other orders also pass, each with all of its rows.
        """

        @cache
        def read_table(table: Table) -> DataFrame:
            df = self[table]
            return (
                narrowed(df, orders_df, "order_id")
                if "order_id" in table.columns
                else df
            )

        return Staging(self.spark, read_table)
