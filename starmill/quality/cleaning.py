"""Idempotent cleaning rules applied to staging tables before a load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, lower

from starmill.functions.text import blank_to_null, trim_to_null
from starmill.schemas import STG_CUSTOMERS, STG_PRODUCTS, STG_SELLERS, Table
from starmill.session import run_concurrently, union_by_name
from starmill.sources.staging import Staging
from starmill.sources.store import LoadTransaction


def clean_city(city: str) -> Column:
    """Trim and lowercase a city name, preserving accents. Blank values become null."""
    return lower(trim_to_null(city))


def clean_category(category: str) -> Column:
    """Convert blank categories to null and leave other values unchanged."""
    return blank_to_null(category)


CLEANING_RULES = {
    STG_CUSTOMERS: ("customer_city", clean_city),
    STG_SELLERS: ("seller_city", clean_city),
    STG_PRODUCTS: ("product_category_name", clean_category),
}


def apply_cleaning_rules(staging: Staging) -> Staging:
    """Return a ``Staging`` that applies the cleaning rules on read, with no extra pass over the data."""

    def read_cleaned(table: Table) -> DataFrame:
        if table not in CLEANING_RULES:
            return staging[table]
        column, clean = CLEANING_RULES[table]
        return staging[table].withColumn(column, clean(column))

    return Staging(staging.spark, read_cleaned)


def write_cleaned(load: LoadTransaction, staging: Staging) -> None:
    """Write the cleaned customer, seller and product tables with all their columns."""
    cleaned = apply_cleaning_rules(staging)
    run_concurrently(
        load.spark,
        [partial(load.replace, table, cleaned[table]) for table in CLEANING_RULES],
    )


def build_cleaning_log(staging: Staging) -> DataFrame:
    """Return the value before and after cleaning for every row of the cleaned tables."""
    return union_by_name(
        staging[table].select(
            lit(table.name).alias("table_name"),
            col(table.columns[0]).alias("row_id"),
            col(column).alias("old_value"),
            clean(column).alias("new_value"),
        )
        for table, (column, clean) in CLEANING_RULES.items()
    ).withColumn("changed", expr("old_value IS DISTINCT FROM new_value"))
