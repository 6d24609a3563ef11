"""Data quality jobs. Each reads a directory of staged Parquet tables without modifying it.

Output tables are written to the store at ``output``, by default a new one in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas
from starmill.quality import anomalies, audit, cleaning, profile
from starmill.session import union_by_name
from starmill.sources.staging import Staging
from starmill.sources.store import Store
from starmill.star.dimensions import MEMBER_BUILDERS
from starmill.star.sales import StagedSales


def profile_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the results of the thirteen pre-load checks as one table."""
    checks = profile.staging_profile(Staging.from_parquet(spark, data_dir))
    return Store(spark, output).save("staging_profile", checks)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the seven large staging tables."""
    staging = Staging.from_parquet(spark, data_dir)
    return profile.count_findings(
        {label: staging[table] for label, table in profile.ROW_COUNT_TABLES.items()},
        "t",
    )


def repeated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate customer ids."""
    return profile.find_repeated_keys(
        Staging.from_parquet(spark, data_dir), schemas.STG_CUSTOMERS
    )


def repeated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate product ids."""
    return profile.find_repeated_keys(
        Staging.from_parquet(spark, data_dir), schemas.STG_PRODUCTS
    )


def repeated_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate order line keys."""
    return profile.find_repeated_keys(
        Staging.from_parquet(spark, data_dir), schemas.STG_ITEMS
    )


def missing_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products without a category."""
    products = profile.find_products_without_category(
        Staging.from_parquet(spark, data_dir)
    )
    return products.selectExpr("count(*) AS produits_sans_categorie")


def orphan_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines with no matching product."""
    orphans = profile.find_orphan_ids(
        Staging.from_parquet(spark, data_dir), "item_product"
    )
    return orphans.selectExpr("coalesce(sum(n_rows), 0) AS items_sans_produit")


def bad_amount_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines with a non-positive price or negative freight."""
    invalid_lines = profile.find_lines_with_invalid_amounts(
        Staging.from_parquet(spark, data_dir)
    )
    return invalid_lines.selectExpr("count(*) AS n")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate natural keys, distinguishing exact duplicates from conflicting rows."""
    return profile.profile_duplicate_keys(Staging.from_parquet(spark, data_dir))


def orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged foreign keys with no match in their parent table."""
    return profile.find_orphan_ids(
        Staging.from_parquet(spark, data_dir), *profile.RELATIONS
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column: nulls, blanks, distinct values and length violations."""
    return profile.profile_columns(Staging.from_parquet(spark, data_dir))


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers and products that account for at least 1% of the raw order lines."""
    items = Staging.from_parquet(spark, data_dir)[schemas.STG_ITEMS]
    return profile.find_heavy_hitters(items, ["seller_id", "product_id"])


def rule_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the business rule violations, one row per raw row and violated rule."""
    violations = anomalies.rule_violations(Staging.from_parquet(spark, data_dir))
    return Store(spark, output).save("rule_violations", violations)


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and seller cities that still have spelling variants after cleaning."""
    staging = Staging.from_parquet(spark, data_dir)
    dimensions = (schemas.DIM_CUSTOMER, schemas.DIM_SELLER)
    return anomalies.find_city_spelling_variants(
        union_by_name(MEMBER_BUILDERS[dim](staging) for dim in dimensions)
    )


def payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total differs from their revenue in the fact table."""
    staging = Staging.from_parquet(spark, data_dir)
    return anomalies.find_payment_mismatches(
        StagedSales(staging), staging[schemas.STG_PAYMENTS]
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged orders for each day of the date dimension to detect missing extracts."""
    return anomalies.compute_calendar_coverage(
        Staging.from_parquet(spark, data_dir)[schemas.STG_ORDERS]
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines priced at many times their product's typical price."""
    return anomalies.find_price_outliers(
        Staging.from_parquet(spark, data_dir)[schemas.STG_ITEMS]
    )


def change_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sequence gaps in the two CDC logs so the missing changes can be requested again."""
    staging = Staging.from_parquet(spark, data_dir)
    cdc_tables = (schemas.CDC_ORDERS, schemas.CDC_CUSTOMERS)
    return anomalies.find_change_log_gaps(
        {table.name: staging[table] for table in cdc_tables}
    )


def constraint_audit(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Save the constraint violation counts for a load without rejects; if ``strict``, raise on any."""
    return audit.audit_staging(
        Store(spark, output), Staging.from_parquet(spark, data_dir), strict
    )


def clean_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save cleaned customers, sellers and products, and return a log of old and new values."""
    staging = Staging.from_parquet(spark, data_dir)
    with Store(spark, output).load() as load:
        cleaning.write_cleaned(load, staging)
    return cleaning.build_cleaning_log(staging)


def cleaned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged customers with normalised city names."""
    return cleaning.apply_cleaning_rules(Staging.from_parquet(spark, data_dir))[
        schemas.STG_CUSTOMERS
    ]


def cleaned_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged sellers with normalised city names."""
    return cleaning.apply_cleaning_rules(Staging.from_parquet(spark, data_dir))[
        schemas.STG_SELLERS
    ]


def cleaned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged products with blank categories converted to null."""
    return cleaning.apply_cleaning_rules(Staging.from_parquet(spark, data_dir))[
        schemas.STG_PRODUCTS
    ]
