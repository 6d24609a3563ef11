"""Pre-load profiling of raw staging tables, with no prior filtering or deduplication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)

from starmill.functions.text import blank_to_null, is_blank, is_not_blank
from starmill.operators.dedup import FINGERPRINT, with_row_hash
from starmill.schemas import (
    DATASETS,
    STG_CUSTOMERS,
    STG_ITEMS,
    STG_ORDERS,
    STG_PAYMENTS,
    STG_PRODUCTS,
    STG_REVIEWS,
    STG_SELLERS,
    Table,
)
from starmill.session import create_local_dataframe, union_by_name
from starmill.sources.staging import Staging

# Tables included in the row count report, keyed by report label.
ROW_COUNT_TABLES = {
    "customers": STG_CUSTOMERS,
    "orders": STG_ORDERS,
    "order_items": STG_ITEMS,
    "products": STG_PRODUCTS,
    "sellers": STG_SELLERS,
    "payments": STG_PAYMENTS,
    "reviews": STG_REVIEWS,
}
# Foreign key relationships as (child table, parent table).
RELATIONS = {
    "item_product": (STG_ITEMS, STG_PRODUCTS),
    "item_seller": (STG_ITEMS, STG_SELLERS),
    "item_order": (STG_ITEMS, STG_ORDERS),
    "order_customer": (STG_ORDERS, STG_CUSTOMERS),
    "payment_order": (STG_PAYMENTS, STG_ORDERS),
    "review_order": (STG_REVIEWS, STG_ORDERS),
}


def find_repeated_keys(staging: Staging, table: Table) -> DataFrame:
    """Return the duplicate natural keys with their row count ``n``."""
    return (
        staging[table]
        .groupBy(*table.natural_key)
        .agg(count("*").alias("n"))
        .filter("n > 1")
    )


def find_products_without_category(staging: Staging) -> DataFrame:
    """Return the staged products with a blank category."""
    return staging[STG_PRODUCTS].filter(is_blank("product_category_name"))


def find_lines_with_invalid_amounts(staging: Staging) -> DataFrame:
    """Return staged lines with a non-positive price or negative freight. Nulls are not flagged."""
    return staging[STG_ITEMS].filter((col("price") <= 0) | (col("freight_value") < 0))


def find_orphan_ids(staging: Staging, *relations: str) -> DataFrame:
    """Return foreign keys with no match in their parent table. Blank ids are reported as null.

    Parent and child rows are counted by id in one aggregation, which avoids joins and sorts.
    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """

    def select_keys(table: Table, parent: Table, source: str) -> DataFrame:
        missing_id = blank_to_null(*parent.natural_key).alias("missing_id")
        labels = lit(parent.name).alias("parent"), lit(source).alias("source")
        return staging[table].select(missing_id, *labels)

    parents = dict.fromkeys(RELATIONS[relation][1] for relation in relations)
    parent_keys = [select_keys(parent, parent, "known") for parent in parents]
    foreign_keys = [
        select_keys(*RELATIONS[relation], relation) for relation in relations
    ]
    return (
        union_by_name([*parent_keys, *foreign_keys])
        .groupBy("parent", "missing_id")
        .agg(
            *[
                expr(f"count_if(source = '{name}') AS {name}")
                for name in ("known", *relations)
            ]
        )
        .filter("known = 0 OR missing_id IS NULL")
        .unpivot("missing_id", list(relations), "relation", "n_rows")
        .filter("n_rows > 0")
        .select("relation", "missing_id", "n_rows")
    )


def count_findings(findings: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return the row count ``n`` of each named DataFrame, summing ``n_rows`` instead if present."""

    def label_rows(name: str, df: DataFrame) -> DataFrame:
        weight = "n_rows" if "n_rows" in df.columns else "1L"
        return df.selectExpr(f"'{name}' AS {label_column}", f"{weight} AS n")

    labelled_rows = union_by_name(label_rows(name, df) for name, df in findings.items())
    zero_rows = [(name, 0) for name in findings]
    zero_counts = create_local_dataframe(
        labelled_rows.sparkSession, zero_rows, f"{label_column} string, n bigint"
    )
    return (
        labelled_rows.unionByName(zero_counts)
        .groupBy(label_column)
        .agg(F.sum("n").alias("n"))
    )


def staging_profile(staging: Staging) -> DataFrame:
    """Count staged rows, duplicate keys, missing categories, orphan lines and invalid amounts."""
    findings = {
        f"rows_{label}": staging[table] for label, table in ROW_COUNT_TABLES.items()
    }
    for label in ("customers", "products", "order_items"):
        findings[f"dup_{label}"] = find_repeated_keys(staging, ROW_COUNT_TABLES[label])
    findings["produits_sans_categorie"] = find_products_without_category(staging)
    findings["items_sans_produit"] = find_orphan_ids(staging, "item_product")
    findings["bad_amounts"] = find_lines_with_invalid_amounts(staging)
    return count_findings(findings, "check_name")


def profile_duplicate_keys(staging: Staging) -> DataFrame:
    """Return duplicate natural keys. ``n_versions`` is 1 for exact duplicates, higher for conflicts."""

    def select_key_and_hash(table: Table) -> DataFrame:
        key_id, key_no = (*table.natural_key, "int(NULL)")[:2]
        key_exprs = (
            f"'{table.name}' AS table_name",
            f"{key_id} AS key_id",
            f"{key_no} AS key_no",
        )
        return with_row_hash(staging[table], table.natural_key).selectExpr(
            *key_exprs, FINGERPRINT
        )

    return (
        union_by_name(
            select_key_and_hash(table)
            for table in DATASETS.values()
            if table.natural_key
        )
        .groupBy("table_name", "key_id", "key_no")
        .agg(count("*").alias("n"), count_distinct(FINGERPRINT).alias("n_versions"))
        .filter("n > 1")
    )


def profile_columns(staging: Staging) -> DataFrame:
    """Count nulls, blanks, distinct values and length violations for every staging column.

    All tables are unpivoted and counted by value in one shuffle; all metrics derive from those counts.
    """
    columns = [
        (table, column) for table in DATASETS.values() for column in table.columns
    ]
    column_metadata = create_local_dataframe(
        staging.spark,
        [
            (
                index,
                table.name,
                column,
                table.types[column] == "string",
                table.widths.get(column),
            )
            for index, (table, column) in enumerate(columns)
        ],
        "column_no int, table_name string, column_name string, is_text boolean, width int",
    )

    def unpivot_table(table: Table) -> DataFrame:
        stack_args = ", ".join(
            f"{columns.index((table, c))}, string({c})" for c in table.columns
        )
        stack_expr = f"stack({len(table.columns)}, {stack_args}) AS (column_no, value)"
        return staging[table].selectExpr(stack_expr)

    value_attributes = length("value").alias("length"), (~is_not_blank("value")).alias(
        "blank"
    )
    length_histogram = (
        union_by_name(map(unpivot_table, DATASETS.values()))
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no", *value_attributes)
        .agg(F.sum("count").alias("n"), count("value").alias("n_values"))
    )

    def count_rows_where(condition: str) -> str:
        return f"coalesce(sum(IF({condition}, n, 0)), 0)"

    return (
        column_metadata.join(length_histogram, "column_no", "left")
        .groupBy("table_name", "column_name", "is_text", "width")
        .agg(
            expr(f"{count_rows_where('true')} AS n_rows"),
            expr(f"{count_rows_where('length IS NULL')} AS n_null"),
            expr("coalesce(sum(n_values), 0) AS n_distinct"),
            expr(f"IF(is_text, {count_rows_where('blank')}, NULL) AS n_blank"),
            expr("IF(is_text, max(length), NULL) AS max_length"),
            expr(
                f"IF(width IS NULL, NULL, {count_rows_where('length > width')}) AS n_too_long"
            ),
        )
        .drop("is_text", "width")
    )


def find_heavy_hitters(
    df: DataFrame, columns: list[str], min_share: float = 0.01
) -> DataFrame:
    """Return each column's non-blank values that occur in at least ``min_share`` of all rows.

    A fixed-size frequent-items sketch finds candidates without shuffling any keys. Only the
    candidates are then counted, which removes false positives and gives exact counts.
    """
    candidates = df.freqItems(columns, support=min_share / 2).first()
    candidate_structs = [
        struct(
            lit(column).alias("column_name"),
            when(col(column).isin(values), blank_to_null(column)).alias("key_id"),
        )
        for column, values in zip(columns, candidates, strict=True)
    ]
    return (
        df.select(inline(array(*candidate_structs)))
        .groupBy("column_name", "key_id")
        .agg(count("*").alias("n_rows"))
        .withColumn("n_all", expr("sum(n_rows) OVER (PARTITION BY column_name)"))
        .filter(f"key_id IS NOT NULL AND n_rows >= n_all * {min_share}")
        .drop("n_all")
    )
