"""Build the members of the five staging-sourced dimensions, before surrogate key assignment.

A *candidate* is a cleaned staging row. An id becomes a member if it is not blank and all its
candidates are identical. Ids with conflicting rows are excluded rather than resolved arbitrarily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, upper, when

from starmill.functions.numbers import parse_measure
from starmill.functions.text import (
    blank_to_null,
    folded,
    is_blank,
    is_not_blank,
    trim_to_null,
)
from starmill.operators.dedup import (
    split_duplicate_candidates,
    deduplicate_and_drop_conflicts,
)
from starmill.operators.joins import lookup_join, try_prefilter_by_keys
from starmill.quality.cleaning import clean_category, clean_city
from starmill.schemas import (
    DIM_CUSTOMER,
    DIM_PAYMENT,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STATUS,
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PAYMENTS,
    STG_PRODUCTS,
    STG_SELLERS,
    STG_TRANSLATIONS,
    Table,
)
from starmill.session import fits_broadcast
from starmill.sources.staging import Staging

# Labels the dashboards depend on: missing category, missing translation and final order status.
NO_CATEGORY = "inconnu"
NO_TRANSLATION = "unknown"
DELIVERED = "delivered"

PRODUCT_MEASURES = {
    "poids_g": "product_weight_g",
    "longueur_cm": "product_length_cm",
    "hauteur_cm": "product_height_cm",
    "largeur_cm": "product_width_cm",
    "nb_photos": "product_photos_qty",
}
CUSTOMER_ATTRIBUTES = ("customer_unique_id", "code_postal", "ville", "etat")


def address(prefix: str) -> list[Column]:
    """Return the cleaned zip prefix, city and state from the ``<prefix>_...`` columns."""
    return [
        trim_to_null(f"{prefix}_zip_code_prefix").alias("code_postal"),
        clean_city(f"{prefix}_city").alias("ville"),
        upper(trim_to_null(f"{prefix}_state")).alias("etat"),
    ]


def customer_attributes() -> list[Column]:
    """Return the cleaned ``CUSTOMER_ATTRIBUTES`` columns for a staging row or change record."""
    return [
        blank_to_null("customer_unique_id").alias("customer_unique_id"),
        *address("customer"),
    ]


def customer_candidates(staging: Staging) -> DataFrame:
    """Return all staged customer rows, cleaned."""
    return staging[STG_CUSTOMERS].select("customer_id", *customer_attributes())


def seller_candidates(staging: Staging) -> DataFrame:
    """Return all staged seller rows, cleaned."""
    return staging[STG_SELLERS].select("seller_id", *address("seller"))


def product_candidates(staging: Staging, translated: bool = True) -> DataFrame:
    """Return cleaned products, using the lexicographically first English name of each category.

    ``translated=False`` skips the translation join when only the member ids are needed. The
    translation of ``NO_CATEGORY`` is still looked up, because it can distinguish a category with
    that literal name from a blank one.
    """
    products = staging[STG_PRODUCTS]
    translations = staging[STG_TRANSLATIONS]
    category = col("product_category_name")
    join_key = folded("product_category_name")
    english_name = F.min(blank_to_null("product_category_name_english")).alias(
        "categorie_en"
    )
    if translated:
        lookup = (
            translations.groupBy(join_key.alias("spelling")).agg(english_name).dropna()
        )
        products = lookup_join(
            products.withColumn("spelling", join_key), lookup, "spelling", "left"
        )
    else:
        translation = (
            translations.filter(join_key == NO_CATEGORY).agg(english_name).scalar()
        )
        products = products.withColumn(
            "categorie_en", when(category == NO_CATEGORY, translation)
        )
    return products.select(
        "product_id",
        clean_category("product_category_name").alias("categorie_pt"),
        "categorie_en",
        *[
            parse_measure(raw_col).alias(measure)
            for measure, raw_col in PRODUCT_MEASURES.items()
        ],
    ).fillna({"categorie_pt": NO_CATEGORY, "categorie_en": NO_TRANSLATION})


def members(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates by id (the first column), dropping blank and conflicting ids."""
    key = candidates.columns[0]
    return deduplicate_and_drop_conflicts(candidates.filter(is_not_blank(key)), [key])


def deduplicate_wide_members(candidates: DataFrame) -> DataFrame:
    """Like ``members``, but shuffle only possible duplicates. Use when all columns are read."""
    key = candidates.columns[0]
    unique_rows, possible_duplicates = split_duplicate_candidates(
        candidates.filter(is_not_blank(key)), key
    )
    return members(possible_duplicates).unionByName(unique_rows)


def build_order_status_members(orders: DataFrame) -> DataFrame:
    """Return the distinct normalized order statuses with a delivered flag."""
    statuses = orders.select(folded("order_status").alias("statut")).distinct().dropna()
    return statuses.withColumn("est_livree", (col("statut") == DELIVERED).cast("int"))


def build_payment_type_members(payments: DataFrame) -> DataFrame:
    """Return the distinct normalized payment types."""
    return (
        payments.select(folded("payment_type").alias("type_paiement"))
        .distinct()
        .dropna()
    )


MEMBER_BUILDERS = {
    DIM_CUSTOMER: lambda staging: deduplicate_wide_members(
        customer_candidates(staging)
    ),
    DIM_SELLER: lambda staging: deduplicate_wide_members(seller_candidates(staging)),
    DIM_PRODUCT: lambda staging: deduplicate_wide_members(product_candidates(staging)),
    DIM_STATUS: lambda staging: build_order_status_members(staging[STG_ORDERS]),
    DIM_PAYMENT: lambda staging: build_payment_type_members(staging[STG_PAYMENTS]),
}
STAGING_TABLE_BY_DIMENSION: dict[Table, Table] = {
    DIM_CUSTOMER: STG_CUSTOMERS,
    DIM_SELLER: STG_SELLERS,
    DIM_PRODUCT: STG_PRODUCTS,
}


def find_rejected_rows(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return staged rows whose id (the first column) is not in the dimension, with the reason.

    The dimension was built from these rows, so only blank or duplicated ids can be missing from it.
    """
    key = staged.columns[0]
    if not fits_broadcast(dimension.select(key)):
        unique_rows, possible_duplicates = split_duplicate_candidates(staged, key)
        dimension = try_prefilter_by_keys(dimension, possible_duplicates, key)
        staged = possible_duplicates.union(unique_rows.filter(is_blank(key)))
    reason = when(is_blank(key), "blank_id").otherwise("conflicting_id")
    return staged.join(dimension, key, "left_anti").withColumn("reason", reason)


def unparseable_measure_flags() -> dict[str, Column]:
    """Map each product measure to a flag for non-blank values that fail to parse as numbers."""
    return {
        name: is_not_blank(raw_col) & parse_measure(raw_col).isNull()
        for name, raw_col in PRODUCT_MEASURES.items()
    }


def count_unparseable_measures(products: DataFrame) -> DataFrame:
    """Return a single row counting, per measure, the unparseable values loaded as null."""
    flags = unparseable_measure_flags()
    return products.agg(*[count_if(flags[name]).alias(name) for name in flags])
