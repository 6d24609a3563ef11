"""Query layer for reports: the sales fact table joined to its dimension attributes.

A report specifies the columns and grain it needs, and only the dimensions that provide those
columns are joined. The same report can run on a stored star schema or directly on staging.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, lit

from starmill.operators.skew import HotKeys, hot_keys, salted_join
from starmill.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    FACT_SALES,
    GRAIN,
    STG_ITEMS,
    TOTAL,
    Table,
)
from starmill.session import fits_broadcast, union_by_name
from starmill.sources.staging import Staging
from starmill.sources.store import Snapshot
from starmill.star import dimensions, fact

# Report label for lines without a payment type.
NO_PAYMENT = "non renseigne"

# Maps each total column to the line-level amount it sums.
_SUM_COLUMNS = {
    "total_prix": "prix_unitaire",
    "total_port": "frais_port",
    "ca": "montant_total",
}
# The dimensions that grow with the business, and so may be too large to broadcast.
_LARGE_DIMENSIONS = (DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT)
# Suffixes that disambiguate customer and seller address columns, e.g. ``etat_client``.
_ADDRESS_SUFFIX = {DIM_CUSTOMER: "_client", DIM_SELLER: "_vendeur"}


class Sales(Protocol):
    """Interface that reports use to query the sales fact table."""

    def lines(self, *columns: str) -> DataFrame:
        """Return one row per fact row, with the requested fact columns and dimension attributes."""

    def totals(self, *group_cols: str) -> DataFrame:
        """Return ``nb_lignes``, ``total_prix``, ``total_port`` and ``ca`` per group of lines."""

    def orders(self, *columns: str) -> DataFrame:
        """Return one row per order, with the requested order-level attributes and aggregates.

        The aggregates are the ``totals`` and the distinct counts ``nb_produits``, ``nb_vendeurs``.
        """


@dataclass(frozen=True)
class StoredSales:
    """Sales from a stored star schema. Lines are aggregated by surrogate key before any join."""

    star: Snapshot

    def lines(self, *columns: str) -> DataFrame:
        return self.described(self.star.read(FACT_SALES), *columns)

    def totals(self, *group_cols: str) -> DataFrame:
        by_key = (
            self.star.read(FACT_SALES)
            .groupBy(*_get_required_fact_columns(group_cols))
            .agg(*line_totals())
        )
        return _aggregate_by_attributes(
            self.described(by_key, *group_cols, "nb_lignes", *_SUM_COLUMNS), group_cols
        )

    def orders(self, *columns: str) -> DataFrame:
        """Aggregate by order. Unless ``order_id`` is requested, shuffle its more compact hash."""
        hash_exprs = [] if "order_id" in columns else _id_hash_keys("order_id").values()
        by_order = self.star.read(FACT_SALES).groupBy(
            *map(F.expr, hash_exprs), *_get_required_fact_columns(columns)
        )
        return self.described(
            by_order.agg(*_order_totals("product_key", "seller_key")), *columns
        )

    def lines_by_month(self, *columns: str) -> DataFrame:
        """Return ``lines``, repartitioned for a write partitioned by month.

        In a chain of joins, every shuffle includes all previously joined columns. To avoid that,
        each dimension too large to broadcast is joined to the line keys only. Its attributes are
        then merged into the lines in the same shuffle that repartitions them.
        """
        fact_df = self.star.read(FACT_SALES)
        month_counts = fact_df.groupBy(F.expr(fact.PURCHASE_MONTH)).count().collect()
        bucket, _ = fact.assign_month_buckets(dict(month_counts))
        fact_df = fact_df.withColumn("lane", bucket)
        line_key = ("lane", "sales_key")
        large_dims = [
            d
            for d in _get_dimension_projections(columns)
            if not fits_broadcast(self._members(d, columns))
        ]
        parts = [fact_df]
        for dimension in large_dims:
            attributes = [
                column
                for column in columns
                if dimension in _get_dimension_projections([column])
            ]
            keys = fact_df.select(*line_key, dimension.primary_key)
            parts.append(self.described(keys, *line_key, *attributes))
        df = union_by_name(parts).repartition("lane")
        if large_dims:
            agg_exprs = [
                first(c, ignorenulls=True).alias(c)
                for c in df.columns
                if c not in line_key
            ]
            df = df.groupBy(*line_key).agg(*agg_exprs)
        return self.described(df, *columns)

    def described(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select ``columns``, joining dimensions on their surrogate keys for any not in ``df``."""
        missing = [column for column in columns if column not in df.columns]
        lookups = {
            dimension: self._members(dimension, missing)
            for dimension in _get_dimension_projections(missing)
        }
        salt_cols = [column for column in GRAIN if column in df.columns]
        if not salt_cols and "sales_key" in df.columns:
            salt_cols = ["sales_key"]
        # Skew only affects shuffle joins, so skip hot key detection for broadcast dimensions.
        keys = [
            d.primary_key
            for d in _LARGE_DIMENSIONS
            if d in lookups and not fits_broadcast(lookups[d])
        ]
        skewed_keys = (
            hot_keys(self.star.read(FACT_SALES).select(*keys))
            if salt_cols and keys
            else {}
        )
        for dimension, members in lookups.items():
            df = salted_join(
                df, members, dimension.primary_key, skewed_keys, spread_by=salt_cols
            )
        return df.selectExpr(*columns)

    def _members(self, dimension: Table, columns: Sequence[str]) -> DataFrame:
        key = dimension.primary_key
        return self.star.read(dimension).selectExpr(
            key, *_build_select_exprs(dimension, columns, but=key)
        )


@dataclass(frozen=True)
class StagedSales:
    """The sales that loading ``staging`` would produce, computed without storing a star schema.

    Surrogate keys are not available. Unlike the stored fact table, this exposes the order
    timestamps, such as ``purchased_at``, and each line's ``shipping_limit_date``.
    """

    staging: Staging

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> StagedSales:
        return cls(Staging.from_parquet(spark, folder))

    def lines(self, *columns: str) -> DataFrame:
        return fact.accepted(self.candidate_lines(*columns)).selectExpr(*columns)

    def totals(self, *group_cols: str) -> DataFrame:
        """Aggregate using seller and product hash keys; strings would force a sort of all lines."""
        hashed_dims = [
            d
            for d in (DIM_SELLER, DIM_PRODUCT)
            if d in _get_dimension_projections(group_cols)
        ]
        keys = [
            column
            for column in group_cols
            if not set(hashed_dims) & set(_get_dimension_projections([column]))
        ]
        keys += [
            hash_col
            for dimension in hashed_dims
            for hash_col in _dimension_hash_keys(dimension)
        ]
        totals_df = (
            self.lines(*keys, *_SUM_COLUMNS.values()).groupBy(*keys).agg(*line_totals())
        )
        for dimension in hashed_dims:
            totals_df = totals_df.join(
                self._members(dimension, [*group_cols, *keys]),
                list(_dimension_hash_keys(dimension)),
            )
        totals_df = totals_df.select(*group_cols, "nb_lignes", *_SUM_COLUMNS)
        return (
            _aggregate_by_attributes(totals_df, group_cols)
            if hashed_dims
            else totals_df
        )

    def orders(self, *columns: str) -> DataFrame:
        items, orders = map(fact.accepted, self.candidates(*columns))
        by_order = items.groupBy("order_id").agg(
            *_order_totals("product_id", "seller_id")
        )
        return orders.join(by_order, "order_id").selectExpr(*columns)

    def candidate_lines(self, *columns: str) -> DataFrame:
        """Return the lines before quality checks, with at least the given columns."""
        return fact.candidate_lines(*self.candidates(*columns), self._hot)

    def candidates(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return the items and orders before quality checks; together they provide ``columns``."""
        members = {
            dimension: self._members(dimension, columns)
            for dimension in _LARGE_DIMENSIONS
        }
        optional_joins = dict(
            payments="type_paiement" in columns, reviews="note_avis" in columns
        )
        return (
            fact.build_candidate_items(self.staging[STG_ITEMS], members, self._hot),
            fact.build_candidate_orders(
                self.staging, members, self._hot, **optional_joins
            ),
        )

    def _members(self, dimension: Table, columns: Sequence[str]) -> DataFrame:
        needs_translation = "categorie_en" in columns
        candidate_builders = {
            DIM_CUSTOMER: dimensions.customer_candidates,
            DIM_SELLER: dimensions.seller_candidates,
            DIM_PRODUCT: partial(
                dimensions.product_candidates, translated=needs_translation
            ),
        }
        (key,) = dimension.natural_key
        members = dimensions.members(candidate_builders[dimension](self.staging))
        hash_exprs = [
            f"{expr} AS {name}"
            for name, expr in _dimension_hash_keys(dimension).items()
            if name in columns
        ]
        return members.selectExpr(
            key, *_build_select_exprs(dimension, columns, but=key), *hash_exprs
        )

    @cached_property
    def _hot(self) -> HotKeys:
        return fact.find_staging_hot_keys(self.staging)


def payment_mode() -> Column:
    """Return the payment type label for reports, replacing null with ``NO_PAYMENT``."""
    return coalesce("type_paiement", lit(NO_PAYMENT)).alias("mode_paiement")


def line_totals() -> list[Column]:
    """Return aggregate expressions for the line count and the exact sum of each amount."""
    sums = [
        f"CAST(sum({amount}) AS {TOTAL}) AS {name}"
        for name, amount in _SUM_COLUMNS.items()
    ]
    return [F.expr("count(*) AS nb_lignes"), *map(F.expr, sums)]


def _aggregate_by_attributes(
    totals_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Roll up per-member totals to the attributes in ``group_cols``."""
    if all(
        set(dimension.natural_key) <= set(group_cols)
        for dimension in _get_dimension_projections(group_cols)
    ):
        return totals_df
    sums = [F.expr(f"CAST(sum({name}) AS {TOTAL}) AS {name}") for name in _SUM_COLUMNS]
    return totals_df.groupBy(*group_cols).agg(
        F.expr("sum(nb_lignes) AS nb_lignes"), *sums
    )


def _dimension_hash_keys(dimension: Table) -> dict[str, str]:
    return _id_hash_keys(*dimension.natural_key)


def _id_hash_keys(key: str) -> dict[str, str]:
    """Return SQL for the two halves of an id's 128-bit hash, used in place of a surrogate key."""
    return {f"{key}_code_{seed}": f"xxhash64({seed}, {key})" for seed in (1, 2)}


def _order_totals(product: str, seller: str) -> list[Column]:
    """Return per-order aggregates. Spark prunes unused distinct counts, so they add no cost."""
    return [
        *line_totals(),
        F.expr(f"count(DISTINCT {product}) AS nb_produits"),
        F.expr(f"count(DISTINCT {seller}) AS nb_vendeurs"),
    ]


def _get_dimension_projections(columns: Sequence[str]) -> dict[Table, list[str]]:
    """Map each stored dimension that provides any of ``columns`` to its select expressions."""
    projections = {
        d: _build_select_exprs(d, columns, but=d.primary_key) for d in DIMENSIONS
    }
    return {
        dimension: attributes
        for dimension, attributes in projections.items()
        if attributes
    }


def _get_required_fact_columns(columns: Sequence[str]) -> list[str]:
    """Return the requested fact columns plus the foreign keys needed to look up the rest."""
    keys = [dimension.primary_key for dimension in _get_dimension_projections(columns)]
    return [column for column in FACT_SALES.columns if column in (*columns, *keys)]


def _build_select_exprs(
    dimension: Table, columns: Sequence[str], but: str
) -> list[str]:
    def get_alias(column: str) -> str:
        is_address = column in ("code_postal", "ville", "etat")
        return column + _ADDRESS_SUFFIX[dimension] if is_address else column

    return [
        f"{column} AS {get_alias(column)}"
        for column in dimension.columns
        if column != but and get_alias(column) in columns
    ]
