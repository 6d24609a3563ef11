"""Predict delivery duration and late-delivery risk at purchase time.

Each categorical feature, such as seller or route, is target-encoded using the log delivery days
(``pace``) of past orders. The encodings are stored in a table, so they scale to any number of
sellers while the regression needs only a few coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import ClassVar, Self

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    struct,
    when,
)

from starmill.operators.joins import lookup_join
from starmill.session import run_concurrently
from starmill.sources.files import HadoopFileSystem
from starmill.sources.scratch import materialize
from starmill.star.sales import Sales

CUTOFF = date(2018, 6, 1)

# Features available at purchase time, mapped to their SQL expressions.
_CATEGORICAL_FEATURES = {
    "destination": "etat_client",
    "route": "concat_ws('>', sender.etat_vendeur, etat_client)",
    "payment": "type_paiement",
    "season": "string(month(full_date))",
    "seller": "sender.seller_id",
}
_FOLDS = 4
_PRIOR_ORDERS = 5


def build_order_features(sales: Sales, max_promise_days: int = 365) -> DataFrame:
    """Return one row per order with its features and labels, using its first line's seller.

    A promised lead time above ``max_promise_days`` is treated as a data entry error. It is capped
    at that value in ``credible_days`` so that the regressions do not extrapolate from it.
    """
    order_cols = (
        "order_id",
        "full_date",
        "estimated_at",
        "etat_client",
        "type_paiement",
    )
    outcome_cols = ("delai_livraison", "retard_livraison")
    seller_cols = ("order_item_id", "seller_id", "etat_vendeur")
    return (
        sales.lines(*order_cols, *outcome_cols, *seller_cols)
        .groupBy(*order_cols, *outcome_cols)
        .agg(F.min(struct(*seller_cols)).alias("sender"))
        .selectExpr(
            "order_id",
            "full_date",
            "datediff(estimated_at, full_date) AS promised_days",
            f"least(greatest(promised_days, 0), {max_promise_days}) AS credible_days",
            *[
                f"{expr} AS {feature}"
                for feature, expr in _CATEGORICAL_FEATURES.items()
            ],
            *outcome_cols,
            "int(retard_livraison > 0) AS est_en_retard",
        )
    )


def split_by_cutoff(orders: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split orders into train (delivered before the cutoff) and test (placed on or after it)."""
    cutoff_sql = f"DATE '{cutoff}'"
    train_df = orders.filter(
        f"full_date < {cutoff_sql} AND full_date + delai_livraison < {cutoff_sql}"
    )
    return train_df, orders.filter(f"full_date >= {cutoff_sql}")


@dataclass(frozen=True)
class DeliveryModel:
    """Target encodings (``paces``) and a regression, which is ``None`` without training data."""

    paces: DataFrame
    regression: Model | None

    output: ClassVar[str]
    label: ClassVar[str]
    default: ClassVar[str]
    regression_type: ClassVar[type]

    @staticmethod
    def estimator():
        """Return the estimator to fit on ``features`` and ``label``."""
        raise NotImplementedError

    @staticmethod
    def prediction() -> Column:
        """Return the prediction expression over the fitted regression's output columns."""
        raise NotImplementedError

    @classmethod
    def fit(cls, orders: DataFrame) -> Self:
        """Fit the model on the output of ``build_order_features``.

        Uses out-of-fold target encoding. Otherwise each order's label would leak into its own
        features and the regression would overfit to rare sellers.
        """
        orders = orders.selectExpr(
            "*",
            "log1p(greatest(delai_livraison, 0)) AS pace",
            f"pmod(hash(order_id), {_FOLDS}) AS fold",
        )
        global_mean = orders.agg(avg("pace")).first()[0]

        def encode_out_of_fold(fold: int) -> Column:
            residual = when(col("fold") != fold, col("pace") - (global_mean or 0.0))
            return F.sum(residual) / (count(residual) + _PRIOR_ORDERS)

        encodings = materialize(
            orders.unpivot(
                ["fold", "pace"], list(_CATEGORICAL_FEATURES), "trait", "level"
            )
            .groupBy("trait", "level")
            .agg(array(*map(encode_out_of_fold, range(_FOLDS + 1))).alias("paces"))
        )
        if global_mean is None:
            return cls(encodings, None)
        encoded_orders = _with_features(orders, encodings, "fold")
        train_df = materialize(
            encoded_orders.selectExpr("features", f"{cls.label} AS label")
        )
        return cls(encodings, cls.estimator().fit(_vectorize_features(train_df)))

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add the prediction column, using only the categorical features and promised days."""
        if self.regression is None:
            return orders.selectExpr("*", f"double({self.default}) AS {self.output}")
        scored = self.regression.transform(
            _vectorize_features(_with_features(orders, self.paces, _FOLDS))
        )
        return scored.select(*orders.columns, self.prediction().alias(self.output))

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        writes = [partial(self.paces.write.parquet, f"{folder}/paces")]
        if self.regression is not None:
            writes.append(partial(self.regression.save, f"{folder}/regression"))
        run_concurrently(self.paces.sparkSession, writes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        is_fitted = HadoopFileSystem(spark, folder).exists("regression")
        regression = (
            cls.regression_type.load(f"{folder}/regression") if is_fitted else None
        )
        return cls(spark.read.parquet(f"{folder}/paces"), regression)


class DeliveryDays(DeliveryModel):
    """Predicts delivery days. Fitting in log space targets the median, for a low absolute error."""

    output, label, default = "delai_prevu", "pace", "greatest(promised_days, 0)"
    regression_type = LinearRegressionModel

    @staticmethod
    def estimator():
        return LinearRegression(solver="normal", regParam=1e-4)

    @staticmethod
    def prediction() -> Column:
        return greatest(expm1("prediction"), lit(0.0))


class LateRisk(DeliveryModel):
    """Predicts the probability that an order arrives after its promised date."""

    output, label, default = "p_retard", "est_en_retard", "0.5"
    regression_type = LogisticRegressionModel

    @staticmethod
    def estimator():
        return LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)

    @staticmethod
    def prediction() -> Column:
        return vector_to_array("probability")[1]


def _with_features(
    orders: DataFrame, encodings: DataFrame, excluded_fold: str | int
) -> DataFrame:
    for feature in _CATEGORICAL_FEATURES:
        lookup_df = encodings.filter(f"trait = '{feature}'").select("level", "paces")
        orders = lookup_join(
            orders, lookup_df.toDF(feature, f"{feature}_paces"), feature, "left"
        )
    feature_exprs = [
        "log1p(credible_days)",
        "double(promised_days IS NULL)",
        *[
            f"coalesce({feature}_paces[{excluded_fold}], 0)"
            for feature in _CATEGORICAL_FEATURES
        ],
    ]
    return orders.selectExpr("*", f"array({', '.join(feature_exprs)}) AS features")


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
