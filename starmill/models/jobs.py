"""Model jobs that run on a directory of staged Parquet tables.

Fitted models are saved to ``output``, which defaults to a new path in the shared scratch directory.
Scoring uses the reloaded model because a freshly fitted one holds a SparkSession reference that
tasks would have to serialise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas
from starmill.models import categories, delivery, demand, effects, review_text, segments
from starmill.reports.customers import compute_rfm_metrics
from starmill.sources.scratch import materialize, new_scratch_path
from starmill.sources.staging import Staging
from starmill.sources.store import Store
from starmill.star.dimensions import MEMBER_BUILDERS
from starmill.star.sales import StagedSales


def _backtest(
    model_cls: type[delivery.DeliveryModel], orders: DataFrame, output: str | None
) -> DataFrame:
    """Train on orders settled before the cutoff, save the model, and score later orders."""
    train_df, test_df = delivery.split_by_cutoff(materialize(orders), delivery.CUTOFF)
    model_path = output or new_scratch_path(orders.sparkSession, "model")
    model_cls.fit(train_df).save(model_path)
    return model_cls.load(orders.sparkSession, model_path).predict(test_df)


def late_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a late-delivery classifier on orders before the cutoff and score later orders."""
    orders = delivery.build_order_features(StagedSales.from_parquet(spark, data_dir))
    scored = _backtest(
        delivery.LateRisk, orders.filter("retard_livraison IS NOT NULL"), output
    )
    return scored.select("order_id", "est_en_retard", "p_retard")


def delivery_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a delivery-time model on orders before the cutoff and score later orders."""
    orders = delivery.build_order_features(StagedSales.from_parquet(spark, data_dir))
    scored = _backtest(
        delivery.DeliveryDays, orders.filter("delai_livraison >= 0"), output
    )
    return scored.select("order_id", "delai_livraison", "delai_prevu")


def dissatisfaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a dissatisfaction classifier on reviews before the cutoff and score later reviews."""
    staged = Staging.from_parquet(spark, data_dir)[schemas.STG_REVIEWS]
    reviews = materialize(review_text.label_reviews(staged))
    before_cutoff = f"created_on < DATE '{review_text.CUTOFF}'"
    model = review_text.fit(reviews.filter(before_cutoff))
    if model is not None:
        model_path = output or new_scratch_path(spark, "model")
        model.save(model_path)
        model = review_text.load(model_path)
    scored = review_text.score(model, reviews.filter(f"NOT {before_cutoff}"))
    return scored.select("review_id", "order_id", "mecontent", "p_mecontent")


def suggested_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every product from its weight and size."""
    products = MEMBER_BUILDERS[schemas.DIM_PRODUCT](
        Staging.from_parquet(spark, data_dir)
    )
    return categories.suggest_categories(materialize(products))


def buyer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster buyers into five segments and save each segment's centroid and size."""
    rfm_df = compute_rfm_metrics(StagedSales.from_parquet(spark, data_dir))
    segmented = segments.segment_buyers(rfm_df)
    Store(spark, output).save("segment_centres", segments.segment_centres(segmented))
    return segmented.select(*rfm_df.columns, "segment")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily units per category, alongside actual sales."""
    return demand.forecast_demand(StagedSales.from_parquet(spark, data_dir))


def delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of seller and destination state on delivery time."""
    return effects.delay_effects(StagedSales.from_parquet(spark, data_dir))


def score_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of lateness, size, price and freight on an order's review score."""
    return effects.score_factors(StagedSales.from_parquet(spark, data_dir))
