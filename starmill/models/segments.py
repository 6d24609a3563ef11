"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, floor, lit, stddev_pop, struct

from starmill.session import run_concurrently
from starmill.sources.scratch import materialize

_RFM_FEATURES = {
    "recency": "recence_jours",
    "frequency": "nb_commandes",
    "spending": "greatest(ca, 0)",
}


def segment_buyers(
    rfm_df: DataFrame, n_segments: int = 5, n_starts: int = 3, cell_width: float = 0.01
) -> DataFrame:
    """Add each buyer's standardised log RFM features and k-means ``segment``.

    Buyers are pre-aggregated into grid cells of ``cell_width`` standard deviations, so k-means
    iterates over weighted cells instead of individual buyers. It can converge to a poor local
    optimum, so the best of several initialisations is used.
    """
    scaled_df = _with_standardized_features(rfm_df)
    cells = _aggregate_by_cell(
        scaled_df, [floor(col(name) / cell_width) for name in _RFM_FEATURES]
    )
    if cells.isEmpty():
        return scaled_df.withColumn("segment", lit(0))
    features = array_to_vector(array(*_RFM_FEATURES))

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=n_segments, seed=seed, tol=0.01, weightCol="n", predictionCol="segment"
        )
        return k_means.fit(cells.withColumn("features", features))

    models = run_concurrently(
        rfm_df.sparkSession, [partial(fit, seed) for seed in range(n_starts)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df.withColumn("features", features)).drop(
        "features"
    )


def _aggregate_by_cell(scaled_df: DataFrame, cell_cols: list[Column]) -> DataFrame:
    """Compute the feature means and buyer count ``n`` for each grid cell."""
    means = [avg(name).alias(name) for name in _RFM_FEATURES]
    cells = scaled_df.groupBy(*cell_cols).agg(*means, count("*").alias("n"))
    return materialize(cells.select(*_RFM_FEATURES, "n"))


def _with_standardized_features(rfm_df: DataFrame) -> DataFrame:
    """Add log RFM features scaled to mean 0 and variance 1. Constant features are set to 0."""
    log_cols = {name: F.expr(f"log1p({expr})") for name, expr in _RFM_FEATURES.items()}
    stats = rfm_df.agg(
        *[struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_cols.values()]
    ).first()
    return rfm_df.withColumns(
        {
            name: (log_cols[name] - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(log_cols, stats, strict=True)
        }
    )


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Compute each segment's size and centroid, plus unscaled RFM means for interpretability."""
    avg_cols = (*_RFM_FEATURES, "recence_jours", "nb_commandes", "ca")
    return segmented.groupBy("segment").agg(
        count("*").alias("nb_personnes"),
        *[avg(column).alias(column) for column in avg_cols],
    )
