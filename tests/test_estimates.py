"""Tests that validate approximate results against exact values or held-out data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from starmill.cli import all_jobs
from starmill.models import demand, effects, review_text
from starmill.models import jobs as models
from starmill.session import run_concurrently, create_local_dataframe
from starmill.sources.store import Store
from starmill.star.sales import StagedSales
from tests.support import (
    to_multiset,
    item,
    order,
    build_shop_staging,
    fetch_sql_records,
)

MODEL_JOBS = [job for name, job in all_jobs().items() if name.startswith("models.")]


@pytest.fixture(scope="module")
def lines(large_dir) -> pd.DataFrame:
    return pd.DataFrame(fetch_sql_records("sales", large_dir))


@pytest.fixture(scope="module")
def orders(lines) -> pd.DataFrame:
    return lines.drop_duplicates("order_id")


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def test_dissatisfaction_model_is_accurate_and_case_insensitive(
    spark, large_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    scored = models.dissatisfaction(spark, large_dir, model_dir).toPandas()
    assert compute_roc_auc(scored.mecontent, scored.p_mecontent) >= 0.85

    # Synthetic review texts.
    texts = [(None, "não recebi"), (None, "NÃO RECEBI"), ("zzz", "qqq " * 20_000)]
    schema = "review_comment_title string, review_comment_message string"
    reviews_df = create_local_dataframe(spark, texts, schema)
    lower, upper, out_of_vocab = review_text.score(
        review_text.load(model_dir), reviews_df
    ).collect()
    assert lower.p_mecontent == upper.p_mecontent
    assert 0 <= out_of_vocab.p_mecontent <= 1


def test_suggested_categories_beat_majority_class_baseline(spark, large_dir):
    products = models.suggested_categories(spark, large_dir).toPandas()
    held_out = products[products.held_out]
    assert 0.15 <= len(held_out) / products.categorie.count() <= 0.25
    assert set(products.categorie_prevue) <= set(
        products[~products.held_out].categorie.dropna()
    )
    baseline_accuracy = held_out.categorie.value_counts(normalize=True).max()
    assert (
        held_out.categorie == held_out.categorie_prevue
    ).mean() >= 2 * baseline_accuracy


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_segments_are_compact_and_centroids_are_saved(request, spark, tmp_path, folder):
    buyers = models.buyer_segments(
        spark, request.getfixturevalue(folder), str(tmp_path)
    ).toPandas()
    log_features = np.log1p(
        buyers[["recence_jours", "nb_commandes", "ca"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(buyers)), buyers.segment]

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert assigned_sq_distances.sum() <= 0.45 * (scaled_features**2).to_numpy().sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.9
    sizes_df = (
        Store(spark, str(tmp_path))
        .read("segment_centres")
        .select("segment", "nb_personnes")
    )
    assert dict(sizes_df.collect()) == Counter(buyers.segment)


def test_forecast_ignores_purchases_on_or_after_cutoff(spark):
    purchases = [order("past", "2018-09-30"), order("future", "2018-10-01")]

    def run_forecast(items):
        sales = StagedSales(build_shop_staging(spark, purchases, items))
        return to_multiset(demand.forecast_demand(sales).drop("articles_vendus"))

    assert run_forecast([item("past")]) == run_forecast([item("past"), item("future")])


def test_score_factors_are_null_when_a_feature_is_constant(spark):
    ids = range(1, 10)
    staging = build_shop_staging(
        spark,
        [order(f"o{n}", delivered=f"2017-03-1{n}", promised="2017-03-14") for n in ids],
        [item(f"o{n}", price=str(n**2), freight=str(n**3)) for n in ids],
        reviews=[("r", f"o{n}", n % 5 + 1, None, None, None, None) for n in ids],
    )
    factors_df = effects.score_factors(StagedSales(staging))
    assert to_multiset(factors_df.drop("term")) == {(None, None, None, len(ids)): 6}


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_predictions_are_finite_on_edge_case_input(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    job_runners = [
        lambda job=job: job(spark, data_dir).toPandas() for job in MODEL_JOBS
    ]
    prediction_cols = [
        "p_retard",
        "delai_prevu",
        "p_mecontent",
        "segment",
        "articles_prevus",
    ]
    for result in run_concurrently(spark, job_runners):
        values = result.filter([*prediction_cols, "adjusted_days"]).to_numpy(
            dtype=float
        )
        assert np.isfinite(values).all() and (values >= 0).all()
        assert len(result) or folder == "empty_dir"
