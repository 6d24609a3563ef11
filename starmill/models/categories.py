"""Predict a product's category from its weight, size and photo count."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    lit,
    log,
    nullif,
    pmod,
    xxhash64,
    zeroifnull,
)

from starmill.functions.text import folded
from starmill.star.dimensions import NO_CATEGORY, PRODUCT_MEASURES


def suggest_categories(products: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Predict a category for every row of the product dimension.

    Within a category the measures are roughly log-normal and independent, so their logs suit
    Gaussian naive Bayes, which trains in one pass. Missing measures are mean-imputed. A percentage
    of the categorised products, selected by id hash, is held out for evaluation.
    """
    category = nullif(folded("categorie_pt"), lit(NO_CATEGORY))
    in_holdout = pmod(xxhash64("product_id"), lit(100)) < holdout_percent
    products = products.select(
        "product_id",
        category.alias("categorie"),
        (category.isNotNull() & in_holdout).alias("held_out"),
        *[log(measure).alias(measure) for measure in PRODUCT_MEASURES],
    )
    output_cols = ("product_id", "categorie", "held_out")
    train_filter = "categorie IS NOT NULL AND NOT held_out"

    train_df = products.filter(train_filter)
    train_stats = train_df.agg(
        count("*").alias("n"), *[zeroifnull(avg(m)).alias(m) for m in PRODUCT_MEASURES]
    ).first()
    if not train_stats.n:
        return products.selectExpr(*output_cols, "string(NULL) AS categorie_prevue")
    imputed = [
        coalesce(measure, lit(train_stats[measure])) for measure in PRODUCT_MEASURES
    ]
    features = array_to_vector(array(*imputed)).alias("features")

    stages = [
        StringIndexer(inputCol="categorie", outputCol="label", handleInvalid="skip"),
        NaiveBayes(modelType="gaussian"),
    ]
    indexer, classifier = (
        Pipeline(stages=stages).fit(train_df.select("categorie", features)).stages
    )
    predictions = classifier.setProbabilityCol("").transform(
        products.select(*output_cols, features)
    )
    label_decoder = IndexToString(inputCol="prediction", outputCol="categorie_prevue")
    return (
        label_decoder.setLabels(indexer.labels)
        .transform(predictions)
        .select(*output_cols, "categorie_prevue")
    )
