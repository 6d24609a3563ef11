"""Text classification of reviews to detect dissatisfied customers."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
)

from starmill.functions.text import folded, is_not_blank
from starmill.functions.times import parse_time

CUTOFF = date(2018, 6, 1)
_NUM_HASH_FEATURES = 1 << 16
# Kept small because it is added to every hashed feature, and most of those never occur.
_SMOOTHING = 0.01
_WORD_OR_EMOJI = r"[\p{L}\p{N}]+|\p{So}"


def label_reviews(reviews: DataFrame) -> DataFrame:
    """Label distinct, dated, non-neutral reviews with a message; scores 1-2 are ``mecontent``."""
    return (
        reviews.filter(
            col("review_score").isin(1, 2, 4, 5)
            & is_not_blank("review_comment_message")
        )
        .distinct()
        .withColumns(
            {
                "created_on": parse_time("review_creation_date").cast("date"),
                "mecontent": (col("review_score") <= 2).cast("int"),
            }
        )
        .filter("created_on IS NOT NULL")
    )


def fit(reviews: DataFrame) -> NaiveBayesModel | None:
    """Fit a classifier on labelled reviews, or return ``None`` if either class is missing.

    Naive Bayes needs one pass over the data, whereas a regression needs dozens.
    """
    if reviews.select("mecontent").distinct().count() < 2:
        return None
    return NaiveBayes(labelCol="mecontent", smoothing=_SMOOTHING).fit(
        _with_features(reviews)
    )


def load(path: str) -> NaiveBayesModel:
    """Load a saved model."""
    return NaiveBayesModel.load(path)


def score(model: NaiveBayesModel | None, reviews: DataFrame) -> DataFrame:
    """Add the dissatisfaction probability ``p_mecontent``, based only on title and message."""
    if model is None:
        return reviews.withColumn("p_mecontent", lit(0.5))
    probability = vector_to_array("probability")[1].alias("p_mecontent")
    return model.transform(_with_features(reviews)).select(
        *reviews.columns, probability
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add unigram and bigram features from the normalised text. Bigrams capture negation.

    Feature hashing keeps the model size fixed regardless of vocabulary size.
    """
    text = folded(concat_ws(" ", "review_comment_title", "review_comment_message"))
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(_WORD_OR_EMOJI), 0)
    ngram = NGram(n=2, inputCol="words", outputCol="pairs")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="seen", numFeatures=_NUM_HASH_FEATURES, binary=True
    )
    return (
        reviews.withColumn("words", tokens)
        .transform(ngram.transform)
        .withColumn("terms", concat("words", "pairs"))
        .transform(hashing_tf.transform)
        .transform(Normalizer(inputCol="seen", outputCol="features").transform)
    )
