"""Preprocess raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written as Parquet to
shared storage and read back, so losing an executor never recomputes an earlier stage.

All stages but the last preserve their input columns, whatever their names. Null text is treated
as empty, duplicate rows are evaluated consistently, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from starmill.llm import jobs, quality, simhash, toxicity
from starmill.llm.packing import pack
from starmill.llm.pii import detector
from starmill.llm.pii.supervision import generate_synthetic_examples
from starmill.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table in ``sf_dir`` and drop toxic documents."""
    model = jobs.train_toxicity_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return (
        toxicity.score(_wrap_row_in_struct(docs), model)
        .filter("predicted = 0")
        .select("doc.*")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including empty ones."""
    return (
        quality.apply_policy(quality.with_quality_metrics(_wrap_row_in_struct(docs)))
        .filter("kept")
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for redacted documents."""
    redacted = detector.redact(
        _wrap_row_in_struct(docs), detector.train(generate_synthetic_examples(docs))
    )
    redacted_doc = col("doc").withField("text", col("text"))
    if length_type := dict(docs.dtypes).get("n_chars"):
        redacted_doc = redacted_doc.withField(
            "n_chars", length("text").cast(length_type)
        )
    doc = when(col("n_redacted") > 0, redacted_doc).otherwise(col("doc"))
    return redacted.select(inline(array(doc)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    ``starmill.llm.packing.assemble`` combines these into one row per sequence.
    """
    packed = pack(jobs.build_training_chunks(docs), jobs.SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the row in a ``doc`` struct beside ``text`` so operators can't overwrite its columns."""
    return docs.select(struct("*").alias("doc"), "text")
