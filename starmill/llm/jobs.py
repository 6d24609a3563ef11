"""Jobs that run each operator with production settings on a folder of ``<table>.parquet`` inputs.

The jobs return counts and digests instead of large outputs, so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, lower, lpad, sha1

from starmill.llm import (
    bpe,
    language_model,
    neighbours,
    quality,
    simhash,
    toxicity,
    warc,
)
from starmill.llm.lattice import UnigramVocabulary
from starmill.llm.packing import pack
from starmill.llm.page_diff import extract_text
from starmill.llm.pii import detector
from starmill.llm.pii.supervision import generate_synthetic_examples
from starmill.llm.tokenizing import ByteLevelTokenizer, chunk_documents
from starmill.llm.vocabularies import tokenizer_file
from starmill.sources.scratch import materialize, create_working_folder

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
N_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet input table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``. Null ids match no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    return toxicity.train(docs, labels.filter(~in_fold(1, 3)))


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, and add a checksum to each."""
    tokenizer = ByteLevelTokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    chunks = chunk_documents(docs, tokenizer, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarize each page's record."""
    folder = create_working_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder).select(
        col("headers")[warc.PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("n_bytes"),
        sha1("payload").alias("digest"),
        *("record_type", "record_id", "refers_to"),
    )
    return warc.resolve_revisits(records, "page_id", "n_bytes", "digest").selectExpr(
        "page_id",
        "coalesce(original.n_bytes, n_bytes) AS payload_bytes",
        "coalesce(original.digest, digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability using models fitted on a 90% training split."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", in_fold(0, 10).alias("held_out"), "text")
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file("piece_bpe_32k.model")
    )
    return language_model.score(
        docs, language_model.fit(docs.filter("NOT held_out"), vocabulary)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter("vec_id % 20 = 0")
    return neighbours.search(
        neighbours.build_index(embeddings, queries, N_NEIGHBOURS), queries
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each document's quality metrics and failed rules, then apply the current policy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = materialize(quality.with_quality_metrics(docs).drop("text"))
    return quality.apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE.keeps(col("failures"))).alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token training sequences and return each chunk's position."""
    chunks = build_training_chunks(read_table(spark, data_dir, "documents"))
    return pack(chunks.drop("ids"), SEQUENCE_LENGTH)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts of well-formed values by kind and all spans."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    detections = detector.find(docs, detector.train(generate_synthetic_examples(docs)))
    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, s -> s.certain) AS base"
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}"
            for k in detector.KINDS
        ],
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, removing the site's boilerplate."""
    texts = extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list the ``start:end`` spans of its toxic sentences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        "score",
        "predicted",
        expr(
            "array_join(transform(offending, s -> s.start || ':' || s.end), ',') AS offending"
        ),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    vocabulary = bpe.BpeVocabulary.from_rank_file(
        tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
