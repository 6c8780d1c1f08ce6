"""Corpus pipeline: toxicity filtering, deduplication, decontamination, PII masking, tokenization.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns and pass null and empty texts through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm import bpe, jobs
from claimspark.llm.decontamination import ContainmentSearch
from claimspark.llm.documents import text_or_empty
from claimspark.llm.ngram_join import drop_near_duplicates
from claimspark.llm.pii import PatternBootstrapper
from claimspark.sources.workspace import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    return jobs.fit_toxicity(docs, jobs.read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return ContainmentSearch().drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, and recompute ``n_chars`` for non-null texts."""
    masked = PatternBootstrapper().redact(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.coalesce(length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether decoding restores its text."""
    codec = bpe.BytePairCodec.from_file(jobs.tokenizer_path(jobs.RANK_FILE))
    return bpe.round_trip(docs, codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_or_empty().cast("binary")).alias("decodes_exactly"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each to Parquet in shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
