"""Jobs that run the corpus operators on a data directory. Most return one row per document or page.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm import archive, bpe, pii, substrings, token_files, warc
from claimspark.llm.decontamination import ContainmentSearch
from claimspark.llm.fill_in_middle import FillInMiddle
from claimspark.llm.filter_audit import FilterAudit
from claimspark.llm.ngram_join import ngram_classes
from claimspark.llm.quality import RuleEnsemble
from claimspark.llm.simhash import SimHash
from claimspark.llm.spot_signatures import SpotSigs
from claimspark.llm.toxicity import ToxicityModel
from claimspark.sources.outputs import publish

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in each document.

    The counts and ``base_sha256`` cover rule-based matches; ``spans`` also lists bootstrapped ones.
    """
    detections = pii.PatternBootstrapper().find(_read_texts(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels from training."""
    docs = _read_texts(spark, data_dir)
    scored = fit_toxicity(docs, read_table(spark, data_dir, "labels")).score(docs)
    return _with_prediction(scored, _toxicity_held_out(), threshold=0.5)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model used by `toxicity_scores`, excluding the held-out labels."""
    return ToxicityModel.fit(docs, labels.where(~_toxicity_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out 25% of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = RuleEnsemble.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _with_prediction(model.score(docs), held_out, threshold=0.7)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word span that occurs more than once and hash each document's remaining text."""
    deduplicated = substrings.remove_repeated_spans(_read_texts(spark, data_dir))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store pages in a content-addressed archive, export it as WARC files, and index those files."""
    with publish(spark, output_dir) as output:
        records = warc.build_page_records(read_table(spark, data_dir, "pages"))
        archive.store_records(records, output.path("archive"))
        warc.write_warc(
            archive.load_records(spark, output.path("archive")), output.path("warc")
        )
    return warc.build_page_index(warc.read_warc(spark, output.path("warc")))


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    encoder = token_files.TextEncoder(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    with publish(spark, output_dir) as output:
        folder = output.path("tokens")
        token_files.write_token_files(
            _read_texts(spark, data_dir), folder, encoder, END_OF_DOCUMENT
        )
    return token_files.read_token_files(spark, folder).select(
        "doc_id",
        "start",
        F.expr("length(id_bytes) div 4").alias("n_tokens"),
        F.crc32("id_bytes").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, with the count and ids of those items."""
    items = read_table(spark, data_dir, "benchmark")
    return (
        ContainmentSearch()
        .flag(_read_texts(spark, data_dir), items)
        .select(
            "doc_id",
            "contaminated",
            F.size("item_ids").cast("long").alias("n_items"),
            "containment",
            F.array_join("item_ids", ",").alias("item_ids"),
        )
    )


def spot_signature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SpotSigs fingerprints have at least 80% similarity."""
    return SpotSigs().near_duplicates(_read_texts(spark, data_dir))


def ngram_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have at least 90% Jaccard similarity."""
    return ngram_classes(
        _read_texts(spark, data_dir), words=3, percent=90, count_links=False
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, and hash its token ids and decoded bytes."""
    codec = bpe.BytePairCodec.from_file(tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.round_trip(_read_texts(spark, data_dir), codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move a random line span to the end of each document and hash the output and restored text."""
    fim = FillInMiddle()
    restored = fim.restore(F.col("output"), F.col("form"))
    return fim.transform(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source, the documents removed at each step of all 120 orderings of five filters."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return FilterAudit().run(docs, labels)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHashes over four-word shingles are within Hamming distance 4."""
    return SimHash(words=4).classes(_read_texts(spark, data_dir))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _toxicity_held_out() -> Column:
    return _in_fold(0, of=5)


def _with_prediction(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
