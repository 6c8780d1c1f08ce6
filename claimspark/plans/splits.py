"""Jobs that split the labelled claims for training. All are deterministic for a given seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimspark.operators.merging import claims_with_label
from claimspark.operators.splits import (
    SEED,
    VALIDATION_SHARE,
    split_by_key,
    split_by_label,
)
from claimspark.schema import LABELLED
from claimspark.sources.tables import Sources

_CLAIM_COLUMNS = ("claim_type", "claim_id", "label")
_QUOTA_COLUMNS = ("label_rows", "label_test_rows")


def random_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split claims into approximately 80% train and 20% test.

    The split is keyed on claim ID, so adding claims does not change existing assignments.
    """
    return split_by_key(_labelled_claims(spark, data_dir), "claim_id", seed=seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split claims into exactly 80% train and 20% test, stratified by label."""
    split = split_by_label(_labelled_claims(spark, data_dir), seed=seed)
    return split.select(*_CLAIM_COLUMNS, "split", *_QUOTA_COLUMNS)


def train_validation_test_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Split claims into exactly 64% train, 16% validation and 20% test, stratified by label."""
    claims = _labelled_claims(spark, data_dir)
    split = split_by_label(claims, validation=VALIDATION_SHARE, seed=seed)
    return split.select(
        *_CLAIM_COLUMNS, "split", *_QUOTA_COLUMNS, "label_validation_rows"
    )


def _labelled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Sources(spark, data_dir)
    return claims_with_label(
        sources.claims(LABELLED), sources.providers(LABELLED)
    ).select(*_CLAIM_COLUMNS)
