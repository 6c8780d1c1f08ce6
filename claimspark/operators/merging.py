"""Join claims to their beneficiaries, providers and scores.

DataFrames hold one cohort, or both with a ``cohort`` column that becomes part of the join key.
When chaining joins, pass the source claims as ``origin`` so that skewed patient and provider keys
are detected there. See `SizedTable.join_to`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.people import AS_OF_YEAR, age, chronic_count
from claimspark.functions.values import FRAUD_LABEL_MAP, fraud_label
from claimspark.operators.columns import reorder_columns, parse_dates, rename_columns
from claimspark.operators.joins import (
    SALT,
    SizedTable,
    join_dimension,
    left_join,
    with_salt,
)
from claimspark.schema import CLAIM_TYPES, chronic_columns

# Maps each claim type to its count column in provider-level tables.
CLAIM_COUNT_COLUMNS = {kind: f"_{kind.lower()}_claims" for kind in CLAIM_TYPES}


def cohort_keys(df: DataFrame, *keys: str) -> list[str]:
    """Return ``keys``, with ``cohort`` prepended if ``df`` has that column."""
    return ["cohort", *keys] if "cohort" in df.columns else list(keys)


def enrich_beneficiaries(
    beneficiaries: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Parse beneficiary dates and add ``age`` and ``chronic_count``."""
    chronic_cols = chronic_columns(beneficiaries.columns)
    derived_cols = {
        "age": age("dob", as_of_year),
        "chronic_count": chronic_count(chronic_cols),
    }
    return parse_dates(beneficiaries).withColumns(derived_cols)


def join_beneficiaries(
    claims: DataFrame,
    beneficiaries: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Left join claims to enriched beneficiaries, parsing the dates on both sides."""
    enriched = enrich_beneficiaries(beneficiaries, as_of_year)
    keys = cohort_keys(beneficiaries, "bene_id")
    return join_dimension(parse_dates(claims), enriched, keys, "left", origin)


def join_provider_labels(
    claims: DataFrame, providers: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Left join claims to providers, adding all provider columns including the fraud label."""
    return join_dimension(
        claims, providers, cohort_keys(providers, "provider"), "left", origin
    )


def claims_with_label(
    claims: DataFrame, providers: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Inner join claims to providers with a valid ``potential_fraud`` and add a 0/1 ``label``."""
    valid_providers = providers.where(F.col("potential_fraud").isin(*FRAUD_LABEL_MAP))
    labels = valid_providers.withColumn("label", fraud_label("potential_fraud"))
    return join_dimension(
        claims, labels, cohort_keys(providers, "provider"), "inner", origin
    )


def claims_with_scores(claims: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join claims to ``scores`` on ``claim_id``."""
    return join_dimension(claims, scores, ["claim_id"], "inner")


def provider_total_claims(claims: DataFrame) -> DataFrame:
    """Compute ``total_claims`` per provider and claim type, including duplicates."""
    keys = cohort_keys(claims, "claim_type", "provider")
    return claims.groupBy(*keys).agg(F.count("claim_id").alias("total_claims"))


def join_providers_and_patients(
    claims: DataFrame,
    stats: SizedTable,
    join_patients: Callable[[DataFrame], DataFrame],
    total_col: str = "total_claims",
) -> DataFrame:
    """Join stored claims to provider ``stats`` and patient data.

    ``total_col`` takes its value from the `CLAIM_COUNT_COLUMNS` entry for the claim's type.
    Stats that need a shuffle are joined before ``join_patients``, while the claims are narrow.
    Broadcast stats are joined after it, so their columns are never shuffled.
    """
    keys = cohort_keys(stats.table, "provider")
    df = with_salt(claims)
    by_type = (
        F.when(F.col("claim_type") == kind, F.col(name))
        for kind, name in CLAIM_COUNT_COLUMNS.items()
    )
    claim_count = F.coalesce(*by_type)

    def join_stats(df: DataFrame) -> DataFrame:
        joined = stats.join_to(df, keys, origin=claims)
        return joined.withColumn(total_col, claim_count).drop(
            *CLAIM_COUNT_COLUMNS.values()
        )

    return (
        join_stats(join_patients(df))
        if stats.is_small
        else join_patients(join_stats(df))
    )


def merge_sources(
    claims: DataFrame,
    beneficiaries: DataFrame,
    providers: DataFrame,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Denormalize stored claims with parsed dates, provider claim counts, patients and labels."""
    # Combine counts and labels at provider grain so the claims are joined by provider only once.
    count_aggs = (
        F.max(F.when(F.col("claim_type") == kind, F.col("total_claims"))).alias(name)
        for kind, name in CLAIM_COUNT_COLUMNS.items()
    )
    totals = (
        provider_total_claims(claims)
        .groupBy(cohort_keys(claims, "provider"))
        .agg(*count_aggs)
    )
    keys = cohort_keys(providers, "provider")
    # Rename conflicting provider columns up front so the names do not depend on join order.
    used_names = {
        *claims.columns,
        *enrich_beneficiaries(beneficiaries).columns,
    }.difference(keys)
    providers = rename_columns(
        providers, {name: f"{name}_of_provider" for name in used_names}
    )
    stats = SizedTable.of(left_join(totals, providers, keys))

    def join_patients(df: DataFrame) -> DataFrame:
        return join_beneficiaries(df, beneficiaries, as_of_year, claims)

    total_col = (
        "total_claims_of_provider" if "total_claims" in used_names else "total_claims"
    )
    merged = join_providers_and_patients(claims, stats, join_patients, total_col).drop(
        SALT
    )
    provider_cols = [
        total_col,
        *(name for name in providers.columns if name not in keys),
    ]
    other_cols = (name for name in merged.columns if name not in provider_cols)
    return reorder_columns(
        merged, [*claims.columns, "total_claims", *other_cols, *provider_cols]
    )
