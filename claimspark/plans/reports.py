"""Jobs that report on providers and on the fraud label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.values import coalesce_zero
from claimspark.operators.frequencies import percent_of_total
from claimspark.operators.joins import join_lookup
from claimspark.operators.providers import summarize_providers, count_claims_by_year
from claimspark.schema import LABELLED
from claimspark.sources.tables import Sources
from claimspark.sources.workspace import checkpoint


def mean_reimbursement_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count and mean reimbursement per claim for each fraud label."""
    sources = Sources(spark, data_dir)
    # Aggregate by provider before the join to avoid skew from high-volume providers.
    by_provider = sources.claims(LABELLED).groupBy("provider")
    provider_totals = by_provider.agg(
        F.count("*").alias("claim_rows"),
        F.count("insc_claim_amt_reimbursed").alias("amounts"),
        F.sum("insc_claim_amt_reimbursed").alias("reimbursed"),
    )
    labelled_totals = provider_totals.join(sources.providers(LABELLED), "provider")
    by_label = labelled_totals.dropna(subset="potential_fraud").groupBy(
        "potential_fraud"
    )
    return by_label.agg(
        F.sum("claim_rows").alias("claim_rows"),
        F.try_divide(F.sum("reimbursed"), F.sum("amounts")).alias("mean_reimbursement"),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider and claim counts and percentages for each fraud label."""
    sources = Sources(spark, data_dir)
    claim_counts = sources.claims(LABELLED).groupBy("provider").count()
    providers = sources.providers(LABELLED).dropna(subset="potential_fraud")
    by_label = providers.join(claim_counts, "provider", "left").groupBy(
        "potential_fraud"
    )
    count_exprs = (
        F.count("*").alias("providers"),
        coalesce_zero(F.sum("count")).alias("claim_rows"),
    )
    label_counts = checkpoint(by_label.agg(*count_exprs))
    return label_counts.select(
        "*",
        percent_of_total(label_counts, "providers").alias("provider_pct"),
        percent_of_total(label_counts, "claim_rows").alias("claim_pct"),
    )


def provider_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claim counts by type, mean reimbursement, patient age and conditions per provider."""
    sources = Sources(spark, data_dir)
    return summarize_providers(
        sources.all_claims(), sources.both_cohorts("beneficiaries")
    )


def claims_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by start year."""
    return count_claims_by_year(Sources(spark, data_dir).all_claims())


def claims_per_provider_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by provider and year, and add each year's total."""
    counts = checkpoint(
        count_claims_by_year(Sources(spark, data_dir).all_claims(), "provider")
    )
    yearly_totals = counts.groupBy("claim_year").agg(
        F.sum("claim_count").alias("year_claims")
    )
    return join_lookup(counts, yearly_totals, ["claim_year"])
