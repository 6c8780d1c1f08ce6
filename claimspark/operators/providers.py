"""Provider-level aggregations of claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.people import chronic_sum
from claimspark.functions.values import coalesce_zero, predicted_class
from claimspark.operators.columns import parse_dates
from claimspark.operators.merging import cohort_keys, join_beneficiaries
from claimspark.operators.ordering import with_row_number
from claimspark.schema import INPATIENT, OUTPATIENT, chronic_columns
from claimspark.sources.workspace import checkpoint

PROVIDER_METRICS = {
    "inpatient_rows": f"count_if(claim_type = '{INPATIENT}')",
    "outpatient_rows": f"count_if(claim_type = '{OUTPATIENT}')",
    "patients": "count(DISTINCT bene_id)",
    "mean_reimbursement": "avg(insc_claim_amt_reimbursed)",
    "mean_duration": "avg(datediff(claim_end_dt, claim_start_dt))",
    "mean_age": "avg(age)",
    "mean_chronic_count": "avg(chronic_count)",
}


def count_claims_by_year(claims: DataFrame, *by: str) -> DataFrame:
    """Return ``claim_count`` per ``claim_year`` and ``by`` for claims with a valid start date."""
    with_year = parse_dates(claims).withColumn("claim_year", F.year("claim_start_dt"))
    counts = with_year.groupBy("claim_year", *by).agg(F.count("*").alias("claim_count"))
    return counts.dropna(subset="claim_year")


def summarize_providers(claims: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Count each provider's dated claims by type and average its reimbursement and patient metrics.

    Averages are taken over claims, not distinct patients.
    """
    chronic_cols = chronic_columns(beneficiaries.columns)
    with_chronic_sum = beneficiaries.withColumn(
        "chronic_sum", chronic_sum(chronic_cols)
    )
    claim_type = F.col("claim_type")
    is_dated_inpatient = (claim_type == INPATIENT) & F.isnotnull("admission_dt")
    is_dated_outpatient = (claim_type == OUTPATIENT) & F.isnotnull("claim_start_dt")
    per_provider = join_beneficiaries(claims, with_chronic_sum).groupBy("provider")
    return per_provider.agg(
        F.count_if(is_dated_inpatient).alias("inpatient_claims"),
        F.count_if(is_dated_outpatient).alias("outpatient_claims"),
        F.avg("insc_claim_amt_reimbursed").alias("mean_reimbursement"),
        F.avg("age").alias("mean_age"),
        F.avg(coalesce_zero("chronic_sum")).alias("mean_chronic_sum"),
        F.avg("chronic_count").alias("mean_chronic_count"),
    )


def compute_provider_metrics(claims: DataFrame) -> DataFrame:
    """Compute `PROVIDER_METRICS` per provider from claims already joined to beneficiaries."""
    metrics = (F.expr(sql).alias(name) for name, sql in PROVIDER_METRICS.items())
    return claims.groupBy(cohort_keys(claims, "provider")).agg(*metrics)


def rank_by_flagged_amount(scored_claims: DataFrame) -> DataFrame:
    """Rank providers for audit by the total amount of claims flagged as fraud, rounded to cents."""
    flagged = predicted_class(F.col("probability"))
    totals = scored_claims.groupBy("provider").agg(
        F.count("*").alias("scored_claims"),
        F.sum(flagged).alias("flagged_claims"),
        F.avg("probability").alias("mean_probability"),
        coalesce_zero(F.sum(flagged * F.col("insc_claim_amt_reimbursed"))).alias(
            "flagged_amount"
        ),
    )
    # A retried task may sum doubles in a different order, so checkpoint the totals before sorting.
    order_by = [F.round("flagged_amount", 2).desc(), "provider"]
    ranked = with_row_number(checkpoint(totals), order_by, position="rank")
    return ranked.select("provider", "rank", *totals.columns[1:])
