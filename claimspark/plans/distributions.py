"""Jobs that compute statistics for summary tables, box plots, histograms and density curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.values import map_values
from claimspark.operators.columns import columns_of_kind, parse_dates, rename_columns
from claimspark.operators.distributions import (
    QUARTILES,
    TRANSFORMS,
    box_stats,
    density,
    describe,
    summarize_series,
    histogram,
    melt_numeric,
    quartiles,
    skewness,
    numeric_value_counts,
)
from claimspark.operators.features import SKEWED_AMOUNTS
from claimspark.operators.imputation import fill_constants
from claimspark.operators.joins import join_lookup
from claimspark.operators.merging import (
    claims_with_label,
    join_beneficiaries,
    provider_total_claims,
)
from claimspark.operators.rows import fill_missing_combinations, expand_cohort_scopes
from claimspark.operators.sketches import estimate_quartiles
from claimspark.plans.reports import provider_report
from claimspark.schema import (
    ANNUAL_AMOUNTS,
    CLAIM_AMOUNTS,
    CLAIM_DATES,
    CLAIM_TYPES,
    LABELLED,
    SCOPES,
)
from claimspark.sources.tables import Sources

AMOUNT_BINS = 50
DATE_BINS = 30
CLASS_BINS = 10
PROVIDER_MEAN_BINS = {"reimbursement": 50, "age": 40, "chronic_sum": 20}

CLASS_METRICS = (
    *CLAIM_AMOUNTS,
    "ip_annual_reimbursement_amt",
    "op_annual_reimbursement_amt",
    "chronic_count",
    "age",
)
CLASS_DENSITY_MARGIN = 3.0


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and exact quartiles for the labelled claims' numeric columns."""
    sources = Sources(spark, data_dir)
    claims = sources.claims(LABELLED)
    claim_counts = provider_total_claims(claims)
    merged = join_lookup(
        _load_claims_with_beneficiaries(sources),
        claim_counts,
        ["claim_type", "provider"],
        origin=claims,
    )
    columns = columns_of_kind(merged, "numeric")
    return fill_missing_combinations(
        describe(numeric_value_counts(merged, columns)),
        {"column_name": columns},
        zero=["n"],
    )


def describe_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize inpatient dates: min and max as dates, mean and quartiles as Unix epoch days."""
    claims = expand_cohort_scopes(
        parse_dates(Sources(spark, data_dir).both_cohorts("inpatient"))
    )
    counts = numeric_value_counts(claims, CLAIM_DATES, ["scope"])
    join_keys = ["scope", "column_name"]
    date_bounds = (
        F.date_from_unix_date(F.col(stat).cast("int")).alias(stat)
        for stat in ("min", "max")
    )
    summary = summarize_series(counts).join(quartiles(counts), join_keys)
    summary = summary.select(*join_keys, "n", *date_bounds, "mean", *QUARTILES)
    return fill_missing_combinations(
        summary, {"scope": SCOPES, "column_name": CLAIM_DATES}, zero=["n"]
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quartiles per claim type using a single-pass sketch, without a sort."""
    sources = Sources(spark, data_dir)
    merged = join_beneficiaries(
        sources.all_claims(), sources.both_cohorts("beneficiaries")
    )
    columns = (*CLAIM_AMOUNTS, *ANNUAL_AMOUNTS)
    estimates = estimate_quartiles(merged, columns, ["claim_type"])
    return fill_missing_combinations(
        estimates, {"claim_type": CLAIM_TYPES, "column_name": columns}, zero=["n"]
    )


def skewness_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount skewness before and after a log transform, and flag highly skewed columns."""
    claims = fill_constants(_load_claims_with_beneficiaries(Sources(spark, data_dir)))
    skewness_stats = skewness(melt_numeric(claims, SKEWED_AMOUNTS, logged=True))
    dimensions = {"column_name": SKEWED_AMOUNTS, "transform": TRANSFORMS}
    return fill_missing_combinations(skewness_stats, dimensions, zero=["n"]).fillna(
        {"highly_skewed": False}
    )


def box_stats_and_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics and outlier counts of raw and log amounts per claim type."""
    claims = Sources(spark, data_dir).all_claims()
    stats = box_stats(
        numeric_value_counts(claims, CLAIM_AMOUNTS, ["claim_type"], logged=True)
    )
    dimensions = {
        "claim_type": CLAIM_TYPES,
        "column_name": CLAIM_AMOUNTS,
        "transform": TRANSFORMS,
    }
    return fill_missing_combinations(stats, dimensions, zero=["n", "outliers"])


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the four skewed amount columns before and after a log transform."""
    claims = fill_constants(_load_claims_with_beneficiaries(Sources(spark, data_dir)))
    return histogram(
        numeric_value_counts(claims, SKEWED_AMOUNTS, logged=True), AMOUNT_BINS
    )


def date_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the inpatient claim dates per cohort."""
    claims = parse_dates(Sources(spark, data_dir).both_cohorts("inpatient"))
    return histogram(numeric_value_counts(claims, CLAIM_DATES, ["cohort"]), DATE_BINS)


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim-level histograms of patients' annual inpatient reimbursement by fraud label."""
    claims = _load_claims_with_beneficiaries_and_label(Sources(spark, data_dir))
    counts = numeric_value_counts(
        claims, ["ip_annual_reimbursement_amt"], ["potential_fraud"]
    )
    return histogram(counts, CLASS_BINS).drop("column_name")


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim-level kernel density estimates of six metrics by fraud label."""
    claims = _load_claims_with_beneficiaries_and_label(Sources(spark, data_dir))
    curves = density(
        numeric_value_counts(claims, CLASS_METRICS, ["label"]),
        margin=CLASS_DENSITY_MARGIN,
    )
    return curves.select("column_name", "label", "point", "x", "density")


def provider_mean_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of provider mean reimbursement, patient age and chronic condition score."""
    bins = map_values("measure", PROVIDER_MEAN_BINS)
    return histogram(_provider_mean_value_counts(spark, data_dir), bins)


def provider_mean_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density curves of the provider means, with ``scaled_count`` for histogram overlays."""
    bin_width = F.col("span") / map_values("measure", PROVIDER_MEAN_BINS)
    scaled_count = F.col("density") * F.col("n") * bin_width
    curves = density(_provider_mean_value_counts(spark, data_dir))
    return curves.select(
        "measure", "point", "x", "density", scaled_count.alias("scaled_count")
    )


def _load_claims_with_beneficiaries(sources: Sources) -> DataFrame:
    return join_beneficiaries(sources.claims(LABELLED), sources.beneficiaries(LABELLED))


def _load_claims_with_beneficiaries_and_label(sources: Sources) -> DataFrame:
    providers = sources.providers(LABELLED)
    return claims_with_label(
        _load_claims_with_beneficiaries(sources),
        providers,
        origin=sources.claims(LABELLED),
    )


def _provider_mean_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    column_mapping = {f"mean_{metric}": metric for metric in PROVIDER_MEAN_BINS}
    means = rename_columns(provider_report(spark, data_dir), column_mapping)
    counts = numeric_value_counts(means, list(PROVIDER_MEAN_BINS))
    return counts.withColumnRenamed("column_name", "measure")
