"""Data quality and profiling jobs for source tables: shapes, nulls, duplicates and top values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.functions.dates import parse_date
from claimspark.functions.values import fraud_label
from claimspark.operators.columns import columns_of_kind
from claimspark.operators.completeness import (
    describe_tables,
    distinct_by_scope,
    filled_counts,
    rank_missing,
)
from claimspark.operators.frequencies import summarize_values, top_values, value_counts
from claimspark.operators.merging import join_beneficiaries, join_provider_labels
from claimspark.operators.profiling import profile_cohorts
from claimspark.operators.rows import (
    append_cohorts,
    fill_missing_combinations,
    head,
    union_claim_types,
    union_tagged,
)
from claimspark.operators.sketches import estimate_distinct
from claimspark.schema import (
    CLAIM_DATES,
    CLAIM_TYPES,
    COHORTS,
    IDENTIFIERS,
    LABELLED,
    SCOPES,
)
from claimspark.sources.tables import Sources

PREVIEW_ROWS = 20
TOP_VALUES = 10
TOP_MISSING_COLUMNS = 15


def audit_claim_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals per claim table: row counts, valid dates, unmatched IDs and amounts."""
    sources = Sources(spark, data_dir)
    group_keys = ["cohort", "claim_type"]
    is_valid_date = {name: parse_date(F.col(name)).isNotNull() for name in CLAIM_DATES}
    invalid_date_flags = (
        F.isnotnull(name) & ~is_valid for name, is_valid in is_valid_date.items()
    )
    claims = sources.all_claims().withColumns(
        {
            "has_start": is_valid_date["claim_start_dt"],
            "has_admission": is_valid_date["admission_dt"],
            "has_bad_date": F.greatest(*invalid_date_flags),
        }
    )
    beneficiaries = sources.both_cohorts("beneficiaries").withColumn(
        "known_person", F.lit(True)
    )
    providers = sources.both_cohorts("providers").withColumn(
        "known_provider", F.lit(True)
    )
    merged = join_provider_labels(
        join_beneficiaries(claims, beneficiaries), providers, origin=claims
    )

    amount = F.col("insc_claim_amt_reimbursed")
    max_column = "max_ip_annual_reimbursement"
    audit = merged.groupBy(group_keys).agg(
        F.count("*").alias("claim_rows"),
        F.count_distinct("claim_id").alias("distinct_claims"),
        F.count_if("has_start").alias("with_start_date"),
        F.count_if("has_admission").alias("with_admission_date"),
        F.count_if("has_bad_date").alias("with_bad_date"),
        F.count_if(F.isnull("known_person")).alias("no_beneficiary"),
        F.count_if(F.isnull("known_provider")).alias("no_provider"),
        F.max("ip_annual_reimbursement_amt").alias(max_column),
        F.sum(amount).alias("reimbursed"),
        F.sum(amount * fraud_label("potential_fraud")).alias("fraud_reimbursed"),
    )
    total_columns = [
        name for name in audit.columns if name not in (*group_keys, max_column)
    ]
    return fill_missing_combinations(
        audit, {"cohort": COHORTS, "claim_type": CLAIM_TYPES}, zero=total_columns
    )


def preview_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw claims of each table by claim ID, to spot-check a load."""
    sources = Sources(spark, data_dir)

    def preview_table(table_name: str) -> DataFrame:
        claims = sources.table(table_name)
        # Compute the cutoff ID first so the scan of all columns can skip nearly every row group.
        first_ids = claims.select("claim_id").orderBy("claim_id").limit(PREVIEW_ROWS)
        cutoff_id = first_ids.agg(F.max("claim_id")).scalar()
        return head(
            claims.where(F.col("claim_id") <= cutoff_id), ["claim_id"], PREVIEW_ROWS
        )

    cohort_previews = (
        union_claim_types(
            preview_table(f"inpatient_{cohort}"), preview_table(f"outpatient_{cohort}")
        )
        for cohort in COHORTS
    )
    return append_cohorts(*cohort_previews)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's shape, column kinds, non-null counts and columns shared by cohorts."""
    sources = Sources(spark, data_dir)
    table_names = [
        f"{source}_{cohort}"
        for source in ("inpatient", "outpatient", "beneficiaries", "providers")
        for cohort in COHORTS
    ]
    info = describe_tables({name: sources.table(name) for name in table_names})
    column_window = Window.partitionBy(
        F.substring_index("table_name", "_", 1), "column_name"
    )
    return info.withColumn("in_other_cohort", F.count("*").over(column_window) > 1)


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the merged labelled claims by missing values and flag the top 15."""
    sources = Sources(spark, data_dir)
    claims = sources.claims(LABELLED)
    with_beneficiaries = join_beneficiaries(claims, sources.beneficiaries(LABELLED))
    merged = join_provider_labels(
        with_beneficiaries, sources.providers(LABELLED), origin=claims
    )
    return rank_missing(merged).withColumn(
        "in_top_15", F.col("rank") <= TOP_MISSING_COLUMNS
    )


def claim_types_where_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and rates of admit diagnosis and operating physician by claim type.

    A column that is almost always null for a claim type is structurally missing and can be imputed
    with a constant.
    """
    claims = Sources(spark, data_dir).claims(LABELLED)
    selected = claims.select(
        "claim_type", "clm_admit_diagnosis_code", "operating_physician"
    )
    missing_counts = filled_counts(selected, ["claim_type"]).where(F.col("missing") > 0)
    missing_share = F.col("missing") / F.col("rows")
    return missing_counts.select(
        "column_name", "claim_type", "missing", missing_share.alias("missing_share")
    )


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the claim and beneficiary sources, per cohort and combined."""
    sources = Sources(spark, data_dir)
    source_names = ("inpatient", "outpatient", "beneficiaries")
    tables = {name: sources.both_cohorts(name) for name in source_names}
    counts = {
        name: distinct_by_scope(df, df.drop("cohort").columns)
        for name, df in tables.items()
    }
    return union_tagged("source", counts).select(
        "source",
        "scope",
        "row_count",
        F.col("distinct_count").alias("distinct_rows"),
        (F.col("row_count") - F.col("distinct_count")).alias("duplicate_rows"),
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical outpatient column, per cohort."""
    claims = Sources(spark, data_dir).both_cohorts("outpatient")
    columns = columns_of_kind(claims, "categorical", exclude=["cohort"])
    return top_values(value_counts(claims, columns, ["cohort"]), TOP_VALUES)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null count, exact distinct count and mode per categorical column of all claims."""
    claims = Sources(spark, data_dir).all_claims()
    columns = columns_of_kind(claims, "categorical", exclude=["cohort", "claim_type"])
    summary = summarize_values(value_counts(claims, columns))
    return fill_missing_combinations(
        summary, {"column_name": columns}, zero=["non_null", "distinct_values"]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of IDs and admit codes, to check keys and size vocabularies."""
    estimates = estimate_distinct(Sources(spark, data_dir).all_claims(), IDENTIFIERS)
    dimensions = {"scope": SCOPES, "column_name": IDENTIFIERS}
    return fill_missing_combinations(
        estimates, dimensions, zero=["non_null", "distinct_estimate"]
    )


def profile_inpatient_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full profile of the raw inpatient claims, per cohort and combined."""
    return profile_cohorts(Sources(spark, data_dir).both_cohorts("inpatient"))
