"""Jobs that normalize, categorize, describe and audit the diagnosis and procedure codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.concurrency import run_concurrently
from claimspark.functions.codes import (
    CategoryRule,
    CodeKind,
    code_category,
    normalize_code,
    normalize_code_columns,
    zero_pad,
)
from claimspark.operators.cleaning import (
    CodeLookup,
    count_code_occurrences,
    unpivot_code_slots,
    normalize_dictionary,
    parse_codes,
)
from claimspark.operators.joins import broadcast_if_small
from claimspark.operators.merging import claims_with_label, merge_sources
from claimspark.operators.rows import union_tagged
from claimspark.operators.sketches import estimate_frequent
from claimspark.schema import (
    CODE_COLUMNS_BY_KIND,
    DIAGNOSIS_CODE_COLUMNS,
    LABELLED,
    PROCEDURE_CODE_COLUMNS,
)
from claimspark.sources.tables import Sources

MIN_SUPPORT = 0.002


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per populated code slot of each claim, with the normalized code."""
    claims = Sources(spark, data_dir).all_claims()
    return parse_codes(unpivot_code_slots(claims, ["cohort", "claim_type", "claim_id"]))


def clean_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all joined claims with code categories, descriptions and flags for unknown codes."""
    sources = Sources(spark, data_dir)
    claims = sources.all_claims()

    def join_sources() -> DataFrame:
        return merge_sources(
            claims, *map(sources.both_cohorts, ("beneficiaries", "providers"))
        )

    def build_code_lookup() -> CodeLookup:
        return CodeLookup.of(claims, dictionaries=sources.dictionaries())

    joined, code_lookup = run_concurrently(spark, [join_sources, build_code_lookup])
    return code_lookup.clean(joined)


def diagnosis_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diagnosis code in the claims with its disease category and occurrence count."""
    return _categorize_code_counts(Sources(spark, data_dir).all_claims(), "diagnosis")


def procedure_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure code in the claims with its category and occurrence count."""
    return _categorize_code_counts(Sources(spark, data_dir).all_claims(), "procedure")


def code_categories_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize codes by prefix; ``differs`` flags mismatches with the rule the models use."""

    def categorize(rule: CategoryRule) -> Column:
        by_kind = (
            F.when(F.col("code_kind") == kind, code_category(F.col("code"), kind, rule))
            for kind in CODE_COLUMNS_BY_KIND
        )
        return F.coalesce(*by_kind)

    code_counts = count_code_occurrences(Sources(spark, data_dir).all_claims())
    categorized = code_counts.select(
        "code_kind", "code", categorize("prefix").alias("category"), "uses"
    )
    return categorized.withColumn("differs", F.col("category") != categorize("value"))


def distinct_procedure_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values of each normalized primary procedure code, to verify normalization."""
    claims = Sources(spark, data_dir).all_claims()
    raw_counts = claims.groupBy(F.col(PROCEDURE_CODE_COLUMNS[0]).alias("cell")).count()
    return raw_counts.groupBy(normalize_code(F.col("cell")).alias("code")).agg(
        F.sum("count").alias("claim_rows"),
        F.sort_array(F.collect_list("cell")).alias("spellings"),
    )


def fraud_share_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each diagnosis's share of flagged-provider claims and mean reimbursement by label."""
    sources = Sources(spark, data_dir)
    claims = claims_with_label(sources.claims(LABELLED), sources.providers(LABELLED))
    codes = F.array_distinct(
        F.array_compact(normalize_code_columns(DIAGNOSIS_CODE_COLUMNS))
    )
    is_fraud = F.col("label") == 1
    amount = F.col("insc_claim_amt_reimbursed")
    per_code = claims.withColumn("code", F.explode(codes)).groupBy("code")
    return per_code.agg(
        F.count("*").alias("claim_rows"),
        F.count_if(is_fraud).alias("fraud_rows"),
        F.count_distinct("provider").alias("providers"),
        F.avg("label").alias("fraud_share"),
        F.avg(F.when(is_fraud, amount)).alias("mean_reimbursement_fraud"),
        F.avg(F.when(~is_fraud, amount)).alias("mean_reimbursement_other"),
    )


def undescribed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, claims and providers for codes with no dictionary match in `clean_codes`.

    Diagnosis codes from claims are looked up without zero-padding; ``matches_if_padded`` flags
    those that fail to match for that reason alone.
    """
    sources = Sources(spark, data_dir)
    join_keys = ["code_kind", "code"]
    dictionaries = {
        kind: normalize_dictionary(sources.table(f"{kind}_codes"), kind)
        for kind in CODE_COLUMNS_BY_KIND
    }
    known_codes = broadcast_if_small(
        union_tagged("code_kind", dictionaries).select(join_keys)
    )

    stacked_codes = F.stack(
        F.lit(2),
        F.lit("diagnosis"),
        normalize_code_columns(DIAGNOSIS_CODE_COLUMNS),
        F.lit("procedure"),
        F.array(zero_pad(normalize_code(F.col(PROCEDURE_CODE_COLUMNS[0])))),
    )
    claim_codes = sources.all_claims().select(
        "provider", stacked_codes.alias("code_kind", "codes")
    )
    claim_codes = claim_codes.select(
        "*", F.posexplode("codes").alias("index", "code")
    ).dropna(subset="code")
    is_first_in_claim = F.array_position("codes", F.col("code")) == F.col("index") + 1
    unmatched_codes = (
        claim_codes.select(
            *join_keys, "provider", is_first_in_claim.alias("first_in_claim")
        )
        .join(known_codes, join_keys, "left_anti")
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("uses"),
            F.count_if("first_in_claim").alias("claim_rows"),
            F.count_distinct("provider").alias("providers"),
        )
    )
    padded_lookup = known_codes.toDF("code_kind", "padded").withColumn(
        "matches_if_padded", F.lit(True)
    )
    return (
        unmatched_codes.withColumn("padded", zero_pad(F.col("code")))
        .join(padded_lookup, ["code_kind", "padded"], "left")
        .drop("padded")
        .fillna({"matches_if_padded": False})
    )


def approx_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnosis codes with about 0.2% or more of all occurrences using a fixed-size sketch."""
    claims = Sources(spark, data_dir).all_claims()
    claim_codes = claims.select(
        F.explode(normalize_code_columns(DIAGNOSIS_CODE_COLUMNS)).alias("code")
    )
    frequent = estimate_frequent(claim_codes, "code", MIN_SUPPORT)
    return frequent.toDF("code", "uses_estimate", "total_uses")


def _categorize_code_counts(claims: DataFrame, kind: CodeKind) -> DataFrame:
    code_counts = count_code_occurrences(claims, {kind: CODE_COLUMNS_BY_KIND[kind]})
    return code_counts.select(
        "code", code_category(F.col("code"), kind).alias("category"), "uses"
    )
