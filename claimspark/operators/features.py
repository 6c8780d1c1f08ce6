"""Derive human-readable features from raw claims and encode them as numeric model input."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.concurrency import run_concurrently
from claimspark.functions.codes import UNKNOWN, CategoryRule
from claimspark.functions.dates import date_parts, days_between
from claimspark.functions.people import AS_OF_YEAR, age_at_claim, age_group
from claimspark.functions.values import fraud_label, log_amount
from claimspark.operators.cleaning import CATEGORY_COLUMNS, CodeLookup
from claimspark.operators.columns import parse_dates
from claimspark.operators.encoding import label_encode
from claimspark.operators.imputation import mode_from_counts, fill_constants
from claimspark.operators.joins import SizedTable
from claimspark.operators.merging import (
    CLAIM_COUNT_COLUMNS,
    join_beneficiaries,
    join_providers_and_patients,
)
from claimspark.operators.ordering import with_lag
from claimspark.operators.rows import union_all
from claimspark.schema import CLAIM_AMOUNTS, PHYSICIANS, chronic_columns
from claimspark.sources.outputs import Output

DATE_ORDER = ("claim_start_dt", "claim_id", "claim_type")
FILING_ORDER = ("claim_type", "claim_id")

DATE_FEATURES = (
    "hospital_stay_days",
    "claim_duration",
    "days_before_admission",
    "claim_start_month",
    "claim_start_weekday",
    "claim_start_year",
    "days_since_last_claim",
    "age_at_claim",
)
SKEWED_AMOUNTS = (
    *CLAIM_AMOUNTS,
    "ip_annual_deductible_amt",
    "op_annual_deductible_amt",
)
LOGGED_AMOUNTS = tuple(f"log_{name}" for name in SKEWED_AMOUNTS)

# Provider and physician IDs. They leak the fraud label and do not generalize to new providers.
PARTY_FEATURES = ("provider", *PHYSICIANS)
# These depend on other claims, so they are unavailable when scoring a single claim.
HISTORY_FEATURES = ("total_claims", "days_since_last_claim")

TEXT_FEATURES = (
    "claim_type",
    *PARTY_FEATURES,
    "clm_admit_diagnosis_code",
    "renal_disease_indicator",
    *CATEGORY_COLUMNS,
    "primary_procedure",
    "age_group",
)
FILLED_FEATURES = (
    *PHYSICIANS,
    "clm_admit_diagnosis_code",
    *CATEGORY_COLUMNS,
    "primary_procedure",
    *DATE_FEATURES,
)


@dataclass(frozen=True)
class FeatureSettings:
    """Settings used to build a feature table, saved with it and reused for new claims."""

    as_of_year: int = AS_OF_YEAR
    gap_order: Sequence[str] = DATE_ORDER
    category_rule: CategoryRule = "value"
    keep_amounts: bool = False


DEFAULT_SETTINGS = FeatureSettings()


def feature_names(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the model feature columns in ``df``, in canonical order."""
    return filter_feature_names([name for name in df.columns if name not in exclude])


def filter_feature_names(columns: Sequence[str]) -> list[str]:
    """Return the model features among ``columns``, in canonical order."""
    ordered_features = (
        "claim_type",
        *PARTY_FEATURES,
        "clm_admit_diagnosis_code",
        "total_claims",
        "gender",
        "race",
        "renal_disease_indicator",
        "state",
        "county",
        *chronic_columns(columns),
        "ip_annual_reimbursement_amt",
        "op_annual_reimbursement_amt",
        "age",
        "chronic_count",
        *CATEGORY_COLUMNS,
        "primary_procedure",
        "num_procedures",
        *DATE_FEATURES,
        "age_group",
        *LOGGED_AMOUNTS,
    )
    return [name for name in ordered_features if name in columns]


def median_claim_duration(claims: DataFrame) -> int:
    """Return the exact median claim duration, truncated toward zero, or 0 if none is known."""
    # The aggregate keeps a count per distinct duration, so the date range bounds its memory use.
    median = F.median(F.datediff("claim_end_dt", "claim_start_dt"))
    return math.trunc(parse_dates(claims).agg(median).first()[0] or 0)


def with_claim_gaps(
    claims: DataFrame,
    order_by: Sequence[str | Column] = DATE_ORDER,
    gap_col: str = "days_since_last_claim",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add the days since the patient's previous claim in the given order; 0 for the first."""
    parsed = parse_dates(claims)
    lagged = with_lag(parsed, "claim_start_dt", order_by, ["bene_id"], gap_col, origin)
    return lagged.withColumn(gap_col, days_between(gap_col, "claim_start_dt"))


def with_date_features(claims: DataFrame, median_duration: int) -> DataFrame:
    """Add features derived from the claim's dates and the patient's ``dob``."""
    start_date_parts = date_parts("claim_start_dt", "claim_start")
    duration = F.datediff("claim_end_dt", "claim_start_dt")
    return claims.withColumns(
        {
            "hospital_stay_days": days_between("admission_dt", "discharge_dt"),
            "claim_duration": F.coalesce(duration, F.lit(median_duration)),
            "days_before_admission": days_between("claim_start_dt", "admission_dt"),
            **start_date_parts,
            "age_at_claim": age_at_claim(start_date_parts["claim_start_year"], "dob"),
        }
    )


def with_row_features(cleaned: DataFrame, median_duration: int) -> DataFrame:
    """Add all features that depend only on the claim's own row."""
    log_exprs = dict(zip(LOGGED_AMOUNTS, map(log_amount, SKEWED_AMOUNTS), strict=True))
    filled = fill_constants(with_date_features(cleaned, median_duration))
    return filled.withColumns({"age_group": age_group(F.col("age")), **log_exprs})


def aggregate_provider_stats(
    claims: DataFrame, providers: DataFrame | None = None
) -> DataFrame:
    """Compute `CLAIM_COUNT_COLUMNS` and ``usual_physician`` per provider with claims, in one scan.

    If ``providers`` is given, ``label`` is added in the same shuffle to avoid a join.
    """
    by_type = (
        F.count_if(F.col("claim_type") == kind).alias(kind)
        for kind in CLAIM_COUNT_COLUMNS
    )
    non_null_count = F.count("attending_physician").alias("named")
    counts = claims.groupBy("provider", "attending_physician").agg(
        non_null_count, *by_type
    )
    base_aggs = {"usual_physician": mode_from_counts("attending_physician", "named")}
    if providers is not None:
        label = fraud_label("potential_fraud").alias("label")
        labels = providers.select("provider", label, F.lit(0).alias("named"))
        counts, base_aggs["label"] = union_all([counts, labels]), F.max("label")
    aggs = base_aggs | {name: F.sum(kind) for kind, name in CLAIM_COUNT_COLUMNS.items()}
    stats = counts.groupBy("provider").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return stats.where(F.greatest(*CLAIM_COUNT_COLUMNS.values()) > 0)


def build_features(
    claims: DataFrame,
    beneficiaries: DataFrame,
    providers: DataFrame | None,
    median_duration: int,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join one cohort's stored sources, clean their codes and derive the unencoded features.

    If ``providers`` is given, the result includes ``label``. Unless patient keys are skewed, claims
    are shuffled at most twice: by patient, for the claim gaps and the beneficiary join, and by
    provider, for the claim count, label and most frequent physician. Neither shuffle includes
    the beneficiary columns.
    """
    stats = aggregate_provider_stats(claims, providers)

    def join_patients(df: DataFrame) -> DataFrame:
        with_gaps = with_claim_gaps(df, settings.gap_order, origin=claims)
        return join_beneficiaries(with_gaps, beneficiaries, settings.as_of_year, claims)

    tasks = partial(SizedTable.of, stats), partial(
        CodeLookup.of, claims, settings.category_rule
    )
    provider_stats, code_lookup = run_concurrently(claims.sparkSession, tasks)
    merged = join_providers_and_patients(
        parse_dates(claims), provider_stats, join_patients
    )
    cleaned = code_lookup.categorize(merged)

    attending = F.coalesce("attending_physician", "usual_physician", F.lit(UNKNOWN))
    features = with_row_features(
        cleaned.withColumn("attending_physician", attending), median_duration
    )
    leading_cols = ["claim_id"] if providers is None else ["claim_id", "label"]
    return features.select(*leading_cols, *feature_names(features))


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing state fitted on training claims and reused to transform new claims."""

    median_duration: int
    vocabularies: DataFrame
    settings: FeatureSettings = DEFAULT_SETTINGS

    def encode(self, features: DataFrame) -> DataFrame:
        """Label-encode text features and drop the log amounts unless ``keep_amounts`` is set."""
        text_cols = [name for name in features.columns if name in TEXT_FEATURES]
        selected = (
            features if self.settings.keep_amounts else features.drop(*LOGGED_AMOUNTS)
        )
        return label_encode(selected, self.vocabularies, text_cols)

    def save(self, output: Output) -> Preprocessor:
        """Write the fitted state to ``output`` and return a copy backed by the saved data."""
        state = {
            "median_duration": self.median_duration,
            "settings": asdict(self.settings),
        }
        output.write_json("preprocessor", state)
        return replace(
            self, vocabularies=output.write("vocabularies", self.vocabularies)
        )

    @classmethod
    def load(cls, output: Output) -> Preprocessor:
        """Load a fitted preprocessor from a job's output."""
        state = output.read_json("preprocessor")
        settings = FeatureSettings(**state["settings"])
        return cls(state["median_duration"], output.read("vocabularies"), settings)
