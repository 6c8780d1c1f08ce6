"""Count conflicts between a patient's claims without a pairwise self-join.

The number of stays overlapping a period is the number admitted before its end minus the number
discharged by its start. Both are running totals per patient, ordered by date. Claims are first
aggregated to distinct periods, so each patient's window size is bounded by the number of date
ranges rather than the number of claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.values import coalesce_zero
from claimspark.operators.joins import SALT, join_lookup, with_salt
from claimspark.operators.merging import cohort_keys
from claimspark.schema import INPATIENT, OUTPATIENT

CONFLICT_COUNTS = ("overlapping_stays", "same_period_claims")

_PERIOD_COLUMNS = ["_first", "_last"]


def with_conflict_counts(claims: DataFrame) -> DataFrame:
    """Add the `CONFLICT_COUNTS` columns to materialized, deduplicated claims with parsed dates.

    A stay is an inpatient claim whose admission date precedes its discharge date.
    ``overlapping_stays`` counts the patient's other stays that overlap a stay by at least one
    night, or that strictly contain an outpatient claim's start date. ``same_period_claims`` counts
    the patient's other claims with the same type, provider, start date and end date. Null dates
    never produce a conflict.
    """
    claim_type = F.col("claim_type")
    start = F.col("claim_start_dt")
    is_stay = (claim_type == INPATIENT) & (
        F.col("admission_dt") < F.col("discharge_dt")
    )
    period_cols = {
        name: F.when(is_stay, F.col(date_col)).when(claim_type == OUTPATIENT, start)
        for name, date_col in zip(
            _PERIOD_COLUMNS, ("admission_dt", "discharge_dt"), strict=True
        )
    }
    salted_df = with_salt(claims).withColumns(period_cols)
    patient_keys = cohort_keys(claims, "bene_id")
    billing_keys = [
        *patient_keys,
        "claim_type",
        "provider",
        "claim_start_dt",
        "claim_end_dt",
    ]
    duplicate_count = (F.count("*") - 1).alias("same_period_claims")
    billing_counts = (
        claims.dropna(subset=billing_keys).groupBy(billing_keys).agg(duplicate_count)
    )

    joined_df = join_lookup(
        salted_df,
        _count_overlapping_stays(salted_df, patient_keys),
        [*patient_keys, *_PERIOD_COLUMNS],
    )
    joined_df = join_lookup(
        joined_df,
        billing_counts.where("same_period_claims > 0"),
        billing_keys,
        salted_df,
    )
    counts = {name: coalesce_zero(name) for name in CONFLICT_COUNTS}
    return joined_df.withColumns(counts).drop(
        *_PERIOD_COLUMNS, *{SALT} - set(claims.columns)
    )


def _count_overlapping_stays(claims: DataFrame, patient_keys: list[str]) -> DataFrame:
    """Count ``overlapping_stays`` per patient and period, omitting periods with no overlaps."""
    start, end, keys = *map(F.col, _PERIOD_COLUMNS), [*patient_keys, *_PERIOD_COLUMNS]
    periods = (
        claims.dropna(subset=keys)
        .groupBy(keys)
        .agg(F.count_if(start < end).alias("stays"))
    )
    endpoints = periods.withColumn("is_last", F.explode(F.lit([False, True])))

    is_end, stays = F.col("is_last"), F.col("stays")
    epoch_day = F.unix_date(F.when(is_end, end).otherwise(start))
    patient_window = Window.partitionBy(patient_keys).orderBy(epoch_day)
    preceding_window = patient_window.rangeBetween(Window.unboundedPreceding, -1)
    admissions = coalesce_zero(F.sum(F.when(~is_end, stays)).over(preceding_window))
    discharges = coalesce_zero(F.sum(F.when(is_end, stays)).over(patient_window))
    terms = endpoints.withColumn(
        "term", F.when(is_end, admissions).otherwise(-discharges)
    )
    overlap_count = (F.sum("term") - (start < end).cast("int")).alias(
        "overlapping_stays"
    )
    return terms.groupBy(keys).agg(overlap_count).where("overlapping_stays > 0")
