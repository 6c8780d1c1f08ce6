"""Beneficiary features: age, chronic conditions and annual reimbursement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimspark.functions.values import coalesce_zero

# Ages use a fixed reference year so that features do not depend on the run date.
AS_OF_YEAR = 2025

# Age buckets exclude the lower edge and include the upper edge.
AGE_EDGES = (0, 49, 60, 79, 97, 116)
AGE_LABELS = ("Under 50", "50-60", "61-79", "80-97", "98+")

HAS_CONDITION = 1


def age(dob: Column | str, as_of_year: int = AS_OF_YEAR) -> Column:
    """Return the age reached in ``as_of_year``, or null if the birth date is missing."""
    return as_of_year - F.year(dob)


def age_at_claim(claim_year: Column, dob: Column | str) -> Column:
    """Return the age reached in the claim year, or 0 if the birth date is missing."""
    return coalesce_zero(claim_year - F.year(dob))


def age_group(
    years: Column, edges: Sequence[int] = AGE_EDGES, labels: Sequence[str] = AGE_LABELS
) -> Column:
    """Return the age bucket label for ``years``, or null if it is out of range."""
    bucket = F.when(years <= edges[0], F.lit(None).cast("string"))
    for upper_bound, label in zip(edges[1:], labels, strict=True):
        bucket = bucket.when(years <= upper_bound, label)
    return bucket


def chronic_count(flag_cols: Sequence[str]) -> Column:
    """Count the chronic conditions flagged as present."""
    return sum(
        (F.col(flag).eqNullSafe(HAS_CONDITION).cast("int") for flag in flag_cols),
        F.lit(0),
    )


def chronic_sum(flag_cols: Sequence[str]) -> Column:
    """Sum the raw flags. They are 1 for yes and 2 for no, so fewer conditions give a higher sum."""
    return sum((coalesce_zero(F.col(flag)) for flag in flag_cols), F.lit(0))


def total_reimbursement() -> Column:
    """Sum annual inpatient and outpatient reimbursement; null if either is null."""
    return F.col("ip_annual_reimbursement_amt") + F.col("op_annual_reimbursement_amt")
