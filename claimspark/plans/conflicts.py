"""Rule-based audit job for impossible or double-billed claims. Requires no model or fraud label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators.columns import parse_dates
from claimspark.operators.conflicts import CONFLICT_COUNTS, with_conflict_counts
from claimspark.operators.joins import with_salt
from claimspark.operators.merging import join_beneficiaries, join_provider_labels
from claimspark.schema import CLAIM_DATES, CLAIM_IDS
from claimspark.sources.tables import Sources
from claimspark.sources.workspace import stage

_CLAIM_KEYS = ("cohort", "claim_type", *CLAIM_IDS)
_AMOUNT = "insc_claim_amt_reimbursed"


def find_conflicting_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that start after the patient's death, overlap a stay, or double-bill a period.

    Each claim is compared with all others for the same patient and cohort, across providers.
    Duplicate rows of a claim count once and do not conflict with each other.
    """
    sources = Sources(spark, data_dir)
    claims = parse_dates(sources.all_claims()).select(
        *_CLAIM_KEYS, *CLAIM_DATES, _AMOUNT
    )
    claims = with_salt(stage(claims.distinct()))
    beneficiaries, providers = map(sources.both_cohorts, ("beneficiaries", "providers"))
    claims_with_counts = join_beneficiaries(
        with_conflict_counts(claims), beneficiaries, origin=claims
    )
    after_death = (F.col("claim_start_dt") > F.col("dod")).eqNullSafe(True)
    conflicts = claims_with_counts.where(
        after_death | (F.greatest(*CONFLICT_COUNTS) > 0)
    )
    return join_provider_labels(conflicts, providers, claims).select(
        *_CLAIM_KEYS,
        "claim_start_dt",
        _AMOUNT,
        "potential_fraud",
        after_death.alias("after_death"),
        *CONFLICT_COUNTS,
    )
