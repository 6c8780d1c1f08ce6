"""Jobs that analyse beneficiaries across both cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.values import indicator
from claimspark.operators.checks import DataQualityError, require_same_columns
from claimspark.operators.columns import columns_of_kind
from claimspark.operators.completeness import distinct_by_scope, filled_counts
from claimspark.operators.correlation import correlation_matrix
from claimspark.operators.distributions import (
    QUARTILES,
    describe,
    histogram,
    numeric_value_counts,
)
from claimspark.operators.encoding import one_hot, one_hot_flags
from claimspark.operators.frequencies import distinct_per_group, value_counts
from claimspark.operators.profiling import (
    MOMENTS,
    stats_to_profile_rows,
    counts_to_profile_rows,
)
from claimspark.operators.rows import drop_duplicate_rows, union_all
from claimspark.schema import ANNUAL_AMOUNTS, COHORTS, chronic_columns
from claimspark.sources.outputs import publish
from claimspark.sources.tables import Sources
from claimspark.sources.workspace import stage

RENAL = "renal_disease_indicator"
AMOUNT_BINS = 20


def beneficiary_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ``bene_id`` uniqueness per cohort and overall, and the overlap between cohorts."""
    beneficiaries = Sources(spark, data_dir).both_cohorts("beneficiaries")
    return distinct_by_scope(beneficiaries, ["bene_id"]).select(
        "scope",
        "row_count",
        F.col("distinct_count").alias("distinct_ids"),
        F.col("single_cohort").alias("single_cohort_ids"),
        (F.col("row_count") == F.col("distinct_count")).alias("is_unique"),
    )


def states_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states in which each county code occurs. County codes are not unique nationwide."""
    beneficiaries = Sources(spark, data_dir).both_cohorts("beneficiaries")
    states = distinct_per_group(beneficiaries, "county", "state", "states")
    return states.withColumn("state_count", F.size("states"))


def profile_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the deduplicated beneficiaries of both cohorts.

    Reports missing values, summary statistics, value counts and histograms of the annual amounts.
    """
    sources = Sources(spark, data_dir)
    cohorts = [sources.beneficiaries(cohort) for cohort in COHORTS]
    require_same_columns(*cohorts)
    total_rows = sources.both_cohorts("beneficiaries").count()
    if total_rows != sum(cohort.count() for cohort in cohorts):
        raise DataQualityError("appending the cohorts changed the number of rows")

    beneficiaries = stage(_distinct_beneficiaries(sources))
    row_counts = beneficiaries.agg(
        F.lit(total_rows).alias("appended_rows"), F.count("*").alias("distinct_rows")
    )
    categorical_cols = [
        "gender",
        "race",
        "state",
        RENAL,
        *chronic_columns(beneficiaries.columns),
    ]
    numeric_counts = numeric_value_counts(
        beneficiaries, columns_of_kind(beneficiaries, "numeric")
    )
    amount_counts = numeric_counts.where(F.col("column_name").isin(*ANNUAL_AMOUNTS))
    return union_all(
        [
            stats_to_profile_rows(row_counts, row_counts.columns),
            stats_to_profile_rows(filled_counts(beneficiaries), ["missing"]),
            stats_to_profile_rows(describe(numeric_counts), [*MOMENTS, *QUARTILES]),
            counts_to_profile_rows(
                value_counts(beneficiaries, categorical_cols), "value_count", "value"
            ),
            counts_to_profile_rows(
                histogram(amount_counts, AMOUNT_BINS, edge_tolerance=0.0), "bin", "bin"
            ),
        ]
    )


def encode_beneficiaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return deduplicated beneficiaries with a 0/1 renal flag and a one-hot ``race_flags`` array.

    Also writes the table as ``beneficiaries``, with one ``race_<value>`` column per race.
    """
    beneficiaries = stage(_encoded_beneficiaries(Sources(spark, data_dir)))
    with publish(spark, output_dir) as output:
        output.write("beneficiaries", one_hot(beneficiaries, "race")[0])
    return one_hot_flags(beneficiaries, "race", "race_flags")


def beneficiary_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among beneficiary conditions, demographics and annual amounts."""
    beneficiaries, race_cols = one_hot(
        _encoded_beneficiaries(Sources(spark, data_dir)), "race"
    )
    variables = [
        "gender",
        *chronic_columns(beneficiaries.columns),
        *ANNUAL_AMOUNTS,
        RENAL,
        *race_cols,
    ]
    return correlation_matrix(beneficiaries, variables)


def _distinct_beneficiaries(sources: Sources) -> DataFrame:
    return drop_duplicate_rows(sources.both_cohorts("beneficiaries"), ignore=["cohort"])


def _encoded_beneficiaries(sources: Sources) -> DataFrame:
    return _distinct_beneficiaries(sources).withColumn(
        RENAL, indicator(F.col(RENAL), "Y")
    )
