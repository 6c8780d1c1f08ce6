"""Jobs that merge the sources, derive features and build the encoded feature table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.concurrency import run_concurrently
from claimspark.functions.codes import UNKNOWN
from claimspark.operators.checks import write_and_validate
from claimspark.operators.columns import reorder_columns
from claimspark.operators.encoding import fit_vocabularies
from claimspark.operators.features import (
    DATE_FEATURES,
    DATE_ORDER,
    DEFAULT_SETTINGS,
    FILING_ORDER,
    FILLED_FEATURES,
    TEXT_FEATURES,
    FeatureSettings,
    Preprocessor,
    build_features,
    median_claim_duration,
    with_claim_gaps,
    with_date_features,
)
from claimspark.operators.imputation import (
    fill_group_mode,
    compare_imputation_strategies,
)
from claimspark.operators.merging import join_beneficiaries, merge_sources
from claimspark.operators.ordering import with_row_number
from claimspark.operators.rows import tag_rows, union_all
from claimspark.schema import (
    CLAIM_AMOUNTS,
    COHORTS,
    IDENTIFIERS,
    INPATIENT_TYPES,
    LABELLED,
    UNLABELLED,
)
from claimspark.sources.csv_files import write_csv
from claimspark.sources.outputs import Output, publish, get_or_publish
from claimspark.sources.tables import Sources
from claimspark.sources.workspace import stage


def merge_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_parquet: bool = False,
) -> DataFrame:
    """Join each cohort's claims to its beneficiaries and provider labels.

    The joins neither drop nor duplicate claims. Each cohort is written as CSV to ``<cohort>_csv``
    for tools outside Spark, or as Parquet to ``<cohort>`` if ``as_parquet`` is set.
    """
    sources = Sources(spark, data_dir)

    def merge_cohort(cohort: str, output: Output) -> DataFrame:
        claims = reorder_columns(
            sources.claims(cohort), ["claim_type", *INPATIENT_TYPES]
        )
        merged = merge_sources(
            claims, sources.beneficiaries(cohort), sources.providers(cohort)
        )
        merged = tag_rows(merged, "cohort", cohort)
        if as_parquet:
            return write_and_validate(
                merged, partial(output.write, cohort), claims.count()
            )
        # Materialize once so that neither the CSV export nor the caller recomputes the joins.
        merged = stage(merged)
        write_and_validate(
            merged,
            partial(write_csv, path=output.path(f"{cohort}_csv")),
            claims.count(),
        )
        return merged

    with publish(spark, output_dir) as output:
        return union_all(
            run_concurrently(
                spark, [partial(merge_cohort, cohort, output) for cohort in COHORTS]
            )
        )


def claim_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length of stay, duration, calendar fields, gap and patient age per labelled claim."""
    sources = Sources(spark, data_dir)
    claims = sources.claims(LABELLED)
    with_beneficiaries = join_beneficiaries(
        with_claim_gaps(claims), sources.beneficiaries(LABELLED)
    )
    features = with_date_features(with_beneficiaries, median_claim_duration(claims))
    return features.select("claim_type", "claim_id", *DATE_FEATURES)


def days_since_previous_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days since the patient's previously filed claim. Late filings give a negative gap."""
    gap_column = "days_since_previous_row"
    claims = with_claim_gaps(
        Sources(spark, data_dir).claims(LABELLED), FILING_ORDER, gap_column
    )
    return claims.select(
        "claim_type", "claim_id", "bene_id", "claim_start_dt", gap_column
    )


def sorted_claim_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all claims to ``history``, sorted by patient and date, with the days between claims."""
    sort_keys = (*DATE_ORDER, "cohort")
    columns = ("bene_id", *sort_keys, "provider", "insc_claim_amt_reimbursed")
    claims = with_claim_gaps(
        Sources(spark, data_dir).all_claims().select(*columns), sort_keys
    )
    history = reorder_columns(
        with_row_number(claims, ["bene_id", *sort_keys]), ["position", *columns]
    )
    with publish(spark, output_dir) as output:
        return output.write("history", history)


def fill_attending_physician(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing attending physicians with the mode for each cohort and provider."""
    column = "attending_physician"
    claims = Sources(spark, data_dir).all_claims()
    claims = claims.select(
        "cohort",
        "claim_type",
        "claim_id",
        "provider",
        column,
        F.isnull(column).alias("was_filled"),
    )
    return fill_group_mode(claims, column, ["cohort", "provider"], UNKNOWN)


def impute_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled claim amounts as integers under mean, median, mode and zero imputation."""
    claims = Sources(spark, data_dir).claims(LABELLED)
    return compare_imputation_strategies(
        claims, CLAIM_AMOUNTS, ["claim_type", "claim_id"]
    )


def label_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sorted vocabulary, with frequencies, for each raw ID column of the labelled claims."""
    return fit_vocabularies(Sources(spark, data_dir).claims(LABELLED), IDENTIFIERS)


def engineer_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build unencoded labelled features: date features, age groups, imputed values, log amounts."""
    sources = Sources(spark, data_dir)
    median_duration = sources.scan_claims(LABELLED, median_claim_duration)
    return build_labelled_features(sources, median_duration, settings)


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Transform the raw labelled sources into the encoded feature table that all models train on.

    The table is written to ``features``, alongside the fitted median and vocabularies.
    """
    with publish(spark, output_dir) as output:
        return fit_labelled_dataset(Sources(spark, data_dir), output, settings)


def prepare_unlabelled_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fitted_dir: str | None = None,
) -> DataFrame:
    """Prepare the unlabelled cohort with the median and vocabularies fitted on the labelled cohort.

    ``fitted_dir`` is the output directory of `prepare_dataset`, which is run first if needed.
    If omitted, only the median and vocabularies are fitted, and no fraud labels are read.
    """
    sources = Sources(spark, data_dir)
    with publish(spark, output_dir) as output:
        if fitted_dir:
            fit = partial(fit_labelled_dataset, sources)
            preprocessor = Preprocessor.load(get_or_publish(spark, fitted_dir, fit))
        else:
            _, preprocessor = fit_preprocessor(sources, output, with_labels=False)
        encoded = preprocessor.encode(build_unlabelled_features(sources, preprocessor))
        return write_dataset(encoded, sources.claim_rows(UNLABELLED), output)


def materialize_features(features: DataFrame, rows: int) -> DataFrame:
    """Materialize unencoded features, checking for dropped rows and remaining nulls on write."""
    return write_and_validate(features, stage, rows, FILLED_FEATURES)


def build_labelled_features(
    sources: Sources,
    median_duration: int,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    with_labels: bool = True,
) -> DataFrame:
    """Build unencoded features for the labelled cohort."""
    claims = sources.claims(LABELLED)
    beneficiaries = sources.beneficiaries(LABELLED)
    providers = sources.providers(LABELLED) if with_labels else None
    features = build_features(
        claims, beneficiaries, providers, median_duration, settings
    )
    return materialize_features(features, sources.claim_rows(LABELLED))


def build_unlabelled_features(
    sources: Sources, preprocessor: Preprocessor
) -> DataFrame:
    """Build unencoded features for the unlabelled cohort using the fitted median and settings."""
    claims = sources.claims(UNLABELLED)
    beneficiaries = sources.beneficiaries(UNLABELLED)
    features = build_features(
        claims, beneficiaries, None, preprocessor.median_duration, preprocessor.settings
    )
    return materialize_features(features, sources.claim_rows(UNLABELLED))


def fit_labelled_dataset(
    sources: Sources, output: Output, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the preprocessor on the labelled cohort, encode that cohort, and save both."""
    features, preprocessor = fit_preprocessor(sources, output, settings)
    return write_dataset(
        preprocessor.encode(features), sources.claim_rows(LABELLED), output
    )


def fit_preprocessor(
    sources: Sources,
    output: Output,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    with_labels: bool = True,
) -> tuple[DataFrame, Preprocessor]:
    """Fit and save a preprocessor on the labelled cohort's unencoded features, and return both."""
    median_duration = sources.scan_claims(LABELLED, median_claim_duration)
    features = build_labelled_features(sources, median_duration, settings, with_labels)
    vocabularies = fit_vocabularies(features, TEXT_FEATURES)
    return features, Preprocessor(median_duration, vocabularies, settings).save(output)


def write_dataset(encoded: DataFrame, rows: int, output: Output) -> DataFrame:
    """Write the encoded table to ``features`` and validate its row count."""
    return write_and_validate(encoded, partial(output.write, "features"), rows)
