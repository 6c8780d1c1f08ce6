"""Streaming jobs over incoming claims. Results are independent of arrival order and restarts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.dates import days_between
from claimspark.functions.values import coalesce_zero
from claimspark.operators.columns import parse_dates
from claimspark.operators.joins import SALT, with_salt
from claimspark.operators.merging import join_beneficiaries, join_provider_labels
from claimspark.operators.rows import tag_rows
from claimspark.schema import INPATIENT, LABELLED, OUTPATIENT
from claimspark.sources.outputs import resolve_output_folder
from claimspark.sources.streams import all_claim_streams
from claimspark.sources.tables import Sources
from claimspark.streaming.tables import append_batches, append_to_table, upsert_to_table


def stream_merge_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming claims with beneficiary data and provider labels, and append to a table."""
    sources = Sources(spark, data_dir)
    beneficiaries = sources.both_cohorts("beneficiaries")
    provider_labels = tag_rows(sources.providers(LABELLED), "cohort", LABELLED)

    def enrich(claims: DataFrame) -> DataFrame:
        with_beneficiaries = join_beneficiaries(
            with_salt(claims), beneficiaries, origin=claims
        )
        return join_provider_labels(
            with_beneficiaries, provider_labels, origin=claims
        ).drop(SALT)

    claims_stream = all_claim_streams(spark, data_dir)
    return append_batches(
        claims_stream, enrich, resolve_output_folder(spark, output_dir)
    )


def stream_distinct_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append deduplicated claims to a table, dropping duplicates however late they arrive."""
    keys = ["cohort", "claim_type", "claim_id"]
    claims = _deduplicate_within_batches(
        all_claim_streams(spark, data_dir), keys
    ).dropDuplicates(keys)
    return append_to_table(claims, resolve_output_folder(spark, output_dir))


def stream_provider_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert claim counts and reimbursements by provider and year. Undated claims use year 0."""
    claims = parse_dates(all_claim_streams(spark, data_dir))
    claims = claims.withColumn("claim_year", coalesce_zero(F.year("claim_start_dt")))
    keys = ["provider", "claim_year"]
    totals = claims.groupBy(keys).agg(
        F.count_if(F.col("claim_type") == INPATIENT).alias("inpatient_claims"),
        F.count_if(F.col("claim_type") == OUTPATIENT).alias("outpatient_claims"),
        coalesce_zero(F.sum("insc_claim_amt_reimbursed")).alias("reimbursed"),
        F.avg("insc_claim_amt_reimbursed").alias("mean_reimbursement"),
    )
    return upsert_to_table(totals, keys, resolve_output_folder(spark, output_dir))


def stream_beneficiary_recency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each beneficiary's first and last claim and the days between their last two claims.

    This is a plain aggregation, so hot keys are partially aggregated before the shuffle. The state
    stores distinct claim dates rather than claims, so the date range bounds it per beneficiary.
    """
    date_col = "claim_start_dt"
    claims = parse_dates(all_claim_streams(spark, data_dir)).dropna(subset=date_col)
    state = claims.groupBy("bene_id").agg(
        F.sort_array(F.collect_set(date_col), asc=False).alias("days"),
        F.max(F.struct(date_col, "claim_id"))["claim_id"].alias("last_claim_id"),
        F.min(F.struct(-F.unix_date(date_col), "claim_id"))["claim_id"].alias(
            "first_id_of_last_day"
        ),
    )
    last_date = F.get("days", 0)
    previous_date = F.get("days", 1)
    is_only_claim_on_date = F.col("last_claim_id") == F.col("first_id_of_last_day")
    gap_days = F.when(
        is_only_claim_on_date, days_between(previous_date, last_date)
    ).otherwise(0)
    recency = state.select(
        "bene_id",
        F.array_min("days").alias("first_claim_dt"),
        "last_claim_id",
        last_date.alias("last_claim_dt"),
        gap_days.alias("days_since_last_claim"),
    )
    return upsert_to_table(
        recency, ["bene_id"], resolve_output_folder(spark, output_dir)
    )


def _deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    Streaming deduplication has no map-side combine, so without this step every duplicate of a
    claim that was re-sent in bulk would be shuffled to the single task that holds its state.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {key: batch[key] for key in keys} | {"row": np.arange(len(batch))}
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream.mapInArrow(keep_first_per_key, stream.schema)
