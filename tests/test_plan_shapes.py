"""Test the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from claimspark.operators.encoding import fit_vocabularies, label_encode
from claimspark.operators.joins import join_dimension, join_lookup, with_salt
from claimspark.plans import (
    codes,
    distributions,
    preparation,
    quality,
    reports,
    screening,
)
from claimspark.streaming.claims import stream_merge_claims
from tests import made_up
from tests.comparing import assert_rows_equal, rows_of


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def busy_claims(spark):
    """Return skewed claims, a third of which belong to one patient."""
    return spark.range(60_000, numPartitions=12).selectExpr(
        "string(if(id % 3 = 0, 0, id % 5000)) AS bene_id", "md5(string(id)) AS claim_id"
    )


def max_partition_rows(df):
    """Return the row count of the largest partition in the final stage."""
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.fixture
def many_partitions(configure, as_if_large):
    """Use 32 shuffle partitions and a broadcast threshold that only fits the list of hot keys."""
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.claimspark.maxKeyRows": 1000,
            "spark.claimspark.maxBroadcastBytes": 1000,
        }
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("first_listed", [0, 1])
def test_dimension_join_avoids_skew_for_matched_and_unmatched_keys(
    spark, busy_claims, how, first_listed
):
    patients = spark.range(first_listed, 4000).selectExpr(
        "string(id) AS bene_id", "id AS county"
    )
    joined = join_dimension(busy_claims, patients, ["bene_id"], how)
    assert max_partition_rows(joined) < 20_000 / 2
    assert_rows_equal(joined, rows_of(busy_claims.join(patients, "bene_id", how)))


@pytest.mark.usefixtures("many_partitions")
def test_lookup_join_avoids_skew_when_too_large_to_broadcast(busy_claims):
    joined = join_lookup(
        busy_claims, busy_claims.groupBy("bene_id").count(), ["bene_id"]
    )
    assert max_partition_rows(joined) < 20_000 / 2
    assert joined.where("count = 20008").count() == 20_008


@pytest.mark.usefixtures("many_partitions")
def test_chained_joins_avoid_skew_for_duplicates_from_one_partition(spark):
    columns = ["first", "second", "third"]
    exprs = (f"if(id % 3 = 0, 'None', string(id % 500)) AS {name}" for name in columns)
    df = spark.range(30_000, numPartitions=1).selectExpr(*exprs)
    assert (
        max_partition_rows(label_encode(df, fit_vocabularies(df, columns), columns))
        < 10_000 / 2
    )


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_avoids_null_key_skew(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, null, id) AS id"
    )
    assert (
        max_partition_rows(join_lookup(with_salt(df), spark.range(5000), ["id"])) < 2000
    )


@pytest.mark.usefixtures("many_partitions")
def test_micro_batch_avoids_patient_and_provider_skew(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    duplicate_claim = {"claim_id": "C", "bene_id": "BENE0", "provider": "PRV0"}
    tables["outpatient_labelled"] = [duplicate_claim] * 20_000
    merged = stream_merge_claims(spark, made_up.write_tables(tmp_path, tables))
    rows_per_task = merged.groupBy(F.input_file_name()).count().collect()
    assert max(row["count"] for row in rows_per_task) < 20_000 / 3


def test_preparation_stays_within_spark_job_limit(spark, small_dir):
    sc = spark.sparkContext
    sc.setJobGroup("counted", "prepare the dataset")
    preparation.prepare_dataset(spark, small_dir)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("counted")) <= 36


def test_clean_codes_uses_lookup_instead_of_per_row_string_functions(spark, small_dir):
    plan = (
        codes.clean_codes(spark, small_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toJSON()
    )
    assert not re.search("LambdaFunction|RegExpReplace|Upper", plan)


def test_small_lookup_is_broadcast_without_shuffle(busy_claims):
    plan = final_plan(
        join_lookup(busy_claims, busy_claims.groupBy("bene_id").count(), ["bene_id"])
    )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_lookup_with_few_large_rows_is_not_broadcast(spark, busy_claims, configure):
    configure({"spark.claimspark.maxBroadcastBytes": 10**6})
    notes = spark.range(3).select(
        F.col("id").cast("string").alias("bene_id"),
        F.repeat(F.lit("x"), 10**6).alias("note"),
    )
    joined = join_lookup(busy_claims, notes, ["bene_id"])
    assert "broadcast" not in joined._jdf.queryExecution().analyzed().toString()


def test_top_categories_applies_limit_before_shuffle(spark, small_dir):
    plan = final_plan(quality.top_categories(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_report_prunes_unused_columns(spark, small_dir):
    plan = final_plan(reports.mean_reimbursement_by_label(spark, small_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == {
        "provider:string,insc_claim_amt_reimbursed:double",
        "provider:string,potential_fraud:string",
    }


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (quality.describe_categorical, 4),
        (quality.audit_claim_sources, 8),
        (codes.code_categories_by_prefix, 4),
        (distributions.skewness_screen, 3),
        (screening.classification_report, 4),
    ],
)
def test_wide_reports_scan_each_table_once_and_stay_in_the_jvm(
    spark, small_dir, job, scans
):
    plan = final_plan(job(spark, small_dir))
    assert plan.count("FileScan") == scans
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan)
