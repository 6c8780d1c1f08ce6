"""Check that splits cover all rows, have the expected sizes and depend only on IDs and the seed."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimspark.operators.checks import DataQualityError
from claimspark.operators.selection import SplitBoundaries
from claimspark.operators.splits import (
    stratified_fold_boundaries,
    part,
    split_by_key,
    split_by_label,
    split_by_row,
    with_random_keys,
)
from claimspark.plans import splits
from claimspark.plans.shared_sql import WITH_SOURCES
from tests.comparing import assert_rows_equal, query, rows_of

JOBS = [
    splits.random_split,
    splits.stratified_split,
    splits.train_validation_test_split,
]


@pytest.fixture
def claims(spark):
    return spark.range(6003).selectExpr(
        "concat('CLM', 100000 + id) AS claim_id",
        "int(id % 3 = 0) AS label",
        "id AS filed",
    )


@pytest.mark.parametrize("job", JOBS)
def test_every_labelled_row_is_assigned_to_one_split(spark, odd_dir, job):
    statement = f"{WITH_SOURCES} SELECT claim_type, claim_id, label FROM labelled WHERE label >= 0"
    result = job(spark, odd_dir)
    assert_rows_equal(
        result.select("claim_type", "claim_id", "label"), query(odd_dir, statement)
    )
    assert result.where(F.isnull("split")).count() == 0


@pytest.mark.usefixtures("as_if_large")
def test_split_sizes_are_exact_with_many_duplicates(spark, odd_dir):
    rows = splits.train_validation_test_split(spark, odd_dir).collect()
    sizes = Counter((row.label, row.split) for row in rows)
    for label, total in Counter(row.label for row in rows).items():
        n_test = round(0.2 * total)
        n_validation = round(0.2 * (total - n_test))
        assert (sizes[label, "test"], sizes[label, "validation"]) == (
            n_test,
            n_validation,
        )
        assert {row[4:] for row in rows if row.label == label} == {
            (total, n_test, n_validation)
        }


@pytest.mark.parametrize("split", [split_by_key, split_by_label])
def test_split_depends_on_seed_but_not_partitioning_or_order(claims, split, configure):
    def get_assignments(df, seed):
        return dict(
            rows_of(split(df, "claim_id", seed=seed).select("claim_id", "split"))
        )

    reordered = claims.repartition(7).sortWithinPartitions(F.desc("claim_id"))
    baseline = get_assignments(claims, 42)
    configure({"spark.sql.shuffle.partitions": 3})
    assert baseline == get_assignments(reordered, 42)
    assert baseline != get_assignments(claims, 43)


@pytest.mark.parametrize("split", [split_by_key, split_by_label])
def test_split_assignment_is_independent_of_label_and_filing_order(claims, split):
    groups = split(claims, "claim_id").groupBy("label", F.col("filed") < 3000)
    sizes = groups.agg(
        F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("test")
    )
    for group in sizes.collect():
        assert abs(group.test - 0.2 * group.n) < 2 * math.sqrt(group.n)


@pytest.mark.usefixtures("as_if_large")
def test_many_duplicates_are_distributed_across_splits_deterministically(spark, claims):
    duplicates = spark.range(3000).selectExpr(
        "'CLM7' AS claim_id", "1 AS label", "7L AS filed"
    )
    df = claims.unionByName(duplicates)
    result = split_by_label(df)
    assert abs(
        part(result, "test").where("claim_id = 'CLM7'").count() - 600
    ) < 2 * math.sqrt(3000)
    assert_rows_equal(split_by_label(df.repartition(3)), rows_of(result))


@pytest.mark.parametrize("split", [split_by_label, split_by_row])
@pytest.mark.parametrize("copies", [2, 10, 11])
def test_duplicates_are_assigned_independently_regardless_of_count(
    spark, split, copies
):
    df = spark.range(400 * copies).selectExpr(
        "concat('CLM', id % 400) AS claim_id", "0 AS label"
    )
    n_in_both_splits = split(df).select("claim_id", "split").distinct().count() - 400
    assert n_in_both_splits == pytest.approx(
        400 * (1 - 0.8**copies - 0.2**copies), abs=30
    )


def test_new_claims_do_not_change_existing_assignments(claims):
    expected = rows_of(split_by_key(claims.where("filed < 1000"), "claim_id"))
    assert_rows_equal(split_by_key(claims, "claim_id").where("filed < 1000"), expected)


def test_train_rows_are_distributed_evenly_across_folds(claims):
    train = part(split_by_label(claims), "train")
    sizes = Counter(
        rows_of(train.select("label", stratified_fold_boundaries(train).pile()))
    )
    for label in (0, 1):
        total = sum(sizes[label, fold] for fold in range(5))
        expected = [total // 5 + (fold < total % 5) for fold in range(5)]
        assert [sizes[label, fold] for fold in range(5)] == expected


@pytest.mark.parametrize(
    "number",
    [
        "xxhash64(id)",
        "id - 500",
        "9223372036854775807 - id * 3",
        "-9223372036854775808 + id * id",
    ],
)
def test_buckets_match_sort_order_regardless_of_key_spacing(spark, number):
    df = spark.range(1000).selectExpr(
        "nullif(id % 3, 2) AS label", f"{number} AS number"
    )

    def get_bucket_sizes(totals):
        return {
            label: [0, 1, 100, 0, total - 101, 0] for label, total in totals.items()
        }

    boundaries = SplitBoundaries.of(
        df, F.col("label"), F.col("number"), get_bucket_sizes
    )
    assignments = sorted(rows_of(df.select("number", "label", boundaries.pile())))
    for label, total in {0: 334, 1: 333, None: 333}.items():
        buckets = [bucket for _, row_label, bucket in assignments if row_label == label]
        assert buckets == [1] + [2] * 100 + [4] * (total - 101)


def test_boundary_between_equal_keys_raises(spark):
    with pytest.raises(DataQualityError, match="drew the same"):
        SplitBoundaries.of(
            spark.range(4),
            F.col("id") < 9,
            F.expr("id div 2"),
            lambda _: {True: [1, 3]},
        )


def test_split_plan_contains_no_sort(claims):
    with_duplicates = claims.union(claims.where("filed < 9"))
    for df in (with_random_keys(with_duplicates), split_by_label(with_duplicates)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Sort|Window|rangepartitioning", plan)
    assert "Exchange" not in plan


def test_empty_input_returns_empty_split_with_same_schema(claims):
    result = split_by_label(claims.limit(0))
    assert result.dtypes == split_by_label(claims).dtypes
    assert result.isEmpty()
