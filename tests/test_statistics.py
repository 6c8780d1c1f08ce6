"""Test distribution operators against NumPy, and sketches against exact counts."""

import math
from collections import Counter

import numpy as np
import pytest

from claimspark.operators import distributions
from claimspark.operators.correlation import correlation_matrix
from claimspark.operators.rows import literal_table
from claimspark.operators.sketches import (
    estimate_distinct,
    estimate_frequent,
    estimate_quartiles,
    estimate_roc_auc,
)
from claimspark.plans.codes import approx_top_diagnoses
from claimspark.plans.distributions import approx_quartiles
from claimspark.plans.quality import approx_distinct_counts
from claimspark.plans.shared_sql import WITH_SOURCES, cells, expand_scopes_sql
from claimspark.schema import IDENTIFIERS
from tests.comparing import query


def make_values_df(spark, values):
    return literal_table(spark, [(value,) for value in values], "x double")


def weights_of(spark, values):
    return distributions.numeric_value_counts(make_values_df(spark, values), ["x"])


def test_box_stats_and_skewness_match_hand_computed_values(spark):
    values = [1.0, 2.0, 3.0, 10.0, None]
    box = distributions.box_stats(weights_of(spark, values)).first()
    assert box == ("x", 4, 1.75, 2.5, 4.75, 1.0, 3.0, 1)
    melted = distributions.melt_numeric(make_values_df(spark, values), ["x"])
    skew = distributions.skewness(melted).first()
    assert (skew.skewness, skew.highly_skewed) == (pytest.approx(1.018234), True)


@pytest.mark.usefixtures("as_if_large")
def test_summaries_and_histograms_match_numpy(spark):
    values = np.random.default_rng(1).lognormal(3, 1, 2001).round(1) + 1e9
    weights = weights_of(spark, values.tolist())
    expected = [len(values), values.mean(), values.std(ddof=1)]
    expected += np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
    assert distributions.describe(weights).first()[1:] == pytest.approx(
        expected, rel=1e-12
    )
    bins = distributions.histogram(weights, 7).orderBy("bin").collect()
    assert [row.frequency for row in bins] == np.histogram(values, 7)[0].tolist()


def test_distribution_operators_handle_constant_series(spark):
    weights = weights_of(spark, [0.1] * 3)
    assert distributions.describe(weights).first()[1:] == (3, 0.1, 0.0, *[0.1] * 5)
    non_empty_bins = (
        distributions.histogram(weights, 10).where("frequency > 0").collect()
    )
    assert [(row.bin, row.frequency) for row in non_empty_bins] == [(5, 3)]
    assert distributions.density(weights).count() == 0


def test_stddev_of_single_value_is_null(spark):
    assert distributions.moments(weights_of(spark, [4.0])).first().stddev is None


def test_density_with_margins_integrates_to_one(spark):
    values = np.random.default_rng(2).normal(size=500).tolist()
    curve = (
        distributions.density(weights_of(spark, values), margin=4)
        .orderBy("point")
        .toPandas()
    )
    assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=1e-4)


def test_correlations_use_pairwise_complete_rows(spark):
    df = literal_table(
        spark,
        [(1.0, 3.0, 0.1), (2.0, 1.0, 0.1), (4.0, 0.0, 0.1), (None, 9.0, 0.7)],
        "a double, b double, c double",
    )
    rows = correlation_matrix(df, df.columns).collect()
    matrix = {
        (row.column_a, row.column_b): (row.pairs, row.correlation) for row in rows
    }
    assert matrix["a", "b"] == matrix["b", "a"] == (3, -0.93)
    assert matrix["a", "c"] == matrix["c", "a"] == (3, None)
    assert matrix["c", "c"] == (4, 1.0)


def test_distinct_estimates_are_within_five_percent(spark, large_dir):
    statement = f"""{WITH_SOURCES}, scoped AS ({expand_scopes_sql("raw_claims")})
    SELECT scope, column_name, count(value), count(DISTINCT value)
    FROM ({cells("scoped", IDENTIFIERS, "scope")}) GROUP BY ALL"""
    estimates = sorted(approx_distinct_counts(spark, large_dir).collect())
    for estimate, exact in zip(
        estimates, sorted(query(large_dir, statement)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate.distinct_estimate == pytest.approx(exact[3], rel=0.05)


def test_low_cardinality_distinct_count_is_exact_including_empty_strings(
    spark, odd_dir
):
    statement = f"{WITH_SOURCES} SELECT count(DISTINCT other_physician) FROM raw_claims"
    estimates = approx_distinct_counts(spark, odd_dir)
    estimate = estimates.where(
        "scope = 'appended' AND column_name = 'other_physician'"
    ).first()
    assert [(estimate.distinct_estimate,)] == query(odd_dir, statement)


def test_duplicates_and_partitioning_do_not_change_distinct_estimate(spark):
    ids = spark.range(100_000, numPartitions=1).selectExpr(
        "'labelled' AS cohort", "id AS x"
    )
    with_duplicates = ids.unionByName(ids.where("x < 30000")).repartition(5)
    estimates = (
        estimate_distinct(df, ["x"]).drop("non_null") for df in (ids, with_duplicates)
    )
    baseline, actual = (sorted(estimate.collect()) for estimate in estimates)
    assert baseline == actual


def test_approx_quartiles_are_within_rank_error(spark, large_dir):
    estimates = approx_quartiles(spark, large_dir).collect()
    assert len(estimates) == 12
    for row in estimates:
        statement = f"""{WITH_SOURCES} SELECT {row.column_name} AS x FROM merged
        WHERE claim_type = '{row.claim_type}' AND x IS NOT NULL"""
        values = np.array(query(large_dir, statement)).ravel()
        assert (row.n, row["min"], row["max"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, p in distributions.QUARTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (p + 0.001) * row.n + 1
            assert (values <= row[name]).sum() >= (p - 0.001) * row.n - 1


def test_sketch_merge_weights_skewed_partitions_by_size(spark, configure):
    configure({"spark.claimspark.sketchesPerMerge": 2})
    df = spark.range(30_000, numPartitions=1).union(
        spark.range(30_000, 40_000, numPartitions=7)
    )
    quartiles = estimate_quartiles(df, ["id"]).first()
    assert quartiles[1:] == pytest.approx(
        (40_000, 0, 10_000, 20_000, 30_000, 39_999), abs=40
    )
    codes = df.selectExpr("if(id % 50 = 0, 'common', string(id)) AS code")
    (frequent_item,) = estimate_frequent(codes, "code", 0.01).collect()
    assert frequent_item == ("common", pytest.approx(800, abs=80), 40_000)
    scored = df.selectExpr(
        "id / 40000 AS probability", "int(id % 20000 >= 10000) AS label"
    )
    auc_row = estimate_roc_auc(scored, []).first()
    assert auc_row == pytest.approx((20_000, 20_000, 0.75), abs=0.001)


def assert_frequent_values(rows, exact, support):
    total = sum(exact.values())
    estimates = {value: estimate for value, estimate, _ in rows}
    assert {row[2] for row in rows} == {total}
    assert estimates.keys() >= {
        value for value, count in exact.items() if count >= support * total
    }
    for value, estimate in estimates.items():
        assert exact[value] >= support / 2 * total
        assert math.isclose(estimate, exact[value], abs_tol=support / 2 * total)


def test_finds_all_frequent_diagnoses(spark, large_dir):
    statement = f"""{WITH_SOURCES}
    SELECT code, count(*) FROM codes WHERE code_kind = 'diagnosis' GROUP BY code"""
    rows = approx_top_diagnoses(spark, large_dir).collect()
    assert_frequent_values(rows, dict(query(large_dir, statement)), 0.002)


def test_finds_frequent_values_in_long_tailed_data(spark):
    values = spark.range(200_000, numPartitions=7).selectExpr(
        "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN id % 310 ELSE id END) AS x"
    )
    exact = Counter(values.toArrow()["x"].to_pylist())
    assert_frequent_values(
        estimate_frequent(values, "x", 0.002).collect(), exact, 0.002
    )
