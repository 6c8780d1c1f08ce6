"""Test on synthetic data that large, wide inputs get more partitions without an extra shuffle."""

import pytest

from claimspark.operators.joins import join_lookup
from claimspark.operators.ordering import with_lag
from tests.comparing import assert_rows_equal


@pytest.fixture
def wide(spark, configure):
    limits = {"maxBroadcastBytes": 0, "maxKeyRows": 100, "maxTaskCells": 1000}
    configure({f"spark.claimspark.{name}": limit for name, limit in limits.items()})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return spark.range(800).selectExpr("id", *(f"id + {n} n{n}" for n in range(23)))


@pytest.mark.parametrize("last_key", [799, 300])
def test_join_scales_partitions_for_wide_input(spark, wide, last_key):
    lookup_df = spark.range(700).selectExpr("id key", "-id value")
    joined_df = join_lookup(
        wide.selectExpr("*", f"least(id, {last_key}) key"), lookup_df, ["key"]
    )
    assert joined_df.rdd.getNumPartitions() == 20
    id_key_pairs = enumerate(min(row_id, last_key) for row_id in range(800))
    assert_rows_equal(
        joined_df.select("id", "value"),
        [(n, -key if key < 700 else None) for n, key in id_key_pairs],
    )


def test_window_scales_partitions_and_join_reuses_partitioning(spark, wide):
    input_df = wide.selectExpr("*", "id % 100 key")
    lagged_df = with_lag(input_df, "id", ["id"], ["key"], "previous")
    assert lagged_df.rdd.getNumPartitions() == 20
    joined_df = join_lookup(
        lagged_df, spark.range(100).selectExpr("id key", "-id value"), ["key"], input_df
    )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )
    expected = [(n, n - 100 if n >= 100 else None, -(n % 100)) for n in range(800)]
    assert_rows_equal(joined_df.select("id", "previous", "value"), expected)
    assert with_lag(input_df.limit(0), "id", ["id"], ["key"], "previous").isEmpty()
