"""Test that partitioned row numbers, totals and lags match window functions and handle skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimspark.operators.ordering import with_row_number, with_lag, with_running_total
from tests.comparing import assert_rows_equal, rows_of

pytestmark = pytest.mark.usefixtures("as_if_large")


def window_ordered_by_value():
    return Window.partitionBy("g").orderBy(F.asc_nulls_last("x"))


@pytest.fixture
def skewed(spark):
    """Return data with half the rows in one group, one dominant value and nulls in both columns."""
    return spark.range(3000, numPartitions=12).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'busy' WHEN id % 5 > 0 THEN string(id % 400) END AS g",
        "CASE WHEN id % 3 > 0 THEN 7 WHEN id % 11 > 0 THEN id % 97 END AS x",
    )


def test_row_number_matches_window_function(skewed):
    group_size = F.count("*").over(Window.partitionBy("g"))
    expected = skewed.select(
        "*", F.row_number().over(window_ordered_by_value()), group_size
    )
    assert_rows_equal(
        with_row_number(skewed, ["x"], ["g"], group_rows="n"), rows_of(expected)
    )


def test_global_row_number_in_descending_order(skewed):
    numbered = with_row_number(skewed.dropna(), [F.desc("x")]).select("position", "x")
    row_numbers, values = zip(*sorted(rows_of(numbered)))
    assert row_numbers == tuple(range(1, skewed.dropna().count() + 1))
    assert list(values) == sorted(values, reverse=True)


def test_identical_rows_are_split_across_partitions(skewed, configure):
    configure({"spark.claimspark.maxBroadcastBytes": 10**6})
    partition_sizes = (
        with_row_number(skewed, ["x"], ["g"]).groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 3000 / 5


def test_running_total_matches_window_sum(skewed):
    counts = skewed.groupBy("g", "x").count()
    total = F.sum("count")
    expected = counts.select(
        "*", total.over(window_ordered_by_value()), total.over(Window.partitionBy("g"))
    )
    assert_rows_equal(
        with_running_total(counts, "count", ["x"], ["g"]), rows_of(expected)
    )


def test_lag_matches_window_function(skewed):
    expected = skewed.select("*", F.lag("x").over(window_ordered_by_value()))
    assert_rows_equal(with_lag(skewed, "x", ["x"], ["g"], "before"), rows_of(expected))


def test_empty_input_gives_empty_output(skewed):
    assert with_row_number(skewed.limit(0), ["x"], ["g"]).count() == 0
    assert with_running_total(skewed.limit(0), "x", ["x"]).count() == 0
