"""Test on synthetic data that wide rows, sent to Python once, give the same statistics as Spark."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimspark.models import logistic
from claimspark.models.packing import store_packed


def test_packed_feature_moments_match_spark_aggregates(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    df = (
        spark.range(0, 1000, 1, 4)
        .where("id > 300")
        .selectExpr("1e9 + id a", "7d b", "1 / id c")
    )
    packed = store_packed(df.selectExpr("0 fold", "0 label", "array(a, b, c) row"))
    for actual, agg_func in zip(
        logistic._feature_moments(packed), (F.mean, F.stddev), strict=True
    ):
        assert actual == pytest.approx(
            list(df.agg(*map(agg_func, "abc")).first()), rel=1e-9
        )
