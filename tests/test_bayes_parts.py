"""Test on synthetic data that naive Bayes shuffles only columns with large vocabularies."""

import pytest

from claimspark.operators.encoding import fit_vocabularies
from claimspark.operators.features import Preprocessor
from claimspark.operators.joins import SizedTable
from claimspark.plans import training
from claimspark.sources.workspace import stage
from tests.comparing import assert_rows_equal, rows_of


@pytest.fixture(scope="module")
def fitted(spark):
    id_exprs = (
        "string(id % 701) provider",
        "nullif(string(id % 907), '3') other_physician",
    )
    other_exprs = "string(id % 1990) claim_id", "int(id % 3 = 0) label", "id % 90 age"
    df = stage(
        spark.range(2000).selectExpr(
            *id_exprs, *other_exprs, "string(id % 2) claim_type"
        )
    )
    vocabularies = fit_vocabularies(df, ["claim_type", "provider", "other_physician"])
    return df, Preprocessor(0, stage(vocabularies))


@pytest.mark.parametrize(
    "job", [training.bernoulli_naive_bayes, training.gaussian_naive_bayes]
)
def test_vocabulary_joins_exclude_other_features(
    spark, fitted, configure, monkeypatch, job
):
    monkeypatch.setattr(training, "fit_preprocessor", lambda *_: fitted)
    monkeypatch.setattr(training, "published", lambda *_: False)
    expected = rows_of(job(spark, "unused"))
    joined_columns = set()
    original_join = SizedTable.join_to

    def join_spy(table, df, *args, **kwargs):
        joined_columns.update(df.columns)
        return original_join(table, df, *args, **kwargs)

    monkeypatch.setattr(SizedTable, "join_to", join_spy)
    configure({"spark.claimspark.maxBroadcastBytes": 1000})
    assert_rows_equal(job(spark, "unused"), expected)
    assert {
        "provider",
        "other_physician",
    } <= joined_columns and "age" not in joined_columns
