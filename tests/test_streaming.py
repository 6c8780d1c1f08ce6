"""Check that streaming matches batch results across micro-batch splits, restarts and replays."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from claimspark.plans.preparation import prepare_unlabelled_dataset
from claimspark.streaming import claims, claims_sql
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal

CLAIM_TABLES = [name for name in made_up.TABLE_TYPES if "patient" in name]


def run_in_two_increments(spark, job, streamed_tables, folder):
    """Run the job on every other row of the streamed tables, then append the rest and rerun it."""
    tables = made_up.make_edge_case_tables()
    first_half = tables | {name: tables[name][::2] for name in streamed_tables}
    data_dir = made_up.write_tables(folder / "data", first_half)
    job(spark, data_dir, f"{folder}/out")
    for name in streamed_tables:
        made_up.add_rows(data_dir, name, tables[name][1::2])
    return job(spark, data_dir, f"{folder}/out")


def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path):
        original_write(writer, path)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        claims.stream_provider_totals(spark, odd_dir, str(tmp_path))
    totals = claims.stream_provider_totals(spark, odd_dir, str(tmp_path))
    assert_matches_sql(totals, odd_dir, claims_sql.PROVIDER_TOTALS)


def test_change_log_compaction_preserves_results(spark, odd_dir, tmp_path, configure):
    configure({"spark.claimspark.maxLogBatches": 1})
    totals = run_in_two_increments(
        spark, claims.stream_provider_totals, CLAIM_TABLES, tmp_path
    )
    assert len({path.rpartition("/")[0] for path in totals.inputFiles()}) == 1
    assert_matches_sql(totals, odd_dir, claims_sql.PROVIDER_TOTALS)
