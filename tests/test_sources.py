"""Tests for source tables, CSV I/O, staging and job outputs. All data is synthetic."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimspark.operators.rows import literal_table
from claimspark.plans.preparation import merge_claims
from claimspark.sources import csv_files, workspace
from claimspark.sources.outputs import get_latest_output, publish, get_or_publish
from claimspark.sources.tables import Sources
from tests import made_up
from tests.comparing import assert_rows_equal

EDGE_CASE_STRINGS = [
    "007",
    " a ",
    "a,b",
    '"',
    'say "hi"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "\\",
    '\\"',
]
EDGE_CASE_STRINGS += [
    "NA",
    "nan",
    "null",
    "#note",
    " ",
    "\t",
    '""',
    "\xe9",
    "\x00",
    "x" * 5000,
    None,
]


def assert_round_trip(spark, folder, strings):
    rows = [(text, i / 3, text) for i, text in enumerate(strings)]
    df = literal_table(spark, rows, "first string, amount double, last string")
    csv_files.write_csv(df, f"{folder}/export")
    assert_rows_equal(
        csv_files.read_written_csv(spark, f"{folder}/export", df.schema), rows
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    assert_round_trip(spark, tmp_path, EDGE_CASE_STRINGS)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("a ,\"\\\r\n#\t'", min_size=1, max_size=6), min_size=100, max_size=150
    )
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path_factory, strings):
    assert_round_trip(spark, tmp_path_factory.mktemp("csv"), strings)


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "ClmDiagnosisCode_1,IPAnnualDeductibleAmt,DOB,BeneID\n"
        "0389,NA,1950-02-01,NULL\n"
        "4019,12.5,NA,B2\n"
    )
    return str(path)


def test_schema_inference_drops_leading_zeros(spark, export):
    df = csv_files.read_csv(spark, export)
    assert df.columns == [
        "clm_diagnosis_code_1",
        "ip_annual_deductible_amt",
        "dob",
        "bene_id",
    ]
    assert_rows_equal(
        df, [(389, None, date(1950, 2, 1), None), (4019, 12.5, None, "B2")]
    )


def test_explicit_schema_preserves_leading_zeros(spark, export):
    df = csv_files.read_typed_csv(
        spark, export, {"ip_annual_deductible_amt": "double"}, ["dob"]
    )
    assert_rows_equal(
        df, [("0389", None, date(1950, 2, 1), None), ("4019", 12.5, None, "B2")]
    )


def test_merging_csv_sources_preserves_unknown_columns(spark, tmp_path):
    row = {
        "claim_id": "C1",
        "bene_id": "B1",
        "provider": "P1",
        "potential_fraud": "Yes",
    }
    row |= {"dob": "1950-02-01", "chronic_cond_lung": 1, "clm_diagnosis_code_1": "0389"}
    for name, types in made_up.TABLE_TYPES.items():
        extra_cols = [
            "Source",
            *(["MonthsCovered"] if name == "beneficiaries_labelled" else []),
        ]
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(
                file, [*extra_cols, *reversed(types)], extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerow(row | {"MonthsCovered": "12", "Source": name.split("_")[0]})

    merged = merge_claims(spark, str(tmp_path), f"{tmp_path}/out")
    selected_cols = (
        "cohort",
        "clm_diagnosis_code_1",
        "age",
        "chronic_count",
        "months_covered",
    )
    expected = [("labelled", "0389", 75, 1, "12"), ("unlabelled", "0389", 75, 1, None)]
    assert_rows_equal(merged.select(*selected_cols), expected * 2)
    origins = merged.select(
        "source", "source_of_bene_id", "source_of_provider"
    ).distinct()
    claim_tables = ("inpatient", "outpatient")
    assert_rows_equal(
        origins, [(table, "beneficiaries", "providers") for table in claim_tables]
    )
    csv_path = get_latest_output(spark, f"{tmp_path}/out").path("labelled_csv")
    assert_rows_equal(
        csv_files.read_csv(spark, csv_path).select("potential_fraud"), [("Yes",)] * 2
    )


def test_parquet_columns_are_cast_to_declared_types(spark, tmp_path):
    drifted = spark.sql("SELECT 1L AS gender, 5 AS deductible_amt_paid, 2L AS other")
    drifted.write.parquet(f"{tmp_path}/drifted.parquet")
    types = dict(Sources(spark, str(tmp_path)).table("drifted").dtypes)
    assert types == {
        "gender": "int",
        "deductible_amt_paid": "double",
        "other": "bigint",
    }


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="providers_labelled"):
        Sources(spark, str(tmp_path)).providers("labelled")


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged = workspace.stage(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in staged.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_successful_run_replaces_output(spark, tmp_path):
    folder = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileNotFoundError):
        get_latest_output(spark, folder)
    with publish(spark, folder) as output:
        output.write("numbers", spark.range(1))
    with pytest.raises(RuntimeError), publish(spark, folder) as output:
        output.write("numbers", spark.range(2))
        raise RuntimeError("stopped half way")
    assert get_latest_output(spark, folder).read("numbers").count() == 1

    with publish(spark, folder) as output:
        output.write("numbers", spark.range(3))
    assert get_latest_output(spark, folder).read("numbers").count() == 3
    assert Path(folder, "notes.txt").exists()


def test_get_or_publish_builds_output_once(spark, tmp_path):
    built = []
    outputs = [get_or_publish(spark, str(tmp_path), built.append) for _ in range(2)]
    assert outputs == built * 2
