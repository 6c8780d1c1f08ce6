"""Test job outputs against hand-calculated results for four synthetic claims."""

import math
from datetime import date, datetime

import pytest

from claimspark.operators.features import DATE_FEATURES
from claimspark.plans import codes, preparation, quality, screening
from claimspark.sources.csv_files import write_csv
from claimspark.sources.tables import Sources
from claimspark.streaming import claims
from tests import made_up
from tests.comparing import assert_rows_equal


def make_claim(claim_id, bene_id, provider, start, end, amount, **others):
    ids = {"claim_id": claim_id, "bene_id": bene_id, "provider": provider}
    dates = {"claim_start_dt": start, "claim_end_dt": end}
    return ids | dates | {"insc_claim_amt_reimbursed": amount} | others


def entry(code_type, code, description):
    return {
        f"{code_type}_code": code,
        "long_description": description,
        "short_description": description[:3],
    }


INPATIENT_CLAIM = make_claim(
    *("C1", "B1", "P1", "2024-01-01", "2024-01-11", 999.0),
    admission_dt="2024-01-03",
    discharge_dt="2024-01-10",
    attending_physician="PHY2",
    clm_diagnosis_code_1=" 4019.0",
    clm_diagnosis_code_2="317",
    clm_procedure_code_1="47.0",
    clm_procedure_code_2="3893",
)
OUTPATIENT_CLAIMS = [
    make_claim(
        "C2", "B1", "P1", "2024-03-01", "2024-03-04", 0.0, attending_physician="PHY1"
    ),
    make_claim(
        "C3", "B2", "P1", "2023-12-31", "2024-02-30", None, clm_diagnosis_code_1="v5789"
    ),
    make_claim("C4", "B9", "P2", "NA", "2024-05-05", -1.0, clm_procedure_code_1="9999"),
]
BENEFICIARIES = [
    {"bene_id": "B1", "dob": "1965-12-31", "state": 1, "chronic_cond_heart": 1}
    | {"ip_annual_reimbursement_amt": 100.0, "op_annual_reimbursement_amt": 20.0},
    {"bene_id": "B2", "dob": "1927-01-01", "state": 2, "chronic_cond_heart": 2}
    | {"ip_annual_reimbursement_amt": 5.0, "op_annual_reimbursement_amt": 5.0},
]
TABLES = {
    "inpatient_labelled": [INPATIENT_CLAIM],
    "outpatient_labelled": OUTPATIENT_CLAIMS,
    "outpatient_unlabelled": [
        OUTPATIENT_CLAIMS[1],
        OUTPATIENT_CLAIMS[1] | {"claim_id": "C5", "provider": "P7"},
    ],
    "beneficiaries_labelled": BENEFICIARIES,
    "beneficiaries_unlabelled": BENEFICIARIES,
    "providers_labelled": [
        {"provider": "P1", "potential_fraud": "Yes"},
        {"provider": "P2", "potential_fraud": "No"},
    ],
    "diagnosis_codes": [
        entry("diagnosis", "4019", "Pressure"),
        entry("diagnosis", "317", "Mild"),
    ],
    "procedure_codes": [entry("procedure", "47", "Stents")],
    "claim_scores": [
        {
            "claim_id": claim_id,
            "scored_at": datetime(2024, 6, 1),
            "prob_forest": probability,
        }
        for claim_id, probability in {
            "C1": 0.9,
            "C2": 0.5,
            "C3": 0.2,
            "C4": 0.5,
        }.items()
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def test_source_audit(spark, data_dir):
    assert_rows_equal(
        quality.audit_claim_sources(spark, data_dir),
        [
            ("labelled", "Inpatient", 1, 1, 1, 1, 0, 0, 0, 100.0, 999.0, 999.0),
            ("labelled", "Outpatient", 3, 3, 2, 0, 2, 1, 0, 100.0, -1.0, 0.0),
            ("unlabelled", "Inpatient", 0, 0, 0, 0, 0, 0, 0, None, 0.0, 0.0),
            ("unlabelled", "Outpatient", 2, 2, 2, 0, 2, 0, 2, 5.0, 0.0, 0.0),
        ],
    )


def test_date_features(spark, data_dir):
    # The known durations are 10 and 3 days, so nulls are imputed with their median, truncated to 6.
    assert_rows_equal(
        preparation.claim_date_features(spark, data_dir).select(
            "claim_id", *DATE_FEATURES
        ),
        [
            ("C1", 7, 10, 2, 1, 0, 2024, 0, 59),
            ("C2", 0, 3, 0, 3, 4, 2024, 60, 59),
            ("C3", 0, 6, 0, 12, 6, 2023, 0, 96),
            ("C4", 0, 6, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_engineered_features(spark, data_dir):
    features_df = preparation.engineer_features(spark, data_dir)
    columns = "claim_id label total_claims attending_physician age_group chronic_count"
    assert_rows_equal(
        features_df.select(*columns.split(), "log_insc_claim_amt_reimbursed"),
        [
            ("C1", 1, 1, "PHY2", "50-60", 1, math.log(1000)),
            ("C2", 1, 2, "PHY1", "50-60", 1, 0.0),
            ("C3", 1, 2, "PHY1", "98+", 0, None),
            ("C4", 0, 1, "Unknown", None, None, None),
        ],
    )


def test_cleaned_codes(spark, data_dir):
    cleaned_df = codes.clean_codes(spark, data_dir).where("cohort = 'labelled'")
    diagnosis_cols = "clm_diagnosis_code_1_category", "clm_diagnosis_code_1_long_desc"
    procedure_cols = (
        "primary_procedure",
        "primary_procedure_short_desc",
        "num_procedures",
    )
    assert_rows_equal(
        cleaned_df.select(
            "claim_id", *diagnosis_cols, *procedure_cols, "flag_unknown_procedures"
        ),
        [
            (
                "C1",
                "Infectious & Parasitic Diseases",
                "Pressure",
                "0047",
                "Ste",
                2,
                False,
            ),
            ("C2", "Unknown", None, "Unknown", None, 0, False),
            ("C3", "V-Codes", None, "Unknown", None, 0, False),
            ("C4", "Unknown", None, "9999", None, 1, True),
        ],
    )


def test_undescribed_codes(spark, data_dir):
    assert_rows_equal(
        codes.undescribed_codes(spark, data_dir),
        [
            ("diagnosis", "317", 1, 1, 1, True),
            ("diagnosis", "V5789", 3, 3, 2, False),
            ("procedure", "9999", 1, 1, 1, False),
        ],
    )


def test_monetary_impact_of_detected_and_missed_fraud(spark, data_dir):
    impact_df = screening.monetary_impact(spark, data_dir).where("model = 'forest'")
    assert_rows_equal(impact_df, [("forest", 250.0, 120.0, 130.0, 0.48, 0.52)])


def test_threshold_curves(spark, data_dir, as_if_large):
    assert_rows_equal(
        screening.threshold_curves(spark, data_dir),
        [
            ("forest", 0.9, 1, 0, 2, 1, 1.0, 1 / 3, 0.0, 1 / 2, 120.0, False),
            ("forest", 0.5, 0, 1, 1, 2, 2 / 3, 2 / 3, 1.0, 2 / 3, 240.0, False),
            ("forest", 0.2, 0, 1, 0, 3, 3 / 4, 1.0, 1.0, 6 / 7, 250.0, True),
        ],
    )


def test_streaming_totals_and_recency(spark, data_dir):
    assert_rows_equal(
        claims.stream_provider_totals(spark, data_dir),
        [
            ("P1", 2024, 1, 1, 999.0, 499.5),
            ("P1", 2023, 0, 2, 0.0, None),
            ("P2", 0, 0, 1, -1.0, -1.0),
            ("P7", 2023, 0, 1, 0.0, None),
        ],
    )
    assert_rows_equal(
        claims.stream_beneficiary_recency(spark, data_dir),
        [
            ("B1", date(2024, 1, 1), "C2", date(2024, 3, 1), 60),
            ("B2", date(2023, 12, 31), "C5", date(2023, 12, 31), 0),
        ],
    )


def make_received_file(name, day, body):
    return {"file_name": name, "received_at": datetime(2024, 7, day), "body": body}


def test_quoted_newline_in_csv_does_not_split_record(spark, tmp_path):
    rows = [("C1", 'a "pasted"\nnote, in two lines'), ("C2", "4019")]
    claims_df = spark.createDataFrame(
        rows, "claim_id string, clm_diagnosis_code_1 string"
    )
    write_csv(claims_df, f"{tmp_path}/outpatient_labelled.csv")
    assert_rows_equal(Sources(spark, str(tmp_path)).table("outpatient_labelled"), rows)
