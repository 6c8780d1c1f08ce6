"""Test conflict detection on a synthetic patient history against hand-computed results."""

from claimspark.plans.conflicts import find_conflicting_claims
from tests import made_up
from tests.comparing import assert_rows_equal


def march_date(day):
    return day and f"2024-03-{day:02d}"


def make_claim(name, start=None, end=None, provider="P", bene_id="B", **others):
    dates = {"claim_start_dt": march_date(start), "claim_end_dt": march_date(end)}
    return {
        "claim_id": name,
        "bene_id": bene_id,
        "provider": provider,
        **dates,
        **others,
    }


def stay(name, admission_day, discharge_day, **others):
    return make_claim(
        name,
        admission_dt=march_date(admission_day),
        discharge_dt=march_date(discharge_day),
        **others,
    )


def test_finds_conflicts_in_patient_history(spark, tmp_path):
    tables = {
        "inpatient_labelled": [
            *[stay("first", 1, 10)] * 2,
            stay("inside", 3, 5, provider="Q"),
            stay("twin", 3, 5),
            stay("transfer", 10, 12),
            stay("no night", 4, 4),
            stay("backwards", 6, 2),
            stay("other patient", 1, 10, bene_id="b"),
        ],
        "outpatient_labelled": [
            make_claim("during three", 4),
            make_claim("on admission", 3),
            make_claim("between", 10),
            make_claim("billed", 15, 16),
            make_claim("billed again", 15, 16),
            make_claim("billed elsewhere", 15, 16, provider="Q"),
            make_claim("open", 17),
            make_claim("open too", 17),
            make_claim("last day", 20),
            make_claim("too late", 21),
        ],
        "outpatient_unlabelled": [
            make_claim("other cohort", 4),
            make_claim("not known dead", 21),
        ],
        "beneficiaries_labelled": [{"bene_id": "B", "dod": march_date(20)}],
    }
    conflicts = find_conflicting_claims(spark, made_up.write_tables(tmp_path, tables))
    expected = [
        ("first", False, 2, 0),
        ("inside", False, 2, 0),
        ("twin", False, 2, 0),
        ("during three", False, 3, 0),
        ("on admission", False, 1, 0),
        ("billed", False, 0, 1),
        ("billed again", False, 0, 1),
        ("too late", True, 0, 0),
    ]
    assert_rows_equal(conflicts.select("claim_id", *conflicts.columns[-3:]), expected)
