"""Test column expressions on hand-picked values. Malformed codes and dates are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from claimspark.functions import codes, dates, people, values
from claimspark.operators.rows import literal_table


@pytest.fixture
def check(spark):
    def check_cases(function, cases, dtype="string"):
        inputs = literal_table(spark, [(value,) for value in cases], f"x {dtype}")
        assert dict(inputs.select("x", function(F.col("x"))).collect()) == cases

    return check_cases


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid = [
        "2009-13-45",
        "2023-02-29",
        "NA",
        "",
        "2024-03",
        "2024-3-05",
        " 2024-03-05",
        None,
    ]
    invalid += ["2024-03-05\n", "2024-03-05T10:00", "0000-01-01", "+2024-03-05"]
    valid = {"2024-02-29": date(2024, 2, 29), "1900-01-01": date(1900, 1, 1)}
    check(dates.parse_date, dict.fromkeys(invalid) | valid)


def test_parse_date_with_custom_format(check):
    cases = {"05/03/2024": date(2024, 3, 5), "31/02/2024": None}
    check(lambda text: dates.parse_date(text, "dd/MM/yyyy"), cases)


def test_date_parts_start_the_week_on_monday(check):
    cases = {
        date(2009, 1, 5): [1, 0, 2009],
        date(2024, 12, 29): [12, 6, 2024],
        None: [0, 0, 0],
    }
    check(
        lambda date_col: F.array(*dates.date_parts(date_col, "start").values()),
        cases,
        "date",
    )


def test_normalizes_malformed_codes(check):
    normalized = {
        " v5789 ": "V5789",
        "9904.0": "9904",
        "47.0.0": "47.0",
        "0047": "0047",
    }
    normalized |= {
        "401.9": "401.9",
        "\t250\xa0": "250",
        "1 .0": "1 ",
        "Nan": "NAN",
        "\xe9": "\xc9",
    }
    missing = [None, "", " \t", ".0", " .0 ", "nan", "0nan", "NaN", "xNANx", "<NA>"]
    check(codes.normalize_code, normalized | dict.fromkeys(missing))


def test_strips_all_unicode_whitespace(check):
    cases = {f"{space}1{space}": "1" for space in codes.WHITE_SPACE}
    check(codes.normalize_code, cases | dict.fromkeys(codes.WHITE_SPACE))


def test_nullifies_only_missing_value_tokens(check):
    check(codes.nullify_tokens, {" v1 ": " v1 ", "0nan": None, "": None, None: None})


def test_zero_padding_does_not_truncate(check):
    check(codes.zero_pad, {"66": "0066", "12345": "12345", None: None})
    check(codes.primary_procedure, {"66": "0066", None: "Unknown"})


def test_diagnosis_categories_by_value(check):
    cases = {
        "25000": "Endocrine, Nutritional, and Metabolic Diseases",
        "45900": "Diseases of the Circulatory System",
        "4019": "Infectious & Parasitic Diseases",
        "0" * 26 + "4019": "Infectious & Parasitic Diseases",
        "V5789": "V-Codes",
        "E8798": "E-Codes",
    }
    unknown = ["45981", "76500", "042", "401.9", "+4019", "9" * 30, "X1", None]
    cases |= dict.fromkeys(unknown, "Unknown")
    check(lambda code: codes.code_category(code, "diagnosis"), cases)


def test_procedure_categories_by_value(check):
    cases = {
        "0": "Miscellaneous Diagnostic & Therapeutic Procedures",
        "3893": "Cardiovascular Procedures",
        "8154": "Orthopedic Procedures",
    }
    cases |= dict.fromkeys(["66", "3995", "9904"], "Unknown")
    check(lambda code: codes.code_category(code, "procedure"), cases)


def test_categories_by_prefix(check):
    circulatory = dict.fromkeys(["4019", "45981"], "Diseases of the Circulatory System")
    check(
        lambda code: codes.code_category(code, "diagnosis", "prefix"),
        circulatory | {"42": "Infectious & Parasitic Diseases", "76000": "Unknown"},
    )
    check(
        lambda code: codes.code_category(code, "procedure", "prefix"),
        {
            "3995": "Cardiovascular Procedures",
            "123": "Procedures on the Nervous System",
        },
    )


@pytest.mark.usefixtures("spark")
def test_rejects_unknown_category_rule():
    with pytest.raises(ValueError, match="rule"):
        codes.code_category(F.col("x"), "diagnosis", "nearest")


def test_age_group_upper_bounds_are_inclusive(check):
    cases = {
        0: None,
        1: "Under 50",
        49: "Under 50",
        50: "50-60",
        60: "50-60",
        61: "61-79",
    }
    check(
        people.age_group,
        cases | {97: "80-97", 116: "98+", 117: None, None: None},
        "int",
    )


def test_age_is_calendar_year_difference(check):
    birth_date = date(1940, 12, 1)
    check(lambda dob: people.age(dob, 2030), {birth_date: 90, None: None}, "date")
    check(
        lambda dob: people.age_at_claim(F.lit(2009), dob),
        {birth_date: 69, None: 0},
        "date",
    )


def test_chronic_flags_are_counted_and_summed(spark):
    flags = literal_table(
        spark, [(1, 2, 2, 1), (None,) * 4], "a int, b int, c int, d int"
    )
    result = flags.select(
        people.chronic_count(flags.columns), people.chronic_sum(flags.columns)
    )
    assert result.collect() == [(2, 6), (0, 0)]


def test_value_transformations(check):
    check(
        values.fraud_label,
        {"Yes": 1, "No": 0, "yes": None, "Pending": None, None: None},
    )
    check(lambda flag: values.indicator(flag, "Y"), {"Y": 1, "y": 0, " Y": 0, None: 0})
    check(
        values.log_amount,
        {0.0: 0.0, 1.0: math.log(2), -1.0: None, -5.0: None},
        "double",
    )
    check(values.predicted_class, {0.5: 0, 0.5000001: 1, None: None}, "double")
    check(values.sigmoid, {0.0: 0.5, 1e4: 1.0, -1e4: 0.0}, "double")
