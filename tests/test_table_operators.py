"""Test column, row, imputation, encoding and validation operators on small synthetic tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from claimspark.operators import checks, columns, encoding, features, imputation, rows
from claimspark.operators.cleaning import ALL_SLOTS, CodeLookup
from claimspark.operators.frequencies import distinct_values
from claimspark.operators.profiling import profile_table
from claimspark.operators.rows import literal_table
from claimspark.sources.workspace import stage
from tests.comparing import assert_rows_equal, rows_of


@pytest.fixture
def table(spark):
    return literal_table(
        spark,
        [
            ("b", 1, 2.5, "x"),
            ("a", None, None, "x"),
            (None, 3, None, "y"),
            ("b", 1, 2.5, "z"),
        ],
        "name string, paid_count int, paid_amt double, tag string",
    )


def test_columns_are_selected_by_name_substring_or_type(table):
    assert columns.select_columns(table, ["tag"], ["amt"]).columns == [
        "paid_amt",
        "tag",
    ]
    assert columns.drop_columns(table, ["tag", "absent"], ["paid"]).columns == ["name"]
    assert columns.select_by_type(table, "numeric").columns == [
        "paid_count",
        "paid_amt",
    ]
    assert columns.select_by_type(table, "categorical").columns == ["name", "tag"]


def test_columns_can_swap_names(table):
    renamed = columns.rename_columns(
        table, {"name": "tag", "tag": "name", "absent": "other"}
    )
    assert renamed.columns == ["tag", "paid_count", "paid_amt", "name"]


def test_sorting_puts_nulls_last_in_both_directions(table):
    assert [row.name for row in rows.sort_rows(table, ["name"]).collect()] == [
        "a",
        "b",
        "b",
        None,
    ]
    descending = rows.sort_rows(table, ["name"], ascending=False)
    assert [row.name for row in descending.collect()] == ["b", "b", "a", None]


def test_head_returns_first_rows_with_row_numbers(table):
    top = rows.head(table.repartition(3), ["name", "tag"], 3).select(
        "position", "name", "tag"
    )
    assert_rows_equal(top, [(1, "a", "x"), (2, "b", "x"), (3, "b", "z")])


def test_append_cohorts_unions_by_name_and_keeps_duplicates(table):
    appended = rows.append_cohorts(table.select("name", "tag"), table.select("tag"))
    assert appended.columns == ["cohort", "name", "tag"]
    counts = appended.groupBy("cohort").agg(F.count("*"), F.count("name"))
    assert_rows_equal(counts, [("labelled", 4, 3), ("unlabelled", 4, 0)])


def test_deduplication_excludes_ignored_columns_from_key(table):
    assert rows.drop_duplicate_rows(table).count() == 4
    assert rows.drop_duplicate_rows(table, ignore=["tag"]).count() == 3


def test_distinct_values_include_null(table):
    assert_rows_equal(distinct_values(table, "name"), [("a",), ("b",), (None,)])
    assert_rows_equal(
        distinct_values(table, "tag", where=F.isnull("paid_amt")), [("x",), ("y",)]
    )


def test_constants_fill_named_columns_and_column_groups(spark):
    nulls_df = literal_table(
        spark,
        [(None,) * 5],
        "deductible_amt_paid double, other_physician string, clm_diagnosis_code_3 string, "
        "primary_procedure_long_desc string, note string",
    )
    filled = imputation.fill_constants(nulls_df)
    assert_rows_equal(filled, [(0.0, "None", "No Diagnosis", "No Procedure", None)])


def test_group_mode_breaks_ties_by_smallest_value(spark):
    records = [("p", name) for name in ("B", "A", "B", "A", None)] + [("q", None)]
    claims = literal_table(spark, records, "provider string, name string")
    filled = imputation.fill_group_mode(claims, "name", ["provider"], "Unknown")
    assert_rows_equal(filled, [*records[:4], ("p", "A"), ("q", "Unknown")])


@pytest.mark.parametrize(
    ("strategy", "fill"), [("mean", 6), ("median", 2), ("mode", -1), ("constant", 9)]
)
def test_imputed_values_are_truncated_toward_zero(spark, strategy, fill):
    amounts = literal_table(
        spark, [(-1.5,), (-1.5,), (7.0,), (22.9,), (None,)], "x double"
    )
    imputed = imputation.impute_column(amounts, "x", strategy, constant=9.9)
    assert_rows_equal(imputed, [(-1,), (-1,), (7,), (22,), (fill,)])


def test_vocabulary_is_ordered_by_code_point_with_null_last(spark):
    df = literal_table(spark, [("b",), ("a",), ("B",), (None,), ("b",)], "x string")
    vocabulary = encoding.fit_vocabularies(df, ["x"]).select(
        "value", "code", "frequency"
    )
    assert_rows_equal(vocabulary, [("B", 0, 1), ("a", 1, 1), ("b", 2, 2), (None, 3, 1)])


@pytest.mark.parametrize(
    ("size", "broadcast_bytes"), [(0, 0), (3, 0), (200, 10**6), (200, 0)]
)
def test_unseen_values_get_same_code_as_null(spark, configure, size, broadcast_bytes):
    configure({"spark.claimspark.maxBroadcastBytes": broadcast_bytes})
    known = [(f"v{i:03d}", i) for i in range(size)]
    vocabulary = encoding.fit_vocabularies(
        literal_table(spark, known, "x string, n int"), ["x"]
    )
    test_df = literal_table(
        spark, [*known, ("new", size), (None, size)], "x string, n int"
    )
    encoded = rows_of(encoding.label_encode(test_df, vocabulary, ["x"]))
    assert len(encoded) == size + 2
    assert all(code == expected for code, expected in encoded)


def test_one_hot_encodes_null_as_all_zeros(table):
    encoded, names = encoding.one_hot(table.select("paid_count"), "paid_count")
    assert names == encoded.columns == ["paid_count_1", "paid_count_3"]
    assert_rows_equal(encoded, [(1, 0), (1, 0), (0, 0), (0, 1)])


def test_one_hot_supports_high_cardinality(spark):
    assert len(encoding.one_hot(spark.range(1001), "id")[1]) == 1001


def test_one_hot_checks_size_of_column_names_before_collecting(spark):
    with pytest.raises(
        checks.DataQualityError, match="too many values for a column each: 50000"
    ):
        encoding.one_hot(spark.range(50_000), "id")


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_one_hot_flags_are_ordered_by_value(spark, large, request):
    if large:
        request.getfixturevalue("as_if_large")
    df = spark.range(90).selectExpr("id", "array(10, null, 9, -1, 10)[id % 5] AS race")
    flags = [[0, 0, 1], [0, 0, 0], [0, 1, 0], [1, 0, 0], [0, 0, 1]]
    expected = [(i, flags[i % 5]) for i in range(90)]
    assert_rows_equal(encoding.one_hot_flags(df, "race", "flags"), expected)
    assert_rows_equal(
        encoding.one_hot_flags(df.where("id = 1"), "race", "race"), [(1, [])]
    )


def test_claim_gaps_use_specified_ordering(spark):
    start_dates = ["2024-01-10", "2024-01-01", "2024-01-15"]
    claims = literal_table(
        spark,
        [
            ("Outpatient", f"CLM{i}", "BENE1", start)
            for i, start in enumerate(start_dates)
        ],
        "claim_type string, claim_id string, bene_id string, claim_start_dt string",
    )

    def get_gaps(order):
        ordered = features.with_claim_gaps(claims, order).orderBy("claim_id")
        return [row.days_since_last_claim for row in ordered.collect()]

    assert get_gaps(features.DATE_ORDER) == [9, 0, 5]
    assert get_gaps(features.FILING_ORDER) == [0, -9, 14]


@pytest.mark.parametrize(
    ("days", "median"), [([1, 2, 3, 10], 2), ([-3, -2], -2), ([], 0)]
)
def test_median_duration_is_truncated(spark, days, median):
    spans = [(date(2024, 1, 10), date(2024, 1, 10 + duration)) for duration in days]
    claims = literal_table(
        spark, [*spans, (None, None)], "claim_start_dt date, claim_end_dt date"
    )
    assert features.median_claim_duration(claims) == median


def test_profile_table_supports_arbitrary_schema(table):
    profile = {
        row[:3]: row.result
        for row in profile_table(table.drop("tag"), bins=2).collect()
    }
    assert (profile["", "rows", ""], profile["", "duplicate_rows", ""]) == (4, 1)
    assert (profile["name", "distinct", ""], profile["name", "top", "b"]) == (2, 2)
    assert (profile["paid_count", "median", ""], profile["paid_count", "bin", "1"]) == (
        1,
        1,
    )
    assert profile["paid_amt", "missing", ""] == 2


def test_padded_code_collisions_do_not_duplicate_claims(spark):
    diagnoses = literal_table(
        spark,
        [("486", "padded", "p"), ("0486", "exact", "e"), ("0486", "exact", "e")],
        "diagnosis_code string, long_description string, short_description string",
    )
    claims = literal_table(spark, [("0486",), ("486",)], "code string")
    claims = claims.select(*(F.col("code").alias(slot) for slot in ALL_SLOTS))
    procedures = diagnoses.withColumnRenamed("diagnosis_code", "procedure_code")
    lookup = CodeLookup.of(
        claims, dictionaries={"diagnosis": diagnoses, "procedure": procedures}
    )
    enriched = lookup.describe(claims)
    assert_rows_equal(enriched.select("primary_procedure_long_desc"), [("exact",)] * 2)
    enriched = enriched.select(
        [ALL_SLOTS[0] + suffix for suffix in ("", "_long_desc", "_short_desc")]
    )
    assert_rows_equal(enriched, [("0486", "exact", "e"), ("486", None, None)])


def test_checks_accept_valid_data_and_raise_descriptive_errors(table):
    checks.require_unique(table, ["name", "tag"])
    checks.write_and_validate(table, stage, 4, ["tag"])
    checks.require_same_row_count({"before": table, "after": table.drop("tag")})
    with pytest.raises(checks.DataQualityError, match="name is not unique"):
        checks.require_unique(table, ["name"])
    with pytest.raises(checks.DataQualityError, match="'paid_amt': 2"):
        checks.write_and_validate(table, stage, 4, ["tag", "paid_amt"])
    with pytest.raises(checks.DataQualityError, match="'after': 2"):
        checks.require_same_row_count({"before": table, "after": table.dropna()})
    with pytest.raises(checks.DataQualityError, match="tag"):
        checks.require_same_columns(table, table.drop("tag"))
