"""DuckDB reference queries for the data quality jobs."""

from claimspark.plans.distributions_sql import histogram_sql, box_stats_sql
from claimspark.plans.shared_sql import (
    WITH_SOURCES,
    cells,
    parse_date_sql,
    expand_scopes_sql,
)
from claimspark.schema import (
    BENEFICIARY_TYPES,
    CLAIM_AMOUNTS,
    CLAIM_DATES,
    INPATIENT_TYPES,
    OUTPATIENT_TYPES,
)


def statistics(table: str, stat_columns, id_columns: str) -> str:
    """Build SQL that unpivots a table's statistic columns into profile rows."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS statistic, '' AS item, \"{name}\"::DOUBLE AS result "
        f"FROM {table}"
        for name in stat_columns
    )


def _text_columns(column_types) -> list[str]:
    return [name for name, dtype in column_types.items() if dtype == "string"]


def _top_values_sql(values_sql: str, keys: str, k: int) -> str:
    return f"""
    SELECT {keys},
        (row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, value))::INT AS rank,
        value, count(*) AS frequency
    FROM ({values_sql}) WHERE value IS NOT NULL GROUP BY {keys}, value QUALIFY rank <= {k}"""


def _duplicate_counts_sql(source: str) -> str:
    return f"""
    SELECT '{source}' AS source, scope, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
        row_count - distinct_rows AS duplicate_rows
    FROM ({expand_scopes_sql(source)}) t GROUP BY scope"""


def _table_info_sql(table: str, other_table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name,
        if(column_type = 'VARCHAR', 'categorical', 'numeric') AS column_kind,
        (SELECT count(*) FROM {table}) AS table_rows, (count(*) OVER ())::INT AS table_columns,
        non_null, column_name IN (SELECT column_name FROM (DESCRIBE {other_table})) AS in_other_cohort
    FROM (DESCRIBE {table}) JOIN (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*)
        INTO NAME column_name VALUE non_null) USING (column_name)"""


_INVALID_DATE_PREDICATE = " OR ".join(
    f"({name} IS NOT NULL AND {parse_date_sql(name)} IS NULL)" for name in CLAIM_DATES
)

AUDIT_CLAIM_SOURCES = f"""{WITH_SOURCES}
SELECT c.cohort, claim_type, count(*) AS claim_rows, count(DISTINCT claim_id) AS distinct_claims,
    count({parse_date_sql("claim_start_dt")}) AS with_start_date,
    count({parse_date_sql("admission_dt")}) AS with_admission_date,
    count(*) FILTER ({_INVALID_DATE_PREDICATE}) AS with_bad_date,
    count(*) - count(b.bene_id) AS no_beneficiary, count(*) - count(p.provider) AS no_provider,
    max(ip_annual_reimbursement_amt) AS max_ip_annual_reimbursement,
    coalesce(sum(insc_claim_amt_reimbursed), 0) AS reimbursed,
    coalesce(sum(insc_claim_amt_reimbursed) FILTER (potential_fraud = 'Yes'), 0)
        AS fraud_reimbursed
FROM raw_claims c
LEFT JOIN beneficiaries b ON b.cohort = c.cohort AND b.bene_id = c.bene_id
LEFT JOIN providers p ON p.cohort = c.cohort AND p.provider = c.provider
GROUP BY 1, 2"""

PREVIEW_CLAIMS = f"""{WITH_SOURCES}
SELECT cohort, claim_type,
    (row_number() OVER (PARTITION BY cohort, claim_type ORDER BY claim_id))::INT AS position,
    * EXCLUDE (cohort, claim_type)
FROM raw_claims QUALIFY position <= 20"""

TABLE_INFO = " UNION ALL ".join(
    _table_info_sql(f"{source}_{cohort}", f"{source}_{other_cohort}")
    for source in ("inpatient", "outpatient", "beneficiaries", "providers")
    for cohort, other_cohort in (("labelled", "unlabelled"), ("unlabelled", "labelled"))
)

_NULL_CHECK_COLUMNS = [
    *(INPATIENT_TYPES | BENEFICIARY_TYPES),
    "potential_fraud",
    "age",
    "chronic_count",
]

MISSING_SUMMARY = f"""{WITH_SOURCES}
SELECT column_name, count(*) FILTER (value) AS missing,
    100.0::DOUBLE * missing / count(*) AS missing_pct,
    (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS rank, rank <= 15 AS in_top_15
FROM ({cells("labelled", _NULL_CHECK_COLUMNS, value="{} IS NULL")})
GROUP BY column_name HAVING missing > 0"""

CLAIM_TYPES_WHERE_MISSING = f"""{WITH_SOURCES}
SELECT column_name, claim_type, count(*) - count(value) AS missing,
    missing / count(*) AS missing_share
FROM ({cells("labelled", ("clm_admit_diagnosis_code", "operating_physician"), "claim_type")})
GROUP BY 1, 2 HAVING missing > 0"""

DUPLICATE_ROW_COUNTS = WITH_SOURCES + " UNION ALL ".join(
    map(_duplicate_counts_sql, ("inpatient", "outpatient", "beneficiaries"))
)

TOP_CATEGORIES = WITH_SOURCES + _top_values_sql(
    cells("outpatient", _text_columns(OUTPATIENT_TYPES), "cohort"),
    "cohort, column_name",
    10,
)

DESCRIBE_CATEGORICAL = f"""{WITH_SOURCES},
text_cells AS ({cells("raw_claims", _text_columns(INPATIENT_TYPES))})
SELECT column_name, non_null, distinct_values, value AS top_value, frequency AS top_frequency
FROM (
    SELECT column_name, count(value) AS non_null, count(DISTINCT value) AS distinct_values
    FROM text_cells GROUP BY 1)
LEFT JOIN ({_top_values_sql("FROM text_cells", "column_name", 1)}) USING (column_name)"""

_SERIES_KEYS = "scope, column_name"
_BOX_STATS = ("q1", "median", "q3", "outliers", "whisker_low", "whisker_high")

PROFILE_INPATIENT_CLAIMS = f"""{WITH_SOURCES},
scoped AS ({expand_scopes_sql("inpatient")}),
text_cells AS ({cells("scoped", _text_columns(INPATIENT_TYPES), "scope")}),
amounts AS (FROM ({cells("scoped", CLAIM_AMOUNTS, "scope")}) WHERE value IS NOT NULL),
sizes AS (SELECT *, '' AS column_name, row_count AS "rows" FROM ({_duplicate_counts_sql("inpatient")})),
gaps AS (
    SELECT {_SERIES_KEYS}, count(value) AS non_null, count(*) - count(value) AS missing
    FROM ({cells("scoped", INPATIENT_TYPES, "scope", "{}::VARCHAR")}) GROUP BY 1, 2),
variety AS (SELECT {_SERIES_KEYS}, count(DISTINCT value) AS "distinct" FROM text_cells GROUP BY 1, 2),
moments AS (
    SELECT {_SERIES_KEYS}, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
        max(value) AS max
    FROM amounts GROUP BY 1, 2),
boxes AS ({box_stats_sql("FROM amounts", _SERIES_KEYS)})
{statistics("sizes", ("rows", "duplicate_rows"), _SERIES_KEYS)}
UNION ALL {statistics("gaps", ("non_null", "missing"), _SERIES_KEYS)}
UNION ALL {statistics("variety", ("distinct",), _SERIES_KEYS)}
UNION ALL {statistics("moments", ("mean", "stddev", "min", "max"), _SERIES_KEYS)}
UNION ALL {statistics("boxes", _BOX_STATS, _SERIES_KEYS)}
UNION ALL SELECT {_SERIES_KEYS}, 'top', value, frequency
    FROM ({_top_values_sql("FROM text_cells", _SERIES_KEYS, 15)})
UNION ALL SELECT {_SERIES_KEYS}, 'bin', bin::VARCHAR, frequency
    FROM ({histogram_sql("FROM amounts", _SERIES_KEYS, 30, tolerance=0)})"""
