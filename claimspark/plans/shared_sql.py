"""Shared SQL fragments for the DuckDB reference queries that tests compare job output against."""

from claimspark.schema import (
    CHRONIC_CONDITIONS,
    CLAIM_DATES,
    DIAGNOSIS_CODE_COLUMNS,
    PROCEDURE_CODE_COLUMNS,
)


def listed(exprs) -> str:
    """Join column names or SQL expressions into a comma-separated list."""
    return ", ".join(exprs)


def parse_date_sql(expr: str) -> str:
    """Build SQL that strictly parses a yyyy-MM-dd date, returning null for invalid input."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {expr} >= '0001' THEN TRY_CAST({expr} AS DATE) END"
    )


def code(expr: str) -> str:
    """Build SQL that normalises a raw code, returning null for blanks and missing-value markers."""
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    stripped = f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"
    return (
        f"CASE WHEN NOT regexp_matches({expr}, 'nan|NaN|NAN|<NA>') "
        f"THEN nullif(regexp_replace(upper({stripped}), '[.]0$', ''), '') END"
    )


def padded(expr: str) -> str:
    """Build SQL that left-pads a string with zeros to at least four characters."""
    return f"CASE WHEN length({expr}) < 4 THEN lpad({expr}, 4, '0') ELSE {expr} END"


def cells(table: str, columns, id_columns: str = "", value: str = "{}") -> str:
    """Build SQL that unpivots ``columns``, including nulls.

    Each output row contains ``id_columns``, ``column_name`` and ``value``.
    """
    select_prefix = f"{id_columns}, " if id_columns else ""
    return " UNION ALL ".join(
        f"SELECT {select_prefix}'{name}' AS column_name, {value.format(name)} AS value FROM {table}"
        for name in columns
    )


def both_cohorts(source: str) -> str:
    """Build SQL that unions a source's labelled and unlabelled tables and adds ``cohort``."""
    return (
        f"SELECT 'labelled' AS cohort, * FROM {source}_labelled UNION ALL BY NAME "
        f"SELECT 'unlabelled' AS cohort, * FROM {source}_unlabelled"
    )


def expand_scopes_sql(table: str) -> str:
    """Build SQL that emits each row twice: in its ``cohort`` scope and in the appended scope."""
    return (
        f"SELECT cohort AS scope, * EXCLUDE (cohort) FROM {table} UNION ALL "
        f"SELECT 'appended', * EXCLUDE (cohort) FROM {table}"
    )


LABEL = "CASE potential_fraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"
QUARTILES = (
    "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, "
    "quantile_cont(value, 0.75) AS q3"
)

WITH_SOURCES = f"""
WITH inpatient AS ({both_cohorts("inpatient")}),
outpatient AS ({both_cohorts("outpatient")}),
beneficiaries AS ({both_cohorts("beneficiaries")}),
providers AS ({both_cohorts("providers")}),
raw_claims AS (
    SELECT cohort, 'Inpatient' AS claim_type, * EXCLUDE (cohort) FROM inpatient
    UNION ALL BY NAME SELECT 'Outpatient' AS claim_type, * FROM outpatient),
claims AS (
    SELECT * REPLACE ({listed(f"{parse_date_sql(name)} AS {name}" for name in CLAIM_DATES)}) FROM raw_claims),
people AS (
    SELECT * REPLACE ({parse_date_sql("b.dob")} AS dob, {parse_date_sql("b.dod")} AS dod),
        (2025 - year({parse_date_sql("b.dob")}))::INT AS age,
        ({" + ".join(f"coalesce({name} = 1, false)::INT" for name in CHRONIC_CONDITIONS)})
            AS chronic_count
    FROM beneficiaries b),
merged AS (
    SELECT c.*, count(*) OVER (PARTITION BY c.cohort, claim_type, c.provider) AS total_claims,
        p.* EXCLUDE (cohort, bene_id), potential_fraud
    FROM claims c
    LEFT JOIN people p ON p.cohort = c.cohort AND p.bene_id = c.bene_id
    LEFT JOIN providers v ON v.cohort = c.cohort AND v.provider = c.provider),
labelled AS (SELECT *, {LABEL} AS label FROM merged WHERE cohort = 'labelled'),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM raw_claims),
slots AS ({cells("numbered", (*DIAGNOSIS_CODE_COLUMNS, *PROCEDURE_CODE_COLUMNS), "row_id")}),
codes AS (
    SELECT * FROM (
        SELECT row_id, split_part(column_name, '_', 2) AS code_kind,
            split_part(column_name, '_', 4)::INT AS slot, {code("value")} AS code
        FROM slots) JOIN numbered USING (row_id)
    WHERE code IS NOT NULL)"""
