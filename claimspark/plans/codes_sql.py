"""DuckDB reference queries for the diagnosis and procedure code jobs."""

from claimspark.functions.codes import CATEGORY_RANGES
from claimspark.plans.shared_sql import WITH_SOURCES, code, listed, padded
from claimspark.schema import (
    CODE_COLUMNS_BY_KIND,
    DIAGNOSIS_CODE_COLUMNS,
    PROCEDURE_CODE_COLUMNS,
)

_SLOTS = (*DIAGNOSIS_CODE_COLUMNS, *PROCEDURE_CODE_COLUMNS)


def _category(code_expr: str, kind: str, prefix_expr: str | None = None) -> str:
    scale = 1 if prefix_expr else 100
    when_clauses = " ".join(
        f"WHEN TRY_CAST({prefix_expr or code_expr} AS DOUBLE) BETWEEN {low * scale} AND {high * scale} "
        f"THEN '{label}'"
        for low, high, label in CATEGORY_RANGES[kind]
    )
    return (
        f"CASE WHEN {code_expr} LIKE 'V%' THEN 'V-Codes' WHEN {code_expr} LIKE 'E%' THEN 'E-Codes' "
        f"WHEN NOT regexp_full_match({code_expr}, '[0-9]+') THEN 'Unknown' {when_clauses} ELSE 'Unknown' END"
    )


def _code_counts_sql(kind: str) -> str:
    return f"""{WITH_SOURCES}
    SELECT code, {_category("code", kind)} AS category, count(*) AS uses
    FROM codes WHERE code_kind = '{kind}' GROUP BY code"""


def _dictionary_sql(kind: str) -> str:
    return f"""
    SELECT {padded(f"{kind}_code")} AS entry, long_description, short_description FROM {kind}_codes
    QUALIFY row_number() OVER (PARTITION BY entry ORDER BY length({kind}_code) DESC) = 1"""


def _description_columns_sql(column: str) -> str:
    return listed(
        f"of_{column}.{variant}_description AS {column}_{variant}_desc"
        for variant in ("long", "short")
    )


_CATEGORY_EXPRS = listed(
    f"{_category(column, kind)} AS {column}_category"
    for kind, columns in CODE_COLUMNS_BY_KIND.items()
    for column in columns
)
_DIAGNOSIS_JOINS = " ".join(
    f"LEFT JOIN diagnoses of_{column} ON of_{column}.entry = {column}"
    for column in DIAGNOSIS_CODE_COLUMNS
)
_UNDESCRIBED_DIAGNOSIS_COUNT = " + ".join(
    f"({column} IS NOT NULL AND of_{column}.long_description IS NULL)::INT"
    for column in DIAGNOSIS_CODE_COLUMNS
)

WITH_CATEGORIZED = f"""{WITH_SOURCES},
repaired AS (SELECT * REPLACE ({listed(f"{code(column)} AS {column}" for column in _SLOTS)}) FROM merged),
categorized AS (
    SELECT *, {_CATEGORY_EXPRS},
        coalesce({padded(PROCEDURE_CODE_COLUMNS[0])}, 'Unknown') AS primary_procedure,
        list_count([{listed(PROCEDURE_CODE_COLUMNS)}])::INT AS num_procedures
    FROM repaired)"""

NORMALIZE_CODES = f"""{WITH_SOURCES}
SELECT cohort, claim_type, claim_id, code_kind, slot, code FROM codes"""

CLEAN_CODES = f"""{WITH_CATEGORIZED},
diagnoses AS ({_dictionary_sql("diagnosis")}),
procedures AS ({_dictionary_sql("procedure")})
SELECT c.* EXCLUDE (diagnosis_group_code, {listed(_SLOTS)}),
    {listed(map(_description_columns_sql, ("primary_procedure", *DIAGNOSIS_CODE_COLUMNS)))},
    clm_procedure_code_1 IS NOT NULL AND of_primary_procedure.long_description IS NULL
        AND of_primary_procedure.short_description IS NULL AS flag_unknown_procedures,
    {_UNDESCRIBED_DIAGNOSIS_COUNT} > 5 AS flag_unknown_diagnoses
FROM categorized c
LEFT JOIN procedures of_primary_procedure ON of_primary_procedure.entry = primary_procedure
{_DIAGNOSIS_JOINS}"""

DIAGNOSIS_CATEGORIES = _code_counts_sql("diagnosis")

PROCEDURE_CATEGORIES = _code_counts_sql("procedure")

CODE_CATEGORIES_BY_PREFIX = f"""{WITH_SOURCES}
SELECT code_kind, code,
    if(code_kind = 'diagnosis', {_category("code", "diagnosis", "left(code, 3)")},
        {_category("code", "procedure", f"left({padded('code')}, 2)")}) AS category,
    uses,
    category <> if(code_kind = 'diagnosis', {_category("code", "diagnosis")},
        {_category("code", "procedure")}) AS differs
FROM (SELECT code_kind, code, count(*) AS uses FROM codes GROUP BY ALL)"""

DISTINCT_PROCEDURE_CODES = f"""{WITH_SOURCES}
SELECT {code("cell")} AS code, count(*) AS claim_rows,
    list_sort(list_distinct(list(cell))) AS spellings
FROM (SELECT clm_procedure_code_1 AS cell FROM raw_claims) GROUP BY 1"""

FRAUD_SHARE_BY_DIAGNOSIS = f"""{WITH_SOURCES},
holders AS (
    SELECT DISTINCT row_id, code, provider, insc_claim_amt_reimbursed AS amount,
        potential_fraud = 'Yes' AS fraud
    FROM codes JOIN providers_labelled USING (provider)
    WHERE cohort = 'labelled' AND code_kind = 'diagnosis' AND potential_fraud IN ('Yes', 'No'))
SELECT code, count(*) AS claim_rows, count(*) FILTER (fraud) AS fraud_rows,
    count(DISTINCT provider) AS providers, fraud_rows / claim_rows AS fraud_share,
    avg(amount) FILTER (fraud) AS mean_reimbursement_fraud,
    avg(amount) FILTER (NOT fraud) AS mean_reimbursement_other
FROM holders GROUP BY code"""

UNDESCRIBED_CODES = f"""{WITH_SOURCES},
entries AS (
    SELECT 'diagnosis' || entry AS entry FROM ({_dictionary_sql("diagnosis")})
    UNION ALL SELECT 'procedure' || entry FROM ({_dictionary_sql("procedure")})),
looked_up AS (
    SELECT row_id, provider, code_kind,
        if(code_kind = 'procedure', {padded("code")}, code) AS code
    FROM codes WHERE code_kind = 'diagnosis' OR slot = 1),
missing AS (
    SELECT code_kind, code, count(*) AS uses, count(DISTINCT row_id) AS claim_rows,
        count(DISTINCT provider) AS providers
    FROM looked_up WHERE code_kind || code NOT IN (FROM entries) GROUP BY ALL)
SELECT *, code_kind || {padded("code")} IN (FROM entries) AS matches_if_padded FROM missing"""
