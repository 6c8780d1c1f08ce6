"""DuckDB reference queries for the preparation jobs."""

from claimspark.operators.cleaning import CATEGORY_COLUMNS
from claimspark.operators.features import DATE_FEATURES, LOGGED_AMOUNTS, TEXT_FEATURES
from claimspark.plans.codes_sql import WITH_CATEGORIZED
from claimspark.plans.shared_sql import LABEL, WITH_SOURCES, cells, listed
from claimspark.schema import CHRONIC_CONDITIONS, CLAIM_AMOUNTS, IDENTIFIERS


def _days_since_previous_sql(partition_by: str, order_by: str) -> str:
    previous_start = (
        f"lag(claim_start_dt) OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return f"coalesce(claim_start_dt - {previous_start}, 0)::INT"


def _log1p_sql(amount: str) -> str:
    return f"CASE WHEN {amount} > -1 THEN ln(1 + {amount}) END"


def _encoded_features_sql(cohort: str, dropped: str) -> str:
    vocabulary_ctes = listed(f"""{name}_codes AS (
            SELECT value, row_number() OVER (ORDER BY value) - 1 AS code
            FROM (SELECT DISTINCT {name} AS value FROM features WHERE cohort = 'labelled')
            WHERE value IS NOT NULL)""" for name in TEXT_FEATURES)
    encoded_exprs = listed(
        f"coalesce({name}_codes.code, (SELECT count(*) FROM {name}_codes)) AS {name}"
        for name in TEXT_FEATURES
    )
    joins = " ".join(
        f"LEFT JOIN {name}_codes ON {name}_codes.value = f.{name}"
        for name in TEXT_FEATURES
    )
    return f"""{_WITH_FEATURES}, {vocabulary_ctes}
    SELECT f.* EXCLUDE ({dropped}, {listed(LOGGED_AMOUNTS)}) REPLACE ({encoded_exprs})
    FROM features f {joins} WHERE cohort = '{cohort}'"""


_PHYSICIAN_MODE_CTE = """usual AS (
    SELECT cohort, provider, attending_physician AS usual_physician
    FROM raw_claims WHERE attending_physician IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY cohort, provider ORDER BY count(*) DESC, attending_physician) = 1)"""

_WITH_FEATURES = f"""{WITH_CATEGORIZED}, {_PHYSICIAN_MODE_CTE},
features AS MATERIALIZED (
    SELECT cohort, claim_id, {LABEL} AS label, claim_type, provider,
        coalesce(attending_physician, usual_physician, 'Unknown') AS attending_physician,
        coalesce(operating_physician, 'None') AS operating_physician,
        coalesce(other_physician, 'None') AS other_physician,
        coalesce(clm_admit_diagnosis_code, 'Not Applicable') AS clm_admit_diagnosis_code,
        total_claims, gender, race, renal_disease_indicator, state, county,
        {listed(CHRONIC_CONDITIONS)}, ip_annual_reimbursement_amt, op_annual_reimbursement_amt,
        age, chronic_count, {listed(CATEGORY_COLUMNS)}, primary_procedure, num_procedures,
        coalesce(discharge_dt - admission_dt, 0)::INT AS hospital_stay_days,
        coalesce(claim_end_dt - claim_start_dt, (
            SELECT trunc(median(claim_end_dt - claim_start_dt)) FROM claims
            WHERE cohort = 'labelled'), 0)::INT AS claim_duration,
        coalesce(admission_dt - claim_start_dt, 0)::INT AS days_before_admission,
        coalesce(month(claim_start_dt), 0)::INT AS claim_start_month,
        coalesce(isodow(claim_start_dt) - 1, 0)::INT AS claim_start_weekday,
        coalesce(year(claim_start_dt), 0)::INT AS claim_start_year,
        {_days_since_previous_sql("cohort, bene_id", "claim_start_dt, claim_id, claim_type")} AS days_since_last_claim,
        coalesce(claim_start_year - year(dob), 0)::INT AS age_at_claim,
        CASE WHEN age BETWEEN 1 AND 49 THEN 'Under 50' WHEN age BETWEEN 50 AND 60 THEN '50-60'
            WHEN age BETWEEN 61 AND 79 THEN '61-79' WHEN age BETWEEN 80 AND 97 THEN '80-97'
            WHEN age BETWEEN 98 AND 116 THEN '98+' END AS age_group,
        {_log1p_sql("insc_claim_amt_reimbursed")} AS log_insc_claim_amt_reimbursed,
        {_log1p_sql("coalesce(deductible_amt_paid, 0)")} AS log_deductible_amt_paid,
        {_log1p_sql("ip_annual_deductible_amt")} AS log_ip_annual_deductible_amt,
        {_log1p_sql("op_annual_deductible_amt")} AS log_op_annual_deductible_amt
    FROM categorized LEFT JOIN usual USING (cohort, provider))"""

MERGE_CLAIMS = f"{WITH_SOURCES} SELECT * FROM merged"

CLAIM_DATE_FEATURES = f"""{_WITH_FEATURES}
SELECT claim_type, claim_id, {listed(DATE_FEATURES)} FROM features WHERE cohort = 'labelled'"""

DAYS_SINCE_PREVIOUS_ROW = f"""{WITH_SOURCES}
SELECT claim_type, claim_id, bene_id, claim_start_dt,
    {_days_since_previous_sql("bene_id", "claim_type, claim_id")} AS days_since_previous_row
FROM claims WHERE cohort = 'labelled'"""

SORTED_CLAIM_HISTORY = f"""{WITH_SOURCES}
SELECT *, {_days_since_previous_sql("bene_id", "position")} AS days_since_last_claim
FROM (
    SELECT row_number() OVER (ORDER BY bene_id, claim_start_dt, claim_id, claim_type, cohort)
            AS position,
        bene_id, claim_start_dt, claim_id, claim_type, cohort, provider, insc_claim_amt_reimbursed
    FROM claims)"""

FILL_ATTENDING_PHYSICIAN = f"""{WITH_SOURCES}, {_PHYSICIAN_MODE_CTE}
SELECT cohort, claim_type, claim_id, provider,
    coalesce(c.attending_physician, usual_physician, 'Unknown') AS attending_physician,
    c.attending_physician IS NULL AS was_filled
FROM raw_claims c LEFT JOIN usual USING (cohort, provider)"""

IMPUTE_AMOUNTS = f"""{WITH_SOURCES},
amounts AS ({cells("labelled", CLAIM_AMOUNTS, "claim_type, claim_id")}),
centres AS (SELECT column_name, avg(value) AS mean, median(value) AS mid FROM amounts GROUP BY 1),
modes AS (
    SELECT column_name, value AS commonest FROM amounts WHERE value IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1)
SELECT claim_type, claim_id, column_name, value IS NULL AS was_missing,
    trunc(coalesce(value, mean))::BIGINT AS by_mean,
    trunc(coalesce(value, mid))::BIGINT AS by_median,
    trunc(coalesce(value, commonest))::BIGINT AS by_mode,
    trunc(coalesce(value, 0))::BIGINT AS by_constant
FROM amounts LEFT JOIN centres USING (column_name) LEFT JOIN modes USING (column_name)"""

LABEL_VOCABULARIES = f"""{WITH_SOURCES}
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY value NULLS LAST) - 1 AS code,
    value, count(*) AS frequency
FROM ({cells("labelled", IDENTIFIERS)}) GROUP BY column_name, value"""

ENGINEER_FEATURES = f"""{_WITH_FEATURES}
SELECT * EXCLUDE (cohort) FROM features WHERE cohort = 'labelled'"""

PREPARE_DATASET = _encoded_features_sql("labelled", dropped="cohort")

PREPARE_UNLABELLED_DATASET = _encoded_features_sql(
    "unlabelled", dropped="cohort, label"
)
