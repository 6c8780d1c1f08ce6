"""Column names and declared data types for the source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

LABELLED = "labelled"
UNLABELLED = "unlabelled"
COHORTS = (LABELLED, UNLABELLED)
APPENDED = "appended"
SCOPES = (*COHORTS, APPENDED)

INPATIENT = "Inpatient"
OUTPATIENT = "Outpatient"
CLAIM_TYPES = (INPATIENT, OUTPATIENT)

DIAGNOSIS_CODE_COLUMNS = tuple(f"clm_diagnosis_code_{slot}" for slot in range(1, 11))
PROCEDURE_CODE_COLUMNS = tuple(f"clm_procedure_code_{slot}" for slot in range(1, 7))
CODE_COLUMNS_BY_KIND = {
    "diagnosis": DIAGNOSIS_CODE_COLUMNS,
    "procedure": PROCEDURE_CODE_COLUMNS,
}

CLAIM_IDS = ("claim_id", "bene_id", "provider")
PHYSICIANS = ("attending_physician", "operating_physician", "other_physician")
IDENTIFIERS = (*CLAIM_IDS, *PHYSICIANS, "clm_admit_diagnosis_code")
CLAIM_DATES = ("claim_start_dt", "claim_end_dt", "admission_dt", "discharge_dt")
DATE_COLUMNS = (*CLAIM_DATES, "dob", "dod")
CLAIM_AMOUNTS = ("insc_claim_amt_reimbursed", "deductible_amt_paid")
INPATIENT_ONLY = ("admission_dt", "discharge_dt", "diagnosis_group_code")

CHRONIC_PREFIX = "chronic_cond"
CHRONIC_CONDITIONS = tuple(
    f"{CHRONIC_PREFIX}_{name}"
    for name in (
        "heart",
        "kidney",
        "lung",
        "diabetes",
        "cancer",
        "memory",
        "joints",
        "stroke",
    )
)
ANNUAL_AMOUNTS = (
    "ip_annual_reimbursement_amt",
    "ip_annual_deductible_amt",
    "op_annual_reimbursement_amt",
    "op_annual_deductible_amt",
)

SCREENING_MODELS = ("logistic", "forest", "boosted", "bayes")

# Dates are declared as strings: sources do not validate them, and audits need the raw values.
INPATIENT_TYPES = {
    **dict.fromkeys((*CLAIM_IDS, "claim_start_dt", "claim_end_dt"), "string"),
    **dict.fromkeys(CLAIM_AMOUNTS, "double"),
    **dict.fromkeys(
        (*PHYSICIANS, "clm_admit_diagnosis_code", *INPATIENT_ONLY), "string"
    ),
    **dict.fromkeys((*DIAGNOSIS_CODE_COLUMNS, *PROCEDURE_CODE_COLUMNS), "string"),
}
OUTPATIENT_TYPES = {
    name: dtype for name, dtype in INPATIENT_TYPES.items() if name not in INPATIENT_ONLY
}
BENEFICIARY_TYPES = {
    "bene_id": "string",
    "dob": "string",
    "dod": "string",
    "gender": "int",
    "race": "int",
    "renal_disease_indicator": "string",
    "state": "int",
    "county": "int",
    **dict.fromkeys(CHRONIC_CONDITIONS, "int"),
    **dict.fromkeys(ANNUAL_AMOUNTS, "double"),
}
SCORE_TYPES = {
    "claim_id": "string",
    "scored_at": "timestamp_ntz",
    **{f"prob_{model}": "double" for model in SCREENING_MODELS},
}
DECLARED_TYPES = {**INPATIENT_TYPES, **BENEFICIARY_TYPES, **SCORE_TYPES}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def chronic_columns(columns: Iterable[str]) -> list[str]:
    """Return the chronic condition flags in ``columns``; the available flags vary by source."""
    return [name for name in columns if name.startswith(CHRONIC_PREFIX)]
