"""DuckDB reference queries for the provider and label reports."""

from claimspark.plans.shared_sql import WITH_SOURCES
from claimspark.schema import CHRONIC_CONDITIONS

MEAN_REIMBURSEMENT_BY_LABEL = f"""{WITH_SOURCES}
SELECT potential_fraud, count(*) AS claim_rows,
    avg(insc_claim_amt_reimbursed) AS mean_reimbursement
FROM labelled WHERE potential_fraud IS NOT NULL GROUP BY 1"""

CLASS_BALANCE = f"""{WITH_SOURCES}
SELECT *, 100.0::DOUBLE * providers / sum(providers) OVER () AS provider_pct,
    100.0::DOUBLE * claim_rows / nullif(sum(claim_rows) OVER (), 0) AS claim_pct
FROM (
    SELECT p.potential_fraud, count(DISTINCT provider) AS providers, count(claim_id) AS claim_rows
    FROM providers_labelled p LEFT JOIN labelled USING (provider)
    WHERE p.potential_fraud IS NOT NULL GROUP BY 1)"""

PROVIDER_REPORT = f"""{WITH_SOURCES}
SELECT provider,
    count(admission_dt) FILTER (claim_type = 'Inpatient') AS inpatient_claims,
    count(claim_start_dt) FILTER (claim_type = 'Outpatient') AS outpatient_claims,
    avg(insc_claim_amt_reimbursed) AS mean_reimbursement, avg(age) AS mean_age,
    avg({" + ".join(f"coalesce({name}, 0)" for name in CHRONIC_CONDITIONS)}) AS mean_chronic_sum,
    avg(chronic_count) AS mean_chronic_count
FROM merged GROUP BY provider"""

CLAIMS_PER_YEAR = f"""{WITH_SOURCES}
SELECT year(claim_start_dt)::INT AS claim_year, count(*) AS claim_count
FROM claims WHERE claim_start_dt IS NOT NULL GROUP BY 1"""

CLAIMS_PER_PROVIDER_YEAR = f"""{WITH_SOURCES}
SELECT year(claim_start_dt)::INT AS claim_year, provider, count(*) AS claim_count,
    (sum(count(*)) OVER (PARTITION BY claim_year))::BIGINT AS year_claims
FROM claims WHERE claim_start_dt IS NOT NULL GROUP BY 1, 2"""
