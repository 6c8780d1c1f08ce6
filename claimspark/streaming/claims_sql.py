"""DuckDB reference queries for the expected output of the claim streaming jobs."""

from claimspark.plans.shared_sql import WITH_SOURCES

MERGED_CLAIMS = f"{WITH_SOURCES} SELECT * EXCLUDE (total_claims) FROM merged"

DISTINCT_CLAIMS = f"{WITH_SOURCES} SELECT DISTINCT * FROM raw_claims"

PROVIDER_TOTALS = f"""{WITH_SOURCES}
SELECT provider, coalesce(year(claim_start_dt), 0)::INT AS claim_year,
    count(*) FILTER (claim_type = 'Inpatient') AS inpatient_claims,
    count(*) FILTER (claim_type = 'Outpatient') AS outpatient_claims,
    coalesce(sum(insc_claim_amt_reimbursed), 0) AS reimbursed,
    avg(insc_claim_amt_reimbursed) AS mean_reimbursement
FROM claims GROUP BY 1, 2"""

BENEFICIARY_RECENCY = f"""{WITH_SOURCES}
SELECT bene_id, min(started) OVER (PARTITION BY bene_id) AS first_claim_dt,
    claim_id AS last_claim_id, started AS last_claim_dt,
    coalesce(started - lead(started) OVER newest_first, 0)::INT AS days_since_last_claim
FROM (SELECT DISTINCT bene_id, claim_start_dt AS started, claim_id FROM claims)
WHERE started IS NOT NULL
WINDOW newest_first AS (PARTITION BY bene_id ORDER BY started DESC, claim_id DESC)
QUALIFY row_number() OVER newest_first = 1"""
