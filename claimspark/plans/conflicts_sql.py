"""DuckDB reference query that finds conflicting claims by pairwise comparison."""

from claimspark.plans.shared_sql import WITH_SOURCES

CONFLICTING_CLAIMS = f"""{WITH_SOURCES},
once AS MATERIALIZED (
    SELECT DISTINCT *, claim_type = 'Inpatient' AND admission_dt < discharge_dt AS is_stay
    FROM merged),
judged AS (
    SELECT cohort, claim_type, claim_id, bene_id, provider, claim_start_dt,
        insc_claim_amt_reimbursed, potential_fraud,
        coalesce(claim_start_dt > dod, false) AS after_death,
        (SELECT count(*) FROM once o
            WHERE o.cohort = c.cohort AND o.bene_id = c.bene_id AND o.is_stay AND CASE
                WHEN c.is_stay THEN o.claim_id <> c.claim_id
                    AND o.admission_dt < c.discharge_dt AND c.admission_dt < o.discharge_dt
                WHEN c.claim_type = 'Outpatient'
                    THEN o.admission_dt < c.claim_start_dt AND c.claim_start_dt < o.discharge_dt
            END) AS overlapping_stays,
        (SELECT count(*) FROM once o
            WHERE o.cohort = c.cohort AND o.bene_id = c.bene_id AND o.claim_id <> c.claim_id
                AND o.claim_type = c.claim_type AND o.provider = c.provider
                AND o.claim_start_dt = c.claim_start_dt AND o.claim_end_dt = c.claim_end_dt
        ) AS same_period_claims
    FROM once c)
SELECT * FROM judged WHERE after_death OR overlapping_stays > 0 OR same_period_claims > 0"""
