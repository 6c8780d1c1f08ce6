"""DuckDB reference queries for the update jobs that do not require file parsing."""

UPSERT_BENEFICIARIES = """
WITH same AS (FROM beneficiaries_labelled INTERSECT FROM beneficiaries_unlabelled)
SELECT *, 'kept' AS outcome
FROM beneficiaries_labelled ANTI JOIN beneficiaries_unlabelled USING (bene_id)
UNION ALL
SELECT *, CASE WHEN bene_id IN (SELECT bene_id FROM same) THEN 'unchanged'
    WHEN bene_id IN (SELECT bene_id FROM beneficiaries_labelled) THEN 'updated' ELSE 'inserted' END
FROM beneficiaries_unlabelled"""
