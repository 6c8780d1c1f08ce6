"""DuckDB reference queries for the beneficiary jobs."""

from claimspark.plans.distributions_sql import (
    NUMERIC_BENEFICIARY_COLUMNS,
    histogram_sql,
)
from claimspark.plans.quality_sql import statistics
from claimspark.plans.shared_sql import (
    QUARTILES,
    both_cohorts,
    cells,
    expand_scopes_sql,
)
from claimspark.schema import ANNUAL_AMOUNTS, BENEFICIARY_TYPES, CHRONIC_CONDITIONS

_WITH_BENEFICIARIES = f"""
WITH appended AS ({both_cohorts("beneficiaries")}),
people AS (SELECT DISTINCT * EXCLUDE (cohort) FROM appended),
races AS (SELECT coalesce(list_sort(list_distinct(list(race))), []) AS known FROM people)"""

_CATEGORICAL_COLUMNS = (
    "gender",
    "race",
    "state",
    "renal_disease_indicator",
    *CHRONIC_CONDITIONS,
)
_RENAL_FLAG = (
    "coalesce(renal_disease_indicator = 'Y', false)::INT AS renal_disease_indicator"
)

BENEFICIARY_KEY_UNIQUENESS = f"""{_WITH_BENEFICIARIES},
ids AS (SELECT *, count(DISTINCT cohort) OVER (PARTITION BY bene_id) AS cohorts FROM appended)
SELECT scope, count(*) AS row_count, count(DISTINCT bene_id) AS distinct_ids,
    count(DISTINCT bene_id) FILTER (cohorts = 1) AS single_cohort_ids,
    row_count = distinct_ids AS is_unique
FROM ({expand_scopes_sql("ids")}) GROUP BY scope"""

STATES_PER_COUNTY = f"""{_WITH_BENEFICIARIES}
SELECT county, list_sort(list_distinct(list(state))) AS states, len(states)::INT AS state_count
FROM people WHERE county IS NOT NULL GROUP BY county"""

_SUMMARY_STATS = ("mean", "stddev", "min", "q1", "median", "q3", "max")

PROFILE_BENEFICIARIES = f"""{_WITH_BENEFICIARIES},
sizes AS (
    SELECT '' AS column_name, (SELECT count(*) FROM appended) AS appended_rows,
        count(*) AS distinct_rows
    FROM people),
gaps AS (
    SELECT column_name, count(*) FILTER (value) AS missing
    FROM ({cells("people", BENEFICIARY_TYPES, value="{} IS NULL")}) GROUP BY 1),
summaries AS (
    SELECT column_name, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
        {QUARTILES}, max(value) AS max
    FROM ({cells("people", NUMERIC_BENEFICIARY_COLUMNS, value="{}::DOUBLE")})
    WHERE value IS NOT NULL GROUP BY 1)
{statistics("sizes", ("appended_rows", "distinct_rows"), "column_name")}
UNION ALL {statistics("gaps", ("missing",), "column_name")}
UNION ALL {statistics("summaries", _SUMMARY_STATS, "column_name")}
UNION ALL SELECT column_name, 'value_count', value, count(*)
    FROM ({cells("people", _CATEGORICAL_COLUMNS, value="{}::VARCHAR")}) WHERE value IS NOT NULL GROUP BY 1, 3
UNION ALL SELECT column_name, 'bin', bin::VARCHAR, frequency
    FROM ({histogram_sql(cells("people", ANNUAL_AMOUNTS), "column_name", 20, tolerance=0)})"""

ENCODE_BENEFICIARIES = f"""{_WITH_BENEFICIARIES}
SELECT * EXCLUDE (race, known) REPLACE ({_RENAL_FLAG}),
    [coalesce(race = value, false)::INT FOR value IN known] AS race_flags
FROM (SELECT *, (SELECT known FROM races) AS known FROM people)"""

_CORRELATION_COLUMNS = (
    "gender",
    *CHRONIC_CONDITIONS,
    *ANNUAL_AMOUNTS,
    "renal_disease_indicator",
)

BENEFICIARY_CORRELATIONS = f"""{_WITH_BENEFICIARIES},
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS person, * REPLACE ({_RENAL_FLAG}) FROM people),
variables AS (
    FROM ({cells("numbered", _CORRELATION_COLUMNS, "person", "{}::DOUBLE")}) WHERE value IS NOT NULL
    UNION ALL SELECT person, 'race_' || known, coalesce(race = known, false)::INT
    FROM (SELECT *, unnest((SELECT known FROM races)) AS known FROM numbered))
SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pairs,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN round(corr(a.value, b.value), 2) END AS correlation
FROM variables a JOIN variables b USING (person) GROUP BY 1, 2"""
