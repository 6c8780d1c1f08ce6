"""DuckDB reference queries for the closed-form parameters of the naive Bayes models."""

from claimspark.plans.preparation_sql import PREPARE_DATASET

_WITH_VALUES = f"""
WITH dataset AS (
    SELECT label, coalesce(COLUMNS(* EXCLUDE (claim_id, label)), 0)::DOUBLE
    FROM ({PREPARE_DATASET}) WHERE label IS NOT NULL),
observed AS (UNPIVOT dataset ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE x)"""

GAUSSIAN_NAIVE_BAYES = f"""{_WITH_VALUES}
SELECT label, feature, count(*) AS class_rows,
    count(*) / (SELECT count(*) FROM dataset) AS prior, avg(x) AS mean,
    var_pop(x) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(x) AS v FROM observed GROUP BY feature))
        AS variance
FROM observed GROUP BY label, feature"""

BERNOULLI_NAIVE_BAYES = f"""{_WITH_VALUES}
SELECT label, feature, count(*) AS class_rows, count(*) FILTER (x > 0) AS on_rows,
    count(*) / (SELECT count(*) FROM dataset) AS prior, (on_rows + 1) / (class_rows + 2) AS p_on
FROM observed GROUP BY label, feature"""
