"""DuckDB reference query for the expected output of the score streaming job."""

from claimspark.plans.screening_sql import CONFUSION, F1, WITH_SCORES

MODEL_MONITOR = f"""{WITH_SCORES}
SELECT model, date_trunc('month', scored_at)::DATE AS score_month, {CONFUSION}, {F1} AS f1
FROM judged GROUP BY 1, 2"""
