"""DuckDB reference queries for the screening jobs."""

from claimspark.plans.shared_sql import WITH_SOURCES, cells, listed
from claimspark.schema import SCREENING_MODELS


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


CONFUSION = """
    count(*) FILTER (label = 0 AND p <= 0.5) AS tn, count(*) FILTER (label = 0 AND p > 0.5) AS fp,
    count(*) FILTER (label = 1 AND p <= 0.5) AS fn, count(*) FILTER (label = 1 AND p > 0.5) AS tp"""
F1 = _safe_divide("2 * tp", "2 * tp + fp + fn")

WITH_SCORES = f"""{WITH_SOURCES},
scored AS (
    SELECT *, ip_annual_reimbursement_amt + op_annual_reimbursement_amt AS tot_reimburse,
        (prob_forest + prob_logistic + prob_boosted) / 3 AS vote
    FROM labelled JOIN claim_scores USING (claim_id)),
judged AS (
    SELECT column_name AS model, value AS p, label, tot_reimburse, scored_at
    FROM ({cells("scored", SCREENING_MODELS, "label, tot_reimburse, scored_at", "prob_{}")})
    WHERE label IS NOT NULL AND value IS NOT NULL),
confusion AS (SELECT model, {CONFUSION}, count(*) AS n FROM judged GROUP BY model),
classes AS (
    SELECT model, 'No Fraud' AS class_name, 0 AS label, tn + fp AS support, tn + fn AS predicted,
        tn AS correct
    FROM confusion
    UNION ALL SELECT model, 'Fraud', 1, tp + fn, tp + fp, tp FROM confusion)"""

ATTACH_PREDICTIONS = f"""{WITH_SCORES}
SELECT claim_type, claim_id, provider, label,
    {listed(f"(prob_{model} > 0.5)::INT AS pred_{model}" for model in SCREENING_MODELS)},
    tot_reimburse
FROM scored"""

SOFT_VOTE = """
SELECT claim_id, (prob_forest + prob_logistic + prob_boosted) / 3 AS probability,
    (probability > 0.5)::INT AS prediction
FROM claim_scores"""

CONFUSION_METRICS = f"""{WITH_SCORES}
SELECT model, tn, fp, fn, tp, (tn + tp) / n AS accuracy,
    {_safe_divide("tp", "tp + fp")} AS "precision", {_safe_divide("tp", "tp + fn")} AS recall, {F1} AS f1,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
    (accuracy - chance) / nullif(1 - chance, 0) AS kappa,
    {_safe_divide("tp * tn - fp * fn", "sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn))")}
        AS mcc
FROM (
    SELECT *, ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) AS chance FROM confusion)"""

ACTUAL_VS_PREDICTED = f"{WITH_SCORES} FROM classes"

CLASSIFICATION_REPORT = f"""{WITH_SCORES},
measured AS (
    SELECT *, {_safe_divide("correct", "predicted")} AS p, {_safe_divide("correct", "support")} AS r,
        {_safe_divide("2 * p * r", "p + r")} AS f
    FROM classes JOIN (SELECT model, n FROM confusion) USING (model))
SELECT model, class_name AS line, p AS "precision", r AS recall, f AS f1, support, predicted
FROM measured
UNION ALL SELECT model, 'macro avg', avg(p), avg(r), avg(f), n, n FROM measured GROUP BY model, n
UNION ALL SELECT model, 'weighted avg', sum(p * support) / n, sum(r * support) / n,
    sum(f * support) / n, n, n FROM measured GROUP BY model, n
UNION ALL SELECT model, 'accuracy', NULL, NULL, (tn + tp) / n, n, n FROM confusion"""

PROBABILITY_METRICS = f"""{WITH_SCORES},
ranked AS (
    SELECT model, label, least(greatest(p, pow(2, -52)), 1 - pow(2, -52)) AS clipped,
        rank() OVER (PARTITION BY model ORDER BY p)
            + (count(*) OVER (PARTITION BY model, p) - 1) / 2 AS mean_rank
    FROM judged)
SELECT model, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS roc_auc,
    avg(-ln(if(label = 1, clipped, 1 - clipped))) AS log_loss
FROM ranked GROUP BY model"""

MONETARY_IMPACT = f"""{WITH_SCORES}
SELECT model, coalesce(sum(tot_reimburse) FILTER (label = 1), 0) AS tot_fraud,
    coalesce(sum(tot_reimburse) FILTER (label = 1 AND p > 0.5), 0) AS pred_fraud,
    coalesce(sum(tot_reimburse) FILTER (label = 1 AND p <= 0.5), 0) AS miss_fraud,
    pred_fraud / nullif(tot_fraud, 0) AS pct_pred_fraud,
    miss_fraud / nullif(tot_fraud, 0) AS pct_miss_fraud
FROM judged GROUP BY model"""

THRESHOLD_CURVES = f"""{WITH_SCORES},
flagged AS (
    SELECT DISTINCT model, p AS threshold,
        count(*) FILTER (label = 0) OVER whole - count(*) FILTER (label = 0) OVER down AS tn,
        count(*) FILTER (label = 0) OVER down AS fp,
        count(*) FILTER (label = 1) OVER whole - count(*) FILTER (label = 1) OVER down AS fn,
        count(*) FILTER (label = 1) OVER down AS tp,
        coalesce(sum(tot_reimburse) FILTER (label = 1) OVER down, 0) AS pred_fraud
    FROM judged
    WINDOW whole AS (PARTITION BY model), down AS (PARTITION BY model ORDER BY p DESC))
SELECT * EXCLUDE (pred_fraud), {_safe_divide("tp", "tp + fp")} AS precision,
    {_safe_divide("tp", "tp + fn")} AS recall, {_safe_divide("fp", "fp + tn")} AS false_positive_rate,
    {F1} AS f1, pred_fraud,
    row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM flagged"""

RANK_SUSPECT_PROVIDERS = f"""{WITH_SCORES}
SELECT provider, row_number() OVER (ORDER BY round(flagged_amount, 2) DESC, provider) AS rank,
    * EXCLUDE (provider)
FROM (
    SELECT provider, count(*) AS scored_claims, count(*) FILTER (vote > 0.5) AS flagged_claims,
        avg(vote) AS mean_probability,
        coalesce(sum(insc_claim_amt_reimbursed) FILTER (vote > 0.5), 0) AS flagged_amount,
        potential_fraud
    FROM scored WHERE vote IS NOT NULL GROUP BY provider, potential_fraud)"""
