"""Evaluation metrics for rows with a 0/1 ``label`` and a ``prediction`` or a ``probability``.

``by`` names the grouping columns, such as model or period, so one pass evaluates every group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.functions.metrics import CONFUSION_COUNTS, binary_metrics, class_metrics
from claimspark.functions.values import coalesce_zero, predicted_class, ratio_or_zero
from claimspark.operators.joins import join_lookup
from claimspark.operators.ordering import with_running_total, with_running_totals

CLASS_NAMES = ("No Fraud", "Fraud")
FRAUD_SUMS = ("tot_fraud", "pred_fraud", "miss_fraud")
EPSILON = 2.0**-52


def unpivot_model_columns(
    df: DataFrame,
    columns: Mapping[str, str],
    id_cols: Sequence[str],
    value_col: str = "probability",
) -> DataFrame:
    """Unpivot one column per model into ``model`` and ``value_col`` rows, dropping null values."""
    model_cols = [F.col(column).alias(model) for model, column in columns.items()]
    return df.unpivot(list(id_cols), model_cols, "model", value_col).where(
        F.isnotnull(value_col)
    )


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add a 0/1 ``prediction`` column derived from ``probability``."""
    return scored.withColumn("prediction", predicted_class(F.col("probability")))


def confusion_counts(weight: Column | int = 1) -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates, weighting rows by ``weight``."""
    cell_index = 2 * F.col("label") + F.col("prediction")
    return [
        coalesce_zero(F.sum(F.when(cell_index == index, weight))).alias(name)
        for index, name in enumerate(CONFUSION_COUNTS)
    ]


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Compute the four confusion matrix counts for each group."""
    return scored.groupBy(*by).agg(*confusion_counts(weight))


def basic_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion counts, accuracy, precision, recall and F1."""
    return confusion_matrix(scored, by).withColumns(binary_metrics())


def probability_scorecard(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `basic_metrics`, exact ``roc_auc`` and ``log_loss`` from probabilities.

    AUC is the fraction of fraud/non-fraud pairs ranked correctly, with ties counted as half. It
    uses a cumulative count over the distinct probabilities, so the pairs are never materialized.
    """
    p = F.col("probability")
    n_pos = F.col("frauds")
    n_neg = F.col("others")
    score_counts = (
        scored.where(p.isNotNull())
        .groupBy(*by, "probability")
        .agg(F.sum("label").alias("frauds"), F.sum(1 - F.col("label")).alias("others"))
    )
    cumulative = with_running_total(score_counts, "others", ["probability"], by)

    pred = predicted_class(p)
    cells = (n_neg * (1 - pred), n_neg * pred, n_pos * (1 - pred), n_pos * pred)
    concordant_pairs = F.sum(n_pos * (F.col("running_total") - n_neg / 2))
    clipped = F.least(F.greatest(p, F.lit(EPSILON)), F.lit(1 - EPSILON))
    loss = -F.sum(n_pos * F.log(clipped) + n_neg * F.log(1 - clipped))
    totals = cumulative.groupBy(*by).agg(
        *(
            coalesce_zero(F.sum(cell)).alias(name)
            for name, cell in zip(CONFUSION_COUNTS, cells)
        ),
        F.try_divide(
            concordant_pairs, F.sum(n_pos).cast("double") * F.sum(n_neg)
        ).alias("roc_auc"),
        F.try_divide(loss, F.sum(n_pos + n_neg)).alias("log_loss"),
    )
    return totals.withColumns(binary_metrics())


def metrics_by_threshold(
    scored: DataFrame, amount_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute metrics using each distinct probability as an inclusive decision threshold.

    Each ``threshold`` row has the confusion counts, derived metrics and detected fraud amount.
    ``is_best`` marks each group's highest F1, breaking ties by the highest threshold.
    """
    label = F.col("label")
    score_counts = scored.groupBy(*by, F.col("probability").alias("threshold")).agg(
        F.sum(label).alias("frauds"),
        F.sum(1 - label).alias("others"),
        coalesce_zero(F.sum(F.when(label == 1, F.col(amount_col)))).alias("money"),
    )
    sums = {
        "frauds": ("tp", "ones"),
        "others": ("fp", "zeros"),
        "money": ("pred_fraud", "all"),
    }
    cumulative = with_running_totals(score_counts, sums, [F.desc("threshold")], by)
    tp, fp, n_pos, n_neg = map(F.col, ("tp", "fp", "ones", "zeros"))
    metrics = class_metrics(tp, n_pos, tp + fp)
    metrics |= {
        "tn": n_neg - fp,
        "fn": n_pos - tp,
        "false_positive_rate": ratio_or_zero(fp, n_neg),
    }
    rate_cols = "precision", "recall", "false_positive_rate", "f1"
    curves = cumulative.withColumns(metrics)
    curves = curves.select(
        *by, "threshold", *CONFUSION_COUNTS, *rate_cols, "pred_fraud"
    )
    best = curves.groupBy(*by).agg(
        F.max(F.struct("f1", "threshold"))["threshold"].alias("is_best")
    )
    return join_lookup(curves, best, by).withColumn(
        "is_best", F.col("is_best") == F.col("threshold")
    )


def class_counts(
    counts: DataFrame, class_names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Expand confusion counts into per-class rows of ``support``, ``predicted`` and ``correct``."""
    class_structs = [
        _named_struct(class_name=F.lit(name), label=F.lit(label), **exprs)
        for label, (name, exprs) in enumerate(
            zip(class_names, _class_count_exprs(), strict=True)
        )
    ]
    return counts.select(*_group_columns(counts), F.inline(F.array(*class_structs)))


def report_lines(
    counts: DataFrame, class_names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Build a classification report: one ``line`` per class, then accuracy and both averages."""
    count_exprs = _class_count_exprs()
    neg_metrics, pos_metrics = (class_metrics(**exprs) for exprs in count_exprs)
    weights = [exprs["support"] for exprs in count_exprs]
    total = weights[0] + weights[1]

    def build_line(
        name: str, metrics: Mapping[str, Column], exprs: Mapping[str, Column]
    ) -> Column:
        row_counts = {key: exprs.get(key, total) for key in ("support", "predicted")}
        return _named_struct(line=F.lit(name), **metrics, **row_counts)

    accuracy = dict.fromkeys(neg_metrics, F.lit(None).cast("double"))
    accuracy["f1"] = ratio_or_zero(F.col("tn") + F.col("tp"), total)
    macro = {key: (neg_metrics[key] + pos_metrics[key]) / 2 for key in neg_metrics}
    weighted = {
        key: ratio_or_zero(
            neg_metrics[key] * weights[0] + pos_metrics[key] * weights[1], total
        )
        for key in neg_metrics
    }
    lines = F.array(
        build_line(class_names[0], neg_metrics, count_exprs[0]),
        build_line(class_names[1], pos_metrics, count_exprs[1]),
        build_line("accuracy", accuracy, {}),
        build_line("macro avg", macro, {}),
        build_line("weighted avg", weighted, {}),
    )
    return counts.select(*_group_columns(counts), F.inline(lines))


def regression_metrics() -> list[Column]:
    """Return the ``mae``, ``mse``, ``rmse``, ``mape`` and ``r2`` aggregates for predictions.

    ``mape`` divides by the label, or by 2^-52 if the label is 0, so one false positive dominates it.
    """
    label = F.col("label").cast("double")
    error = F.abs(F.col("prediction") - label)
    mse = F.avg(error * error)
    variance = F.when(F.min(label) < F.max(label), F.var_pop(label))
    return [
        F.avg(error).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(error / F.greatest(F.abs(label), F.lit(EPSILON))).alias("mape"),
        (1 - mse / variance).alias("r2"),
    ]


def summarize_fraud_amounts(
    scored: DataFrame, amount_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``amount_col`` for total, detected and missed fraud, and add the shares of the total."""
    total = coalesce_zero(F.sum(amount_col))
    detected = coalesce_zero(F.sum(F.col(amount_col) * F.col("prediction")))
    missed = coalesce_zero(F.sum(F.col(amount_col) * (1 - F.col("prediction"))))
    fraud_df = scored.where(F.col("label") == 1)
    return fraud_df.groupBy(*by).agg(
        total.alias("tot_fraud"),
        detected.alias("pred_fraud"),
        missed.alias("miss_fraud"),
        F.try_divide(detected, total).alias("pct_pred_fraud"),
        F.try_divide(missed, total).alias("pct_miss_fraud"),
    )


def _class_count_exprs() -> list[dict[str, Column]]:
    tn, fp, fn, tp = map(F.col, CONFUSION_COUNTS)
    return [
        {"support": tn + fp, "predicted": tn + fn, "correct": tn},
        {"support": tp + fn, "predicted": tp + fp, "correct": tp},
    ]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _group_columns(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name not in CONFUSION_COUNTS]
