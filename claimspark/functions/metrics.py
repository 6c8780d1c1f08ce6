"""Classification metrics over the confusion matrix columns ``tn``, ``fp``, ``fn`` and ``tp``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimspark.functions.values import ratio_or_zero

CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")


def class_metrics(
    correct: Column, support: Column, predicted: Column
) -> dict[str, Column]:
    """Return ``precision``, ``recall`` and ``f1`` for one class; each is 0 on division by zero."""
    return {
        "precision": ratio_or_zero(correct, predicted),
        "recall": ratio_or_zero(correct, support),
        "f1": ratio_or_zero(2 * correct, support + predicted),
    }


def binary_metrics() -> dict[str, Column]:
    """Return ``accuracy`` (null if all counts are 0) and `class_metrics` for the fraud class."""
    tn, fp, fn, tp = _confusion_count_columns()
    accuracy = F.try_divide(tn + tp, tn + fp + fn + tp)
    return {"accuracy": accuracy, **class_metrics(tp, tp + fn, tp + fp)}


def balanced_accuracy() -> Column:
    """Return the mean recall over the classes present in the labels."""
    tn, fp, fn, tp = _confusion_count_columns()
    specificity = F.try_divide(tn, tn + fp)
    sensitivity = F.try_divide(tp, tp + fn)
    return F.coalesce((specificity + sensitivity) / 2, specificity, sensitivity)


def cohen_kappa() -> Column:
    """Return Cohen's kappa, or null if the expected chance agreement is 1."""
    tn, fp, fn, tp = _confusion_count_columns()
    return F.try_divide(
        2 * (tp * tn - fp * fn), (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
    )


def matthews_correlation() -> Column:
    """Return the Matthews correlation coefficient, or 0 if labels or predictions are constant."""
    tn, fp, fn, tp = _confusion_count_columns()
    return ratio_or_zero(
        tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    )


def agreement_metrics() -> dict[str, Column]:
    """Return metrics that are robust to class imbalance, keyed by column name."""
    return {
        "balanced_accuracy": balanced_accuracy(),
        "kappa": cohen_kappa(),
        "mcc": matthews_correlation(),
    }


def _confusion_count_columns() -> list[Column]:
    # Cast to double because a product of four counts overflows a long at about 100,000 rows.
    return [F.col(name).cast("double") for name in CONFUSION_COUNTS]
