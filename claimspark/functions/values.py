"""Column helpers for literals, value encoding and arithmetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps provider fraud verdicts to class labels. Any other value leaves a claim unlabelled.
FRAUD_LABEL_MAP = {"No": 0, "Yes": 1}

DECISION_THRESHOLD = 0.5


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def folded_literal(value: object, data_type: str) -> Column:
    """Build a constant array or map column.

    The value is serialized as JSON, which Catalyst constant-folds into one literal. ``lit`` would
    need a JVM call and a plan node for every element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_array(numbers: Iterable[float]) -> Column:
    """Build a constant array of doubles."""
    return folded_literal([float(number) for number in numbers], "array<double>")


def map_values(key: Column | str, mapping: Mapping[str, int]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is not found."""
    return F.try_element_at(folded_literal(mapping, "map<string,int>"), key)


def fraud_label(verdict: Column | str) -> Column:
    """Encode a fraud verdict as 1 for Yes, 0 for No and null otherwise."""
    return map_values(verdict, FRAUD_LABEL_MAP)


def indicator(column: Column, value: object) -> Column:
    """Return 1 where ``column`` equals ``value`` and 0 otherwise, using null-safe equality."""
    return column.eqNullSafe(value).cast("int")


def log_amount(amount: Column | str) -> Column:
    """Return ln(1 + amount), or null for amounts of -1 or less."""
    return F.log1p(amount)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def predicted_class(probability: Column) -> Column:
    """Return 1 above the decision threshold, 0 at or below it, and null for a null probability."""
    return (probability > DECISION_THRESHOLD).cast("int")


def mean_probability(probability_cols: Sequence[str]) -> Column:
    """Average the columns for soft voting, summing left to right; null if any is null."""
    return reduce(add, map(F.col, probability_cols)) / len(probability_cols)
