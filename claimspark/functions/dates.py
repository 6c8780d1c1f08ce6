"""Strict date parsing and calendar features for claims."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimspark.functions.values import coalesce_zero

# Spark's cast also accepts "2024-03", "2024-3-5" and trailing text, so validate the format first.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column, fmt: str | None = None) -> Column:
    """Parse ``text`` as a date; null if invalid. Without ``fmt``, require exactly yyyy-MM-dd."""
    if fmt is not None:
        return F.try_to_date(text, fmt)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of days from ``start`` to ``end``, or 0 if either is null."""
    return coalesce_zero(F.datediff(end, start))


def date_parts(date_col: Column | str, prefix: str) -> dict[str, Column]:
    """Return month, weekday (Monday is 0) and year, keyed by column name; all 0 for a null date."""
    return {
        f"{prefix}_month": coalesce_zero(F.month(date_col)),
        f"{prefix}_weekday": coalesce_zero(F.weekday(date_col)),
        f"{prefix}_year": coalesce_zero(F.year(date_col)),
    }
