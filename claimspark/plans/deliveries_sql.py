"""DuckDB reference queries for the delivery jobs that require no file parsing."""

from claimspark.plans.shared_sql import listed
from claimspark.schema import OUTPATIENT_TYPES

_EXPORT_EXPRS = listed(
    f"nullif({name}, '') AS {name}" if dtype == "string" else name
    for name, dtype in OUTPATIENT_TYPES.items()
)

APPEND_OUTPATIENT_COHORTS = f"""
SELECT {_EXPORT_EXPRS}, 1 AS labelled FROM outpatient_labelled
UNION ALL SELECT {_EXPORT_EXPRS}, 0 FROM outpatient_unlabelled"""
