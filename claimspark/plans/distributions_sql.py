"""DuckDB reference queries for the distribution jobs."""

from claimspark.operators.features import SKEWED_AMOUNTS
from claimspark.plans.distributions import CLASS_METRICS, PROVIDER_MEAN_BINS
from claimspark.plans.reports_sql import PROVIDER_REPORT
from claimspark.plans.shared_sql import (
    QUARTILES,
    WITH_SOURCES,
    cells,
    expand_scopes_sql,
)
from claimspark.schema import BENEFICIARY_TYPES, CLAIM_AMOUNTS, CLAIM_DATES

NUMERIC_BENEFICIARY_COLUMNS = [
    name for name, dtype in BENEFICIARY_TYPES.items() if dtype != "string"
]


def histogram_sql(
    series_sql: str, keys: str, bins: object, tolerance: float = 1e-9
) -> str:
    """Build a query for the histogram of ``value``, grouped by ``keys``."""
    return f"""
    WITH observed AS (SELECT * FROM ({series_sql}) WHERE value IS NOT NULL),
    ranges AS (
        SELECT {keys}, {bins} AS k, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
            max(value) + if(min(value) = max(value), 0.5, 0) AS hi
        FROM observed GROUP BY {keys}),
    filled AS (
        SELECT {keys}, least(floor(k * (value - lo) / (hi - lo) + {tolerance}), k - 1) AS bin,
            count(*) AS frequency
        FROM observed JOIN ranges USING ({keys}) GROUP BY ALL)
    SELECT {keys}, bin::INT AS bin, lo + (hi - lo) * bin / k AS bin_low,
        lo + (hi - lo) * (bin + 1) / k AS bin_high, coalesce(frequency, 0) AS frequency
    FROM (SELECT *, unnest(range(k)) AS bin FROM ranges) LEFT JOIN filled USING ({keys}, bin)"""


def box_stats_sql(series_sql: str, keys: str) -> str:
    """Build a query for the box plot statistics of ``value``, grouped by ``keys``."""
    return f"""
    WITH observed AS ({series_sql}),
    marked AS (
        SELECT *, value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1) AS outlier
        FROM observed JOIN (SELECT {keys}, {QUARTILES} FROM observed GROUP BY ALL) USING ({keys}))
    SELECT {keys}, count(value) AS n, q1, median, q3,
        min(value) FILTER (NOT outlier) AS whisker_low,
        max(value) FILTER (NOT outlier) AS whisker_high, count(*) FILTER (outlier) AS outliers
    FROM marked GROUP BY {keys}, q1, median, q3"""


def _kernel_density_sql(series_sql: str, keys: str, margin: int) -> str:
    return f"""
    WITH observed AS (SELECT * FROM ({series_sql}) WHERE value IS NOT NULL),
    ranges AS (
        SELECT {keys}, count(*) AS n, stddev_samp(value) * pow(n, -0.2) AS h,
            min(value) - {margin} * h AS lo, max(value) + {margin} * h AS hi
        FROM observed GROUP BY {keys} HAVING min(value) < max(value)),
    points AS (
        SELECT *, lo + (hi - lo) * point / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point FROM ranges)),
    curves AS (
        SELECT {keys}, point, x, n, hi - lo AS span,
            avg(exp(-0.5 * pow((x - value) / h, 2)) / (h * sqrt(2 * pi()))) AS height
        FROM points JOIN observed USING ({keys}) GROUP BY ALL)
    SELECT *, if(height < 1e-12, 0, height) AS density FROM curves"""


def _raw_and_log1p_sql(series_sql: str) -> str:
    return f"""
    SELECT *, 'raw' AS transform FROM ({series_sql}) UNION ALL
    SELECT * REPLACE (CASE WHEN value > -1 THEN ln(1 + value) END AS value), 'log1p'
    FROM ({series_sql})"""


_EPOCH_DAYS_TEMPLATE = "({} - DATE '1970-01-01')::DOUBLE"
_INPATIENT = "(FROM claims WHERE claim_type = 'Inpatient')"
_CLAIMS_WITH_LABEL = "(FROM labelled WHERE label IS NOT NULL)"
_IMPUTED_CLAIMS = """(
    SELECT * REPLACE (coalesce(deductible_amt_paid, 0) AS deductible_amt_paid) FROM labelled)"""
_SKEWED_AMOUNT_SERIES = _raw_and_log1p_sql(cells(_IMPUTED_CLAIMS, SKEWED_AMOUNTS))
_NUMERIC_COLUMNS = (
    *CLAIM_AMOUNTS,
    *NUMERIC_BENEFICIARY_COLUMNS,
    "age",
    "chronic_count",
    "total_claims",
)
_PROVIDER_MEANS = f"""
    WITH report AS ({PROVIDER_REPORT})
    SELECT column_name AS measure, value
    FROM ({cells("report", PROVIDER_MEAN_BINS, value="mean_{}")})"""
_METRIC_BINS = (
    "CASE measure WHEN 'reimbursement' THEN 50 WHEN 'age' THEN 40 ELSE 20 END"
)

DESCRIBE_NUMERIC = f"""{WITH_SOURCES}
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min, {QUARTILES}, max(value) AS max
FROM ({cells("labelled", _NUMERIC_COLUMNS, value="{}::DOUBLE")}) GROUP BY 1"""

DESCRIBE_DATES = f"""{WITH_SOURCES}, scoped AS ({expand_scopes_sql(_INPATIENT)})
SELECT scope, column_name, count(value) AS n, DATE '1970-01-01' + min(value)::INT AS min,
    DATE '1970-01-01' + max(value)::INT AS max, avg(value) AS mean, {QUARTILES}
FROM ({cells("scoped", CLAIM_DATES, "scope", _EPOCH_DAYS_TEMPLATE)}) GROUP BY 1, 2"""

SKEWNESS_SCREEN = f"""{WITH_SOURCES}
SELECT column_name, transform, count(value) AS n,
    CASE WHEN min(value) < max(value) THEN avg(pow(d, 3)) / pow(avg(d * d), 1.5) END AS skewness,
    coalesce(abs(skewness) > 0.75, false) AS highly_skewed
FROM (
    SELECT *, value - avg(value) OVER (PARTITION BY column_name, transform) AS d FROM ({_SKEWED_AMOUNT_SERIES}))
GROUP BY 1, 2"""

_CLAIM_AMOUNT_SERIES = _raw_and_log1p_sql(cells("claims", CLAIM_AMOUNTS, "claim_type"))
BOX_STATS_AND_OUTLIERS = f"""{WITH_SOURCES}
FROM ({box_stats_sql(_CLAIM_AMOUNT_SERIES, "claim_type, column_name, transform")})"""

AMOUNT_HISTOGRAMS = f"""{WITH_SOURCES} FROM ({histogram_sql(_SKEWED_AMOUNT_SERIES, "column_name, transform", 50)})"""

DATE_HISTOGRAMS = f"""{WITH_SOURCES}
FROM ({histogram_sql(cells(_INPATIENT, CLAIM_DATES, "cohort", _EPOCH_DAYS_TEMPLATE), "cohort, column_name", 30)})"""

_ANNUAL_INPATIENT_SERIES = cells(
    _CLAIMS_WITH_LABEL, ["ip_annual_reimbursement_amt"], "potential_fraud"
)
HISTOGRAM_BY_CLASS = f"""{WITH_SOURCES} FROM ({histogram_sql(_ANNUAL_INPATIENT_SERIES, "potential_fraud", 10)})"""

DENSITY_BY_CLASS = f"""{WITH_SOURCES}
SELECT column_name, label, point, x, density
FROM ({_kernel_density_sql(cells(_CLAIMS_WITH_LABEL, CLASS_METRICS, "label"), "column_name, label", margin=3)})"""

PROVIDER_MEAN_HISTOGRAMS = histogram_sql(_PROVIDER_MEANS, "measure", _METRIC_BINS)

PROVIDER_MEAN_DENSITY = f"""
SELECT measure, point, x, density, density * n * span / {_METRIC_BINS} AS scaled_count
FROM ({_kernel_density_sql(_PROVIDER_MEANS, "measure", margin=0)})"""
