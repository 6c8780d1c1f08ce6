"""Read source tables stored as ``NAME.parquet`` or ``NAME.csv`` in a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimspark.operators.rows import append_cohorts, union_claim_types
from claimspark.schema import CODE_COLUMNS_BY_KIND, DECLARED_TYPES, LABELLED, UNLABELLED
from claimspark.sources import filesystem
from claimspark.sources.csv_files import read_typed_csv


class Sources:
    """Loads raw tables from a data directory and casts columns to their declared types.

    Undeclared columns pass through unchanged.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}
        self._claim_rows: dict[str, int] = {}

    def table(self, name: str) -> DataFrame:
        """Return a table by name. The DataFrame is memoized, so its files are listed only once."""
        if name not in self._opened:
            self._opened[name] = self._open(f"{self._data_dir}/{name}")
        return self._opened[name]

    def _open(self, base_path: str) -> DataFrame:
        if filesystem.exists(self._spark, f"{base_path}.parquet"):
            return _cast_to_declared_types(
                self._spark.read.parquet(f"{base_path}.parquet")
            )
        if filesystem.exists(self._spark, f"{base_path}.csv"):
            return read_typed_csv(self._spark, f"{base_path}.csv", DECLARED_TYPES)
        raise FileNotFoundError(
            f"found neither {base_path}.parquet nor {base_path}.csv"
        )

    def claims(self, cohort: str) -> DataFrame:
        """Union a cohort's inpatient and outpatient claims, tagged with ``claim_type``."""
        return union_claim_types(
            self.table(f"inpatient_{cohort}"), self.table(f"outpatient_{cohort}")
        )

    def claim_rows(self, cohort: str) -> int:
        """Return the row count of a cohort's claims. The count is memoized."""
        if cohort not in self._claim_rows:
            self._claim_rows[cohort] = self.claims(cohort).count()
        return self._claim_rows[cohort]

    def scan_claims[T](self, cohort: str, action: Callable[[DataFrame], T]) -> T:
        """Run an action that fully scans a cohort's claims once, and record the observed row count."""
        observation = Observation()
        result = action(
            self.claims(cohort).observe(observation, F.count("*").alias("rows"))
        )
        self._claim_rows[cohort] = observation.get["rows"]
        return result

    def beneficiaries(self, cohort: str) -> DataFrame:
        """Return a cohort's beneficiaries."""
        return self.table(f"beneficiaries_{cohort}")

    def providers(self, cohort: str) -> DataFrame:
        """Return a cohort's providers. The labelled cohort includes ``potential_fraud``."""
        return self.table(f"providers_{cohort}")

    def dictionaries(self) -> dict[str, DataFrame]:
        """Return the lookup table for each kind of code."""
        return {kind: self.table(f"{kind}_codes") for kind in CODE_COLUMNS_BY_KIND}

    def all_claims(self) -> DataFrame:
        """Union the claims of both cohorts, tagged with ``cohort`` and ``claim_type``."""
        return _union_cohorts(self.claims)

    def both_cohorts(self, source: str) -> DataFrame:
        """Union both cohorts of a source such as ``inpatient``, tagged with ``cohort``."""
        return _union_cohorts(lambda cohort: self.table(f"{source}_{cohort}"))


def _cast_to_declared_types(df: DataFrame) -> DataFrame:
    mismatched_columns = [
        name for name, dtype in df.dtypes if DECLARED_TYPES.get(name, dtype) != dtype
    ]
    casts = {
        name: F.col(name).cast(DECLARED_TYPES[name]) for name in mismatched_columns
    }
    return df.withColumns(casts) if casts else df


def _union_cohorts(read_cohort: Callable[[str], DataFrame]) -> DataFrame:
    return append_cohorts(read_cohort(LABELLED), read_cohort(UNLABELLED))
