"""Source tables for tests. All beneficiaries, claims and malformed values are synthetic."""

from __future__ import annotations

import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimspark import schema

Rows = Sequence[Mapping[str, object]]

_DESCRIPTIONS = {"long_description": "string", "short_description": "string"}
TABLE_TYPES = {
    **{f"inpatient_{cohort}": schema.INPATIENT_TYPES for cohort in schema.COHORTS},
    **{f"outpatient_{cohort}": schema.OUTPATIENT_TYPES for cohort in schema.COHORTS},
    **{
        f"beneficiaries_{cohort}": schema.BENEFICIARY_TYPES for cohort in schema.COHORTS
    },
    "providers_labelled": {"provider": "string", "potential_fraud": "string"},
    "providers_unlabelled": {"provider": "string"},
    "diagnosis_codes": {"diagnosis_code": "string", **_DESCRIPTIONS},
    "procedure_codes": {"procedure_code": "string", **_DESCRIPTIONS},
    "claim_scores": schema.SCORE_TYPES,
    "landing_files": {
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "body": "binary",
    },
}
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

BAD_DATES = [
    None,
    "",
    "NA",
    "2024-02-30",
    "05/03/2024",
    "2024-03",
    "2024-3-05",
    "2024-03-05\n",
]
CLEAN_CODES = [
    "4019",
    "45981",
    "25000",
    "76000",
    "317",
    "0317",
    "042",
    "0",
    "3893",
    "V5789",
    "E87",
]
DIRTY_CODES = [
    " v123 ",
    "47.0",
    "47.0.0",
    "\t250\xa0",
    "401.9",
    "9" * 30,
    "123".zfill(30),
    "\xe9x",
]
MISSING_CODES = ["", " ", ".0", "nan", "0nan", "NaN", "NAN", "<NA>"]
PHYSICIANS = [
    None,
    None,
    "PHY1",
    "PHY2",
    "phy2",
    " PHY3",
    "",
    "None",
    "\N{GRINNING FACE}",
    "\xff",
]
VERDICTS = [
    "Yes",
    "No",
    "No",
    "Yes",
    "No",
    "No",
    "Yes",
    "No",
    None,
    "Pending",
    "yes",
    "No ",
]


def add_rows(data_dir: Path | str, table_name: str, rows: Rows) -> None:
    """Append rows to a table as a new Parquet file. Missing columns are written as null."""
    arrow_schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_TYPES[table_name].items()
        }
    )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), arrow_schema)
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Append the given rows, ensure every source table exists, and return the data directory."""
    for table_name in TABLE_TYPES:
        add_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate tables skewed towards one provider, one patient and one heavily duplicated claim."""
    rng = random.Random(seed)
    tables: dict[str, Rows] = {
        "providers_labelled": [
            {"provider": f"PRV{i}", "potential_fraud": VERDICTS[i % len(VERDICTS)]}
            for i in range(26)
        ],
        "providers_unlabelled": [{"provider": f"PRV{i}"} for i in range(10)],
        "diagnosis_codes": _make_code_lookup(
            "diagnosis", ["4019", "317", "0317", "042", "V123", "4019"]
        ),
        "procedure_codes": _make_code_lookup("procedure", ["47", "3893", "0317"]),
    }
    beneficiaries = [_random_beneficiary(rng, i) for i in range(70)]
    tables["beneficiaries_labelled"] = beneficiaries[:55]
    tables["beneficiaries_unlabelled"] = [
        *beneficiaries[30:],
        _random_beneficiary(rng, 0),
        _random_beneficiary(rng, 1),
    ]
    for cohort in schema.COHORTS:
        for source, count in (("inpatient", 90), ("outpatient", 300)):
            claims = [_random_claim(rng, i) for i in range(count)]
            duplicates = [*rng.sample(claims, 8), *[claims[3]] * (count // 2)]
            tables[f"{source}_{cohort}"] = rng.sample(
                claims + duplicates, len(claims + duplicates)
            )
    tables["claim_scores"] = [_random_score(rng, i) for i in range(320) if i % 5]
    return tables


def _make_code_lookup(code_type: str, codes: Sequence[str]) -> Rows:
    return [
        {
            f"{code_type}_code": code,
            "long_description": (
                None if code == "V123" else f'About "{code}", at length'
            ),
            "short_description": f"About {code}",
        }
        for code in codes
    ]


def _random_date(rng: random.Random, start: date, days: int) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(BAD_DATES)
    return (start + timedelta(rng.randrange(days))).isoformat()


def _random_amount(rng: random.Random) -> float | None:
    return rng.choice(
        [None, 0.0, -1.0, -0.5, -70.0, 1e6, *(rng.randrange(8000) / 4,) * 14]
    )


def _random_beneficiary(rng: random.Random, index: int) -> dict[str, object]:
    return {
        "bene_id": f"BENE{index}",
        "dob": _random_date(rng, date(1900, 1, 1), 46_000),
        "dod": rng.choice([None, None, None, "2024-05-01", "NA"]),
        "gender": rng.choice([1, 2, None]),
        "race": rng.choice([1, 2, 5, 10, None]),
        "renal_disease_indicator": rng.choice(["Y", "0", "0", "y", " Y", "", None]),
        "state": rng.choice([1, 2, 30, None]),
        "county": rng.choice([*range(25), None]),
        **{name: rng.choice([1, 2, 2, None]) for name in schema.CHRONIC_CONDITIONS},
        "chronic_cond_stroke": rng.choice([2, None]),
        **{name: _random_amount(rng) for name in schema.ANNUAL_AMOUNTS},
    }


def _random_claim(rng: random.Random, index: int) -> dict[str, object]:
    provider = 0 if rng.random() < 1 / 3 else rng.choice([*range(24), 99])
    code_values = [
        *CLEAN_CODES,
        *DIRTY_CODES,
        *MISSING_CODES,
        *[None] * rng.choice([0, 40]),
    ]
    return {
        "claim_id": f"CLM{index}",
        "bene_id": f"BENE{0 if rng.random() < 1 / 3 else rng.randrange(75)}",
        "provider": f"PRV{provider}",
        **{
            name: _random_date(rng, date(2023, 12, 1), 60)
            for name in schema.CLAIM_DATES
        },
        "insc_claim_amt_reimbursed": _random_amount(rng),
        "deductible_amt_paid": rng.choice([None, 1240.0]),
        **{
            name: None if provider == 5 else rng.choice(PHYSICIANS)
            for name in schema.PHYSICIANS
        },
        "clm_admit_diagnosis_code": rng.choice(
            [None, "nan", *(str(rng.randrange(500)),) * 2]
        ),
        "diagnosis_group_code": rng.choice([None, "007"]),
        **{
            name: rng.choice(code_values)
            for name in schema.DIAGNOSIS_CODE_COLUMNS
            + schema.PROCEDURE_CODE_COLUMNS[:5]
        },
    }


def _random_score(rng: random.Random, index: int) -> dict[str, object]:
    timestamps = [
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2023, 6, 15),
    ]
    return {
        "claim_id": f"CLM{index}",
        "scored_at": rng.choice(timestamps),
        **{
            f"prob_{model}": rng.choice(
                [None, 0.0, 0.5, 1.0, 0.25, *(rng.random(),) * 10]
            )
            for model in schema.SCREENING_MODELS
        },
    }
