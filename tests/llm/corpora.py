"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators.rows import literal_table

Rows = list[tuple[int | None, str | None]]

SYLLABLES = "ka lo mi ne ru sa te vo zu bé ño ür".split()
COMMON_WORDS = "the of and a is to in was".split()
# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    *("key", "row", "score", "size", "spans", "count", "label", "bounds", "odd.name"),
    *("kept_text", "n_words", "contaminated", "token_ids"),
    *(
        "form",
        "output",
        "n_units",
        "words",
        "mask",
        "part",
        "fingerprint",
        "component",
        "first",
    ),
)


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate text that mixes synthetic words with common English words."""

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(random_word() for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> Rows:
    """Return rows with nulls, blanks, very long texts, special characters and duplicate ids and rows."""
    rng = random.Random(first_id)
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "one",
        "One",
        "two words",
        "a b c \x00 \x1c 😀é",
    ]
    texts += [random_text(rng, 200_000), "x" * 70_000, "ho " * 300]
    rows = list(enumerate(texts, start=first_id))
    duplicate_row = (first_id + 50, random_text(rng, 60))
    shared_id = first_id + 51
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (shared_id, random_text(rng, 50)),
        (shared_id, "b"),
        (None, random_text(rng, 45)),
    ]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    df = literal_table(spark, rows, "doc_id long, text string").repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def sample_rows(spark: SparkSession, data_dir: str) -> Rows:
    """Read the documents in a sample data directory as (doc_id, text) tuples."""
    df = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return list(map(tuple, df.collect()))


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_counts = Counter(map(tuple, actual.collect()))
    expected_counts = Counter(map(tuple, expected))
    surplus = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not (
        surplus or missing
    ), f"surplus {str(surplus)[:600]}, missing {str(missing)[:600]}"
