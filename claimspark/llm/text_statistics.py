"""Language-independent, document-level text statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from claimspark.llm.documents import apply_text_udf, to_struct_array
from claimspark.llm.ragged import RaggedArray
from claimspark.llm.words import WordSpans, in_range, is_space

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "exclamation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_line_share",
    "finished_line_share",
)


def text_statistics() -> Column:
    """Return a struct of the `STATISTICS` for ``text``. All are 0 for a null or empty text."""
    return apply_text_udf(measure, ", ".join(f"{name} double" for name in STATISTICS))


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the `STATISTICS` for a batch of texts.

    Lengths and character ratios are measured in UTF-8 bytes. Non-ASCII bytes count as letters.
    """
    words = WordSpans.between_spaces(texts)
    text, data = words.text, words.text.values
    lines = WordSpans.marked(text, data != ord("\n"))
    word_hashes = words.hashes()
    line_hashes = lines.hashes()
    n_words = word_hashes.sizes
    n_lines = line_hashes.sizes

    upper = in_range(data, "A", "Z")
    digit = in_range(data, "0", "9")
    letter = upper | in_range(data, "a", "z") | (data >= 0x80)
    punctuation = _character_mask(data, b".,;:'\"()-")
    exclamation = _character_mask(data, b"!?")
    non_space = ~is_space(data)
    n_non_space = _count_per_row(text, non_space)
    symbol = non_space & ~(letter | digit | punctuation | exclamation)
    has_letter = letter[words.starts] | letter[(words.starts + words.stops) // 2]

    sorted_hashes = word_hashes.sorted()
    run_starts = np.flatnonzero(sorted_hashes.run_starts())
    top_word_count = np.zeros(len(text), np.int64)
    np.maximum.at(
        top_word_count,
        sorted_hashes.owners(run_starts),
        np.diff(run_starts, append=len(sorted_hashes.values)),
    )

    ratios = {
        "words": (n_words, 1),
        "word_length": (n_non_space, n_words),
        "words_per_line": (n_words, n_lines),
        "letter_share": (_count_per_row(text, letter), n_non_space),
        "upper_case_share": (_count_per_row(text, upper), n_non_space),
        "digit_share": (_count_per_row(text, digit), n_non_space),
        "punctuation_share": (_count_per_row(text, punctuation), n_non_space),
        "exclamation_share": (_count_per_row(text, exclamation), n_non_space),
        "symbol_share": (_count_per_row(text, symbol), n_non_space),
        "short_word_share": (
            _count_per_row(word_hashes, words.stops - words.starts <= 3),
            n_words,
        ),
        "letterless_word_share": (_count_per_row(word_hashes, ~has_letter), n_words),
        "distinct_word_share": (
            np.diff(np.searchsorted(run_starts, sorted_hashes.offsets)),
            n_words,
        ),
        "top_word_share": (top_word_count, n_words),
        "stutter_share": (
            _count_per_row(word_hashes, ~word_hashes.run_starts()),
            n_words,
        ),
        "repeated_line_share": (n_lines - line_hashes.distinct().sizes, n_lines),
        "finished_line_share": (
            _count_per_row(line_hashes, data[lines.stops - 1] == ord(".")),
            n_lines,
        ),
    }
    values = {
        name: count / np.maximum(total, 1) for name, (count, total) in ratios.items()
    }
    return to_struct_array(**{name: values[name] for name in STATISTICS})


def _character_mask(data: np.ndarray, characters: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


def _count_per_row(rows: RaggedArray, mask: np.ndarray) -> np.ndarray:
    """Count the values in each row for which ``mask`` is true."""
    return np.fromiter(
        map(np.count_nonzero, RaggedArray(mask, rows.offsets)), np.int64, len(rows)
    )
