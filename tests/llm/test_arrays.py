"""Tests that compare the array helpers with plain Python on generated inputs."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimspark.llm import pfor
from claimspark.llm.memo import ArrowCache
from claimspark.llm.perfect_hash import PerfectHash
from claimspark.llm.ragged import RaggedArray
from claimspark.llm.words import WordSpans, ngrams, shingle_sets

PIECES = ["a", "b", "é", "\x00", "longer-word", "y" * 70, " ", " ", "\n", "\x0b", " "]
TEXT = st.lists(st.sampled_from(PIECES), max_size=30).map("".join)
TEXTS = st.lists(st.none() | TEXT, max_size=6)


@given(TEXTS, st.integers(1, 7))
@settings(deadline=None)
def test_ngrams_map_one_to_one_to_hashes(texts, width):
    word_hashes = WordSpans.between_spaces(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).hashes()
    tokenized = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    expected_ngrams = [
        [tuple(row[i : i + width]) for i in range(len(row) - width + 1)]
        for row in tokenized
    ]
    ngram_hashes = ngrams(word_hashes, width)
    pairs = set(
        zip(sum(expected_ngrams, []), ngram_hashes.values.tolist(), strict=True)
    )
    assert (
        len(pairs)
        == len({gram for gram, _ in pairs})
        == len({gram_hash for _, gram_hash in pairs})
    )
    expected_sizes = [
        len(set(grams)) or int(bool(row))
        for grams, row in zip(expected_ngrams, tokenized)
    ]
    assert shingle_sets(word_hashes, width).sizes.tolist() == expected_sizes


def test_normalized_words_ignore_case_and_punctuation():
    plain, punctuated = WordSpans.normalized(
        pa.array(["él dijo 42 x", "«ÉL»—dijo… 42!!。X"])
    ).hashes()
    assert plain.tolist() == punctuated.tolist()


@given(st.lists(st.lists(st.integers(0, 5), max_size=5), max_size=5))
@settings(deadline=None)
def test_ragged_array_round_trips_and_deduplicates_within_rows(rows):
    ragged = RaggedArray.of_lists(pa.array(rows, pa.list_(pa.int64())))
    assert (
        RaggedArray.of_bytes(ragged.to_binary(), np.int64).to_lists().to_pylist()
        == rows
    )
    assert ragged.distinct().to_lists().to_pylist() == [
        sorted(set(row)) for row in rows
    ]


@pytest.mark.parametrize(("max_bytes", "computed"), [(10_000, "abcd"), (0, "abcda")])
def test_cache_computes_only_on_miss(max_bytes, computed):
    cache, misses = ArrowCache(max_bytes), []

    def upper(words):
        misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    for words in ("ab", "cb", "da"):
        assert cache.map(pa.array(words), upper).to_pylist() == list(words.upper())
    assert misses == list(computed)


@given(st.lists(st.binary(max_size=80), min_size=2, max_size=300, unique=True))
@settings(deadline=None)
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(strings):
    keys = pa.array(strings[1:], pa.binary())
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    assert table.find(pa.array(strings, pa.binary())).tolist() == list(
        range(-1, len(keys))
    )


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=40),
    st.integers(1, 20),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0, 400),
    st.integers(0, 900),
)
@settings(deadline=None)
def test_pfor_round_trips_full_array_and_slices(
    values, repeats, percentile, start, stop
):
    packed = pfor.pack(np.array(values * repeats, np.uint32), percentile)
    assert pfor.unpack(packed).tolist() == values * repeats
    assert pfor.unpack(packed, start, stop).tolist() == (values * repeats)[start:stop]


def test_outliers_and_large_minimum_do_not_increase_bit_width():
    values = 1_000_000 + np.random.default_rng(0).integers(0, 16, 12_800)
    values[::50] = 2**31
    bits_per_value = 8 * len(pfor.pack(values)) / len(values)
    assert (
        bits_per_value
        < 6
        < 30
        < 8 * len(pfor.pack(values, percentile=100)) / len(values)
    )


def test_unpack_raises_on_truncated_input():
    with pytest.raises(ValueError):
        pfor.unpack(pfor.pack(np.arange(500))[:-20])
