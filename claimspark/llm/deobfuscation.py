"""Noisy-channel decoding of obfuscated words such as ``1d10t``, ``i d i o t`` and ``idiooot``.

Each character of a suspicious token can decode to itself, a lookalike letter, a word boundary or
the empty string. These candidates form a lattice. Viterbi decoding finds the path that minimizes
the sum of the channel cost and the character language model cost.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimspark.llm.character_model import BOUNDARY, START, CharacterModel, code_points
from claimspark.llm.memo import ArrowCache
from claimspark.llm.ragged import RaggedArray, find_runs
from claimspark.llm.words import WordSpans

# Maps each leetspeak digit or symbol to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": string.ascii_lowercase,
}

# Channel costs, as negative log probabilities.
_LOOKALIKE_COST = 1.0
_WILDCARD_COST = 3.0
_REPEAT_COST = 1.0
# Double letters are common in normal spelling, so alone they are much weaker evidence of obfuscation.
_DOUBLE_LETTER_COST = 6.0
_FILLER_COST = 0.5
_GAP_COST = 1.5
_UNDECODED_LOOKALIKE_COST = 12.0

# The (replacement, cost) pairs for one character. An empty replacement deletes the character.
Candidates = tuple[tuple[str, float], ...]

_END_CANDIDATES: Candidates = ((BOUNDARY, 0.0),)
_MIN_SPACED_LETTERS = 3
_QUOTES = "\"'«»„“”‘’"
_OPENING_PUNCTUATION = "([{<¿¡.…" + _QUOTES
_CLOSING_PUNCTUATION = ")]}>.,;:!?…" + _QUOTES
_OBFUSCATION_PATTERN = (
    r"\pL[0-9@$]|[0-9@$!|+*]\pL|(?:^|\PL)\pL[ ._/~-]+\pL[ ._/~-]+\pL|\S\s+\S"
)


class Deobfuscator:
    """Normalizes texts to deobfuscated lowercase words, each followed by a space."""

    def __init__(self, decoder: Callable[[str], str]) -> None:
        """``decoder`` maps each token returned by `suspects` to its decoded words."""
        self._read = decoder
        self._memo = ArrowCache()
        self._doubles = ArrowCache()

    @classmethod
    def of(cls, model: CharacterModel) -> Deobfuscator:
        """Create a deobfuscator that decodes suspicious tokens on demand using ``model``."""
        return cls(partial(decode, model))

    def restore(self, texts: pa.Array) -> pa.StringArray:
        """Decode tokens that have a lookalike next to a letter, spaced letters or a triple letter.

        Other tokens are split into runs of letters, which are decoded if a letter is doubled.
        """
        tokens = _tokens(texts)
        encoded = pc.dictionary_encode(tokens.values)
        restored = RaggedArray.of_bytes(
            self._restore_tokens(encoded.dictionary).take(encoded.indices)
        )
        return RaggedArray(
            restored.values, restored.offsets[tokens.offsets.to_numpy()]
        ).to_strings()

    def _restore_tokens(self, tokens: pa.StringArray) -> pa.StringArray:
        tokens, words, is_suspicious, has_double = _ScreenedTokens.of(tokens)
        terminators = pc.if_else(pc.equal(words, ""), "", BOUNDARY)
        normalized = pc.binary_join_element_wise(words, terminators, "")
        double_letter_words = pc.dictionary_encode(words.filter(has_double))
        corrected = self._doubles.map(
            double_letter_words.dictionary, self._undouble_each
        )
        normalized = pc.replace_with_mask(
            normalized, has_double, corrected.take(double_letter_words.indices)
        )
        suspicious_tokens = pc.dictionary_encode(tokens.filter(is_suspicious))
        decoded = self._memo.map(suspicious_tokens.dictionary, self._decode_each)
        return pc.replace_with_mask(
            normalized, is_suspicious, decoded.take(suspicious_tokens.indices)
        )

    def _decode_each(self, tokens: pa.StringArray) -> pa.StringArray:
        return pa.array(map(self._read, tokens.to_pylist()), pa.string())

    def _undouble_each(self, tokens: pa.StringArray) -> pa.StringArray:
        def decode_words(token: str) -> str:
            return "".join(map(self._read, token.split()))

        return pa.array(map(decode_words, tokens.to_pylist()), pa.string())


class _ScreenedTokens(NamedTuple):
    """Lowercase tokens and their letter runs, flagged as suspicious (``odd``) or only ``doubled``."""

    tokens: pa.StringArray
    words: pa.StringArray
    odd: pa.BooleanArray
    doubled: pa.BooleanArray

    @classmethod
    def of(cls, tokens: pa.StringArray) -> _ScreenedTokens:
        tokens = pc.utf8_lower(
            pc.utf8_rtrim(tokens, string.whitespace + _CLOSING_PUNCTUATION)
        )
        is_mixed = pc.invert(pc.utf8_is_alpha(tokens))
        mixed_tokens = tokens.filter(is_mixed)
        is_suspicious = pc.replace_with_mask(
            is_mixed,
            is_mixed,
            pc.match_substring_regex(mixed_tokens, _OBFUSCATION_PATTERN),
        )
        is_suspicious = pc.or_(is_suspicious, _has_repeated_letter(tokens, 3))
        letters = pc.ascii_trim(
            pc.replace_substring_regex(mixed_tokens, r"\PL+", BOUNDARY), BOUNDARY
        )
        words = pc.replace_with_mask(tokens, is_mixed, letters)
        return cls(
            tokens,
            words,
            is_suspicious,
            pc.and_not(_has_repeated_letter(words, 2), is_suspicious),
        )


def suspects(texts: pa.Array) -> pa.ListArray:
    """Return the distinct tokens in each text that a `Deobfuscator` needs to decode."""
    tokens = _tokens(texts)
    encoded = pc.dictionary_encode(tokens.values)
    screened = zip(
        *(column.to_pylist() for column in _ScreenedTokens.of(encoded.dictionary))
    )
    to_decode = [
        [token] if is_suspicious else words.split() * has_double
        for token, words, is_suspicious, has_double in screened
    ]
    token_ids = RaggedArray(encoded.indices.to_numpy(), tokens.offsets.to_numpy())
    suspects_by_text = (
        sorted({token for i in np.unique(ids) for token in to_decode[i]})
        for ids in token_ids
    )
    return pa.array(suspects_by_text, pa.list_(pa.string()))


def decode(model: CharacterModel, token: str) -> str:
    """Return the most likely decoding of a lowercase token, using Viterbi without pruning."""
    # Each state is a language model context, mapped to its lowest cost and best path.
    states: dict[str, tuple[float, tuple | None]] = {START: (0.0, None)}
    for candidates in [*build_lattice(token), _END_CANDIDATES]:
        states = _viterbi_step(model.cost, states, candidates)
    _, path = states[START]
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def reachable_ngrams(token: str) -> set[str]:
    """Return the n-grams reachable in a token's lattice, the only ones that `decode` scores."""
    ngrams = set()

    def record_ngram(context: str, letter: str) -> float:
        ngrams.add(context + letter)
        return 0.0

    states = {START: (0.0, None)}
    for candidates in [*build_lattice(token), _END_CANDIDATES]:
        states = _viterbi_step(record_ngram, states, candidates)
    return ngrams


def _viterbi_step(
    cost_fn: Callable[[str, str], float], states: dict, candidates: Candidates
) -> dict:
    next_states: dict[str, tuple[float, tuple | None]] = {}
    for context, (cost, path) in states.items():
        for letter, channel_cost in candidates:
            if not letter or (letter == BOUNDARY and context == START):
                state = context
                total_cost = cost + channel_cost
                next_path = path
            else:
                state = START if letter == BOUNDARY else context[1:] + letter
                total_cost = cost + channel_cost + cost_fn(context, letter)
                next_path = (path, letter)
            if state not in next_states or total_cost < next_states[state][0]:
                next_states[state] = (total_cost, next_path)
    return next_states


def build_lattice(token: str) -> list[Candidates]:
    """Return the candidates for each character. Fillers do not break a run of equal characters."""
    annotated, previous, run_id, run_lengths = [], "", 0, Counter()
    for char in token:
        repeated = char == previous
        if char.isalpha() or char in LOOKALIKES:
            previous, run_id = char, run_id + (not repeated)
            run_lengths[run_id] += 1
        annotated.append((char, repeated, run_id))
    return [
        _character_candidates(
            char,
            repeated,
            _REPEAT_COST if run_lengths[run_id] > 2 else _DOUBLE_LETTER_COST,
        )
        for char, repeated, run_id in annotated
    ]


@lru_cache(maxsize=4096)
def _character_candidates(seen: str, repeated: bool, repeat_cost: float) -> Candidates:
    # A repeated lookalike counts as obfuscation whether it is decoded or deleted.
    deletion = (
        (("", repeat_cost + _LOOKALIKE_COST * (not seen.isalpha())),)
        if repeated
        else ()
    )
    if seen.isalpha():
        return ((seen, 0.0), *deletion)
    cost = _WILDCARD_COST if seen == "*" else _LOOKALIKE_COST
    letters = tuple((letter, cost) for letter in LOOKALIKES.get(seen, ""))
    if letters and seen != "*":
        return (*letters, *deletion, (BOUNDARY, _UNDECODED_LOOKALIKE_COST))
    penalty = _WILDCARD_COST if letters else 0.0
    return (
        *letters * (not repeated),
        ("", _FILLER_COST + penalty),
        (BOUNDARY, _GAP_COST + penalty),
    )


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text, keeping the trailing whitespace of each token.

    A run of spaced letters forms one token, optionally with leading and trailing punctuation.
    """
    words = WordSpans.between_spaces(texts)
    data, starts = words.text.values, words.starts
    is_single_char, has_opening, has_closing = _single_character_masks(words)
    segment_ids = np.cumsum(has_opening | np.roll(has_closing, 1))
    run_starts, run_lengths = find_runs(
        is_single_char, segment_ids, RaggedArray(starts, words.offsets).owners()
    )
    is_token_start = ~np.repeat(
        is_single_char[run_starts] & (run_lengths >= _MIN_SPACED_LETTERS), run_lengths
    )
    is_token_start[run_starts] = True
    token_starts = RaggedArray(starts, words.offsets).where(is_token_start)
    tokens = RaggedArray(data, np.append(token_starts.values, len(data))).to_strings()
    return pa.ListArray.from_arrays(token_starts.offsets.astype(np.int32), tokens)


def _single_character_masks(
    words: WordSpans,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of single-character words: all, with opening and with closing punctuation."""
    data = words.text.values
    starts = words.starts
    sizes = words.stops - words.starts
    is_single_char = (sizes == 1) | ((sizes == 2) & (data[starts] >= 0xC0))
    raw_words = pc.ascii_rtrim_whitespace(
        RaggedArray(data, np.append(starts, len(data))).to_strings()
    )
    left_trimmed = pc.utf8_ltrim(raw_words, _OPENING_PUNCTUATION)
    trimmed = RaggedArray.of_bytes(pc.utf8_rtrim(left_trimmed, _CLOSING_PUNCTUATION))
    punctuated = np.flatnonzero(
        (trimmed.sizes > 0) & (trimmed.sizes <= 2) & ~is_single_char
    )
    punctuated = punctuated[
        (trimmed.sizes[punctuated] == 1)
        | (trimmed.values[trimmed.offsets[punctuated]] >= 0xC0)
    ]
    left_trimmed_sizes = pc.binary_length(left_trimmed).to_numpy()[punctuated]
    has_opening, has_closing = np.zeros((2, len(is_single_char)), bool)
    is_single_char[punctuated] = True
    has_opening[punctuated], has_closing[punctuated] = (
        left_trimmed_sizes < sizes[punctuated],
        trimmed.sizes[punctuated] < left_trimmed_sizes,
    )
    return is_single_char, has_opening, has_closing


def _has_repeated_letter(tokens: pa.StringArray, run_length: int) -> np.ndarray:
    chars = RaggedArray.of_sizes(code_points(tokens), pc.utf8_length(tokens).to_numpy())
    repeated = chars.values >= ord("a")
    for shift in range(1, run_length):
        repeated &= chars.values == np.roll(chars.values, -shift)
    starts = np.flatnonzero(repeated)
    token_indices = chars.owners(starts)
    mask = np.zeros(len(tokens), bool)
    mask[token_indices[starts + run_length <= chars.offsets[token_indices + 1]]] = True
    return mask
