"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first normalised by `deobfuscation`. A lexicon of words and stems is then learnt from the
labels with a noisy-OR model, in which each term can make a text toxic on its own and terms that
only co-occur with others are explained away. A logistic regression computes the score from a text's
strongest term, its number of distinct terms and their density. There is no built-in word list.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.llm.character_model import CharacterCounts
from claimspark.llm.documents import map_text_batches, apply_text_udf
from claimspark.llm.ragged import RaggedArray
from claimspark.llm.restoration import with_deobfuscated_text
from claimspark.llm.supervised import (
    MAX_FIT_ROWS,
    prior_log_odds,
    fit_logistic,
    labelled_sample,
)
from claimspark.llm.words import WordSpans
from claimspark.sources.workspace import checkpoint

STEM_LENGTHS = (4, 5, 6, 7)
# A term is a lexicon candidate if the p-value of its toxic text count is at most this level.
SIGNIFICANCE = 0.05
# Minimum distinct words per stem in toxic texts. No word may make up over half of its occurrences.
MIN_STEM_WORDS = 3
PENALTY = 0.1

# Pseudocount of non-toxic texts added to every term's document frequency.
_SMOOTHING_COUNT = 2
_EM_ITERATIONS = 200
_MIN_TERM_PROBABILITY = 0.01
_MIN_COOCCURRING_TERM_SHARE = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made up of character counts, term strengths and regression weights.

    In ``lexicon``, whole words have a trailing space and stems do not.
    """

    characters: CharacterCounts
    lexicon: Mapping[str, float]
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_fit_rows: int = MAX_FIT_ROWS,
    ) -> ToxicityModel:
        """Count characters over all of ``docs``, and fit on up to ``max_fit_rows`` labelled rows.

        If either class is missing, every text gets the same score: the smoothed positive rate.
        """
        characters = CharacterCounts.of(docs)
        sample = labelled_sample(docs, labels, label_col, max_fit_rows)
        log_odds, has_both_labels = prior_log_odds(sample)
        baseline = cls(characters, {}, (0.0, 0.0, 0.0), log_odds)
        if not has_both_labels:
            return baseline
        deobfuscated = checkpoint(baseline.restore(sample, "text"))
        lexicon = _learn_lexicon(deobfuscated)

        def compute_features(texts: pa.Array) -> pa.Array:
            return pa.array(list(_extract_features(texts, lexicon)))

        train_df = deobfuscated.select(
            "label", apply_text_udf(compute_features, "array<double>").alias("values")
        )
        weights, intercept = fit_logistic(train_df, PENALTY, lasso=False)
        return cls(characters, lexicon, weights, intercept)

    def restore(self, docs: DataFrame, output_col: str = "restored_text") -> DataFrame:
        """Add a column with the deobfuscated text that the model scores."""
        return with_deobfuscated_text(docs, self.characters, output_col)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add each text's toxicity probability, replacing any column named ``output_col``.

        Null or empty texts score as non-toxic, and long texts are not truncated. Duplicate rows
        get the same score, and empty input returns an empty DataFrame.
        """
        lexicon = self.lexicon
        weights = self.weights
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> pa.Array:
            log_odds = intercept + _extract_features(texts, lexicon) @ weights
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return with_deobfuscated_text(
            docs, self.characters, output_col, predict_proba, "double"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below ``threshold``, preserving all columns.

        With an empty lexicon the model cannot distinguish texts, so nothing is dropped.
        """
        if not self.lexicon:
            return docs
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.where(F.col("score") < threshold).select("row.*")


def _extract_terms(deobfuscated: pa.Array) -> tuple[RaggedArray, list[pa.StringArray]]:
    """Return each text's dictionary-encoded word ids, and the word and stems for each id."""
    words = WordSpans.between_spaces(deobfuscated)
    word_bytes = RaggedArray(
        words.text.values, np.append(words.starts, len(words.text.values))
    )
    encoded = pc.dictionary_encode(word_bytes.to_strings())
    stems = [
        pc.utf8_slice_codeunits(encoded.dictionary, 0, length)
        for length in STEM_LENGTHS
    ]
    return RaggedArray(encoded.indices.to_numpy(), words.offsets), [
        encoded.dictionary,
        *stems,
    ]


def _extract_features(
    deobfuscated: pa.Array, lexicon: Mapping[str, float]
) -> np.ndarray:
    """Compute three log1p-scaled features per text.

    These are the odds of its strongest word, its distinct lexicon matches, and its matches per 100
    words. Matches are weighted by strength.
    """
    words, forms = _extract_terms(deobfuscated)
    terms = pa.array(list(lexicon), pa.string())
    term_strengths = np.array([*lexicon.values(), 0.0])
    word_strengths = np.max(
        [term_strengths[pc.index_in(form, terms).fill_null(-1)] for form in forms],
        axis=0,
    )
    matches = words.where(word_strengths[words.values] > 0)
    max_strength = np.zeros(len(words))
    np.maximum.at(max_strength, matches.owners(), word_strengths[matches.values])

    def sum_strengths(word_ids: RaggedArray) -> np.ndarray:
        return np.bincount(
            word_ids.owners(), word_strengths[word_ids.values], len(words)
        )

    density = 100 * sum_strengths(matches) / np.maximum(words.sizes, 1)
    odds = max_strength / (1 - max_strength)
    return np.log1p(np.column_stack([odds, sum_strengths(matches.distinct()), density]))


def _find_terms(deobfuscated: pa.Array, vocabulary: pa.Array) -> RaggedArray:
    """Return the ``vocabulary`` indices of the terms in each text."""
    words, forms = _extract_terms(deobfuscated)
    return _distinct_terms(
        words, [pc.index_in(form, vocabulary).fill_null(-1) for form in forms]
    )


def _distinct_terms(words: RaggedArray, term_ids_by_form: list) -> RaggedArray:
    term_ids = np.stack(term_ids_by_form, axis=1)
    words = words.where((term_ids >= 0).any(axis=1)[words.values])
    terms = RaggedArray(
        term_ids[words.values].ravel(), words.offsets * term_ids.shape[1]
    )
    return terms.where(terms.values >= 0).distinct()


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, forms = _extract_terms(batch["text"])
    encoded = pc.dictionary_encode(pa.concat_arrays(forms))
    terms = _distinct_terms(
        words.distinct(), np.split(encoded.indices.to_numpy(), len(forms))
    )
    toxic_terms = terms.values[batch["label"].to_numpy()[terms.owners()] == 1]
    n_terms = len(encoded.dictionary)
    counts = [
        np.bincount(terms.values, minlength=n_terms),
        np.bincount(toxic_terms, minlength=n_terms),
    ]
    return pa.record_batch([encoded.dictionary, *counts], ["term", "texts", "toxic"])


def _learn_lexicon(deobfuscated: DataFrame) -> dict[str, float]:
    """Learn strengths for the terms that are significantly more frequent in toxic texts.

    If a term explains some text's toxicity on its own, its strength is the smoothed toxic rate of
    the texts containing it. A term that only co-occurs with others gets half that rate, provided
    that most of its texts are toxic.
    """
    n_texts, base_rate = deobfuscated.agg(F.count("*"), F.avg("label")).first()
    schema = "term string, texts long, toxic long"
    counts = map_text_batches(deobfuscated, _count_terms, schema).groupBy("term")
    totals = counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    totals = checkpoint(totals.where(F.col("toxic") > 0))
    candidates = totals.where(_is_word()).union(
        totals.join(_supported_stems(totals), "term", "left_semi")
    )
    significant = candidates.where(_is_significant(base_rate)).toArrow().sort_by("term")
    terms, text_counts, toxic_counts = (
        column.combine_chunks() for column in significant
    )

    term_ids = apply_text_udf(
        lambda batch: _find_terms(batch, terms).to_lists(), "array<int>"
    )
    toxic_text_terms = (
        deobfuscated.where(F.col("label") == 1)
        .select(term_ids)
        .toArrow()[0]
        .combine_chunks()
    )
    smoothed_counts = text_counts.to_numpy() + _SMOOTHING_COUNT
    toxic_rates = toxic_counts.to_numpy() / smoothed_counts
    is_explanatory = (
        _fit_noisy_or(RaggedArray.of_lists(toxic_text_terms), smoothed_counts, n_texts)
        > _MIN_TERM_PROBABILITY
    )
    strengths = np.where(
        is_explanatory,
        toxic_rates,
        toxic_rates / 2 * (toxic_rates > _MIN_COOCCURRING_TERM_SHARE),
    )
    return {
        term: value
        for term, value in zip(terms.to_pylist(), strengths.tolist())
        if value
    }


def _is_word() -> Column:
    return F.col("term").endswith(" ")


def _is_significant(base_rate: float) -> Column:
    """Test whether a term's toxic rate significantly exceeds ``base_rate`` (Chernoff bound)."""
    n_toxic, n_texts = F.col("toxic"), F.col("texts")
    outcomes = (n_toxic, base_rate), (n_texts - n_toxic, 1 - base_rate)
    log_likelihood_ratio = sum(
        F.zeroifnull(count * F.log(count / n_texts / prob)) for count, prob in outcomes
    )
    return (
        (n_toxic > 1)
        & (n_toxic > base_rate * n_texts)
        & (log_likelihood_ratio >= -math.log(SIGNIFICANCE))
    )


def _supported_stems(totals: DataFrame) -> DataFrame:
    """Return the stems that are shared by several words and not dominated by any one of them."""
    stems = F.explode(
        F.array(*(F.left("term", F.lit(length)) for length in STEM_LENGTHS))
    )
    by_stem = (
        totals.where(_is_word()).select(stems.alias("term"), "toxic").groupBy("term")
    )
    is_supported = (F.count("*") >= MIN_STEM_WORDS) & (
        2 * F.max("toxic") <= F.sum("toxic")
    )
    return by_stem.agg(is_supported.alias("is_backed")).where(
        F.col("is_backed") & ~_is_word()
    )


def _fit_noisy_or(
    toxic_texts: RaggedArray, text_counts: np.ndarray, n_texts: int
) -> np.ndarray:
    """Estimate each term's probability of making a text toxic, using EM on a noisy-OR model."""
    text_indices = toxic_texts.owners()
    terms = toxic_texts.values
    term_probs = np.full(len(text_counts), 0.05)
    leak_prob = 0.01
    for _ in range(_EM_ITERATIONS):
        no_trigger_probs = np.exp(
            np.bincount(text_indices, np.log1p(-term_probs)[terms], len(toxic_texts))
        )
        inv_toxic_probs = 1 / (1 - (1 - leak_prob) * no_trigger_probs)
        term_probs *= (
            np.bincount(terms, inv_toxic_probs[text_indices], len(term_probs))
            / text_counts
        )
        leak_prob = (leak_prob * inv_toxic_probs.sum() + 0.5) / (n_texts + 1)
    return term_probs
