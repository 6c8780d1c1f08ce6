"""PII detection by bootstrapping from validated seeds (after Agichtein and Gravano, 2000).

Strict rules match email addresses, IP addresses, card numbers and international phone numbers, and
long high-entropy tokens are treated as secrets. The words around these seeds form context patterns.
Patterns and identifier-like instances make up a bipartite graph that is scored iteratively: a
pattern's confidence in a PII kind is derived from its instances, and high-confidence patterns
propagate their kind to instances that no seed rule accepts, which in turn support new patterns.

Only built-in Spark SQL functions are used; no Python runs on the executors.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.llm.documents import (
    select_key_and_text,
    text_or_empty,
    with_lookup_columns,
)
from claimspark.operators.joins import SALT, join_lookup
from claimspark.operators.rows import union_tagged
from claimspark.sources.workspace import checkpoint, stage

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
SEED_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(SEED_RULES)
DISCOVERED_PREFIX = "likely_"
SECRET = "secret"

_CANDIDATE = "candidate"
_OBFUSCATED_EMAIL_PATTERN = (
    r"[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
)
_DIGIT_GROUPS_PATTERN = r"[+(]?[0-9]++(?:(?:\) | \(|[ ().-])[0-9]++)++"
_IDENTIFIER_PATTERN = r"(?=[A-Za-z_.-]*+[0-9@])\w++(?:[.@-]\w++)*+"
_RULES = SEED_RULES | {
    _CANDIDATE: rf"(?<![\w.@+-])(?:{_OBFUSCATED_EMAIL_PATTERN}|{_DIGIT_GROUPS_PATTERN}|{_IDENTIFIER_PATTERN})"
}
# A seed secret has 24+ characters, frequently alternating letters and digits, and high entropy.
_SECRET_PATTERN = r"\A(?=(?:[A-Za-z_]*+[0-9]++){5})\w{24,}+\z"
_MIN_SECRET_ENTROPY_BITS = 3.5
_CONTEXT_CHARS = 64
_PAGE_CHARS = 2048


@dataclass(frozen=True)
class PatternBootstrapper:
    """Detect and redact PII using context patterns bootstrapped from seeds.

    A pattern's confidence in a kind is the total confidence of its distinct instances, divided by
    their count plus the smoothing term ``doubt``. Patterns scoring at least ``min_confidence`` are
    trusted. An instance is accepted if at least ``min_trusted_share`` of its patterns are trusted.
    Accepted instances are never removed, and iteration stops when a round adds no new ones.
    ``rounds`` caps the number of iterations; 0 detects only the seeds.
    """

    rounds: int | None = None
    min_confidence: float = 0.6
    doubt: float = 2.0
    min_trusted_share: float = 0.1

    def find(self, docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
        """Add ``spans``: the ``kind, start, end`` of each PII match, ordered by start, then kind.

        Offsets are zero-based code point positions with exclusive ends. Spans from different rules
        may overlap. Discovered spans never overlap other spans, and their kind is prefixed with
        ``likely_``. ``seeds`` may supply additional known identifiers as ``kind, value``. Null
        texts have no spans, and long texts are not truncated. Duplicate rows get the same spans and
        count once as evidence. An existing ``spans`` column is overwritten, and empty input yields
        empty output.
        """
        mentions = stage(_extract_mentions(docs))
        is_seed = F.col("rule") != _CANDIDATE
        all_seeds = mentions.where(is_seed).select(F.col("rule").alias("kind"), "value")
        secrets = mentions.where(~is_seed & _is_likely_secret(F.col("value")))
        all_seeds = all_seeds.union(secrets.select(F.lit(SECRET), "value"))
        if seeds is not None:
            all_seeds = all_seeds.unionByName(seeds.select("kind", "value").dropna())
        accepted = self._propagate(mentions, all_seeds).select("value", "kind")

        discovered = join_lookup(mentions.where(~is_seed), accepted, ["value"]).dropna(
            subset="kind"
        )
        spans = mentions.where(is_seed).withColumn("kind", F.col("rule"))
        spans = spans.unionByName(
            discovered.withColumn("kind", F.concat(F.lit(DISCOVERED_PREFIX), "kind"))
        )
        rule_order = F.array_position(F.lit(list(_RULES)), F.col("rule"))
        span = F.struct("kind", "start", "end").alias("span")
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", rule_order, span)))
        spans_by_key = spans.groupBy("key").agg(sorted_spans["span"].alias("spans"))
        return with_lookup_columns(
            docs,
            spans_by_key,
            lambda lookup: {"spans": F.coalesce(lookup["spans"], F.array())},
        )

    def redact(self, docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans share one placeholder. Null texts and texts without PII are unchanged.
        """
        packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
        masked = F.when(F.size("spans") > 0, _mask_spans(F.col("spans"))).otherwise(
            F.col("text")
        )
        annotated = self.find(packed, seeds)
        return annotated.select(
            F.col("row").withField("text", masked).alias("row")
        ).select("row.*")

    def _propagate(self, mentions: DataFrame, seeds: DataFrame) -> DataFrame:
        """Propagate seed labels, returning ``kind`` and ``confidence`` per accepted ``value``."""
        edges = mentions.select(F.explode("patterns").alias("pattern"), "value")
        graph = checkpoint(edges.distinct()).withColumn(
            SALT, F.xxhash64("pattern", "value")
        )
        seeds = seeds.groupBy("value").agg(F.min("kind").alias("kind"))
        accepted = checkpoint(seeds.withColumn("confidence", F.lit(1.0)))
        for _ in itertools.islice(itertools.count(), self.rounds):
            inferred = self._instances(graph, self._trusted_patterns(graph, accepted))
            by_value = union_tagged(
                "is_known", {True: accepted, False: inferred}
            ).groupBy("value")
            best = F.max(F.struct("confidence", "is_known", "kind")).alias("best")
            merged = checkpoint(
                by_value.agg(best, F.bool_or("is_known").alias("was_known"))
            )
            accepted = merged.select("value", "best.kind", "best.confidence")
            if merged.where(~F.col("was_known")).isEmpty():
                break
        return accepted

    def _trusted_patterns(self, graph: DataFrame, accepted: DataFrame) -> DataFrame:
        support = _best_kind(join_lookup(graph, accepted, ["value"]), "pattern", F.sum)
        confidence = F.col("confidence") / (F.col("degree") + self.doubt)
        scored = support.select("pattern", "kind", confidence.alias("confidence"))
        return scored.where(F.col("confidence") >= self.min_confidence)

    def _instances(self, graph: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
        support = _best_kind(
            join_lookup(graph, trusted_patterns, ["pattern"]), "value", F.max
        )
        has_min_support = F.col("backers") >= self.min_trusted_share * F.col("degree")
        return support.where(F.isnotnull("kind") & has_min_support).select(
            "value", "kind", "confidence"
        )


def _best_kind(
    edges: DataFrame, node_col: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return each node's ``degree`` and the ``kind`` with the highest aggregated confidence."""
    kind_scores = edges.groupBy(node_col, "kind").agg(
        agg_func("confidence").alias("confidence"), F.count("*").alias("backers")
    )
    best = F.max(F.struct("confidence", "kind", "backers")).alias("best")
    nodes = kind_scores.groupBy(node_col).agg(best, F.sum("backers").alias("degree"))
    return nodes.select(node_col, "best.*", "degree")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid seeds and candidates overlapping no seed, with offsets and context patterns."""
    texts = select_key_and_text(docs).where(F.col("text").rlike(r"[0-9@\[(]"))
    rule_matches = texts.select("key", F.inline(F.array(*map(_find_matches, _RULES))))
    matches = rule_matches.select(
        "key", "rule", F.posexplode("matches").alias("number", "match")
    )
    with_context = matches.select(
        "key",
        "rule",
        "number",
        "match.value",
        F.length("match.before").alias("gap"),
        _context_patterns(F.col("match.before"), F.col("match.after")).alias(
            "patterns"
        ),
    )
    running_window = Window.partitionBy("key", "rule").orderBy("number")
    mentions = with_context.distinct().withColumn(
        "end", F.sum(F.col("gap") + F.length("value")).over(running_window).cast("int")
    )
    valid = mentions.withColumn("start", F.col("end") - F.length("value")).where(
        _is_valid_mention()
    )

    is_seed = F.col("rule") != _CANDIDATE
    key_window = Window.partitionBy("key").orderBy
    overlaps_prev = F.max(F.when(is_seed, F.col("end"))).over(
        key_window("start")
    ) > F.col("start")
    overlaps_next = F.min(F.when(is_seed, F.col("start"))).over(
        key_window(F.desc("start"))
    ) < F.col("end")
    flagged = valid.withColumn(
        "keep", is_seed | ~F.coalesce(overlaps_prev | overlaps_next, F.lit(False))
    )
    return flagged.where("keep").select(
        "key", "rule", "value", "start", "end", "patterns"
    )


def _find_matches(rule: str) -> Column:
    """Return a rule's leftmost matches, each with the text between it and the adjacent matches."""
    pattern = F.lit(_RULES[rule])
    # Wrap the split in a single-element array so that it is evaluated only once.
    return F.transform(
        F.array(F.split("text", pattern)),
        lambda gaps: F.struct(
            F.lit(rule).alias("rule"),
            F.when(
                F.size(gaps) > 1,
                F.arrays_zip(
                    F.regexp_extract_all("text", pattern, 0),
                    F.slice(gaps, 1, F.size(gaps) - 1),
                    F.slice(gaps, 2, F.size(gaps) - 1),
                ).cast("array<struct<value: string, before: string, after: string>>"),
            ).alias("matches"),
        ),
    )[0]


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's same-line context patterns, e.g. ``call me _``, ``me _``, ``_ today``."""
    left = F.lower(F.right(before, F.lit(_CONTEXT_CHARS)))
    right = F.lower(F.left(after, F.lit(_CONTEXT_CHARS)))

    def extract_word(context: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(context, pattern, 1), F.lit(""))

    prev_word = extract_word(left, r"(\p{L}++)[^\p{L}\n]*+\z")
    second_prev_word = extract_word(left, r"(\p{L}++)[^\p{L}\n]++\p{L}++[^\p{L}\n]*+\z")
    next_word = extract_word(right, r"\A[^\p{L}\n]*+(\p{L}++)")
    templates = (
        F.concat(second_prev_word, F.lit(" "), prev_word, F.lit(" _")),
        F.concat(prev_word, F.lit(" _")),
        F.concat(prev_word, F.lit(" _ "), next_word),
        F.concat(F.lit("_ "), next_word),
    )
    return F.array_compact(F.array(*templates))


def _is_valid_mention() -> Column:
    value, rule = F.col("value"), F.col("rule")
    digits = F.regexp_replace(value, "[^0-9]", "")
    num_digits = F.length(digits)
    is_valid_ip = F.forall(
        F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
    )
    return (
        F.when(rule == "ip", is_valid_ip)
        .when(
            rule == "card",
            F.when(num_digits.between(12, 19), _passes_luhn(digits)).otherwise(False),
        )
        .when(rule == "phone", num_digits.between(9, 15))
        .when(rule == "email", True)
        .otherwise(
            (F.length(value) >= 7) & ((num_digits >= 4) | value.rlike(r"@|at[\])]"))
        )
    )


def _is_likely_secret(value: Column) -> Column:
    """Check whether a value matches the secret pattern and has high Shannon entropy."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - frequency * F.log2(frequency)

    entropy = F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
    return F.when(
        value.rlike(_SECRET_PATTERN), entropy >= _MIN_SECRET_ENTROPY_BITS
    ).otherwise(False)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _mask_spans(spans: Column) -> Column:
    """Replace each group of overlapping spans in the text with one placeholder, in a single pass.

    A span starts a new group if and only if all earlier spans have ended. Pairing the i-th span
    with the (i - 1)-th smallest end offset therefore yields the text segments to keep.
    """
    ends = F.array_prepend(F.sort_array(spans["end"]), 0)

    def build_masked_text(pages: Column) -> Column:
        def build_segment(prev_end: Column, span: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            segment = F.concat(
                _paged_substring(pages, prev_end, span["start"]), placeholder
            )
            trailing_text = F.substr(text_or_empty(), prev_end + 1)
            return F.when(span.isNull(), trailing_text).when(
                span["start"] >= prev_end, segment
            )

        return F.array_join(F.zip_with(ends, spans, build_segment), "")

    paged_text = F.regexp_extract_all(
        text_or_empty(), F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0
    )
    return F.transform(F.array(paged_text), build_masked_text)[0]


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return code points ``[start, end)`` of a paged text without scanning earlier pages."""
    first_page, last_page = (
        (position / _PAGE_CHARS).cast("int") for position in (start, end)
    )
    page_text = F.array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return F.substring(page_text, start % _PAGE_CHARS + 1, end - start)
