"""Tests for rule-based PII seeds and for bootstrapping from context to find PII the rules miss."""

import hashlib
import random
import re

from claimspark.llm import jobs
from claimspark.llm.pii import KINDS, PatternBootstrapper
from claimspark.operators.rows import literal_table
from tests.llm.corpora import assert_rows_equal, documents, edge_case_rows, sample_rows


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(text)))
    )
    return 12 <= len(digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(float, text.split("."))) <= 255),
    (r"[0-9]([ -]?[0-9])+", is_card),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
)


def reference_spans(text):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0])
    ]
    return [
        (KINDS[rule_index], start, end) for start, rule_index, end in sorted(matches)
    ]


def test_seed_spans_match_reference_rules(spark, as_if_large):
    # These addresses and numbers are made up for the test.
    fragments = ["a@b.c", "_d@e.f", "10.0.0.255", "1.2.3.256", "4111 1111 1111 1111"]
    fragments += ["+1 (555) 010-7788"]
    fragments += [*"😀é .-+@\n07", "4111111111111112", "0000000000000000000001.2.3.4"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(300)]
    texts += [
        "1 " * 50_000,
        "a." * 3000 + "@",
        "a@b" + ".c" * 20_000,
        "at 10.0.0.1, " * 3000,
    ]
    rows = [*enumerate(texts), *edge_case_rows(), *[(None, "a@b.c")] * 2]
    results = (
        PatternBootstrapper()
        .find(documents(spark, rows))
        .select("text", "spans")
        .collect()
    )
    assert len(results) == len(rows)
    for text, spans in results:
        assert [tuple(span) for span in spans if span.kind in KINDS] == reference_spans(
            text
        )


def test_later_rounds_learn_patterns_from_earlier_matches(spark):
    # These phone and order numbers are made up for the test.
    texts = [f"please call +1 555 010 {7000 + n}" for n in range(60)]
    texts += [
        f"{verb} (555) 010-{n:04d}"
        for n in range(14)
        for verb in ("please call", "dial")
    ]
    texts += ["dial 555-010-9999", "order 2024-555-0001", "released in 2024"]
    docs_df = documents(spark, list(enumerate(texts)))

    def detect_pii(rounds):
        rows = PatternBootstrapper(rounds).find(docs_df).collect()
        return {
            (span.kind, row.text[span.start : span.end])
            for row in rows
            for span in row.spans
        }

    first_round = detect_pii(1)
    all_rounds = detect_pii(None)
    assert ("likely_phone", "(555) 010-0003") in first_round and len(
        first_round
    ) == 60 + 14
    assert all_rounds - first_round == {("likely_phone", "555-010-9999")}


def test_bootstrapping_propagates_through_six_hop_chain(spark):
    # These member numbers are made up for the test. Each word precedes two consecutive numbers.
    words = "alpha bravo charlie delta echo foxtrot".split()
    texts = [
        f"{word} MB{hop + step:06d}"
        for hop, word in enumerate(words)
        for step in (0, 1)
    ]
    seeds_df = literal_table(
        spark, [("member", "MB000000")], "kind string, value string"
    )
    docs_df = documents(spark, list(enumerate([*texts, "golf MB000007"])))
    redacted_df = PatternBootstrapper(min_confidence=0.01, doubt=0).redact(
        docs_df, seeds_df
    )
    expected = [(f"{word} [LIKELY_MEMBER]",) for word in words] * 2 + [
        ("golf MB000007",)
    ]
    assert_rows_equal(redacted_df.select("text"), expected)


def test_detects_weak_secrets_from_context_of_high_entropy_keys(spark):
    # These keys are made up for the test.
    keys = [hashlib.sha1(bytes([n])).hexdigest() for n in range(12)] + ["hunter2024"]
    clean_texts = [
        "call getUserAccountById2024Version3 now",
        "build a1a1a1a1a1a1a1a1a1a1a1a1a1a1",
    ]
    texts = [f'token = "{key}"' for key in keys] + clean_texts
    redacted_df = PatternBootstrapper().redact(documents(spark, list(enumerate(texts))))
    assert_rows_equal(
        redacted_df.select("text"),
        zip(['token = "[LIKELY_SECRET]"'] * len(keys) + clean_texts),
    )


def test_custom_seeds_add_new_pii_kind(spark):
    # These member numbers are made up for the test.
    docs_df = documents(
        spark, [(n, f"member no. MB{n:06d} applied") for n in range(12)]
    )
    seeds = [("member", f"MB{n:06d}") for n in range(10)]
    redacted_df = PatternBootstrapper().redact(
        docs_df, literal_table(spark, seeds, "kind string, value string")
    )
    assert_rows_equal(
        redacted_df.select("text"), [("member no. [LIKELY_MEMBER] applied",)] * 12
    )


def test_redaction_masks_only_detected_spans(spark):
    # These addresses and numbers are made up for the test.
    cases = {
        "😀 a@b.org, 10.0.0.1!": "😀 [EMAIL], [IP]!",
        "me@10.0.0.1 x": "[EMAIL] x",
        "+1 555 010 7788/4111-1111-1111-1111": "[PHONE]/[CARD]",
    }
    docs_df = documents(spark, [*enumerate(cases), *edge_case_rows()])
    redacted_df = PatternBootstrapper().redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [*enumerate(cases.values()), *edge_case_rows()],
    )
    assert PatternBootstrapper().redact(documents(spark, [])).collect() == []


def plain_redaction(text):
    fragments, cursor = [], 0
    for kind, start, end in reference_spans(text):
        if start >= cursor:
            fragments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*fragments, text[cursor:]])


def test_redaction_of_long_texts_with_many_nested_spans(spark):
    # These addresses and numbers are made up for the test.
    fragments = [
        "a@b.c",
        "10.0.0.1_10.0.0.2_10.0.0.3@x.org",
        "+1 555 010 7788",
        *"😀é \n,",
    ]
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(fragments, k=count)) for count in (1, 5, 50, 500, 5000)
    ]
    texts += [
        "😀 " * 1024 + "a@b.c",
        " " * 2043 + "a@b.c",
        "é 10.0.0.1, and so on 😀 " * 60_000,
    ]
    redacted_df = PatternBootstrapper(rounds=0).redact(
        documents(spark, list(enumerate(texts)))
    )
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        list(enumerate(map(plain_redaction, texts))),
    )


def test_job_reports_seed_counts_and_digests(spark, small_dir):
    expected = []
    for doc_id, text in sample_rows(spark, small_dir):
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_rows_equal(jobs.personal_data(spark, small_dir).drop("spans"), expected)
