"""Brute-force DuckDB SQL reference queries for the corpus jobs that have exact results."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NGRAM_DUPLICATES = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) w FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        concat_ws(' ', w[i], w[i + 1], w[i + 2])
        FOR i IN generate_series(1, greatest(len(w) - 2, least(len(w), 1)))]) AS members
    FROM split),
shingles AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(members) AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id
FROM sets"""

FILL_IN_MIDDLE_TEXTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || sha256('7:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents),
cut AS (
    SELECT doc_id, n, whole,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form,
        coalesce(array_to_string(lines[1:a], ''), '') AS head,
        coalesce(array_to_string(lines[a + 1:b], ''), '') AS middle,
        coalesce(array_to_string(lines[b + 1:n], ''), '') AS tail
    FROM drawn)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut"""

FILTER_INTERACTIONS = f"""
WITH split AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, {_WORD_PATTERN_SQL}) AS w
    FROM documents),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(w) < 200, 'A', ''),
        if(100 * len(list_distinct(w)) < 50 * len(w), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 2 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS failed
    FROM split LEFT JOIN labels USING (doc_id)),
letters(letter) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5),
tried AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, orders, range(1, 6) steps(step))
SELECT part, filter_order, step::INTEGER AS step,
    count(*) FILTER (NOT fails AND NOT gone) AS kept,
    count(*) FILTER (fails AND NOT gone) AS removed,
    count(*) FILTER (fails AND gone) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM tried GROUP BY part, filter_order, step, letter"""
