"""Tests for byte-pair encoding and token files against the tiktoken and tokenizers libraries."""

import base64
import hashlib
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimspark.llm import bpe, jobs
from claimspark.llm.chunks import SPLIT_PATTERN
from claimspark.llm.ragged import RaggedArray
from claimspark.llm.token_files import (
    TextEncoder,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpora import assert_rows_equal, documents, edge_case_rows, sample_rows

RANK_PATH = jobs.tokenizer_path(jobs.RANK_FILE)
JSON_PATH = jobs.tokenizer_path(jobs.TOKENIZER_FILE)
PIECES = [*" \n\t\r\x1c\x85  　'.,!1é語😀", " ", "s", "ll", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=25).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec.from_file(RANK_PATH)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(JSON_PATH)


@pytest.fixture(scope="module")
def true_ids():
    lines = map(bytes.split, Path(RANK_PATH).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference.encode_ordinary(text or "")


@given(texts=TEXTS)
@settings(deadline=None, max_examples=400)
def test_both_encoders_match_tiktoken(codec, encoder, true_ids, texts):
    column = pa.array(texts, pa.string())
    expected = list(map(true_ids, texts))
    assert encoder.encode(column).to_lists().to_pylist() == expected
    assert codec.encode(column).to_lists().to_pylist() == expected
    assert codec.decode(codec.encode(column)).to_pylist() == [
        text.encode() for text in texts
    ]


def test_in_vocabulary_pre_token_is_not_split_and_ties_merge_leftmost():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    ids = bpe.BytePairCodec(ranks).encode(pa.array(["xyz", "xyzz", "aaa"]))
    assert ids.to_lists().to_pylist() == [[257], list(b"xyzz"), [256, ord("a")]]


def test_raises_on_unknown_id_or_incomplete_vocabulary(codec):
    with pytest.raises(IndexError):
        codec.decode(RaggedArray.of_sizes(np.array([10**6]), [1]))
    with pytest.raises(ValueError):
        bpe.BytePairCodec({b"a": 0})


def test_normalizing_tokenizer_encodes_without_chunking():
    path = jobs.tokenizer_path("word_bpe_49k.json")
    text = "Some  Words, and MORE."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert TextEncoder(path).encode(pa.array([text]))[0].tolist() == expected


def test_edge_case_documents_round_trip(spark, codec, true_ids):
    docs_df = documents(spark, edge_case_rows())
    result_df = bpe.decode(bpe.encode(docs_df, codec), codec)
    assert "token_ids" in docs_df.columns and result_df.columns == [
        *docs_df.columns,
        "decoded",
    ]
    rows = result_df.collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            true_ids(row.text),
            (row.text or "").encode(),
        )
    assert bpe.round_trip(documents(spark, []), codec).collect() == []


def test_token_files_form_one_ordered_stream(
    spark, as_if_large, encoder, true_ids, tmp_path
):
    output_dir = str(tmp_path / "token files")
    rows = edge_case_rows()
    write_token_files(documents(spark, rows), output_dir, encoder, end_id=7)
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    ids = [np.frombuffer(row.id_bytes, "<u4").tolist() for row in stored_rows]

    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows[:-1]),
        None,
    ]
    assert sorted(ids) == sorted([*true_ids(text), 7] for _, text in rows)
    assert [row.start for row in stored_rows] == [0, *accumulate(map(len, ids[:-1]))]
    stream = sum(ids, [])
    segments = (
        read_token_range(spark, output_dir, 3, len(stream) - 200)
        .orderBy("start")
        .collect()
    )
    assert sum((segment.token_ids for segment in segments), []) == stream[3:-200]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, encoder, end_id=7)


def test_empty_input_writes_no_tokens(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), encoder, end_id=7)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_jobs_match_tiktoken(spark, small_dir, true_ids):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        (doc_id, text, true_ids(text))
        for doc_id, text in sorted(sample_rows(spark, small_dir))
    ]
    assert_rows_equal(
        jobs.byte_pair_round_trip(spark, small_dir),
        [
            (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
            for doc_id, text, ids in rows
        ],
    )
    starts = accumulate((len(ids) + 1 for *_, ids in rows), initial=0)
    assert_rows_equal(
        jobs.export_token_ids(spark, small_dir),
        [
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
            for (doc_id, _, ids), start in zip(rows, starts)
        ],
    )
