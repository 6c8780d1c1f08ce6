"""End-to-end tests that the pipeline output reflects every stage and retains clean documents."""

import random

import numpy as np

import corpus_pipeline
from claimspark.llm import bpe, jobs
from claimspark.llm.ragged import RaggedArray
from claimspark.operators.rows import literal_table
from tests.llm.corpora import documents, apply_random_edits, edge_case_rows, random_text


def write_data_folder(spark, data_dir, rows, labels, items):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = literal_table(spark, items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_drops_or_masks_bad_documents_and_encodes_output(spark, tmp_path):
    rng = random.Random(8)
    clean_rows = [(n, random_text(rng, 150)) for n in range(60)]
    benchmark_item = random_text(rng, 25)
    toxic_rows = [
        (n, f"{random_text(rng, 40)} idiot {random_text(rng, 40)}")
        for n in range(100, 140)
    ]
    # The insult and the address are made up for the test.
    bad_rows = [
        (200, f"{random_text(rng, 50)} 1d10t"),
        (201, clean_rows[0][1]),
        (202, apply_random_edits(rng, clean_rows[1][1], 1)),
        (203, f"{random_text(rng, 500)} {benchmark_item}"),
        (204, "write to nobody@mail.example today"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in clean_rows + toxic_rows]
    rows = clean_rows + toxic_rows + bad_rows + edge_case_rows()
    data_dir = write_data_folder(spark, tmp_path, rows, labels, [(1, benchmark_item)])

    result = corpus_pipeline.run(spark, data_dir).toArrow().combine_chunks()
    codec = bpe.BytePairCodec.from_file(jobs.tokenizer_path(jobs.RANK_FILE))
    texts = codec.decode(RaggedArray.of_lists(result["token_ids"].chunk(0))).to_pylist()
    # "One" is dropped as a case-insensitive duplicate of "one".
    retained_edge_cases = (row for row in edge_case_rows() if row[1] != "One")
    expected = {*clean_rows, *retained_edge_cases, (204, "write to [EMAIL] today")}
    assert np.all(result["decodes_exactly"]) and len(texts) == len(expected)
    actual = set(zip(result["doc_id"].to_pylist(), texts))
    assert not actual ^ {(doc_id, (text or "").encode()) for doc_id, text in expected}


def test_masking_updates_n_chars(spark):
    # The address is made up for the test.
    rows = [(1, "a@mail.example", 14), (2, None, 3), (3, "clean", 5)]
    docs_df = literal_table(spark, rows, "doc_id long, text string, n_chars long")
    masked_df = corpus_pipeline.mask_personal_data(spark, docs_df, "unused")
    assert masked_df.dtypes == docs_df.dtypes
    assert sorted(masked_df.collect()) == [(1, "[EMAIL]", 7), *rows[1:]]


def test_empty_tables_produce_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, [], [], [])
    )
    assert result_df.columns == ["doc_id", "n_tokens", "token_ids", "decodes_exactly"]
    assert result_df.isEmpty()
