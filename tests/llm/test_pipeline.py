"""Test each stage of the corpus pipeline. The credential in this module is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patronage.llm.bpe import load_vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.stopping import Stopped, stopped_before_marker


def test_each_stage_produces_expected_output(spark, folder):
    rows = make_edge_case_rows() + [
        (100 + n, f"{generate_text(100 + n, 80)}\nRead more on our site", "news")
        for n in range(8)
    ]
    rows += [
        (200, generate_text(100, 80) + " postscript", "web"),
        (201, f"{generate_text(9, 30)} password=made-up-1", "web"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    )
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        stage_outputs[name] = docs_df.collect()
        if stage is not corpus_pipeline.tokenize:
            assert docs_df.dtypes == input_dtypes and all(
                row.n_chars == len(row.text) for row in stage_outputs[name]
            )
            assert_columns_preserved(docs_df)

    ids_by_stage = {
        name: Counter(row.doc_id for row in output_rows)
        for name, output_rows in stage_outputs.items()
    }
    deduplicated_ids = Counter([None, 5, 7, 7, 8, -10, *range(100, 108), 201])
    assert ids_by_stage["quality_rules"] == deduplicated_ids + Counter([5, 6, 200])
    assert ids_by_stage["near_dedup"] == ids_by_stage["secret_scan"] == deduplicated_ids
    texts = {row.doc_id: row.text for row in stage_outputs["secret_scan"]}
    assert (texts[100], texts[201]) == (
        generate_text(100, 80),
        f"{generate_text(9, 30)} [ASSIGN]",
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage_outputs[name])
        for name in ("secret_scan", "source_mix")
    )
    assert abs(words_after - 1.5 * words_before) <= 2
    decode = load_vocabulary().decode
    assert Counter(
        decode(row.token_ids) for row in stage_outputs["bpe_encoding"]
    ) == Counter(row.text for row in stage_outputs["source_mix"])


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, folder):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert_same_rows(corpus_pipeline.redact_secrets(spark, docs_df, folder), docs_df)
    assert all(
        split_words(row.text)
        for row in corpus_pipeline.mix_sources(spark, docs_df, folder).collect()
    )
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, folder).select(
        "doc_id", F.col("n_tokens") > 0, "round_trip"
    )
    assert_same_rows(
        tokens_df,
        [(doc_id, bool(text), True) for doc_id, text, _ in make_edge_case_rows()],
    )


def test_sample_corpus_runs_end_to_end(spark, small_dir):
    tokens_df = corpus_pipeline.run(spark, small_dir)
    assert tokens_df.select(
        F.bool_and("round_trip"), F.min("n_tokens") > 0
    ).first() == (True, True)


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, small_dir, folder, monkeypatch
):
    stage_calls = []

    def make_limit_stage(limit: int):
        return f"keep_{limit}", lambda spark, docs_df, sf_dir: stage_calls.append(
            limit
        ) or docs_df.limit(limit)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_limit_stage(5)])
    corpus_pipeline.run_with_checkpoints(spark, small_dir, folder)
    corpus_pipeline.STAGES.append(make_limit_stage(3))
    with stopped_before_marker(""), pytest.raises(Stopped):
        corpus_pipeline.run_with_checkpoints(spark, small_dir, folder)
    assert corpus_pipeline.run_with_checkpoints(spark, small_dir, folder).count() == 3
    assert stage_calls == [5, 3, 3]


def test_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
