"""Test source mixing: targets match exact fractions and budgets are met to the nearest word."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from patronage.frames import create_small_dataframe
from patronage.llm.columns import word_count
from patronage.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    assign_cyclic_weights,
)
from patronage.llm.queries import source_mix
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def compute_expected_allocation(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_exact_mix(rows) -> None:
    sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += bool(row.size and row.taken % row.size)
    targets = compute_expected_allocation(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        epochs = sampled_words[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(truncated_docs.values()) <= 1


def build_mix_plan(df, config=MixConfig()):
    return plan_mix(
        df, assign_cyclic_weights(df, (3, 1, 2)), word_count("text"), config
    )


def test_sample_corpus_meets_every_budget(spark, medium_dir):
    rows = source_mix(spark, medium_dir).collect()
    texts = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert_exact_mix(rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result_df = build_mix_plan(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    rows = result_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(row.size == len(split_words(row.text)) for row in rows)
    assert_exact_mix(rows)
    assert_columns_preserved(result_df, "size", "taken")


def test_sampling_depends_on_seed_not_partitioning(spark):
    df = documents(
        spark,
        [
            (n, generate_text(n, 5 + n % 9), "hot" if n % 3 else f"s{n % 4}")
            for n in range(300)
        ],
    )

    def collect_sample(input_df, seed):
        return sorted(
            build_mix_plan(input_df, MixConfig(scale=0.5, seed=seed))
            .select("doc_id", "taken")
            .collect()
        )

    assert (
        collect_sample(df.repartition(7), 0)
        == collect_sample(df, 0)
        != collect_sample(df, 1)
    )


def test_skips_sources_without_positive_weight_and_caps_epochs(spark):
    df = documents(
        spark, [(n, generate_text(n, 10), source) for n, source in enumerate("abcd")]
    )
    weights_df = create_small_dataframe(
        spark,
        [("a", 1.0), ("b", None), ("c", -1.0), ("z", 9.0)],
        "source string, weight double",
    )
    result_df = plan_mix(df, weights_df, word_count("text")).select("source", "taken")
    assert dict(result_df.collect()) == {"a": 20, "b": 0, "c": 0, "d": 0}


def test_mixed_documents_match_planned_word_counts(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mixed_df = mix_documents(df, assign_cyclic_weights(df, (3, 1, 2)))
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in make_edge_case_rows():
        sizes[source] += len(split_words(text))
    for row in mixed_df.collect():
        sampled_words[row.source] += len(split_words(row.text))
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in make_edge_case_rows()
        )
        assert row.epoch in (0, 1)
    assert all(
        abs(sampled_words[source] - target) <= 0.5
        for source, target in compute_expected_allocation(sizes).items()
    )
    assert_columns_preserved(mixed_df, "epoch")


def test_empty_input_and_invalid_config(spark):
    assert build_mix_plan(documents(spark, [])).collect() == []
    assert (
        build_mix_plan(documents(spark, [(1, None, "a")]))
        .select(F.sum("taken"))
        .first()[0]
        == 0
    )
    with pytest.raises(ValueError):
        MixConfig(most_epochs=0)
