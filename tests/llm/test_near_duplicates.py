"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from patronage.llm import near_duplicates
from patronage.llm.components import find_connected_components
from patronage.llm.minhash import MinHash
from patronage.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def brute_force_near_duplicates(texts: list[str], shingle_size: int) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        for words in tokenized
    ]
    pairs = combinations(range(len(texts)), 2)
    labels = label_connected_components(
        len(texts),
        [
            (a, b)
            for a, b in pairs
            if 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def perturb_text(text: str, seed: int, num_changes: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


@pytest.mark.parametrize("length", [2, 5])
def test_clusters_near_similarity_threshold_match_brute_force(spark, length):
    texts = [perturb_text(generate_text(n % 12, 150), n, n % 11) for n in range(240)]
    chain_words = generate_text(99, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    result_df = group_near_duplicates(
        make_documents_from_texts(spark, texts), MinHash(shingle_words=length)
    )
    assert_same_rows(result_df, brute_force_near_duplicates(texts, length))


def test_finds_pairs_that_only_share_large_buckets(spark, monkeypatch):
    """With one hash per band, a shared passage creates large buckets where near duplicates don't match the pivot."""
    monkeypatch.setattr(near_duplicates, "_BLOCK_MEMBERS", 8)
    passage = generate_text(0, 200)
    texts = [f"{passage} {generate_text(1 + n // 2, 34)} twin{n}" for n in range(60)]
    texts += [f"{passage} {generate_text(100, 34)} copy{n}" for n in range(30)]
    result_df = group_near_duplicates(
        make_documents_from_texts(spark, texts), MinHash(2, bands=4, band_length=1)
    )
    assert_same_rows(result_df, brute_force_near_duplicates(texts, 2))


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    texts = [
        "a b c d e f",
        "A  b\tc\nd E",
        "g h i j k",
        "g h i j",
        "One",
        "one",
        "Ä",
        "ä",
        "a b",
    ]
    rows = (
        group_near_duplicates(make_documents_from_texts(spark, texts), MinHash(2))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 4, 6, 7, 8]
    assert [row.n_shingles for row in rows] == [5, 4, 4, 3, 1, 1, 1, 1, 1]


def test_handles_edge_case_rows(spark):
    result_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    expected = [
        (doc_id, 5 if doc_id == 6 else doc_id, doc_id != 6)
        for doc_id, _, _ in make_edge_case_rows()
    ]
    assert_same_rows(result_df.drop("n_shingles"), expected)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(3, 30), "web"),
        (7, generate_text(4, 30).upper(), "web"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([1, 2, 3, None, None, 5, 7, 7, 8, 9, -10])
    )
    assert_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize(("shared", "own"), [(0, 50), (100, 50), (8, 1), (800, 100)])
def test_jaccard_estimates_are_unbiased_and_within_margin(bits, shared, own):
    minhash = MinHash(1, bits=bits)
    similarity = shared / (shared + 2 * own)

    def compute_signatures(side: str):
        texts = (
            " ".join(f"{n}-{w}{side * (w >= shared)}" for w in range(shared + own))
            for n in range(200)
        )
        return minhash.unpack([minhash.sketch(text.encode())[1] for text in texts])

    estimates = minhash.estimate(compute_signatures("l"), compute_signatures("r"))
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.015)
    assert similarity < 0.8 or estimates.min() >= minhash.lowest_estimate


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 199)), (500, 500)]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)]
    expected = [
        (node, root)
        for node, root in enumerate(label_connected_components(501, edges))
        if node != root
    ]
    assert_same_rows(
        find_connected_components(documents(spark, edges, "left long, right long")),
        expected,
    )
