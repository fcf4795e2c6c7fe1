"""Test BPE parity with the tokenizers library and lossless round trips."""

import os
import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from patronage.llm.queries import token_round_trip
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    " ",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|endof",
    "12",
    "the",
]
CHARACTERS = st.characters(exclude_categories=["Cs"])


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_reference_ids(tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(CHARACTERS, max_size=8)).map(
            "".join
        )
    )
)
def test_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string())).to_pylist()
    assert encoded == [encode_reference_ids(library, text) for text in texts]
    assert list(map(vocabulary.decode, encoded)) == texts


def test_encoding_matches_reference_for_all_assigned_characters(vocabulary, library):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"a{char}'s 1{char}'ll" for char in assigned_chars]
    expected = [
        np.array(encoding.ids, "<u4").tobytes()
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, encoded, expected, strict=True)
        if actual_ids != expected_ids
    ] == []


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decoding_matches_reference_for_arbitrary_ids(vocabulary, library, ids):
    assert vocabulary.decode(np.array(ids, "<u4").tobytes()) == library.decode(
        ids, skip_special_tokens=False
    )


@settings(deadline=None)
@given(st.text("aeinsté", min_size=1, max_size=64))
def test_scan_merge_matches_heap_merge(vocabulary, word):
    scan_ids = np.frombuffer(vocabulary.encode(pa.array([word]))[0].as_py(), "<u4")
    assert scan_ids.tolist() == vocabulary.merge_by_heap(word.encode())


def test_handles_edge_case_rows_and_conflicting_columns(spark, vocabulary, library):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    decoded_df = decode_tokens(encode_texts(df, vocabulary), vocabulary)
    assert get_executed_plan(decoded_df).count("[encode(") == 1
    rows = decoded_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        ids = encode_reference_ids(library, row.text)
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids) // 4,
            row.text or "",
        )
    assert_columns_preserved(decoded_df, "token_ids")


def test_sample_corpus_matches_reference(spark, small_dir, library):
    expected = set()
    for doc_id, text in (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        ids = encode_reference_ids(library, text)
        expected.add(
            (
                doc_id,
                len(ids) // 4,
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert set(map(tuple, token_round_trip(spark, small_dir).collect())) == expected


def test_empty_input_null_ids_and_unsupported_vocabulary(spark, vocabulary):
    assert encode_texts(documents(spark, []), vocabulary).collect() == []
    assert (
        decode_tokens(documents(spark, [(None,)], "token_ids binary"), vocabulary)
        .first()
        .decoded
        == ""
    )
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
