"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training jobs
memory-map. Unpack them with ``numpy.frombuffer(token_ids, "<u4")``.
"""

import heapq
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import make_batch_udf, limit_arrow_batch_size
from patronage.llm.columns import (
    text_or_empty,
    resolve_name_collisions,
    select_output_columns,
)
from patronage.llm.word_splitting import WordSplitter, library_splitter
from patronage.session import ship_to_executors

ship_to_executors(__name__)

_DEFAULT_VOCAB_FILE = "byte_bpe_50k.json"
_ID_BYTES = 4
_NO_MERGE_RANK = 2**29
_MAX_LINEAR_SCAN_LENGTH = 128


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary that maps token ids to bytes, id pairs to merge ranks, and ranks to merged ids."""

    token_bytes: list[bytes]
    byte_ids: np.ndarray
    ranks: dict[tuple[int, int], int]
    merged_ids: np.ndarray
    special_ids: dict[str, int]
    splitter: WordSplitter

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Special token strings map to their special ids.

        Words are deduplicated within the batch, so each is encoded only once.
        """
        split_words = self.splitter.for_batch(texts)
        words = pa.array(
            (self._words(text, split_words) for text in texts.to_pylist()),
            pa.list_(pa.string()),
        )
        dict_array = words.flatten().dictionary_encode()
        packed_ids = self._encode_words(dict_array.dictionary).take(dict_array.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, packed_ids), b"")

    def decode(self, packed_ids: bytes | None) -> str:
        """Decode packed token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        packed_ids = packed_ids or b""
        ids = np.frombuffer(packed_ids, "<u4", len(packed_ids) // _ID_BYTES)
        return b"".join(self._tokens[ids[ids < len(self._tokens)]].tolist()).decode(
            errors="replace"
        )

    def merge_by_scanning(
        self, words: pa.Array, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges by linear scan, yielding groups of word indices with one row of ids per word.

        Words with the same token count share one contiguous array, with a parallel array of pair
        ranks. Each step merges the leftmost lowest-ranked pair in every row and recomputes the ranks
        of the two adjacent pairs. The rows are then one token shorter, and words of that length are
        appended. Words whose entry in ``lengths`` is 0 are skipped.
        """
        max_length = lengths.max(initial=0)
        word_idx, ids, ranks = np.empty(0, int), *np.empty((2, 0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_idx = np.flatnonzero(lengths == width)
            buffer = words.take(new_idx).cast(pa.binary(width)).buffers()[1] or b""
            new_bytes = np.frombuffer(buffer, np.uint8, len(new_idx) * width).reshape(
                -1, width
            )
            new_ranks = np.full(new_bytes.shape, _NO_MERGE_RANK, np.int32)
            new_ranks[:, :-1] = self._byte_ranks[new_bytes[:, :-1], new_bytes[:, 1:]]
            word_idx = np.r_[word_idx, new_idx]
            ids = np.r_[ids, self.byte_ids[new_bytes]]
            ranks = np.r_[ranks, new_ranks]

            can_merge = ranks.min(axis=1) < _NO_MERGE_RANK
            yield word_idx[~can_merge], ids[~can_merge]
            word_idx, (ids, ranks) = word_idx[can_merge], self._merge_once(
                ids[can_merge], ranks[can_merge]
            )

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost lowest-ranked pair in each row.

        ``ranks[:, i]`` is the rank of the pair starting at token ``i``, so the last column never merges.
        """
        (n_rows, width), merge_pos = ids.shape, ranks.argmin(axis=1)
        rows = np.arange(n_rows)
        ids[rows, merge_pos] = self.merged_ids[ranks[rows, merge_pos]]
        ranks[rows, merge_pos] = _NO_MERGE_RANK
        keep_mask = np.arange(width) != merge_pos[:, None] + 1
        ids, ranks = (
            array[keep_mask].reshape(n_rows, width - 1) for array in (ids, ranks)
        )
        for pair_pos in (merge_pos - 1, merge_pos):
            valid_rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
            left = pair_pos[valid_rows]
            ranks[valid_rows, left] = self._ranks_of(
                ids[valid_rows, left], ids[valid_rows, left + 1]
            )
        return ids, ranks

    def merge_by_heap(self, word: bytes) -> list[int]:
        """Merge a long word in the same order as ``merge_by_scanning``, using a heap to avoid quadratic time."""
        ids = [None, *self.byte_ids[list(word)].tolist(), None]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (self.ranks[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in self.ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if self.ranks.get((ids[pos], ids[next_pos[pos]])) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = self.merged_ids.item(rank), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (pair := (ids[left], ids[next_pos[left]])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], left))
        return [token_id for token_id in ids if token_id is not None]

    def _words(self, text: str, split_words: Callable[[str], list[str]]) -> list[str]:
        words = []
        for index, chunk in enumerate(self._split_at_special(text)):
            words += [chunk] if index % 2 else split_words(chunk)
        return words

    def _encode_words(self, words: pa.Array) -> pa.Array:
        lengths = pc.binary_length(words).to_numpy()
        is_special = np.asarray(
            pc.is_in(words, pa.array(list(self.special_ids), pa.string()))
        )
        needs_fallback = is_special | (lengths > _MAX_LINEAR_SCAN_LENGTH)
        positions = [np.flatnonzero(needs_fallback)]
        packed_ids = [
            pa.array(
                map(self._encode_apart, words.filter(needs_fallback).to_pylist()),
                pa.binary(),
            )
        ]
        for word_idx, ids in self.merge_by_scanning(
            words, np.where(needs_fallback, 0, lengths)
        ):
            positions.append(word_idx)
            row_type = pa.binary(_ID_BYTES * ids.shape[1])
            buffer = pa.py_buffer(ids.astype("<u4").tobytes())
            packed_ids.append(
                pa.Array.from_buffers(row_type, len(word_idx), [None, buffer]).cast(
                    pa.binary()
                )
            )
        return pa.concat_arrays(packed_ids).take(np.argsort(np.concatenate(positions)))

    def _encode_apart(self, word: str) -> bytes:
        ids = (
            [self.special_ids[word]]
            if word in self.special_ids
            else self.merge_by_heap(word.encode())
        )
        return np.array(ids, "<u4").tobytes()

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self._sorted_pairs
        lookup_keys = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
        return np.where(
            keys[positions] == lookup_keys, ranks[positions], _NO_MERGE_RANK
        )

    @cached_property
    def _sorted_pairs(self) -> np.ndarray:
        return np.array(
            sorted(
                (left << 32 | right, rank) for (left, right), rank in self.ranks.items()
            )
        ).T.copy()

    @cached_property
    def _byte_ranks(self) -> np.ndarray:
        return self._ranks_of(self.byte_ids[:, None], self.byte_ids)

    @cached_property
    def _split_at_special(self) -> Callable[[str], list[str]]:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ).split

    @cached_property
    def _tokens(self) -> np.ndarray:
        return np.array(self.token_bytes, object)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE vocabulary in ``tokenizers`` JSON format, by default from ``$TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a vocabulary file, or set TOKENIZER_DIR.")
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCAB_FILE)
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary.")
    vocab = config["model"]["vocab"]
    byte_to_char = _bytes_to_unicode()
    char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        id_: bytes(map(char_to_byte.get, token))
        for token, id_ in vocab.items()
        if token not in special_ids
    }
    id_to_bytes |= {id_: token.encode() for token, id_ in special_ids.items()}
    return Vocabulary(
        token_bytes=[id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
        byte_ids=np.array([vocab[char] for char in byte_to_char], np.int32),
        ranks={
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        merged_ids=np.array([vocab[left + right] for left, right in merges], np.int32),
        special_ids=special_ids,
        splitter=library_splitter(),
    )


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` without truncation, adding packed ``token_ids`` and their count ``n_tokens``.

    Null text is treated as empty and has no tokens. Rows are encoded independently, without a shuffle,
    so duplicate rows are preserved and empty input returns no rows.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts)

    limit_arrow_batch_size(documents.sparkSession)
    (ids_col,) = resolve_name_collisions(documents, "ids")
    # Mark the UDF nondeterministic so Spark doesn't inline it into each downstream UDF that reads its result.
    encoded_df = documents.withColumn(
        ids_col, encode.asNondeterministic()(text_or_empty("text"))
    )
    token_count = (F.octet_length(ids_col) / _ID_BYTES).cast("long")
    return select_output_columns(
        encoded_df, documents, token_ids=F.col(ids_col), n_tokens=token_count
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column. Null ids decode to an empty string."""
    decode = make_batch_udf(encoded_df.sparkSession, vocabulary.decode, "string")
    return select_output_columns(encoded_df, encoded_df, decoded=decode("token_ids"))


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a code point from U+0100 up."""
    placeholders = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(placeholders)
        for c in map(chr, range(256))
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
