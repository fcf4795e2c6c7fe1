"""Round-trip audit of formatted conversations, to verify that turns are unchanged and loss spans are correct."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.llm.chat import (
    assemble_segments,
    flatten_turns,
    parse_turns,
    text_to_parts,
    unescape,
)
from patronage.session import ship_to_executors

ship_to_executors(__name__)

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 4096


def audit_conversations(turns_df: DataFrame) -> DataFrame:
    """Format plain ``text`` turns, parse the output, and return counts and checksums per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Nulls and duplicates are handled as in
    ``format_conversations``.

    Partial digests can't be merged, so a single task streams each conversation segment by segment.
    Repartitioning by conversation first lets assembly and parsing share one shuffle.
    """
    segments_df = assemble_segments(
        flatten_turns(turns_df, text_to_parts("text")).repartition("conv_id")
    )
    # The window also guarantees that a conversation's segments are contiguous and sorted.
    running_chars = F.sum(F.char_length("formatted")).over(
        Window.partitionBy("conv_id").orderBy("section", "segment")
    )
    ordered_df = segments_df.select(
        "conv_id", "formatted", "loss_spans", running_chars.alias("chars_so_far")
    )
    return ordered_df.mapInArrow(_audit_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    rows = (
        _compute_digests(*conversation)
        for conversation in groupby(segments, key=itemgetter("conv_id"))
    )
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch_rows)), schema=_DIGEST_SCHEMA)


def _compute_digests(conv_id: int | None, segments: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        formatted = segment["formatted"]
        turns = parse_turns(formatted)
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]])
            for span in segment["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars = segment["chars_so_far"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
