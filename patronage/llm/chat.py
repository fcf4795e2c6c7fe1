"""Format multimodal conversations whose turns contain text, images, audio and documents.

A turn is serialized as ``<turn>``, its role, ``<content>``, its parts in order, and ``</turn>`` plus a
newline. Attachments use the placeholders ``<image>``, ``<audio>`` and ``<document>``. If a text or
role contains one of these control tags, its ``<`` is escaped as ``&lt;``, and an ``&`` that could be mistaken
for an escape sequence becomes ``&amp;``. Nothing else is escaped, so code and markup stay readable.
"""

import math
import re
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import make_batch_udf
from patronage.llm.columns import text_or_empty
from patronage.llm.prefix_sums import sum_before
from patronage.session import ship_to_executors

ship_to_executors(__name__)

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
_FLAT_TURN_SCHEMA = """text string, length long, loss array<struct<start: long, end: long>>,
    attached array<struct<type: string, uri: string, start: long, tokens: long>>"""
_SECTION_KEYS = ("conv_id", "section")
_SEGMENT_KEYS = (*_SECTION_KEYS, "segment")
_TURN_ORDER = ("turn", "role", "flat")
_CONTROL_TAG_PATTERN = re.compile("<(?=(?:/?turn|content|image|audio|document)>)")
_ESCAPE_PREFIX_PATTERN = re.compile("&(?=lt;|amp;)")
_TURN_PATTERN = re.compile("<turn>(.*?)<content>(.*?)</turn>\n", re.DOTALL)


@dataclass(frozen=True)
class ChatFormat:
    """Settings for the role to compute loss on, attachment token counts and conversation splitting.

    An attachment with a missing or non-positive size counts as ``unknown_tokens``. Conversations are split
    into sections of ``section_turns`` turn numbers, then into segments of about ``segment_chars`` characters.
    """

    learned_role: str = "assistant"
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 512
    unknown_tokens: int = 256
    section_turns: int = 1024
    segment_chars: int = 2**22


class PartVisitor:
    """Serialize turns into a single string, dispatching on each part's type."""

    def __init__(self, chat_format: ChatFormat):
        self.format = chat_format
        self.pieces: list[str] = []
        self.length = 0
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[dict] = []

    def visit_turn(self, role: str, parts: list[dict]) -> None:
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._write(f"<turn>{escape(role)}<content>")
        for handler, group in groupby(
            filter(None, parts), key=lambda part: handlers.get(part["type"])
        ):
            if handler is None:
                # Escape adjacent text parts together because a control tag may span them.
                self.visit_text(
                    "".join(part["text"] or "" for part in group),
                    role == self.format.learned_role,
                )
            else:
                for part in group:
                    handler(part)
        self._write("</turn>\n")

    def visit_text(self, text: str, include_in_loss: bool) -> None:
        start = self.length
        self._write(escape(text))
        if include_in_loss and text:
            self.loss_spans.append((start, self.length))

    def visit_image(self, part: dict) -> None:
        patches_per_side = (
            _get_part_size(part, side) / self.format.patch_pixels
            for side in ("width", "height")
        )
        self._attach(part, math.prod(map(math.ceil, patches_per_side)))

    def visit_audio(self, part: dict) -> None:
        self._attach(
            part,
            math.ceil(_get_part_size(part, "seconds") * self.format.tokens_per_second),
        )

    def visit_document(self, part: dict) -> None:
        self._attach(part, _get_part_size(part, "pages") * self.format.tokens_per_page)

    def _attach(self, part: dict, num_tokens: int) -> None:
        reference = {"type": part["type"], "uri": part.get("uri"), "start": self.length}
        self.attachments.append(
            reference | {"tokens": num_tokens or self.format.unknown_tokens}
        )
        self._write(f"<{part['type']}>")

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def text_to_parts(text: Column | str) -> Column:
    """Wrap a plain text column in a single-element parts array."""
    return F.array(
        F.struct(F.lit("text").alias("type"), text_or_empty(text).alias("text"))
    )


def format_conversations(
    turns_df: DataFrame, parts: Column, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Format turns into one row per ``conv_id``, ``section`` and ``segment``.

    The input needs ``conv_id``, ``turn`` and ``role`` columns. ``parts`` is an array of ``PART_TYPE``,
    in which only ``type`` and ``text`` are required. The output contains the ``formatted`` text,
    ``n_turns``, ``loss_spans`` (code point offsets), ``attachments`` (references, offsets and token
    counts) and ``attachment_tokens``. A typical conversation produces one row. A very long one is
    distributed across tasks by section and split into bounded-size rows by segment; concatenating
    those rows in order gives the full text.

    Null roles, texts and parts are treated as empty, and parts of unknown type as text. Rows with
    duplicate turn numbers are all kept, ordered by role and content; null turn numbers sort last. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored. Empty input returns no rows.
    """
    return assemble_segments(flatten_turns(turns_df, parts, chat_format), chat_format)


def flatten_turns(
    turns_df: DataFrame, parts: Column, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Format each turn independently, without a shuffle. This is the first step of ``format_conversations``."""

    def flatten_turn(role: str, turn_parts: list[dict] | None) -> tuple:
        visitor = PartVisitor(chat_format)
        visitor.visit_turn(role, turn_parts or [])
        return (
            "".join(visitor.pieces),
            visitor.length,
            visitor.loss_spans,
            visitor.attachments,
        )

    role = text_or_empty("role")
    section = F.coalesce(
        F.floor(F.col("turn") / chat_format.section_turns), F.lit(2**63 - 1)
    )
    flat_turn = make_batch_udf(turns_df.sparkSession, flatten_turn, _FLAT_TURN_SCHEMA)(
        role, parts
    )
    return turns_df.select(
        "conv_id",
        section.alias("section"),
        "turn",
        role.alias("role"),
        flat_turn.alias("flat"),
    )


def assemble_segments(
    flattened_df: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Concatenate each segment's turns in order, making span and attachment offsets relative to the segment."""
    segment = F.floor(
        sum_before("flat.length", _SECTION_KEYS, _TURN_ORDER)
        / chat_format.segment_chars
    )
    turns_df = flattened_df.withColumn("segment", segment)
    turns_df = turns_df.withColumn(
        "offset", sum_before("flat.length", _SEGMENT_KEYS, _TURN_ORDER)
    )
    offset = F.col("offset")
    loss = F.transform(
        "flat.loss",
        lambda span: _shift_offset(_shift_offset(span, "start", offset), "end", offset),
    )
    turn_attachments = F.transform(
        "flat.attached", lambda attachment: _shift_offset(attachment, "start", offset)
    )
    turn = F.struct(
        offset, "flat.text", loss.alias("loss"), turn_attachments.alias("attached")
    )
    attachments = F.flatten("turns.attached")
    total_tokens = F.aggregate(
        attachments, F.lit(0).cast("long"), lambda acc, x: acc + x["tokens"]
    )
    segments_df = turns_df.groupBy(*_SEGMENT_KEYS).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return segments_df.select(
        *_SEGMENT_KEYS,
        F.array_join("turns.text", "").alias("formatted"),
        F.size("turns").cast("long").alias("n_turns"),
        F.flatten("turns.loss").alias("loss_spans"),
        attachments.alias("attachments"),
        total_tokens.alias("attachment_tokens"),
    )


def escape(text: str) -> str:
    return _CONTROL_TAG_PATTERN.sub("&lt;", _ESCAPE_PREFIX_PATTERN.sub("&amp;", text))


def unescape(text: str) -> str:
    return text.replace("&lt;", "<").replace("&amp;", "&")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into ``(role, content)`` pairs, leaving attachments as placeholders."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted)
    ]


def _get_part_size(part: dict, field: str) -> float:
    """Return the given size field of a part, or 0 if it is missing or out of range."""
    size = part.get(field) or 0
    return size if 0 < size < 2**31 else 0


def _shift_offset(struct_col: Column, field: str, offset: Column) -> Column:
    return struct_col.withField(field, struct_col[field] + offset)
