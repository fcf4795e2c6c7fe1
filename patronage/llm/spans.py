"""Utilities for reporting, counting and redacting the text spans found by a scanner."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import make_batch_udf
from patronage.llm.columns import (
    restore_columns,
    set_aside,
    text_or_empty,
    resolve_name_collisions,
    select_output_columns,
)
from patronage.session import ship_to_executors

ship_to_executors(__name__)

_SCAN_RESULT_SCHEMA = "spans array<struct<kind: string, start: int, end: int, base: boolean>>, redacted string"


class Span(NamedTuple):
    """The half-open code point range ``[start, end)``. ``base`` marks spans found by a fixed rule."""

    kind: str
    start: int
    end: int
    base: bool


def with_spans(documents: DataFrame, find_spans) -> DataFrame:
    """Add the ``spans`` returned by ``find_spans`` for each text, and the ``redacted`` text.

    Only texts with a span are serialized back from Python. The rest, including nulls, are unchanged.
    """

    def scan_text(text: str) -> tuple[list[Span], str | None]:
        spans = find_spans(text)
        return spans, redact(text, spans) if spans else None

    (result_col,) = resolve_name_collisions(documents, "found")
    scanned = documents.withColumn(
        result_col,
        make_batch_udf(documents.sparkSession, scan_text, _SCAN_RESULT_SCHEMA)(
            text_or_empty("text")
        ),
    )
    redacted = F.coalesce(F.col(result_col)["redacted"], "text")
    return select_output_columns(
        scanned, documents, spans=F.col(result_col)["spans"], redacted=redacted
    )


def redact_documents(
    documents: DataFrame, scan: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Redact each text using a scan such as ``find_secrets``, preserving the input rows and columns."""
    return restore_columns(scan(set_aside(documents)), "redacted")


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans are merged."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def add_uncovered_spans(
    existing: list[Span], candidates: Iterable[Span], text_length: int
) -> list[Span]:
    """Return the existing spans plus each candidate, in order, that isn't already fully covered."""
    spans = list(existing)
    covered = bytearray(text_length)
    for index, span in enumerate([*existing, *candidates]):
        if index >= len(existing) and covered.find(0, span.start, span.end) >= 0:
            spans.append(span)
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def build_span_report(scanned: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    """Report each document's base span counts by kind, a digest of its base spans, and all spans as text."""
    base_spans = F.filter("spans", lambda span: span["base"])
    counts = [_count_spans(base_spans, kind).alias(f"n_{kind}") for kind in base_kinds]
    digest = F.sha2(_format_spans(base_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *counts, digest, _format_spans(F.col("spans")).alias("spans")
    )


def _count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
