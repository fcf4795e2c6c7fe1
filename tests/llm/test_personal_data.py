"""Test PII detection: the base rules against reference regexes, and the classifier on held-out texts.

All names, addresses and numbers in this module are synthetic.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.labelers import BASE_KINDS, find_base_spans
from patronage.llm.personal_data import (
    estimate_accuracies,
    find_personal_data,
    train_span_classifier,
)
from patronage.llm.queries import personal_data_spans
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Each entry is (PII kind, preceding context, value template); # is a placeholder for a digit.
PII_TEMPLATES = [
    ("email", "write to", "kim## [at] example [dot] org"),
    ("ip", "from", "2001:db8::#a#"),
    ("card", "paid with", "4### #### #### ####"),
    ("phone", "call", "0## #######"),
    ("phone", "under", "(2##) 555-01##"),
    ("ssn", "with", "1##-##-####"),
    ("iban", "send to", "DE89 3704 0044 0532 0130 00"),
    ("birth_date", "born on", "19##-0#-1#"),
    ("address", "at", "## Maple Street"),
    ("name", "ask", "Laura Quenby"),
    ("name", "dear Dr.", "Oswin Tarbeck"),
]
NON_PII_TEMPLATES = [
    "order number 4###############",
    "on 20##-0#-1#",
    "Northern Ocean",
    "######## units",
    "at 1#:2#:3#",
]


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def planted(seed: int) -> tuple[str, tuple]:
    rng = random.Random(seed)
    kind, context, value = PII_TEMPLATES[seed % len(PII_TEMPLATES)]
    prefix = f"{generate_text(seed, 9)} {rng.choice(NON_PII_TEMPLATES)} {generate_text(-seed, 9)} {context} "
    text = re.sub(
        "#",
        lambda _: rng.choice("123456789"),
        f"{prefix}{value} {generate_text(seed, 5)}",
    )
    return text, (kind, len(prefix), len(prefix) + len(value))


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._+- (😀", "b@c.d", "1", "0255", "256", "1.2.3", "4111 1111", "1111"]
        )
    )
)
def test_base_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in find_base_spans(text)] == find_reference_spans(text)


def test_held_out_precision_and_recall(spark):
    classifier = train_span_classifier(
        make_documents_from_texts(spark, [planted(seed)[0] for seed in range(600)])
    )
    held_out = dict(map(planted, range(1000, 1330)))
    rows = find_personal_data(
        make_documents_from_texts(spark, held_out), classifier
    ).collect()
    true_positives = sum(
        span[:3] == held_out[row.text] for row in rows for span in row.spans
    )
    assert true_positives / len(rows) >= 0.97
    assert true_positives / sum(len(row.spans) for row in rows) >= 0.97


def test_recovers_known_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.6, 0.85, 0.7, 0.9, 0.75])
    true_labels = rng.choice([-1, 1], (60_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((60_000, 6)) < accuracies, 1, -1)
        * (rng.random((60_000, 6)) < 0.6)
    )
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.015)


def test_redaction_handles_edge_case_rows(spark):
    texts = ["7" * 100_000, "a." * 50_000 + "@", "+1" + " " * 100_000, "1:" * 50_000]
    rows = (
        make_edge_case_rows()
        + [(20, text, None) for text in texts]
        + [(None, "😀 jo@10.0.0.1, +1 (202) 555-0100.", None)]
    )
    result_df = find_personal_data(with_conflicting_columns(documents(spark, rows)))
    redactions = [
        (row.redacted, [span[:3] for span in row.spans])
        for row in result_df.collect()
        if row.redacted != row.text
    ]
    assert redactions == [
        ("😀 [EMAIL], [PHONE].", [("email", 2, 13), ("ip", 5, 13), ("phone", 15, 32)])
    ]
    assert_columns_preserved(result_df, "spans", "redacted")
    assert find_personal_data(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, medium_dir):
    texts = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = personal_data_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, base_sha256, spans in rows:
        base_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        assert base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
        assert not spans or re.search("[0-9@]", texts[doc_id])
