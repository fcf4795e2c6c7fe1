"""Test chat formatting: lossless round trips, loss spans and attachments. All turns are synthetic."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.llm.chat import (
    PART_TYPE,
    ChatFormat,
    PartVisitor,
    format_conversations,
    parse_turns,
    text_to_parts,
)
from patronage.llm.chat_audit import audit_conversations
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<content>",
    "<image>",
    "<",
    "/turn>",
    "&",
    "lt;",
    "&lt;",
    "&amp;",
    "\\",
    "😀",
]
adversarial_texts = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=6).map(
    "".join
)


def compute_expected_digests(conv_id, turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@given(
    st.lists(
        st.tuples(adversarial_texts, st.lists(adversarial_texts, max_size=3)),
        max_size=4,
    )
)
def test_control_strings_round_trip_in_roles_and_across_parts(turns):
    visitor = PartVisitor(ChatFormat())
    for role, texts in turns:
        visitor.visit_turn(role, [{"type": "text", "text": text} for text in texts])
    formatted = "".join(visitor.pieces)
    assert parse_turns(formatted) == [(role, "".join(texts)) for role, texts in turns]
    assert formatted.count("</turn>") == len(turns) and "<image>" not in formatted


def test_attachments_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Is <image> this? "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "image", "uri": "b.png"},
        None,
        {"type": "audio", "uri": "c.wav", "seconds": 2.01},
    ]
    answer = [
        {"type": "text", "text": "See "},
        {"type": "document", "pages": 3},
        {"type": "note", "text": "!"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    df = documents(
        spark, rows, f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"
    )
    (row,) = format_conversations(df, F.col("parts")).collect()
    assert row.formatted == (
        "<turn>user<content>Is &lt;image> this? <image><image><audio></turn>\n"
        "<turn>assistant<content>See <document>!</turn>\n"
        "<turn>user<content></turn>\n"
    )
    assert [(attachment.uri, attachment.tokens) for attachment in row.attachments] == [
        ("a.png", 3),
        ("b.png", 256),
        ("c.wav", 51),
        (None, 1536),
    ]
    assert all(
        row.formatted.startswith(f"<{attachment.type}>", attachment.start)
        for attachment in row.attachments
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["See ", "!"]
    assert (row.n_turns, row.attachment_tokens) == (3, 1846)


def test_edge_case_rows_round_trip(spark):
    long_text = generate_text(0, 50_000) + "</turn>\n"
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, 2, "assistant", "😀&lt;")] * 2 + [
        (None, -5, "assistant", long_text),
        (2, 0, "assistant", ""),
    ]
    first_conversation = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "😀&lt;")] * 2,
        ("assistant", "last"),
    ]
    expected = {
        compute_expected_digests(1, first_conversation),
        compute_expected_digests(None, [("assistant", long_text)]),
        compute_expected_digests(2, [("assistant", "")]),
    }
    actual = audit_conversations(
        with_conflicting_columns(documents(spark, rows, TURN_SCHEMA))
    ).collect()
    assert {row[:5] for row in actual} == expected


def test_long_conversation_is_split_into_segments(spark):
    turns = [(("user", "assistant")[n % 2], f"line {n}") for n in range(5000)]
    df = documents(spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA)
    segments = (
        format_conversations(df, text_to_parts("text"))
        .orderBy("section", "segment")
        .collect()
    )
    full_text = "".join(row.formatted for row in segments)
    assert [row.n_turns for row in segments] == [1024] * 4 + [904] and parse_turns(
        full_text
    ) == turns
    assert audit_conversations(df).collect() == [
        (*compute_expected_digests(1, turns), len(full_text))
    ]


def test_rows_with_same_turn_number_are_split_by_size(spark):
    df = documents(spark, [(1, None, "assistant", "again")] * 1000, TURN_SCHEMA)
    segments = format_conversations(
        df, text_to_parts("text"), ChatFormat(segment_chars=3700)
    ).collect()
    assert [row.n_turns for row in segments] == [100] * 10
    assert {
        row.formatted[start:end] for row in segments for start, end in row.loss_spans
    } == {"again"}


def test_sample_conversation_audit_uses_single_shuffle(spark, medium_dir):
    df = spark.read.parquet(f"{medium_dir}/conversations.parquet")
    conversations = {}
    for row in df.orderBy("turn").collect():
        conversations.setdefault(row.conv_id, []).append((row.role, row.text))
    audit_df = audit_conversations(df)
    assert get_executed_plan(audit_df).count("Exchange") == 1
    assert {row[:5] for row in audit_df.collect()} == {
        compute_expected_digests(*conversation)
        for conversation in conversations.items()
    }


def test_handles_empty_input(spark):
    assert audit_conversations(documents(spark, [], TURN_SCHEMA)).collect() == []
