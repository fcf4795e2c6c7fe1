"""Test secret scanning: base rules against reference regexes, and novelty detection on generated keys and non-secrets.

All credentials in this module are synthetic.
"""

import random
import re
import string
from base64 import b64encode
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.queries import secret_spans
from patronage.llm.secret_scan import (
    BASE_KINDS,
    NoveltyScanner,
    find_common_identifiers,
    find_secrets,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
CONTEXTS = [
    'client = connect(region)\nsigning_key = "{}"\n',
    "Authorization: Bearer {}",
    "db://app:{}@db.example/x",
]
ALPHABETS = [
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    "0123456789ABCDEF",
]
NON_SECRETS = """YOUR_API_KEY_GOES_HERE loadSigningKeyFromStore config.DEFAULT_REGION /var/lib/service/private.pem
xxxxxxxxxxxxxxxxxxxxxxxx replace-with-your-value abcdefghijklmnopqrstuvwxyz0123456789 request.headers.authorization
SessionTokenProviderFactory 2024-01-15T10 internationalization my_application_secret""".split()


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generated_key(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choices(rng.choice(ALPHABETS), k=rng.choice([20, 32, 40, 64, 200]))
    )


def detect_secrets(scanner: NoveltyScanner, text: str) -> list[str]:
    return [text[span.start : span.end] for span in scanner.spans(text)]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *'=: "😀x',
                "ToKen",
                "toKen",
                "api_key",
                "AKIA",
                "A1B2C3D4",
                "0123456789ab",
            ]
        )
    )
)
def test_base_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in NoveltyScanner().spans(text) if span.base
    ] == find_reference_spans(text)


def test_detects_generated_keys_and_ignores_non_secrets():
    scanner = NoveltyScanner()
    keys = list(map(generated_key, range(200)))
    for context in CONTEXTS:
        assert sum(
            detect_secrets(scanner, context.format(key)) == [key] for key in keys
        ) >= 0.98 * len(keys)
        assert [
            name
            for name in NON_SECRETS
            if detect_secrets(scanner, context.format(name))
        ] == []


def test_detects_random_strings_only_in_sensitive_context():
    key = generated_key(1)
    assert (
        detect_secrets(
            NoveltyScanner(), f"the key is lost\npicture {key} {generate_text(0, 20)}"
        )
        == []
    )
    pem_block = f"-----BEGIN PRIVATE KEY-----\n{key}\n{generated_key(2)}\n-----END PRIVATE KEY-----"
    assert detect_secrets(NoveltyScanner(), pem_block) == [
        f"{key}\n{generated_key(2)}\n"
    ]


@pytest.mark.parametrize(
    "opening", [":\n  ", " =\r\n\t'", ": |-\n" + " " * 60, ' = (\n    "', ":\n\n  - "]
)
def test_detects_values_on_lines_after_sensitive_name(opening):
    scanner = NoveltyScanner()
    keys = [b64encode(random.Random(seed).randbytes(30)).decode() for seed in (1, 2, 3)]
    value = opening + "\n  - ".join(keys)
    assert (
        detect_secrets(scanner, f"signing_key{value}\npicture: {generated_key(4)}")
        == keys
    )
    assert detect_secrets(scanner, f"the key is lost\npicture{value}") == []
    assert [
        name
        for name in NON_SECRETS
        if detect_secrets(scanner, f"signing_key{opening}{name}")
    ] == []


@pytest.mark.parametrize("ending", ["-----END RSA PRIVATE KEY-----", ""])
@pytest.mark.parametrize(
    "gap", ["\n  ", "\r\n" + " " * 60, "\\n", "\\\\r\\\\n", '\\n" +\n    "', "\n# "]
)
def test_detects_private_key_as_single_span_in_any_layout(gap, ending):
    lines = re.findall(".{1,64}", b64encode(random.Random(0).randbytes(1204)).decode())
    (secret,) = detect_secrets(
        NoveltyScanner(),
        gap.join(["pem: -----BEGIN RSA PRIVATE KEY-----", *lines, ending]),
    )
    assert gap.join(lines) in secret


def test_pem_markers_are_sensitive_context_but_not_secrets():
    pem_template = "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----"
    key = generated_key(1)
    placeholder = "replace this with your value\n" * 40
    assert detect_secrets(NoveltyScanner(), pem_template.format(placeholder)) == []
    assert detect_secrets(NoveltyScanner(), pem_template.format(placeholder + key)) == [
        key
    ]


def test_ignores_incidental_sensitive_keyword_in_base64_data():
    data = b64encode(random.Random(0).randbytes(60_000)).decode()
    assert "key" in data.lower()
    assert (
        detect_secrets(NoveltyScanner(), f'<img src="data:image/png;base64,{data}">')
        == []
    )
    assert detect_secrets(NoveltyScanner(), f"keystore: {data}") == [data]


def test_ignores_identifiers_seen_in_corpus_or_surrounding_code(spark):
    name = "zqxj_vkwz_jjqxv"
    line = f"key = {name}"
    assert detect_secrets(NoveltyScanner(), line) == [name]
    assert (
        detect_secrets(NoveltyScanner(), f"def zqxj_vkwz(vkwz_jjqxv): ...\n{line}")
        == []
    )
    identifiers = find_common_identifiers(
        make_documents_from_texts(spark, [f"{name}()", f"use {name}, only_once", None]),
        10,
    )
    assert identifiers == (name,)
    assert detect_secrets(NoveltyScanner(identifiers), line) == []


def test_redaction_handles_edge_case_rows(spark):
    sensitive_text = (
        f"😀 token = '{'0a' * 20}' and AKIA{'EXAMPLE0' * 2}\nBearer {generated_key(3)}"
    )
    rows = make_edge_case_rows() + [
        (20, "token" + " " * 100_000, None),
        (21, "key " + "a-" * 50_000, None),
        (None, sensitive_text, None),
    ]
    result_df = find_secrets(with_conflicting_columns(documents(spark, rows)))
    redactions = [
        row.redacted for row in result_df.collect() if row.redacted != row.text
    ]
    assert redactions == ["😀 [ASSIGN]' and [ACCESS]\nBearer [NOVEL]"]
    assert_columns_preserved(result_df, "spans", "redacted")
    assert find_secrets(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, medium_dir):
    texts = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = secret_spans(spark, medium_dir).collect()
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
        assert base_spans or not spans
