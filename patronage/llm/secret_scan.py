"""Credential detection using fixed patterns and incompressible strings in sensitive contexts.

A string's novelty is the number of bytes it adds to the zstandard-compressed size of the
surrounding text, using a compression dictionary of identifiers. Names, paths and placeholders
mostly match that dictionary or the surrounding code and compress well. A generated key does not.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.spans import Span, add_uncovered_spans, with_spans
from patronage.session import ship_to_executors

ship_to_executors(__name__)

BASE_KINDS = ("assign", "access", "hex")
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_RUN_PATTERN = re.compile("[0-9a-f]{24,}")

# Credential keywords, the password position in a URL, and well-known token prefixes.
_SENSITIVE_NAME_PATTERN = re.compile(
    r"key|secret|token|passw|passphrase|pwd|credential|authoriz|bearer|signature"
    r"|(?<![a-z])(?:pass|auth|salt|dsn|session|cookie)(?![a-z])|://[^\s:/@]{1,64}:"
    r"|(?<![a-z0-9])(?:gh[opsu]_|glpat-|xox[abps]-|[sr]k[_-]|eyj|aiza)"
)
_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9+/_][A-Za-z0-9+/_.~!#$%^&*-]{10,}[A-Za-z0-9+/_]={0,2}"
)
_PLAIN_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9][0-9./_T-]*")
_CAPITALISED_PATTERN = re.compile("[A-Z][a-z]{2}|(?<![A-Za-z])[A-Z]++(?![a-z])")
_CHUNK_LENGTH = 48
# Match a key up to its END line. If there is none, match base64 lines, which may be quoted, commented or escaped.
_PRIVATE_KEY_PATTERN = re.compile(
    r"""-----BEGIN\ [A-Z0-9 ]{0,20}PRIVATE\ KEY(?:\ BLOCK)?-----(?:[\s"'\#>*]|\\++[nrt])*+
        ( (?:[^-]++|-(?!----))*+(?=-----END)
        | (?:[A-Za-z0-9+/=]++|\\++/|[ \t"',+]*+(?:\\*+[\r\n]|\\++[nr])(?:[\s"'\#>*]|\\++[nrt])*+)++ )""",
    re.VERBOSE,
)
_KEY_FORMATTING_PATTERN = re.compile(r"\\++[nrt]?|[^A-Za-z0-9+/=]")
# An assignment whose value starts on a later line, and the separators between strings in a wrapped value or list.
_MULTILINE_ASSIGNMENT_PATTERN = re.compile(r"""[:=][ \t"'`|>+(\[{\\-]*+[\r\n]\s*+""")
_STRING_SEPARATOR_PATTERN = re.compile(r"""(?:[\s"',+-]|\\++[nrt]?)*+""")
_COMPOUND_IDENTIFIER_PATTERN = (
    r"\b[A-Za-z][a-z]{1,15}+(?:_[a-z]{2,15}+|[A-Z][a-z]{2,15}+){1,5}+\b"
)

# Words commonly used in the identifiers, paths and placeholders of configuration code.
_COMMON_WORDS = """
access account address admin algorithm api application authentication authorization backend base bucket
builder cache callback certificate change client config configuration connection context controller create
credentials current database default description development directory dummy enabled encoded encryption
endpoint environment error example expiration factory field file format from function generate get goes
handler hash header here host identifier index input insert instance internal key length load local
location manager message method name number object options output parameter password path placeholder
policy private production project property provider public read redacted refresh region replace request
required resource response result sample secret security server service session settings signing source
storage store string system target temporary test timeout token type update user username validate value
variable version your
""".split()
# Character sequences commonly typed as placeholder values.
_PLACEHOLDER_SEQUENCES = "abcdefghijklmnopqrstuvwxyz 01234567890"


@dataclass(frozen=True)
class NoveltyScanner:
    """Detects strings with a novelty of at least ``fewest_bytes`` in total and ``least_novelty`` per character.

    A string is a candidate if it isn't a plain word or number, and a sensitive keyword occurs on its
    line within ``reach`` characters of its start. The limit avoids chance keyword matches deep inside
    encoded data such as inline images. A keyword on a line ending in ``:`` or ``=`` also applies to the
    next line and to the strings that directly follow. A private key is scored as a whole, with its
    formatting stripped; if it isn't flagged, each string in it is a candidate. Strings are scored
    against ``context`` characters on each side.
    """

    identifiers: tuple[str, ...] = ()
    least_novelty: float = 0.78
    fewest_bytes: int = 12
    reach: int = 48
    context: int = 256

    def spans(self, text: str) -> list[Span]:
        """Return the base spans and the ``novel`` spans, ordered by start and then by kind."""
        novel_spans = [
            Span("novel", *bounds, False) for bounds in self._novel_places(text)
        ]
        return sorted(
            add_uncovered_spans(find_base_spans(text), novel_spans, len(text)),
            key=lambda span: span.start,
        )

    def marginal_bytes(self, text: str, start: int, end: int) -> int:
        """Return the compressed bytes a string adds to its context, ignoring copies of it in that context.

        Common words are prepended so that letters cost about as much as in ordinary names, even in a
        short text. Long strings are measured in chunks, or they would skew those costs themselves.
        Capitals that only mark words, as in ``apiKey`` or ``API_KEY``, add no information and are lowercased.
        """
        value = text[start:end]
        context_text = (
            text[end : end + self.context] + text[max(0, start - self.context) : start]
        ).replace(value, "")
        baseline = " ".join([*_COMMON_WORDS, context_text]).encode()
        normalized = _CAPITALISED_PATTERN.sub(
            lambda match: match[0].lower(), value
        ).encode()
        compress = self._compressor.compress
        baseline_size = len(compress(baseline))
        return sum(
            len(compress(baseline + normalized[offset : offset + _CHUNK_LENGTH]))
            - baseline_size
            for offset in range(0, len(normalized), _CHUNK_LENGTH)
        )

    def _novel_places(self, text: str) -> Iterator[tuple[int, int]]:
        lower_text = text.encode("ascii", "replace").lower().decode()
        if not _SENSITIVE_NAME_PATTERN.search(lower_text):
            return
        key_blocks = [match.span(1) for match in _PRIVATE_KEY_PATTERN.finditer(text)]
        novel_keys = [block for block in key_blocks if self._is_novel_key(text, *block)]
        yield from novel_keys
        key_mask = _build_span_mask(novel_keys, len(text))
        for start, end in self._candidates(text, lower_text, key_blocks):
            if not key_mask[end - 1] and self._is_novel(text, start, end):
                yield start, end

    def _candidates(
        self, text: str, lower_text: str, key_blocks: list[tuple[int, int]]
    ) -> Iterator[tuple[int, int]]:
        value_ranges = [
            (
                match.end(),
                match.end()
                + len(text[match.end() : match.end() + self.reach].partition("\n")[0]),
            )
            for match in _MULTILINE_ASSIGNMENT_PATTERN.finditer(text)
            if self._is_sensitive(lower_text, match.start(), match.start())
        ]
        sensitive_mask = _build_span_mask(key_blocks + value_ranges, len(text))
        continuation_end = 0
        for match in _CANDIDATE_PATTERN.finditer(text):
            start, end = match.span()
            is_continuation = (
                sensitive_mask[start]
                or continuation_end
                and _STRING_SEPARATOR_PATTERN.fullmatch(text, continuation_end, start)
            )
            continuation_end = end if is_continuation else 0
            if not _PLAIN_WORD_PATTERN.fullmatch(match[0]) and (
                is_continuation or self._is_sensitive(lower_text, start, end)
            ):
                yield start, end

    def _is_sensitive(self, lower_text: str, start: int, end: int) -> bool:
        search_start = max(0, start - self.reach)
        search_start = max(search_start, lower_text.rfind("\n", search_start, start))
        return bool(
            _SENSITIVE_NAME_PATTERN.search(
                lower_text, search_start, min(end, start + self.reach)
            )
        )

    def _is_novel_key(self, text: str, start: int, end: int) -> bool:
        """Check a private key's novelty without indentation and escapes, which compress well and would hide it."""
        prefix = text[max(0, start - self.context) : start]
        key = _KEY_FORMATTING_PATTERN.sub("", text[start:end])
        return self._is_novel(
            prefix + key + text[end : end + self.context],
            len(prefix),
            len(prefix) + len(key),
        )

    def _is_novel(self, text: str, start: int, end: int) -> bool:
        return self.marginal_bytes(text, start, end) >= max(
            self.fewest_bytes, self.least_novelty * (end - start)
        )

    @cached_property
    def _compressor(self):
        content = " ".join([*self.identifiers, _PLACEHOLDER_SEQUENCES]).lower().encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(
            level=19, dict_data=dictionary, write_content_size=False
        )


def find_secrets(documents: DataFrame, dictionary_size: int = 2000) -> DataFrame:
    """Scan each full ``text`` for secrets and add their ``spans`` and the ``redacted`` text.

    The compression dictionary holds the corpus's top ``dictionary_size`` identifiers by document
    frequency. Null or empty text has no spans and is left unchanged. Rows are scanned independently,
    so duplicate rows get the same spans and ids may be null. Empty input returns no rows.
    """
    return with_spans(
        documents,
        NoveltyScanner(find_common_identifiers(documents, dictionary_size)).spans,
    )


def find_common_identifiers(documents: DataFrame, limit: int) -> tuple[str, ...]:
    """Return the top ``limit`` snake or camel case identifiers by document frequency, most frequent last.

    Only whole words without digits qualify, so a frequently copied key can't evade detection.
    """
    identifiers = F.array_distinct(
        F.regexp_extract_all("text", F.lit(_COMPOUND_IDENTIFIER_PATTERN), 0)
    )
    doc_frequencies = (
        documents.select(F.explode(identifiers).alias("name"))
        .groupBy("name")
        .count()
        .filter("count > 1")
    )
    return tuple(
        row.name
        for row in reversed(
            doc_frequencies.orderBy(F.desc("count"), "name").limit(limit).collect()
        )
    )


def find_base_spans(text: str) -> list[Span]:
    """Find assignments to sensitive names, access key ids and long hex strings, in that order."""
    assignments = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    )
    matches_by_kind = (
        assignments,
        _ACCESS_KEY_PATTERN.finditer(text),
        _HEX_RUN_PATTERN.finditer(text),
    )
    return [
        Span(kind, *match.span(), True)
        for kind, matches in zip(BASE_KINDS, matches_by_kind)
        for match in matches
    ]


def _build_span_mask(ranges: list[tuple[int, int]], text_length: int) -> bytearray:
    mask = bytearray(text_length)
    for start, end in ranges:
        mask[start:end] = b"\1" * (end - start)
    return mask
