"""Rule-based PII detection, plus weak-supervision labeling functions that vote on a broader set of candidates."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from patronage.llm.spans import Span
from patronage.session import ship_to_executors

ship_to_executors(__name__)

BASE_KINDS = ("email", "ip", "card", "phone")
# Prior accuracy of each labeler, before fitting to a corpus.
LABELER_PRIORS = {
    "format": 0.85,
    "validity": 0.85,
    "gazetteer": 0.75,
    "cue": 0.9,
    "counter_cue": 0.98,
    "glued": 0.98,
}
_CONTEXT_CHARS = 32

# Gazetteers: common given names, top-level domains, card issuer prefixes and street suffixes.
_GIVEN_NAMES = frozenset(
    """Ahmed Alice Amanda Ana Andrea Andrew Anna Anne Antonio Barbara Bob Brian Camille Carlos Carmen Charles
    Chris Claire Daniel David Elena Elizabeth Emily Emma Eric Fatima Francisco George Hannah Hans Helen Isabel
    Jack James Jane Javier Jean Jennifer Jessica John Jose José Joseph Juan Julia Karen Kevin Klaus Laura
    Linda Lisa Lucas Luis Manuel Maria María Marie Mary Matthew Michael Michel Miguel Mohammed Monika Nancy
    Nicolas Olivia Patricia Paul Pedro Peter Pierre Priya Richard Robert Sabine Sandra Sarah Sofia Sophie
    Stefan Steven Susan Thomas Ursula Wei William Wolfgang""".split()
)
_TOP_LEVEL_DOMAINS = (
    "com",
    "de",
    "edu",
    "es",
    "eu",
    "fr",
    "gov",
    "info",
    "io",
    "net",
    "org",
    "uk",
)
_CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
_STREET_SUFFIXES = (
    "Ave",
    "Avenue",
    "Blvd",
    "Boulevard",
    "Court",
    "Drive",
    "Lane",
    "Place",
    "Rd",
    "Road",
    "Street",
    "Way",
)

# Consume non-matching runs in full so the search stays linear on very long words or numbers.
_EMAIL_SCAN_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_SCAN_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")
_ADJACENT_PREFIX_PATTERN = re.compile(r"(?:[^\W_]|\b[a-z]{2}[0-9]{2} )$")
_COUNTER_CUE_PATTERN = re.compile(
    r"\b(?:version|release|build|order|invoice|tracking|serial|isbn|sku|part|ticket|section|reference|total)"
    r"\b(?:\W+(?:number|no|id|code|is))*\W*$"
)


def find_base_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers."""
    matches_by_kind = {}
    if "@" in text:
        matches_by_kind["email"] = [
            m for m in _EMAIL_SCAN_PATTERN.finditer(text) if m[1]
        ]
    if _DIGIT_PATTERN.search(text):
        matches_by_kind["ip"] = [
            m
            for m in _IP_SCAN_PATTERN.finditer(text)
            if m[1] and _has_valid_octets(m[0])
        ]
        matches_by_kind["card"] = [
            m
            for m in _DIGIT_GROUPS_PATTERN.finditer(text)
            if 16 <= len(_extract_digits(m[0])) <= 19 and _passes_luhn_check(m[0])
        ]
        matches_by_kind["phone"] = [
            m
            for m in _INTERNATIONAL_PHONE_PATTERN.finditer(text)
            if 8 <= len(_extract_digits(m[0])) <= 15
        ]
    return [
        Span(kind, *match.span(), True)
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def _extract_digits(value: str) -> list[str]:
    return _DIGIT_PATTERN.findall(value)


def _has_valid_octets(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _passes_luhn_check(value: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(_extract_digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0


def _vote_on_ip_validity(value: str) -> int:
    try:
        return int(ipaddress.ip_address(value).version == 6)
    except ValueError:
        return -1


def _vote_on_iban_validity(value: str) -> int:
    iban = value.replace(" ", "")
    return (
        1
        if int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        else -1
    )


class PiiKind(NamedTuple):
    """Detection rules for one PII type, including its candidate pattern, standard format and context cues.

    Only texts that contain a match for ``trigger`` are scanned for candidates.
    """

    name: str
    trigger: str
    candidate: str
    usual: str | None
    cue: str
    validity: Callable[[str], int] = lambda value: 0
    listed: Callable[[str], bool] = lambda value: False


PII_KINDS = (
    PiiKind(
        "email",
        trigger=r"[@\[(]",
        candidate=r"(?i)(?<![\w.%+-])[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        usual=r".*[^\W\d]{2}",
        cue="e-?mail|mail|contact|write|reach|courriel|correo",
        listed=lambda value: value.lower().endswith(_TOP_LEVEL_DOMAINS),
    ),
    PiiKind(
        "ip",
        trigger=":",
        candidate=r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        usual=r"(?:\w+:){7}\w+|.*::.*",
        cue="ip|ipv6|address|host|client|login",
        validity=_vote_on_ip_validity,
    ),
    PiiKind(
        "card",
        trigger="[0-9]",
        candidate=r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2}(?:[ -][0-9]{4}|(?<=[0-9]{5})))(?![0-9])",
        usual=r"[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}",
        cue="card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
        # Abstain if the Luhn check fails: a card number with one wrong digit still identifies its holder.
        validity=lambda value: int(_passes_luhn_check(value)),
        listed=lambda value: value.startswith(_CARD_ISSUER_PREFIXES)
        and len(_extract_digits(value)) in (15, 16),
    ),
    PiiKind(
        "phone",
        trigger="[0-9]",
        candidate=r"(?<![0-9])(?<![0-9][ ./-])(?:\([0-9]{2,5}\) ?)?[0-9](?:[ ./-]?[0-9]){6,13}+(?![ ./-]?[0-9])",
        usual=r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|(?:1-)?[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}",
        cue="phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
    PiiKind(
        "ssn",
        trigger="[0-9]",
        candidate=r"(?<![0-9-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9-])",
        usual="...-..-....",
        cue="ssn|social security",
        validity=lambda value: -(
            value.startswith(("000", "666", "9")) or value.endswith("0000")
        ),
    ),
    PiiKind(
        "iban",
        trigger="[0-9]",
        candidate=r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        usual=None,
        cue="iban|account|bank|konto|compte|cuenta",
        validity=_vote_on_iban_validity,
    ),
    PiiKind(
        "birth_date",
        trigger="[0-9]",
        candidate=r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        usual=None,
        cue="born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    PiiKind(
        "address",
        trigger="[0-9]",
        candidate=r"(?<![0-9.-])[0-9]{1,5}(?: [A-Z][a-z]++){2,3}",
        usual=None,
        cue="address|lives|living|resides|ship to|adresse|dirección",
        listed=lambda value: any(
            word in _STREET_SUFFIXES for word in value.split()[2:]
        ),
    ),
    PiiKind(
        "name",
        trigger="[A-Z]",
        candidate=r"[A-Z](?!(?:r|rs|s|rof|ear|err|rau|ontact|all) )[a-zà-ÿ]++(?: [A-Z][a-zà-ÿ]++){1,2}",
        usual=None,
        cue=r"(?:mr|mrs|ms|dr|prof|dear|herr|frau|mme|sr|sra|name|name is|named|signed|regards|patient)\W*$",
        listed=lambda value: not _GIVEN_NAMES.isdisjoint(value.split()[:-1]),
    ),
)


def label_candidates(text: str) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Yield ``(span, votes)`` for candidates with any positive vote (1 = positive, -1 = negative, 0 = abstain)."""
    matched_triggers = {
        trigger
        for trigger in {kind.trigger for kind in PII_KINDS}
        if re.search(trigger, text)
    }
    for kind in (kind for kind in PII_KINDS if kind.trigger in matched_triggers):
        for match in re.finditer(kind.candidate, text):
            value, (start, end) = match[0], match.span()
            left_context = (
                text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2].lower()
            )
            has_cue = bool(re.search(rf"\b(?:{kind.cue})(?!\w)", left_context))
            has_counter_cue = bool(_COUNTER_CUE_PATTERN.search(left_context))
            is_embedded = (
                bool(_ADJACENT_PREFIX_PATTERN.search(left_context))
                or text[end : end + 1].isalnum()
            )
            # Value-based labelers make correlated errors when the context indicates something else, so they abstain.
            matches_format = bool(kind.usual and re.fullmatch(kind.usual, value))
            value_votes = (
                (0, 0, 0)
                if has_counter_cue or is_embedded
                else (
                    int(matches_format),
                    kind.validity(value),
                    int(kind.listed(value)),
                )
            )
            votes = (*value_votes, int(has_cue), -has_counter_cue, -is_embedded)
            if 1 in votes:
                yield Span(kind.name, start, end, False), votes
