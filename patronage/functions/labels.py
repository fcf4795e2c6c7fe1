"""Map scores to marketing segment and value tier labels."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_LEVELS = 5

# Marketing segments keyed by score code pattern: the recency score followed by the frequency score.
SEGMENT_PATTERNS = {
    "[1-2][1-2]": "hibernating",
    "[1-2][3-4]": "at_risk",
    "[1-2]5": "cant_loose",
    "3[1-2]": "about_to_sleep",
    "33": "need_attention",
    "[3-4][4-5]": "loyal_customers",
    "41": "promising",
    "51": "new_customers",
    "[4-5][2-3]": "potential_loyalist",
    "5[4-5]": "champions",
}
SEGMENTS = tuple(SEGMENT_PATTERNS.values())
LAPSED_SEGMENTS = ("hibernating", "at_risk", "cant_loose")

# Value tiers, ordered from the lowest customer quartile to the highest.
TIERS = ("D", "C", "B", "A")

# Placeholder used in reports for customers with no segment or tier.
NO_LABEL = "none"


def score_code(recency_score: Column, frequency_score: Column) -> Column:
    """Return the two-digit recency-frequency score code. The monetary score is not included."""
    return F.concat(recency_score.cast("string"), frequency_score.cast("string"))


def segment_name(recency_score: Column, frequency_score: Column) -> Column:
    """Look up the segment for a pair of scores. Patterns are matched once per code, not once per row."""
    levels = range(1, SCORE_LEVELS + 1)
    segment_lookup = [
        name
        for code in (
            f"{recency}{frequency}" for recency in levels for frequency in levels
        )
        for pattern, name in SEGMENT_PATTERNS.items()
        if re.fullmatch(pattern, code)
    ]
    return F.get(
        _string_array_literal(segment_lookup),
        (recency_score - 1) * SCORE_LEVELS + frequency_score - 1,
    )


def tier_name(quartile: Column) -> Column:
    """Return the tier for a quartile numbered from 1 (lowest) to 4. Nulls are preserved."""
    return F.get(_string_array_literal(TIERS), quartile - 1)


def tier_number(tier: Column) -> Column:
    """Return the quartile number for a tier. Inverse of :func:`tier_name`."""
    return F.array_position(_string_array_literal(TIERS), tier)


def _string_array_literal(names: Iterable[str]) -> Column:
    return F.split(F.lit(" ".join(names)), " ")
