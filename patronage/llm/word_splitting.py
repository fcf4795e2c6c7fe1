"""Pre-tokenization for byte-level BPE: split text into the words within which bytes may merge.

The pattern uses the Unicode letter and number categories, which grow with each Unicode version.
Vocabulary files assume the version used by ``tokenizers``, so letters and numbers that only
``regex`` recognizes must be treated as symbols.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers.pre_tokenizers import ByteLevel

from patronage.session import ship_to_executors

ship_to_executors(__name__)

_WORD = r"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"
_LETTER, _NUMBER = r"\p{L}", r"\p{N}"


@dataclass(frozen=True)
class WordSplitter:
    """Pre-tokenizer that treats newer letters and numbers, given as character class ranges, as symbols."""

    new_letters: str = ""
    new_numbers: str = ""

    def for_batch(self, texts: pa.Array) -> Callable[[str], list[str]]:
        """Return a split function for this batch. Most have no excluded characters and use a faster pattern."""
        letter_class = _LETTER
        number_class = _NUMBER
        excluded_ranges = self.new_letters + self.new_numbers
        if (
            excluded_ranges
            and pc.any(pc.match_substring_regex(texts, f"[{excluded_ranges}]")).as_py()
        ):
            letter_class = _without(letter_class, self.new_letters)
            number_class = _without(number_class, self.new_numbers)
        return regex.compile(
            _WORD.format(letter=letter_class, number=number_class)
        ).findall


@cache
def library_splitter() -> WordSplitter:
    """Return a splitter that matches the installed ``tokenizers`` on every code point."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    letters, numbers = (
        "".join(regex.findall(f"{char_class}+", characters))
        for char_class in (_LETTER, _NUMBER)
    )
    return WordSplitter(_unknown_ranges(letters), _unknown_ranges(numbers))


def _unknown_ranges(class_chars: str) -> str:
    """Return the ranges that ``tokenizers`` won't join into a word with the class's first (ASCII) character."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    runs = [class_chars[start:end] for _, (start, end) in pre_tokenize(class_chars)]
    return "".join(
        f"{run[0]}-{run[-1]}"
        for run in runs
        if len(pre_tokenize(class_chars[0] + run[0])) > 1
    )


def _without(char_class: str, ranges: str) -> str:
    return f"[{char_class}--[{ranges}]]" if ranges else char_class
