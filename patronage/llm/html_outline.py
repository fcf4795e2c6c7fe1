"""Parse HTML into text blocks and their enclosing elements, with a subtree hash for each element."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

from patronage.session import ship_to_executors

ship_to_executors(__name__)

# As in a browser, unclosed markup extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header li main menu nav ol p pre section summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_CONTROL_TAGS = frozenset(
    ["audio", "button", "canvas", "object", "select", "svg", "video"]
)
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}


@dataclass
class Element:
    """A block-level element spanning the page's text blocks from ``first`` to ``stop`` (exclusive)."""

    tag: str
    attributes: str
    first: int
    within_article: bool
    within_main: bool
    content: list[str] = field(default_factory=list)
    stop: int = 0
    subtree_hash: int = 0


class Outline:
    """A parsed page: ordered text ``blocks``, a ``links_only`` flag per block, and the ``elements`` containing text.

    Subtree hashes are 62 bits and cover tags and text. Attributes are excluded because they vary between
    pages with the same template, e.g. when a menu marks the current page or a link has tracking parameters.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.links_only: list[bool] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", 0, False, False)]
        self._open_tags = Counter()
        self._run: list[str] = []
        self._in_link = self._has_plain_text = False
        self._control, self._control_depth = None, 0

        tokens = _MARKUP_PATTERN.split(html)
        self._add_text(tokens[0])
        for slash, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text and not self._control:
                self._add_text(text)
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str) -> None:
        self._run.append(
            unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        if not (self._in_link or self._has_plain_text):
            self._has_plain_text = any(map(str.isalnum, self._run[-1]))

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
            ancestor_flags = self._open_tags["article"] > 0, self._open_tags["main"] > 0
            self._open.append(
                Element(tag, attributes, len(self.blocks), *ancestor_flags)
            )
            self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif (
            tag in _CONTROL_TAGS and not self._control and not attributes.endswith("/")
        ):
            self._control, self._control_depth = tag, len(self._open)

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            initial_open_count = self._open_tags[tag]
            while initial_open_count and self._open_tags[tag] == initial_open_count:
                self._close()
        elif tag == "a":
            self._in_link = False
        elif tag == self._control:
            self._control = None

    def _end_block(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            self.blocks.append(text)
            self.links_only.append(
                not self._has_plain_text and any(map(str.isalnum, text))
            )
            self._open[-1].content.append(text)
        self._run, self._has_plain_text = [], False

    def _close(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if len(self._open) < self._control_depth:
            self._control = None
        if element.content:
            element.stop = len(self.blocks)
            element.subtree_hash = (
                xxh3_64_intdigest("\n".join([element.tag, *element.content]).encode())
                >> 2
            )
            self._open[-1].content.append(f"\t{element.subtree_hash}")
            self.elements.append(element)
