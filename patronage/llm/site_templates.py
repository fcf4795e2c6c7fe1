"""Extract the main text of web pages by removing subtrees that repeat across a site.

The first pass hashes every element's subtree and counts the pages containing it per host. The
second pass removes the recurring subtrees. Counting misses boilerplate that varies between pages,
such as rotating ads and reader comments, and boilerplate on single-page hosts, so elements whose
markup identifies them as boilerplate are removed too.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from patronage.llm.batches import make_batch_udf
from patronage.llm.columns import (
    text_or_empty,
    resolve_name_collisions,
    select_output_columns,
)
from patronage.llm.html_outline import Element, Outline
from patronage.llm.joins import with_host_hashes
from patronage.llm.recurrence import find_recurring_hashes
from patronage.session import ship_to_executors

ship_to_executors(__name__)

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_BOILERPLATE_TAGS = frozenset(["aside", "dialog", "footer", "form", "menu", "nav"])
_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_LABEL_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Words that mark a class, id or role as boilerplate, and prefixes that mark it as a state or topic instead.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
_QUALIFIERS = frozenset(["category", "has", "no", "tag", "with"])
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])""",
    re.IGNORECASE,
)
# Python deserializes a broadcast list for every page, which shouldn't take longer than parsing the page.
_LONGEST_BROADCAST = 2**10


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a subtree as part of a site template.

    A subtree must occur on at least ``fewest_pages`` of its host's pages and on ``least_share`` of them.
    A section or language version may be a small part of its host, so ``many_pages`` suffice at any share.
    Articles quote one another, so only the stricter thresholds apply inside ``article`` or ``main`` elements.
    """

    fewest_pages: int = 3
    least_share: float = 0.3
    fewest_pages_in_article: int = 5
    least_share_in_article: float = 0.8
    many_pages: int = 50

    def __post_init__(self):
        if min(self.least_share, self.least_share_in_article) <= 0:
            raise ValueError(
                "A template must stand on a positive share of its host's pages."
            )


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Add ``text``: the non-boilerplate blocks of each page's full ``html``, in order and one per line.

    Character references are decoded and whitespace within a block is collapsed. Pages with the same
    text count once, so duplicate pages or rows don't make an article look like a template.
    Null or empty HTML produces empty text, and malformed markup is parsed on a best-effort basis. Pages
    whose ``url`` is null or has no host belong to no site. Empty input returns no rows.
    """
    (template_col,) = resolve_name_collisions(pages, "template")
    pages_with_templates = with_host_hashes(
        pages,
        template_col,
        find_site_templates(pages, rules),
        host=_host_key(),
        content=F.col("html"),
        hashes=_page_hashes_column(pages)["hashes"],
        spread_by="url",
        longest_broadcast=_LONGEST_BROADCAST,
    )
    extract_udf = make_batch_udf(pages.sparkSession, main_text, "string")
    return select_output_columns(
        pages_with_templates,
        pages,
        text=extract_udf(text_or_empty("html"), template_col),
    )


def find_site_templates(pages: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the host hash, subtree hash, page count and page share of each template subtree."""
    pages_with_host = pages.select(_host_key().alias("host"), "html").filter(
        F.col("host").isNotNull()
    )
    outlines = pages_with_host.select(
        "host", _page_hashes_column(pages).alias("page")
    ).select("host", "page.*")
    count, share = F.col("documents"), F.col("share")
    meets_article_threshold = (count >= rules.fewest_pages_in_article) & (
        share >= rules.least_share_in_article
    )
    meets_default_threshold = (count >= rules.fewest_pages) & (
        share >= rules.least_share
    ) | (count >= rules.many_pages)
    recurring = find_recurring_hashes(
        outlines,
        min(rules.fewest_pages, rules.fewest_pages_in_article, rules.many_pages),
    )
    return recurring.filter(
        F.when(F.col("hash") % 2 == 1, meets_article_threshold).otherwise(
            meets_default_threshold
        )
    )


def main_text(html: str, template: list[int]) -> str:
    """Return a page's text without its site's ``template`` subtrees or elements marked as boilerplate."""
    return _extract_content_text(Outline(html), frozenset(template))


def _host_key() -> Column:
    host = F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)
    return F.when(host != "", F.xxhash64(host))


def _page_hashes_column(pages: DataFrame) -> Column:
    return make_batch_udf(
        pages.sparkSession, _page_hashes, "content long, hashes array<long>"
    )(text_or_empty("html"))


def _page_hashes(html: str) -> tuple[int, list[int]]:
    page = Outline(html)
    return xxh3_64_intdigest(
        _extract_content_text(page, frozenset()).encode()
    ) >> 1, list(map(_key, page.elements))


def _key(element: Element) -> int:
    """Return the subtree hash with an extra low bit that flags ``article`` or ``main`` content."""
    in_article = (
        element.within_article
        or element.within_main
        or element.tag in ("article", "main")
    )
    return element.subtree_hash << 1 | in_article


def _extract_content_text(page: Outline, template: frozenset[int]) -> str:
    """Remove template subtrees and boilerplate, and return the remaining content text.

    Uses the first non-empty source: articles inside ``main``, ``main`` itself, any articles, or all
    blocks that aren't link-only.
    """
    removed_mask = bytearray(len(page.blocks))
    start_masks = {
        tag: bytearray(len(page.blocks)) for tag in ("article", "main", "h1")
    }
    for element in page.elements:
        if (
            _key(element) in template
            or _is_boilerplate(element)
            and not _wraps_content(element, start_masks)
        ):
            removed_mask[element.first : element.stop] = b"\1" * (
                element.stop - element.first
            )
        elif element.tag in start_masks:
            start_masks[element.tag][element.first] = 1

    articles = [
        node
        for node in page.elements
        if node.tag == "article" and not node.within_article
    ]
    main_elements = [
        node for node in page.elements if node.tag == "main" and not node.within_main
    ]
    for containers in (
        [node for node in articles if node.within_main],
        main_elements,
        articles,
    ):
        if content_blocks := [
            page.blocks[i]
            for container in containers
            for i in range(container.first, container.stop)
            if not removed_mask[i]
        ]:
            return "\n".join(content_blocks)
    return "\n".join(
        text
        for text, is_removed, is_link_only in zip(
            page.blocks, removed_mask, page.links_only
        )
        if not is_removed | is_link_only
    )


def _is_boilerplate(element: Element) -> bool:
    """Return whether the element's tag or attributes mark it as boilerplate.

    Inside an article, a nested article is treated as a comment and a header as the title.
    """
    if element.tag in _BOILERPLATE_TAGS or element.tag == (
        "article" if element.within_article else "header"
    ):
        return True
    if not element.attributes or element.tag == "main":
        return False
    labels = [
        _LABEL_WORD_PATTERN.findall(label)
        for value in _LABEL_ATTRIBUTE_PATTERN.findall(element.attributes)
        for label in value.split()
    ]
    words = {
        word.lower()
        for label in labels
        if label and label[0].lower() not in _QUALIFIERS
        for word in label
    }
    is_page_header = "header" in words and not (
        element.within_article or element.within_main
    )
    return (
        is_page_header
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        or bool(_HIDDEN_PATTERN.search(element.attributes))
    )


def _wraps_content(element: Element, start_masks: dict[str, bytearray]) -> bool:
    """Return whether the element wraps the main content, as a page-wide form or ``sidebar-layout`` does."""
    contained_tags = {
        tag
        for tag, mask in start_masks.items()
        if mask.find(1, element.first, element.stop) >= 0
    }
    covers_most_of_page = element.tag in ("div", "form") and 2 * (
        element.stop - element.first
    ) > len(start_masks["h1"])
    return (
        "main" in contained_tags
        or "h1" in contained_tags
        and ("article" in contained_tags or covers_most_of_page)
    )
