"""Tests for main text extraction on synthetic and sample pages."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronage.llm import joins, site_templates
from patronage.llm.queries import page_texts
from patronage.llm.site_templates import extract_main_text, main_text
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def make_page_with_unmarked_boilerplate(page_id: int) -> str:
    """Build a page whose first and last elements are detectable as boilerplate only by repetition across pages."""
    return (
        f'<div class="x{page_id}"><p>Welcome to our shop</p><p>Free delivery</p></div>'
        f"<div><h2>Story {page_id}</h2><p>{generate_text(page_id, 12)}</p></div><div>All   rights reserved</div>"
    )


def extract_texts_by_page(spark, rows) -> dict:
    return dict(
        extract_main_text(documents(spark, rows, PAGE_SCHEMA))
        .select("page_id", "text")
        .collect()
    )


@pytest.mark.parametrize("most_broadcast", [0, 1_000_000])
def test_removes_unmarked_templates_per_host(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_HASHES", most_broadcast)
    urls = [
        "https://shop.example/a",
        "HTTP://me@Shop.example:80?q",
        "shop.example/b",
        "http://other.example",
        None,
    ]
    actual = extract_texts_by_page(
        spark,
        [
            (page_id, url, make_page_with_unmarked_boilerplate(page_id))
            for page_id, url in enumerate(urls)
        ],
    )
    stories = [f"Story {page_id}\n{generate_text(page_id, 12)}" for page_id in range(5)]
    with_boilerplate = [
        f"Welcome to our shop\nFree delivery\n{story}\nAll rights reserved"
        for story in stories
    ]
    assert actual == dict(enumerate(stories[:3] + with_boilerplate[3:]))


@pytest.mark.parametrize("longest_broadcast", [0, 1024])
def test_removes_section_templates_on_large_host(spark, monkeypatch, longest_broadcast):
    def make_page(page_id: int) -> str:
        if page_id % 5 == 0:
            return f"<article><p>{generate_text(page_id, 9)}</p><p>As the saying goes</p></article>"
        return f"<div>Welcome to section {page_id % 5}</div><p>{generate_text(page_id, 9)}</p>"

    monkeypatch.setattr(site_templates, "_LONGEST_BROADCAST", longest_broadcast)
    actual = extract_texts_by_page(
        spark, [(n, f"http://wiki.example/{n}", make_page(n)) for n in range(300)]
    )
    assert actual == {
        n: generate_text(n, 9) + "\nAs the saying goes" * (n % 5 == 0)
        for n in range(300)
    }


def test_removes_article_boilerplate_but_keeps_quotations_and_duplicate_pages(spark):
    def make_page(page_id: int) -> str:
        quotation = "<p>As the saying goes</p>" * (page_id < 5)
        return f"<article><p>{generate_text(page_id, 9)}</p>{quotation}<div>Tell a friend</div></article>"

    rows = [(n, f"http://news.example/{n}", make_page(n)) for n in range(10)]
    rows += [
        (10 + n, f"http://mirror.example/{n}", "<p>One and the same</p>")
        for n in range(9)
    ]
    expected = [
        generate_text(n, 9) + "\nAs the saying goes" * (n < 5) for n in range(10)
    ] + ["One and the same"] * 9
    assert extract_texts_by_page(spark, rows) == dict(enumerate(expected))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n <b>b</b>c &amp;lt; &#x1F600;&eacute; </p><P>1 < 2<br>next",
            "a bc &lt; 😀é\n1 < 2\nnext",
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">text',
            "text",
        ),
        (
            "<header>site</header><nav>menu</nav><p>text</p><aside>more</aside><form>go</form><footer>end",
            "text",
        ),
        (
            '<div id="cookieBanner">ok</div><p class="loaded">text</p><ol class="x comment-list"><li>me</ol>',
            "text",
        ),
        (
            "<p>top</p><article><header><h1>Title</h1></header>text<article>reply</article></article>",
            "Title\ntext",
        ),
        (
            '<form><div class="sidebar-layout"><main>text</main><div class="sidebar">more</div></div></form>',
            "text",
        ),
        (
            '<div class="has-sidebar tag-social">text<p hidden>x</p><p style="display: none">y</p></div>',
            "text",
        ),
        (
            '<ul><li><a href="/">Home</a> | <li><a href="/b">Shop</a></ul><p>see <a href="/c">this</a>',
            "see this",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><p>d <button>press</button>e</p></div></span>",
            "a\nb\nc\nd e",
        ),
        ("<p>text</p><!-- never closed <p>more", "text"),
        ("plain &#" + "9" * 5000 + ";", "plain �"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_markup(html, text):
    assert main_text(html, []) == text


@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <div </div> <article> <li> <svg> = " <!-- &# x'.split()
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    assert all(
        line == line.strip() for line in main_text("".join(fragments), []).split("\n")
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<p>" + generate_text(0, 100_000)
    rows = [
        (1, None, None),
        (None, "", ""),
        (2, "not a url", nested_html),
        (3, "http://a", '<a b="' * 50_000),
    ]
    rows += [(4, "http://a/", long_html)] * 4
    result_df = extract_main_text(
        with_conflicting_columns(documents(spark, rows, PAGE_SCHEMA))
    )
    assert sorted(row.text for row in result_df.collect()) == sorted(
        ["", "", "", "deep"] + [long_html[3:]] * 4
    )
    assert_columns_preserved(result_df)
    assert extract_texts_by_page(spark, []) == {}


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = set()
    for page_id, url, html in spark.read.parquet(
        f"{medium_dir}/pages.parquet"
    ).collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )
        expected.add((page_id, url, text, len(text)))
    assert set(map(tuple, page_texts(spark, medium_dir).collect())) == expected
