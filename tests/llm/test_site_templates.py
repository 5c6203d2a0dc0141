"""Test main text extraction on pages with known article text. All pages and hosts are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmill.llm import queries
from riskmill.llm.html_blocks import parse_blocks
from riskmill.llm.site_templates import extract_main_text, extract_article_text
from tests.llm.support import table, with_conflicting_columns
from tests.support import rows

PAGE_SCHEMA = "page_id long, url string, html string"
SENTENCE = "This sentence is long enough to count as prose."
HTML_FRAGMENTS = "< > </ <!-- --> = \" ' & &# x \n <p> </p> <a href <main> <h1> <article> <header> <li>".split(
    " "
)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text", "plain text"),
        (
            "<p>un<b>bro</b>ken<br>line<p>next &amp;lt; &#233;&nbsp;a < b",
            "unbroken line next &lt; é a < b",
        ),
        (
            '<title>t</title><SCRIPT>"</p>"</SCRIPT><style>p{}</style><!-- <p>no --><p title="a>b">yes</p>',
            "yes",
        ),
        (
            "<header>h</header><nav>n</nav><p>yes</p><aside>a</aside><form>f</form><footer>f</footer>",
            "yes",
        ),
        (
            '<div class="cookieNotice">c</div><div class="header-image load">yes</div><div id=ad-2>a</div>',
            "yes",
        ),
        (
            '<p hidden>a<p style="display: none">b<p>yes<ul><li><a href=/>x</a><li><a href=/>y</a></ul>',
            "yes",
        ),
        (
            "<div>x</div><article><header><h1>Title</h1>by me</header>yes<footer>f</footer></article>",
            "Title yes",
        ),
        (
            '<main><p>yes</p><div class="comments"><article>a much longer comment</article></div></main>x',
            "yes",
        ),
        (
            "<article><h1>Title</h1>yes</article><article>a teaser with more text</article>",
            "Title yes",
        ),
        (
            '<form class="page sidebar-left"><h1>Title</h1><p>yes</p><nav>n</nav></form>',
            "Title yes",
        ),
        (
            "<div>tip</div><div><h1>Title</h1><p>the body of it</p></div><div>reply</div>",
            "Title the body of it",
        ),
        (
            '<div id="site-header">name</div><td><a href=/>Home</a> | <a href=/>About</a><td><a href=/>yes</a>',
            "yes",
        ),
        (
            "<article>yes<ul><li><a href=/>Older</a><li><a href=/>Newer</a></ul></article>",
            "yes",
        ),
        (
            f"<div><p>{SENTENCE}</p><div>{'<a href=/>a link</a>' * 99}</div></div>",
            SENTENCE,
        ),
        (
            f'<div class="post"><header><h1>T</h1></header>{SENTENCE}</div><p>{SENTENCE * 2}',
            f"T {SENTENCE}",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p><svg/>d<script>never closed",
            "a b c d",
        ),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd", id="endless numbers"
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep nesting"),
    ],
)
def test_removes_boilerplate_using_markup_only(page, text):
    assert extract_article_text(parse_blocks(page)) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_whitespace_normalized_text(fragments):
    text = extract_article_text(parse_blocks("".join(fragments)))
    assert text == " ".join(text.split())


def test_removes_unmarked_boilerplate_repeated_within_a_host(spark, busy_from):
    busy_from(8)

    def make_div_page(body, tagline="Best site"):
        return f"<div class=x{len(body)}><p>{tagline}</p></div><div><p>{body}</p></div><div>All <i>rights</i></div>"

    def make_article_page(body, sign_off=""):
        return f"<article><p>{body}</p><p>{sign_off}</p><p>Support us</p></article>"

    cases = [
        *(
            (
                f"https://me@A.example:8{n}/",
                make_div_page(f"<b>The</b> story {n}"),
                f"The story {n}",
            )
            for n in (1, 2, 10, 100)
        ),
        ("http://b.example/", make_div_page("alone"), "Best site alone All rights"),
        *[("http://c.example/", make_div_page("copied"), "Best site copied All rights")]
        * 12,
        *(
            (f"http://d.example/{n}", make_article_page(n, "As ever."), f"{n} As ever.")
            for n in range(6)
        ),
        *((f"http://d.example/{n}", make_article_page(n), f"{n}") for n in range(6, 9)),
        *(
            (
                f"http://e.example/{n}",
                f"<nav>{n}</nav>{make_article_page('same')}",
                "same Support us",
            )
            for n in range(6)
        ),
        *(
            (url, make_div_page(f"{n}"), f"Best site {n} All rights")
            for n, url in enumerate([None, None, None, "", "no url"])
        ),
        ("http://a.example/", None, ""),
        ("http://a.example/", "", ""),
        (
            "http://a.example/",
            make_div_page("long " * 100_000),
            "long " * 99_999 + "long",
        ),
    ]
    pages_df = with_conflicting_columns(
        table(
            spark,
            [(n, url, page) for n, (url, page, _) in enumerate(cases)],
            PAGE_SCHEMA,
        )
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [*pages_df.columns, "text"]
    assert sorted(rows(extracted_df, "page_id", "text")) == [
        (n, text) for n, (*_, text) in enumerate(cases)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(extract_main_text(table(spark, [], PAGE_SCHEMA))) == []


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    def get_expected_text(page):
        markup = re.search("<article>.*</article>", page, re.DOTALL)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = rows(queries.read_table(spark, medium_dir, "pages"))
    expected = [
        (page_id, url, get_expected_text(page), len(get_expected_text(page)))
        for page_id, url, page in pages
    ]
    assert sorted(rows(queries.page_main_texts(spark, medium_dir))) == sorted(expected)
