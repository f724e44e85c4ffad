"""Tests for main text extraction. All pages except the sample data are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lensgraft.llm import queries
from lensgraft.llm.main_text import extract_main_text, extract_page_text
from tests.llm.support import create_df
from tests.support.compare import assert_columns, assert_same_rows

ONE, TWO, THREE = (
    f"Paragraph {n} of the story, which goes on, as stories do, for quite a few words."
    for n in "123"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
BOILERPLATE_TEXT = "Some other text, long enough and with commas, that is no part of the story at all, though it reads well."
LINKS = (
    "<ul>" + "<li><a href=/>Another story that you might like, or not</a>" * 9 + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><p>{BOILERPLATE_TEXT}</p></aside><footer>{BOILERPLATE_TEXT}</footer>",
    "named": f'<div id="cookieNotice">{BOILERPLATE_TEXT}</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="user-comments">{f"<p>{BOILERPLATE_TEXT}</p>" * 30}</div>',
    "unnamed": f"<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div><div><div><p>Well said.</p></div></div></div><div>(c)</div>",
    "unnamed notice and comments": f"<div><p>{BOILERPLATE_TEXT}</p></div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>5 answers</h3>{f'<div><div><a href=/u>Kim</a> said</div><p>{BOILERPLATE_TEXT}</p></div>' * 5}</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>Imprint</table>",
    "split": f'<div><h1>Title</h1><div class="x"><p>{ONE}<p>{TWO}</div><div class="ad">{BOILERPLATE_TEXT}</div>'
    f'<div class="x"><p>{THREE}</div>{LINKS}</div>',
    "interrupted": f'<article><header><h1>Title</h1></header><section><p>{ONE}</p><div class="ad-slot">{BOILERPLATE_TEXT}</div>'
    f"<form><p>{BOILERPLATE_TEXT}</p></form><p>{TWO}</p></section><p hidden>{BOILERPLATE_TEXT}</p>{LINKS}<blockquote>{THREE}</blockquote>"
    f"<article><p>{BOILERPLATE_TEXT}</p></article></article>",
    "wrapped": f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">{BOILERPLATE_TEXT}</div></div></form>',
    "bare": f'<title>No</title><style>p {{}}</style><script>w("</p><p>{BOILERPLATE_TEXT}")</script><!-- <p>{BOILERPLATE_TEXT} -->{ARTICLE_HTML}',
    "unclosed": f"<div class=ad>{BOILERPLATE_TEXT}</div><article><h1>Title</h1><p><b>{ONE}<br><p>{TWO}</span><p>{THREE}",
    "site name as the first heading": f'<div id="header"><h1>Site</h1></div><div>{ARTICLE_HTML.replace("h1", "h2")}</div>',
    "header of a post": f'<div class="post"><header><h1>Title</h1></header><p>{ONE}<p>{TWO}<p>{THREE}</div>',
    "named header of a post": f'<div><div class="entry-header"><h1>Title</h1></div><p>{ONE}<p>{TWO}<p>{THREE}</div>',
    "header among paragraphs": f'<div><div class="header"><h1>Title</h1></div><p>{ONE}<p>{TWO}<p>{THREE}</div>',
    "filed under a topic": f'<article class="post category-social">{ARTICLE_HTML}</article>'
    f'<div id="comments">{f"<p>{BOILERPLATE_TEXT}</p>" * 30}</div>',
    "wrapped without a first heading": f'<form><div class="has-sidebar"><article>{ARTICLE_HTML.replace("h1", "h2")}</article>'
    f'<div class="sidebar">{BOILERPLATE_TEXT}</div></div></form>',
    "names written as one word": f'<div>{ARTICLE_HTML}<div class="advertising">{BOILERPLATE_TEXT}</div></div>'
    f'<ol class="commentlist">{f"<li>{BOILERPLATE_TEXT}" * 9}</ol>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == f"Title\n{ONE}\n{TWO}\n{THREE}"


@pytest.mark.parametrize("tag", ["article", "main"])
def test_prefers_short_article_over_longer_unmarked_boilerplate(tag):
    page = f"<div>{f'<p>{BOILERPLATE_TEXT}</p>' * 4}</div><{tag}><h1>Title</h1><p>That is all.</p></{tag}>"
    assert extract_page_text(page) == "Title\nThat is all."


def test_labelled_list_items_are_not_treated_as_comments():
    page = f"<div><p>{ONE}</p><ol><li>First<p>{TWO}</p><li>Second<p>{TWO}</p></ol><p>{THREE}</p></div>"
    assert extract_page_text(page) == f"{ONE}\nFirst\n{TWO}\nSecond\n{TWO}\n{THREE}"


def test_boilerplate_only_page_returns_empty_text():
    header = f'<div class="masthead"><h1>Site</h1></div><nav>{LINKS}</nav>'
    assert (
        extract_page_text(
            f'{header}<div class="post-comments"><h2>Comments</h2><p>{BOILERPLATE_TEXT}</p></div>'
        )
        == ""
    )


def test_decodes_entities_and_normalizes_whitespace_without_dropping_text():
    page = "<article><p> Caf&eacute;&nbsp;&amp;lt;\n t<i>e</i>a &#x1F600;</p><p><a href=/>Source</a></p><ul><li>x<li>x"
    assert extract_page_text(page) == "Café &lt; tea 😀\nSource\nx\nx"


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> </ul> <a> <div> </div> <svg> <![x <!-- < &#9999999;".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line and line == line.strip()
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    pages = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        f"a&#{'9' * 5000};<![b]>": "a\ufffd",
    }
    pages |= {
        "<div>" * 20_000 + "deep": "deep",
        "<p>x" * 20_000: "\n".join("x" * 20_000),
    }
    pages_df = create_df(
        spark, [(page, "old") for page in pages] * 2, "html string, text string"
    )
    assert_same_rows(extract_main_text(pages_df), [*pages.items()] * 2)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_match_sample_articles(spark, sample):
    result_df = queries.page_texts(spark, sample.folder)
    assert_columns(result_df, "page_id bigint, url string, text string, n_chars bigint")
    expected = []
    for page in sample.rows("pages"):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(result_df, expected)
