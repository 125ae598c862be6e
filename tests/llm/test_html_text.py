"""Tests for extracting the main text from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.llm import jobs
from fundlake.llm.corpus import read_table
from fundlake.llm.html_text import LineBlockExtractor, extract_main_text
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import sorted_rows
from tests.support.frames import executed_plan, make_df

FIRST_PARAGRAPH = " ".join(
    ["The river rose for three days before it reached the mill."] * 5
)
SECOND_PARAGRAPH = " ".join(
    ["Nobody in the valley had seen the water stand so high."] * 4
)
ARTICLE = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
TEXT = f"Flood\n{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}\nEnd."
MENU = "<ul>" + "<li><a href='/x'>Another section</a>" * 30 + "</ul>"
USER_COMMENTS = "What a story, I could not agree more with all of it. " * 30

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><article>{ARTICLE}</article><aside>{USER_COMMENTS}</aside><footer>c",
    "named": f"<div id=cookieNotice>{USER_COMMENTS}</div><div>{ARTICLE}</div><div class='user-comments'><p>{USER_COMMENTS}</div>",
    "unnamed": f"<div>{MENU}</div><div><p>Buy now!</p></div><div>{ARTICLE}</div><div>{MENU}<p>All rights reserved.",
    "coded names": f"<div class=a1>{SECOND_PARAGRAPH}</div><div class=b2>{ARTICLE}</div><div class=c3><h3>Said</h3>"
    + f"<div class=d4><b>A reader</b><p>{SECOND_PARAGRAPH}</div>" * 4,
    "sections": "<div>"
    + ARTICLE.replace("<p>", "<section><p>").replace("</p>", "</p></section>")
    + "</div>",
    "div paragraphs": "<div>"
    + ARTICLE.replace("<p>", "<div class=para>").replace("</p>", "</div>")
    + "</div>Imprint",
    "inner table": "<div>"
    + ARTICLE.replace("<p>Short.</p>", "<table><tr><td>Short.</table>")
    + "</div>Imprint",
    "linked paragraph": "<div>"
    + ARTICLE.replace("Short.", "<a href=x>Short.</a>")
    + "</div><p><a>Terms</a>",
    "far teaser": f"<div><div>{ARTICLE}</div></div><div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
    "table": f"<table><tr><td>{MENU}Welcome, guest<td>{ARTICLE}<td>Weather: fine</table>",
    "layout names": f"<form><div class='sidebar-left'><main>{ARTICLE}</main><form>Search</form></div></form>",
    "described wrapper": f"<div class='has-sidebar tag-social'>{ARTICLE}</div>",
    "named body": f"<html class='menu-closed'><body class='sidebar-right'><div>{ARTICLE}</div></body></html>",
    "own headline": ARTICLE.replace(
        "<h1>Flood</h1>", "<div><div><h1>Flood</h1></div></div><div>"
    ),
    "article header": "<article>"
    + ARTICLE.replace("<h1>Flood</h1>", "<header><h1>Flood</h1></header>"),
    "inner advert": "<div>"
    + ARTICLE.replace(
        "<p>End", f"<div class=ad><p>{USER_COMMENTS}</div><p hidden>No<p>End"
    ),
    "comment articles": f"<article>{ARTICLE}<article class=comment><p>{USER_COMMENTS}</p></article></article>",
    "code": f"<title>T</title><script>a='</p><p>{USER_COMMENTS}'</script><!-- <p>{USER_COMMENTS} --><STYLE>p{{}}</STYLE>{ARTICLE}",
    "indented": ARTICLE.replace("<p>", "\n\n\n\n   <p title='a > b'>\n").replace(
        "three days", "three\n\n\n\n days"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert LineBlockExtractor().main_text(LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize(
    "above",
    ["", f"<div class=top><h1>Site</h1><p>{SECOND_PARAGRAPH}</div>"],
    ids=["alone", "teaser"],
)
def test_keeps_lead_paragraph_between_headline_and_long_body(above):
    body = " ".join([SECOND_PARAGRAPH] * 9)
    page = f"{above}<div><h1>Flood</h1><div class=lead>{FIRST_PARAGRAPH}</div><div class=body>{body}</div></div>"
    assert LineBlockExtractor().main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{body}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b &#233;&#x4E2D; &lt;p&gt; 1 < 2</p>",
            "a &lt; b é中 <p> 1 < 2",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>and</a> linked<br>next",
            "unbroken and linked\nnext",
        ),
        (
            "<article><p><a href=x>Only a link</a></article><div>A longer text outside</div>",
            "Only a link",
        ),
        ("no markup", "no markup"),
        (f"<nav>{MENU}</nav>", ""),
        ("<p>cut off<a href='x", "cut off"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_blocks_are_decoded_and_joined(page, text):
    assert LineBlockExtractor().main_text(page) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <article> <main> <h1> <a> </body> <!-- < ' = & word".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "<div>" not in LineBlockExtractor().main_text("".join(fragments))


def test_job_extracts_article_from_each_page(spark, corpus_dir):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        cleaned = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, cleaned))

    pages = read_table(spark, corpus_dir, "pages").collect()
    expected = [
        (page.page_id, page.url, text := extract_article(page.html), len(text))
        for page in pages
    ]
    assert sorted_rows(jobs.page_articles(spark, corpus_dir)) == sorted(expected)


def test_preserves_edge_case_rows_without_shuffle(spark):
    large_page = "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}" * 10_000
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, "<p>a", None),
        (None, "<p>a", None),
        (3, large_page, "old"),
    ]
    pages = with_clashing_columns(
        make_df(spark, "page_id bigint, html string, text string", rows)
    )
    actual = extract_main_text(pages)
    large_page_text = "\n".join([FIRST_PARAGRAPH] * 10_000)
    assert sorted_rows(actual, "page_id", "text") == [
        (None, "a"),
        (None, "a"),
        (1, ""),
        (2, ""),
        (3, large_page_text),
    ]
    assert "Exchange" not in executed_plan(actual)
    assert extract_main_text(pages.limit(0)).collect() == []
