"""Tests for HTML article extraction. The pages defined here are synthetic."""

import html
import random
import re

import pytest

from parkcast.llm import jobs
from parkcast.llm.html_text import extract_article_text
from tests.llm import plain

FIRST, SECOND, REMARK = (" ".join(plain.generate_words(seed, 50)) for seed in range(3))
NAV_LINKS = "".join(f'<li><a href="/{k}">Section {k}</a>' for k in range(8))
BODY_HTML = f"<p>{FIRST}<p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"

LAYOUTS = {
    "declared": f"<header><h1>Site</h1></header><nav><ul>{NAV_LINKS}</ul></nav><main><article><header>"
    f"<h1>Title</h1></header>{BODY_HTML}<footer>Tags</footer></article><section id=comments><article>"
    f"<p>{REMARK * 9}<p>Yes</article></section></main><aside>{REMARK}</aside>",
    "meaningless names": f"<div class=a><ul>{NAV_LINKS}</ul></div><div class=b>We use cookies.</div>"
    f"<div class=c><h1>Title</h1>{BODY_HTML}</div><div class=d><ul>{NAV_LINKS}</ul>All ours, 2020</div>",
    "title apart": f"<div><ul>{NAV_LINKS}</ul></div><div><h1>Title</h1><div>{BODY_HTML}</div></div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS}</ul><td><h1>Title</h1>{BODY_HTML}<td><a href=/>Buy</table>",
    "wrapped": f"<form><div class='page has-sidebar'><div><h1>Title</h1>{BODY_HTML}</div>"
    f"<div id=sideBar class=widget>{REMARK}</div></div></form>",
    "interrupted": f"<div><ul>{NAV_LINKS}</ul></div><div><div class=part><h1>Title</h1><p>{FIRST}"
    f"</div><div class=ad-slot>{REMARK}</div><div class=part><p>Short.<p>{SECOND}</div></div>",
    "noise within": f"<article><h1>Title</h1><p>{FIRST}<script>'</p>'</script><div hidden>No</div>"
    f"<p>Sh<span class=ad>Buy</span>ort.<ul>{NAV_LINKS}</ul><p>{SECOND}<form>Name<input></article>",
    "line breaks": f"<ul>{NAV_LINKS}</ul><div><b>Title</b><br>{FIRST}<br><br>Short.<br/>{SECOND}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_article_text(
            f"<!DOCTYPE html><head><title>Site</title><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("paragraphs", [10, 40])
@pytest.mark.parametrize("wrapper", ["{}", "<div class=column>{}</div>"])
def test_preserves_lead_and_closing_around_long_body(wrapper, paragraphs):
    body = wrapper.format(f"<div class=body>{f'<p>{SECOND}' * paragraphs}</div>")
    article = f"<h1>Title</h1><div class=lead>{FIRST}</div>{body}<div class=end><p>{REMARK}</div>"
    text = extract_article_text(
        f"<ul>{NAV_LINKS}</ul><div>{article}<ul>{NAV_LINKS}</ul></div>"
    )
    assert text.split("\n") == ["Title", FIRST, *[SECOND] * paragraphs, REMARK]


def test_preserves_title_and_multi_paragraph_lead():
    lead = f"<div class=lead><p>{FIRST}<p>Short.</div>"
    article = f"<h1>Title</h1>{lead}<div class=body>{f'<p>{SECOND}' * 10}</div>"
    assert (
        extract_article_text(f"<ul>{NAV_LINKS}</ul><div>{article}</div>")
        == ARTICLE_TEXT + f"\n{SECOND}" * 9
    )


def test_excludes_teaser_in_sibling_article_element():
    articles = f"<article>{f'<p>{SECOND}' * 10}</article><article><p>{REMARK}</article>"
    assert (
        extract_article_text(f"<ul>{NAV_LINKS}</ul>{articles}").split("\n")
        == [SECOND] * 10
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  text", "just text"),
        (f"<ul>{NAV_LINKS}</ul>", ""),
        (
            "<p>a &lt;b&gt;&nbsp;&#233;\n\t&amp;amp; <i>c</i>d<!-- no --></p>",
            "a <b> é &amp; cd",
        ),
        ("<p>see <a href=x>this</a> now<![if x]><![odd]>", "see this now"),
        pytest.param(
            "<p>&#" + "9" * 5_000 + ";&#0000000000065;", "\ufffdA", id="long reference"
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("<p>word" * 20_000, "\n".join(["word"] * 20_000), id="long"),
    ],
)
def test_handles_edge_case_pages(page, text):
    assert extract_article_text(page) == text


def test_random_malformed_html_does_not_raise():
    rng = random.Random(4)
    tags = "<p> </p> <a href=x> </a> <article> </div> <div class=ad> <li> <td> <h1> <!-- <![ & < x"
    for _ in range(2_000):
        extract_article_text(" ".join(rng.choices(tags.split(), k=25)))


def test_sample_page_text_matches_article_element(spark, sample_dir):
    actual = plain.collect_by_id(jobs.page_texts(spark, sample_dir), "page_id")
    for page_id, page in plain.read_column(sample_dir, "pages", "html").items():
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        lines = filter(
            None, (" ".join(html.unescape(block).split()) for block in blocks)
        )
        assert actual[page_id].text == "\n".join(lines)
        assert actual[page_id].n_chars == len(actual[page_id].text)
