"""Tests for article extraction from synthetic pages with a variety of layouts."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest

from shopsignal.llm.corpus import read_table
from shopsignal.llm.html_text import extract_main_text, extract_article_text
from shopsignal.llm.queries import page_main_texts
from tests.llm.corpora import bag, create_corpus_df
from tests.llm.layouts import STYLES, SyntheticSite

ONE = "The first paragraph runs on for a while. " * 4 + "Yes."
TWO = "A second one follows it, at length. " * 5 + "No."
BOILERPLATE = "These words are somebody else's and no part of the article, though there are quite a few of them."
LINKS = "<ul>" + "<li><a href='/x'>Somewhere else entirely</a></li>" * 9 + "</ul>"
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>End.</p>"
ARTICLE = f"<h1>Title</h1>{BODY}"
READER_COMMENT = f"<div><span>Reader</span><p>{BOILERPLATE} {BOILERPLATE}</p><a href='#r'>Reply</a></div>"

LAYOUTS = {
    "bare": ARTICLE,
    "semantic": f"<header><h1>Site</h1>{BOILERPLATE}</header><nav>{LINKS}</nav><main><article>{ARTICLE}</article></main>"
    f"<aside><p>{BOILERPLATE * 9}</p></aside><form><label>{BOILERPLATE}</label><textarea><p>x</textarea></form><footer>{BOILERPLATE}",
    "named": f"<div id='cookieNotice'>{BOILERPLATE}</div><div class='page has-sidebar'>{ARTICLE}</div>"
    f"<div class=comments>{READER_COMMENT}</div>",
    "named wrapper with long comments": f"<div class='with-sidebar'><div class=post>{ARTICLE}</div>"
    f"<div class=comments>{READER_COMMENT * 20}</div></div>",
    "unnamed": f"<div>{LINKS}</div><div>{BOILERPLATE}</div><div>{ARTICLE}</div><div><h3>Readers</h3>{READER_COMMENT * 20}</div>"
    f"<div><p>{BOILERPLATE}</p></div>",
    "one long unnamed comment": f"<div class=k1>{ARTICLE}</div><div class=k2><p>{BOILERPLATE * 9}</p></div>",
    "table": f"<table><tr><td colspan=3>{BOILERPLATE}<tr><td>{LINKS}<td>{ARTICLE}<td><p>{BOILERPLATE}</p><tr><td>{BOILERPLATE}</table>",
    "divs as paragraphs": f"<div>{BOILERPLATE}</div><div><h1>Title</h1><div>{ONE}</div><div>{TWO}</div><div>End.</div></div>"
    f"<div>{BOILERPLATE}</div>",
    "line breaks": f"<div>{LINKS}</div><div><h1>Title</h1>{ONE}<br><br>{TWO}<br/>\n<br/>End.</div><div>{BOILERPLATE}</div>",
    "unclosed": f"<NAV>{LINKS}</NAV><DIV><H1>Title</H1><P><b>{ONE}<P>{TWO}<br><P>End.</DIV></span><div><p>{BOILERPLATE}",
    "adverts inside": f"<div><h1>Title</h1><p>{ONE}</p><div class='ad-slot'>{BOILERPLATE}</div><p>{TWO}</p>"
    f"<div><div><a href='/buy'>{BOILERPLATE}</a></div></div><p hidden>{BOILERPLATE}</p><p>End.</p></div>",
    "sections": f"<article><header><h1>Title</h1><p>By somebody</p></header><section><p>{ONE}</p></section>"
    f"<section><p>{TWO}</p></section><section><p>End.</p></section><footer>{BOILERPLATE}</footer>"
    f"<article><p>{BOILERPLATE * 9}</p></article></article><article><p>{BOILERPLATE}</p></article>",
    "headline apart": f"<div><div><h1>Title</h1></div><div>{BODY}</div></div><div><p>{BOILERPLATE}</p></div>",
    "wrapped paragraphs": f"<div>{BOILERPLATE}</div><div><h1>Title</h1><div><p>{ONE}</p></div><div><p>{TWO}</p></div>"
    f"<div><p>End.</p></div></div><div><p>{BOILERPLATE}</p></div>",
    "unnamed sections": f"<div><h1>Title</h1><div><p>{ONE}</p></div><div><p>{TWO}</p><p>End.</p></div>"
    f"<div><h3>Readers</h3>{READER_COMMENT * 3}</div></div><div><p>{BOILERPLATE}</p></div>",
    "captioned": f"<article><h1>Title</h1><p>{ONE}</p><div><small>Advertisement</small><p>{BOILERPLATE}</p></div><p>{TWO}</p>"
    f"<p>End.</p><section><h2>3 comments</h2><p>{BOILERPLATE * 9}</p></section></article>",
    "misleading class": f"<div><h1>Title</h1><div class='post-body comments-open'>{BODY}</div></div><div>{BOILERPLATE}</div>",
    "two headlines": f"<div><h1>Site</h1><p>A motto</p></div><div>{LINKS}</div><div>{ARTICLE}</div>"
    f"<div>{BOILERPLATE * 9}</div>",
    "linked headline": f"<div>{LINKS}</div><div><h1><a href=/story>Title</a></h1>{BODY}</div><div>{BOILERPLATE}</div>",
    "named headers": f"<div id=header><h1>Site</h1>{BOILERPLATE}</div><div><div class=entry-header><h1>Title</h1>"
    f"<p>By somebody</p></div>{BODY}</div>",
    "copyright": f"<div>{ARTICLE}<div>&copy; 2024 {BOILERPLATE}</div></div>",
    "form around all": f"<form><div>{LINKS}</div><div>{ARTICLE}</div></form>",
    "scripts": f"<head><title>{BOILERPLATE}</title><style>p>a{{}}</style></head><div title='a>b'><h1>Title</h1><p>{ONE}</p>"
    f"<script>x='</p><p>{BOILERPLATE}'</script><!-- <p>{BOILERPLATE}</p> --><blockquote><p>{TWO}</blockquote>"
    "<ul><li>End.</ul></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_article_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == f"Title\n\n{ONE}\n\n{TWO}\n\nEnd."
    )


@pytest.mark.parametrize("style", STYLES)
def test_extracts_expected_article_from_synthetic_pages(style):
    pages = [SyntheticSite(seed, style).page() for seed in range(200)]
    n_exact_matches = sum(
        extract_article_text(page) == article for page, article in pages
    )
    assert (
        n_exact_matches == len(pages)
        if style in ("semantic", "named")
        else n_exact_matches >= 0.97 * len(pages)
    )


@pytest.mark.parametrize("style", ["semantic", "named"])
def test_link_only_page_returns_empty_text(style):
    assert {
        extract_article_text(SyntheticSite(seed, style).page(has_article=False)[0])
        for seed in range(20)
    } == {""}


def test_keeps_article_links_and_drops_link_lists():
    link = "<a href=/source>The source</a>"
    page = f"<div><p>{ONE}</p><p>{link}</p>{LINKS}<ul><li>An item<li>{link}</ul><p>{TWO}</p></div>"
    assert extract_article_text(page).split("\n\n") == [
        ONE,
        "The source",
        "An item",
        "The source",
        TWO,
    ]


def test_prefers_short_article_with_headline_over_longer_boilerplate():
    assert (
        extract_article_text(
            f"<div>{BOILERPLATE}</div><div><h1>Title</h1><p>Just a word.</p></div>"
        )
        == "Title\n\nJust a word."
    )


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p>\n Fish &amp;\tch<i>ip</i>s &lt;br&gt; cost<br>&#163;3&nbsp;at <a href=/shop>the shop</a>, 1 < 2 </p>"
    assert extract_article_text(page) == "Fish & chips <br> cost £3 at the shop, 1 < 2"


def test_parses_pathological_markup_in_linear_time():
    assert (
        extract_article_text("<div>" * 30_000 + "deep" + "</span>" * 30_000) == "deep"
    )
    assert extract_article_text("<p>text</p>" + "<a x='" * 30_000) == "text"
    assert extract_article_text("<p>&#" + "9" * 9000 + ";</p><!--" * 9000) == "�"


def test_handles_edge_case_pages(spark):
    long_page = "<p>word 😀</p>" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{BOILERPLATE}</nav>{LINKS}"),
        (None, "plain"),
        (4, long_page),
        (4, long_page),
    ]
    pages_df = create_corpus_df(spark, rows, "page_id long, html string").selectExpr(
        "*", "0 AS text"
    )
    expected = Counter([(1, 0), (2, 0), (3, 0), (None, 5), (4, 399_998), (4, 399_998)])
    assert bag(extract_main_text(pages_df), "page_id", "n_chars") == expected


def test_sample_page_text_matches_article_element(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "pages")
    actual = (
        page_main_texts(spark, sample_dir).join(pages_df, ["page_id", "url"]).collect()
    )
    assert len(actual) == 250
    for row in actual:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
