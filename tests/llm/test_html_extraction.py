"""Tests for main-text extraction from synthetic HTML pages."""

import time

import pytest

from stackwarden.llm.html_containers import Page
from stackwarden.llm.html_extraction import extract_main_text
from tests.llm.corpus import (
    LONG_TEXT,
    PAGES_SCHEMA,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows

MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
LAYOUTS = [
    """<!DOCTYPE html><title>Site</title><script>if (a < b) say("</p>")</script>
    <header><h1>Site</h1></header><nav>{menu}</nav><main><article>{article}
    <div class="adSlot">{other}</div><form><label>{other}</label></form></article>
    <section id="comments"><article><p>{other}</p></article></section></main>
    <aside><p>{other}</p></aside><footer>{other}</footer>""",
    """<body class="has-sidebar"><div id="cookie-notice"><p>{other}</div><div class="wrap">
    <div class="post-17 tag-social">{article}<ul>{menu}</ul><div hidden>{other}</div></div>
    <div class="sidebar"><p>{other}</div></div><div role=contentinfo>{other}</div>""",
    """<TABLE><TR><TD><UL>{menu}</UL><TD>{article}<TR><TD>All rights reserved</TABLE>""",
    """<form id="page"><div class="content-sidebar-wrap"><div class="story">{article}</div>
    <div style="display: none">Loading</div></div></form>""",
    """<div class="cookiebar">{other}</div><div class="commentary">{article}
    <div class="k7"> <h3><b>12</b> Comments</h3><p>{other}</div></div><p id=myfooter>{other}""",
]


def extract_best_text(html: str) -> str:
    page = Page(html)
    return page.text([page.best()])


def non_semantic_page(page_number: int, article: str, boilerplate: str) -> str:
    return f'<div class="a-{page_number}"><p>{article}</p></div><div class="b"><p>{boilerplate}</p></div>'


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    blocks = [
        random_text(5, 1),
        random_text(40, 2),
        random_text(3, 3),
        random_text(30, 4),
    ]
    article = "<h1>{}</h1><p>{}<ul><li>{}</ul><div><p>{}</div>".format(*blocks)
    html = layout.format(menu=MENU, article=article, other=random_text(200, 5))
    assert extract_best_text(html) == " ".join(blocks)


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a\n\t b </p><p>c<br>d<p>e</P>f", "a b c d e f"),
        ("<p>un<b>bro<i>k</b>en</i> <a href=x>link</a>.", "unbroken link."),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;&bogus; &copy",
            "<b> &amp; é😀 &bogus; ©",
        ),
        ("<p title='a > b'>1 < 2 <!-- <p>no --> > 0<img alt=\">\">", "1 < 2 > 0"),
        ("<p>a<span class=ad><span>no</span>no</span>b</div></span>", "ab"),
        ("<p>a<svg><title/><text>no</text></svg> b<script>no", "a b"),
        ("<div class=sidebar-left><article><h1>a</h1>b</article></div>", "a b"),
        ("<div id=page-with-ads><pre>a <i class=comment># b</i></pre></div>", "a # b"),
        pytest.param(f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd", id="long"),
        ("no markup", "no markup"),
        ("<nav>only a menu</nav><p", ""),
    ],
)
def test_extracted_text_matches_browser_rendering(html, text):
    assert extract_best_text(html) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b><p>x",
        "<",
        "<a b='",
        "<!--",
        "</x>",
        "<li><b>",
        "<h2>",
        "<script/>",
        "<title ",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_best_text(piece * 60_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_host_consensus_overrides_per_page_selection(request, session):
    articles = [*(random_text(50, n) for n in range(8)), "Brief.", ""]
    rows = [
        (
            n,
            f"https://Blog.example/{n}",
            non_semantic_page(n, article, random_text(20, 100 + n)),
        )
        for n, article in enumerate(articles)
    ]
    rows.append(
        (10, "https://blog.example/other", "<article><p>Another template</article>")
    )
    rows.append((11, "https://alone.example/", rows[8][2]))
    result_df = extract_main_text(
        make_dataframe(request.getfixturevalue(session), PAGES_SCHEMA, rows)
    )
    assert collect_sorted_rows(result_df, "page_id", "text", "by_consensus") == [
        *((n, article, True) for n, article in enumerate(articles)),
        (10, "Another template", False),
        (11, random_text(20, 108), False),
    ]


def test_repeated_notice_counts_once_toward_consensus(spark):
    articles = [random_text(80 if n < 4 else 5, n) for n in range(12)]
    notice = random_text(40, 99)
    rows = [
        (n, "http://x/", non_semantic_page(n, text, notice))
        for n, text in enumerate(articles)
    ]
    result_df = extract_main_text(make_dataframe(spark, PAGES_SCHEMA, rows))
    assert collect_sorted_rows(result_df, "page_id", "text") == list(
        enumerate(articles)
    )


def test_returns_one_row_per_edge_case_page(spark):
    rows = [
        (None, "no address", "<p>a"),
        (1, None, None),
        (2, "http://x/", ""),
        *[(3, "http://x/", "<p>twice")] * 2,
        (4, "http://x/", f"<p>{LONG_TEXT}"),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(make_dataframe(spark, PAGES_SCHEMA, rows))
    )
    assert collect_sorted_rows(result_df, "page_id", "url", "text") == [
        (page_id, url, (html or "").removeprefix("<p>")) for page_id, url, html in rows
    ]
