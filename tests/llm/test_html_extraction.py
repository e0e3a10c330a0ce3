"""Tests for main-text extraction: boilerplate removal and per-host voting. All pages are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from tidemark.llm import html_extraction
from tidemark.llm.html_extraction import extract_main_text
from tidemark.llm.page import Page

PAGES_SCHEMA = "page_id bigint, url string, html string"
ARTICLE_TEXT = (
    "The story goes on, and on, for long enough to be the main thing on its page."
)
COMMENT_TEXT = "Somebody had a great deal to say about it. " * 12
FRAGMENTS = [
    " ",
    *"< > </ / p div body article svg td br a nav ' \" = class ad & ; <!-- x".split(),
]

BOILERPLATE_HTML = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style><script>a = "</p>" < 1</script></head>
<body class="has-sidebar single"><header><h1>Site</h1><nav><ul><li><a href="/">Home</a></ul></nav></header>
<div class="cookieNotice">We use cookies.</div><!-- <p>hidden</p> -->
<main><article><header><h1>Fish &amp; chips</h1><p>By a writer</p></header>
<p title="a > b">First   <b>bo</b>ld,\n <a href="/x">linked</a>&nbsp;&#x1F600; &lt;p&gt; 1 < 2.
<span class="ad">Buy!</span><div class="ad-slot">Buy more!</div><p>{ARTICLE_TEXT}<br>Broken.<p hidden>Unseen.</p>
<ul><li>One<li>Two</ul><table><tr><td>Left<td>Right</table><form><label>Mail</label><p>Sign up.</p></form>
<div class="x1"><a href="/a">Other story</a> <a href="/b">And another</a></div>
<section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></article></main>
<aside><p>{COMMENT_TEXT}</p></aside><footer>&copy; Site</footer>"""


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            BOILERPLATE_HTML,
            [
                "Fish & chips",
                "First bold, linked 😀 <p> 1 < 2.",
                ARTICLE_TEXT,
                "Broken.",
                "One",
                "Two",
                "Left",
                "Right",
            ],
        ),
        (
            f"<div>Top</div><div><h1>Title</h1><div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div></div>",
            ["Title", ARTICLE_TEXT, ARTICLE_TEXT],
        ),
        (
            f"<div>Top</div><div><div class=part>{ARTICLE_TEXT * 3}</div><div class=part>End.</div></div>",
            [ARTICLE_TEXT * 3, "End."],
        ),
        (
            f"<form><div class=sidebar-layout><div><h1>Title</h1><p>{ARTICLE_TEXT}</div></div></form>",
            ["Title", ARTICLE_TEXT],
        ),
        (
            f"<table><tr><td><a href=/>Home</a> Top<td><p>{ARTICLE_TEXT}</table>",
            [ARTICLE_TEXT],
        ),
        (
            f"<ARTICLE><P>{ARTICLE_TEXT}</b></div></P><p>Cut <a href='x",
            [ARTICLE_TEXT, "Cut"],
        ),
        (
            "<nav>Home</nav><div class=ad>Buy!</div><article></article><footer>End</footer>",
            [],
        ),
        (f"<header><h1>Site</h1></header><p>{ARTICLE_TEXT}", [ARTICLE_TEXT]),
        (
            f"<div><ul>{'<li><a href=/>A long menu entry</a>' * 40}</ul><article><p>Brief.</article></div>",
            ["Brief."],
        ),
        (
            f"<article class='tag-social comments-open'><h1>Title</h1></article><aside>{COMMENT_TEXT}</aside>",
            ["Title"],
        ),
        ("Just text", ["Just text"]),
    ],
)
def test_extracts_main_text_from_single_page(html, blocks):
    assert Page(html).main_text() == "\n".join(blocks)


@pytest.mark.parametrize(
    "piece", "<div>|<p a='|<!--|<script>|<a |</x>|&#9|<|<svg>|<li><ul>".split("|")
)
def test_parses_long_runs_of_malformed_markup(piece):
    assert Page(
        f"<article>{ARTICLE_TEXT}</article>{piece * 50_000}{'9' * 5000}"
    ).main_text()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(fragments):
    text = Page("".join(fragments)).main_text()
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


@pytest.mark.parametrize("broadcast_paths", [1000, 0])
def test_host_voting_selects_article_over_longer_comments(
    frame, monkeypatch, broadcast_paths
):
    def build_html(page_id, article, comments):
        return f'<div class="w"><div class="k p{page_id}"><p>{article}</div></div><div class="q"><p>{comments}</div>'

    monkeypatch.setattr(html_extraction, "BROADCAST_PATHS", broadcast_paths)
    typical_pages = [
        (
            page_id,
            f"https://www.news.example/{page_id}",
            build_html(page_id, ARTICLE_TEXT, "Nice."),
        )
        for page_id in range(5)
    ]
    urls = ["HTTP://user@News.example:80?x", "https://other.example/", None]
    comment_heavy_pages = [
        (page_id, url, build_html(page_id, "Short.", COMMENT_TEXT))
        for page_id, url in enumerate(urls, 5)
    ]
    other_layout_page = (
        8,
        "https://news.example/about",
        f"<main><p>{ARTICLE_TEXT}</main>",
    )
    result_df = extract_main_text(
        frame(PAGES_SCHEMA, *typical_pages, *comment_heavy_pages, other_layout_page)
    )
    expected = [
        *[ARTICLE_TEXT] * 5,
        "Short.",
        COMMENT_TEXT.strip(),
        COMMENT_TEXT.strip(),
        ARTICLE_TEXT,
    ]
    assert collect_sorted_rows(result_df, "page_id", "text") == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows(frame):
    long_page = f"<article>{f'<p>{ARTICLE_TEXT}' * 20_000}"
    rows = [
        (None, None, "<p>😀é"),
        (1, "no url", None),
        (2, "", ""),
        (2, "", ""),
        (3, "http://[::1]/", long_page),
    ]
    assert collect_sorted_rows(
        extract_main_text(with_conflicting_columns(frame(PAGES_SCHEMA, *rows)))
    ) == [
        (None, None, "😀é", 2),
        (1, "no url", "", 0),
        *[(2, "", "", 0)] * 2,
        (
            3,
            "http://[::1]/",
            "\n".join([ARTICLE_TEXT] * 20_000),
            20_000 * (len(ARTICLE_TEXT) + 1) - 1,
        ),
    ]
    assert extract_main_text(frame(PAGES_SCHEMA)).isEmpty()
