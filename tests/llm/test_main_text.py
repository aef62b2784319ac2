"""Tests for main-text extraction, using synthetic pages."""

import re
import time
from html import unescape

import pytest
from pyspark.sql.functions import lit

from botsift.llm import queries
from botsift.llm.main_text import extract_main_text, main_text
from botsift.session import create_local_dataframe
from tests.llm.support import generate_text
from tests.support import assert_same_rows, read_sample_table

FIRST = generate_text(70, 1)
SECOND = generate_text(60, 2)
ASIDE = generate_text(12, 3)
BODY = f"<p>{FIRST}</p><p>Yes.</p><h2>More</h2><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"<h1>Title</h1>{BODY}"
EXPECTED_TEXT = f"Title\n{FIRST}\nYes.\nMore\n{SECOND}\nEnd."
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
LONG_COMMENT = generate_text(300, 4)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}"
        f"<footer>{ASIDE}</footer><article><p>{LONG_COMMENT}</p></article></article></main>"
        f"<aside><p>{ASIDE}</p></aside><form><p>{ASIDE}</p><input></form><footer>{ASIDE}</footer>"
    ),
    "named boxes": (
        f'<div class="cookie-banner"><p>{ASIDE}</p></div><div class="page has-sidebar">'
        f'<div id="text">{ARTICLE}</div><div id=sidebar><p>{LONG_COMMENT}</p></div>'
        f'<div class="userComments"><p>{LONG_COMMENT}</p></div></div>'
    ),
    "nameless boxes": (
        f"<div>{MENU}</div><div><p>{ASIDE}</p></div><div>{ARTICLE}</div>"
        f"<div><div><b>Ann</b><p>{generate_text(90, 5)}</p></div></div><div>{ASIDE}</div>"
    ),
    "meaningless names": (
        f'<div class="c1">{generate_text(40, 6)}</div><div class="c2">{ARTICLE}</div>'
        f'<div class="c3"><p>{generate_text(40, 7)}</p>{MENU}</div>'
    ),
    "flat": f"<div>{ASIDE}</div>{MENU}{ARTICLE}{MENU}<div>{ASIDE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{ASIDE}<tr><td>{ASIDE}</table>",
    "title apart": f"<div><h1>Title</h1><div>{BODY}</div></div><div><p>{ASIDE}</p></div>",
    "title in a header": f"<article><header><h1>Title</h1></header>{BODY}</article>",
    "split by an advert": (
        f"<div><h1>Title</h1><p>{FIRST}</p><p>Yes.</p></div><div class='ad'>{ASIDE}</div>{MENU}"
        f"<div><h2>More</h2><p>{SECOND}</p><p>End.</p></div><div><p>{ASIDE}</p></div>"
    ),
    "divs as paragraphs": f"{MENU}<div>{ARTICLE.replace('p>', 'div>')}</div><div>{ASIDE}</div>",
    "in one form": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div><footer>{ASIDE}</footer></form>",
    "no end tags": f"<nav>{MENU}</nav><div>{ARTICLE.replace('</p>', '')}<footer>{ASIDE}",
    "names run together": (
        f"<div>{ARTICLE}<ol class=commentlist><li>{LONG_COMMENT}</ol>"
        f"<p id=sitefooter>{ASIDE}<p class=cookiebar>{ASIDE}</div>"
    ),
    "comments under a heading": (
        f"<div>{ARTICLE}</div><div><h3>2 Comments</h3><p>{LONG_COMMENT}<p>{ASIDE}</div>"
    ),
    "labelled boxes in the article": (
        f"<article><h1>Title</h1><div><small>Advertisement</small><p>{ASIDE}</div>{BODY}"
        f"<section><h2>Reader comments (1)</h2><p>{LONG_COMMENT}</section></article>"
    ),
    "article named like clutter": (
        f'<div class="content-sidebar-wrap"><article class="comments-open">{ARTICLE}</article>'
        f'</div><div id="comments"><p>{LONG_COMMENT}</p></div>'
    ),
    "a box for each paragraph": (
        f"<div>{ASIDE}</div><div><h1>Title</h1>"
        + re.sub("<(p|h2)>.*?</(p|h2)>", r'<div class="b">\g<0></div>', BODY)
        + f"<div><p>{ASIDE}</p></div></div>"
    ),
    "rows of a grid": "".join(
        f'<div class="row">{part}</div>'
        for part in (f"<p>{ASIDE}", ARTICLE, f"<p>{ASIDE}")
    ),
    "a label above the article": f"<div><div>Advertisement</div>{ARTICLE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = (
        "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body>"
    )
    assert main_text(f"{head}{LAYOUTS[layout]}</body></html>") == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("article", "text"),
    [
        ("<article><h1>Title</h1><p>Yes.</p></article>", "Title\nYes."),
        (
            '<div role="main"><h1>Title</h1><div><p>Not quite.</p></div></div>',
            "Title\nNot quite.",
        ),
        (f'<div class="post-content"><p>{SECOND}</p></div>', SECOND),
    ],
)
def test_prefers_short_article_with_semantic_markup_over_longer_div(article, text):
    assert main_text(f"<div><div><p>{FIRST}</p></div></div>{article}") == text


def test_prefers_article_over_notice_under_site_heading():
    header = f"<div><h1>Site</h1></div><div><p>{ASIDE}</p></div>"
    assert (
        main_text(f'<div id="main">{header}<div>{BODY}</div></div>')
        == EXPECTED_TEXT.partition("\n")[2]
    )


@pytest.mark.parametrize(
    ("page", "part"),
    [
        ("<main>{}</main>", "<section>{}</section>"),
        ("<main>{}</main>", "<div><div>{}</div></div>"),
        ("<main>{}</main>", '<div class="content">{}</div>'),
        ('<div class="post">{}</div>', "<div>{}</div><aside>Buy now</aside>"),
        ('<div id="content">{}</div>', "<div>{}</div>"),
        ("<div>{}</div>", "<section>{}</section>"),
    ],
)
@pytest.mark.parametrize("longest", range(3))
def test_keeps_short_leading_and_trailing_sections(page, part, longest):
    texts = [generate_text(150 if i == longest else 20, i) for i in range(3)]
    headings = ["<h1>Title</h1>", "<h2>More</h2>", "<h2>End</h2>"]
    parts = [
        part.format(f"{h}<p>{text}</p>")
        for h, text in zip(headings, texts, strict=True)
    ]
    notice = f"<div><p>{ASIDE}</p></div>"
    teaser = f"<article><p>{ASIDE}</p></article>"
    html = notice + page.format("".join(parts) + teaser) + notice
    assert main_text(html) == "Title\n{}\nMore\n{}\nEnd\n{}".format(*texts)


def test_keeps_short_intro_when_title_is_in_separate_div():
    html = f"<main><div><h1>Title</h1></div><div><p>{ASIDE}</p></div><div>{BODY}</div></main>"
    assert main_text(html) == EXPECTED_TEXT.replace("Title", f"Title\n{ASIDE}")


@pytest.mark.parametrize(
    "article",
    [f"<h1>Title</h1><article>{BODY}</article>", f'<div class="post">{ARTICLE}</div>'],
)
def test_excludes_sibling_of_article_with_semantic_markup(article):
    assert (
        main_text(f"<main>{article}<div><p>{ASIDE}</p></div></main>") == EXPECTED_TEXT
    )


def test_prefers_article_over_teaser():
    teasers = f"<div><article><h2>Next</h2><p>{ASIDE}</p></article></div>"
    assert main_text(f"{teasers}<div>{ARTICLE}</div>") == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a \n\t b&nbsp;c </p><p></p><P>d<br/>e", "a b c\nd\ne"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &nosuch; R&D",
            "<b> &amp; é😀 &nosuch; R&D",
        ),
        (
            "<p>un<b>broken</b> <a href=x>link</a>, 1 < 2 > 0",
            "unbroken link, 1 < 2 > 0",
        ),
        ('<p title="a>b">x<script>"</p><p>no"</script>y<!-- <p>no -->z', "xyz"),
        (
            "<p>shown<span hidden>no</span><button>no</button><svg><text>no</text></svg>",
            "shown",
        ),
        ('<p class="overflow hidden" title="is hidden">shown', "shown"),
        (
            '<h2 class="header">a</h2><pre>b <i class="comment"># c</i></pre>',
            "a\nb # c",
        ),
        ("<p>cut <a href='", "cut"),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_handles_markup_entities_and_whitespace(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<div>x",
        "<b>x</i>",
        "<!--",
        "<script ",
        "<div><p>x</div>",
        "<ul>comments",
        "<main>x",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 5_000
    rows = [(1, None), (2, ""), (3, "<p>é😀"), (3, "<p>é😀"), (None, long_page)]
    pages_df = create_local_dataframe(spark, rows, "page_id long, html string")
    pages_df = pages_df.withColumns({"TEXT": lit(1), "row": lit("kept"), "a.b": lit(2)})
    result_df = extract_main_text(pages_df)
    assert result_df.columns == ["page_id", "html", "row", "a.b", "text", "n_chars"]
    long_text = "\n".join([FIRST] * 5_000)
    expected = [
        (1, "", 0),
        (2, "", 0),
        (3, "é😀", 2),
        (3, "é😀", 2),
        (None, long_text, len(long_text)),
    ]
    assert_same_rows(result_df.select("page_id", "text", "n_chars"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_match_article_elements_on_sample_data(spark, data):
    def extract_article_text(html):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        lines = (
            " ".join(unescape(block.replace("<b>", "")).split()) for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_sample_table(data, "pages").to_pylist()
    expected = [(page["page_id"], extract_article_text(page["html"])) for page in pages]
    assert_same_rows(
        queries.page_texts(spark, data).select("page_id", "text"), expected
    )
