"""Tests for main text extraction from HTML. All pages are synthetic."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areajoin.llm.main_text import extract_main_text, main_text
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import random_prose, table

_RNG = random.Random(8)
BLOCKS = [
    "A headline",
    random_prose(_RNG, 6),
    "Short.",
    random_prose(_RNG, 3),
    random_prose(_RNG, 4),
]
HEADLINE, *PARAGRAPHS = [
    f"<h1>{BLOCKS[0]}</h1>",
    *(f"<p>{block}</p>" for block in BLOCKS[1:]),
]
BODY = "".join(PARAGRAPHS)
ARTICLE_HTML = HEADLINE + BODY
LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))
NOTICE = "We use cookies to improve your experience on this site."
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{random_prose(_RNG, 9)}</p></div>" for _ in range(6)
)

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article><header>{HEADLINE}</header>{BODY}"
        f"<footer>Filed under news</footer></article></main><aside>{COMMENTS_HTML}</aside><footer>{NOTICE}</footer>"
    ),
    "named parts": (
        f'<div class="page has-sidebar"><div id="cookieBar">{NOTICE}</div><div class="post tag-ads">{ARTICLE_HTML}</div>'
        f'<div id="comments">{COMMENTS_HTML}</div><div class="site-footer">{NOTICE}</div></div>'
    ),
    "no hints at all": f"<div><ul>{LINKS}</ul></div><div>{NOTICE}</div><div>{ARTICLE_HTML}</div><div><p>{NOTICE}</p></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td>{NOTICE}<tr><td>{NOTICE}</table>",
    "headline apart": f"<ul>{LINKS}</ul><div>{HEADLINE}<div>{BODY}</div><div><ul>{LINKS}</ul></div></div>",
    "sections": f"<div><section>{HEADLINE}{PARAGRAPHS[0]}</section><section>{''.join(PARAGRAPHS[1:])}</section></div>",
    "clutter within": (
        f'<article>{HEADLINE}{PARAGRAPHS[0]}<div class="advert">{NOTICE}</div><script>x = "<p>no</p>"</script>'
        f'{"".join(PARAGRAPHS[1:])}<p hidden>{NOTICE}</p><form><label>Email</label></form><ul>{LINKS}</ul></article>'
    ),
    "one form around all": f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div></form>",
    "nothing closed": f"<html><head><title>Tab</title><body><div>{ARTICLE_HTML.replace('</p>', '').replace('</h1>', '')}",
    "site name as heading": (
        f"<div><div><h1>Site</h1></div><div>{ARTICLE_HTML.replace('h1', 'h2')}</div><div>{NOTICE}</div></div>"
    ),
    "line breaks": f"<ul>{LINKS}</ul><div>{HEADLINE}{'<br><br>'.join(BLOCKS[1:])}</div><div>{NOTICE}</div>",
    "misleading names": f'<article><h1 id="related-work">{BLOCKS[0]}</h1>{BODY}</article>'.replace(
        "<p>Short.</p>", '<pre><span class="comment">Short.</span></pre>'
    ),
    "meaningless names": (
        f'<div class="a1"><p>{NOTICE}</p><div class="b2">{ARTICLE_HTML}<div><a href="/x">Buy now</a></div></div>'
        f'<div class="c3"><p>{random_prose(_RNG, 5)}</p><p>{random_prose(_RNG, 5)}</p></div></div>'
    ),
    "two columns": (
        f'<ul>{LINKS}</ul><div><div class="text">{HEADLINE}{"".join(PARAGRAPHS[:2])}</div><div>{NOTICE}</div></div>'
        f'<div><div class="text">{"".join(PARAGRAPHS[2:])}</div></div>'
    ),
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>",
    "far more comments than article": f"<main><article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML * 20}</div></main>",
    "comments as nested articles": f"<article>{ARTICLE_HTML}<section>{COMMENTS_HTML.replace('div', 'article')}</section></article>",
    "comments as properties": f'<article>{ARTICLE_HTML}<div itemprop="comment">{COMMENTS_HTML}</div></article>',
    "body as nested article": f"<article>{HEADLINE}{PARAGRAPHS[0]}<article>{''.join(PARAGRAPHS[1:])}",
    "comments under a heading": f"<article>{ARTICLE_HTML}<section><h2>6 Comments</h2>{COMMENTS_HTML}</section></article>",
    "comments under a heading, side by side": f"<div>{ARTICLE_HTML}<div><h3>Kommentare (6)</h3></div>{COMMENTS_HTML}</div>",
    "long comments under a heading": f"<div>{ARTICLE_HTML}</div><div><h3>Comments</h3>{PARAGRAPHS[0] * 40}</div>",
    "insert under a heading": (
        f"<article>{HEADLINE}{PARAGRAPHS[0]}<h3>Related stories</h3><ul><li>{NOTICE}</ul>{''.join(PARAGRAPHS[1:])}"
    ),
    "labelled advert": f"<article>{HEADLINE}<div><span>Advertisement</span><p>Buy now.</p></div>{BODY}</article>",
    "label over the body": f"<article>{HEADLINE}<div><div>Advertisement</div>{BODY}</div></article>",
    "article named like comments": f'<article class="comments-open">{ARTICLE_HTML}</article><div id=comments>{COMMENTS_HTML}</div>',
    "wrapper named like a sidebar": (
        f'<div class="sidebar-right"><article>{ARTICLE_HTML.replace("h1", "h2")}</article></div><div>{NOTICE}</div>'
    ),
    "stray end tag": f"<span><div>{ARTICLE_HTML.replace('</p>', '</span></p>')}</div><div>{NOTICE}</div>",
    "odd comments": f"<!-- note --!><article>{HEADLINE}<!-->{BODY}</article><!-- <p>{NOTICE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a&amp;b &lt;p&gt;&#x1F600;\n\t<b>bo</b>ld <a href=x>link</a>&nbsp;end<br>next</p>loose<li>item"
    assert main_text(page) == "a&b <p>😀 bold link end\nnext\nloose\nitem"


def test_preserves_content_that_only_resembles_boilerplate():
    sentence = '<p>A <span class="share">share</span> of <b>advertisement</b><span class="ad">Buy now</span>.</p>'
    sections = '<section id="social-life"><h2>Social life</h2></section><section id="share"><h2>Share</h2></section>'
    text = main_text(f"<article>{ARTICLE_HTML}{sentence}{sections}</article>")
    assert text.split("\n") == [*BLOCKS, "A share of advertisement.", "Social life"]


@pytest.mark.parametrize(
    "piece",
    [
        "<!-- a ",
        "<!-- a >",
        "<a ",
        '<a b=">" ',
        "</a ",
        "<? ",
        "<div><h2>Comments</h2>",
    ],
)
def test_parses_repeated_unclosed_markup_within_time_limit(piece):
    start_time = time.process_time()
    assert (
        main_text(f"<article>{ARTICLE_HTML}</article>{piece * 20_000}").split("\n")
        == BLOCKS
    )
    assert time.process_time() - start_time < 5


_HTML_FRAGMENTS = "<p> </p> <div> </div> <a href=x> </a> <nav> <main> <article> <td> <![x <!-- <? < > &# & <script> a".split()
_HTML_FRAGMENTS += (
    "<h1> <h2> </h2> <section> <span> </span> Comments Advertisement".split()
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*_HTML_FRAGMENTS, " ", "<a href=x>", "\x00", "9" * 5000]))
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(pieces):
    text = main_text("".join(pieces))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_extract_main_text_preserves_columns_and_returns_full_text(spark):
    paragraphs = [f"Paragraph {number}." for number in range(8000)]
    text_by_html = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "<div>" * 5000 + "deep": "deep",
    }
    text_by_html["<p>".join(paragraphs)] = "\n".join(paragraphs)
    pages_df = table(
        spark,
        [(None, html, "stale") for html in [*text_by_html, ""]],
        "url string, html string, text string",
    )
    assert_same_rows(
        collect_rows(extract_main_text(pages_df)),
        [(None, html, text_by_html[html]) for html in [*text_by_html, ""]],
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
