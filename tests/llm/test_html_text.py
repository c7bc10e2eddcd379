"""Tests for HTML main text extraction. All pages and reader comments here are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtrail.llm.html_text import (
    SubtreeStats,
    composite_density,
    extract_main_text,
    main_text,
)
from playtrail.llm.queries import run_main_texts
from playtrail.sources.parquet import read_table
from tests.llm.corpus import sort_rows, get_physical_plan

FIRST_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs to its northern wall and gates."
SECOND_PARAGRAPH = "Fishing boats were the first to return, followed by the ferry that serves the islands."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Brief.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\nBrief.\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(8)
)
BOILERPLATE_TEXT = "Words that do not belong to the story at all. " * 9


def test_composite_density_matches_manual_calculation():
    node = SubtreeStats(100, 10, 4, 1)
    body = SubtreeStats(200, 50, 20, 8)
    base = math.log(100 / 90 * 10 + 50 / 200 * 100 + math.e)
    assert composite_density(node, body) == pytest.approx(25 * math.log(10 * 4, base))
    assert (
        composite_density(SubtreeStats(100, 100, 4, 4), body)
        == composite_density(SubtreeStats(), body)
        == 0
    )


def test_density_finds_article_without_semantic_markup():
    page = (
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div>"
        f'<div><b>More</b><ul>{NAV_LINKS_HTML}</ul></div></div><div><a href="/a">About</a> | 2020</div>'
    )
    assert main_text(page) == ARTICLE_TEXT


def test_keeps_second_article_block_above_density_threshold():
    page = f"<div>{ARTICLE_HTML}</div><div><ul>{NAV_LINKS_HTML}</ul></div><div><p>{SECOND_PARAGRAPH}</p><p>End.</p></div>"
    assert main_text(page) == f"{ARTICLE_TEXT}\n{SECOND_PARAGRAPH}\nEnd."


def test_title_determines_article_boundary():
    page = f"<ul>{NAV_LINKS_HTML}</ul><div><h1>Open</h1><div>{ARTICLE_HTML * 3}</div></div><div>{BOILERPLATE_TEXT}</div>"
    assert main_text(page) == "\n".join(
        ["Open", ARTICLE_TEXT, ARTICLE_TEXT, ARTICLE_TEXT]
    )


@pytest.mark.parametrize("tag", ["article", "main"])
def test_prefers_short_semantic_article_over_long_boilerplate(tag):
    page = (
        f"<div><p>{BOILERPLATE_TEXT}</p></div><{tag}><h1>Open</h1><p>Brief.</p></{tag}>"
    )
    assert main_text(page) == "Open\nBrief."


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}>{BOILERPLATE_TEXT}</{tag}>"
            for tag in "nav header footer aside form script style".split()
        ),
        f'<div class="cookie-notice">{BOILERPLATE_TEXT}</div>',
        f'<div id="leftSidebar"><p>{BOILERPLATE_TEXT}</p></div>',
        f'<section class="comments"><article><p>{BOILERPLATE_TEXT}</p></article></section>',
        f'<div role="dialog">{BOILERPLATE_TEXT}</div>',
        f'<p style="display: none">{BOILERPLATE_TEXT}</p>',
        f"<!-- <p>{BOILERPLATE_TEXT}</p> -->",
        f"<ul>{NAV_LINKS_HTML}</ul>",
    ],
    ids=range(14),
)
def test_removes_boilerplate_around_and_inside_article(furniture):
    page = f"{furniture}<article><h1>Open</h1>{furniture}{ARTICLE_HTML}</article>{furniture}"
    assert main_text(page) == f"Open\n{ARTICLE_TEXT}"


def test_density_threshold_applies_within_article():
    low_density_block = '<div><b>Filed</b> <i>in</i> <a href="/ports">Ports</a></div>'
    page = f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><article><h1>Open</h1><div>{ARTICLE_HTML * 2}</div>{low_density_block}"
    assert main_text(page) == f"Open\n{ARTICLE_TEXT}\n{ARTICLE_TEXT}"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_short_lines_and_sections_adjacent_to_main_content(tag):
    sections = f"<section>{ARTICLE_HTML * 3}</section><section><h2>Next</h2><p>Soon.</p></section>"
    page = f"<{tag}><h1>Open</h1><h2>At last</h2>{sections}The end.</{tag}>"
    assert main_text(page) == "\n".join(
        ["Open\nAt last", *[ARTICLE_TEXT] * 3, "Next\nSoon.\nThe end."]
    )


@pytest.mark.parametrize(
    "dropped", [f"<ul>{NAV_LINKS_HTML}</ul>", '<div class="ad">Buy</div>'], ids=[0, 1]
)
def test_dropped_block_leaves_line_break(dropped):
    assert (
        main_text(f"<div>{FIRST_PARAGRAPH}{dropped}{SECOND_PARAGRAPH}</div>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "thread",
    [
        f"<div><b>reader</b><p>{BOILERPLATE_TEXT}</p></div>" * 5,
        "<ol>"
        + f'<li><div><a href="/u">reader</a> May 3</div><p>{BOILERPLATE_TEXT}</p></li>'
        * 5
        + "</ol>",
        "<h3>Comments (5)</h3>" + f"<div><p>{BOILERPLATE_TEXT}</p></div>" * 5,
    ],
    ids=["bylines", "list", "heading"],
)
def test_removes_unlabeled_comments_longer_than_article(thread):
    assert (
        main_text(f'<div class="a">{ARTICLE_HTML}</div><div class="b">{thread}</div>')
        == ARTICLE_TEXT
    )
    assert (
        main_text(f"<div><h1>Open</h1>{ARTICLE_HTML}{thread}</div>")
        == f"Open\n{ARTICLE_TEXT}"
    )


def test_forum_posts_and_faqs_are_not_classified_as_comments():
    posts_html = f"<div><b>Why?</b><p>{FIRST_PARAGRAPH}</p></div>" * 3
    lines = [f"Why?\n{FIRST_PARAGRAPH}"] * 3
    assert main_text(f"<div>{posts_html}</div>") == "\n".join(lines)
    page = f"<article><h1>Open</h1>{ARTICLE_HTML}{posts_html}</article>"
    assert main_text(page) == "\n".join(["Open", ARTICLE_TEXT, *lines])


def test_keeps_wrapper_elements_and_article_header():
    page = (
        '<header><h1>The Gazette</h1></header><form><div class="layout-sidebar">'
        f'<article class="tag-social"><header><h1>Open</h1></header>{ARTICLE_HTML}</article></div></form>'
    )
    assert main_text(page) == f"Open\n{ARTICLE_TEXT}"


def test_handles_block_elements_entities_and_malformed_markup():
    page = (
        '<script>t="</p>"</script><article><h2>A &amp;\n\t B&#33;</h3><p><b>un<i>closed<br>line'
        '<p>See <a href="/x">this</a>, &lt;b&gt;.</span><ul><li>one<li>two</ul>'
        "<table><tr><td>x<td>y"
    )
    assert main_text(page) == "A & B!\nunclosed\nline\nSee this, <b>.\none\ntwo\nx\ny"


def test_content_with_sidebar_class_is_not_boilerplate():
    assert (
        main_text(f'<div class="content-with-sidebar">{ARTICLE_HTML}</div>')
        == ARTICLE_TEXT
    )


def test_decodes_very_long_numeric_character_references():
    assert main_text(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A\ufffd"


def test_parses_declarations_and_quoted_brackets_as_markup_and_bare_bracket_as_text():
    page = """<?xml?><![x]><!--><TITLE>t<P title="a>b" lang=en>1 < 2<svg/> too<p CLASS = 'ad'>no"""
    assert main_text(page) == "1 < 2 too"


@pytest.mark.parametrize("opening", ["<a ", '<a b="', "<!--", "<script>", "</"])
def test_parses_unterminated_markup_in_single_pass(opening):
    assert main_text(ARTICLE_HTML + opening * 200_000) == ARTICLE_TEXT


@given(
    st.lists(
        st.sampled_from([*"<>/&#;![]-=\"' x", "<p>", "</a>", "<li>", "<h1>", "<nav>"])
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_rows(spark):
    pages = [
        None,
        "",
        "<nav>menu</nav>",
        "bare text",
        "<div>" * 20_000 + "deep",
        ARTICLE_HTML * 5000,
    ]
    texts = ["", "", "", "bare text", "deep", "\n".join([ARTICLE_TEXT] * 5000)]
    rows = [(n or None, None, page, "clash") for n, page in enumerate(pages)]
    pages_df = spark.createDataFrame(
        rows * 2, "page_id bigint, url string, html string, text string"
    )
    extracted_df = extract_main_text(pages_df)
    expected = [(n or None, None, text) for n, text in enumerate(texts)]
    assert sort_rows(extracted_df.collect()) == sort_rows(expected * 2)
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    expected = []
    for page in read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert sort_rows(run_main_texts(spark, sample_dir).collect()) == sort_rows(expected)
