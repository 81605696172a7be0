"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarterbook.llm import queries
from quarterbook.llm.html_text import extract_main_text, with_main_text
from tests.llm.support import (
    assert_only_adds_columns,
    collect_column_by_id,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    table,
)
from tests.support import make_df

PARAGRAPH_TEXTS = [
    f"Paragraph {n} tells, at some length, what happened; it has commas, and it ends. Then more."
    for n in range(4)
]
PARAGRAPHS_HTML = "".join(f"<p>{text}</p>" for text in PARAGRAPH_TEXTS)
BOILERPLATE_TEXT = (
    "Well, I say, this is long; longer, even, than the article. Really! " * 20
)


def extract_text_blocks(page):
    return extract_main_text(page).split("\n\n")


def test_density_ratios_identify_article_without_semantic_markup():
    page = f"""
        <div class=a><div class=b><a href=/>Home</a> <a href=/n>News</a></div>
        <div class=c>Buy now</div><h1>Title</h1>
        <div class=d>{PARAGRAPHS_HTML}<ul><li>one<li>two</ul><div class=e>Sale</div><p>End</div>
        <div class=f><h3>More</h3><p>A short teaser</p><p>Another one</p></div>
        <div class=g>Example Press 2020</div></div>"""
    assert extract_text_blocks(page) == ["Title", *PARAGRAPH_TEXTS, "one", "two", "End"]


@pytest.mark.parametrize(
    "naming", ["", " class=c{}"], ids=["unnamed", "meaningless names"]
)
@pytest.mark.parametrize("paragraph", ["<p>{}</p>", "<div>{}</div>", "{}<br> <br>"])
def test_separates_article_from_comments_and_teasers_without_hints(naming, paragraph):
    rng = random.Random(0)

    def make_sentences(count):
        return " ".join(
            f"{generate_text(rng.randint(3, 14), rng.random())}." for _ in range(count)
        )

    def make_div(class_id, *content):
        return f"<div{naming.format(class_id)}>{''.join(content)}</div>"

    def is_extraction_exact():
        article = [make_sentences(rng.randint(1, 6)) for _ in range(rng.randint(3, 12))]
        comments = [
            make_div(1, "<h4>Reader</h4><p>", make_sentences(rng.randint(1, 4)))
            for _ in range(9)
        ]
        columns = make_div(
            2,
            make_div(3, "<h1>Title</h1>", *map(paragraph.format, article)),
            make_div(4, "<h3>Replies</h3>", *comments),
            make_div(
                5, "<h3>Also</h3>", *(f"<p>{make_sentences(2)}" for _ in range(3))
            ),
        )
        page = (
            make_div(6, f"<p>{make_sentences(2)}")
            + make_div(7, "<a href=/>Home</a>")
            + columns
        )
        return extract_text_blocks(page + make_div(8, make_sentences(2))) == [
            "Title",
            *article,
        ]

    assert sum(is_extraction_exact() for _ in range(200)) >= 196


def test_extracts_headline_and_body_from_separate_containers():
    page = (
        f"<div><h1>Title</h1><p>{PARAGRAPH_TEXTS[0]}</div><div>{PARAGRAPHS_HTML}</div>"
    )
    assert extract_text_blocks(page) == ["Title", PARAGRAPH_TEXTS[0], *PARAGRAPH_TEXTS]


def test_extracts_article_from_table_layout():
    page = f"<table><tr><td class=l><p>Weather<p>Sport<td class=r>{PARAGRAPHS_HTML}</table>"
    assert extract_text_blocks(page) == PARAGRAPH_TEXTS


@pytest.mark.parametrize(
    "furniture",
    [
        "<header>{}</header>",
        "<nav><p>{}</nav>",
        "<aside><article>{}</article></aside>",
        "<form><p>{}</p></form>",
        '<div id="cookieNotice">{}</div>',
        '<section class="user-comments"><article><p>{}</article></section>',
        '<div role="contentinfo">{}</div>',
        "<div hidden><p>{}</div>",
        '<div style="display: none">{}</div>',
        "<script>'</p>{}'</script>",
        "<style>{}</style>",
        "<noscript><p>{}</noscript>",
        "<!-- <p>{} -->",
        "<ul><li><a href=/>{}</a></ul>",
    ],
)
def test_removes_boilerplate_regardless_of_length(furniture):
    boilerplate = furniture.format(BOILERPLATE_TEXT)
    assert (
        extract_main_text(
            f"<body>{boilerplate}<article><p>Hi</p></article>{boilerplate}"
        )
        == "Hi"
    )
    assert extract_main_text(boilerplate) == ""


def test_keeps_all_article_content_except_boilerplate():
    page = f"""
        <form><div class="has-sidebar"><main><article><header><h1>Title</h1></header>
        <div>{PARAGRAPHS_HTML}</div><div class=ad>{BOILERPLATE_TEXT}</div><blockquote>So</blockquote>
        <table><tr><td>1<td>2</table><p><a href=/>Source</a></article></main></div></form>"""
    assert extract_text_blocks(page) == [
        "Title",
        *PARAGRAPH_TEXTS,
        "So",
        "1",
        "2",
        "Source",
    ]


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<title>T</title><p> a &amp;lt;\n\t<b>b</b>c<br>d&nbsp;&#x1F600; <p><b>e<p>f</b> g < h"
    assert extract_text_blocks(page) == ["a &lt; bc d 😀", "e", "f g < h"]


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_text_blocks(PARAGRAPHS_HTML * 5000) == PARAGRAPH_TEXTS * 5000
    assert (
        extract_text_blocks("<div><span>" * 10_000 + PARAGRAPHS_HTML + "</i>" * 10_000)
        == PARAGRAPH_TEXTS
    )


@pytest.mark.parametrize("rest", ["<a ", "<!--", '<p x="', "<script>", "<button>"])
def test_parses_unclosed_markup_in_linear_time(rest):
    assert (
        extract_main_text(f"<p>&#{'9' * 5000};&#xD800;<svg/>!{rest * 100_000}")
        == "\ufffd\ufffd!"
    )


@given(st.lists(st.sampled_from("""
            <p> </p> <div> </div> <li> <td> <tr> <b> </b> <a> </a> <nav> <svg> </svg> <script> <![
            <!-- --> < > & &# x. </body> <h1> <article> <br> <hr> <p/>
            """.split())))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_text_blocks("".join(fragments))
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert_only_adds_columns(with_main_text, docs.withColumn("html", docs.text), "text")
    pages = with_main_text(
        make_df(spark, [(0, None), (1, ""), (2, "bare")], "n int, html string")
    )
    assert collect_column_by_id(pages, "text", "n") == ["", "", "bare"]
    assert "Exchange" not in get_executed_plan(pages)


def test_query_returns_article_text_blocks(spark, generated_tables):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [re.sub("<.*?>", " ", part) for part in re.split("<p>|</h1>", article)]
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    actual = queries.page_main_text(spark, generated_tables).collect()
    assert sorted(map(tuple, actual)) == sorted(
        map(build_expected_row, table(generated_tables, "pages"))
    )
