"""Tests for main-text extraction on handwritten pages, held-out layouts and the sample pages."""

import html
import re

import pytest

from tallylake.llm.extraction import default_block_tree, extract_main_text
from tallylake.llm.markup import parse_page
from tallylake.llm.page_examples import generate_labelled_pages
from tallylake.llm.queries import main_texts
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import pages, sample, generate_sentence

FIRST = generate_sentence(1, 60)
SECOND = generate_sentence(2, 45)
OTHER = generate_sentence(3, 25)
ARTICLE_HTML = f"<h1>Big news</h1><p>{FIRST}<p>Yes.</p><ul><li>one item<li>two <a href=/x>more</a> here</ul><p>{SECOND}</p>"
ARTICLE_TEXT = f"Big news\n{FIRST}\nYes.\none item\ntwo more here\n{SECOND}"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"


@pytest.fixture
def tree(spark):
    return default_block_tree(spark)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>a &amp;lt; b&nbsp;&#x1F600;\n c<br>d<b>e</b></P>tail",
            ["a &lt; b 😀 c de", "tail"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "</div><div hidden><p>no</div><p style='display: none'>no<p>yes<svg/>!<script>never ends",
            ["yes!"],
        ),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000 + "<a " * 50_000, ["deep"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["\ufffdA"]),
    ],
    ids=["references", "unseen", "hidden", "nested", "numbers"],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_extracts_article_from_different_layouts(spark, tree):
    layouts = [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}<div class=ad>{OTHER}</div></article>"
        f"<section id=comments><article><p>{FIRST}</p></article></section></main><footer>{OTHER}</footer>",
        f"<div class=cookieBanner>{OTHER}</div><div class='page with-sidebar'><div class=post>{ARTICLE_HTML}</div>"
        f"<div class=sidebar><p>{OTHER}</div></div><form><p>{OTHER}<button>Send</button></form>",
        f"<form id=whole><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>All rights reserved.</div></form>",
        f"<aside><article>{OTHER}</article></aside><article>{ARTICLE_HTML.replace('<h1>', '<header><h1>', 1)}".replace(
            "</h1>", "</h1></header>"
        ),
    ]
    result_df = extract_main_text(
        pages(spark, [(n, "u", page) for n, page in enumerate(layouts)]), tree
    )
    assert_rows_equal(result_df, [(n, "u", ARTICLE_TEXT) for n in range(len(layouts))])


def test_recall_and_precision_on_held_out_pages(spark, tree):
    result_rows = extract_main_text(
        generate_labelled_pages(spark, 200, seed=1), tree, carry=("main_text",)
    ).collect()
    true_positives = sum(row.text.count("story") for row in result_rows)
    assert (
        true_positives / sum(row.main_text.count("story") for row in result_rows) > 0.99
    )
    assert true_positives / sum(len(row.text.split()) for row in result_rows) > 0.99


def test_handles_edge_case_rows_and_empty_table(spark, tree):
    long_html = f"<article>{f'<p>{FIRST}' * 8000}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU_HTML}"),
        (4, "u", long_html),
        *[(None, None, FIRST)] * 2,
    ]
    expected_texts = ["", "", "", "\n".join([FIRST] * 8000), FIRST, FIRST]
    expected = [
        (*row[:2], text) for row, text in zip(rows, expected_texts, strict=True)
    ]
    assert_rows_equal(extract_main_text(pages(spark, rows), tree), expected)
    assert extract_main_text(pages(spark, []), tree).isEmpty()


def test_extracts_sample_pages_without_shuffle(spark, large_dir):
    expected = []
    for page_id, url, page in sample(large_dir, "pages", "page_id", "url", "html"):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result_df = main_texts(spark, large_dir)
    assert_rows_equal(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)
