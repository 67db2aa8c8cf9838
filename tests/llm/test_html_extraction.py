"""Tests for HTML main text extraction. All pages and reader comments here are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from rehouse.llm.decision_tree import fit_tree
from rehouse.llm.html_blocks import FEATURES, text_blocks
from rehouse.llm.html_extraction import (
    extract_main_text,
    build_labelled_blocks,
    train_block_tree,
)
from rehouse.llm.queries import page_main_texts
from rehouse.operators.frames import literal_frame
from tests.helpers import read_table_rows
from tests.llm.corpus import collect_sorted, generate_text, with_conflicting_columns

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 35)
NOISE = generate_text(3, 45)
MENU_HTML = '<ul><li><a href="/">One</a><li><a href="/2">Two more</a></ul>'
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
PAGE_LAYOUTS = [
    f"<header>{NOISE}</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article><aside>{NOISE}</aside></main>",
    f'<body class="sidebar-left"><div id="siteHeader">{NOISE}</div><div class="entry-content">{ARTICLE_HTML}</div>'
    f'<ol class="commentlist"><li><p>{NOISE}</ol><div class="cookie-bar">{NOISE}</div>',
    f'<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><a href="/x">{NOISE}</a></div><div>All rights reserved</div>',
    f"<article>{ARTICLE_HTML}<form><p>{NOISE}</form><div class=ad_slot>{NOISE}</div><p hidden>{NOISE}</article><p>{NOISE}",
    f'<form id="page"><nav>{MENU_HTML}</nav><div class="content-sidebar-wrap">{ARTICLE_HTML}<aside>{NOISE}</aside></div></form>',
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(build_labelled_blocks(spark))


def pages(spark, sources):
    return literal_frame(
        spark, enumerate(sources), "page_id bigint, html string"
    ).coalesce(2)


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b>\n c&nbsp;&amp;lt; &#x1F600;<P>d<br>e<br> <br>f",
            ["ab c &lt; 😀", "d e", "f"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><!-- <p>y --><style>p{}</STYLE >z',
            ["z"],
        ),
        (
            '<p title="a > b">1 < 2</p><svg/>seen<svg><text>unseen</text></svg>',
            ["1 < 2", "seen"],
        ),
        ("</div></p>stray<p>cut <a href='", ["stray", "cut"]),
        ("<p>&#" + "9" * 5000 + ";<!-- never closed <p>x", ["\ufffd"]),
    ],
)
def test_parses_blocks_from_edge_case_markup(page, blocks):
    assert text_blocks(page)[0] == blocks


def test_features_include_adjacent_blocks():
    _, features = text_blocks('<p><a href="/">one</a> two<p>three<p>four five six')
    features_by_name = dict(zip(FEATURES, features[1]))
    assert [features_by_name[name] for name in FEATURES[-6:]] == [
        0.0,
        1,
        0.5,
        2,
        0.0,
        3,
    ]


def test_decision_tree_generalizes_to_held_out_rows():
    rows = np.random.default_rng(0).integers(0, 10, (600, 3))
    labels = (rows[:, 0] > 6) | (rows[:, 1] < 3) & (rows[:, 2] > 4)
    assert (
        fit_tree(rows[:400], labels[:400], 5, 1).predict(rows[400:]) == labels[400:]
    ).all()


def test_extracts_main_text_from_unseen_layouts(spark, tree):
    results = collect_sorted(
        extract_main_text(pages(spark, PAGE_LAYOUTS), tree), "page_id"
    )
    assert [row.text for row in results] == [
        f"A title\n\n{FIRST}\n\nShort.\n\n{SECOND}"
    ] * len(PAGE_LAYOUTS)


def test_handles_edge_case_long_and_duplicate_pages(spark, tree):
    long_page = "<article>" + "<div>" * 20_000 + "<p>again" * 50_000
    sources = [None, "", "<html></html>", f"<nav>{MENU_HTML}", FIRST, FIRST, long_page]
    results = collect_sorted(
        extract_main_text(
            with_conflicting_columns(pages(spark, sources), "Text", "n_words"), tree
        ),
        "page_id",
    )
    assert [row.text for row in results] == [
        "",
        "",
        "",
        "",
        FIRST,
        FIRST,
        "\n\n".join(["again"] * 50_000),
    ]
    assert results[0][2:] == ("n_words", "a.b", "")


def test_empty_tables(spark, tree):
    assert extract_main_text(pages(spark, []), tree).count() == 0
    untrained_tree = train_block_tree(build_labelled_blocks(spark, []))
    assert (
        extract_main_text(pages(spark, ["<nav>a</nav>b"]), untrained_tree).first().text
        == "a\n\nb"
    )


def test_extracts_article_from_every_sample_page(spark, larger_sample_dir):
    results = collect_sorted(page_main_texts(spark, larger_sample_dir), "page_id")
    for row, page in zip(
        results, read_table_rows(larger_sample_dir, "pages"), strict=True
    ):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert tuple(row) == (page["page_id"], page["url"], text, len(text))
