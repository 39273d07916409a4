"""Tests for main text extraction on pages outside the training set. All pages are synthetic."""

import pyarrow as pa
import pytest

from starmart.llm.html.extraction import fit_main_text, general_model
from starmart.llm.html.layouts import generate_labelled_pages
from starmart.llm.html.outline import Outline
from tests.llm.support import VERY_LONG_TEXT, make_prose, with_clashing_columns
from tests.support import collect_sorted_rows

FIRST = make_prose(70, "first")
SECOND = make_prose(45, "second")
CHATTER = make_prose(300, "chatter")
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World news", "Sport", "Contact")
)
STORY = f"<h1>Tides &amp; times</h1><p>{FIRST}<p>Yes.</p><h2>Later</h2><ul><li>Ebb<li>Flood</ul><p>{SECOND}</p>"
STORY_TEXT = f"Tides & times {FIRST} Yes. Later Ebb Flood {SECOND}"

PAGES = {
    "semantic elements": f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>
        <header><h1>The Site</h1><p>All the news</p><nav><ul>{LINKS}</ul></nav></header>
        <main><article>{STORY}<aside>Read more in our shop</aside><footer>Filed under tides</footer></article>
        <section id="comments"><h1>Comments</h1><article><p>{CHATTER}</p></article></section></main>
        <footer>&copy; The Site</footer>""",
    "class names": f"""<div class="cookieBanner">We use cookies, as everyone does. <button>Fine</button></div>
        <div class="page has-sidebar"><div id="main-menu"><ul>{LINKS}</ul></div>
        <div class="post tag-cookies">{STORY}<div class="ad-slot">Buy a boat today, and sail away.</div></div>
        <div class="sidebar"><p>{make_prose(60, "about")}</p></div><ol class="comment-list"><li>{CHATTER}</ol></div>""",
    "bare divisions": f"""<div><ul>{LINKS}</ul></div><div>Subscribe now and save.</div>
        <div><div>{STORY}</div><div><ul>{LINKS}</ul></div></div><div>All rights reserved.</div>""",
    "unclosed elements": f"<ul><li><a href=/>Home<li><a href=/news>News</ul><div class=story>{STORY}<footer>The Site",
    "comments without a name": f"<div>{STORY}</div><div><h3>2 replies</h3><div><p>{FIRST}</div><div><p>Me too</div>",
    "a table inside a form": f"""<form><table><tr><td><ul>{LINKS}</ul><td>{STORY}
        <form><label>Your address</label><input><textarea>Write here</textarea></form>
        <tr><td>Copyright The Site</table></form>""",
}


def extract_main_texts(*pages):
    return general_model().main_texts(pa.array(pages)).to_pylist()


def extract_blocks(page):
    return [text for text in Outline([page]).texts if text]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert extract_main_texts(PAGES[layout]) == [STORY_TEXT]


def test_ignores_long_boilerplate_when_article_is_short_or_missing():
    template = f'<nav><ul>{LINKS}</ul></nav><div class="ad">{FIRST}</div>{{}}<footer>{SECOND}</footer>'
    assert extract_main_texts(
        template.format("<article><h1>Oh</h1><p>No.</article>"), template.format("")
    ) == ["Oh No.", ""]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>un<b>bro</b>ken<br>line\n\tand&nbsp;more</p>", ["unbroken line and more"]),
        ("<p>&lt;b&gt; &#x41;&eacute; &amp;amp; 1 < 2 &am", ["<b> Aé &amp; 1 < 2 &am"]),
        (
            '<SCRIPT>var t = "</p>";</SCRIPT>a<!-- <p>b</p> --><p title="x > y">c',
            ["a", "c"],
        ),
        (
            '<p>a<span hidden>b</span><i style="display: none">c</i><svg><text>d</text></svg><svg/>e',
            ["ae"],
        ),
        ("a</div></p>b<div>c<script>never closed", ["ab", "c"]),
    ],
)
def test_parses_malformed_and_edge_case_markup(page, blocks):
    assert extract_blocks(page) == blocks


def test_precision_and_recall_on_held_out_layouts():
    pages, expected_texts = zip(*generate_labelled_pages(300, seed=1))
    pairs = [
        (set(predicted.split()), set(expected.split()))
        for predicted, expected in zip(extract_main_texts(*pages), expected_texts)
    ]
    true_positives = sum(len(predicted & expected) for predicted, expected in pairs)
    assert true_positives > 0.97 * sum(len(predicted) for predicted, _ in pairs)
    assert true_positives > 0.97 * sum(len(expected) for _, expected in pairs)


def test_learns_site_specific_layout_from_labelled_pages(spark):
    def make_labelled_page(seed):
        return (
            f"<article><p>{make_prose(50, seed)}</article><aside><p>{make_prose(9, -seed)}</aside>",
            make_prose(9, -seed),
        )

    rows = [*map(make_labelled_page, range(1, 20)), (None, ""), ("<p>x", None)]
    training_df = spark.createDataFrame(rows, "html string, main_text string")
    html, expected = make_labelled_page(99)
    assert fit_main_text(training_df).main_texts(pa.array([html])).to_pylist() == [
        expected
    ]
    assert fit_main_text(training_df.limit(0)).main_texts(
        pa.array([html])
    ).to_pylist() == [""]


def test_handles_edge_case_rows(spark):
    long_page = f"<article><p>{VERY_LONG_TEXT.replace(chr(10), '<p>')}"
    nested_page = "<div>" * 3000 + f"<article>{STORY}"
    rows = [
        (1, None),
        (2, ""),
        (3, "<"),
        (4, long_page),
        (5, nested_page),
        *[(None, PAGES["class names"])] * 2,
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    ).selectExpr("*", "1 AS text")
    texts = collect_sorted_rows(general_model().extract(pages_df), "page_id", "text")
    assert texts[:5] == [
        (None, STORY_TEXT),
        (None, STORY_TEXT),
        (1, ""),
        (2, ""),
        (3, "<"),
    ]
    assert texts[5:] == [(4, " ".join(VERY_LONG_TEXT.split())), (5, STORY_TEXT)]
    assert general_model().extract(pages_df.limit(0)).collect() == []
