"""Tests for main text extraction: min-cut optimality and a range of page layouts."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursemart.llm.html_blocks import extract_text_blocks
from coursemart.llm.main_text import extract_main_text, fit_block_weights
from coursemart.llm.min_cut import find_min_cut_source_side
from coursemart.operators.frames import literal_frame
from tests.llm.support import pages, collect_and_check_passthrough, random_text
from tests.support import values

A, B, C, NOISE = (f"{random_text(seed, 50)}." for seed in range(4))
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
MANY_SENTENCES = [f"{random_text(n, 12)}." for n in range(20_000)]

LAYOUTS = {
    "semantic tags": (
        f"<html><head><title>T</title><script>let p = '</p>';</script><style>p {{}}</style></head>"
        f"<body><header><h1>Site</h1><p>{NOISE}</p></header><nav>{NAV_LINKS_HTML}</nav><main><article>"
        f"<header><h1>Title</h1><p>By somebody</p></header><p>{A}<h2>Part</h2><p>Yes.<p>{B}"
        f"<footer>Filed under things</footer></article></main><aside><p>{NOISE}</aside>"
        f"<form><label>{NOISE}</label><button>Go</button></form><footer>{NOISE}</footer>",
        ["Title", A, "Part", "Yes.", B],
    ),
    "class names": (
        f'<body class="has-sidebar"><div id="cookieNotice"><p>{NOISE}</div><div class="post-body">'
        f'<p>{A}</p><div class="ad_slot">{NOISE}</div><p>{B}</p><div class="comments">'
        f'<article><div class="content"><p>{NOISE}</p></div></article></div></div><div>{NOISE}</div>',
        [A, B],
    ),
    "no hints at all": (
        f"<div>{NAV_LINKS_HTML}</div><div><h2>Heading</h2><p>{A}</p><p>No</p><p>{B}</p></div>"
        f"<div><div>{NAV_LINKS_HTML}More here{NAV_LINKS_HTML}</div></div><div>&copy; 2024. All rights reserved.</div>",
        ["Heading", A, "No", B],
    ),
    "a table": (
        f"<table><tr><td>{NAV_LINKS_HTML}<td><p>{A}<p>{B}<tr><td><a href='/'>Home</a> | <a href='/i'>Info</a>",
        [A, B],
    ),
    "one form around everything": (
        f"<form><nav>{NAV_LINKS_HTML}</nav><h1>Title</h1><p>{A}</p><p>{B}</p></form>",
        ["Title", A, B],
    ),
    "lists, quotes and links in the article": (
        f"<article><p>{A}</p><ul><li>One<li>Two</ul><p><a href='/x'>A source</a></p>"
        f"<blockquote>{B}</blockquote>{NAV_LINKS_HTML}</article>",
        [A, "One", "Two", "A source", B],
    ),
    "references, space and broken markup": (
        "<article><p> a&amp;b &lt;i&gt; &#233;&#x1F600;\n\t<b>bo</b>ld<br>next <!-- no --><p><b>open"
        "<p hidden>no<p style='display: none'>no</p></i><![if x]><p>1 < 2 &unknown;",
        ["a&b <i> é😀 bold next", "open", "1 < 2 &unknown;"],
    ),
    "plain text": (C, [C]),
    "deep nesting": ("<div>" * 20_000 + A, [A]),
    "a very long page": ("<article><p>" + "<p>".join(MANY_SENTENCES), MANY_SENTENCES),
    "only furniture": (f"<nav>{NAV_LINKS_HTML}</nav><footer>{NOISE}</footer>", []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(n, name, html) for n, (name, (html, _)) in enumerate(LAYOUTS.items())]
    pages_df = pages(spark, [*rows, rows[0], (None, None, A)]).withColumn(
        "TEXT", F.lit(0)
    )
    return collect_and_check_passthrough(extract_main_text(pages_df))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(extracted, layout):
    (text, n_chars), *_ = [
        (row["text"], row["n_chars"]) for row in extracted if row["url"] == layout
    ]
    assert text == "\n\n".join(LAYOUTS[layout][1])
    assert n_chars == len(text)


def test_preserves_duplicate_and_null_id_rows(extracted):
    assert len(extracted) == len(LAYOUTS) + 2
    assert [row["text"] for row in extracted if row["page_id"] is None] == [A]


def test_empty_input_returns_no_rows(spark):
    assert not extract_main_text(pages(spark, [])).collect()


def test_fits_block_weights_from_examples(spark):
    # Synthetic directory site whose main content is links, which the default weights penalise.
    link_texts_by_page = [
        [random_text(10 * page + n, 3) for n in range(5)] for page in range(12)
    ]
    rows = [
        (
            f"<p>{NOISE}</p><ul>"
            + "".join(f"<li><a href=x>{text}</a>" for text in link_texts),
            "\n\n".join(link_texts),
        )
        for link_texts in link_texts_by_page
    ]
    weights = fit_block_weights(
        literal_frame(spark, rows[:10], "html string, text string")
    )
    held_out_df = literal_frame(spark, rows[10:], "html string, text string")
    assert values(extract_main_text(held_out_df, weights), "text") == values(
        held_out_df, "text"
    )


@given(
    st.lists(
        st.sampled_from(
            ["<p>", "</p>", "<li>", "<svg>", "<a href>", "<", "<![", "x", " "]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    for text, _, link_density, _, steps, _ in extract_text_blocks("".join(fragments)):
        assert text == text.strip() != "" and 0 <= link_density <= 1 and steps >= 0


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 8)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(gains, edges):
    def score_labelling(labels):
        cut_cost = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(gain for gain, label in zip(gains, labels) if label) - cut_cost, sum(
            labels
        )

    assert tuple(find_min_cut_source_side(gains, edges)) == max(
        product([False, True], repeat=7), key=score_labelling
    )
