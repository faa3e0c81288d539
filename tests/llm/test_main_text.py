"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanemart.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from tests.llm.corpus import generate_prose

FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 40)
OTHER = generate_prose(3, 35)
BLOCKS = ["A title", FIRST, "Fish & chips <b> for €5, see here.", SECOND, "End."]
TITLE = "<h1>A\n title</h1>"
BODY = (
    f"<p>{FIRST}<p>Fish &amp; <i>chi</i>ps &lt;b&gt;&nbsp;for &#8364;5, "
    "<a title='a>b'>see here</a>."
    f"<div class='inline-ad'><p>{OTHER}</p></div><script>var x = '</p>';</script><!-- <p>no</p> -->"
    f"<blockquote>{SECOND}</blockquote><form><p>Sign up</p></form><P>End.</P>"
)
LINKS = "<ul>" + "<li><a href=/x>Some other page</a>" * 8 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{TITLE}{BODY}"
    f"<section id=comments><p>{OTHER * 9}</p></section></article></main><aside>{OTHER}</aside>",
    "article with header": f"<div>{OTHER}</div><article><header>{TITLE}</header>{BODY}"
    f"<article>{OTHER}</article><footer>Tags</footer></article><article>{OTHER}</article>",
    "named divisions": f"<div class=cookieNotice>{OTHER}</div><div class='page with-sidebar'>"
    f"<div class=post>{TITLE}{BODY}</div><div id=sidebar>{OTHER}</div></div>",
    "nameless divisions": f"<div>{LINKS}</div><div>{OTHER}</div><div>{TITLE}<div>{BODY}</div></div>"
    f"<div><div><p>{OTHER}</p></div><div><p>{OTHER}</p></div></div><div>All rights kept</div>",
    "table in a form": f"<form><table><tr><td>{LINKS}<td>{TITLE}{BODY}<td>{OTHER}</table></form>",
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, html string, text string"
    ).coalesce(2)


@given(st.lists(st.integers(-5, 5), max_size=12))
@settings(deadline=None, database=None)
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@pytest.fixture(scope="module")
def learnt(spark):
    return fit_token_weights(
        make_pages_df(spark, [(1, html, None) for html in LAYOUTS.values()] * 50)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, learnt):
    html = (
        "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><body>"
        + LAYOUTS[layout]
    )
    assert extract_page_text(html, TokenWeights()).split("\n") == BLOCKS
    assert extract_page_text(html, learnt).split("\n") == BLOCKS


def test_fitted_weights_are_positive_only_for_words(learnt):
    assert all(
        (learnt.weight(feature) > 0) == feature.is_word for feature in learnt.counts
    )


def test_supervised_fit_recovers_content_missed_by_priors(spark):
    pre_text = generate_prose(4, 12)
    html = f"<div><p>{FIRST}</p></div><pre>{pre_text}</pre><div>{OTHER}</div>"
    expected = f"{FIRST}\n{pre_text}"
    weights = fit_token_weights(
        make_pages_df(spark, [(1, html, expected)] * 200), label="text"
    )
    assert extract_page_text(html, TokenWeights()) == FIRST
    assert extract_page_text(html, weights) == expected


@pytest.mark.parametrize(
    "run", ["<div>", "</b>", "<a ", "<!--", "<script>", "<b x='", "&#1", "1"]
)
def test_parses_long_malformed_markup_in_linear_time(run):
    start_time = time.process_time()
    extract_page_text("&#" + run * 50_000, TokenWeights())
    assert time.process_time() - start_time < 10


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_prose(seed, 50) for seed in range(3_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
        ("1 < 2 and  no tags", "1 < 2 and no tags"),
        ("<article><p>Cut off <a hre", "Cut off"),
        ("<article><p>Cut off <a hre", "Cut off"),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages_df = make_pages_df(spark, [(None, html, "own") for html, _ in cases])
    rows = extract_main_text(pages_df, fit_token_weights(pages_df)).collect()
    assert [(row.html, row.text) for row in rows] == cases


def test_empty_input_returns_no_rows(spark):
    pages_df = make_pages_df(spark, [])
    assert extract_main_text(pages_df, fit_token_weights(pages_df)).collect() == []
