"""Test tree CRF inference against brute-force enumeration, and text extraction on unseen layouts.

All pages in this module are synthetic.
"""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import queries
from reelkin.llm.html_extraction import (
    ExtractionModel,
    bootstrap_labels,
    extract_main_text,
)
from reelkin.llm.kernels.dom import parse_pages
from reelkin.llm.kernels.tree_crf import Trees
from reelkin.llm.page_layouts import composed_page
from reelkin.llm.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import table, words, write_tables

FIRST, SECOND, THIRD, CHATTER = (f"{words(seed, 45)}." for seed in range(4))
ARTICLE_HTML = (
    f"<h1>The title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>{THIRD}</p>"
)
ARTICLE_TEXT = "\n\n".join(["The title", FIRST, "Short.", SECOND, THIRD])
NAV_LINKS_HTML = '<ul><li><a href="/a">Home</a><li><a href="/b">World news</a><li><a href="/c">About us</a></ul>'

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{CHATTER}</p></aside></main><footer><p>All rights reserved.</p></footer>",
    "classes": f'<div id=cookieBanner>{CHATTER}</div><div class="wrap has-sidebar"><div class="post">{ARTICLE_HTML}'
    f'</div><div class="sidebar">{CHATTER}</div></div><div id="footer">Contact</div>',
    "no hints": f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>© Example</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2><a href=/>Imprint</a></table>",
    "long comments": f'<article>{ARTICLE_HTML}</article><section id="comments"><h2>Comments</h2>'
    + f'<div class="comment"><p>{CHATTER}</p></div>' * 12,
    "insets": "<article>"
    + ARTICLE_HTML.replace("<p>Short", f'<div class="ad-slot">{CHATTER}</div><p>Short')
    + f'<form><label>Mail</label><button>Join</button></form><div class="comments"><p>{CHATTER}</p></div>'
    + f"<footer>{NAV_LINKS_HTML}</footer></article>",
    "in one form": f'<form id="page"><div class="menu">{NAV_LINKS_HTML}</div><div id="content">{ARTICLE_HTML}</div></form>',
    "flat": f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>{CHATTER}</footer>",
    "fragment": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return ExtractionModel.fit(
        bootstrap_labels(read_table(spark, sample_dir, "pages").filter("page_id < 50"))
    )


def test_marginals_match_brute_force_enumeration():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(0).normal(0, 2, (3, 3, 7))
    expected = np.zeros(potentials.shape)
    for states in product(range(3), repeat=7):
        indices = np.append(states, 0)[parents], states, range(7)
        expected[indices] += np.exp(potentials[indices].sum())
    normalizer = expected[..., 0].sum()
    joint, log_z = Trees(parents, depths).infer(potentials)
    assert joint == pytest.approx(expected / normalizer) and log_z == pytest.approx(
        np.log(normalizer)
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n e<P>f", ["a bc d e", "f"]),
        (
            "&amp;lt; &eacute;&#x41;&nbsp;&bogus; 1 < 2 &#" + "9" * 5_000,
            ["&lt; éA &bogus; 1 < 2 �"],
        ),
        (
            '<title>t</title><script>a="</p>"</script ><style>b</style><!-- <p>c --><svg/>d',
            ["d"],
        ),
        ('<a title="1 > 0" href=x>a</a><img alt=\'">\'>b<div', ["ab"]),
        (
            'a<span hidden>b</span>c<div style="display: none"><p>d</div>e<hr>f</p></div>g',
            ["ac", *"efg"],
        ),
        (
            'a<iframe src="x"/>b<svg><svg>c</svg>d</svg>e<template><p>f</p></template>g',
            ["abeg"],
        ),
        ("a<span hidden><span>b</span>c</span>d<script src=/x/>e</script>", ["ad"]),
    ],
)
def test_blocks_contain_only_visible_text(source, blocks):
    assert parse_pages([source]).texts == blocks


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from('<|>|</|p|div|li|a href| hidden|<!--|=|"|x |&'.split("|")))
)
def test_normalizes_whitespace_for_arbitrary_markup(model, fragments):
    [text] = model.main_texts(["".join(fragments)])
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert model.main_texts([LAYOUTS[layout]]) == [ARTICLE_TEXT]


def test_held_out_page_extraction_has_high_jaccard_similarity(model):
    sources, expected = zip(*map(composed_page, range(10_000, 10_300)))
    pairs = [
        [set(text.split("\n\n")) for text in texts]
        for texts in zip(model.main_texts(sources), expected)
    ]
    assert sum(len(a & b) for a, b in pairs) / sum(len(a | b) for a, b in pairs) > 0.97


def test_extracts_articles_from_sample_pages(model, sample_dir):
    sources = pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()
    for source, text in zip(sources, model.main_texts(sources)):
        paragraphs = re.search("<article>(.*)</article>", source, re.DOTALL)[1].split(
            "<p>"
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in paragraphs
        )
        assert text == "\n\n".join(filter(None, blocks))


def test_learns_main_content_from_manual_labels(spark):
    pages = [
        (f"<article>{ARTICLE_HTML}</article><aside>{words(n, 9)}</aside>", words(n, 9))
        for n in range(30)
    ]
    rows = [*pages[1:], (None, "x"), ("<p>x", None)]
    train_df = spark.createDataFrame(rows, "html string, main_text string")
    assert ExtractionModel.fit(train_df).main_texts([pages[0][0]]) == [pages[0][1]]


def test_trains_on_long_labelled_pages(spark):
    filler = f"<script>{'x' * 200_000}</script><div>{NAV_LINKS_HTML}</div>"
    pages = [
        (f"{filler}<div>{ARTICLE_HTML}<p>{n}.</div>", f"{ARTICLE_TEXT}\n\n{n}.")
        for n in range(6)
    ]
    train_df = spark.createDataFrame(pages[1:], "html string, main_text string")
    assert ExtractionModel.fit(train_df, max_nodes=50).main_texts([pages[0][0]]) == [
        pages[0][1]
    ]


def wrap_in_article(markup: str) -> str:
    return f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}{markup}<p>The end.</p></article><footer>Contact</footer>"


# Maps markup inside an article to its expected main-text blocks.
EXTRACTION_EDGE_CASES = {
    f'<section id="discussion"><h2>Discussion</h2><p>{CHATTER}</p></section>': [
        "Discussion",
        CHATTER,
    ],
    f'<section id="social-history"><p>{CHATTER}</p><p>More.</p></section>': [
        CHATTER,
        "More.",
    ],
    f'<div id="search-methods"><h2>Methods</h2><p>{CHATTER}</p></div>': [
        "Methods",
        CHATTER,
    ],
    '<h2 id="cookies">Baking</h2>': ["Baking"],
    f'<section id="comments"><p>{CHATTER}</p></section>': [],
    f'<div class="social">{NAV_LINKS_HTML}</div>': [],
    f'<iframe src="x"/><p>{CHATTER}</p>': [CHATTER],
    "<p>A <svg><svg><text>inner</text></svg><text>outer</text></svg> chart.</p>": [
        "A chart."
    ],
    '<p>One <span class="advert">Buy <span>this</span> now!</span> sentence.</p>': [
        "One sentence."
    ],
    '<p>Un<ins class="adsbygoogle">Cheap flights</ins>broken words.</p>': [
        "Unbroken words."
    ],
    f'<cookie-banner class="cookie-notice">{CHATTER}</cookie-banner>': [],
    "<p>A <tool-tip>custom</tool-tip> <story-text>word</story-text>.</p>": [
        "A custom word."
    ],
    '<pre>x = 1 <span class="comment"># one</span></pre>': ["x = 1 # one"],
}


def test_query_handles_misleading_attributes_and_inline_boilerplate(spark, tmp_path):
    cases = {
        wrap_in_article(markup): "\n\n".join([ARTICLE_TEXT, *blocks, "The end."])
        for markup, blocks in EXTRACTION_EDGE_CASES.items()
    }
    tagged_html = f'<div class="post category-social tag-search">{ARTICLE_HTML.partition("</h1>")[2]}</div>'
    tagged_html = f"<nav>{NAV_LINKS_HTML}</nav><article><h1>The title</h1>{tagged_html}"
    cases |= dict.fromkeys([tagged_html, *LAYOUTS.values()], ARTICLE_TEXT)
    data_dir = write_tables(
        tmp_path, pages=[(page_id, "u", source) for page_id, source in enumerate(cases)]
    )
    expected = [
        (page_id, "u", text, len(text)) for page_id, text in enumerate(cases.values())
    ]
    assert_same_rows(queries.page_main_texts(spark, data_dir), expected)


def test_returns_text_for_every_edge_case_row(spark, tmp_path, model):
    paragraphs = [f"{words(n, 20)} 😀." for n in range(20_000)]
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (3, "u", f"<nav>{NAV_LINKS_HTML}</nav><footer>Contact</footer>", ""),
        (None, "u", ARTICLE_HTML, ARTICLE_TEXT),
        (None, "u", ARTICLE_HTML, ARTICLE_TEXT),
        (4, "u", "<div>" * 3_000 + f"<article>{ARTICLE_HTML}", ARTICLE_TEXT),
        (
            4,
            "u",
            f"<nav>{NAV_LINKS_HTML}</nav><article><p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
    ]
    pages_df = table(spark, tmp_path, "pages", [case[:3] for case in cases])
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(collect_rows(extract_main_text(pages_df, model)), expected)
