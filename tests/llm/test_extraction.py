"""Tests for main text extraction from web pages. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartcue.llm.extraction.dom import parse
from chartcue.llm.extraction.main_text import (
    common_layouts_model,
    extract_main_text,
    fit_content_model,
)
from chartcue.llm.extraction.tree_crf import Forest, TreeCrf
from chartcue.llm.queries import page_main_texts
from tests.llm.corpora import random_text

A = random_text(1, 60)
B = random_text(2, 45)
C = random_text(3, 70)
NOISE = random_text(4, 12)
RANT = random_text(5, 200)
LINKS = '<a href="/a">Home</a> <a href="/b">World news</a> <a href="/c">Contact</a>'
LIST = '<ul><li><a href="/d">Another story to read</a><li><a href="/e">And one more</a></ul>'

# Handwritten pages that differ from the model's training data.
PAGES = {
    "semantic elements": f"""<header><h1>The Site</h1><p>{NOISE}</p><nav>{LINKS}</nav></header>
        <main><article><header><h1>Title</h1></header><p>{A}</p><aside>{NOISE}</aside><p>{B}</p>
        <p>{C}</p><footer>{LINKS}</footer></article><section id="comments"><h2>Responses</h2>
        <article><p>{RANT}</p></article></section></main><footer><p>{NOISE}</p></footer>""",
    "a blog": f"""<body class="single has-sidebar"><div id="page"><div id="masthead">{LINKS}</div>
        <div class="content-sidebar-wrap"><div class="post-7 post tag-ads category-social">
        <h1 class="entry-title">Title</h1><div class="entry-meta">Posted by {LINKS}</div>
        <div class="entry-content"><p>{A}<p>{B}<div class="sharedaddy share">{LINKS}</div>
        <p>{C}</div></div>
        <ol class="commentlist">{f'<li><div class="comment-content"><p>{RANT}</div>' * 40}</ol>
        <div id="secondary" class="widget-area"><p>{RANT}</p></div></div></div>""",
    "a news site": f"""<div class="cookieBanner"><p>{RANT}</p><button>OK</button></div>
        <div role="navigation">{LINKS}</div><div class="storyBody"><h1>Title</h1><div>{A}</div>
        <div class="ad-slot"><p>{RANT}</p></div><div>{B}</div><form><p>{NOISE}</p><input></form>
        <div>{C}</div></div><div class="related-stories">{LIST}</div>
        <div id="footer">{NOISE}</div>""",
    "no hints": f"""<div>{LINKS}</div><div><div class="k3"><h1>Title</h1><p>{A}</p><p>{B}</p>
        <p>{C}</p></div><div class="k4"><h3>See also</h3>{LIST}</div></div>
        <div>&copy; {NOISE}</div>""",
    "long comments without hints": f"""<div>{LINKS}</div><div class="k1"><p>{NOISE}</p></div>
        <div class="k2"><h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p></div>
        <div class="k3">{f'<div class="k4"><b>A Reader</b><p>{RANT}</p></div>' * 9}</div>""",
    "a table": f"""<table><tr><td colspan=2>{LINKS}<tr><td>{LIST}<td><h2>Title</h2>{A}<br><br>{B}
        <br><br>{C}<tr><td colspan=2>All rights reserved</table>""",
    "all in a form": f"""<form id="aspnetForm"><input type=hidden><div class="menu">{LINKS}</div>
        <div id="content"><h1>Title</h1><p>{A}</p><blockquote>{B}</blockquote><ul><li>{C}</ul></div>
        <div class="footer">{NOISE}</div></form>""",
    "nothing but the article": f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_unseen_layouts(layout):
    assert common_layouts_model().main_texts([PAGES[layout]]) == [f"Title {A} {B} {C}"]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<b>b</b>c<br>d<p>e", "abc d e"),
        ("x &amp;lt; &#233;&#x41;&nbsp;\n\t y", "x &lt; éA y"),
        (
            '<title>t</title><script>a="</p>"</script><STYLE>p{}</style>b<!-- <p>c -->',
            "b",
        ),
        ('<p title="a>b">1 < 2</p>', "1 < 2"),
        (
            'a<div hidden>b<p>c</div><span style="display: none">d</span><svg><text>e</svg>',
            "a",
        ),
        ("<b>a<p>b</b>c</p></i></div>d", "a bc d"),
        ("a<script>b", "a"),
        ("a<p class='b", "a"),
        ("<div>" * 5000 + "a", "a"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=lambda value: value[:20],
)
def test_parsed_text_matches_browser_rendering(html, text):
    page = parse(html)
    assert page.text([True] * len(page.tags)) == text


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, 4, -1])
    depths = np.array([0, 1, 2, 2, 1, 2, 0])
    nodes = np.arange(7)
    edge_types = rng.integers(0, 2, 7)
    crf = TreeCrf(rng.normal(size=(3, 7)), rng.normal(size=(3, 3, 2)))
    expected = np.zeros((3, 7))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_scores = crf.edge_weights[states[parents], states, edge_types][depths > 0]
        expected[states, nodes] += np.exp(
            crf.node_weights[states, nodes].sum() + edge_scores.sum()
        )
    actual = crf.posterior(Forest(parents, depths, edge_types, nodes, nodes)).nodes
    assert actual == pytest.approx(expected / expected.sum(axis=0))


def test_content_model_learns_from_custom_labels(spark):
    pages = [
        (
            f'<p>{random_text(n, 50)}</p><aside data-main="yes">{random_text(n, n)}</aside>',
        )
        for n in range(1, 9)
    ]
    model = fit_content_model(spark.createDataFrame([*pages, (None,)], "html string"))
    assert model.main_texts([f"<aside>wanted</aside><p>{A}</p>"]) == ["wanted"]


def test_edge_case_pages(spark):
    long_html = f"<article>{f'<p>{NOISE}' * 5000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>😀 é"),
        (4, f"<nav>{LINKS}</nav>"),
        (5, long_html),
        (5, long_html),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").withColumn(
        "text", F.lit(1)
    )
    expected = ["", "", "😀 é", "", *[" ".join([NOISE] * 5000)] * 2]
    actual = [(row.text, row.n_chars) for row in extract_main_text(pages_df).collect()]
    assert actual == [(text, len(text)) for text in expected]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_article_element_from_sample_pages(spark, medium):
    actual = {row.page_id: row.text for row in page_main_texts(spark, medium).collect()}
    for page_id, _, html in spark.read.parquet(f"{medium}/pages.parquet").collect():
        article = parse(html[html.index("<article>") : html.index("</article>")])
        assert actual[page_id] == article.text([True] * len(article.tags))
