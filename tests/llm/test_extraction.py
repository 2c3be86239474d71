"""Tests for main text extraction from HTML. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.samples import generate_text, with_conflicting_columns
from tillbook.llm.extraction import (
    PRIOR_MODEL,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from tillbook.llm.tree_crf import Forest, TreeModel

PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "text": pa.string(),
    }
)

LAYOUTS = {
    "plain": "<nav>{links}</nav><div class='ad'>{short}</div><article>{title}{body}</article><footer>{short}</footer>",
    "semantic": """<header><h1>{short}</h1><nav>{links}</nav></header><div id='cookie-notice'>{long}</div><main>
        <article><header>{title}</header>{body}<aside>{long}</aside><div class='share'>{links}</div>
        <section id='comments'><h2>{short}</h2><article>{long}{long}</article></section></article></main>
        <form><label>{short}</label><input><button>Go</button></form><footer>{long}</footer>""",
    "named": """<div id='header'>{short}{links}</div><div class='page has-sidebar'><div class='post tag-ads'>
        <div class='entry-header'>{title}</div>
        <div class='entry-content'>{body}<div class='advert'>{short}</div></div></div><div class='sidebar'>{long}</div>
        <div class='commentList'>{long}{long}{long}</div></div><div class='footer'>{short}</div>""",
    "unnamed": """<div class='x1'>{links}</div><div class='x2'>{short}</div><div class='x3'><div class='x4'>
        {title}{body}</div><div class='x5'><h3>{short}</h3>{links}</div></div><div class='x6'>{short}</div>""",
    "title apart": "<div><h1>{short}</h1>{links}</div><div>{title}<div>{body}{links}</div></div><div>{short}</div>",
    "teasers": "<div>{short}" * 8
    + "<article>{title}<div><div>{body}</div></div></article><article>{short}</article>",
    "only teasers": "<div><article>{short}</article><article>{short}</article></div><div>{title}{body}</div>",
    "captioned": "<article>{title}{body}<div><h3>2 Comments</h3>{long}{long}</div></article>",
    "nested": "<div>{short}" * 8 + "<div>{title}{body}</div>",
    "table": "<table><tr><td>{links}<td>{title}{body}<td>{short}<tr><td colspan=3>{short}</table>",
    "in a form": "<form><div class='menu'>{links}</div><main>{title}{body}</main><p>{short}</p></form>",
}


def make_page_row(layout: str, page_id: int) -> tuple:
    rng = random.Random(f"{layout}{page_id}")
    title, *paragraphs = (
        generate_text(rng.random(), n)
        for n in [5, 40, *rng.choices([1, 8, 30, 90], k=rng.randint(1, 6))]
    )
    html = LAYOUTS[layout].format(
        title=f"<h1>{title}</h1>",
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links="<ul>"
        + "".join(
            f"<li><a href='/'>{generate_text(rng.random(), 2)}</a>" for _ in range(5)
        )
        + "</ul>",
        short=generate_text(rng.random(), 8),
        long=f"<p>{generate_text(rng.random(), 70)}</p>",
    )
    return (
        page_id,
        f"https://site.example/{page_id}",
        html,
        "\n\n".join([title, *paragraphs]),
    )


def create_pages_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(2))


@pytest.fixture(scope="module")
def model(spark):
    """Fit an extractor on a single layout, using labels derived from its markup."""
    return fit_extractor(
        create_pages_df(
            spark, [make_page_row("plain", page_id) for page_id in range(150)]
        ),
        max_sample=100,
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents, depths, edge_types = np.array(
        [[0, 0, 1, 1, 0, 5, 5], [0, 1, 2, 2, 1, 0, 1], [0, 0, 1, 0, 1, 0, 0]]
    )
    forest = Forest(parents, depths, rng.normal(size=(7, 4)), edge_types)
    tree_model = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    marginals = np.zeros((7, 3))
    pair_counts = np.zeros((2, 3, 3))
    for states in product(range(3), repeat=7):
        one_hot = np.eye(3)[list(states)]
        edge_counts = np.einsum(
            "n,nk,np,nc->kpc",
            depths > 0,
            np.eye(2)[edge_types],
            one_hot[parents],
            one_hot,
        )
        unary_score = (forest.features @ tree_model.feature_weights * one_hot).sum()
        weight = np.exp(unary_score + (edge_counts * tree_model.edge_weights).sum())
        marginals = marginals + weight * one_hot
        pair_counts = pair_counts + weight * edge_counts
    total_weight = marginals[0].sum()
    for actual, expected in zip(
        tree_model.infer(forest),
        (marginals / total_weight, pair_counts / total_weight, np.log(total_weight)),
    ):
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_held_out_pages(model, layout):
    _, _, htmls, expected = zip(
        *(make_page_row(layout, page_id) for page_id in range(1000, 1040))
    )
    assert predict_main_texts(htmls, model) == list(expected)


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;amp; &lt;b&gt;&nbsp;&#233;&#x1F33F; &am</p>",
            "a &amp; <b> é🌿 &am",
        ),
        (
            "<p><b>one\n two<br>three<p>fo<i>u</i>r</b> <a href='/'>five</a>",
            "one two three\n\nfour five",
        ),
        (
            "<script>var a = '</p><p>x';</script><style>p {}</style><!-- <p>x --><p>one<![x]><svg><g>x</svg>",
            "one",
        ),
        (
            "a<h2>b</h2>c<ul><li>d<li>e</ul><table><td>f</table>",
            "a\n\nb\n\nc\n\nd\n\ne\n\nf",
        ),
        (
            "<p>one<span hidden>x</span></div></span><p style='display: none'>x<p>1 < 2<a href='cut",
            "one\n\n1 < 2",
        ),
        ("<div>" * 3000 + "deep", "deep"),
    ],
    ids=["references", "inline markup", "code", "blocks", "hidden and broken", "deep"],
)
def test_converts_article_markup_to_plain_text(model, html, text):
    assert predict_main_texts([f"<title>x</title><article>{html}"], model) == [text]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_prefers_short_article_over_longer_unmarked_comments(model, tag):
    title = generate_text(1, 6)
    text = generate_text(2, 12)
    comments = f"<div><p>{generate_text(3, 50)}</p></div>" * 3
    html = f"<title>{title} | Site</title><div><{tag}><h1>{title}</h1><p>{text}</{tag}><div>{comments}</div></div>"
    assert predict_main_texts([html], model) == [f"{title}\n\n{text}"]


def test_explicit_labels_override_prior(spark):
    rows = [
        (
            page_id,
            None,
            f"<article><p>{body}</p><aside><p>{aside}</p></aside></article>",
            f"{body}\n\n{aside}",
        )
        for page_id, (body, aside) in enumerate(
            (generate_text(seed, 30), generate_text(seed + 0.5, 30))
            for seed in range(400)
        )
    ]
    fitted_model = fit_extractor(create_pages_df(spark, rows[1:]), main_text="text")
    *_, html, text = rows[0]
    assert (
        predict_main_texts([html], PRIOR_MODEL)
        != predict_main_texts([html], fitted_model)
        == [text]
    )


def test_handles_edge_case_pages(spark, model):
    paragraphs = [generate_text(seed, 20) for seed in range(9000)]
    rows = [
        (1, None, None, ""),
        (2, "", "", ""),
        (
            3,
            "u",
            "<nav><a href='/'>Home</a></nav><footer>All rights reserved.</footer>",
            "",
        ),
        (None, "u", "Only text.", "Only text."),
        (5, "u", "<main><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        *[make_page_row("plain", 6)] * 2,
    ]
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert_same_rows(
        extract_main_text(create_pages_df(spark, rows), model).collect(), expected
    )
