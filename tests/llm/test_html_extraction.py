"""HTML extraction tests. All pages here are synthetic, and none appears in the model's training set."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import create_df, random_text, read_parquet_rows
from tidemart.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    extract_page_texts,
)
from tidemart.llm.queries import page_main_text, read_input
from tidemart.llm.tree_model import Forest, TreeModel

SCHEMA = "page_id long, url string, html string"
ONE = random_text(1, 70)
TWO = random_text(2, 90)
OTHER = random_text(3, 150)
MENU = "<ul>" + '<li><a href="/x">Section name</a>' * 6 + "</ul>"
STORY = f"<h1>A title</h1><p>{ONE}</p><p>No.</p><p>{TWO}</p>"
STORY_TEXT = f"A title\n{ONE}\nNo.\n{TWO}"

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{STORY}</article></main>"
        f"<aside><p>{OTHER}</p></aside><footer>All rights reserved</footer>",
        STORY_TEXT,
    ),
    "named boxes": (
        f'<div class="cookieNotice">We use cookies.</div><div id="page"><div class="left-sidebar">{OTHER}</div>'
        f'<div class="post-body">{STORY}</div></div><div class="site-footer">Imprint</div>',
        STORY_TEXT,
    ),
    "unnamed boxes": (
        f"<div>{MENU}</div><div><div>{STORY}</div></div><div>Made in 2020</div>",
        STORY_TEXT,
    ),
    "table": (
        f"<table><tr><td>{MENU}<td>{STORY}<tr><td>Made in 2020</table>",
        STORY_TEXT,
    ),
    "comments longer than the story": (
        f'<article>{STORY}</article><section class="comments"><h2>Replies</h2>{f"<article><p>{OTHER}</article>" * 5}',
        STORY_TEXT,
    ),
    "extras inside the story": (
        f'<article><header><h1>A title</h1></header><p>{ONE}</p><div class="advert">Buy this now</div><p>No.</p>'
        f"<form><label>Your address</label><input></form><p>{TWO}</p><footer>Filed under news</footer>"
        f'<div id="comments"><p>{OTHER}</p></div></article>',
        STORY_TEXT,
    ),
    "page inside a form": (
        f"<form><nav>{MENU}</nav><article>{STORY}</article></form>",
        STORY_TEXT,
    ),
    "story in the body": (
        f"<body><nav>{MENU}</nav>{STORY}<footer>Imprint</footer></body>",
        STORY_TEXT,
    ),
    "inline markup": (
        '<article><p> Fish &amp;\n\t<b>ch</b>ips<br>at <a href="/">Joe&#39;s</a> <i>&lt;3</i><p>caf&eacute;'
        "<ul><li>salt<li>vinegar</ul><table><tr><td>1<td>2</table>the end &amp",
        "Fish & chips at Joe's <3\ncafé\nsalt\nvinegar\n1\n2\nthe end &",
    ),
    "invisible parts": (
        '<title>Tab</title><article><p>Seen<script>a="</p><p>b"</script><style>p{}</style><!-- <p>c --> here</p>'
        '<p hidden>d<p>And here<![odd]></p><div style="display: none"><p>e</div><p>too<a href="/cut',
        "Seen here\nAnd here\ntoo",
    ),
    "absurd references": (
        f"<p>a &#{'9' * 5000}; &#{'0' * 5000}98;",
        "a \N{REPLACEMENT CHARACTER} b",
    ),
    "no markup": ("Just  a few words", "Just a few words"),
    "no story": (f"<nav>{MENU}</nav><footer>All rights reserved</footer>", ""),
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_content_model(read_input(spark, sample_dir, "pages"))


def article_text(page):
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    lines = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, lines))


def test_extracts_every_sample_article(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    texts = [
        (*key, article_text(page))
        for *key, page in read_parquet_rows(
            input_dir, "pages", "page_id", "url", "html"
        )
    ]
    assert_rows_equal(
        page_main_text(spark, input_dir), [(*row, len(row[-1])) for row in texts]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_layout(model, layout):
    page, expected = LAYOUTS[layout]
    assert extract_page_texts([page], model) == [expected]


def test_edge_case_rows(spark, model):
    long_page = "<article>" + f"<p>{ONE}" * 3000
    nested_page = "<article>" + "<div>" * 3000 + ONE
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>x"),
        (3, "u", "<p>x"),
        (None, "u", "<p>x"),
    ]
    rows += [(4, "u", "</p></a>"), (5, "u", long_page), (6, "u", nested_page)]
    expected = [(1, None, ""), (2, "u", ""), (3, "u", "x"), (3, "u", "x"), (4, "u", "")]
    expected += [(5, "u", "\n".join([ONE] * 3000)), (6, "u", ONE)]
    assert_rows_equal(
        extract_main_text(create_df(spark, rows, SCHEMA), model), expected
    )


def test_fits_usable_model_on_empty_input(spark):
    pages_df = create_df(spark, [], SCHEMA)
    model = fit_content_model(pages_df)
    assert_rows_equal(extract_main_text(pages_df, model), [])
    assert extract_page_texts([LAYOUTS["semantic"][0]], model) == [STORY_TEXT]


def test_training_labels_determine_extracted_content(spark):
    labelled_pages = [
        f'<article>{random_text(seed, 9)}</article><aside data-label="content">{ONE}</aside>'
        for seed in range(9)
    ]
    model = fit_content_model(create_df(spark, [], SCHEMA), labelled_pages)
    assert extract_page_texts(
        ["<article>story</article><aside>margin</aside>"], model
    ) == ["margin"]


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    forest = Forest(
        parents,
        np.array([0, 1, 2, 2, 1, 0, 1]),
        rng.integers(0, 5, (7, 2)),
        rng.integers(0, 2, 7),
    )
    model = TreeModel(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)))
    node_totals = np.zeros((7, 3))
    pair_totals = np.zeros((7, 3, 3))
    children = np.flatnonzero(forest.depths)
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[parents[children]], states[children]
        node_score = model.node_weights[forest.features, states[:, None]].sum()
        potential = np.exp(
            node_score
            + model.edge_weights[forest.edge_kinds[children], *edge_states].sum()
        )
        node_totals[np.arange(7), states] += potential
        pair_totals[children, *edge_states] += potential
    node_marginals, pair_marginals = model.marginals(forest)
    assert np.allclose(
        node_marginals, node_totals / node_totals[0].sum()
    ) and np.allclose(pair_marginals, pair_totals / node_totals[0].sum())
