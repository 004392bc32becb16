"""Extract the main text of web pages using a graphical model over their DOM trees.

Each node is classified as content, boilerplate, or a frame (a wrapper that contains content among other elements).
The model uses each node's kind, name, size and link density as features, and learns the dependencies between parent
and child states. This lets it recognize a long paragraph as a user comment, or a one-word paragraph as part of the
article. A text run is kept if its marginal probability of being content exceeds 0.5.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.batches import Batches, Columns, iter_chunks, map_batches, offsets
from tidemart.llm.dom import ContentHint, NodeKind, Node, parse_page
from tidemart.llm.layouts import generate_example_pages
from tidemart.llm.learning import bounded_sample
from tidemart.llm.tree_model import Forest, TreeModel, fit_tree_model

BOILERPLATE, FRAME, CONTENT = STATES = range(3)

SAMPLE_PAGES = 150
MAX_SAMPLE_PAGE_BYTES = 256 << 10
EXAMPLE_PAGES = 400

_LABELS = {"content": CONTENT, "boilerplate": BOILERPLATE}
# Bin edges for discretizing the numeric features.
_SIZE_BINS = [1, 10, 30, 100, 300, 1000]
_LINK_DENSITY_BINS = [0.05, 0.3, 0.7]
_PAGE_FRACTION_BINS = [0.03, 0.15, 0.35, 0.6, 0.85, 0.999]
_CHILD_FRACTION_BINS = [0.5, 0.8, 0.999]
# Each feature is a cross of two categorical values, both of which must be below this limit.
_VALUES_PER_FEATURE = 16
_FEATURES_PER_NODE = 9


def fit_content_model(
    pages_df: DataFrame,
    labelled_pages: Iterable[str] | None = None,
    sample_pages: int = SAMPLE_PAGES,
) -> TreeModel:
    """Fit the model on `labelled_pages` (by default, synthetic pages from `layouts`) and a sample of `pages_df`.

    In a labelled page, `data-label="content"` marks the main content element, and `data-label="boilerplate"` marks
    anything inside it to exclude. The sample has at most `sample_pages` pages of at most 256 KiB each. Sampled pages
    with exactly one article element are labelled from their own markup; the rest are ignored.
    """
    html_df = _select_html_bytes(pages_df)
    small_pages_df = html_df.filter(F.length("html") <= MAX_SAMPLE_PAGE_BYTES)
    sample = bounded_sample(small_pages_df, "page_id", sample_pages, html_df.count())
    trees = list(
        map(
            parse_page,
            (
                generate_example_pages(EXAMPLE_PAGES)
                if labelled_pages is None
                else labelled_pages
            ),
        )
    )
    labels = [[_LABELS.get(node.label) for node in nodes] for nodes in trees]
    for html in sample["html"].to_pylist():
        nodes = parse_page(html.decode(errors="replace"))
        if sum(node.kind == NodeKind.ARTICLE for node in nodes) == 1:
            trees.append(nodes)
            labels.append([_label_from_markup(node) for node in nodes])
    states = np.concatenate(
        [
            _propagate_labels(nodes, node_labels)
            for nodes, node_labels in zip(trees, labels)
        ]
    )
    return fit_tree_model(
        _featurize_trees(trees),
        states,
        _FEATURES_PER_NODE * _VALUES_PER_FEATURE**2,
        _VALUES_PER_FEATURE,
        len(STATES),
    )


def extract_main_text(pages_df: DataFrame, model: TreeModel) -> DataFrame:
    """Return each row's `page_id`, `url` and the main `text` extracted from its `html`, one block per line.

    Character references are decoded, and whitespace and line breaks within a block collapse to a single space. The
    text is empty if the page is null or has no content. Pages are parsed in full, even if long, deeply nested or
    malformed. Nodes with a content probability of exactly 0.5 are excluded. Duplicate rows each get the same result.
    """
    return map_batches(
        _select_html_bytes(pages_df),
        partial(_extract_batches, model),
        "page_id long, url string, text string",
    )


def _select_html_bytes(pages_df: DataFrame) -> DataFrame:
    html_expr = "CAST(coalesce(CAST(html AS string), '') AS binary) AS html"
    return pages_df.filter("page_id IS NOT NULL").selectExpr(
        "CAST(page_id AS long)", "CAST(url AS string)", html_expr
    )


def _extract_batches(model: TreeModel, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "html", max_bytes=1 << 20):
        pages = [html.decode(errors="replace") for html in chunk["html"].to_pylist()]
        yield chunk["page_id"], chunk["url"], extract_page_texts(pages, model)


def extract_page_texts(pages: list[str], model: TreeModel) -> list[str]:
    """Return the main text of each page in a small batch."""
    trees = list(map(parse_page, pages))
    is_content = model.marginals(_featurize_trees(trees))[0][:, CONTENT] > 0.5
    texts = []
    for nodes, content_mask in zip(
        trees, np.split(is_content, offsets(list(map(len, trees)))[1:])
    ):
        blocks = groupby(
            (node for node in compress(nodes, content_mask) if node.text),
            attrgetter("block"),
        )
        texts.append(
            "\n".join(
                " ".join("".join(run.text for run in runs).split())
                for _, runs in blocks
            )
        )
    return texts


def _label_from_markup(node: Node) -> int | None:
    if node.kind == NodeKind.ARTICLE:
        return CONTENT
    return (
        BOILERPLATE
        if node.kind in (NodeKind.ASIDE, NodeKind.FORM)
        or node.hint in (ContentHint.ASIDE, ContentHint.MIXED)
        else None
    )


def _propagate_labels(nodes: list[Node], labels: list[int | None]) -> list[int]:
    """Propagate labels down to unlabelled nodes, then mark non-content ancestors of content as frames."""
    states = [BOILERPLATE] * len(nodes)
    for index, (node, label) in enumerate(zip(nodes, labels)):
        states[index] = states[node.parent] if label is None else label
    for index in reversed(range(len(nodes))):
        if states[index] != BOILERPLATE and states[nodes[index].parent] == BOILERPLATE:
            states[nodes[index].parent] = FRAME
    return states


def _featurize_trees(trees: list[list[Node]]) -> Forest:
    """Combine the DOM trees into one forest and compute the features of each node."""
    get_fields = attrgetter("parent", "depth", "kind", "hint", "size", "linked_size")
    parents, depths, kinds, hints, sizes, link_sizes = np.array(
        [get_fields(node) for nodes in trees for node in nodes]
    ).T
    node_counts = list(map(len, trees))
    roots = np.repeat(offsets(node_counts)[:-1], node_counts)
    forest = Forest(parents + roots, depths)

    sizes = forest.sum_below(sizes)
    link_sizes = forest.sum_below(link_sizes)
    non_link_sizes = sizes - link_sizes
    max_child_sizes = np.zeros_like(non_link_sizes)
    np.maximum.at(max_child_sizes, forest.parents, non_link_sizes * (depths > 0))
    is_aside = (kinds == NodeKind.ASIDE) | (hints == ContentHint.ASIDE)
    is_outside_aside = forest.sum_above(is_aside) == 0
    non_aside_sizes = forest.sum_below(
        non_link_sizes * (is_outside_aside & (kinds == NodeKind.TEXT))
    )

    def get_relative_position(mask: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to the `mask` nodes, ignoring those in asides.

        0 = inside one, 1 = ancestor of one, 2 = elsewhere on a page with one, 3 = none on the page.
        """
        subtree_counts = forest.sum_below(mask & is_outside_aside)
        return np.select(
            [
                forest.sum_above(mask & is_outside_aside) > 0,
                subtree_counts > 0,
                subtree_counts[roots] > 0,
            ],
            [0, 1, 2],
            3,
        )

    roles = np.select(
        [
            kinds == NodeKind.PAGE,
            kinds == NodeKind.TEXT,
            is_aside,
            np.isin(kinds, [NodeKind.ARTICLE, NodeKind.MAIN]),
            (kinds == NodeKind.FORM) | (hints == ContentHint.MIXED),
            (kinds == NodeKind.HEADER) | (hints == ContentHint.HEADER),
            hints == ContentHint.STORY,
            kinds == NodeKind.BOX,
        ],
        range(8),
        8,
    )
    feature_crosses = [
        (kinds, hints),
        (roles, np.digitize(non_link_sizes, _SIZE_BINS)),
        (kinds, np.digitize(link_sizes / np.maximum(sizes, 1), _LINK_DENSITY_BINS)),
        (
            roles,
            np.digitize(
                non_aside_sizes / np.maximum(non_aside_sizes[roots], 1),
                _PAGE_FRACTION_BINS,
            ),
        ),
        (
            roles,
            np.digitize(
                max_child_sizes / np.maximum(non_link_sizes, 1), _CHILD_FRACTION_BINS
            ),
        ),
        (roles, get_relative_position(kinds == NodeKind.ARTICLE)),
        (
            roles,
            get_relative_position(
                (kinds == NodeKind.MAIN) | (hints == ContentHint.STORY)
            ),
        ),
        (roles, get_relative_position(kinds == NodeKind.HEADLINE)),
        (
            roles,
            np.minimum(
                np.bincount(
                    forest.parents, (kinds == NodeKind.PROSE) & ~is_aside, len(kinds)
                ),
                3,
            ),
        ),
    ]
    features = [
        (index * _VALUES_PER_FEATURE + first) * _VALUES_PER_FEATURE + second
        for index, (first, second) in enumerate(feature_crosses)
    ]
    return Forest(
        forest.parents, depths, np.column_stack(features).astype(np.int64), roles
    )
