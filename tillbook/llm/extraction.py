"""Main text extraction from web pages using a conditional random field (CRF) over their DOM trees.

Each node has one of three states: content (part of the article), boilerplate (menus, ads, comments, etc.), or container
(wraps the article along with other nodes). Node potentials score each state from the node's own features, and
parent-child edge potentials encourage neighbours to agree, so a one-word paragraph inside the article is kept while a
long reader comment is dropped. Sum-product message passing gives each text block's marginal probability of being content.

The model is trained on labelled pages. If a table has no labels, they are derived from the pages that mark their article
with semantic elements. The training set also includes each labelled page with that markup masked, so the model
generalises to pages without semantic markup.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, length, lit, size, struct

from tillbook.llm.batches import (
    SLICE_BYTES,
    Columns,
    flatten_lists,
    list_array,
    map_batches,
    map_slices,
    slice_batches,
    to_python_strings,
)
from tillbook.llm.corpus import collect_sample, hash_to_uniform, text_or_empty
from tillbook.llm.dom import parse_page
from tillbook.llm.page_trees import CONTENT, PageTrees
from tillbook.llm.tree_crf import Forest, TreeModel

MAX_SAMPLE_SIZE = 600
MAX_SAMPLE_NODES = 1_500

# Prior log potentials for each feature, in state order: container, content, boilerplate.
PRIOR_FEATURE_WEIGHTS = {
    "is_element": (0, 0, 0),
    "is_text": (-9, 0, 0),
    "is_root": (1, 0, 0),
    "is_main_article": (0, 3, 0),
    "in_main_article": (-3, 1, -1),
    "holds_main_article": (3, -3, -3),
    "main_markup": (2, 2, 0),
    "outside_marked_content": (0, -1, 0),
    "content_name": (1, 1, 0),
    "page_header": (0, 0, 8),
    "furniture_markup": (0, -4, 10),
    "furniture_name": (0, -4, 8),
    "in_furniture": (0, -2, 0),
    "link_share": (0, -1, 0),
    "is_link_list": (0, -3, 3),
    "text_length": (0, 0.3, 0),
    "is_paragraph": (-3, 0, 0),
    "is_h1": (0, 4, 0),
    "echoes_title": (0, 3, 0),
    "is_densest": (0, 6, 0),
    "holds_densest": (3, -1, -3),
    "rivals_densest": (0, 1, 0),
}
# Prior log potentials by parent state (rows) and child state (columns). Boilerplate never contains the article. The second
# matrix is for insets, such as marked ads and link lists, which can appear anywhere and carry no signal about their parent.
PRIOR_EDGE_WEIGHTS = (
    ((0, -3, 0), (-9, 0, -3), (-9, -9, 0)),
    ((0, -3, 0), (-9, 0, 0), (-9, -9, 0)),
)
PRIOR_MODEL = TreeModel(
    np.array(list(PRIOR_FEATURE_WEIGHTS.values()), float),
    np.array(PRIOR_EDGE_WEIGHTS, float),
)

_PRIOR_WEIGHT_PER_VIEW = 0.01


def as_forest(trees: PageTrees) -> Forest:
    """Build a ``Forest`` with the features in ``PRIOR_FEATURE_WEIGHTS`` and the edge types in ``PRIOR_EDGE_WEIGHTS``."""
    features = trees.features()
    feature_columns = np.array(
        [features[name] for name in PRIOR_FEATURE_WEIGHTS], float
    )
    return Forest(
        trees.parents, trees.depths, feature_columns.T, features["is_inset"].astype(int)
    )


def fit_extractor(
    pages_df: DataFrame,
    main_text: str | None = None,
    max_sample: int = MAX_SAMPLE_SIZE,
    max_nodes: int = MAX_SAMPLE_NODES,
) -> TreeModel:
    """Fit the model on the full ``html`` of up to ``max_sample`` pages, skipping those with more than ``max_nodes`` nodes.

    ``main_text`` names a column holding the ground-truth text where available. If omitted, labels are derived from each
    page's ``article`` or ``main`` element. Returns the prior model if no page is labelled.
    """
    labelled_df = (
        pages_df if main_text is None else pages_df.filter(col(main_text).isNotNull())
    )
    target_text = lit("") if main_text is None else col(main_text)
    sampled_df = labelled_df.select(
        hash_to_uniform(struct("page_id", "url")).alias("draw"),
        text_or_empty("html").alias("html"),
        target_text.alias("wanted"),
    ).filter(col("draw") * labelled_df.count() < max_sample)

    def build_examples(batch: pa.RecordBatch) -> Iterator[Columns]:
        parsed_pages = [parse_page(html) for html in to_python_strings(batch["html"])]
        trees = PageTrees(parsed_pages)
        is_content = (
            trees.content_by_markup()
            if main_text is None
            else trees.content_by_text(to_python_strings(batch["wanted"]))
        )
        states = list_array(trees.states(is_content), trees.offsets)
        for forest in map(
            as_forest, (trees, PageTrees(parsed_pages, hide_markup=True))
        ):
            node_arrays = (
                np.arange(len(is_content)) - forest.parents,
                forest.depths,
                forest.edge_kinds,
            )
            features = list_array(
                forest.features.ravel(), trees.offsets * len(PRIOR_FEATURE_WEIGHTS)
            )
            yield batch["draw"], *(
                list_array(values, trees.offsets) for values in node_arrays
            ), states, features

    array_fields = ", ".join(
        f"{name} array<int>"
        for name in ("to_parents", "depths", "edge_kinds", "states")
    )
    schema = f"draw double, {array_fields}, features array<double>"
    is_usable = array_contains("states", CONTENT) & (size("states") <= max_nodes)
    examples_df = map_batches(
        sampled_df,
        lambda batches: chain(
            *map(build_examples, slice_batches(batches, ["html"], SLICE_BYTES))
        ),
        schema,
    )
    sample = collect_sample(examples_df.filter(is_usable), 2 * max_sample)
    if not len(sample):
        return PRIOR_MODEL
    parent_offsets, depths, edge_kinds, states, features = (
        flatten_lists(column.combine_chunks())[0] for column in sample.columns[1:]
    )
    forest = Forest(
        np.arange(len(states)) - parent_offsets,
        depths,
        features.reshape(len(states), -1),
        edge_kinds,
    )
    return PRIOR_MODEL.fitted(forest, states, 1 + _PRIOR_WEIGHT_PER_VIEW * len(sample))


def predict_main_texts(html_pages: Sequence[str], model: TreeModel) -> list[str]:
    """Return each page's text blocks with a content probability of at least 0.5, in page order and joined by blank lines."""
    trees = PageTrees([parse_page(html) for html in html_pages])
    marginals, _, _ = model.infer(as_forest(trees))
    content_nodes = np.flatnonzero(marginals[:, CONTENT] >= 0.5)
    nodes_by_page = np.split(
        content_nodes, np.searchsorted(content_nodes, trees.offsets[1:-1])
    )
    return [
        "\n\n".join(filter(None, (trees.texts[node] for node in nodes)))
        for nodes in nodes_by_page
    ]


def extract_main_text(pages_df: DataFrame, model: TreeModel) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from the full ``html``, and ``n_chars`` for each input row.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null, empty and
    boilerplate-only pages yield an empty string. Malformed markup is parsed much as in a browser. Duplicate rows get the
    same text, ids and URLs may be null, other columns are ignored, and empty input produces an empty result.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["page_id"],
            batch["url"],
            predict_main_texts(to_python_strings(batch["html"]), model),
        )

    html_df = pages_df.select("page_id", "url", text_or_empty("html").alias("html"))
    texts_df = map_slices(
        html_df,
        extract_batch,
        "page_id bigint, url string, text string",
        ["html"],
        slice_size=1 << 20,
    )
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))
