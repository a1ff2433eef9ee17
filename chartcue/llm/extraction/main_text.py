"""Train the content model on labelled pages and extract the main text from crawled pages.

Each DOM node is classified as boilerplate, content, or a wrapper with content among its
descendants. The wrapper state lets the parent-child potentials learn that content appears under
wrappers but never under boilerplate, so a long paragraph in a user comment is classified with its
enclosing section.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcue.llm.blocks import sizes_to_offsets, iter_slices
from chartcue.llm.extraction.dom import LABEL_ATTRIBUTE, Page, parse
from chartcue.llm.extraction.features import (
    NUM_EDGE_TYPES,
    edge_kinds,
    extract_node_features,
    subtree_sums,
)
from chartcue.llm.extraction.layouts import generate_synthetic_pages
from chartcue.llm.extraction.tree_crf import Forest, TreeCrf, fit_tree_crf
from chartcue.llm.runtime import with_computed_columns

_STATES = _BOILERPLATE, _WRAPPER, _CONTENT = range(3)


def _build_forest(
    pages: list[Page], node_features: list[list[str]], feature_index: dict[str, int]
) -> Forest:
    """Combine the DOM trees into a forest with indexed node features, dropping unknown features."""
    sizes = np.array([len(page.tags) for page in pages])
    feature_ids = np.array(
        [feature_index.get(name, -1) for name in chain.from_iterable(node_features)]
    )
    node_ids = np.repeat(np.arange(len(node_features)), list(map(len, node_features)))
    page_offsets = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    return Forest(
        parents=np.concatenate([page.parents for page in pages]) + page_offsets,
        depths=np.concatenate([page.depths for page in pages]),
        edge_kinds=np.concatenate([edge_kinds(page) for page in pages]),
        feature_nodes=node_ids[feature_ids >= 0],
        features=feature_ids[feature_ids >= 0],
    )


def _get_labelled_states(page: Page) -> list[int]:
    is_main = []
    for attributes, parent in zip(page.attributes, page.parents):
        inherited = parent >= 0 and is_main[parent]
        is_main.append(
            attributes[LABEL_ATTRIBUTE] == "yes"
            if LABEL_ATTRIBUTE in attributes
            else inherited
        )
    subtree_counts = subtree_sums(page, is_main)
    return [
        _CONTENT if is_content else _WRAPPER if count else _BOILERPLATE
        for is_content, count in zip(is_main, subtree_counts)
    ]


@dataclass(frozen=True)
class ContentModel:
    """Main-content classifier holding an index of a few hundred features and their CRF weights."""

    numbers: dict[str, int]
    crf: TreeCrf

    @classmethod
    def fit(cls, labelled_html: Iterable[str]) -> "ContentModel":
        """Train on pages whose main text is labelled with `data-main="yes"`.

        Descendants inherit an element's label unless `data-main="no"` excludes their subtree.
        """
        pages = [parse(html) for html in labelled_html]
        if not pages:
            raise ValueError("there are no labelled pages to learn from")
        node_features = [
            features for page in pages for features in extract_node_features(page)
        ]
        feature_index = {
            name: i for i, name in enumerate(sorted(set().union(*node_features)))
        }
        states = np.concatenate([_get_labelled_states(page) for page in pages])
        shape = len(_STATES), len(feature_index), NUM_EDGE_TYPES
        return cls(
            feature_index,
            fit_tree_crf(
                _build_forest(pages, node_features, feature_index), states, shape
            ),
        )

    def main_texts(self, htmls: list[str]) -> list[str]:
        """Return each page's text from the nodes with a content probability above 0.5."""
        pages = [parse(html) for html in htmls]
        node_features = [
            features for page in pages for features in extract_node_features(page)
        ]
        marginals = self.crf.posterior(
            _build_forest(pages, node_features, self.numbers)
        ).nodes[_CONTENT]
        content_masks = np.split(
            marginals > 0.5, np.cumsum([len(page.tags) for page in pages])
        )
        return [page.text(mask.tolist()) for page, mask in zip(pages, content_masks)]


@cache
def common_layouts_model(pages: int = 900) -> ContentModel:
    """Return a model fitted on `pages` synthetic pages, trained on first use and then cached."""
    return ContentModel.fit(generate_synthetic_pages(pages))


def fit_content_model(labelled_df: DataFrame, sample_pages: int = 1000) -> ContentModel:
    """Fit a model on a deterministic sample of at most `sample_pages` non-null `html` values."""
    html_df = labelled_df.select("html").filter(F.isnotnull("html"))
    sample = html_df.orderBy(F.xxhash64("html")).take(sample_pages)
    return ContentModel.fit(row.html for row in sample)


def extract_main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """Add `text`, the article from the full `html`, and `n_chars`, its length in code points.

    Menus, headers, footers, sidebars, notices, ads, forms and user comments are removed.
    Character references are decoded, whitespace is collapsed, and blocks are joined with single
    spaces. Null pages and pages without an article produce an empty string. Malformed HTML is
    parsed on a best-effort basis. Rows are processed independently without a shuffle, regardless
    of their other columns.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(
        model or common_layouts_model()
    )

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for htmls in batches:
            for row_slice in iter_slices(htmls, 1 << 19):
                texts = broadcast_model.value.main_texts(
                    htmls[row_slice].fill_null("").to_pylist()
                )
                yield {"text": texts, "n_chars": list(map(len, texts))}

    return with_computed_columns(
        pages,
        extract_batches,
        "text string, n_chars long",
        F.col("html").cast("string"),
    )
