"""Extracts the main text of a page using a conditional random field (CRF) over its element tree.

Each node has one of three states: *frame* (an ancestor of the article), *content*, or *boilerplate*.
Unary potentials come from the node's markup and text, and learned pairwise potentials link parents
and children. Sum-product belief propagation lets context inform each label: a one-word paragraph
inside the article is kept, while a long comment in the comments section is dropped. Extraction runs
in a single pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import to_list_array
from starmart.llm.fitting import bounded_sample
from starmart.llm.html.layouts import generate_labelled_pages
from starmart.llm.html.outline import (
    BOILERPLATE_HINTS,
    CONTENT_HINT,
    HINTS,
    LAYOUT_HINTS,
    ROOT,
    TEXT,
    Outline,
)
from starmart.llm.random_fields import RandomField, Trees, group_by_depth
from starmart.llm.tasks import apply_text_udf, to_valid_utf8

FRAME, CONTENT, BOILERPLATE = range(3)

# Tags in the same group share a feature. Unlisted tags default to "container".
_TAG_GROUPS = {
    "container": "div section",
    "root": ROOT,
    "text": TEXT,
    "paragraph": "p blockquote pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "item": "li dt dd figure figcaption caption summary details",
    "list": "ul ol dl",
    "table": "table thead tbody tfoot tr td th",
    "article": "article",
    "main": "main",
    "header": "header",
    "aside": "nav menu aside footer dialog address",
    "form": "form label fieldset",
}
_GROUP_OF_TAG = {
    tag: group_id
    for group_id, tags in enumerate(_TAG_GROUPS.values())
    for tag in tags.split()
}
# Edge types are determined by the child node: container, text leaf, running text, or marked as boilerplate.
_EDGE_KINDS = 4


@dataclass(frozen=True)
class MainTextModel:
    """A fitted tree-structured CRF for main text extraction."""

    field: RandomField

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add a ``text`` column of the ``html`` blocks with content probability above 0.5, joined by single spaces.

        Null or empty HTML and pages without content yield an empty string. There is no limit on page
        length or nesting depth, and unclosed elements are closed at the end of the page. Row count is preserved.
        """
        return pages_df.withColumn(
            "text",
            apply_text_udf(
                pages_df.sparkSession, self.main_texts, "string", "html", 2**20
            ),
        )

    def main_texts(self, pages: pa.Array) -> pa.Array:
        """Return the main text of each HTML page."""
        outline = Outline(pages.to_pylist())
        is_content = (
            self.field.marginals(_build_feature_trees(outline))[:, CONTENT] > 0.5
        ) & (outline.chars > 0)
        blocks = pa.array(list(compress(outline.texts, is_content)), pa.string())
        return pc.binary_join(
            to_list_array(
                blocks, np.bincount(outline.page[is_content], minlength=len(pages))
            ),
            " ",
        )


def fit_main_text(
    pages_df: DataFrame, max_examples: int = 1000, max_bytes: int = 16 * 2**20
) -> MainTextModel:
    """Fit a model on a sample limited to ``max_examples`` pages and ``max_bytes`` in total.

    ``main_text`` holds the ground-truth blocks of each ``html``, one per line. Rows where it is null are ignored.
    """
    labelled_df = pages_df.filter("main_text IS NOT NULL").select(
        to_valid_utf8("html").alias("html"), "main_text"
    )
    sample = bounded_sample(
        labelled_df,
        F.octet_length("html") + F.octet_length("main_text"),
        max_examples,
        max_bytes,
    )
    return _fit(sample["html"].to_pylist(), sample["main_text"].to_pylist())


@cache
def general_model() -> MainTextModel:
    """Return a model trained on the built-in synthetic layouts, for use when no labelled pages are available."""
    return _fit(*zip(*generate_labelled_pages(800, seed=0)))


def _fit(pages: Sequence[str], main_texts: Sequence[str]) -> MainTextModel:
    outline = Outline(pages)
    trees = _build_feature_trees(outline)
    agg = _TreeAggregator(outline)
    content_blocks = [
        {" ".join(block.split()) for block in text.split("\n")} - {""}
        for text in main_texts
    ]
    n_content = agg.below(
        np.array(
            [
                text in content_blocks[page]
                for text, page in zip(outline.texts, outline.page)
            ]
        )
    )
    # The article is the lowest common ancestor of the content blocks. Its ancestors are labelled as frame.
    has_all_content = (
        (n_content > 0) & (n_content == agg.of_page(n_content)) & (outline.chars == 0)
    )
    is_frame = (agg.below(has_all_content) > has_all_content) | (outline.depth == 0) & (
        n_content == 0
    )
    labels = np.select([is_frame, n_content > 0], [FRAME, CONTENT], BOILERPLATE)
    return MainTextModel(
        RandomField.fit(
            trees, labels, states=3, edge_kinds=_EDGE_KINDS, penalty=0.2, steps=80
        )
    )


class _TreeAggregator:
    """Aggregates per-node values over subtrees and ancestor paths."""

    def __init__(self, outline: Outline):
        self._parent = outline.parent
        self._levels = group_by_depth(outline.depth)[1:]
        self._root = np.flatnonzero(outline.depth == 0)[outline.page]

    def below(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node and its descendants."""
        totals = values.astype(float)
        for level in reversed(self._levels):
            reducer.at(totals, self._parent[level], totals[level])
        return totals

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        totals = values.astype(float)
        for level in self._levels:
            totals[level] += totals[self._parent[level]]
        return totals

    def of_page(self, totals: np.ndarray) -> np.ndarray:
        """Return the value at the root of each node's page."""
        return totals[self._root]

    def apart_from(self, mask: np.ndarray) -> np.ndarray:
        """Flag nodes whose page has matches in ``mask``, but none in their subtree or among their ancestors."""
        subtree_counts = self.below(mask)
        return (
            (self.of_page(subtree_counts) > 0)
            & (subtree_counts == 0)
            & (self.above(mask) == 0)
        )


def _build_feature_trees(outline: Outline) -> Trees:
    agg = _TreeAggregator(outline)
    group_ids = np.array([_GROUP_OF_TAG.get(tag, 0) for tag in outline.tags], np.int64)
    masks = {name: group_ids == group_id for group_id, name in enumerate(_TAG_GROUPS)}
    masks["running text"] = (
        masks["paragraph"] | masks["title"] | masks["heading"] | masks["item"]
    )
    masks["named content"] = (
        masks["article"] | masks["main"] | (outline.hints == CONTENT_HINT)
    )
    is_boilerplate = _boilerplate_mask(outline, agg, masks)
    features = [
        np.ones(len(group_ids)),
        *masks.values(),
        is_boilerplate,
        *[is_boilerplate * (outline.hints >> bit & 1) for bit in range(len(HINTS))],
        *_text_features(outline, agg, masks),
        *_structure_features(outline, agg, masks, is_boilerplate),
        *_position_features(
            outline, agg, masks, unmarked=agg.above(is_boilerplate) == 0
        ),
    ]
    edge_kind = np.select(
        [is_boilerplate, masks["text"], masks["running text"]], [3, 1, 2], 0
    )
    return Trees(np.column_stack(features), outline.parent, outline.depth, edge_kind)


def _boilerplate_mask(
    outline: Outline, agg: _TreeAggregator, masks: dict[str, np.ndarray]
) -> np.ndarray:
    """Flag nodes with boilerplate markup, except forms and layout elements that wrap the article or its title."""
    strong_signal = (outline.hints & BOILERPLATE_HINTS & ~LAYOUT_HINTS > 0) | masks[
        "aside"
    ]
    weak_signal = (outline.hints & LAYOUT_HINTS > 0) | masks["form"] | masks["header"]
    prose_chars = agg.below(outline.chars - outline.link_chars)
    prose_ratio = prose_chars / np.maximum(agg.of_page(prose_chars), 1)
    has_title = agg.below(masks["title"]) > 0
    has_content = agg.below(masks["named content"]) > 0
    has_layout = agg.below(weak_signal) > weak_signal

    wraps_article = has_title & (has_content | (prose_ratio > 0.5))
    wraps_page = (has_content & has_layout | masks["form"] & (prose_ratio == 1)) & (
        prose_ratio > 0.5
    )
    is_article_header = has_title & (agg.above(masks["named content"]) > 0)
    is_exempt = (wraps_article | wraps_page) & ~masks["header"] | is_article_header
    return (strong_signal | weak_signal & ~is_exempt) & (agg.below(masks["main"]) == 0)


def _text_features(
    outline: Outline, agg: _TreeAggregator, masks: dict[str, np.ndarray]
) -> list[np.ndarray]:
    chars = agg.below(outline.chars)
    blocks = agg.below(masks["text"])
    link_ratio = agg.below(outline.link_chars) / np.maximum(chars, 1)
    # High link density suggests a menu, but a single paragraph or table cell can legitimately contain only links.
    link_ratio[
        masks["running text"] | masks["text"] | masks["table"] & (blocks == 1)
    ] = 0
    return [
        np.log1p(chars) / 8,
        np.log1p(chars / np.maximum(blocks, 1)) / 6,
        chars == 0,
        link_ratio,
        link_ratio > 0.6,
    ]


def _structure_features(
    outline: Outline,
    agg: _TreeAggregator,
    masks: dict[str, np.ndarray],
    is_boilerplate: np.ndarray,
) -> list[np.ndarray]:
    """Build features to detect comments and teasers, typically a short heading followed by structured entries."""

    def count_children(mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            outline.parent[mask & ~is_boilerplate & (outline.depth > 0)],
            minlength=len(mask),
        )

    is_first_child = outline.parent == np.arange(len(is_boilerplate)) - 1
    is_short = agg.below(outline.chars) < 30
    is_container = masks["container"] | masks["item"] | masks["article"]
    is_link = agg.below(outline.chars - outline.link_chars) < agg.below(
        outline.link_chars
    )
    has_label = (
        count_children(is_first_child & ~masks["title"] & (is_short | is_link)) > 0
    )
    is_entry = (
        is_container
        & (count_children(masks["paragraph"]) == 1)
        & (has_label | masks["item"])
        & ~is_short
    )
    return [
        is_entry,
        count_children(is_entry) > 0,
        count_children(is_entry) > 1,
        count_children(is_first_child & masks["heading"] & is_short) > 0,
        count_children(
            is_first_child & (masks["heading"] | masks["title"]) & ~is_short & ~is_link
        )
        > 0,
        np.log1p(count_children(masks["paragraph"])) / 2,
    ]


def _position_features(
    outline: Outline,
    agg: _TreeAggregator,
    masks: dict[str, np.ndarray],
    unmarked: np.ndarray,
) -> list[np.ndarray]:
    """Encode each node's relation to the candidate article elements: self, ancestor, descendant or unrelated."""
    parent = outline.parent
    n_nodes = len(outline.parent)
    node_prose_chars = (outline.chars - outline.link_chars) * unmarked
    prose_chars = agg.below(node_prose_chars)

    # Density is the number of prose characters in an element's own text and paragraphs.
    density = np.bincount(
        np.where(masks["running text"][parent], parent[parent], parent).clip(0),
        node_prose_chars,
        n_nodes,
    )
    densest = (density > 0) & (density == agg.of_page(agg.below(density, np.maximum)))
    # A titled element is the deepest one that contains both a title and other prose.
    is_title = masks["title"] & unmarked
    has_title_and_prose = (agg.below(is_title) > 0) & (
        agg.below(node_prose_chars * ~is_title[parent]) > 0
    )
    titled = has_title_and_prose & (agg.below(has_title_and_prose) == 1)
    titles_seen = np.cumsum(is_title) - agg.of_page(np.cumsum(is_title))

    features = [
        prose_chars / np.maximum(agg.of_page(prose_chars), 1),
        agg.apart_from(is_title) & (titles_seen == 0),
    ]
    hinted = masks["named content"] & unmarked & ~masks["main"]
    for candidate in (
        densest,
        titled,
        hinted,
        titled & hinted,
        masks["article"] & unmarked,
        masks["main"],
    ):
        is_descendant = (
            (agg.above(candidate) > candidate)
            & unmarked
            & ~masks["running text"]
            & ~masks["text"]
        )
        features += [
            candidate,
            agg.below(candidate) > candidate,
            is_descendant,
            agg.apart_from(candidate),
        ]
    sections = titled | hinted & (agg.below(titled) == 0)
    return [
        *features,
        densest & hinted,
        agg.apart_from(sections),
        agg.apart_from(sections) & (agg.above(hinted) == 0),
    ]
