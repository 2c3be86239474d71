"""Features and labels for DOM nodes, derived from their markup, text and position in the tree."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from tillbook.llm.dom import PROSE_TAGS, MarkupHint, Node
from tillbook.llm.tree_crf import group_nodes_by_depth

# Node labels: an ancestor of the article (FRAME), part of it (CONTENT), or boilerplate like menus and ads (FURNITURE).
FRAME, CONTENT, FURNITURE = range(3)

# A container's density is the amount of text it holds directly. The headline's container is weighted by this factor.
_HEADLINE_BOOST = 4
_LINK_DENSITY_THRESHOLD = 0.7
_LINE_CHARS = 80


class PageTrees:
    """Columnar DOM nodes for a batch of pages. ``hide_markup`` disables hints from tag and class names."""

    def __init__(
        self, pages: Sequence[Sequence[Node]], hide_markup: bool = False
    ) -> None:
        nodes = [node for page in pages for node in page]

        def build_column(
            getter: Callable[[Node], int], dtype: type = int
        ) -> np.ndarray:
            return np.fromiter(map(getter, nodes), dtype, len(nodes))

        self.offsets = lengths_to_offsets([len(page) for page in pages])
        self.texts = [node.text for node in nodes]
        self._pages = lengths_to_segment_ids(np.diff(self.offsets))
        self._roots = self.offsets[self._pages]
        self.parents = self._roots + build_column(lambda node: node.parent)
        self.depths = build_column(lambda node: node.depth)
        self._levels = group_nodes_by_depth(self.depths)
        self._cues = build_column(
            lambda node: MarkupHint.NONE if hide_markup else node.cue
        )
        self._n_chars = build_column(lambda node: node.n_chars)
        self._n_link_chars = build_column(lambda node: node.n_link_chars)
        self._is_text = build_column(lambda node: bool(node.text), bool)
        self._is_prose = build_column(lambda node: node.tag in PROSE_TAGS, bool)
        self._is_h1 = build_column(lambda node: node.tag == "h1", bool)
        self._echoes_title = build_column(lambda node: node.echoes_title, bool)

    def features(self) -> dict[str, np.ndarray]:
        """Return a mapping from feature name to an array with one value per node."""
        hints = self._cues
        is_article = self._is_main_article
        not_boilerplate = ~self._in_furniture
        link_density = self._n_link_chars / np.maximum(self._n_chars, 1)
        is_link_list = (link_density > _LINK_DENSITY_THRESHOLD) & (
            self._count_below(self._is_text) > 1
        )
        overlaps_main = self._holds(
            self._within((hints == MarkupHint.MAIN) | is_article)
        )
        is_outside_main = overlaps_main[self._roots] & ~overlaps_main
        density = self._density * ~is_outside_main
        is_densest = self._leaders(density)
        return {
            "is_element": ~self._is_text,
            "is_text": self._is_text,
            "is_root": self.depths == 0,
            "is_main_article": is_article,
            "in_main_article": self._within(is_article)
            & not_boilerplate
            & (link_density <= _LINK_DENSITY_THRESHOLD),
            "holds_main_article": self._holds(is_article) & ~is_article,
            "main_markup": hints == MarkupHint.MAIN,
            "outside_marked_content": is_outside_main,
            "content_name": hints == MarkupHint.NAMED_CONTENT,
            "page_header": self._is_furniture & (hints == MarkupHint.HEADER),
            "furniture_markup": self._is_furniture & (hints == MarkupHint.FURNITURE),
            "furniture_name": self._is_furniture
            & (hints == MarkupHint.NAMED_FURNITURE),
            "in_furniture": self._in_furniture,
            "link_share": link_density,
            "is_link_list": is_link_list,
            "is_inset": self._is_furniture | is_link_list,
            "text_length": np.log1p(self._plain_chars / _LINE_CHARS),
            "is_paragraph": self._is_prose,
            "is_h1": self._is_h1 & not_boilerplate,
            "echoes_title": self._is_headline & self._echoes_title,
            "is_densest": is_densest,
            "holds_densest": self._holds(is_densest) & ~is_densest,
            "rivals_densest": density
            * ~is_densest
            / np.maximum.reduceat(density, self.offsets[:-1]).clip(1)[self._pages],
        }

    def content_by_markup(self) -> np.ndarray:
        """Flag the non-boilerplate text blocks in each page's main ``article``, falling back to its ``main``."""
        is_content_root = self._leaders(
            2 * self._is_main_article + (self._cues == MarkupHint.MAIN)
        )
        return self._within(is_content_root) & ~self._in_furniture & self._is_text

    def content_by_text(self, reference_texts: Sequence[str]) -> np.ndarray:
        """Flag the text blocks that match a block of their page's ground-truth main text."""
        blocks = [set(text.split("\n\n")) for text in reference_texts]
        return (
            np.array(
                [text in blocks[page] for page, text in zip(self._pages, self.texts)],
                bool,
            )
            & self._is_text
        )

    def states(self, is_content: np.ndarray) -> np.ndarray:
        """Return each node's label. The article is rooted at the innermost container of all its text blocks."""
        n_content_blocks = self._count_below(is_content)
        has_all_content = (
            (n_content_blocks == n_content_blocks[self._roots])
            & ~self._is_text
            & ~self._is_prose
        )
        is_frame = self._count_below(has_all_content) > has_all_content
        return np.where(
            n_content_blocks == 0, FURNITURE, np.where(is_frame, FRAME, CONTENT)
        )

    @cached_property
    def _is_furniture(self) -> np.ndarray:
        """Mask of boilerplate nodes. Hints are ignored on nodes that wrap the article, such as a page-wide form."""
        hints = self._cues
        is_most_of_page = self._holds(self._is_h1) & (
            2 * self._n_chars > self._n_chars[self._roots]
        )
        is_article_title = (
            self._echoes_title
            & self._is_h1[self.parents]
            & self._within(hints == MarkupHint.ARTICLE)
        )
        wraps_article = (
            self._holds((hints == MarkupHint.MAIN) | is_article_title) | is_most_of_page
        )
        in_article = self._within(
            np.isin(
                hints, (MarkupHint.ARTICLE, MarkupHint.MAIN, MarkupHint.NAMED_CONTENT)
            )
        )
        return (
            np.isin(hints, (MarkupHint.FURNITURE, MarkupHint.NAMED_FURNITURE))
            & ~wraps_article
            | (hints == MarkupHint.HEADER) & ~in_article
        )

    @cached_property
    def _in_furniture(self) -> np.ndarray:
        return self._within(self._is_furniture)

    @cached_property
    def _plain_chars(self) -> np.ndarray:
        """Number of non-link characters in each text block."""
        return (self._n_chars - self._n_link_chars) * self._is_text

    @cached_property
    def _is_headline(self) -> np.ndarray:
        """Mask of each page's headline: the text block matching its title, falling back to the first ``h1``."""
        is_eligible = (self._plain_chars > 0) & ~self._in_furniture
        return self._leaders(
            (2 * self._echoes_title + self._is_h1[self.parents]) * is_eligible
        )

    @cached_property
    def _density(self) -> np.ndarray:
        containers = np.arange(len(self.parents))
        for nodes in self._levels[1:]:
            text_or_prose = nodes[self._is_text[nodes] | self._is_prose[nodes]]
            containers[text_or_prose] = containers[self.parents[text_or_prose]]
        density = np.bincount(
            containers, self._plain_chars * ~self._in_furniture, len(containers)
        )
        density[containers[self._is_headline]] *= _HEADLINE_BOOST
        return density

    @cached_property
    def _is_main_article(self) -> np.ndarray:
        """Mask of the longest ``article`` with the headline or densest container. Teasers and comments have neither."""
        is_candidate = self._holds(self._is_headline | self._leaders(self._density))
        return self._leaders(
            self._n_chars * ((self._cues == MarkupHint.ARTICLE) & is_candidate)
        )

    def _within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its ancestors."""
        propagated = mask.copy()
        for nodes in self._levels[1:]:
            propagated[nodes] |= propagated[self.parents[nodes]]
        return propagated

    def _holds(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its descendants."""
        return self._count_below(mask) > 0

    def _count_below(self, mask: np.ndarray) -> np.ndarray:
        counts = mask.astype(np.int64)
        for nodes in reversed(self._levels[1:]):
            np.add.at(counts, self.parents[nodes], counts[nodes])
        return counts

    def _leaders(self, scores: np.ndarray) -> np.ndarray:
        """Flag the highest-scoring node of each page if its score is positive. Ties go to the first node."""
        top_nodes = np.lexsort((-scores, self._pages))[self.offsets[:-1]]
        is_top = np.zeros(len(scores), bool)
        is_top[top_nodes] = scores[top_nodes] > 0
        return is_top
