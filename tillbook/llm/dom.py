"""Parse HTML into a tree of block-level elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

# HTML tags grouped by parsing and rendering behavior.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block tags that structure prose. All other block tags are layout containers.
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_CONTAINER_TAGS = BLOCK_TAGS - PROSE_TAGS
# Maps a tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
    **dict.fromkeys(HEADINGS, HEADINGS | {"p"}),
}

# Tags, ARIA roles and class/id keywords that commonly identify page sections.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright discussion footer login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Headings that typically introduce a boilerplate section.
BOILERPLATE_CAPTION = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?|leave a (comment|reply)|advertisement|sponsored|"
    r"related( articles| posts| stories)?|share( this)?",
    re.IGNORECASE,
)
CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)

_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" and "tag-social" describe an element without identifying its purpose.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class MarkupHint(IntEnum):
    """Element type inferred from markup. ``NAMED_*`` hints come from a class, id or heading and are less reliable."""

    NONE = 0
    ARTICLE = 1
    MAIN = 2
    NAMED_CONTENT = 3
    HEADER = 4
    FURNITURE = 5
    NAMED_FURNITURE = 6


@dataclass(slots=True)
class Node:
    """A block element or a ``text`` block within one. Character counts cover the node's entire subtree."""

    parent: int
    depth: int
    tag: str = ""
    cue: MarkupHint = MarkupHint.NONE
    text: str = ""
    n_chars: int = 0
    n_link_chars: int = 0
    echoes_title: bool = False


def parse_page(html: str) -> list[Node]:
    """Parse HTML into a list of nodes in document order, root first. Accepts any string, including malformed markup.

    Prunes elements that have no text, and elements without a markup hint that only wrap a single container.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    nodes = builder.nodes
    title = " ".join("".join(builder.title).split())
    for node in reversed(nodes[1:]):
        node.echoes_title = 3 * len(node.text) > len(title) and node.text in title
        nodes[node.parent].n_chars += node.n_chars
        nodes[node.parent].n_link_chars += node.n_link_chars
    nodes = _prune_nodes(nodes)
    _mark_boilerplate_by_caption(nodes)
    return nodes


def _mark_boilerplate_by_caption(nodes: list[Node]) -> None:
    for container, heading, text_node in zip(nodes[1:], nodes[2:], nodes[3:]):
        is_caption = (
            heading.tag in HEADINGS
            and heading.tag != "h1"
            and BOILERPLATE_CAPTION.fullmatch(text_node.text)
        )
        if is_caption and container.tag and not container.cue:
            container.cue = MarkupHint.NAMED_FURNITURE


def _prune_nodes(nodes: list[Node]) -> list[Node]:
    wrappers = {
        node.parent
        for node in nodes
        if node.tag in _CONTAINER_TAGS and node.n_chars == nodes[node.parent].n_chars
    }
    retained_nodes, new_indices = nodes[:1], [0]
    for index, node in enumerate(nodes[1:], start=1):
        parent = new_indices[node.parent]
        if node.n_chars and (node.cue or index not in wrappers):
            node.parent, node.depth = parent, retained_nodes[parent].depth + 1
            new_indices.append(len(retained_nodes))
            retained_nodes.append(node)
        else:
            new_indices.append(parent)
    return retained_nodes


@lru_cache(4096)
def _classify_markup(tag: str, role: str | None, names: str) -> MarkupHint:
    words = {word.lower() for word in _NAME_PART.findall(_MODIFIER.sub("", names))}
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return MarkupHint.FURNITURE
    if "main" in (tag, role):
        return MarkupHint.MAIN
    if words & BOILERPLATE_WORDS:
        return MarkupHint.NAMED_FURNITURE
    if "article" in (tag, role):
        return MarkupHint.ARTICLE
    if (tag == "header" or "header" in words) and words.isdisjoint(
        ("article", "entry", "post", "story")
    ):
        return MarkupHint.HEADER
    return MarkupHint.NAMED_CONTENT if words & CONTENT_WORDS else MarkupHint.NONE


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(parent=0, depth=0)]
        self.title: list[str] = []
        # Stack of open elements: (tag, index of the innermost block, in_link, is_hidden).
        self._open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        self._n_open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._pending_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_text()
            return
        is_block = tag in BLOCK_TAGS
        while is_block and tag in IMPLICITLY_CLOSED_BY.get(
            unclosed_tag := self.nodes[self._open[-1][1]].tag, ()
        ):
            self.handle_endtag(unclosed_tag)
        _, block_index, in_link, is_hidden = self._open[-1]
        attributes = dict(attrs)
        is_hidden = is_hidden or tag in NON_TEXT_TAGS or "hidden" in attributes
        if style := attributes.get("style"):
            is_hidden = is_hidden or bool(_HIDDEN_STYLE.search(style))
        if is_block:
            self._end_text()
            names = (
                " ".join(
                    attributes.get(name) or "" for name in ("class", "id", "itemprop")
                )
                if attributes
                else ""
            )
            self.nodes.append(
                Node(
                    block_index,
                    self.nodes[block_index].depth + 1,
                    tag,
                    _classify_markup(tag, attributes.get("role"), names),
                )
            )
            block_index = len(self.nodes) - 1
        self._open.append(
            (
                tag,
                block_index,
                in_link or tag == "a" and "href" in attributes,
                is_hidden,
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and (self._n_open[tag] or tag == "p"):
            self._end_text()
        while self._n_open[tag]:
            innermost_tag = self._open[-1][0]
            if (
                innermost_tag in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and tag not in NON_TEXT_TAGS
            ):
                return
            self._open.pop()
            self._n_open[innermost_tag] -= 1
            if innermost_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        tag, _, in_link, is_hidden = self._open[-1]
        if tag == "title" and not self._n_open["svg"]:
            self.title.append(data)
        elif not is_hidden:
            self._pending.append(data)
            if in_link:
                self._pending_link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises an error for most such sections."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing. A truncated tag or comment at the end of the input is treated as markup, not text."""
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_text()

    def _end_text(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                block_index = self._open[-1][1]
                n_link_chars = min(self._pending_link_chars, len(text))
                self.nodes.append(
                    Node(
                        block_index,
                        self.nodes[block_index].depth + 1,
                        "",
                        MarkupHint.NONE,
                        text,
                        len(text),
                        n_link_chars,
                    )
                )
            self._pending, self._pending_link_chars = [], 0
