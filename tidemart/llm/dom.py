"""Parse the visible content of a web page into a simplified DOM tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class NodeKind(IntEnum):
    (
        PAGE,
        TEXT,
        BOX,
        MAIN,
        ARTICLE,
        HEADLINE,
        HEADING,
        PROSE,
        LIST,
        ITEM,
        HEADER,
        FORM,
        ASIDE,
        INLINE,
    ) = range(14)


class ContentHint(IntEnum):
    """The content category inferred from an element's class, id and role attributes."""

    NONE, STORY, HEADER, ASIDE, MIXED = range(5)


# HTML block-level tags, grouped by node kind.
_BLOCK_TAGS = {
    NodeKind.BOX: "address center details div fieldset figure hgroup hr section",
    NodeKind.MAIN: "main",
    NodeKind.ARTICLE: "article",
    NodeKind.HEADLINE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6 legend summary",
    NodeKind.PROSE: "blockquote caption figcaption p pre",
    NodeKind.LIST: "dl ol table tbody tfoot thead tr ul",
    NodeKind.ITEM: "dd dt li td th",
    NodeKind.HEADER: "header",
    NodeKind.FORM: "form search",
    NodeKind.ASIDE: "aside dialog footer menu nav",
}
_KIND_BY_TAG = {tag: kind for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()}
# Void elements have no end tag. Ignored elements contain no readable text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
# For tags that implicitly close an open sibling: the sibling tags, and the container tags that bound the search.
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

# Keywords commonly found in class, id and role attributes.
_STORY_WORDS = frozenset("article content entry main post story".split())
_HEADER_WORDS = frozenset("head header top".split())
_ASIDE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion foot footer login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond
    responses search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split()
)
_MODIFIER_WORDS = frozenset("has no with without".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits. Eight digits already exceed every Unicode code point.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An element or text node. Text nodes with the same `block` form one line. `label` is the element's data-label."""

    parent: int
    depth: int
    kind: NodeKind
    hint: ContentHint = ContentHint.NONE
    label: str | None = None
    block: int = 0
    text: str = ""
    size: int = 0
    linked_size: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    silent: bool
    linked: bool


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Missing end tags are inferred and unmatched ones ignored."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    # Unparsed input that starts like markup is a truncated tag or comment, so do not flush it as text.
    if not re.match("<[a-zA-Z/!?]", builder.rawdata):
        builder.close()
    builder.end_run()
    return builder.nodes


def _hint_from_attributes(attributes: dict[str, str | None]) -> ContentHint:
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    hints = set(map(_hint_from_name, names.split()))
    return (
        ContentHint.MIXED
        if {ContentHint.STORY, ContentHint.ASIDE} <= hints
        else max(hints, default=ContentHint.NONE)
    )


def _hint_from_name(name: str) -> ContentHint:
    """Classify a class, id or role by keyword. Modifiers matter: `post-comments` is an aside, `has-comments` is not."""
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    if words & _ASIDE_WORDS and not words & _MODIFIER_WORDS:
        return ContentHint.ASIDE
    return (
        ContentHint.HEADER
        if words & _HEADER_WORDS
        else ContentHint.STORY if words & _STORY_WORDS else ContentHint.NONE
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(0, 0, NodeKind.PAGE)]
        self.open = [_OpenElement("", 0, False, False)]
        self.open_tags = Counter()
        self.block, self.run, self.linked_size = 0, [], 0

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.run.append(data)
            self.linked_size += len(data.strip()) * self.open[-1].linked

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        kind = _KIND_BY_TAG.get(tag)
        if tag in ("html", "head", "body"):
            self.nodes[0].label = attributes.get("data-label")
            return
        if kind and not self.open[-1].silent:
            self._end_block()
        if kind and (not self.open[-1].silent or self.open[-1].tag == "p"):
            self._close("p")
        if tag == "a" and self.open[-1].tag == "a":
            self._close("a")
        elif tag in _IMPLICIT_CLOSE_RULES:
            self._close_sibling(*_IMPLICIT_CLOSE_RULES[tag])
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open(tag, kind, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self.open[-1].silent:
            self._end_block()
        self._close(tag)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat anything starting with `<![` as a comment, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def end_run(self) -> None:
        if self.run:
            text = "".join(self.run)
            if size := len(text.strip()):
                self._add(
                    NodeKind.TEXT,
                    block=self.block,
                    text=text,
                    size=size,
                    linked_size=self.linked_size,
                )
            elif self.nodes[-1].kind == NodeKind.TEXT:
                self.nodes[-1].text += " "
            self.run, self.linked_size = [], 0

    def _end_block(self) -> None:
        self.end_run()
        self.block += 1

    def _add(self, kind: NodeKind, **node_fields) -> int:
        parent = self.open[-1].node
        self.nodes.append(
            Node(parent, self.nodes[parent].depth + 1, kind, **node_fields)
        )
        return len(self.nodes) - 1

    def _open(
        self, tag: str, kind: NodeKind | None, attributes: dict[str, str | None]
    ) -> None:
        _, node_idx, is_ignored, in_link = self.open[-1]
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
        )
        is_ignored = is_ignored or is_hidden or tag in _IGNORED_TAGS
        hint = (
            _hint_from_attributes(attributes)
            if attributes.keys() - {"href"}
            else ContentHint.NONE
        )
        # Inline elements stay part of the surrounding text unless their attributes mark them as an aside.
        if not is_ignored and (kind or hint == ContentHint.ASIDE):
            self.end_run()
            node_idx = self._add(
                kind or NodeKind.INLINE, hint=hint, label=attributes.get("data-label")
            )
        self.open.append(
            _OpenElement(tag, node_idx, is_ignored, in_link or "href" in attributes)
        )
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        open_count = self.open_tags[tag]
        while open_count and self.open_tags[tag] == open_count:
            element, parent = self.open[-1], self.open[-2]
            if element.node != parent.node:
                self.end_run()
                self.block += element.tag in _KIND_BY_TAG
            self.open_tags[self.open.pop().tag] -= 1

    def _close_sibling(self, sibling_tags: set[str], container_tags: set[str]) -> None:
        if any(self.open_tags[tag] for tag in sibling_tags):
            nearest_tag = next(
                tag
                for tag, *_ in reversed(self.open)
                if tag in sibling_tags or tag in container_tags
            )
            if nearest_tag in sibling_tags:
                self._close(nearest_tag)
