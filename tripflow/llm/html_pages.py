"""Parse an HTML page into nested elements and text blocks, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


_HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
# Elements that can contain a whole article.
_CONTAINER_TAGS = _tag_set("article div main section td")
# Elements that hold boilerplate rather than main content.
_BOILERPLATE_TAGS = _tag_set("aside dialog footer form header menu nav")
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _tag_set(
        "address blockquote caption center dd details dl dt fieldset figcaption figure hgroup legend "
        "li ol p pre summary table tbody tfoot th thead tr ul"
    )
)
# Inline elements whose text is excluded from the enclosing block.
_CONTROL_TAGS = _tag_set(
    "audio button canvas datalist label object select svg template video"
)
_BREAK_TAGS = _tag_set("br hr")
_IGNORED_TAGS = _tag_set(
    "area base body col embed head html img input link meta source track wbr"
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _tag_set("li"),
    **dict.fromkeys(("dd", "dt"), _tag_set("dd dt")),
    **dict.fromkeys(("td", "th"), _tag_set("td th")),
    "tr": _tag_set("td th tr"),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = (
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget"
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES_PATTERN}"
    r"(?:(?<=/)>|.*?(?:</(?P=raw)\s*+>|\Z))"
    rf"|<(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_BOILERPLATE_NAME_RE = re.compile(
    rf"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?:{'|'.join(_BOILERPLATE_WORDS.split())})(?![a-z])"
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMBER_RE = re.compile(r"\d+")


@dataclass(eq=False)
class Node:
    """An HTML element, or a text block if `tag` is empty.

    `start` and `stop` give its span in document order. `token` is a hash of its path of tags and
    classes from the root and, for a text block, its text. `furniture` flags boilerplate, and
    `prose` counts its characters outside links and boilerplate.
    """

    tag: str
    parent: Node | None = field(repr=False)
    token: int
    start: int
    stop: int
    furniture: bool = False
    in_article: bool = False
    prose: int = 0
    text: str = ""

    @property
    def is_frame(self) -> bool:
        return self.tag in _CONTAINER_TAGS and not self.furniture


def parse_page(source: str) -> list[Node]:
    """Return the root node, followed by the block elements and text blocks in document order."""
    parser, offset = _PageParser(), 0
    for markup in _MARKUP_RE.finditer(source):
        parser.read_text(source[offset : markup.start()])
        offset = markup.end()
        if markup["closes"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.begin(markup["tag"].lower(), markup["attributes"].lower())
    parser.read_text(source[offset:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._nodes = [Node("html", None, token=0, start=0, stop=0)]
        self._open = self._nodes[0]
        self._n_open: Counter[str] = Counter()
        self._position = 0
        self._pieces: list[str] = []
        self._in_link, self._n_link_chars = False, 0
        # Tag and nesting depth of the open inline control or boilerplate whose text is skipped.
        self._muted_by, self._mute_depth = "", 0

    def read_text(self, text: str) -> None:
        if text and not self._mute_depth:
            self._pieces.append(html.unescape(text))
            self._n_link_chars += self._in_link * len(self._pieces[-1])

    def begin(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._begin_element(tag, attributes)
        elif tag in _IGNORED_TAGS or (
            tag in _CONTROL_TAGS and attributes.endswith("/")
        ):
            return
        elif self._mute_depth:
            self._mute_depth += tag == self._muted_by
        elif tag in _CONTROL_TAGS or _parse_attributes(attributes)[1]:
            self._muted_by, self._mute_depth = tag, 1
        elif tag == "a":
            self._in_link = "href" in attributes

    def end(self, tag: str) -> None:
        if self._mute_depth and tag == self._muted_by:
            self._mute_depth -= 1
        elif tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            while self._end_element() != tag:
                pass

    def finish(self) -> list[Node]:
        while self._open.parent:
            self._end_element()
        self._end_block()
        return self._nodes

    def _begin_element(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._open.tag == "p" or self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_element()
        names, is_boilerplate = _parse_attributes(attributes)
        node = self._add(tag, f"<{tag} {names}")
        node.in_article |= tag == "article"
        node.furniture |= (
            is_boilerplate
            or tag in _BOILERPLATE_TAGS
            and not (tag == "header" and node.in_article)
        )
        self._open = node
        self._n_open[tag] += 1

    def _end_element(self) -> str:
        self._end_block()
        node, self._open = self._open, self._open.parent
        self._position += 1
        node.stop = self._position
        node.parent.prose += node.prose
        self._n_open[node.tag] -= 1
        self._in_link = False
        if self._muted_by not in _CONTROL_TAGS:
            self._mute_depth = 0
        return node.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            node = self._add("", text)
            node.text = text
            node.prose = 0 if node.furniture else max(0, len(text) - self._n_link_chars)
            node.parent.prose += node.prose
        self._pieces, self._n_link_chars = [], 0

    def _add(self, tag: str, content: str) -> Node:
        parent = self._open
        self._position += 1
        token = xxhash.xxh3_64_intdigest(content, seed=parent.token) >> 1
        node = Node(tag, parent, token, self._position, self._position)
        node.furniture, node.in_article = parent.furniture, parent.in_article
        self._nodes.append(node)
        return node


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the class, id and role without digits, and a flag for boilerplate or hidden markup."""
    if not attributes:
        return "", False
    values = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).strip()
    is_hidden = "hidden" in values or _HIDDEN_STYLE_RE.search(values.get("style", ""))
    return _NUMBER_RE.sub("", names), bool(
        is_hidden or _BOILERPLATE_NAME_RE.search(names)
    )
