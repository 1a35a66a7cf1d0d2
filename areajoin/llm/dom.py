"""A lenient, non-recursive DOM builder based on the standard library's HTML tokenizer."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements: prose tags hold text content, and container tags group other blocks.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section summary "
    "table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | {"br", "hr"}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# These tags may be omitted or left unclosed, so all their content is treated as part of the body.
_IMPLIED_TAGS = frozenset("html head body".split())
# Maps each start tag to the open blocks it implicitly closes, in addition to <p>.
_AUTO_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS),
}
# A formatting element's end tag cannot close a block that was opened inside it.
_FORMATTING_TAGS = frozenset("b em font i small span strong u".split())
# Normalize malformed comment delimiters so the tokenizer handles them as browsers do.
_COMMENT_REPLACEMENTS = {
    "<![": "<!?[",
    "<!-->": "<!---->",
    "<!--->": "<!---->",
    "--!>": "-->",
}
# No code point has this many digits, and Python limits the length of string-to-int conversions.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """An element or text node. ``index`` is its position in document order; ``end`` is one past its last descendant."""

    tag: str
    index: int
    parent: "Node | None" = field(default=None, repr=False)
    block: "Node | None" = field(default=None, repr=False)
    attributes: dict[str, str | None] | None = None
    text: str = ""
    end: int = 0

    def holds(self, other: "Node") -> bool:
        return self.index <= other.index < self.end


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. A node's ``block`` is its nearest block-level ancestor."""
    builder = _TreeBuilder()
    html = _OVERLONG_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff"))
    for malformed, replacement in _COMMENT_REPLACEMENTS.items():
        html = html.replace(malformed, replacement)
    # As in a browser, an unterminated tag or comment consumes the rest of the page. Calling close() would reparse
    # from every later "<" in quadratic time, so append a newline to flush the trailing text instead.
    builder.feed(html + "\n")
    for node in builder.open:
        node.end = len(builder.nodes)
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", 0)]
        self.open = self.nodes[:]
        self.open_tags: dict[str, list[Node]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag == "a":
            self._close("a")
        elif tag in BLOCK_TAGS and tag != "br":
            while (
                block_tag := self._block().tag
            ) == "p" or block_tag in _AUTO_CLOSE_RULES.get(tag, ()):
                self._close(block_tag)
        node = self._add(tag)
        node.attributes = dict(attrs)
        if tag not in _VOID_TAGS:
            self.open.append(node)
            self.open_tags[tag].append(node)

    def handle_endtag(self, tag: str) -> None:
        open_nodes = self.open_tags[tag]
        if tag == "p" and not open_nodes:
            self._add("br")
        elif open_nodes and (
            tag not in _FORMATTING_TAGS or open_nodes[-1].block is self._block()
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        self._add(TEXT_TAG).text = data

    def _block(self) -> Node:
        return self.open[-1] if self.open[-1].tag in BLOCK_TAGS else self.open[-1].block

    def _add(self, tag: str) -> Node:
        self.nodes.append(
            Node(
                tag,
                len(self.nodes),
                self.open[-1],
                self._block(),
                end=len(self.nodes) + 1,
            )
        )
        return self.nodes[-1]

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        while self.open_tags[tag]:
            node = self.open.pop()
            node.end = len(self.nodes)
            self.open_tags[node.tag].pop()
            if node.tag == tag:
                return
