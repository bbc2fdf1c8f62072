"""Parse a web page into a tree of visible blocks, each annotated with a boilerplate hint from its markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LAYOUT_TAGS = {
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "table",
    "tbody",
    "td",
    "tr",
}
NO_HINT, SLIGHT_HINT, CLEAR_HINT = range(3)

_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_TEXT_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr li ol p pre summary tfoot th "
    "thead ul".split()
)
_INVISIBLE_TAGS = set(
    "audio iframe noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = HEADINGS | LAYOUT_TAGS | _BOILERPLATE_TAGS | _TEXT_TAGS
# Void elements and document-level wrappers, which are never pushed onto the stack of open elements.
_UNSTACKED_TAGS = set(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes when they are the innermost blocks.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in class, id and role attributes that indicate boilerplate rather than article content.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply responses share sharing sidebar signup social "
    "sponsor sponsored subscribe widget".split()
)
# Words that only describe position or shape, and so do not change the meaning of a boilerplate word.
_LAYOUT_WORDS = set(
    "area article articles bar block bottom box btn button buttons container content entry form global icons inner "
    "item items left link links list main page panel post posts primary reader right section side site slot text top "
    "unit user wrap wrapper".split()
)
# Limit nesting depth, as browsers do. Deeper blocks are flattened, except for the outermost ones with a hint.
_MAX_DEPTH = 120


@dataclass(eq=False, slots=True)
class Node:
    """An element with ``children``, or a leaf holding one block each for a run of same-label, text-only elements."""

    tag: str
    style: str = ""
    hint: int = NO_HINT
    children: list["Node"] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_characters: int = 0

    @property
    def label(self) -> tuple[str, int, str, bool]:
        """The key that must be equal for two nodes to match."""
        return self.tag, self.hint, self.style, bool(self.blocks)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()


def _get_boilerplate_hint(names: str) -> int:
    """Rate how strongly class, id and role names indicate boilerplate.

    ``comment-list`` is a clear hint and ``market-share`` a slight one. ``has-sidebar`` is not a hint, because it only
    describes a nearby element.
    """
    hint = NO_HINT
    for name in names.split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if words & _BOILERPLATE_WORDS and not words & {
            "has",
            "with",
            "no",
            "tag",
            "category",
        }:
            hint = max(
                hint,
                (
                    SLIGHT_HINT
                    if words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
                    else CLEAR_HINT
                ),
            )
    return hint


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("")
        # Stack of open elements: (tag, innermost block, whether text is hidden, whether inside a link).
        self._open = [("", self.root, False, False)]
        self._open_tags = Counter()
        self._pieces, self._link_characters = [], 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._open[-1][1].children.append(
                    Node("#text", blocks=[text], link_characters=self._link_characters)
                )
            self._pieces, self._link_characters = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.end_block()
        elif tag in _BLOCK_TAGS and self._open[-1][0] not in _INVISIBLE_TAGS:
            self.end_block()
            while (
                inner_tag := self._open[-1][1].tag
            ) == "p" or inner_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(inner_tag)
        if tag in _UNSTACKED_TAGS:
            return
        _, block, hidden, in_link = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        hidden |= tag in _INVISIBLE_TAGS or tag == "button" or "hidden" in attributes
        hidden |= "display:none" in attributes.get("style", "").replace(" ", "")
        hint = CLEAR_HINT if tag in _BOILERPLATE_TAGS else _get_boilerplate_hint(names)
        if tag not in _BLOCK_TAGS:
            hidden |= hint == CLEAR_HINT
        elif len(self._open) <= _MAX_DEPTH or hint > block.hint:
            style = (
                ""
                if tag in ("article", "main")
                else re.sub(r"\d{3,}|\s.*", "", names.strip())
            )
            block.children.append(Node(tag, style, hint))
            block = block.children[-1]
        self._open.append(
            (tag, block, hidden, in_link or tag == "a" and "href" in attributes)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closes_blocks = tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS
        if tag in _BLOCK_TAGS:
            self.end_block()
        if not any(map(self._open_tags.get, HEADINGS if tag in HEADINGS else [tag])):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self._open[depth][0]
            if open_tag == tag or tag in HEADINGS and open_tag in HEADINGS:
                while len(self._open) > depth:
                    self._open_tags[self._open.pop()[0]] -= 1
                return
            if open_tag in _BLOCK_TAGS and not closes_blocks:
                return

    def handle_data(self, data: str) -> None:
        _, _, hidden, in_link = self._open[-1]
        if not hidden:
            self._pieces.append(data)
            self._link_characters += len(data.strip()) if in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do; the base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)


def _simplify_tree(node: Node) -> None:
    """Drop empty elements, collapse text-only elements into leaves, and merge adjacent leaves with the same label."""
    children = []
    for child in node.children:
        _simplify_tree(child)
        if child.blocks and children and children[-1].label == child.label:
            children[-1].blocks += child.blocks
            children[-1].link_characters += child.link_characters
        elif child.blocks or child.children:
            children.append(child)
    node.children = children
    if node.tag and len(children) == 1 and children[0].tag == "#text":
        node.children, node.blocks, node.link_characters = (
            [],
            children[0].blocks,
            children[0].link_characters,
        )


def parse_page(html: str) -> Node:
    """Parse possibly malformed HTML into a block tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    # Python rejects integers with thousands of digits, so map oversized references to the replacement character.
    builder.feed(re.sub(r"&#\d{100,};?", "�", html))
    builder.close()
    builder.end_block()
    _simplify_tree(builder.root)
    return builder.root
