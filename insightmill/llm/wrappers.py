"""Wrapper induction for the pages of one site, for use inside tasks.

The pages' trees are aligned one by one with a growing wrapper by simple tree matching (Yang, 1991), and nodes without
a match become new slots (Zhai and Liu, 2005). Text that a slot has on most pages is the site's template. The article
is the part of the page in whose slots the varying text gathers.

Whole pages are aligned. Tags and class names only cast suspicion on a slot, and what it holds can clear it.
The wrappers of several sets of pages merge by the same alignment, so a site of any size gets one.
"""

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np

from insightmill.llm.page_trees import CLEAR_HINT, HEADINGS, LAYOUT_TAGS, Node

# Longer lists of children, such as the rows of large tables, are matched without a table of all their pairs.
_MAX_MATCH_CELLS = 10_000
# For such lists, about this many intermediate numbers are kept at a time; others are computed again.
_KEPT_CELLS = 2_000_000
# A title with paragraphs of this many characters is an article, even if the comments beside it are far longer.
_SHORT_ARTICLE_CHARS = 300
# A summary keeps only the size of slots and texts that are on less than this share of its pages. A template needs 25%.
_RARE_FRACTION = 0.04
# It remembers this many pages, so that copies of a few pages count once however many summaries they are in.
_MAX_TRACKED_PAGES = 256
_CHECKSUM_BITS = 32
_ARTICLE_TAGS = ("article", "main")

# The matched children of two nodes, by the place of the page's child: the place of the slot's, and their own matches.
Matches = dict[int, tuple[int, "Matches"]]


@dataclass(eq=False, slots=True)
class Slot:
    """A node of the wrapper: on how many ``pages`` it occurs, and on how many it has each of its ``texts``, by mark."""

    label: tuple
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    texts: Counter = field(default_factory=Counter)
    characters: int = 0
    link_characters: int = 0

    def walk(self) -> Iterator["Slot"]:
        """This slot and all below it."""
        yield self
        for child in self.children:
            yield from child.walk()


def match_trees(slot: Slot, node: Node) -> tuple[int, Matches]:
    """Simple tree matching: the largest set of node pairs with equal labels that keeps parents and order."""
    if slot.label != node.label:
        return 0, {}
    slots, nodes = slot.children, node.children
    if len(slots) * len(nodes) > _MAX_MATCH_CELLS:
        return _match_long_lists(slots, nodes)
    pairs = [[match_trees(one, other) for other in nodes] for one in slots]
    best = [[0] * (len(nodes) + 1) for _ in range(len(slots) + 1)]
    for i in reversed(range(len(slots))):
        for j in reversed(range(len(nodes))):
            best[i][j] = max(
                best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + pairs[i][j][0]
            )
    i, j, matches = 0, 0, {}
    while best[i][j]:
        size, below = pairs[i][j]
        if size and best[i][j] == best[i + 1][j + 1] + size:
            matches[j] = i, below
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return 1 + best[0][0], matches


def _shape(tree: Slot | Node, known: dict[tuple, int]) -> int:
    """A number that exactly the trees with the same labels in the same arrangement share."""
    return known.setdefault(
        (tree.label, *(_shape(child, known) for child in tree.children)), len(known)
    )


def _iter_dp_rows(
    sizes: Callable[[int], np.ndarray], start: int, stop: int, last: np.ndarray
) -> Iterator[np.ndarray]:
    """Rows ``start`` to ``stop - 1`` of the table of best totals, given row ``stop`` as ``last``.

    Each row follows from the one after it, so a long stretch is halved, and only its middle row is kept meanwhile.
    """

    def before(row: np.ndarray, i: int) -> np.ndarray:
        best = row.copy()
        np.maximum(row[:-1], row[1:] + sizes(i), out=best[:-1])
        return np.maximum.accumulate(best[::-1])[::-1]

    if (stop - start - 1) * len(last) <= _KEPT_CELLS:
        rows = [last]
        for i in reversed(range(start, stop)):
            rows.append(before(rows[-1], i))
        yield from rows[:0:-1]
        return
    middle, row = (start + stop) // 2, last
    for i in reversed(range(middle, stop)):
        row = before(row, i)
    yield from _iter_dp_rows(sizes, start, middle, row)
    yield from _iter_dp_rows(sizes, middle, stop, last)


def _match_long_lists(slots: list[Slot], nodes: list[Node]) -> tuple[int, Matches]:
    """What ``match_trees`` gives for the parents of these children, in little memory and comparing shapes only."""
    known, by_label = {}, defaultdict(list)
    slot_shapes, node_shapes = (
        [_shape(tree, known) for tree in trees] for trees in (slots, nodes)
    )
    slot_of = dict(zip(slot_shapes, slots))
    node_of = dict(zip(node_shapes, nodes))
    columns = np.array(node_shapes)
    for shape, node in node_of.items():
        by_label[node.label].append(shape)

    @lru_cache(_MAX_MATCH_CELLS)
    def pair(one: int, other: int) -> tuple[int, Matches]:
        return match_trees(slot_of[one], node_of[other])

    @lru_cache(_KEPT_CELLS // len(nodes) + 1)
    def sizes(one: int) -> np.ndarray:
        by_shape = np.zeros(len(known), np.int32)
        for other in by_label[slot_of[one].label]:
            by_shape[other] = pair(one, other)[0]
        return by_shape[columns]

    # Leading children of equal shape can have no better partners than each other.
    j, total, matches = 0, 1, {}
    while j < min(len(slots), len(nodes)) and slot_shapes[j] == node_shapes[j]:
        size, below = pair(slot_shapes[j], node_shapes[j])
        matches[j] = j, below
        j, total = j + 1, total + size
    nothing = np.zeros(len(nodes) + 1, np.int32)
    rows = _iter_dp_rows(lambda i: sizes(slot_shapes[i]), j, len(slots), nothing)
    for i, (best, after) in enumerate(pairwise(chain(rows, [nothing])), j):
        while best[j]:
            size, below = pair(slot_shapes[i], node_shapes[j])
            if size and best[j] == after[j + 1] + size:
                matches[j] = i, below
                j, total = j + 1, total + size
                break
            if best[j] == after[j]:
                break
            j += 1
    return total, matches


def _text_fingerprint(text: str) -> int:
    """What a slot remembers of a text: its length, and below that its checksum."""
    return len(text) << _CHECKSUM_BITS | zlib.crc32(text.encode(errors="replace"))


def _iter_non_boilerplate_text(node: Node) -> Iterator[str]:
    yield from node.blocks
    for child in node.children:
        if child.hint != CLEAR_HINT:
            yield from _iter_non_boilerplate_text(child)


def _align_children(
    slot: Slot, tree: Slot | Node, matches: Matches
) -> list[tuple[Slot, Slot | Node, Matches]]:
    """Each child of the tree with its slot and their matches. A child without a match gets a new slot in its place."""
    partners, children, done = [], [], 0
    for place, child in enumerate(tree.children):
        own, below = matches.get(place, (None, {}))
        if own is None:
            children.append(Slot(child.label))
        else:
            children += slot.children[done : own + 1]
            done = own + 1
        partners.append((children[-1], child, below))
    slot.children = children + slot.children[done:]
    return partners


def _merge_slots(slot: Slot, other: Slot, matches: Matches) -> None:
    slot.pages += other.pages
    slot.texts.update(other.texts)
    slot.characters += other.characters
    slot.link_characters += other.link_characters
    for partners in _align_children(slot, other, matches):
        _merge_slots(*partners)


def _serialize_slot(slot: Slot, fewest: float) -> list:
    """A slot as plain lists. Its rare texts leave the empty one as a trace, and its rare children their size."""
    texts = sorted(
        {
            (mark, pages) if pages >= fewest else (0, 0)
            for mark, pages in slot.texts.items()
        }
    )
    rare = (
        part
        for child in slot.children
        if child.pages < fewest and not child.label[1]
        for part in child.walk()
    )
    characters = slot.characters + sum(
        part.characters - part.link_characters for part in rare
    )
    children = [
        _serialize_slot(child, fewest)
        for child in slot.children
        if child.pages >= fewest
    ]
    return [slot.label, children, slot.pages, texts, characters, slot.link_characters]


def _deserialize_slot(
    label: list, children: list, pages: int, texts: list, *characters: int
) -> Slot:
    return Slot(
        tuple(label),
        [_deserialize_slot(*child) for child in children],
        pages,
        Counter(dict(texts)),
        *characters,
    )


class Wrapper:
    """What some ``pages`` of one site, and those behind some ``summaries``, have in common.

    Pages that differ only in their furniture count once.
    """

    def __init__(
        self, pages: Iterable[Node] = (), summaries: Iterable[str] = ()
    ) -> None:
        self._root = Slot(Node("").label)
        self._slots = {}
        self._varying = {}
        self._seen = set()
        for page in pages:
            text = tuple(_iter_non_boilerplate_text(page)) or tuple(
                block for node in page.walk() for block in node.blocks
            )
            digest = _text_fingerprint("\n".join(text))
            self._absorb(
                self._root,
                page,
                match_trees(self._root, page)[1],
                digest not in self._seen,
            )
            self._seen.add(digest)
        for digests, packed in map(json.loads, summaries):
            if not self._seen.issuperset(digests):
                other = _deserialize_slot(*packed)
                _merge_slots(self._root, other, match_trees(self._root, other)[1])
                self._seen.update(digests)
        self._site_characters = self._plain_characters(self._root)
        self._weigh(self._root, in_article=False)

    def summary(self) -> str:
        """The wrapper as a text whose size does not grow with the number of pages."""
        return json.dumps(
            [
                sorted(self._seen)[:_MAX_TRACKED_PAGES],
                _serialize_slot(self._root, _RARE_FRACTION * self._root.pages),
            ]
        )

    def _absorb(
        self, slot: Slot, node: Node, matches: Matches, is_new: bool = True
    ) -> None:
        self._slots[node] = slot
        if is_new or not slot.pages:
            slot.pages += 1
            slot.texts.update(set(map(_text_fingerprint, node.blocks)))
            slot.characters += sum(map(len, node.blocks))
            slot.link_characters += node.link_characters
        for partners in _align_children(slot, node, matches):
            self._absorb(*partners, is_new)

    def _lay_over(
        self, slot: Slot, node: Node, matches: Matches, in_article: bool
    ) -> None:
        """Align a page without changing the wrapper. What has no slot there gets one of its own."""
        self._slots[node], in_article = slot, in_article or node.tag in _ARTICLE_TAGS
        for place, child in enumerate(node.children):
            if place in matches:
                self._lay_over(
                    slot.children[matches[place][0]],
                    child,
                    matches[place][1],
                    in_article,
                )
            else:
                self._absorb(own := Slot(child.label), child, {})
                self._weigh(own, in_article)

    def _is_constant(self, slot: Slot, mark: int) -> bool:
        return slot.texts[mark] >= max(2, 0.6 * slot.pages, 0.25 * self._root.pages)

    def _is_template(self, slot: Slot, text: str) -> bool:
        """A stricter test for text inside the article, where pages may also share a line by chance."""
        needed = 3 if len(slot.texts) == 1 else max(5, 0.9 * slot.pages)
        return slot.texts[
            mark := _text_fingerprint(text)
        ] >= needed and self._is_constant(slot, mark)

    @staticmethod
    def _is_menu(slot: Slot) -> bool:
        return (
            slot.label[0] not in (*HEADINGS, "p")
            and slot.link_characters > 0.8 * slot.characters
        )

    @staticmethod
    def _plain_characters(slot: Slot) -> int:
        return sum(part.characters - part.link_characters for part in slot.walk())

    def _varying_characters(self, slot: Slot) -> int:
        marks = (mark for mark in slot.texts if self._is_constant(slot, mark))
        constant = sum((mark >> _CHECKSUM_BITS) * slot.texts[mark] for mark in marks)
        return 0 if self._is_menu(slot) else slot.characters - constant

    def _is_cleared(self, slot: Slot) -> bool:
        """Whether a suspect frames the article, as a form may, or is a slight one and holds varying prose."""
        parts = list(slot.walk())
        tags = {part.label[0] for part in parts}
        holds_most = 2 * self._plain_characters(slot) > self._site_characters
        if "main" in tags or "h1" in tags and holds_most:
            return True
        varies = 2 * sum(map(self._varying_characters, parts)) > sum(
            part.characters for part in parts
        )
        return (
            slot.label[1] != CLEAR_HINT
            and not tags.isdisjoint({*HEADINGS, "p"})
            and (varies or holds_most)
        )

    def _weigh(self, slot: Slot, in_article: bool) -> int:
        """Note the varying characters that a slot and those below it have on an average page, and return their sum.

        Furniture gets no note at all.
        """
        tag, hint, *_ = slot.label
        if hint and not (in_article and tag == "header" or self._is_cleared(slot)):
            return 0
        below = (
            self._weigh(child, in_article or tag in _ARTICLE_TAGS)
            for child in slot.children
        )
        total = self._varying_characters(slot) + sum(below)
        self._varying[slot] = total / max(slot.pages, 1)
        return total

    def _inner_region(self, region: Node) -> Node | None:
        """The child that holds the article, or None if the article is spread over the children."""
        weights = {
            child: self._varying[self._slots[child]] for child in region.children
        }
        total = sum(weights.values())
        frames = [child for child in region.children if child.tag in LAYOUT_TAGS]
        if region.tag == "article" or not frames:
            return None
        for mark in ({"main"}, {"article", "h1"}, {"article"}):
            marked = [
                frame for frame in frames if mark <= {node.tag for node in frame.walk()}
            ]
            if len(marked) == 1 and (
                mark != {"article"} or weights[marked[0]] >= 0.2 * total
            ):
                return marked[0]
        large = [frame for frame in frames if weights[frame] > 0.2 * total]
        titled = [
            frame
            for frame in frames
            if weights[frame] > min(0.2 * total, _SHORT_ARTICLE_CHARS)
            and self._titles([frame])
            and any(node.tag == "p" for node in frame.walk())
        ]
        best = max(titled or large, key=weights.get, default=None)
        if best is None:
            return None
        # Paragraphs beside the best frame, and frames like it, are further parts of the article if they hold much.
        rest = sum(
            weight
            for child, weight in weights.items()
            if child.tag == "p" or child.label == best.label
        )
        return (
            best
            if rest - weights[best] <= (0.01 if best.tag == "section" else 0.12) * total
            else None
        )

    def _titles(self, nodes: list[Node]) -> list[str]:
        """The varying top-level headings in and below some nodes."""
        leaves = (
            (self._slots[leaf], leaf)
            for node in nodes
            for leaf in node.walk()
            if leaf.tag == "h1"
        )
        return [
            text
            for slot, leaf in leaves
            for text in leaf.blocks
            if not self._is_constant(slot, _text_fingerprint(text))
        ]

    def main_text(self, page: Node) -> str:
        """The article of a page of the site: its blocks in page order, one per line. The tree loses its furniture."""
        if page not in self._slots:
            size, matches = match_trees(self._root, page)
            if size == 1:
                return Wrapper([page]).main_text(page)
            self._lay_over(self._root, page, matches, in_article=False)
        for node in page.walk():
            node.children = [
                child for child in node.children if self._slots[child] in self._varying
            ]
        region, titles, in_article = page, [], False
        while inner := self._inner_region(region):
            titles += self._titles(region.children[: region.children.index(inner)])
            region, in_article = inner, inner.tag == "article"
        slots = ((self._slots[leaf], leaf) for leaf in region.walk())
        # Inside an element that says it is the article, a list of links is the author's unless it is template.
        blocks = [
            (slot, text)
            for slot, leaf in slots
            if in_article or not self._is_menu(slot)
            for text in leaf.blocks
        ]
        content = [text for slot, text in blocks if not self._is_template(slot, text)]
        # If hardly anything varies, the pages are copies of one article and not fillings of one template.
        if 5 * sum(map(len, content)) < sum(len(text) for _, text in blocks):
            content = [text for _, text in blocks]
        return "\n".join(([] if self._titles([region]) else titles[-1:]) + content)
