"""Parse a web page into a tree of layout elements and their text blocks."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

# Layout tags divide a page into regions; prose tags only split body text into blocks.
_LAYOUT_TAGS = set(
    "article aside dialog div footer form header main menu nav section".split()
)
_PROSE_TAGS = set(
    "address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 "
    "h6 hgroup hr legend li ol p pre summary table tbody td tfoot th thead tr ul".split()
)
# Void tags (plus document-level wrappers), and tags whose content is not body text.
_VOID_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Elements that are implicitly closed by a start tag from the same group.
_SIBLING_GROUPS = (["li"], ["dt", "dd"], ["td", "th"])
_IMPLIED_END_TAGS = {tag: group for group in _SIBLING_GROUPS for tag in group} | {
    "tr": ["td", "th", "tr"]
}
# Tags, roles and class or id keywords that mark the boilerplate around an article.
_BOILERPLATE_HINTS = set(
    "ad adbox ads advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog foot footer form gdpr header login masthead menu menubar modal nav navbar "
    "navigation newsletter notice pagination popup promo recommended related replies reply search "
    "share sidebar signup social sponsor sponsored subscribe toolbar topbar topnav widget".split()
)
# Prefixes of class names that describe an element's neighbours or topics, not the element itself.
_MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Above this count, siblings with the same label are treated as list items, not layout positions.
_MAX_POSITIONS = 8

_TOKEN = re.compile(
    r"""
      ( (?: [^<]+ | <(?![a-z/!?]) )+ )                                              # text
    | <(script|style|textarea|title) (?=[\s/>]) .*? (?: </\2[^>]*> | \Z )           # raw content
    | <(/?) ([a-z][^\s/>]*) ( (?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+ ) >?   # tag
    | <!-- .*? (?: --> | \Z ) | <[^>]*>?                                            # comment
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|hidden|id|role|style)\b", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A layout element. Corresponding elements on other pages of the site share its ``key``.

    ``is_surrounding`` is true when the tag or role marks it as boilerplate. ``hints`` holds the
    keywords in its class names and id that only suggest boilerplate.
    """

    label: str
    parent: "Element | None"
    is_article: bool = False
    is_surrounding: bool = False
    hints: frozenset[str] = frozenset()
    key: int = 0
    style: list[str] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    n_chars: int = 0
    link_chars: int = 0
    has_headline: bool = False

    @property
    def link_share(self) -> float:
        return min(self.link_chars / max(self.n_chars, 1), 1)

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class PageTree(NamedTuple):
    """A page's elements (parents first) and its (element, text) blocks in document order."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]

    def branches(self, should_keep: Callable[[Element], bool]) -> list[Element]:
        """Return the elements left after pruning each subtree whose root fails ``should_keep``."""
        pruned = set(self.inside(lambda element: not should_keep(element)))
        return [element for element in self.elements if element not in pruned]

    def inside(self, predicate: Callable[[Element], bool]) -> list[Element]:
        """Return the elements that match ``predicate`` and all their descendants."""
        selected: dict[Element, None] = {}
        for element in self.elements:
            if element.parent in selected or predicate(element):
                selected[element] = None
        return list(selected)

    def article_around(self, main: Element, boilerplate: set[Element]) -> set[Element]:
        """Return the elements that belong to the same article as ``main``.

        Uses the enclosing article element if there is one, or else siblings with the same label.
        If these have no headline, the result is extended back to the nearest preceding headline.
        """
        if article := next(
            (element for element in main.lineage() if element.is_article), None
        ):
            body = self.inside(lambda element: element is article)
        elif main.label in ("div", "td") and main.style:
            body = self.inside(lambda element: element is main)
        elif main.label.partition(".")[0] in _PROSE_TAGS - {"td"}:
            body = self.inside(lambda element: element is main.parent)
        else:
            body = self.inside(
                lambda e: (e.parent, e.label) == (main.parent, main.label)
            )
        preceding = self.elements[: self.elements.index(body[0])]
        headlines = [
            i
            for i, e in enumerate(preceding)
            if e.has_headline and e not in boilerplate
        ]
        if not headlines or any(element.has_headline for element in body):
            return set(body)
        return {*preceding[headlines[-1] :], *body}


def parse_page(site: str, html: str) -> PageTree:
    """Parse HTML, tolerating malformed input. Paragraphs belong to their enclosing element."""
    builder = _TreeBuilder()
    for text, _, slash, tag, attributes in _TOKEN.findall(html):
        if text:
            builder.add_text(unescape(text))
        elif slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.end_block()
    root, *descendants = builder.elements
    root.key = stable_hash(site)
    counts = Counter((element.parent, element.label) for element in descendants)
    seen = Counter()
    for element in descendants:
        group = element.parent, element.label
        seen[group] += 1
        pos = (
            f"{seen[group]} of {counts[group]}"
            if counts[group] <= _MAX_POSITIONS
            else "item"
        )
        element.key = stable_hash(f"{element.parent.key} {element.label} {pos}")
    return PageTree(builder.elements, builder.blocks)


def stable_hash(text: str) -> int:
    """Return a signed 64-bit hash that is deterministic across processes."""
    return xxhash.xxh3_64_intdigest(text) - 2**63


class _TagInfo(NamedTuple):
    """Element properties parsed from a start tag."""

    label: str
    is_block: bool
    is_layout: bool
    is_article: bool
    is_surrounding: bool
    hints: frozenset[str]
    is_unread: bool


@lru_cache(maxsize=4096)
def _parse_start_tag(tag: str, attributes: str, in_article: bool) -> _TagInfo:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        c
        for c in attrs.get("class", "").split()
        if not c.startswith(_MODIFIER_CLASS_PREFIXES)
    ]
    active_hints = _BOILERPLATE_HINTS - {"header"} if in_article else _BOILERPLATE_HINTS
    is_boilerplate = bool(active_hints & {tag, *_words(attrs.get("role", ""))})
    is_block = tag in _LAYOUT_TAGS or tag in _PROSE_TAGS
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return _TagInfo(
        label=".".join([tag, *sorted(re.sub(r"\d+", "", name) for name in classes)]),
        is_block=is_block,
        is_layout=tag in _LAYOUT_TAGS or bool(classes) or is_boilerplate,
        is_article=tag in ("article", "main") or attrs.get("role") == "main",
        is_surrounding=is_boilerplate,
        hints=_words(" ".join([*classes, attrs.get("id", "")])) & active_hints,
        is_unread=tag in _SKIPPED_TAGS
        or is_hidden
        or (is_boilerplate and not is_block),
    )


def _words(names: str) -> frozenset[str]:
    return frozenset(word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names))


class _TreeBuilder:
    """Builds the element tree using a stack of open tags.

    Each entry holds the tag, the element that owns its text, whether the text is extracted, whether
    it is in a link, and the boilerplate hints of the inline elements open in that block. Text in
    those inline elements is kept as body text unless it only trails the block, as a label does.
    """

    def __init__(self) -> None:
        self.elements = [Element("page", None)]
        self.blocks: list[tuple[Element, str]] = []
        self._stack = [("", self.elements[0], True, False, frozenset())]
        self._n_open: dict[str, int] = defaultdict(int)
        self._pending: list[str] = []
        self._n_running = 0

    def start(self, tag: str, attributes: str) -> None:
        relevant_attrs = (
            attributes if attributes and _RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        tag_info = _parse_start_tag(tag, relevant_attrs, self._n_open["article"] > 0)
        if tag_info.is_block:
            self.end("p")
            while self._stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(self._stack[-1][0])
        _, owner, keep_text, is_link, hints = self._stack[-1]
        hints |= tag_info.hints
        if tag_info.is_block and keep_text:
            self.end_block()
            owner.style.append(tag_info.label)
            # Treat a table cell with no preceding body text as part of a table-based layout.
            is_layout_cell = tag == "td" and not owner.blocks and not owner.is_article
            if tag_info.is_layout or hints or is_layout_cell:
                owner = Element(
                    tag_info.label, owner, tag_info.is_article, tag_info.is_surrounding
                )
                owner.hints, hints = hints, frozenset()
                self.elements.append(owner)
            owner.has_headline |= tag == "h1"
            if tag == "main" or (tag == "h1" and self._n_open["article"]):
                # Ancestors of the article, such as a form wrapping the page, are not boilerplate.
                for ancestor in owner.lineage():
                    ancestor.is_surrounding, ancestor.hints = False, frozenset()
        elif tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            is_link = is_link or (tag == "a" and "href" in attributes.lower())
            self._stack.append(
                (tag, owner, keep_text and not tag_info.is_unread, is_link, hints)
            )
            self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._n_open[tag]:
            closed_tag, _, keep_text, _, _ = self._stack[-1]
            if keep_text and (closed_tag in _LAYOUT_TAGS or closed_tag in _PROSE_TAGS):
                self.end_block()
            self._stack.pop()
            self._n_open[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        _, owner, keep_text, is_link, hints = self._stack[-1]
        if keep_text:
            self._pending.append(text)
            if text.strip() and (not hints or (is_link and self._is_in_sentence())):
                self._n_running = len(self._pending)
            if is_link:
                owner.link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        del self._pending[self._n_running :]
        if self._pending and (text := " ".join("".join(self._pending).split())):
            owner = self._stack[-1][1]
            owner.blocks.append(text)
            owner.n_chars += len(text)
            self.blocks.append((owner, text))
        self._pending.clear()
        self._n_running = 0

    def _is_in_sentence(self) -> bool:
        return (
            self._n_running > 0
            and self._pending[self._n_running - 1].rstrip()[-1] not in ".!?"
        )
