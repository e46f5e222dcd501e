"""Fault-tolerant HTML parser that builds a tree of block elements with subtree hashes."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

from stockwright.llm.html_markup import HEADINGS, BoilerplateMark, Markup, parse_markup

# Matches a comment, a raw-text or non-rendered element, a tag, or a declaration. Each alternative
# also terminates at end of input, so unclosed markup is never rescanned.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)

# Layout elements, other block-level elements, and void or ignored elements.
LAYOUT_TAGS = set(
    "article aside center div footer form header main nav section table tbody td tr".split()
)
_OTHER_BLOCK_TAGS = (
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup legend "
    "li menu ol p pre summary tfoot th thead ul"
)
_BLOCK_TAGS = {*LAYOUT_TAGS, *HEADINGS, *_OTHER_BLOCK_TAGS.split()}
_EMPTY_TAGS = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block also closes an open <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}


def hash_text(text: str) -> int:
    """Return a 63-bit hash of the text, which fits in a signed long."""
    return xxh3_64_intdigest(text.encode()) >> 1


@dataclass(eq=False)
class Element:
    """A block-level element. Elements that contain text get two subtree hashes.

    ``subtree`` hashes the tags and text. ``shape`` ignores the text and combines ``path`` (the
    labels from the root to the element) with ``structure`` (the kinds of elements it contains),
    so a menu or an ad keeps the same shape when its text changes.
    """

    tag: str
    markup: Markup
    parent: int = 0
    path: int = 0
    # Only children that contain text.
    children: list["Element"] = field(default_factory=list)
    content: list[str] = field(default_factory=list)
    # Character counts for the element's own text blocks: in total, and inside links.
    chars: int = 0
    link_chars: int = 0
    structure: int | None = None
    subtree: int | None = None
    shape: int | None = None


@dataclass
class _OpenInlineElement:
    """An open inline element, with its enclosing block depth and same-tag nesting count."""

    tag: str
    block_depth: int
    nesting: int = 1


class Page:
    """A parsed page: ``elements`` in pre-order, and ``blocks`` as (element index, text) pairs.

    Character references are decoded and whitespace within a block is collapsed. A line break ends
    a block. Inline tags are stripped, and those marked as boilerplate lose their text too.
    Missing end tags are inferred and unmatched ones are ignored. If ``trust_markup`` is false, no
    element is classified as boilerplate or as an article based on its own markup.
    """

    def __init__(self, html: str, trust_markup: bool = True) -> None:
        self.elements = [Element("", Markup(""))]
        self.blocks: list[tuple[int, str]] = []
        self.trusts_markup = trust_markup
        self._open = [0]
        self._open_tags = Counter()
        self._paths = Counter()
        self._open_articles, self._pending = 0, []
        self._link: _OpenInlineElement | None = None
        self._furniture: _OpenInlineElement | None = None

        leading_text, *parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(leading_text)
        for is_end, tag, attributes, tail_text in zip(
            *(parts[group::5] for group in range(1, 5))
        ):
            if tag:
                self._add_tag(tag.lower(), attributes, bool(is_end))
            if tail_text:
                self._add_text(tail_text)
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _read(self, tag: str, attributes: str) -> Markup:
        markup = parse_markup(tag, attributes, self._open_articles > 0)
        return markup if self.trusts_markup else Markup(markup.label)

    def _add_text(self, raw_text: str) -> None:
        if not self._furniture:
            self._pending.append(raw_text)
            if self._link:
                self.elements[self._open[-1]].link_chars += len(
                    _normalise_text(raw_text)
                )

    def _end_block(self) -> None:
        if self._pending and (text := _normalise_text("".join(self._pending))):
            element = self.elements[self._open[-1]]
            self.blocks.append((self._open[-1], text))
            element.content.append(text)
            element.chars += len(text)
        self._pending.clear()

    def _add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
            if is_end:
                self._end(tag)
            elif tag in _BLOCK_TAGS:
                self._start(tag, attributes)
        elif tag not in _EMPTY_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._add_inline_tag(tag, attributes, is_end)

    def _add_inline_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "a":
            self._link = (
                _OpenInlineElement(tag, len(self._open))
                if "href" in attributes.lower()
                else None
            )
        if self._furniture and self._furniture.tag == tag:
            self._furniture.nesting += -1 if is_end else 1
            self._furniture = self._furniture if self._furniture.nesting else None
        elif not (self._furniture or is_end):
            # Inside <pre>, a class name such as "comment" is syntax highlighting, not boilerplate.
            min_mark = (
                BoilerplateMark.CERTAIN
                if self._open_tags["pre"]
                else BoilerplateMark.NAMED
            )
            if self._read(tag, attributes).mark >= min_mark:
                self._furniture = _OpenInlineElement(tag, len(self._open))

    def _start(self, tag: str, attributes: str) -> None:
        tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
        while (
            parent := self.elements[self._open[-1]]
        ).tag == "p" or parent.tag in tags_to_close:
            self._close()
        markup = self._read(tag, attributes)
        path = hash_text(f"{parent.path} {markup.label}")
        if tag in LAYOUT_TAGS:
            # Disambiguate layout elements with the same label by their order of occurrence.
            self._paths[path] += 1
            path += self._paths[path]
        self.elements.append(Element(tag, markup, self._open[-1], path))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1
        self._open_articles += bool(markup.role)

    def _end(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._close()

    def _close(self) -> None:
        element = self.elements[self._open.pop()]
        self._open_tags[element.tag] -= 1
        self._open_articles -= bool(element.markup.role)
        if self._link and self._link.block_depth > len(self._open):
            self._link = None
        if self._furniture and self._furniture.block_depth > len(self._open):
            self._furniture = None
        if element.content:
            child_structures = element.children and sorted(
                {child.structure for child in element.children}
            )
            element.structure = hash_text(f"{element.markup.label} {child_structures}")
            element.shape = (element.path ^ element.structure) >> 1
            element.subtree = hash_text("\n".join([element.tag, *element.content]))
            parent = self.elements[element.parent]
            parent.children.append(element)
            parent.content.append(f"<{element.subtree}>")


def _normalise_text(raw_text: str) -> str:
    return " ".join(unescape(raw_text).split())
