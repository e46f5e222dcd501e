"""Locate the elements that contain a page's article, based on the distribution of its prose."""

from collections.abc import Container

from stockwright.llm.html_markup import HEADINGS, BoilerplateMark
from stockwright.llm.html_tree import LAYOUT_TAGS, Element, Page

# Prose score multipliers for each boilerplate mark, and for elements containing the page title.
_MARK_WEIGHTS = {
    BoilerplateMark.NONE: 1.0,
    BoilerplateMark.HINTED: 0.25,
    BoilerplateMark.NAMED: 0.02,
    BoilerplateMark.CERTAIN: 0.0,
}
_TITLE_FACTOR = 3

# A child contains its parent's article if it has more than this share of the prose. The threshold
# is higher if a sibling has the same label, as the child may just be the longest of several parts.
_MAJORITY_SHARE = 0.5
_MAJORITY_SHARE_SIMILAR_SIBLINGS = 0.75


class Article:
    """A page's article ``containers``; ``is_declared`` is true if the markup identifies them.

    Prose is text outside links and headings. Among the elements declared as ``article`` or
    ``main``, the one with the most prose is selected. If there are none, the search descends from
    the root while a single child has most of the prose, skipping subtrees in ``template`` unless
    they contain the only prose.
    """

    def __init__(self, page: Page, template: Container[int] = ()) -> None:
        self._page, self._template = page, template
        # Prose inside a declared article counts only towards that element, not its ancestors.
        self._prose = {}
        self._links = {}
        self._titled = set()
        for element in reversed(page.elements):
            self._measure(element)

        declared = self._declared()
        self.is_declared = bool(declared)
        self.containers = declared or [self._descend(page.elements[0])]

    def holds_most_prose(self, element: Element) -> bool:
        """Return whether an element has most of its parent's prose after boilerplate weighting."""
        return (
            self._share(element)
            > _MAJORITY_SHARE * self._prose[self._page.elements[element.parent]]
        )

    def is_mostly_links(self, element: Element) -> bool:
        return self._links[element] > self._prose[element]

    def _share(self, child: Element) -> float:
        """Return a child's weighted contribution to its parent's prose score."""
        contributes = (
            child.markup.mark <= BoilerplateMark.HINTED and not child.markup.role
        )
        return (
            self._prose[child] * _MARK_WEIGHTS[child.markup.mark] if contributes else 0
        )

    def _measure(self, element: Element) -> None:
        prose_chars = element.chars - element.link_chars
        link_chars = element.link_chars
        has_title = element.tag == "h1"
        for child in element.children:
            prose_chars = prose_chars + self._share(child)
            link_chars = link_chars + self._links[child]
            has_title |= child in self._titled and not (
                child.markup.mark or child.markup.role
            )
        self._prose[element], self._links[element] = (
            prose_chars * (element.tag not in HEADINGS),
            link_chars,
        )
        if has_title:
            self._titled.add(element)

    def _factor(self, element: Element) -> int:
        return _TITLE_FACTOR if element in self._titled else 1

    def _declared(self) -> list[Element]:
        """Return the highest-scoring declared article and its siblings of the same kind."""
        root, *descendants = self._page.elements
        effective_marks = {root: BoilerplateMark.NONE}
        nested_in_article = set()
        for element in descendants:
            parent, (_, mark, role) = (
                self._page.elements[element.parent],
                element.markup,
            )
            effective_marks[element] = (
                mark if role == "main" else max(mark, effective_marks[parent])
            )
            if (
                parent in nested_in_article
                or parent.markup.role == "article"
                and self._prose[parent]
            ):
                nested_in_article.add(element)

        def score(element: Element) -> float:
            return (
                self._prose[element]
                * self._factor(element)
                * _MARK_WEIGHTS[effective_marks[element]]
            )

        def group_key(element: Element) -> tuple:
            return (
                element.parent,
                element.markup.role,
                effective_marks[element],
                self._factor(element),
            )

        # An article nested in another article's prose is a comment or a teaser.
        candidates = [
            elem
            for elem in descendants
            if elem.markup.role and elem not in nested_in_article
        ]
        candidates = [
            elem
            for elem in candidates
            if effective_marks[elem] < BoilerplateMark.CERTAIN
        ]
        if not candidates:
            return []
        best = max(
            candidates,
            key=lambda elem: (
                effective_marks[elem] <= BoilerplateMark.HINTED,
                score(elem),
            ),
        )
        if effective_marks[best] and score(best) < score(root):
            return []
        return [elem for elem in candidates if group_key(elem) == group_key(best)]

    def _descend(self, element: Element) -> Element:
        while child := self._main_child(element):
            element = child
        return element

    def _main_child(self, parent: Element) -> Element | None:
        """Return the child that contains the parent's entire article, or None."""
        shares = {
            child: self._share(child) for child in parent.children if self._share(child)
        }
        non_template = [
            c
            for c in shares
            if c.shape not in self._template and c.subtree not in self._template
        ]
        scores = {
            child: shares[child] * self._factor(child)
            for child in non_template or shares
        }
        best = max(scores, key=scores.get, default=None)
        if best is None or best.tag not in LAYOUT_TAGS:
            return None
        siblings = scores.keys() - {best}
        has_own_text = parent in self._titled or any(
            sibling.tag == "p" for sibling in siblings
        )
        if has_own_text and best not in self._titled:
            return None
        has_similar_sibling = any(
            sibling.markup.label == best.markup.label for sibling in siblings
        )
        min_share = (
            _MAJORITY_SHARE_SIMILAR_SIBLINGS
            if has_similar_sibling or best.tag == "section"
            else _MAJORITY_SHARE
        )
        return (
            best
            if scores[best] > min_share * (sum(scores.values()) + parent.chars)
            else None
        )
