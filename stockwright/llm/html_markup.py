"""Classify HTML elements as boilerplate or article content based on their start tags."""

import re
from enum import IntEnum
from typing import NamedTuple

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|hidden|id|role|style)\b", re.IGNORECASE)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

HEADINGS = set("h1 h2 h3 h4 h5 h6".split())

# Tags and ARIA roles that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav select svg video".split()
)
_RELEVANT_TAGS = {*_BOILERPLATE_TAGS, "article", "form", "header", "main"}
_BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)

# Terms in class names and ids. Strong terms suggest boilerplate in any name. Weak terms only do so
# if the rest of the name describes layout: "share-buttons" is boilerplate, "market-share" is not.
_STRONG_BOILERPLATE_TERMS = set(
    "ad ads advert advertisement breadcrumb breadcrumbs comment comments footer masthead nav "
    "navbar newsletter pagination popup promo sidebar sponsored subscribe".split()
)
_WEAK_BOILERPLATE_TERMS = set(
    "banner consent cookie cookies menu navigation notice related replies share social "
    "sponsor".split()
)
_LAYOUT_TERMS = set(
    "area articles bar block bottom box button buttons container global inner item items js left "
    "link links list outer panel posts primary reader right section site slot stories top user "
    "widget wrap wrapper".split()
)
_ARTICLE_TERMS = set("article content entry main page post story".split())
# Names containing these terms, such as "has-sidebar", do not describe the element itself.
_STATE_TERMS = set("category closed enabled has layout no open tag with".split())
_BOILERPLATE_NAME_PARTS = (
    _STRONG_BOILERPLATE_TERMS
    | _WEAK_BOILERPLATE_TERMS
    | _LAYOUT_TERMS
    | _ARTICLE_TERMS - {"content"}
)


class BoilerplateMark(IntEnum):
    """Confidence that an element is boilerplate, based on its markup."""

    NONE = 0
    # A form, or a name such as "content-sidebar-wrap". Either may wrap the whole page.
    HINTED = 1
    NAMED = 2
    # Has a boilerplate tag or role, or is hidden.
    CERTAIN = 3


class Markup(NamedTuple):
    """``label`` is the tag plus class and id terms (no digits); ``role`` is "main" or "article"."""

    label: str
    mark: BoilerplateMark = BoilerplateMark.NONE
    role: str | None = None


def _classify_name(parts: set[str], in_article: bool) -> BoilerplateMark:
    if parts & _STATE_TERMS:
        return BoilerplateMark.NONE
    is_site_header = (
        parts - _LAYOUT_TERMS - {"main", "page"} == {"header"} and not in_article
    )
    if (
        is_site_header
        or parts & (_STRONG_BOILERPLATE_TERMS | _WEAK_BOILERPLATE_TERMS)
        and parts <= _BOILERPLATE_NAME_PARTS
    ):
        return BoilerplateMark.NAMED
    return (
        BoilerplateMark.HINTED
        if parts & _STRONG_BOILERPLATE_TERMS
        else BoilerplateMark.NONE
    )


def parse_markup(tag: str, attributes: str, in_article: bool) -> Markup:
    """Parse and classify a start tag. A header inside an article is content, not boilerplate."""
    if tag not in _RELEVANT_TAGS and not (
        attributes and _RELEVANT_ATTRIBUTE.search(attributes)
    ):
        return Markup(tag)
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which are generated from the heading text.
    names = f"{attrs.get('class', '')} {'' if tag in HEADINGS else attrs.get('id', '')}".split()
    names = [{part.lower() for part in _NAME_PART.findall(name)} for name in names]
    marks = [_classify_name(parts, in_article) for parts in names]
    has_article_name = any(
        parts & _ARTICLE_TERMS and not mark for parts, mark in zip(names, marks)
    )

    role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or _INVISIBLE.search(attrs.get("style", ""))
    if is_hidden or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        mark = BoilerplateMark.CERTAIN
    elif tag == "header" and not (in_article or has_article_name):
        mark = BoilerplateMark.NAMED
    else:
        mark = max(
            [BoilerplateMark.HINTED if tag == "form" else BoilerplateMark.NONE, *marks]
        )
        mark = min(mark, BoilerplateMark.HINTED) if has_article_name else mark
    label = " ".join([tag, *sorted(set().union(*names))])
    declared_role = next(
        (candidate for candidate in (role, tag) if candidate in ("main", "article")),
        None,
    )
    return Markup(label, mark, declared_role)
