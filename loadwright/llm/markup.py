"""Classify HTML elements by tag and attributes for main text extraction."""

from __future__ import annotations

import re
from collections.abc import Mapping

PLAIN = "plain"
LINK = "link"
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
HIDDEN = "hidden"

# Elements present in every document, even when their tags are omitted.
DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that contain prose, and elements that group other blocks.
PARAGRAPH_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section".split()
)

# Elements that start a new line.
BLOCK_TAGS = (PARAGRAPH_TAGS | CONTAINER_TAGS).union(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr"
    " legend li menu ol pre summary table tbody td tfoot th thead tr ul".split()
)

# Maps elements with optional end tags to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
}

# Elements whose content is not rendered as page text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template"
    " textarea title video".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb"
    " breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie"
    " cookies copyright dialog disclaimer discussion foot footer gdpr legal login masthead menu"
    " menubar modal nav navbar navigation newsletter notice pager pagination popup promo"
    " recommended related replies reply search share sharing side sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget".split()
)

# Classes such as `has-sidebar` or `tag-cookies` describe the page, not the element itself.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(has|no|with|without|tag|category)[-_]\S*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")


def classify_element(
    tag: str, attributes: Mapping[str, str | None], *, in_article: bool
) -> str:
    """Return an element's role. Headers are boilerplate unless they are inside an article."""
    if tag in _HIDDEN_TAGS or (attributes and _is_hidden(attributes)):
        return HIDDEN
    if tag == "main" or attributes.get("role") == "main":
        return MAIN
    keywords = _attribute_keywords(tag, attributes) if attributes else frozenset()
    is_page_header = not in_article and (tag == "header" or "header" in keywords)
    if tag in _BOILERPLATE_TAGS or is_page_header or keywords & _BOILERPLATE_KEYWORDS:
        return FURNITURE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    return LINK if tag == "a" and "href" in attributes else PLAIN


def get_class_or_id(attributes: Mapping[str, str | None]) -> str:
    """Return the first class, or else the id without digits, to distinguish same-tag siblings."""
    classes = (attributes.get("class") or "").split()
    return classes[0] if classes else _DIGITS.sub("", attributes.get("id") or "")


def _is_hidden(attributes: Mapping[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _attribute_keywords(
    tag: str, attributes: Mapping[str, str | None]
) -> frozenset[str]:
    """Tokenize class, role and id. Heading ids are skipped as they only repeat the heading text."""
    keys = (
        ("class", "role")
        if tag in PARAGRAPH_TAGS and tag != "p"
        else ("class", "role", "id")
    )
    attribute_text = _DESCRIPTIVE_CLASS.sub(
        "", " ".join(attributes.get(key) or "" for key in keys)
    )
    return frozenset(token.lower() for token in _NAME_PART.findall(attribute_text))
