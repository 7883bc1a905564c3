"""Extract the main text of web pages using tag-path ratios.

Article paragraphs share a tag path from the root and contain long, punctuated text, while
boilerplate such as menus and notices appears on other paths. Each page is parsed once:

1. Sum the text length and punctuation count for each root-to-leaf path.
2. Combine their ratios per text node and per container element into one score. An article has
   many paragraphs in one container, whereas each comment has its own container.
3. Smooth scores across neighbouring paths, so that headings, lists and emphasis inherit the
   score of the surrounding prose.
4. Keep the text of paths that score at least a given fraction of the highest score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from loadwright.frames import column
from loadwright.llm import markup
from loadwright.llm.chunks import to_strings
from loadwright.llm.frames import apply_kernel

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Score multipliers for text marked up as article or main content, and for text next to the title.
_DECLARED_WEIGHT, _TITLED_WEIGHT = 10.0, 3.0

# The first text node after the title with at least this many characters is the article's lead.
_MIN_LEAD_LENGTH = 80

# Score decay factors at the boundary of a nested container and of a page region, respectively.
_BOX_EDGE, _REGION_EDGE = 0.7, 0.3


def extract_main_text(
    pages: DataFrame,
    *,
    html_column: str = "html",
    name: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add each page's main text as column `name`, replacing any existing column of that name.

    Blocks are joined with a single newline, with character references decoded and whitespace
    collapsed. A path is kept if its smoothed score is at least `threshold` times the page maximum.

    Null pages, empty pages and pages with no article produce an empty string. Pages are never
    truncated, and malformed markup is parsed on a best-effort basis. Tied paths are all kept. Rows
    are processed independently, so duplicates are preserved and no shuffle is needed.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, threshold) for page in to_strings(html)], pa.string()
        )

    return pages.withColumn(
        name, apply_kernel(lambda: extract_batch, column(html_column), "string")
    )


def main_text(html: str, threshold: float = 0.5) -> str:
    """Return the main text of a single HTML page."""
    parser = _PageParser()
    # HTMLParser fails on unknown marked sections, which browsers treat as comments, and on numeric
    # character references with thousands of digits. Eight digits are already out of range.
    parser.feed(_NUMERIC_CHAR_REF.sub(r"&#\1", html.replace("<![", "<!-[")))
    parser.close()
    _score_paths(parser.paths)
    _smooth_scores(parser.paths)
    min_score = threshold * max(path.score for path in parser.paths)
    content_paths = {
        path for path in parser.paths if path.is_eligible and path.score >= min_score
    }
    blocks = (
        "".join(text for path, text in block if path in content_paths)
        for block in parser.blocks
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


@dataclass(eq=False)
class _TagPath:
    """A tag path from the root, with aggregate statistics for the text nodes directly under it."""

    parent: _TagPath | None
    tag: str
    role: str
    children: dict[tuple, _TagPath] = field(default_factory=dict)
    elements: int = 0
    nodes: int = 0
    length: int = 0
    punctuation: int = 0
    score: float = 0.0
    follows_title: bool = False
    is_eligible: bool = True

    def __post_init__(self):
        parent = self.parent
        self.block = (
            parent.block if parent and self.tag not in markup.BLOCK_TAGS else self
        )
        self.in_link = self.role == markup.LINK or bool(parent and parent.in_link)
        self.in_article = self.role == markup.ARTICLE or bool(
            parent and parent.in_article
        )
        self.in_main = self.role == markup.MAIN or bool(parent and parent.in_main)
        is_boilerplate = self.role in (markup.FURNITURE, markup.HIDDEN)
        self.in_furniture = is_boilerplate or bool(parent and parent.in_furniture)
        self.may_lead = not (
            self.in_furniture or self.in_link or self.block.tag == "h1"
        )


class _PageParser(HTMLParser):
    """Collects a page's tag paths (parents first) and its blocks of (path, text) pairs."""

    def __init__(self):
        super().__init__()
        self.paths = [_TagPath(None, "body", markup.PLAIN)]
        self.blocks: list[list[tuple[_TagPath, str]]] = [[]]
        self._open = [self.paths[0]]
        self._open_tags = Counter()
        self._awaits_lead = False

    def close(self) -> None:
        """Flush trailing text, discarding any truncated tag or comment at the end of the page."""
        if not self.rawdata.startswith("<"):
            super().close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in markup.DOCUMENT_TAGS:
            return
        if tag in markup.BLOCK_TAGS:
            self.blocks.append([])
            while tag in markup.IMPLICITLY_CLOSED_BY.get(self._open[-1].block.tag, ()):
                self.handle_endtag(self._open[-1].block.tag)
        if tag in markup.VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        role = markup.classify_element(tag, attributes, in_article=parent.in_article)
        child_key = (tag, role, markup.get_class_or_id(attributes))
        if child_key not in parent.children:
            parent.children[child_key] = _TagPath(parent, tag, role)
            self.paths.append(parent.children[child_key])
        self._open.append(parent.children[child_key])
        self._open[-1].elements += 1
        self._open_tags[tag] += 1
        self._awaits_lead |= tag == "h1" and not parent.in_furniture

    def handle_endtag(self, tag: str) -> None:
        if tag in markup.BLOCK_TAGS:
            self.blocks.append([])
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        path = self._open[-1]
        self.blocks[-1].append((path, data))
        if length := len(data.strip()):
            path.nodes += 1
            path.length += length
            path.punctuation += len(_PUNCTUATION.findall(data))
        if self._awaits_lead and length >= _MIN_LEAD_LENGTH and path.may_lead:
            path.block.follows_title, self._awaits_lead = True, False


def _score_paths(paths: list[_TagPath]) -> None:
    """Score each path by the geometric mean of its four ratios."""
    _mark_boilerplate(paths)
    title_parents = {
        path.parent for path in paths if path.tag == "h1" and path.is_eligible
    }
    for path in paths:
        if path.is_eligible and path.nodes:
            container = path.block.parent
            normalizer = math.sqrt(
                path.nodes * max(container.elements if container else 1, 1)
            )
            path.score = math.sqrt(path.length * (path.punctuation + 1)) / normalizer
            path.score *= _DECLARED_WEIGHT ** (path.in_article + path.in_main)
            path.score *= (
                _TITLED_WEIGHT
                if container in title_parents or path.block.follows_title
                else 1
            )


def _mark_boilerplate(paths: list[_TagPath]) -> None:
    """Mark paths as ineligible if they are hidden, boilerplate, or in blocks of high link density.

    The boilerplate role is ignored on elements that wrap the main content, e.g. a page-wide form.
    """
    wrappers = set()
    title_ancestors = set()
    link_excess = Counter()
    for path in reversed(paths):
        if (
            path in wrappers
            or path.role == markup.MAIN
            or (path.tag == "h1" and path.in_article)
        ):
            wrappers.add(path.parent)
        if path in title_ancestors or path.tag == "h1":
            title_ancestors.add(path.parent)
        link_excess[path.block] += path.length if path.in_link else -2 * path.length
    wrappers.update(path for path in title_ancestors if path and path.tag == "form")
    for path in paths[1:]:
        is_boilerplate = path.role == markup.FURNITURE and path not in wrappers
        path.is_eligible = path.parent.is_eligible and path.role != markup.HIDDEN
        path.is_eligible &= not is_boilerplate
    for path in paths:
        is_article_prose = path.in_article and path.block.tag in markup.PARAGRAPH_TAGS
        path.is_eligible &= is_article_prose or link_excess[path.block] <= 0


def _smooth_scores(paths: list[_TagPath]) -> None:
    """Propagate scores up and then down the path tree, decaying them at container boundaries."""
    for path in reversed(paths[1:]):
        is_layout_cell = path.tag == "td" and not path.in_article
        weight = _REGION_EDGE if is_layout_cell else _edge_weight(path)
        path.parent.score = max(path.parent.score, path.score * weight)
    for path in paths[1:]:
        path.score = max(path.score, path.parent.score * _edge_weight(path))


def _edge_weight(path: _TagPath) -> float:
    """Return the fraction of a score that propagates between an element and its parent."""
    if path.tag not in markup.CONTAINER_TAGS or path.parent.in_article:
        return 1.0
    is_region = path.role in (markup.ARTICLE, markup.MAIN) or path.parent.parent is None
    return _REGION_EDGE if is_region else _BOX_EDGE
