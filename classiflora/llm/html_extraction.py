"""Extract the main text of web pages using composite text density (Sun, Song and Liao 2011).

An element's density is its characters per tag, penalized by its link ratio. The article is the container
with the largest sum of child densities. The minimum density on the path from the body to that container
is the threshold for including siblings in the article and for dropping link lists.
Elements marked as boilerplate (menus, adverts, comments, etc.) count as links and are excluded.
For pages without such markup, density sums are weighted by headline position and comment thread structure.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classiflora.llm.documents import sanitize_utf8
from classiflora.llm.html_tree import (
    BLOCKS,
    CONTAINERS,
    HEADINGS,
    TEXT_BLOCKS,
    Element,
    parse_elements,
)
from classiflora.session import ship_package

# Elements that render no body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar".split()
)
# Location and layout affixes often concatenated with those keywords, as in "sitefooter" and "commentlist".
_AFFIXES = re.compile(
    r"^(?:main|page|reader|site|sub|top|user)|(?:area|bar|box|form|list|section|slot|wrap|wrapper)$"
)
# Class names that identify an article on pages that do not use the `article` tag.
_ARTICLE_CLASSES = frozenset("article entry hentry post story".split())
# Class names with these words describe their element's state or topic, not its purpose.
_DESCRIPTIVE_WORDS = frozenset("category has no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ (?:reply|replies|responses?)|(?:leave|add|post) a (?:comment|reply)"
)

# Density sum multiplier, applied once inside an `article` or `main` element and again next to the headline.
# Inside a comment thread, the sum is divided by the square of this weight.
_ARTICLE_WEIGHT = 4
_MAX_BYLINE_CHARS = 48


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main text of each row's full `html`: one line per block, with whitespace collapsed.

    Null pages, empty pages and pages without an article yield an empty string. Malformed markup is repaired
    on a best-effort basis. Rows are processed independently, without a shuffle.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in html_batch], pa.string())

    return pages.withColumn("text", extract(sanitize_utf8("html")))


def main_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    page = PageStats(html)
    return "\n".join(filter(None, (" ".join(block.split()) for block in page.blocks())))


@dataclass(slots=True)
class SubtreeStats:
    """Counts and flags for an element's subtree. `prose` counts the characters outside links and headings."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    excluded_chars: int = 0
    prose: int = 0
    is_headline: bool = False
    has_headline: bool = False
    has_main: bool = False
    in_article: bool = False
    beside_headline: bool = False
    follows_headline: bool = False
    in_thread: bool = False
    excluded: bool = False


def composite_density(stats: SubtreeStats, body_stats: SubtreeStats) -> float:
    """Compute composite text density as in the paper, clamping counts to at least 1 to avoid division by zero."""
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    link_chars = max(stats.link_chars, 1)
    link_tags = max(stats.link_tags, 1)
    link_penalty = (
        stats.chars / max(stats.chars - stats.link_chars, 1) * link_chars
        + body_stats.link_chars / body_stats.chars * stats.chars
    )
    return (
        stats.chars
        / tags
        * math.log(
            stats.chars / link_chars * tags / link_tags, math.log(link_penalty + math.e)
        )
    )


class PageStats:
    """Per-element statistics for a page, with the detected `article` element and its density `threshold`."""

    def __init__(self, html: str):
        elements = parse_elements(html)
        self._of = {element: SubtreeStats() for element in elements}
        self._body = self._of[elements[0]]
        self._find_headlines(elements)
        self._exclude_furniture(elements)
        self._count(elements)
        self._note_surroundings(elements)

        path = [
            self._densest(
                [
                    element
                    for element in elements
                    if element.tag in CONTAINERS and not self._of[element].excluded
                ]
            )
        ]
        while path[-1].parent:
            path.append(path[-1].parent)
        self.threshold = min(map(self.density, path))
        self.article = next(filter(self._is_article, path), path[0])

    def density(self, element: Element) -> float:
        stats = self._of[element]
        return 0.0 if stats.excluded else composite_density(stats, self._body)

    def density_sum(self, element: Element) -> float:
        """Sum the child densities, treating the element's direct text as an additional child."""
        direct_text_density = composite_density(
            SubtreeStats(chars=_count_direct_chars(element)), self._body
        )
        return direct_text_density + sum(map(self.density, element.children))

    def blocks(self) -> Iterator[str]:
        """Yield the raw text of the article's blocks in document order."""
        stack: list[Element | str | None] = [None, *reversed(self._article_parts())]
        fragments: list[str] = []
        while stack:
            item = stack.pop()
            if item is None:
                yield "".join(fragments)
                fragments = []
            elif isinstance(item, str):
                fragments.append(item)
            else:
                boundary = [None] if item.tag in BLOCKS or item.tag == "br" else []
                stack += [*boundary, *reversed(self._kept_content(item)), *boundary]

    def _is_article(self, element: Element) -> bool:
        """Check for an article tag, role or class. A class also requires a headline, since article parts reuse these names."""
        if "article" in (element.tag, element.attributes.get("role")):
            return True
        classes = (element.attributes.get("class") or "").split()
        return (
            self._of[element].has_headline
            and element.tag in CONTAINERS
            and not _ARTICLE_CLASSES.isdisjoint(classes)
        )

    def _find_headlines(self, elements: list[Element]) -> None:
        """Flag headlines: every `h1`, and any other heading that makes up most of the page title."""
        title = next(
            (
                _normalised_text(element)
                for element in elements
                if element.tag == "title"
            ),
            "",
        )
        for heading in (element for element in elements if element.tag in HEADINGS):
            heading_text = _normalised_text(heading)
            self._of[heading].is_headline = heading.tag == "h1" or (
                2 * len(heading_text) > len(title) and heading_text in title
            )

    def _exclude_furniture(self, elements: list[Element]) -> None:
        """Exclude boilerplate elements unless they wrap the article, such as a form around the whole page."""
        for element in reversed(elements):
            stats = self._of[element]
            stats.excluded = _is_ignored(element)
            is_prose = not (
                stats.excluded or element.tag == "a" or element.tag in HEADINGS
            )
            stats.prose = stats.prose + _count_direct_chars(element) if is_prose else 0
            stats.has_headline = not stats.excluded and (
                stats.has_headline or stats.is_headline
            )
            stats.has_main |= _is_main(element)
            if element.parent:
                parent_stats = self._of[element.parent]
                parent_stats.prose += stats.prose
                parent_stats.has_headline |= stats.has_headline
                parent_stats.has_main |= stats.has_main
        comment_heading_parents = {
            element.parent
            for element in elements
            if _is_comments_heading(element) and not self._of[element].is_headline
        }
        comments = {
            element
            for parent in comment_heading_parents
            for element in _find_comment_elements(parent.children)
        }
        for element in elements[1:]:
            stats = self._of[element]
            parent_stats = self._of[element.parent]
            wraps_article = stats.has_main or (
                stats.has_headline and 2 * stats.prose > self._body.prose
            )
            stats.excluded |= parent_stats.excluded or (
                (element in comments or _is_boilerplate(element)) and not wraps_article
            )
            stats.in_article = (
                parent_stats.in_article
                or self._is_article(element)
                or _is_main(element)
            )

    def _count(self, elements: list[Element]) -> None:
        for element in reversed(elements):
            stats = self._of[element]
            stats.chars += _count_direct_chars(element)
            is_link = stats.excluded or (
                element.tag == "a" and "href" in element.attributes
            )
            if is_link:
                stats.link_chars, stats.link_tags = stats.chars, stats.tags
            if element.parent and not _is_ignored(element):
                parent_stats = self._of[element.parent]
                parent_stats.chars += stats.chars
                parent_stats.link_chars += stats.link_chars
                parent_stats.excluded_chars += (
                    stats.chars if stats.excluded else stats.excluded_chars
                )
                parent_stats.tags += stats.tags + 1
                parent_stats.link_tags += stats.link_tags + is_link

    def _note_surroundings(self, elements: list[Element]) -> None:
        """Flag each headline's parent and next prose sibling, and all elements inside a comment thread."""
        for element in elements:
            stats = self._of[element]
            all_child_stats = [self._of[child] for child in element.children]
            if stats.excluded or not stats.prose or not all_child_stats:
                continue
            stats.in_thread = stats.in_thread or self._is_thread(element)
            expecting_prose = False
            for child_stats in all_child_stats:
                child_stats.in_thread = stats.in_thread
                child_stats.follows_headline = (
                    expecting_prose
                    and child_stats.prose > _MAX_BYLINE_CHARS
                    and not child_stats.excluded
                )
                expecting_prose = child_stats.is_headline or (
                    expecting_prose and not child_stats.follows_headline
                )
                stats.beside_headline |= child_stats.is_headline

    def _is_thread(self, element: Element) -> bool:
        """Return whether most prose is in multiple posts that each start with a short, non-heading byline."""

        def is_post(post: Element) -> bool:
            byline = next(
                (child for child in post.children if self._of[child].chars), None
            )
            if post.tag == "p" or not byline or byline.tag in HEADINGS:
                return False
            return self._of[byline].chars <= min(
                _MAX_BYLINE_CHARS, self._of[post].chars // 2
            )

        stats = self._of[element]
        post_lengths = [
            self._of[child].prose
            for child in element.children
            if is_post(child) and not self._of[child].excluded
        ]
        return (
            len(post_lengths) > 1
            and 10 * sum(post_lengths) >= 9 * stats.prose
            and not stats.has_headline
        )

    def _densest(self, containers: list[Element]) -> Element:
        """Return the top-scoring container, or its parent if it outscores the parent only by following the headline."""
        best = max(reversed(containers), key=self._weighted_sum)
        only_follows_headline = (
            self._of[best].follows_headline and not self._of[best].beside_headline
        )
        if only_follows_headline and self._weighted_sum(
            best
        ) < _ARTICLE_WEIGHT * self._weighted_sum(best.parent):
            return best.parent
        return best

    def _weighted_sum(self, container: Element) -> float:
        stats = self._of[container]
        position_exponent = (
            1
            if stats.beside_headline or stats.follows_headline
            else -2 * stats.in_thread
        )
        return self.density_sum(container) * _ARTICLE_WEIGHT ** (
            stats.in_article + position_exponent
        )

    def _article_parts(self) -> list[Element]:
        """Return the article and the siblings that continue it: its headline, and dense text blocks or similar containers."""
        article = self.article
        if not article.parent or article.tag in ("article", "main"):
            return [article]

        def is_article_part(sibling: Element) -> bool:
            if sibling.tag in HEADINGS:
                return (
                    sibling.number < article.number
                    and not self._of[article].has_headline
                )
            same_tag_and_class = (sibling.tag, sibling.attributes.get("class")) == (
                article.tag,
                article.attributes.get("class"),
            )
            has_distinctive_markup = (
                "class" in sibling.attributes or sibling.tag == "section"
            )
            is_text = sibling.tag in TEXT_BLOCKS or (
                has_distinctive_markup and same_tag_and_class
            )
            return is_text and self.density(sibling) >= self.threshold

        return [
            sibling
            for sibling in article.parent.children
            if sibling is article or is_article_part(sibling)
        ]

    def _kept_content(self, element: Element) -> list[Element | str]:
        """Return the content to retain. Boilerplate keeps only its headline, since an article's header often contains it."""
        stats = self._of[element]
        if stats.excluded:
            return self._headline_within(element)
        is_mostly_links = (
            stats.link_chars - stats.excluded_chars > stats.chars - stats.link_chars
        )
        is_removable = (
            element.tag in BLOCKS and element.tag != "p" and element.tag not in HEADINGS
        )
        return (
            []
            if is_mostly_links
            and is_removable
            and self.density(element) <= self.threshold
            else element.content
        )

    def _headline_within(self, element: Element) -> list[Element | str]:
        has_own_headings = element.tag in _BOILERPLATE_TAGS and element.tag != "header"
        if has_own_headings or _is_ignored(element) or not self._of[element].in_article:
            return []
        if self._of[element].is_headline:
            return element.content
        return [child for child in element.children if self._of[child].has_headline]


def _count_direct_chars(element: Element) -> int:
    return sum(len(item.strip()) for item in element.content if isinstance(item, str))


def _normalised_text(element: Element) -> str:
    """Return the text of an element and its direct children, case-folded and with whitespace collapsed."""
    parts = (
        part
        for item in element.content
        for part in ([item] if isinstance(item, str) else item.content)
    )
    return " ".join(
        "".join(part for part in parts if isinstance(part, str)).casefold().split()
    )


def _is_comments_heading(element: Element) -> bool:
    return element.tag in HEADINGS and bool(
        _COMMENTS_HEADING.fullmatch(_normalised_text(element))
    )


def _starts_comment_section(heading: Element, section: list[Element]) -> bool:
    """Return whether a heading like "3 comments" starts a comment section. One word above plain paragraphs is a topic heading."""
    if not _is_comments_heading(heading):
        return False
    return " " in _normalised_text(heading) or not any(
        element.tag in ("p", "pre") for element in section
    )


def _is_comment_section(element: Element) -> bool:
    first_node = next(
        (item for item in element.content if isinstance(item, Element) or item.strip()),
        None,
    )
    return isinstance(first_node, Element) and _starts_comment_section(
        first_node, element.children
    )


def _find_comment_elements(siblings: list[Element]) -> Iterator[Element]:
    """Yield each comment section heading and its following siblings up to the next heading."""
    heading_indices = [
        i for i, sibling in enumerate(siblings) if sibling.tag in HEADINGS
    ]
    for start, end in zip(heading_indices, [*heading_indices[1:], len(siblings)]):
        if _starts_comment_section(siblings[start], siblings[start:end]):
            yield from siblings[start:end]


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))


def _is_ignored(element: Element) -> bool:
    attributes = element.attributes
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    return is_hidden or element.tag in _IGNORED_TAGS


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    roles = (attributes.get("role") or "").lower().split()
    if (
        element.tag in _BOILERPLATE_TAGS
        or _BOILERPLATE_ROLES.intersection(roles)
        or _is_comment_section(element)
    ):
        return True
    # Avoid false positives: heading ids repeat the heading text, and classes in code blocks are for syntax highlighting.
    if (
        not attributes
        or element.tag in HEADINGS
        or element.parent.tag in ("code", "pre")
    ):
        return False
    # An aria-label is free text, so one keyword among other words is not enough: every word must match.
    label_words = (attributes.get("aria-label") or "").lower().split()
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "itemprop")
    ).split()
    return bool(label_words and _BOILERPLATE_WORDS.issuperset(label_words)) or any(
        map(_is_boilerplate_name, names)
    )


def _is_boilerplate_name(name: str) -> bool:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    stems = [_AFFIXES.sub("", word) for word in words]
    return not _BOILERPLATE_WORDS.isdisjoint(
        words + stems
    ) and _DESCRIPTIVE_WORDS.isdisjoint(words)
