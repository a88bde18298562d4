"""Extract the main text of web pages by scoring the element tree.

Each text block is scored by length and comma count, and the score propagates to its ancestors with
decaying weights. Each element's score is then penalised by its link density. The top-scoring element
is kept, along with siblings that appear to continue the same article. Elements identified as
boilerplate by tag, role, class, id or heading are excluded from both scoring and output.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.frames import Carried, configure_arrow_batch_size

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain a single text block, as opposed to containers of blocks.
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre li dt dd blockquote address caption figcaption summary".split()
)
# Structural elements whose blocks are attributed to the enclosing container.
_GROUPING_TAGS = frozenset("ul ol dl table thead tbody tfoot tr figure hgroup".split())
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select label svg object video audio".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _GROUPING_TAGS
    | frozenset(
        "html body main article section div center td th details fieldset br hr nav header footer aside form menu".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End-tag patterns for elements whose content is not parsed as page markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I)
    for tag in "script style title textarea noscript template iframe".split()
}
# Open elements that each start tag implicitly closes. Every block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that indicate boilerplate, followed by those that indicate the article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disclaimer discussion disqus footer gdpr
    header masthead menu menubar modal nav navbar navigation newsletter notice overlay pager pagination paywall
    popup promo recommended related replies reply respond responses share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
    # Adverts and comments in German, French and Spanish.
    + "werbung kommentare publicite commentaires publicidad comentarios".split()
)
# Boilerplate keywords that also match within compound words, such as cookiebar or topnav.
_BOILERPLATE_STEM_RE = re.compile(
    "^(?:ads(?=by|ense)|advert|comment(?!a)|cookie|newsletter|sidebar)|(?:banner|comments|footer|menu|nav|sidebar)$"
)
_STORY_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _STORY_WORDS | frozenset("body content main text".split())
# Headings that start a comments or related-articles section, in English, German, French and Spanish.
_BOILERPLATE_HEADING_RE = re.compile(
    r"[\W\d]*(?:(?:readers?'? |user )?(?:comments?|replies)|(?<=\d )responses?|(?:add|leave|post) a (?:comment|reply)"
    r"|related (?:articles|posts|stories)"
    r"|(?:leser)?kommentare|(?<=\d )kommentar|(?:schreibe|hinterlasse) einen kommentar|ähnliche (?:artikel|beiträge)"
    r"|commentaires|(?<=\d )commentaire|laisser un commentaire|articles (?:connexes|similaires)"
    r"|comentarios|(?<=\d )comentario|dejar? un comentario|artículos relacionados)[\W\d]*",
    re.I,
)

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)>?""",
    re.S,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as has-sidebar and tag-social don't identify an element's role.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<![a-zA-Z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_IDENTIFIER_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Character references far outside the Unicode range, which may exceed Python's int conversion limit.
_OVERLONG_CHARREF_RE = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Fraction of a block's score added to each ancestor, nearest first.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MAX_SIBLING_LINK_DENSITY = 0.25


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    names: frozenset[str] = frozenset()
    is_hidden: bool = False
    # The nearest enclosing article and the nearest scoring container; either may be the element itself.
    article: "_Element | None" = None
    container: "_Element | None" = None
    holds_headline: bool = False
    has_furniture_heading: bool = False
    has_text: bool = False
    has_prose: bool = False
    # For an implicit section with no tag of its own, the heading tag that opened it.
    implied_by: str = ""
    holds_column_title: bool = False
    is_furniture: bool = False
    is_kept: bool = False
    holds_sentence: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    def __post_init__(self) -> None:
        self.article = (
            self if self.tag == "article" else self.parent and self.parent.article
        )
        self.container = (
            self.parent.container
            if self.tag in _PARAGRAPH_TAGS or self.tag in _GROUPING_TAGS
            else self
        )

    def is_story(self) -> bool:
        """Return whether the markup identifies this element as all or part of the main content."""
        has_story_keyword = self.tag not in (
            "html",
            "body",
        ) and not self.names.isdisjoint(_STORY_WORDS)
        return has_story_keyword or self.tag in ("article", "main")

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        has_article_marker = self.tag in (
            "article",
            "main",
        ) or not self.names.isdisjoint(_ARTICLE_WORDS)
        return (
            self.points + _ARTICLE_BONUS * (has_article_marker and self.points > 0)
        ) * (1 - self.link_density())


class _TextBlock(NamedTuple):
    element: _Element
    text: str
    link_chars: int

    def is_sentence(self) -> bool:
        return len(self.text) > 80 or self.text[-1] in ".!?。"


def _tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag name, is end tag, attributes) for each tag."""
    pos = 0
    while match := _MARKUP_RE.search(html, pos):
        is_end = bool(match[1])
        tag = (match[2] or "").lower()
        text, pos = html[pos : match.start()], match.end()
        if tag in _RAW_TEXT_END_PATTERNS and not is_end and not match[3].endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        yield text, "" if tag in _RAW_TEXT_END_PATTERNS else tag, is_end, match[3]
    yield html[pos:], "html", True, ""


@lru_cache(maxsize=1024)
def _stem(word: str) -> str:
    match = _BOILERPLATE_STEM_RE.search(word := word.lower())
    return match[0] if match else word


def _create_element(tag: str, raw_attributes: str, parent: _Element) -> _Element:
    element = _Element(tag, parent)
    if raw_attributes:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        identifiers = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        element.names = frozenset(
            map(
                _stem,
                _IDENTIFIER_WORD_RE.findall(_MODIFIER_CLASS_RE.sub("", identifiers)),
            )
        )
        has_hidden_attribute = (
            "hidden" in attributes or attributes.get("aria-hidden") == "true"
        )
        element.is_hidden = has_hidden_attribute or bool(
            _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
        )
    return element


def _is_marked_boilerplate(element: _Element) -> bool:
    # An article nested in the one containing the headline is a comment or a teaser.
    parent_article = element.parent.article
    if (
        element.is_hidden
        or element.tag == "article"
        and parent_article
        and parent_article.holds_headline
    ):
        return True
    if element.has_furniture_heading and not element.holds_headline:
        return True
    # Skip keyword matching for headings, whose ids just repeat their text.
    markers = {element.tag} & _BOILERPLATE_TAGS | (
        set() if element.tag in _HEADING_TAGS else element.names & _BOILERPLATE_WORDS
    )
    if markers != {"header"}:
        return bool(markers)
    # Article and table headers are content, unlike the page header.
    is_article_header = element.holds_headline and (
        element.article or element.is_story() or element.parent.is_story()
    )
    return (
        not is_article_header
        and element.tag not in ("thead", "th")
        and not element.holds_column_title
    )


class _BlockTree:
    """A page's block elements (parents first) and text blocks in document order. Tolerates invalid nesting."""

    def __init__(self, html: str) -> None:
        self.elements = [_Element("", None)]
        self.blocks = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._text = []
        self._link_chars = 0
        self._in_link = False
        # The inline tag being skipped, its nesting depth, and its enclosing block.
        self._muted = ""
        self._muted_depth = 0
        self._muted_in = None
        for text, tag, is_end, attributes in _tokenize_html(html):
            if text and not self._muted_depth:
                self._text.append(unescape(_OVERLONG_CHARREF_RE.sub("\ufffd", text)))
                self._link_chars += len(self._text[-1].strip()) if self._in_link else 0
            if tag in _BLOCK_TAGS or tag == "dialog":
                self._block_tag(tag, is_end, attributes)
            elif tag and tag not in _VOID_TAGS:
                self._inline_tag(tag, is_end, attributes)

    def _inline_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        if attributes.endswith("/"):
            return
        if self._muted_depth:
            self._muted_depth += (tag == self._muted) * (-1 if is_end else 1)
        elif is_end or tag == "span" and self._open_tags["pre"]:
            # In a code block, a span with class "comment" is syntax highlighting, not boilerplate.
            return
        elif _is_marked_boilerplate(_create_element(tag, attributes, self._open[-1])):
            self._muted, self._muted_depth, self._muted_in = tag, 1, self._open[-1]

    def _block_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if text := " ".join("".join(self._text).split()):
            self._add_block(text)
        self._text, self._link_chars = [], 0
        if is_end:
            self._end(tag)
        elif tag not in _VOID_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            if tag in _HEADING_TAGS and tag <= self._open[-1].implied_by:
                self._close()
            self._begin(_create_element(tag, attributes, self._open[-1]))

    def _begin(self, element: _Element) -> None:
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _end(self, tag: str) -> None:
        """Close an element.

        A boilerplate heading after prose opens an implicit section, up to the next heading of equal or higher rank.
        """
        innermost = self._open[-1]
        while self._open_tags[tag] and self._close() != tag:
            pass
        if (
            innermost.tag == tag in _HEADING_TAGS
            and innermost.has_furniture_heading
            and innermost.parent.has_prose
        ):
            self._begin(
                _Element(
                    "",
                    innermost.parent,
                    has_furniture_heading=True,
                    has_text=True,
                    implied_by=tag,
                )
            )

    def _add_block(self, text: str) -> None:
        element = self._open[-1]
        self.blocks.append(
            block := _TextBlock(element, text, min(self._link_chars, len(text)))
        )
        # A boilerplate heading flags every element that starts with it, unless it is the page's first block.
        starts_boilerplate = (
            len(self.blocks) > 1
            and element.tag in _HEADING_TAGS
            and bool(_BOILERPLATE_HEADING_RE.fullmatch(text))
        )
        while element and not element.has_text:
            element.has_text, element.has_furniture_heading = True, starts_boilerplate
            element = element.parent
        element = (
            block.element
            if block.is_sentence() and block.element.tag not in _HEADING_TAGS
            else None
        )
        while element and not element.has_prose:
            element.has_prose = True
            # A notice or summary in a header doesn't mean the article body has started.
            element = (
                None
                if element.tag in _BOILERPLATE_TAGS
                or element.names & _BOILERPLATE_WORDS
                else element.parent
            )

    def _close(self) -> str:
        closed = self._open.pop()
        self._open_tags[closed.tag] -= 1
        self._in_link = False
        if self._muted_depth and closed is self._muted_in:
            self._muted_depth = 0
        return closed.tag


def _accumulate_text_counts(elements: list[_Element], blocks: list[_TextBlock]) -> None:
    """Aggregate character counts and content flags over each element's subtree."""
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
        block.element.holds_sentence |= block.is_sentence()
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.holds_column_title |= element.tag == "th"
        element.parent.holds_sentence |= element.holds_sentence
        element.parent.holds_headline |= element.holds_headline or element.tag in (
            "h1",
            "main",
        )


def _remove_boilerplate(
    elements: list[_Element], blocks: list[_TextBlock]
) -> list[_TextBlock]:
    _accumulate_text_counts(elements, blocks)
    for element in elements[1:]:
        # A wrapper containing the headline and most of the page's text is not boilerplate, whatever its class or id.
        wraps_page = (
            element.tag in ("div", "form", "section")
            and 2 * element.chars > elements[0].chars
        )
        is_page = element.tag in ("html", "body", "main")
        is_page |= element.holds_headline and (wraps_page or element.tag == "article")
        element.is_furniture = (
            element.parent.is_furniture
            or not is_page
            and _is_marked_boilerplate(element)
        )
    return [block for block in blocks if not block.element.is_furniture]


def _score_ancestors(block: _TextBlock) -> None:
    comma_count = sum(map(block.text.count, ",，、،"))
    points = min(len(block.text) / 25, 1) + comma_count + min(len(block.text) // 100, 3)
    element = block.element.container
    weights = iter(_ANCESTOR_SCORE_WEIGHTS)
    while element and (weight := next(weights, 0)):
        element.points += weight * points
        # Stop at article boundaries so that a list of comments or teasers isn't scored as one article.
        element = None if element.tag == "article" else element.parent


def _is_article_continuation(
    sibling: _Element, best: _Element, best_points: float
) -> bool:
    """Return whether a sibling of the top-scoring element continues the same article."""
    has_same_markup = (bool(best.names) or best.tag == "section") and (
        sibling.tag,
        sibling.names,
    ) == (best.tag, best.names)
    if best.tag in ("article", "main"):
        return has_same_markup or sibling.tag == "h1" and not best.holds_headline
    is_prose = (
        sibling.tag in _HEADING_TAGS
        or sibling.container is not sibling
        and sibling.holds_sentence
    )
    return (
        has_same_markup
        or is_prose
        or sibling.score() >= max(10, _SIBLING_SCORE_RATIO * best_points)
    )


def _expand_to_siblings(
    best: _Element, best_points: float, elements: list[_Element]
) -> list[_Element]:
    """Return ``best``, the siblings that continue it, and unlabelled siblings of any length between them."""
    candidates = (element for element in elements if element.parent is best.parent)
    siblings = [
        element
        for element in candidates
        if element is best or element.link_density() < _MAX_SIBLING_LINK_DENSITY
    ]
    matched_indexes = {
        i
        for i, sibling in enumerate(siblings)
        if sibling is best or _is_article_continuation(sibling, best, best_points)
    }
    is_delimited = best.tag in ("article", "main")
    index_range = range(min(matched_indexes), max(matched_indexes) + 1)
    return [
        siblings[i]
        for i in index_range
        if i in matched_indexes or not is_delimited and not siblings[i].names
    ]


def _find_article_root(best: _Element, blocks: list[_TextBlock]) -> _Element:
    """Return the article enclosing ``best``.

    Falls back to its lowest common ancestor with a headline if that is marked as main content, then to ``best``.
    """
    if best.article:
        return best.article
    headline_ancestors = set()
    for block in blocks:
        element = block.element if block.element.tag == "h1" else None
        while element and element not in headline_ancestors:
            headline_ancestors.add(element)
            element = element.parent
    ancestor = best
    while ancestor and ancestor not in headline_ancestors:
        ancestor = ancestor.parent
    return ancestor if ancestor and ancestor.is_story() else best


def parse_main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed."""
    tree = _BlockTree(html)
    elements = tree.elements
    blocks = _remove_boilerplate(tree.elements, tree.blocks)
    _accumulate_text_counts(elements, blocks)
    for block in blocks:
        _score_ancestors(block)
    # Prefer the article containing the headline so that longer text elsewhere can't outscore it.
    candidates = [
        candidate
        for candidate in elements
        if candidate.points and candidate.article and candidate.article.holds_headline
    ]
    best = max(candidates or elements, key=_Element.score)
    if not best.score():
        return ""
    best_points = best.points
    best = _find_article_root(best, blocks)
    while (
        best.parent
        and best.parent.chars == best.chars
        and best.tag not in ("article", "main")
    ):
        best = best.parent

    for element in _expand_to_siblings(best, best_points, elements):
        element.is_kept = True
    for element in elements[1:]:
        if element.parent.is_kept:
            may_be_menu = element.tag not in _PARAGRAPH_TAGS and element.tag not in (
                "tr",
                "td",
                "th",
            )
            element.is_kept = not (may_be_menu and element.link_density() > 0.5)
    return "\n".join(block.text for block in blocks if block.element.is_kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article extracted from the full ``html``, without menus, notices, adverts, forms or comments.

    Null, empty and boilerplate-only pages produce an empty string. Time and memory are linear in page
    size, even for deeply nested or malformed markup. Pages are processed independently without a shuffle,
    so duplicate rows are preserved and other columns may have any type. Score ties go to the first element.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    parse_main_text(page.decode(errors="replace"))
                    for page in batch.to_pylist()
                ],
                pa.string(),
            )

    configure_arrow_batch_size(pages.sparkSession)
    aliased = Carried(pages)
    return aliased.restore(
        aliased.rows, text=extract(aliased.text("html").cast("binary"))
    )
