"""Extract the main article from a web page by scoring its element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestor
containers with decreasing weight. A container's score is discounted by its link density. The
top-scoring container is kept, along with any siblings that continue the article. Pages are
processed independently, so this is a single scan with no shuffle.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.corpus import text_bytes

# HTML tags grouped by their role in a page.
CONTAINER_TAGS = set("article main section div td center form".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6 header hgroup".split())
GROUPING_TAGS = set("ul ol dl table blockquote pre figure details".split())
BOILERPLATE_TAGS = set("nav aside footer menu dialog".split())
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | GROUPING_TAGS | BOILERPLATE_TAGS
BLOCK_TAGS |= set(
    "p li dt dd tr th caption figcaption summary address fieldset hr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "title script style noscript template svg iframe object video audio canvas".split()
)
IGNORED_TAGS |= set("button select textarea label".split())
# Maps a start tag to the open elements it implicitly closes when their end tag is missing.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
# No code point is this large, and Python refuses to parse integers with thousands of digits.
OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")

# Keywords in class, id or role attributes that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)
ARTICLE_KEYWORDS = set("article content entry main post story".split())

# Fraction of a paragraph's score added to each ancestor container, nearest first.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
ARTICLE_BONUS = 25
SHORT_PARAGRAPH, LONG_PARAGRAPH = 25, 80
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
PROSE_LINK_DENSITY, MENU_LINK_DENSITY = 0.25, 0.5


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    names: frozenset[str] = frozenset()
    block: "_Element | None" = None
    container: "_Element | None" = None
    article: "_Element | None" = None
    unread: bool = False
    furniture: bool = False
    has_blocks: bool = False
    has_title: bool = False
    kept: bool = False
    all_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        has_article_hint = self.tag in ("article", "main") or bool(
            self.names & ARTICLE_KEYWORDS
        )
        return self.points and (self.points + ARTICLE_BONUS * has_article_hint) * (
            1 - self.link_density
        )


class _Paragraph(NamedTuple):
    owner: _Element
    text: str
    link_chars: int


class _PageParser(HTMLParser):
    """Parse elements and paragraphs in document order, inferring missing end tags as browsers do."""

    def __init__(self, html: str):
        super().__init__()
        root = _Element("body")
        root.block = root.container = root
        self.elements, self.paragraphs = [root], []
        self._open, self._open_tags = [root], Counter()
        self._pieces, self._link_chars = [], 0
        # Treat marked sections as comments, as browsers do. HTMLParser would reject unknown ones.
        self.feed(OVERLONG_CHAR_REFERENCE.sub("\ufffd", html).replace("<![", "<!-["))
        # Feed a final tag to flush buffered text. Unlike close(), this lets unterminated markup run
        # to the end of the page, as browsers do, instead of reparsing from every later bracket.
        self.feed("<br>")
        self._end_paragraph()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS or tag == "br":
            self._end_paragraph()
        if tag in BLOCK_TAGS:
            tags_to_close = IMPLIED_END_TAGS.get(tag, set()) | {"p"}
            while (
                top := self._open[-1]
            ).block.tag in tags_to_close and top.tag not in IGNORED_TAGS:
                self.handle_endtag(top.block.tag)
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._open.append(_create_element(tag, dict(attrs), self._open[-1]))
            self._open_tags[self._open[-1].tag] += 1
            self.elements.append(self._open[-1])

    def handle_endtag(self, tag):
        while self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_paragraph()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        if not self._open[-1].unread:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def _end_paragraph(self):
        if text := " ".join("".join(self._pieces).split()):
            self.paragraphs.append(
                _Paragraph(self._open[-1].block, text, self._link_chars)
            )
        self._pieces, self._link_chars = [], 0


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    attr_text = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    keywords = frozenset(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", attr_text)))
    element = _Element(tag, parent, keywords)
    element.block = element if tag in BLOCK_TAGS else parent.block
    element.container = element if tag in CONTAINER_TAGS else parent.container
    element.article = element if tag == "article" else parent.article
    is_page_header = (tag == "header" or "header" in keywords) and not parent.article
    element.furniture = (
        tag in BOILERPLATE_TAGS
        or tag == "form"
        or is_page_header
        or bool(keywords & BOILERPLATE_KEYWORDS)
    )
    style = (attributes.get("style") or "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style or tag in IGNORED_TAGS
    element.unread = (
        parent.unread or is_hidden or (element.furniture and tag not in BLOCK_TAGS)
    )
    parent.block.has_blocks |= tag in BLOCK_TAGS
    return element


def _mark_boilerplate(page: _PageParser) -> None:
    """Propagate the boilerplate flag to descendants, exempting wrappers of the title and main content."""
    for paragraph in page.paragraphs:
        paragraph.owner.all_chars += len(paragraph.text)
    root, *descendants = page.elements
    for element in reversed(descendants):
        element.has_title |= element.tag in ("h1", "main")
        element.parent.has_title |= element.has_title
        element.parent.all_chars += element.all_chars
    for element in descendants:
        is_main_content = (
            element.tag in ("article", "main") or 2 * element.all_chars > root.all_chars
        )
        if element.has_title and is_main_content and element.tag in CONTAINER_TAGS:
            element.furniture = False
        element.furniture |= element.parent.furniture


def _propagate_scores(page: _PageParser) -> None:
    for owner, text, link_chars in page.paragraphs:
        if owner.furniture:
            continue
        owner.chars += len(text)
        owner.link_chars += link_chars
        num_commas = sum(map(text.count, ",，、،"))
        points = (1 + num_commas + min(len(text) / 100, 3)) * min(
            len(text) / SHORT_PARAGRAPH, 1
        )
        is_plain_div = owner.tag == "div" and not (
            owner.has_blocks or owner.names & ARTICLE_KEYWORDS
        )
        node = owner.parent if is_plain_div else owner
        for weight in ANCESTOR_SCORE_WEIGHTS:
            if node:
                node.container.points += points * weight
                node = node.container.parent
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _is_article_continuation(
    sibling: _Element, best: _Element, best_score: float, sentence_blocks: set[_Element]
) -> bool:
    """Return whether a sibling of the top-scoring container belongs to the same article."""
    is_similar = (sibling.tag, sibling.names) == (best.tag, best.names)
    if sibling.link_density >= PROSE_LINK_DENSITY or (best.article and not is_similar):
        return False
    if sibling.tag in CONTAINER_TAGS:
        is_repeated_section = is_similar and (bool(best.names) or best.tag == "section")
        return is_repeated_section or sibling.score >= max(
            SIBLING_POINTS, SIBLING_SHARE * best_score
        )
    return (
        sibling.tag != "p"
        or sibling.chars >= LONG_PARAGRAPH
        or sibling in sentence_blocks
    )


def extract_article_text(html: str) -> str:
    """Extract a page's article text, one line per block. Score ties go to the first container."""
    page = _PageParser(html)
    _mark_boilerplate(page)
    _propagate_scores(page)
    best = max(page.elements, key=lambda element: element.score)
    best_score = best.score
    if not best_score:
        return ""
    best = best.article or best
    while best.parent and best.parent.chars == best.chars and not best.article:
        best = best.parent
    sentence_blocks = {
        owner for owner, text, _ in page.paragraphs if text[-1] in ".!?。"
    }
    best.kept = True
    for element in page.elements[1:]:
        if element.parent.kept:
            is_group = element.tag in CONTAINER_TAGS or element.tag in GROUPING_TAGS
            is_menu = (
                is_group
                and element.tag != "td"
                and element.link_density > MENU_LINK_DENSITY
            )
            element.kept = not is_menu
        elif element.parent is best.parent and element is not best:
            element.kept = _is_article_continuation(
                element, best, best_score, sentence_blocks
            )
    return "\n".join(
        text for owner, text, _ in page.paragraphs if owner.kept and not owner.furniture
    )


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, excluding boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null pages and pages with only boilerplate produce an empty string. Malformed
    markup is parsed on a best-effort basis, with no limit on nesting depth.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        texts = (
            extract_article_text(page.as_py().decode(errors="replace")) for page in html
        )
        return pa.array(texts, pa.string(), size=len(html))

    return pages.withColumn("text", extract(text_bytes("html")))
