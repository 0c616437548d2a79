"""Split an HTML page into lines, one per block of text, using the standard library's event-based parser."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

FEED_CHARS = 1 << 20

# HTML tags grouped by role.
CONTAINER_TAGS = frozenset("html body main article section div center form td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("ul ol dl".split())
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    LIST_TAGS,
    BOILERPLATE_TAGS,
    "p br hr pre blockquote address li dt dd table caption thead tbody tfoot tr th".split(),
    "figure figcaption details summary fieldset hgroup".split(),
)
NON_TEXT_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas video audio select datalist textarea button".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words that indicate boilerplate wherever they appear in a class, id or role.
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation topnav subnav sidenav menubar breadcrumb breadcrumbs pagination pager masthead topbar
    toolbar footer contentinfo sidebar complementary widget sharebar alertdialog cookie cookies cookiebar gdpr popup
    modal ad ads adbox adslot adsbygoogle advert adverts advertisement promo sponsored newsletter comment comments
    commentlist disqus""".split()
)
# Words that indicate boilerplate only alone or with layout words: "search-box" matches, "search-highlight" does not.
AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    """menu header banner copyright side aside related recommended teaser share sharing social notice alert consent
    dialog advertising sponsor subscribe signup login search form reply replies respond responses""".split()
)
ARTICLE_WORDS = frozenset("article post entry story".split())
LAYOUT_WORDS = ARTICLE_WORDS.union(
    "articles posts stories links content user reader site page main top bottom left right this leave a".split(),
    "section area list item box block bar panel column container wrap wrapper inner thread buttons icons media".split(),
)
# Boilerplate words that also appear on elements wrapping the article, as in "layout sidebar-right".
WRAPPER_WORDS = frozenset("sidebar side form widget".split())

_BOILERPLATE_MARKERS = BOILERPLATE_WORDS | AMBIGUOUS_BOILERPLATE_WORDS
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\x00-\x7f]+")
_CAPTION = re.compile(
    rf"(?:[\W\d]*+(?:{'|'.join(sorted(_BOILERPLATE_MARKERS | LAYOUT_WORDS))})\b)++[\W\d]*+",
    re.IGNORECASE,
)
_STATE_CLASS = re.compile(
    r"(?:^|[-_])(?:has|with|no|tag|topic|category|format)[-_]|[-_](?:open|closed|enabled|free)$"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element whose ``parent`` is the nearest enclosing block.

    Attributes:
        shape: Structural id, shared by elements with the same path of tags, classes and ids from the root.
        marks: The boilerplate markers found in its tag, its attributes or its opening heading.
        holder: The nearest container, including itself. Likewise, ``box`` is the nearest container or list, and
            ``table`` is the nearest table.
        is_declared: Whether it is inside an ``article`` or the page's ``main`` region.
    """

    tag: str
    parent: Element | None
    shape: int
    first_line: int = 0
    marks: set[str] = field(default_factory=set)
    is_unseen: bool = False
    is_declared: bool = False
    holder: Element | None = None
    box: Element | None = None
    table: Element | None = None


@dataclass(eq=False)
class Line:
    """A single block of text.

    Attributes:
        tags: The number of tags since the previous line.
        is_marked: Whether all of its text is inside inline boilerplate elements.
    """

    text: str
    link_chars: int
    tags: int
    block: Element
    is_marked: bool


@dataclass(frozen=True)
class Page:
    """A parsed page: its title, and its lines and blocks in document order."""

    title: str
    lines: list[Line]
    blocks: list[Element]

    @classmethod
    def parse(cls, html: str) -> Page:
        """Parse HTML on a best-effort basis. Unclosed elements are closed as they would be in a browser."""
        parser = _LineParser()
        for start in range(0, len(html), FEED_CHARS):
            parser.feed(html[start : start + FEED_CHARS])
        parser.close()
        return cls(" ".join(parser.title.split()), parser.lines, parser.all_blocks)


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("body", None, 0)
        root.holder = root.box = root
        self.title = ""
        self.lines = []
        self.all_blocks = [root]
        self._open, self._blocks = [root], [root]
        self._open_by_tag = defaultdict(list)
        self._shapes = {}
        self._link_line: int | None = None
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0
        self._all_marked = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            if tag != "br" and (
                self._blocks[-1].tag == "p" or self._blocks[-1].tag in HEADING_TAGS
            ):
                self._close(self._blocks[-1].tag)
            while self._blocks[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._blocks[-1].tag)
        elif tag == "a":
            self._abandon_link()
            self._link_line = len(self.lines) if "href" in dict(attrs) else None
        self._tags += 1
        if tag not in VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        elif tag == "a":
            self._link_line = None
        if self._open_by_tag[tag] and self._can_end(self._open_by_tag[tag][-1]):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if current.tag == "title":
            self.title += data
        elif not current.is_unseen:
            self._pieces.append(data)
            self._all_marked &= data.isspace() or bool(
                current.marks and current.tag not in BLOCK_TAGS
            )
            if self._link_line is not None:
                # Add 2 so that the separators between menu links also count as link text.
                self._link_chars += len(data.strip()) + 2

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        self._abandon_link()

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        enclosing = self._open[-1]
        parent = self._blocks[-1]
        class_and_id = attributes.get("class"), tag != "section" and attributes.get(
            "id", ""
        ).rstrip(string.digits)
        element = Element(
            tag,
            parent,
            self._shapes.setdefault(
                (parent.shape, tag, class_and_id), len(self._shapes) + 1
            ),
        )
        element.first_line = len(self.lines)
        element.is_unseen = (
            enclosing.is_unseen or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        )
        if not (self._open_by_tag["code"] or self._open_by_tag["pre"]):
            element.marks = _find_boilerplate_markers(
                tag, attributes, parent.is_declared
            )
        self._open.append(element)
        self._open_by_tag[tag].append(element)
        if tag not in BLOCK_TAGS:
            if enclosing is not parent:
                element.marks |= enclosing.marks
            return
        element.holder = element if tag in CONTAINER_TAGS else parent.holder
        element.box = (
            element if tag in CONTAINER_TAGS or tag in LIST_TAGS else parent.box
        )
        element.table = element if tag == "table" else parent.table
        element.is_declared = (
            parent.is_declared
            or tag in ("article", "main")
            or attributes.get("role") == "main"
        )
        self._blocks.append(element)
        self.all_blocks.append(element)

    def _can_end(self, element: Element) -> bool:
        """Check whether an end tag may close ``element``.

        A misplaced end tag must not end the page, close a div outside the current table or, if inline, close a block.
        """
        if element.tag in ("html", "body"):
            return False
        if element.tag == "div":
            return element.table is self._blocks[-1].table
        return (
            element.tag in BLOCK_TAGS
            or element.is_unseen
            or element.parent is self._blocks[-1]
        )

    def _abandon_link(self) -> None:
        """End an unclosed link, counting it as link text only on the line where it starts."""
        if self._link_line is not None:
            for line in self.lines[self._link_line + 1 :]:
                line.link_chars = 0
            if len(self.lines) > self._link_line:
                self._link_chars = 0
        self._link_line = None

    def _close(self, tag: str) -> None:
        while True:
            if self._open[-1] is self._blocks[-1]:
                self._end_line()
                self._blocks.pop()
            closed_tag = self._open.pop().tag
            self._open_by_tag[closed_tag].pop()
            if closed_tag == "a":
                self._abandon_link()
            if closed_tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._blocks[-1]
            starts_container = block.holder.first_line == len(
                self.lines
            ) and block.holder.tag in ("div", "section")
            if (
                starts_container
                and block.tag in HEADING_TAGS
                and block.tag != "h1"
                and _CAPTION.fullmatch(text)
            ):
                block.holder.marks |= _tokenize_name(text) & _BOILERPLATE_MARKERS
            self.lines.append(
                Line(
                    text, self._link_chars, max(self._tags, 1), block, self._all_marked
                )
            )
            self._tags = 0
        self._pieces, self._link_chars, self._all_marked = [], 0, True


def _find_boilerplate_markers(
    tag: str, attributes: dict[str, str], in_article: bool
) -> set[str]:
    if tag in ("html", "body", "main") or tag in HEADING_TAGS:
        return set()
    words = {tag} & BOILERPLATE_TAGS
    for key in attributes.keys() & {"class", "id", "role", "aria-label"}:
        # These attributes repeat a caption, so "side effects" or "cookie recipes" must not be flagged as boilerplate.
        is_caption = key == "aria-label" or (
            key == "id" and tag == "section" and in_article
        )
        for name in [attributes[key]] if is_caption else attributes[key].split():
            if (tokens := _tokenize_name(name)) - LAYOUT_WORDS <= _BOILERPLATE_MARKERS:
                words |= tokens
            elif not (is_caption or _STATE_CLASS.search(name)):
                words |= tokens & BOILERPLATE_WORDS
    # An article's header contains its headline, so it is not boilerplate.
    if in_article or words & ARTICLE_WORDS:
        words.discard("header")
    return words & _BOILERPLATE_MARKERS


def _tokenize_name(name: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD.findall(name)))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_HIDING_STYLE.search(attributes["style"]))
    )
