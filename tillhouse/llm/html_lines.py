"""Parse a web page into text lines and classify each line by its markup. Malformed input never raises an error."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Line kinds: boilerplate, unclassified text, and paragraphs inside an element marked up as the article.
FURNITURE, UNMARKED, PROSE = range(3)

# HTML tags grouped by their role in text extraction.
PARAGRAPH_TAGS = {
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "li",
    "dt",
    "dd",
    "td",
    "th",
    "blockquote",
    "pre",
    "figcaption",
}
BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside", "form", "dialog"}
CONTAINER_TAGS = {
    "html",
    "body",
    "main",
    "article",
    "section",
    "div",
    "center",
    "address",
    "figure",
    "details",
    "summary",
}
LIST_AND_TABLE_TAGS = {
    "ul",
    "ol",
    "dl",
    "table",
    "caption",
    "thead",
    "tbody",
    "tfoot",
    "tr",
}
BLOCK_TAGS = PARAGRAPH_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS | LIST_AND_TABLE_TAGS
CONTENT_BOX_TAGS = {"div", "td"}
CONTROL_TAGS = {
    "button",
    "select",
    "label",
    "svg",
    "template",
    "object",
    "canvas",
    "audio",
    "video",
}
VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "noscript", "iframe")
SIBLING_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Keywords in a class, id or role that identify menus, headers, footers, sidebars, notices, adverts and comments.
BOILERPLATE_NAMES = {
    *("nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination"),
    *("header", "masthead", "banner", "footer", "contentinfo", "copyright"),
    *("sidebar", "aside", "complementary", "related", "share", "social"),
    *(
        "notice",
        "alert",
        "cookie",
        "cookies",
        "consent",
        "newsletter",
        "subscribe",
        "popup",
        "modal",
    ),
    *(
        "ad",
        "ads",
        "advert",
        "adverts",
        "advertisement",
        "promo",
        "sponsor",
        "sponsored",
    ),
    *("comment", "comments", "reply", "replies"),
}
# Classes with these prefixes describe the page or its topic, not the element's purpose.
MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)
        |(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
        |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_LANDMARKS = {"main": 1, "article": 2, "articlebody": 2}


class ParsedPage(NamedTuple):
    """A page's (text, kind) lines, plus a (headline line number, line range) pair per container around an ``h1``."""

    lines: list[tuple[str, int]]
    headed_boxes: list[tuple[int, range]]


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block: str = ""
    landmark: int = 0
    is_furniture: bool = False
    is_link: bool = False
    first_line: int = 0


def parse_page(page: bytes) -> ParsedPage:
    """Return the page's non-empty text blocks in document order and its headline containers, innermost first.

    Character references are decoded and whitespace is collapsed. A ``br`` also ends a line. If an ``article`` element
    contains text, or failing that a ``main`` element does, everything outside those elements is boilerplate. In that
    case the markup already identifies the main content, so no containers are returned.
    """
    source = page.decode("utf-8-sig", errors="replace")
    parser = _PageParser()
    position = 0
    for markup in _MARKUP_PATTERN.finditer(source):
        if markup.start() > position:
            parser.text(source[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes.lower())
    parser.text(source[position:])
    parser.end_line()
    max_landmark = max(
        (landmark for _, kind, landmark in parser.lines if kind != FURNITURE), default=0
    )
    lines = [
        (text, kind if landmark == max_landmark else FURNITURE)
        for text, kind, landmark in parser.lines
    ]
    return ParsedPage(lines, [] if max_landmark else parser.headed_boxes)


class _PageParser:
    """Tracks element nesting and collects text lines, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        self.lines: list[tuple[str, int, int]] = []
        self.headed_boxes: list[tuple[int, range]] = []
        self._headline = -1
        self._stack = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[tuple[str, _Element]] = []

    def text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))
        self._parts.append((text, self._stack[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.end_line()
        while tag in BLOCK_TAGS and (
            self._stack[-1].block == "p"
            or self._stack[-1].block in SIBLING_TAGS.get(tag, ())
        ):
            self.close(self._stack[-1].block)
        if tag not in VOID and not (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            self._stack.append(
                _create_child_element(self._stack[-1], tag, attributes, len(self.lines))
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        while self._open_tags[tag] and (
            tag in BLOCK_TAGS
            or tag in CONTROL_TAGS
            or self._stack[-1].tag not in BLOCK_TAGS
        ):
            closed = self._stack.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in CONTENT_BOX_TAGS and closed.first_line <= self._headline:
                self.headed_boxes.append(
                    (self._headline, range(closed.first_line, len(self.lines)))
                )
            if closed.tag == tag:
                break

    def end_line(self) -> None:
        """Flush the current line, dropping inline boilerplate and treating a line with high link density as a menu."""
        parts, self._parts = self._parts, []
        content = [
            (text, element) for text, element in parts if not element.is_furniture
        ]
        line = " ".join("".join(text for text, _ in content or parts).split())
        if not line:
            return
        element = (content or parts)[-1][1]
        is_prose = element.landmark > 0 and element.block in PARAGRAPH_TAGS
        link_chars = sum(
            len(text.strip()) for text, parent in content if parent.is_link
        )
        is_menu = 3 * link_chars > 2 * len(line) and (
            element.block == "li" or not is_prose
        )
        kind = FURNITURE if is_menu or not content else PROSE if is_prose else UNMARKED
        if element.block == "h1" and kind != FURNITURE:
            self._headline = len(self.lines)
        self.lines.append((line, kind, element.landmark))


def _create_child_element(
    parent: _Element, tag: str, attributes: str, first_line: int
) -> _Element:
    values = (
        {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )
    landmark = _LANDMARKS.get(tag) or _LANDMARKS.get(
        values.get("role") or values.get("itemprop"), 0
    )
    markers = (
        _find_boilerplate_markers(values)
        if values and tag not in ("html", "body", "main")
        else set()
    )
    if tag in BOILERPLATE_TAGS or tag in CONTROL_TAGS:
        markers.add(tag)
    if parent.landmark == _LANDMARKS["article"]:
        markers.discard("header")
    return _Element(
        tag,
        tag if tag in BLOCK_TAGS else parent.block,
        max(landmark, parent.landmark),
        bool(markers) or (parent.is_furniture and landmark != _LANDMARKS["main"]),
        parent.is_link or (tag == "a" and "href" in values),
        first_line,
    )


def _find_boilerplate_markers(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    words = {
        word
        for name in names
        if not name.startswith(MODIFIER_PREFIXES)
        for word in re.findall("[a-z]+", name)
    }
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    return words & BOILERPLATE_NAMES | ({"hidden"} if is_hidden else set())
