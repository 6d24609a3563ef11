"""Extract one line of text per HTML block, annotated with metadata from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Page zones for a line. A FRAME, such as a form, is boilerplate but may contain the article.
ASIDE, FRAME, PAGE, MAIN, ARTICLE = range(5)

# Tag names grouped by layout and content type.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd "
    "label mark nobr picture q rp rt ruby s samp select small source span strike strong sub sup "
    "svg time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_IMPLICITLY_CLOSED_TAGS = set("dd dt li option td th tr".split())
_ZONE_OF_TAG = {
    **dict.fromkeys(
        "aside button dialog footer menu nav select svg template".split(), ASIDE
    ),
    **dict.fromkeys(("form", "header"), FRAME),
    "main": MAIN,
    "article": ARTICLE,
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_ZONE_OF_WORD = {
    **dict.fromkeys(
        "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary "
        "consent contentinfo cookie cookies footer modal newsletter notice popup promo related "
        "replies share social sponsor sponsored".split(),
        ASIDE,
    ),
    **dict.fromkeys(
        "banner header masthead menu nav navbar navigation sidebar".split(), FRAME
    ),
}

_TOKEN = re.compile(
    r"""([^<]+ | <(?![a-z!?/]))
      | <!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|iframe|noscript)(?=[\s/>]).*?(?:</\2(?=[\s/>])[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]++ | =\s*+(?:"[^"]*+" | '[^']*+')?)*+)>?
      | <[^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Class names that describe a page's state or topic, as in ``has-sidebar`` or ``tag-cookies``.
_DESCRIPTIVE = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
# Python rejects integer strings with thousands of digits; valid code points need at most seven.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    text: str
    zone: int
    is_prose: bool
    is_link: bool


class _Element(NamedTuple):
    tag: str
    zone: int
    is_prose: bool


def extract_lines(html: str) -> list[Line]:
    """Extract all visible text from a page in linear time, tolerating malformed HTML."""
    parser = _PageParser()
    for text, _, closing, tag, attributes in map(
        re.Match.groups, _TOKEN.finditer(html)
    ):
        if text:
            parser.add(text)
        elif closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes.lower())
    parser.end_line()
    return parser.lines


class _PageParser:
    """Track the stack of open elements and accumulate the parsed lines."""

    def __init__(self):
        self.lines: list[Line] = []
        self._open = [_Element("", PAGE, False)]
        self._n_open = Counter()
        self._parts = []
        self._holder = None
        self._has_plain_words = False

    def add(self, text: str) -> None:
        element = self._open[-1]
        # Skip inline boilerplate, such as an ad or button, without splitting the line.
        if element.zone < PAGE and element.is_prose and not self._is_block(element.tag):
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self._parts.append(text)
        self._holder = element
        if not self._n_open["a"] and not self._has_plain_words:
            self._has_plain_words = any(map(str.isalnum, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add(" ")
        elif self._is_block(tag):
            self.close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
                self.close(tag)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            parent = self._open[-1]
            zone = _classify_zone(parent.zone, tag, attributes)
            is_prose = parent.is_prose or tag in _PROSE_TAGS and zone >= PAGE
            self._open.append(_Element(tag, zone, is_prose))
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if self._is_block(tag):
            self.end_line()
        while self._n_open[tag]:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                _, zone, is_prose = self._holder
                self.lines.append(Line(text, zone, is_prose, not self._has_plain_words))
            self._parts, self._has_plain_words = [], False

    def _is_block(self, tag: str) -> bool:
        return tag not in _INLINE_TAGS and not self._n_open["svg"]


def _classify_zone(parent_zone: int, tag: str, attributes: str) -> int:
    if (
        parent_zone == ASIDE
        or tag in ("html", "body")
        or (tag == "header" and parent_zone == ARTICLE)
    ):
        return parent_zone
    zone = _ZONE_OF_TAG.get(tag, parent_zone)
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        if name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            return ASIDE
        if name == "role" and value.strip("\"'") in ("main", "article"):
            zone = _ZONE_OF_TAG[value.strip("\"'")]
        elif name in ("class", "role") or (name == "id" and tag not in _PROSE_TAGS):
            words = re.findall("[a-z]+", _DESCRIPTIVE.sub("", value))
            hints = (
                w
                for w in words
                if w in _ZONE_OF_WORD and (w, parent_zone) != ("header", ARTICLE)
            )
            zone = min([zone, *map(_ZONE_OF_WORD.get, hints)])
    return zone
