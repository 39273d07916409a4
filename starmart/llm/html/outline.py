"""Parses possibly malformed HTML into a tree of block elements with text runs as leaves."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

from starmart.llm.random_fields import NO_PARENT

TEXT, ROOT = "#text", "#root"

# Common keywords in class names, ids and ARIA roles, grouped by the element purpose they suggest.
HINTS = {
    "content": "article articlebody body content entry hentry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip toolbar",
    "edge": "banner bottom colophon contentinfo copyright foot footer head header legal logo masthead top topbar",
    "side": "aside complementary rail side sidebar widget widgets",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notices overlay paywall popup",
    "comment": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "extra": "login newsletter popular recommended related search share sharing signup social subscribe tags teaser",
}
_HINT_OF_WORD = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}
CONTENT_HINT = _HINT_OF_WORD["content"]
LAYOUT_HINTS = (
    _HINT_OF_WORD["menu"] | _HINT_OF_WORD["header"] | _HINT_OF_WORD["sidebar"]
)
BOILERPLATE_HINTS = (1 << len(HINTS)) - 1 - CONTENT_HINT

# Tag names grouped by their category in the HTML standard.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rb rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NOT_RENDERED = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT = "script|style|title|textarea|noscript|noframes|noembed|iframe"
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements it implicitly closes. Any other block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_RAW_TEXT})(?=[\s/>]) (?: [^>]*+(?<=/)> | .*?(?:</\1[^>]*+>?|\Z) )
            | (/?)([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >?
            | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*(?:=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as "has-sidebar" or "tag-cookies" describe a state or a topic, not the element's purpose.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|category|tag)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Outline:
    """Parsed nodes of a batch of pages, indexed consecutively in page order. Each attribute has one entry per node.

    Text leaves have the tag ``TEXT``, and their text has character references decoded and whitespace
    collapsed. Inline markup does not split a text run. Content a browser would not render is omitted.
    """

    def __init__(self, pages: Iterable[str]):
        nodes: list[tuple] = []
        for page in pages:
            _PageParser(nodes).read(page)
        self.tags, self.texts, *int_columns = zip(*nodes) if nodes else [()] * 6
        self.parent, self.depth, self.hints, self.link_chars = (
            np.array(column, np.int64) for column in int_columns
        )
        self.chars = np.fromiter(map(len, self.texts), np.int64)
        self.page = np.cumsum(self.depth == 0) - 1


class _PageParser:
    """Parses one page, appending ``(tag, text, parent, depth, hints, link_chars)`` tuples to ``nodes``."""

    def __init__(self, nodes: list[tuple]):
        self._nodes = nodes
        # Stack of open elements as (tag, node_id, is_visible).
        self._open = [(ROOT, len(nodes), True)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        # Stack depth at the start of the current link, or 0 outside a link. An unclosed link ends with its parent.
        self._link_depth = 0
        nodes.append((ROOT, "", NO_PARENT, 0, 0, 0))

    def read(self, page: str) -> None:
        position = 0
        for match in _MARKUP.finditer(page):
            if match.start() > position:
                self._add_text(page[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(page[position:])
        self._end_run()

    def _add_text(self, text: str) -> None:
        if self._open[-1][2]:
            self._run.append(html.unescape(text))
            if self._link_depth:
                self._link_chars += len(self._run[-1])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self._add_text(" ")
            return
        hints, is_hidden = _parse_attributes(attributes)
        if tag == "a":
            self._link_depth = len(self._open)
        while (
            tag not in _INLINE
            and tag not in _NOT_RENDERED
            and self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",))
        ):
            self._end(self._open[-1][0])
        if is_hidden or tag in _NOT_RENDERED or not self._open[-1][2]:
            if not attributes.endswith("/"):
                self._push(tag, self._open[-1][1], False)
        elif tag not in _INLINE or hints & BOILERPLATE_HINTS:
            self._end_run()
            self._push(tag, self._add_node(tag, "", hints, 0), True)

    def _end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1][2]:
                self._end_run()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
        if tag == "a" or len(self._open) < self._link_depth:
            self._link_depth = 0

    def _push(self, tag: str, node_id: int, is_visible: bool) -> None:
        self._open.append((tag, node_id, is_visible))
        self._open_tags[tag] += 1

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add_node(TEXT, text, 0, min(self._link_chars, len(text)))
            self._run, self._link_chars = [], 0

    def _add_node(self, tag: str, text: str, hints: int, link_chars: int) -> int:
        parent = self._open[-1][1]
        self._nodes.append(
            (tag, text, parent, self._nodes[parent][3] + 1, hints, link_chars)
        )
        return len(self._nodes) - 1


@lru_cache(maxsize=512)
def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the element's hint bitmask and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    hint_text = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = _NAME_PART.findall(_MODIFIER.sub("", hint_text))
    hints = sum({_HINT_OF_WORD.get(word.lower(), 0) for word in words})
    return hints, "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
