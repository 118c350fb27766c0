"""Parse HTML into a tree of block-level elements and text blocks. Inline markup is flattened into the text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FRAME_TAGS = frozenset("body head html".split())
# Open elements that each start tag implicitly closes, in addition to an open `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class/id/role keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disclaimer disqus foot footer gdpr login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTAINER_TAGS = ("article", "div", "form", "main", "section", "table")
_LEAD_TAGS = frozenset("article h1 main".split())
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    rf"|<(iframe|noscript|script|style|svg|template|textarea|title)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Generic containers are unwrapped when they exceed these distances from both the root and their deepest descendant.
_OUTER_LEVELS, _INNER_LEVELS = 64, 32


class Block(NamedTuple):
    """A text block. `number` is its position in the page, and `links` is true if it is mostly link text."""

    number: int
    text: str
    links: bool


@dataclass(slots=True)
class Element:
    """A node in the parsed page.

    `name` combines the tag with the words in its class, id and role. `furniture` flags likely boilerplate.
    `leads` flags the first non-boilerplate `article`, `h1` and `main` elements and their ancestors.
    """

    tag: str
    name: str
    furniture: bool = False
    leads: bool = False
    chars: int = 0
    height: int = 0
    children: list[Element | Block] = field(default_factory=list)

    def is_furniture_of(self, root: Element) -> bool:
        # A container such as `content-sidebar-wrap` matches a boilerplate keyword but wraps the main content.
        wraps_content = (
            self.leads and 2 * self.chars > root.chars and self.tag in _CONTAINER_TAGS
        )
        return self.furniture and not (wraps_content and "comment" not in self.name)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, names: str, in_article: bool) -> tuple[str, bool]:
    tokens = re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower().split()
    words = set(
        re.findall(
            "[a-z]+",
            " ".join(
                token for token in tokens if not token.startswith(_MODIFIER_PREFIXES)
            ),
        )
    )
    is_page_header = (
        "header" in (tag, *words) and not in_article and not words & _ARTICLE_WORDS
    )
    return ".".join(
        [tag, *sorted(words)]
    ), is_page_header or tag in _BOILERPLATE_TAGS or bool(words & _BOILERPLATE_WORDS)


def _build_element(tag: str, attributes: str, in_article: bool) -> Element:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    tag = "main" if values.get("role") == "main" else tag
    name, is_boilerplate = _classify_element(
        tag,
        " ".join(values.get(key, "") for key in ("class", "id", "role")),
        in_article,
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return Element(tag, name, is_boilerplate or is_hidden)


class _PageParser:
    def __init__(self):
        self.root = Element("", "")
        self._stack: list[tuple[str, Element]] = [("", self.root)]
        self._open: Counter[str] = Counter()
        self._seen: set[str] = set()
        self._parts: list[str] = []
        self._blocks = self._link_chars = 0
        self._in_link = False

    def text(self, source: str) -> None:
        # Truncate numeric character references: Python rejects integers with thousands of digits,
        # and a valid code point has at most seven.
        if "&#" in source:
            source = re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", source)
        self._parts.append(unescape(source))
        self._link_chars += self._in_link * len(self._parts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _FRAME_TAGS:
            self._parts.append(" " * (tag in ("br", "hr")))
            return
        self._in_link |= tag == "a" and "href" in attributes.lower()
        element = _build_element(
            tag, attributes, bool(self._open["article"] or self._open["main"])
        )
        if tag in BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self._stack[-1][0]
            ) == "p" or current_tag in tags_to_close:
                self._pop()
        elif not element.furniture or self._open["pre"] or attributes.endswith("/"):
            if self._open[tag]:
                self._push(tag, self._stack[-1][1])
            return
        self._end_block()
        if (
            element.tag in _LEAD_TAGS
            and element.tag not in self._seen
            and not element.furniture
        ):
            self._seen.add(element.tag)
            element.leads = True
        self._stack[-1][1].children.append(element)
        self._push(tag, element)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def close(self) -> Element:
        while len(self._stack) > 1:
            self._pop()
        self._end_block()
        return self.root

    def _push(self, tag: str, element: Element) -> None:
        self._stack.append((tag, element))
        self._open[tag] += 1

    def _pop(self) -> str:
        (_, parent), (tag, element) = self._stack[-2:]
        if element is not parent:
            self._end_block()
            parent.chars += element.chars
            parent.leads |= element.leads
            parent.height = max(parent.height, element.height + 1)
        self._stack.pop()
        self._open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._stack[-1][1]
            element.children.append(
                Block(self._blocks, text, 2 * self._link_chars > len(text))
            )
            element.chars += len(text)
            self._blocks += 1
        self._parts, self._link_chars = [], 0


def _flatten(root: Element) -> Element:
    """Unwrap generic containers in the middle of very deep trees so traversals stay within the recursion limit."""
    stack = (
        [(root, 0, _LEAD_TAGS)] if root.height > _OUTER_LEVELS + _INNER_LEVELS else []
    )
    while stack:
        parent, depth, tags_to_keep = stack.pop()
        children, parent.children = parent.children[::-1], []
        while children:
            child = children.pop()
            if (
                isinstance(child, Block)
                or child.height < _INNER_LEVELS
                or child.is_furniture_of(root)
            ):
                parent.children.append(child)
            elif depth < _OUTER_LEVELS or child.tag in tags_to_keep:
                parent.children.append(child)
                stack.append(
                    (
                        child,
                        depth + 1,
                        (
                            tags_to_keep
                            if depth < _OUTER_LEVELS
                            else tags_to_keep - {child.tag}
                        ),
                    )
                )
            else:
                children += reversed(child.children)
    return root


def parse_blocks(html: str) -> Element:
    """Parse possibly malformed HTML into a tree of elements and text blocks.

    Unclosed tags are closed with their parent, and unmatched end tags are ignored. Scripts, styles, comments
    and the title are dropped. Boilerplate, hidden elements, `article`, `main` and `h1` are recognized at any depth.
    """
    parser, offset = _PageParser(), 0
    for token in _MARKUP.finditer(
        html := html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    ):
        if token.start() > offset:
            parser.text(html[offset : token.start()])
        offset = token.end()
        _, closing_slash, tag, attributes = token.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[offset:])
    return _flatten(parser.close())
