"""Tokenizes a web page into its block elements and the text blocks they contain.

A token's role is its path from the root, so the same text in a menu and in an article yields two
different tokens. Malformed paragraphs and lists are parsed the way a browser would parse them.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag names, grouped by how they affect text extraction.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {*"html body main article section div center table tbody tr td".split()}
_BOILERPLATE_TAGS = {*"nav header footer aside form menu dialog".split()}
_BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | _BOILERPLATE_TAGS
    | {
        *"p pre blockquote ul ol li dl dt dd figure figcaption address details summary".split(),
        *"caption thead tfoot th fieldset hgroup".split(),
    }
)
_IGNORED_TAGS = {
    *"script style title template noscript svg iframe object button select textarea".split()
}
_VOID_TAGS = {*"area base br col embed hr img input link meta source track wbr".split()}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(?:nav|navbar|navigation|menu|breadcrumb|pagination|masthead|banner|footer|contentinfo"
    r"|sidebar|complementary|related|ad|advert|advertisement|sponsor|sponsored|promo|cookie|consent"
    r"|notice|popup|modal|newsletter|subscribe|share|social|comment|reply|replies)s?(?![a-z])"
)
_NEVER_BOILERPLATE_TAGS = {"html", "body", "main"}

# Deeper elements reuse the path of their ancestor at this depth. Browsers also flatten deep trees.
_MAX_PATH_DEPTH = 64


class Token(NamedTuple):
    """The `nth` occurrence on a page of an element, or of a `text` block inside it.

    `prose` is its character count, including descendants but excluding links and boilerplate.
    """

    path: str
    text: str | None
    nth: int
    prose: int
    is_furniture: bool


def read_tokens(html: str) -> list[Token]:
    """Return a page's tokens in order, decoding character references and collapsing whitespace."""
    tokenizer = _HtmlTokenizer()
    tokenizer.feed(html)
    tokenizer.close()
    return tokenizer.tokens


@dataclass(slots=True)
class _Element:
    tag: str
    path: str
    is_furniture: bool = False
    is_unread: bool = False
    place: int = 0
    prose: int = 0
    children: dict[str, int] = field(default_factory=dict)


class _HtmlTokenizer(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tokens: list[Token] = []
        self._stack = [_Element("", "")]
        self._blocks = [self._stack[0]]
        self._open: Counter[str] = Counter()
        self._seen: dict[tuple[str, str | None], int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        if tag in _BLOCK_TAGS:
            self._end_text()
            while (
                open_tag := self._blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)

        parent, attributes = self._stack[-1], dict(attrs)
        element = _Element(tag, parent.path, parent.is_furniture)
        element.is_unread = (
            parent.is_unread or tag in _IGNORED_TAGS or "hidden" in attributes
        )
        is_boilerplate = (
            bool(attributes)
            and tag not in _NEVER_BOILERPLATE_TAGS
            and _has_boilerplate_name(attributes)
        )
        if tag in _BLOCK_TAGS:
            if len(self._blocks) <= _MAX_PATH_DEPTH:
                element.path += "/" + _path_segment(tag, attributes, parent)
            inside_boilerplate = parent.is_furniture and not self._starts_content(tag)
            element.is_furniture = (
                is_boilerplate or inside_boilerplate or tag in _BOILERPLATE_TAGS
            )
            element.place = len(self.tokens)
            self._blocks.append(element)
            if element.path != parent.path:
                self._add(element, None, 0)
        else:
            element.is_unread |= is_boilerplate
        self._stack.append(element)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
        elif tag == "br":
            self._pieces.append(" ")
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._end_element()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unread:
            self._pieces.append(data)
            self._link_chars += len(data) if self._open["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, since some Python versions would otherwise raise."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while len(self._stack) > 1:
            self._end_element()
        self._end_text()

    def _end_element(self) -> None:
        if self._stack[-1] is self._blocks[-1]:
            self._end_text()
            block = self._blocks.pop()
            if block.prose and block.path != self._blocks[-1].path:
                self.tokens[block.place] = self.tokens[block.place]._replace(
                    prose=block.prose
                )
            self._blocks[-1].prose += block.prose
        self._open[self._stack.pop().tag] -= 1

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = self._blocks[-1]
            content_chars = (
                0 if block.is_furniture else max(len(text) - self._link_chars, 0)
            )
            block.prose += content_chars
            self._add(block, text, content_chars)
        self._pieces, self._link_chars = [], 0

    def _starts_content(self, tag: str) -> bool:
        """Return whether `tag` starts content even inside a boilerplate element.

        `main` can be nested in any element, and an article's title can be nested in its header.
        """
        in_article_header = [block.tag for block in self._blocks[-2:]] == [
            "article",
            "header",
        ]
        return tag == "main" or (
            tag in HEADINGS and in_article_header and not self._blocks[-2].is_furniture
        )

    def _add(self, block: _Element, text: str | None, content_chars: int) -> None:
        occurrence = self._seen[block.path, text] = (
            self._seen.get((block.path, text), 0) + 1
        )
        self.tokens.append(
            Token(block.path, text, occurrence, content_chars, block.is_furniture)
        )


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    return bool(_BOILERPLATE_NAME_PATTERN.search(names.lower()))


def _path_segment(tag: str, attributes: dict[str, str | None], parent: _Element) -> str:
    """Qualify a tag by its first class or its id, or by position for an unnamed `div` or `td`."""
    names = (attributes.get("class") or attributes.get("id") or "").split()
    if names and tag not in ("html", "body"):
        return f"{tag}.{re.sub(r'[-_][0-9]+|[0-9]{2,}|/', '', names[0])[:40]}"
    if tag in ("div", "td"):
        parent.children[tag] = parent.children.get(tag, 0) + 1
        return f"{tag}.{parent.children[tag]}"
    return tag
