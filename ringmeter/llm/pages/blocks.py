"""Parse HTML into text blocks within a tree of block elements. Malformed markup is parsed on a best-effort basis."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_PAGE_TAGS = {"html", "head", "body"}
# Maps a start tag to the open elements it implicitly closes.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply responses search "
    "share sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-social" describe an element's context or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. The counts and ``has_`` flags include all descendants; ``is_furniture`` marks boilerplate."""

    parent: "Element | None"
    tag: str
    label: str = ""
    is_furniture: bool = False
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    has_headline: bool = False
    has_main: bool = False


class Block(NamedTuple):
    """A run of whitespace-normalised text directly inside an element, with its number of link text characters."""

    element: Element
    text: str
    linked: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_unread: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element(None, "body")]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("body", self.elements[0], False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _PAGE_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].is_unread:
                self._break_line(tag)
            return
        label, has_boilerplate_attr, is_hidden = (
            _parse_attributes(dict(attrs)) if attrs else ("", False, False)
        )
        if tag in _BLOCK_TAGS:
            self._open_block(tag, label, has_boilerplate_attr, is_hidden)
        elif (
            has_boilerplate_attr
            or is_hidden
            or tag in _SKIPPED_TAGS
            or self._open_tags.get(tag)
        ):
            # Track inline elements only when their text is skipped, since pages often leave them unclosed.
            self._push(tag, self._stack[-1].element, True)
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in _BLOCK_TAGS and not self._stack[-1].is_unread:
            self.end_block()
        if self._open_tags.get(tag):
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unread:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._in_link else 0
            self._after_break = self._after_break and data.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._stack[-1].element, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked, self._after_break = [], 0, False

    def _break_line(self, tag: str) -> None:
        """Treat a single ``<br>`` as a space. Two consecutive ``<br>`` tags or an ``<hr>`` end the block."""
        if tag == "hr" or self._after_break:
            self.end_block()
        else:
            self._pieces.append(" ")
            self._after_break = True

    def _open_block(
        self, tag: str, label: str, has_boilerplate_attr: bool, is_hidden: bool
    ) -> None:
        while (
            (top := self._stack[-1].tag) == "p"
            or top in HEADINGS
            or top in _IMPLICIT_CLOSE_RULES.get(tag, ())
        ):
            self._pop()
        if not self._stack[-1].is_unread:
            self.end_block()
        # A header inside an article holds the headline; any other header is site boilerplate.
        is_header = tag == "header" or "header" in label
        in_article = self._open_tags.get("article") or self._open_tags.get("main")
        is_boilerplate = has_boilerplate_attr or (
            not in_article if is_header else tag in _BOILERPLATE_TAGS
        )
        self.elements.append(
            Element(self._stack[-1].element, tag, label, is_boilerplate)
        )
        self._push(tag, self.elements[-1], is_hidden)

    def _push(self, tag: str, element: Element, is_skipped: bool) -> None:
        self._stack.append(
            _OpenElement(tag, element, is_skipped or self._stack[-1].is_unread)
        )
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._stack[-1].tag
        if tag in _BLOCK_TAGS and not self._stack[-2].is_unread:
            self.end_block()
            self._in_link = False
        self._open_tags[tag] -= 1
        return self._stack.pop().tag


def _parse_attributes(attributes: dict[str, str | None]) -> tuple[str, bool, bool]:
    """Return an element's tag path label, whether its attributes mark it as boilerplate, and whether it is hidden."""
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    attr_values = [
        value for key in ("class", "id", "role") if (value := attributes.get(key))
    ]
    if not attr_values:
        return "", False, is_hidden
    words = _WORD_PATTERN.findall(
        _MODIFIER_CLASS_PATTERN.sub("", " ".join(attr_values))
    )
    return (
        attr_values[0].lower(),
        not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words)),
        is_hidden,
    )


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its block elements (parents first) and its visible text blocks in document order."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown section types.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()

    for element, text, link_chars in parser.blocks:
        element.blocks += 1
        element.characters += len(text)
        element.linked += link_chars
    for element in reversed(parser.elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.characters += element.characters
        element.parent.linked += element.linked
        element.parent.has_headline |= element.has_headline or element.tag == "h1"
        element.parent.has_main |= element.has_main or element.tag == "main"
    return parser.elements, parser.blocks
