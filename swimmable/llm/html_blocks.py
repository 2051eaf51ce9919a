"""Split an HTML page into blocks of visible text, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags grouped by how they render: block-level, void, or not as body text.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search"
    " section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a <p>.
_ENDED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Semantic tags and ARIA roles that mark the boilerplate around an article.
_LANDMARKS = frozenset(
    "alert alertdialog aside banner complementary contentinfo dialog footer form header menu"
    " menubar nav navigation search toolbar".split()
)
# Class and id tokens that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner"
    " breadcrumb breadcrumbs byline comment commentlist comments complementary consent contentinfo"
    " cookie cookies copyright dialog disclaimer discussion disqus foot footer form gdpr header"
    " login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager"
    " pagination popup promo promotion rail recommended related replies reply respond search share"
    " sharing side sidebar signup social sponsor sponsored submenu subnav subscribe toolbar topbar"
    " topnav widget".split()
)
# Boilerplate tokens that are also common words and could instead describe a section's topic.
_AMBIGUOUS_NAMES = frozenset(
    "advertising alert complementary consent copyright dialog discussion foot form notice promotion"
    " rail recommended related respond search sharing side social".split()
)
# Tokens that indicate the article itself.
_ARTICLE_NAMES = frozenset("article entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe an element but not its role.
_MODIFIER_CLASS = re.compile(r"\b(has|with|without|no|tag|category)[-_]\S*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# int() rejects strings with thousands of digits, and eight digits already exceed the Unicode range.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element, with three flags that suggest boilerplate such as a menu or an ad."""

    tag: str
    parent: Element | None = field(default=None, repr=False)
    depth: int = 0
    classes: str = ""
    in_article: bool = False
    has_id: bool = False
    landmark: bool = False
    plainly_named: bool = False
    vaguely_named: bool = False


class Block(NamedTuple):
    """A run of text between two block boundaries, with whitespace collapsed."""

    text: str
    link_share: float
    element: Element


class _OpenTag(NamedTuple):
    """An open tag, its nearest block-level element, and whether its text is hidden or in a link."""

    tag: str
    element: Element
    unseen: bool
    linked: bool


def split_blocks(html: str) -> tuple[str, list[Block], list[Element]]:
    """Return a page's title, plus its text blocks and elements (root first) in document order."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.title, parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("html")]
        self._stack = [_OpenTag("", self.elements[0], unseen=False, linked=False)]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._n_linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while (
                open_tag := self._stack[-1].element.tag
            ) == "p" or open_tag in _ENDED_BY.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        _, element, hidden, in_link = self._stack[-1]
        if is_block:
            element = self._add_element(tag, attributes, element)
        hidden = hidden or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        self._stack.append(
            _OpenTag(tag, element, hidden, in_link or "href" in attributes)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if (closed_tag := self._stack[-1].tag) in _BLOCK_TAGS:
                self.end_block()
            self._stack.pop()
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.unseen:
            self._texts.append(data)
            self._n_linked += len(" ".join(data.split())) if current.linked else 0
        elif current.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, start: int) -> int:
        """Skip ``<![ ... >`` as browsers do; the inherited method raises on most such markup."""
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            link_density = min(self._n_linked / len(text), 1.0)
            self.blocks.append(Block(text, link_density, self._stack[-1].element))
        self._texts, self._n_linked = [], 0

    def _add_element(self, tag: str, attributes: dict, parent: Element) -> Element:
        tokens = _name_tokens(tag, attributes)
        if tag in ("div", "section") and attributes.get("role") in ("article", "main"):
            tag = attributes["role"]
        in_article = parent.in_article or tag == "main" or bool(tokens & _ARTICLE_NAMES)
        # A header inside an article contains the headline, so it is not boilerplate.
        boilerplate = _BOILERPLATE_NAMES & (
            tokens - {"header"} if in_article else tokens
        )
        landmarks = _LANDMARKS & boilerplate & {tag, attributes.get("role")}
        flags = map(
            bool,
            (
                landmarks,
                boilerplate - landmarks - _AMBIGUOUS_NAMES,
                boilerplate & _AMBIGUOUS_NAMES - landmarks,
            ),
        )
        base_fields = (attributes.get("class", ""), in_article, "id" in attributes)
        self.elements.append(
            Element(tag, parent, parent.depth + 1, *base_fields, *flags)
        )
        return self.elements[-1]


def _name_tokens(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the lowercase tokens in an element's tag, role, id and classes."""
    if not attributes and "-" not in tag:
        return {tag}
    # Ignore heading ids, which are usually generated from the heading text.
    element_id = "" if tag in HEADINGS else attributes.get("id", "")
    names = " ".join(
        [
            tag,
            attributes.get("role", ""),
            element_id,
            _MODIFIER_CLASS.sub("", attributes.get("class", "")),
        ]
    )
    return {token.lower() for token in _NAME_PART.findall(names)}


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
