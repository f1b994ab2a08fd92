"""Lenient HTML parser that splits a page into visible text blocks and tracks their positions in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import chain, takewhile
from typing import NamedTuple

# Element categories, based on the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
)
_NON_PROSE_TAGS = frozenset(
    "template svg canvas object audio video select datalist button".split()
)

# The open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags and class/id/role keywords that commonly mark main content or boilerplate.
_MAIN_TAGS = frozenset("article main".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header label menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | {"comment", "comments"}
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "recommended related replies reply respond share sharing sidebar signup subscribe tags teaser toolbar topbar "
    "widget".split()
)

# Generic layout words, skipped when finding a name's head noun: "related-links" resolves to "related".
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form inner item items left links list main "
    "panel posts primary right section stories text top wrap wrapper".split()
)

# Elements whose id is usually a slug of their title, so it may contain any word.
_HEADING_AND_SECTION_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())

# Ambiguous words that mark article content as often as boilerplate.
_WEAK_BOILERPLATE_WORDS = frozenset("alert discussion foot legal side social".split())

# Words after a qualifier are modifiers: a class such as "has-sidebar" does not make its element a sidebar.
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HINT_ATTRIBUTE_PATTERN = re.compile(
    "class|hidden|id|itemprop|role|style", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class ElementHints(NamedTuple):
    """Classification hints derived from an element's own tag and attributes.

    ``article`` implies ``main``, and ``header`` implies ``furniture`` (boilerplate). ``may_wrap`` flags boilerplate
    that could wrap the whole page: a form, or an element such as ``sidebar-right`` whose names use a boilerplate
    keyword only as a modifier.
    """

    article: bool = False
    main: bool = False
    header: bool = False
    furniture: bool = False
    may_wrap: bool = False
    doubtful: bool = False
    inline: bool = False
    hidden: bool = False


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element, with references to its nearest ancestor-or-self hinted as ``main``, ``article``, etc."""

    tag: str
    attributes: str = ""
    hints: ElementHints = ElementHints()
    parent: "Element | None" = None
    depth: int = 0
    in_link: bool = False
    hidden: bool = False
    main: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None
    doubtful: "Element | None" = None
    holds_main: bool = False

    @property
    def in_furniture(self) -> bool:
        """Whether the element is inside boilerplate, such as a menu or notice, that does not wrap the main content."""
        return self.furniture is not None and not self.furniture.holds_main

    @property
    def in_doubt(self) -> bool:
        """Whether the element is inside an ambiguously named container that does not wrap the main content."""
        return self.doubtful is not None and not self.doubtful.holds_main

    def mark_as_content(self) -> None:
        """Mark this element and its ancestors as containing main content, regardless of their hints."""
        element = self
        while element and not element.holds_main:
            element.holds_main, element = True, element.parent


class TextBlock(NamedTuple):
    """A run of text between block-level tags, with its link character count and containing element."""

    text: str
    link_chars: int
    element: Element


def read_blocks(html: str) -> list[TextBlock]:
    """Parse a page into text blocks in document order, decoding character references and collapsing whitespace."""
    state, pos = _ParserState(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        state.add_text(html[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            state.add_text(" ")
        elif closing:
            state.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            )
        else:
            state.open(tag, attributes)
    state.add_text(html[pos:])
    state.finish()
    return state.blocks


class _ParserState:
    """Tracks the parsed blocks and open elements. Tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self._current = self._holder = Element("")
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._titled = False
        self._last_heading: Element | None = None
        self._menu_holders: set[Element | None] = set()

    def add_text(self, text: str) -> None:
        if text and not self._current.hidden:
            if "&" in text:
                text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            if not self._pieces:
                self._holder = self._current
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._current.in_link else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                container = (
                    self._holder.parent if self._holder.hints.inline else self._holder
                )
                self.blocks.append(
                    TextBlock(text, min(self._link_chars, len(text)), container)
                )
            self._pieces, self._link_chars = [], 0

    def finish(self) -> None:
        """Flush the last block and decide whether a header directly inside ``<main>`` is content.

        It is treated as the site header unless it contains the page's last title and no ``<nav>``.
        """
        self.end_block()
        header = self._last_heading and self._last_heading.furniture
        if (
            header
            and header.hints.header
            and header.article
            and header not in self._menu_holders
        ):
            header.mark_as_content()

    def open(self, tag: str, attributes: str) -> None:
        hints = _extract_hints(
            tag, attributes if _HINT_ATTRIBUTE_PATTERN.search(attributes) else ""
        )
        if tag == "a":
            self.close("a")
        if not hints.inline:
            self.end_block()
        if tag not in _INLINE_TAGS and tag not in _NON_PROSE_TAGS:
            self.close("p")
        for sibling in _IMPLIED_END_TAGS.get(tag, ()):
            if self._current.tag == sibling:
                self.close(sibling)
        if tag in _VOID_TAGS or (tag in _NON_PROSE_TAGS and attributes.endswith("/")):
            return
        parent = self._current
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        element = Element(
            tag,
            attributes,
            hints,
            parent,
            parent.depth + 1,
            in_link,
            parent.hidden or hints.hidden,
        )
        element.main = element if hints.main else parent.main
        element.article = element if hints.article else parent.article
        is_article_header = (
            hints.header
            and element.article is not None
            and element.article.tag != "main"
        )
        element.furniture = (
            element if hints.furniture and not is_article_header else parent.furniture
        )
        element.doubtful = element if hints.doubtful else parent.doubtful
        self._current = element
        self._open[tag] += 1

        if tag == "h1" or (tag == "article" and not element.in_furniture):
            self._last_heading = element
        if tag == "nav":
            self._menu_holders.add(parent.furniture)
        elif tag == "main":
            element.mark_as_content()
        elif tag == "h1" and parent.article and not self._titled:
            self._titled = True
            parent.article.mark_as_content()

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.hints.furniture:
                self.end_block()
            if closed.tag == tag:
                break


@lru_cache(maxsize=1024)
def _extract_hints(tag: str, attributes: str) -> ElementHints:
    if tag in ("html", "body"):
        return ElementHints()
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    non_id_names = _tokenize_names(
        " ".join(attrs.get(key, "") for key in ("class", "role", "itemprop"))
    )
    names = non_id_names + _tokenize_names(attrs.get("id", ""))
    words = {word for name in names for word in name}
    hidden = (
        tag in _NON_PROSE_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    if tag in _INLINE_TAGS:
        is_advert = bool(words & _ADVERT_WORDS)
        return ElementHints(furniture=is_advert, inline=not is_advert, hidden=hidden)

    is_article = tag in _MAIN_TAGS or bool(words & _ARTICLE_WORDS)
    hint_names = non_id_names if tag in _HEADING_AND_SECTION_TAGS else names
    keywords = {
        *map(_get_head_noun, hint_names)
    } | _STRONG_BOILERPLATE_WORDS.intersection(
        chain(*hint_names, map(_get_head_noun, names))
    )
    boilerplate = (
        set()
        if tag == "main"
        else (keywords & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    )
    is_modifier_only = not boilerplate & {tag, *(name[-1] for name in names)}
    is_overridden = is_modifier_only and (
        tag in _MAIN_TAGS or any([word] in names for word in _ARTICLE_WORDS)
    )
    return ElementHints(
        article=is_article,
        main=is_article or bool(words & _MAIN_WORDS),
        header=boilerplate == {"header"} and "site" not in words,
        furniture=bool(boilerplate) and not is_overridden,
        may_wrap=is_modifier_only or boilerplate == {"form"},
        doubtful=bool(words & (_WEAK_BOILERPLATE_WORDS | _BOILERPLATE_WORDS))
        and (is_overridden or not boilerplate),
        hidden=hidden,
    )


def _tokenize_names(attr_value: str) -> list[list[str]]:
    """Split each whitespace-separated name into lowercase words, stopping at its first qualifier."""
    tokenized = (
        map(str.lower, _NAME_WORD_PATTERN.findall(name)) for name in attr_value.split()
    )
    return [
        name
        for words in tokenized
        if (name := list(takewhile(lambda word: word not in _QUALIFIERS, words)))
    ]


def _get_head_noun(name: list[str]) -> str:
    """Return the last non-layout word: "banner" for "cookie-banner-box", but "recipe" for "cookie-recipe"."""
    return next((word for word in reversed(name) if word not in _LAYOUT_WORDS), "")
