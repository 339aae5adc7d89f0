"""Flatten a web page into text blocks with shallow features."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tag categories: block boundaries, void elements, content not rendered as text, and boilerplate.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Elements that group paragraphs.
CONTAINER_TAGS = frozenset("article div main section td".split())

# Tokens in class, id, role and itemprop that indicate boilerplate, an article, or the main content.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo recommended related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())
MAIN_NAMES = frozenset("content main".split())

UNMARKED, MAIN, ARTICLE = range(3)
# Block kind by tag; unlisted tags default to 0.
TAG_KINDS = {
    "li": 1,
    "dd": 1,
    "dt": 1,
    "td": 1,
    "th": 1,
    "p": 2,
    "pre": 2,
    "blockquote": 2,
    "h1": 4,
}
TAG_KINDS |= dict.fromkeys(("h2", "h3", "h4", "h5", "h6"), 3)

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" or "tag-social" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag|(?:\S*[-_])?(?:has|no|with))[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A block's text and features.

    ``furniture`` flags boilerplate, and ``mark`` ranks how strongly the enclosing markup indicates article content.
    ``rivals`` is the fraction of the page's content words (those outside links and boilerplate) with a higher
    ``mark``. ``company`` is the content word count of the block's container, relative to the page's largest.
    """

    text: str
    words: int
    link_density: float
    kind: int
    furniture: int
    mark: int
    rivals: float
    company: float


class _ElementContext(NamedTuple):
    tag: str = ""
    kind: int = 0
    furniture: frozenset[str] = frozenset()
    mark: int = UNMARKED
    linked: bool = False
    unseen: bool = False
    container: int = 0


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    words_by_mark = [0.0] * (ARTICLE + 1)
    words_by_container = Counter()
    for _, word_count, link_density, context in parser.found:
        content_words = 0 if context.furniture else word_count * (1 - link_density)
        words_by_mark[context.mark] += content_words
        words_by_container[context.container] += content_words
    higher_mark_ratios = [
        sum(words_by_mark[mark + 1 :]) / (sum(words_by_mark) or 1)
        for mark in range(len(words_by_mark))
    ]
    max_words = max(words_by_container.values(), default=0) or 1
    return [
        Block(
            *fields,
            ctx.kind,
            int(any(ctx.furniture)),
            ctx.mark,
            higher_mark_ratios[ctx.mark],
            words_by_container[ctx.container] / max_words,
        )
        for *fields, ctx in parser.found
    ]


class _BlockParser(HTMLParser):
    """Collects text between block boundaries, tolerating unmatched start and end tags."""

    def __init__(self):
        super().__init__()
        self.found: list[tuple[str, int, float, _ElementContext]] = []
        self._places = [_ElementContext()]
        self._open = Counter()
        self._elements = count(1)
        self._parts, self._linked_letters = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close("p")
            if tag == self._places[-1].tag and TAG_KINDS.get(tag) == 1:
                self._close(tag)
        elif tag == "a":
            self._close(tag)
        elif tag == "br":
            self._parts.append(" ")
        if tag not in VOID_TAGS:
            self._places.append(
                _derive_context(
                    self._places[-1], tag, dict(attrs), next(self._elements)
                )
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._places[-1].unseen:
            self._parts.append(data)
            if self._places[-1].linked:
                self._linked_letters += sum(map(len, data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        """Flush the buffered text as a block, if it contains any words."""
        if words := "".join(self._parts).split():
            text = " ".join(words)
            self.found.append(
                (
                    text,
                    len(words),
                    self._linked_letters / (len(text) - len(words) + 1),
                    self._places[-1],
                )
            )
        self._parts, self._linked_letters = [], 0

    def _close(self, tag: str) -> None:
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._places.pop().tag] -= 1


def _derive_context(
    parent: _ElementContext,
    tag: str,
    attributes: dict[str, str | None],
    element_id: int,
) -> _ElementContext:
    """Derive an element's context from its tag, its attributes and its parent's context."""
    _, kind, boilerplate, mark, in_link, is_hidden, container = parent
    names = (
        _extract_name_tokens(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    if attributes and (
        "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    ):
        is_hidden = True
    if tag not in BLOCK_TAGS:
        in_link = in_link or (tag == "a" and "href" in attributes)
        return _ElementContext(
            tag,
            kind,
            boilerplate,
            mark,
            in_link,
            is_hidden or tag in HIDDEN_TAGS,
            container,
        )

    if tag == "article" or names & ARTICLE_NAMES:
        # Some sites wrap the whole page in a form.
        mark = ARTICLE
        boilerplate = boilerplate - {"form"}
    elif tag == "main" or names & MAIN_NAMES:
        mark = max(mark, MAIN)
    boilerplate_hints = (names & BOILERPLATE_NAMES) | ({tag} & BOILERPLATE_TAGS)
    if mark == ARTICLE:
        # An article's own header contains its headline, so it is not boilerplate.
        boilerplate_hints.discard("header")
    # Ancestors of the main element are page wrappers, not boilerplate.
    boilerplate = frozenset() if tag == "main" else boilerplate | boilerplate_hints
    return _ElementContext(
        tag,
        TAG_KINDS.get(tag, 0),
        boilerplate,
        mark,
        in_link,
        is_hidden,
        element_id if tag in CONTAINER_TAGS else container,
    )


def _extract_name_tokens(attributes: dict[str, str | None]) -> set[str]:
    raw_names = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    )
    return (
        {
            word.lower()
            for word in _NAME_WORDS.findall(_MODIFIER_CLASS_PATTERN.sub("", raw_names))
        }
        if raw_names
        else set()
    )
