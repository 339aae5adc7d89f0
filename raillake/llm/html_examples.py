"""A small training set of labelled pages, for users without labelled data of their own.

The pages are synthetic. They combine common page sections with common markup styles: semantic elements,
descriptive class names, or neither. The classifier uses only structural features, so article text repeats
one filler word and boilerplate repeats another.
"""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from raillake.llm.html_blocks import extract_text_blocks

STORY, SITE = "story", "site"
_CONTENT_WRAPPERS = (
    "article",
    "article",
    'div class="post"',
    "main",
    'div id="content"',
    "div",
    "div",
    "div",
)


def generate_labelled_pages(
    spark: SparkSession, num_pages: int = 300, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``html`` pages labelled with their ``main_text``, one block per line."""
    pages = [
        _SiteTemplate(Random(f"{seed} {index}")).page() for index in range(num_pages)
    ]
    texts = [
        "\n".join(
            block.text for block in extract_text_blocks(page) if STORY in block.text
        )
        for page in pages
    ]
    return spark.createDataFrame(pa.table({"html": pages, "main_text": texts}))


class _SiteTemplate:
    """Renders pages using one site's randomly chosen markup conventions."""

    def __init__(self, rng: Random):
        self.random = rng
        self.holder = rng.choice(_CONTENT_WRAPPERS)
        self.marks_furniture = rng.choice([1, 1, 0.6, 0])
        self.nesting = rng.choice(["together", "together", "apart", "flat"])

    def page(self) -> str:
        """Render a page with header sections, an article and trailing boilerplate."""
        leading = [
            self._masthead(),
            self._menu(),
            self._maybe(self._notice(), 0.4),
            self._maybe(self._advert(), 0.4),
        ]
        self.random.shuffle(leading)
        trailing = [
            self._maybe(render(), 0.5)
            for render in (self._sidebar, self._comments, self._advert, self._teasers)
        ]
        self.random.shuffle(trailing)
        body = self._held(self.holder, self._article()) + trailing[0]
        if self.holder == "article" and self._chance(0.5):
            body = _render_element("main", body)
        return (
            self._maybe("".join(leading), 0.9)
            + body
            + self._maybe("".join([*trailing[1:], self._footer()]), 0.9)
        )

    def _article(self) -> str:
        is_marked = self.holder != "div"
        headline = self._words(STORY, 1 if is_marked else 3, 16)
        parts = [
            self._maybe(
                _render_element(
                    "h1",
                    (
                        _render_link(headline)
                        if is_marked and self._chance(0.2)
                        else headline
                    ),
                ),
                0.6,
            )
        ]
        for _ in range(
            self.random.choice([1, 2, 4, 6, 9, 14]) + (0 if is_marked else 2)
        ):
            passage = self._maybe(self._insert(), 0.25) + self._paragraph(is_marked)
            parts.append(
                _render_element("section", passage)
                if self.nesting == "apart"
                else passage
            )
        return "".join(
            [
                *parts,
                self._maybe(
                    self._furniture(['div class="share"'], self._links(1, 2)), 0.3
                ),
            ]
        )

    def _paragraph(self, is_marked: bool) -> str:
        is_short = self._chance(0.4 if is_marked else 0.2)
        text = (
            self._words(STORY, 1, 12)
            if is_short
            else self._words(STORY, 13, self.random.choice([40, 90, 400]))
        )
        if is_marked and is_short and self._chance(0.1):
            return _render_element("p", _render_link(text))
        tag = "div" if (is_marked or not is_short) and self._chance(0.15) else "p"
        return _render_element(
            tag, f"{text} {self._maybe(_render_link(self._words(STORY, 1, 5)), 0.2)}"
        )

    def _insert(self) -> str:
        """Render a subheading, list or advert to insert between paragraphs."""
        items = "".join(
            f"<li>{self._words(STORY, 1, 14)}</li>"
            for _ in range(self.random.randint(2, 4))
        )
        advert = _render_element(
            self.random.choice(["aside", 'div class="ad"']), self._line(3, 40)
        )
        return self.random.choice(
            [f"<h2>{self._words(STORY, 1, 8)}</h2>", f"<ul>{items}</ul>", advert]
        )

    def _masthead(self) -> str:
        site_name = _render_element(
            self.random.choice(["h1", "div"]), _render_link(self._words(SITE, 1, 3))
        )
        return self._furniture(
            ["header", 'div id="masthead"'],
            site_name + self._maybe(self._line(2, 8), 0.5),
        )

    def _menu(self) -> str:
        return self._furniture(["nav", 'div class="menu"'], self._links(1, 3))

    def _notice(self) -> str:
        return self._furniture(
            ['div class="cookie-notice"'],
            f"{self._words(SITE, 8, 40)} {_render_link(SITE)}",
        )

    def _advert(self) -> str:
        return self._furniture(['div class="ad"'], self._words(SITE, 3, 20))

    def _sidebar(self) -> str:
        content = f"<h3>{self._words(SITE, 1, 3)}</h3>{self._links(2, 10)}{self._maybe(self._line(8, 30), 0.4)}"
        return self._furniture(["aside", 'div class="sidebar"'], content)

    def _teasers(self) -> str:
        return "".join(
            f"<article><div>{_render_link(self._words(SITE, 4, 9))} {SITE}</div></article>"
            for _ in range(2)
        )

    def _comments(self) -> str:
        author = self._maybe(
            f"<div>{_render_link(SITE)} {self._words(SITE, 0, 3)}</div>", 0.7
        )
        posts = "".join(
            f"<div>{author}{self._line(3, 60)}</div>"
            for _ in range(self.random.randint(1, 3))
        )
        heading = self._maybe(f"<h3>{self._words(SITE, 1, 2)}</h3>", 0.6)
        return self._furniture(['section id="comments"'], heading + posts)

    def _footer(self) -> str:
        content = self._maybe(self._links(1, 2), 0.6) + self._words(SITE, 3, 20)
        return self._furniture(["footer", 'div id="footer"'], content)

    def _furniture(self, wrappers: list[str], content: str) -> str:
        return self._held(
            (
                self.random.choice(wrappers)
                if self._chance(self.marks_furniture)
                else "div"
            ),
            content,
        )

    def _held(self, wrapper: str, content: str) -> str:
        """Wrap content in an element. Flat layouts use ``<hr>`` separators instead of a plain ``div``."""
        return (
            f"<hr>{content}<hr>"
            if wrapper == "div" and self.nesting == "flat"
            else _render_element(wrapper, content)
        )

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            _render_link(self._words(SITE, min_words, max_words))
            for _ in range(self.random.randint(2, 5))
        ]
        return self.random.choice(
            [f"<div>{' | '.join(links)}</div>", f"<ul><li>{'<li>'.join(links)}</ul>"]
        )

    def _line(self, min_words: int, max_words: int) -> str:
        return _render_element(
            self.random.choice(["p", "div"]), self._words(SITE, min_words, max_words)
        )

    def _words(self, filler: str, min_words: int, max_words: int) -> str:
        return " ".join([filler] * self.random.randint(min_words, max_words))

    def _maybe(self, fragment: str, probability: float) -> str:
        return fragment if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability


def _render_link(text: str) -> str:
    return _render_element('a href="/"', text)


def _render_element(start_tag: str, content: str) -> str:
    return f"<{start_tag}>{content}</{start_tag.split()[0]}>"
