"""Generate synthetic pages from a real page's words, with labels known by construction.

Markup only provides labels for pages that have landmarks, and pages from one site share a layout.
Augmenting the training data with these pages teaches the labeller to also recognise an article by
its structure and position.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence
from html import escape

from genoloom.llm.html_blocks import CUES, Block, parse_blocks

# Semantic tags and typical boilerplate phrases, by section type.
SECTION_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
BOILERPLATE_PHRASES = {
    "advert": ("Advertisement", "Sponsored"),
    "comments": ("Comments", "Leave a reply", "Reply"),
    "footer": ("© All rights reserved.", "Copyright", "Privacy policy"),
    "form": ("Subscribe to our newsletter", "Search", "Sign in"),
    "notice": ("We use cookies.", "This site uses cookies. Accept"),
    "sidebar": ("Related articles", "Most read", "Read more"),
}

# Private-use character that marks article text. It is stripped after the page is parsed into blocks.
_ARTICLE_MARKER = "\ue000"
_MAX_FILLER_LENGTH = 40


def generate_synthetic_page(
    words: Sequence[str], seed: int
) -> tuple[list[Block], list[int]]:
    """Return the blocks of a randomly generated page and their labels (1 for article, else 0)."""
    filler_words = [
        word
        for word in words
        if _ARTICLE_MARKER not in word and len(word) <= _MAX_FILLER_LENGTH
    ]
    blocks = parse_blocks(_LayoutGenerator(filler_words or ["text"], seed).page())
    labels = [int(_ARTICLE_MARKER in block.text) for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_ARTICLE_MARKER, "")
    return blocks, labels


def _wrap_in_tag(tag: str, content: str) -> str:
    return f"<{tag}>{content}</{tag}>" if tag else content


class _LayoutGenerator:
    """Random HTML generator with per-page probabilities of using semantic tags and class names."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self.words, self.draw = words, random.Random(seed)
        self.tags, self.names = self.draw.choice(
            [(1, 1), (0.5, 1), (0, 1), (0, 0.6), (0, 0), (1, 0)]
        )
        self.paragraph_tag = self.draw.choice(["p"] * 5 + ["div"])
        self.inner_tag = self.draw.choice([""] * 10 + ["span", "span", "font"])
        self.outer_tag = self.draw.choice([""] * 10 + ["section", "div"])

    def maybe(self, probability: float, *builders) -> str:
        return "".join(
            builder() for builder in builders if self.draw.random() < probability
        )

    def several(self, max_count: int, builder, min_count: int = 1) -> str:
        return "".join(
            builder() for _ in range(self.draw.randint(min_count, max_count))
        )

    def text(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self.draw.random())
        return escape(" ".join(self.draw.choices(self.words, k=n_words)))

    def prose(self, min_words: int = 3, max_words: int = 90) -> str:
        return self.text(min_words, max_words) + self.maybe(0.85, lambda: ".")

    def phrase(self, cue: str) -> str:
        return self.draw.choice(
            [*BOILERPLATE_PHRASES[cue], self.text(1, 3), self.text(1, 4)]
        )

    def box(self, content: str) -> str:
        class_name = "".join(self.draw.choices(string.ascii_lowercase, k=6))
        return self.draw.choice(
            [f"<div>{content}</div>", f'<div class="{class_name}">{content}</div>']
        )

    def part(self, cue: str, content: str, telling: bool = False) -> str:
        if cue in SECTION_TAGS and self.draw.random() < self.tags:
            return f"<{SECTION_TAGS[cue]}>{content}</{SECTION_TAGS[cue]}>"
        if telling or self.draw.random() < self.names:
            tag = self.draw.choice(["div", "div", "section"])
            prefix = self.draw.choice(["", "", "", "site-", "main-", "post-"])
            return f'<{tag} class="{prefix}{CUES[cue].split()[0]}">{content}</{tag}>'
        return self.box(content)

    def link(self, max_words: int = 3) -> str:
        return f"<a href=x>{self.text(1, max_words)}</a>"

    def links(self, max_words: int = 3) -> str:
        if self.draw.random() < 0.35:
            separator = self.draw.choice([" ", " | "])
            return self.several(7, lambda: self.link(max_words) + separator, 2)
        return (
            f"<ul>{self.several(7, lambda: f'<li>{self.link(max_words)}</li>', 2)}</ul>"
        )

    def wrapped(self, text: str) -> str:
        return _wrap_in_tag(
            self.draw.choice(["", "", "p", "p", "div", "span", "small"]), text
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        tag = self.draw.choice(["div", "div", "h1", "h2"])
        site_name = f"<{tag}>{self.draw.choice([self.link(), self.text(1, 3)])}</{tag}>"
        extras = self.maybe(0.5, lambda: self.wrapped(self.prose(3, 15)), self.menu)
        return self.part("header", site_name + extras)

    def remark(self, cue: str, telling: bool = False) -> str:
        text = f"{self.phrase(cue)} {self.maybe(0.9, lambda: self.prose(3, 45))}"
        return self.part(
            cue, self.wrapped(f"{text} {self.maybe(0.4, self.link)}"), telling
        )

    def interruption(self, telling: bool = False) -> str:
        return self.remark(
            self.draw.choice(["advert", "advert", "notice", "form", "sidebar"]), telling
        )

    def stray(self) -> str:
        return self.box(self.wrapped(self.prose(3, 45)))

    def sidebar(self) -> str:
        def build_teaser() -> str:
            heading = _wrap_in_tag(self.draw.choice(["h2", "h3", "h4"]), self.link(20))
            return _wrap_in_tag(
                self.draw.choice(["div", "article"]),
                heading + self.wrapped(self.prose(6, 50)),
            )

        content = self.draw.choice(
            [self.links(9), self.several(3, build_teaser), self.wrapped(self.prose())]
        )
        title = self.maybe(0.7, lambda: f"<h3>{self.phrase('sidebar')}</h3>")
        return self.part("sidebar", title + content)

    def comments(self, telling: bool = False) -> str:
        tag = self.draw.choice(["div", "div", "li", "article"])
        author_template = self.draw.choice(
            ["<div>{}</div>", "<b>{}</b>", "<h4>{}</h4>", "<a>{}</a>", ""]
        )

        def build_comment() -> str:
            body = self.several(2, lambda: f"<p>{self.prose()}</p>")
            return f"<{tag}>{author_template.format(self.text(1, 4))}{body}</{tag}>"

        heading_tag = self.draw.choice(["h2", "h3", "h4"])
        title = self.maybe(
            0.7, lambda: f"<{heading_tag}>{self.phrase('comments')}</{heading_tag}>"
        )
        return self.part("comments", title + self.several(5, build_comment), telling)

    def footer(self) -> str:
        line = self.wrapped(f"{self.phrase('footer')} {self.prose(2, 40)}")
        return self.part("footer", self.maybe(0.4, self.links) + line)

    def own(self, tag: str, text: str) -> str:
        return _wrap_in_tag(tag, _wrap_in_tag(self.inner_tag, _ARTICLE_MARKER + text))

    def paragraph(self) -> str:
        link_suffix = self.maybe(0.2, lambda: f" {self.link()} {self.prose(1, 20)}")
        text = self.prose(self.draw.choice([1, 15]), 150) + link_suffix
        return _wrap_in_tag(self.outer_tag, self.own(self.paragraph_tag, text))

    def passage(self) -> str:
        def build_table_row() -> str:
            return f"<tr>{self.several(3, lambda: self.own('td', self.text(1, 8)), 2)}</tr>"

        def build_subsection() -> str:
            tag = self.draw.choice(["h2", "h3", "h4"])
            return self.own(tag, self.text(1, 9)) + self.paragraph()

        def build_blockquote() -> str:
            content = self.draw.choice(
                [self.paragraph(), _ARTICLE_MARKER + self.prose()]
            )
            return f"<blockquote>{content}</blockquote>"

        builder_weights = {
            self.paragraph: 40,
            build_subsection: 5,
            lambda: f"<ul>{self.several(4, lambda: self.own('li', self.prose(1, 25)))}</ul>": 2,
            build_blockquote: 2,
            lambda: f"<section>{self.several(3, self.paragraph)}</section>": 1,
            lambda: self.box(self.several(3, self.paragraph)): 1,
            lambda: self.own("pre", self.text(3, 40)): 1,
            lambda: f"<table>{self.several(3, build_table_row)}</table>": 1,
            lambda: f"<figure>{self.own('figcaption', self.prose(2, 15))}</figure>": 1,
            lambda: self.interruption(telling=True): 4,
        }
        return self.draw.choices(list(builder_weights), builder_weights.values())[0]()

    def article(self) -> str:
        title = self.maybe(
            0.9,
            lambda: self.own(self.draw.choice(["h1"] * 5 + ["h2"]), self.text(1, 14)),
        )
        byline = self.maybe(
            0.2, lambda: self.part("sharing", self.text(2, 6), telling=True)
        )
        header = self.draw.choice(
            [title + byline] * 3 + [self.part("header", title + byline)]
        )
        body = self.paragraph() + self.several(
            self.draw.choice([2, 8, 16]), self.passage, 0
        )
        if self.draw.random() < 0.3:
            body = self.part("content", body)
        footer = self.maybe(
            0.2, lambda: self.part("sharing", self.links()), lambda: self.comments(True)
        )
        if self.draw.random() < self.tags:
            tag = self.draw.choice(["article", "article", "main"])
            return f"<{tag}>{header}{body}{footer}</{tag}>"
        return self.part(
            self.draw.choice(["content", "landmark"]), header + body + footer
        )

    def page(self) -> str:
        main_column = (
            self.maybe(0.2, self.menu, self.interruption, self.stray) + self.article()
        )
        main_column += self.maybe(0.3, self.stray, self.comments, self.sidebar)
        if self.draw.random() < 0.4:
            main_column = (
                f"<main>{main_column}</main>"
                if self.tags
                else self.part("landmark", main_column)
            )
        columns = [
            self.maybe(0.25, self.sidebar),
            main_column,
            self.maybe(0.4, self.sidebar),
        ]
        cells = "".join(
            _wrap_in_tag("td", column)
            for column in [*columns, self.maybe(0.4, self.prose)]
        )
        columns_html = "".join(columns)
        middle = self.draw.choice(
            [
                columns_html,
                columns_html,
                self.box(columns_html),
                f"<table><tr>{cells}</tr></table>",
            ]
        )
        top = self.maybe(0.3, self.interruption) + self.maybe(
            0.6, self.header, self.menu
        )
        bottom = self.maybe(0.25, self.interruption) + self.maybe(0.85, self.footer)
        full_page = (
            top + middle + bottom + self.maybe(0.15, lambda: self.remark("notice"))
        )
        article_only = self.draw.choice(
            [
                self.article(),
                self.several(5, self.paragraph),
                _ARTICLE_MARKER + self.prose(1),
            ]
        )
        return self.draw.choices(
            [full_page, self.box(full_page), article_only], [6, 3, 1]
        )[0]
