"""Generate synthetic pages to train the extraction model when no hand-labelled data is available.

Each page is sampled from a grammar of common layouts, so its main text is known. The text is filler
because the model uses structure, lengths and links rather than meaning.
"""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelkin.llm.tasks import map_batches

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore".split()

# The HTML element and common class names for each page section.
_PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav navbar menu main-menu breadcrumb pagination"),
    "sidebar": ("aside", "sidebar side widget right-rail"),
    "footer": ("footer", "footer site-footer legal entry-footer"),
    "advert": ("div", "ad ads advert sponsored promo ad-banner"),
    "notice": ("div", "cookie-notice consent alert newsletter paywall"),
    "related": ("div", "related share social tags byline post-meta related-posts"),
    "comments": ("section", "comments comment-list discussion replies"),
    "comment": ("article", "comment comment-body reply"),
    "article": ("article", "article post entry story content"),
    "title": ("header", "entry-header article-header post-title"),
    "body": ("section", "entry-content article-body text post-body"),
    "main": ("main", "main content main-content"),
    "wrapper": ("div", "page wrapper container row with-sidebar"),
}

# IDs and classes of article sections that could be mistaken for boilerplate.
_MISLEADING_ATTRIBUTES = [
    *(
        f'id="{name}"'
        for name in "discussion cookies menu-design side-effects related-work".split()
    ),
    *(f'class="{name}"' for name in "discussion social-history feedback".split()),
]

# Templates for inline ads and notices.
_INLINE_BOILERPLATE = [
    '<span class="sponsored">{}</span>',
    '<ins class="adslot">{}</ins>',
    '<a class="promo" href="/">{}</a>',
    "<consent-box>{}</consent-box>",
]


class _PageGenerator:
    """Generates one random page. `style` sets whether sections use semantic tags, classes, both or neither."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.style = self.draw.choices(
            ["element", "both", "class", "bare"], [3, 2, 4, 2]
        )[0]
        self.wordiness = (
            self.draw.choice([4, 25, 60, 120]) if self.style != "bare" else 90
        )
        self.main_blocks: list[str] = []

    def maybe(self, probability: float, generate, *args) -> str:
        return generate(*args) if self.draw.random() < probability else ""

    def words(self, max_words: int, suffix: str = "") -> str:
        return (
            " ".join(
                self.draw.choices(_FILLER_WORDS, k=self.draw.randint(1, max_words))
            ).capitalize()
            + suffix
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(max_words)}</a>'

    def links(self, max_words: int = 3) -> str:
        links = [self.link(max_words) for _ in range(self.draw.randint(2, 6))]
        list_html = "<ul><li>" + "</li><li>".join(links) + "</li></ul>"
        return self.draw.choice([list_html, " | ".join(links)])

    def blurb(self, max_words: int) -> str:
        text = self.words(max_words, self.draw.choice([".", ".", ""])) + self.maybe(
            0.3, lambda: f" {self.link()}"
        )
        return self.draw.choice([text, f"<p>{text}</p>"])

    def part(self, name: str, inner_html: str) -> str:
        tag, classes = _PAGE_SECTIONS[name]
        if self.style == "bare":
            return f"<div>{inner_html}</div>"
        if self.style == "element" and tag != "div" and name != "comments":
            return f"<{tag}>{inner_html}</{tag}>"
        tag = "div" if self.style == "class" else tag
        return (
            f'<{tag} class="{self.draw.choice(classes.split())}">{inner_html}</{tag}>'
        )

    def furniture(self, name: str) -> str:
        heading = self.maybe(0.5, lambda: f"<h3>{self.words(3)}</h3>")
        max_words = 20 if self.style == "bare" else 70
        if name == "form":
            controls = (
                f"<label>{self.words(3)}</label><input><button>{self.words(2)}</button>"
            )
            return f"<form>{heading}{self.maybe(0.6, self.blurb, 20)}{self.maybe(0.8, str, controls)}</form>"
        if name == "comments":
            posts = range(self.draw.randint(1, 4))
            posts = (
                f"<div>{self.words(3)}</div><p>{self.words(max_words, '.')}</p>"
                for _ in posts
            )
            return self.part(
                name, heading + "".join(self.part("comment", post) for post in posts)
            )
        builders = {
            "menu": self.links,
            "related": lambda: heading
            + (self.maybe(0.7, self.links, 8) or self.words(6)),
            "sidebar": lambda: heading
            + self.maybe(0.7, self.links, 6)
            + self.blurb(max_words),
            "footer": lambda: self.maybe(0.4, self.links) + self.blurb(max_words // 2),
            "advert": lambda: self.blurb(max_words // 2),
            "notice": lambda: self.blurb(max_words)
            + self.maybe(0.5, str, "<button>Ok</button>"),
        }
        return self.part(name, builders[name]())

    def stray(self) -> str:
        return f"<div>{self.blurb(70)}{self.maybe(0.5, self.blurb, 70)}</div>"

    def some(self, **probabilities: float) -> str:
        return "".join(
            self.maybe(probability, self.furniture, name)
            for name, probability in probabilities.items()
        )

    def inline_furniture(self) -> str:
        return self.draw.choice(_INLINE_BOILERPLATE).format(
            self.words(25, self.draw.choice([".", ""]))
        )

    def block(self, tag: str, text: str, attribute: str = "") -> str:
        self.main_blocks.append(re.sub("<[^>]*>", "", text))
        if tag == "p" and "<" not in text:
            text = text.replace(" ", f" {self.maybe(0.06, self.inline_furniture)}", 1)
        return f"<{tag} {attribute}>{text}</{tag}>"

    def misnamed_section(self) -> str:
        attribute = self.draw.choice(_MISLEADING_ATTRIBUTES)
        heading_attribute = self.maybe(0.25, str, attribute)
        heading = self.maybe(0.7, self.block, "h2", self.words(4), heading_attribute)
        lengths = self.draw.choices([8, self.wordiness], k=self.draw.randint(1, 3))
        inner_html = heading + "".join(
            self.block("p", self.words(max_words, ".")) for max_words in lengths
        )
        return (
            inner_html
            if heading_attribute
            else f"<section {attribute}>{inner_html}</section>"
        )

    def passage(self, paragraph_tag: str) -> str:
        kinds = [
            "p",
            "short",
            "linked",
            "h2",
            "list",
            "quote",
            "pre",
            "table",
            "figure",
            "inset",
        ]
        kind = self.draw.choices(
            kinds, [20, 3, 3, 3, 2, 1, 1, 1, 1, 4 * (self.style != "bare")]
        )[0]
        if kind == "inset":
            name = self.draw.choice(["advert", "related", "notice", "sidebar", "form"])
            return self.maybe(0.15, self.inline_furniture) or self.furniture(name)
        if kind == "list":
            return (
                "<ul>"
                + "".join(self.block("li", self.words(12)) for _ in range(3))
                + "</ul>"
            )
        if kind == "table":
            rows = (
                self.block("td", self.words(3)) + self.block("td", self.words(3))
                for _ in range(2)
            )
            return "<table><tr>" + "</tr><tr>".join(rows) + "</tr></table>"
        if kind == "quote":
            return f"<blockquote>{self.block('p', self.words(30, '.'))}</blockquote>"
        if kind == "figure":
            return f"<figure><img>{self.block('figcaption', self.words(12))}</figure>"
        if kind in ("h2", "pre"):
            return self.block(kind, self.words(8))
        text = self.words(
            3 if kind == "short" else self.wordiness, self.maybe(0.8, str, ".")
        )
        return self.block(
            paragraph_tag, f"{self.link(8)} {text}" if kind == "linked" else text
        )

    def article(self) -> str:
        tag = self.draw.choices(["p", "div"], [8, 1])[0]
        title = self.maybe(
            0.85, self.block, self.draw.choices(["h1", "h2"], [6, 1])[0], self.words(10)
        )
        title = self.maybe(0.3, self.part, "title", title) or title
        sections = [
            self.block(tag, self.words(self.wordiness, "."))
            + "".join(
                self.passage(tag) for _ in range(self.draw.choice([0, 1, 3, 6, 10]))
            )
            for _ in range(
                1 if self.style == "bare" else self.draw.choice([1, 1, 1, 2, 3])
            )
        ]
        body = self.maybe(
            0.35, "".join, [self.part("body", section) for section in sections]
        )
        boilerplate = (
            self.some(related=0.15, footer=0.1, comments=0.15, menu=0.05)
            if self.style != "bare"
            else ""
        )
        misleading_sections = "".join(
            self.maybe(0.15, self.misnamed_section) for _ in range(2)
        )
        return title + (body or "".join(sections)) + misleading_sections + boilerplate

    def page(self) -> str:
        layout = self.draw.choices(
            ["usual", "table", "flat", "fragment", "no article"], [20, 2, 2, 2, 1]
        )[0]
        if layout == "fragment":
            return self.maybe(0.7, self.article) or self.block(
                "span", self.words(self.wordiness)
            )
        site_name = self.draw.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"]).format(
            self.link()
        )
        header = self.maybe(
            0.6,
            self.part,
            "header",
            site_name + self.maybe(0.4, self.blurb, 8) + self.links(),
        )
        top = self.some(notice=0.25) + header + self.some(menu=0.7, advert=0.35)
        bottom = self.some(form=0.15, footer=0.9, notice=0.15)
        if layout == "no article":
            return top + bottom
        if self.style in ("element", "both") and layout != "flat":
            # When the article has a semantic tag, even unmarked text outside it is boilerplate.
            top = self.maybe(0.2, self.stray) + top
            bottom = (
                self.maybe(0.2, self.stray) + bottom + self.maybe(0.1, self.blurb, 20)
            )
        content = (
            self.article() if layout == "flat" else self.part("article", self.article())
        )
        content += self.some(related=0.3, comments=0.4, form=0.1)
        left = self.some(sidebar=0.2)
        right = self.some(sidebar=0.4, advert=0.15)
        if layout == "table":
            content = f"<table><tr><td>{self.links()}{left}</td><td>{content}</td><td>{right}</td></tr></table>"
        else:
            content = (
                left + (self.maybe(0.45, self.part, "main", content) or content) + right
            )
        body = (
            top + (self.maybe(0.35, self.part, "wrapper", content) or content) + bottom
        )
        wrapped = self.maybe(0.25, self.part, "wrapper", body)
        return wrapped or self.maybe(0.04, "<form>{}".format, body) or body


def composed_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return f"<html><body>{generator.page()}</body></html>", "\n\n".join(
        generator.main_blocks
    )


def generate_pages(spark: SparkSession, n_pages: int, first_seed: int = 0) -> DataFrame:
    """Deterministically generate `n_pages` pages as ``html, main_text`` rows."""

    def generate_batch(seeds: pa.Array) -> list[list[str]]:
        return [list(column) for column in zip(*map(composed_page, seeds.to_pylist()))]

    return map_batches(
        spark.range(first_seed, first_seed + n_pages),
        generate_batch,
        "html string, main_text string",
    )
