"""Parse the block structure of HTML pages into flat node arrays. Even malformed input yields a tree.

Nodes are the block-level elements that contain text, plus the *blocks* themselves: the runs of text and
inline markup between those elements. Scripts, styles, comments and other non-rendered content are skipped.

Inline elements with an advert or notice hint, and custom elements with any hint, also become nodes.
They split the surrounding text into several blocks that still belong to the same *line*.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Block-level tags grouped by semantic role. All other elements are treated as inline.
KINDS = {
    "block": "",
    "page": "",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "paragraph": "p",
    "quotation": "blockquote pre",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "figure": "figure figcaption",
    "division": "div section center details hgroup hr",
    "article": "article",
    "main": "main",
    "header": "header",
    "navigation": "nav menu",
    "aside": "aside dialog",
    "footer": "footer address",
    "form": "form fieldset search",
    "control": "button label legend select option",
}

# Regular expressions for keywords in an element's class, id, role or label that indicate its purpose.
HINTS = {
    "content": r"article\w*|content|entry|post|story|main|text|body|prose",
    "navigation": r"\w*nav|navbar|navigation|\w*menu\w*|breadcrumbs?|crumbs|pagination|pager|toolbar|skip",
    "header": r"\w*header|masthead|banner|topbar|logo|hdr",
    "footer": r"\w*footer|foot|contentinfo|copyright|legal|colophon|bottom|ftr",
    "aside": r"side|sidebar\w*|aside|widgets?|rail|complementary",
    "advert": r"ads?|adv|advert\w*|ads(?:bygoogle|ense|lot)|adbox|sponsor\w*|promo\w*",
    "notice": r"cookies?|consent|gdpr|notice|alert|popup|modal|dialog|paywall|newsletter|subscribe|signup",
    "comments": r"comments?|commentlist|repl(?:y|ies)|respon(?:d|ses)|discussion|feedback",
    "related": r"related|recommend\w*|popular|trending|shar(?:e|ing)|social|tags|byline|meta|search|login",
}

# Keywords that can also be article sections or topics. They only produce a weak ("faint") hint.
_AMBIGUOUS = frozenset(
    "discussion feedback legal meta popular recommendation recommendations response responses search"
    " sharing social".split()
)

KIND = {name: index for index, name in enumerate(KINDS)}
HINT = {name: 1 << bit for bit, name in enumerate([*HINTS, "faint"])}

# Hints that mark an element as boilerplate.
BOILERPLATE_HINT_MASK = ~(HINT["content"] | HINT["faint"])

_INLINE_HINT_MASK = HINT["advert"] | HINT["notice"]

# Elements whose id is usually a slug of the heading text.
_ANCHOR_TAGS = frozenset("section h1 h2 h3 h4 h5 h6 span".split())

# Elements that can nest within themselves and whose content is not rendered as text.
_NON_RENDERED_TAGS = ("svg", "template")

_KIND_OF_TAG = {tag: KIND[name] for name, tags in KINDS.items() for tag in tags.split()}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# The open elements that each start tag implicitly closes. Any block-level start tag also closes a <p>.
_ENDED_BY = {
    "li": {"li"},
    "option": {"option"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(["tr", "tbody", "tfoot"], {"td", "th", "tr"}),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?!(?:[^<>]*["'\s])?/>)
                 (?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HINT_WORDS = re.compile(
    "|".join(rf"\b(?P<{name}>{words})\b" for name, words in HINTS.items())
)
_MODIFIER = re.compile(
    r"(?<!\S)(?:category|tag|topic|format|has|with|no)[-_]\S+", re.IGNORECASE
)
_WORD_BREAK = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
_RELEVANT_ATTRIBUTE = re.compile(
    "class|id|hidden|role|itemprop|aria-label|style", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{20,};?")


class Forest(NamedTuple):
    """The nodes of a batch of pages in document order. Each page's root has parent -1.

    `texts`, `lines` and `spaced` hold each block's text, line id and whether whitespace precedes it.
    """

    pages: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray
    texts: list[str]
    lines: list[int]
    spaced: list[bool]

    @property
    def blocks(self) -> np.ndarray:
        """Indices of the block nodes, in the same order as `texts`."""
        return np.flatnonzero(self.kinds == KIND["block"])


def _extract_hints(names: str, is_anchor: bool = False) -> int:
    """Return the hint bitmask for `names`. For anchors, all hints but content and comments are weak."""
    hints = 0
    for match in _HINT_WORDS.finditer(
        _WORD_BREAK.sub(" ", _MODIFIER.sub("", names)).lower()
    ):
        is_weak = (
            match[0] in _AMBIGUOUS
            or is_anchor
            and match.lastgroup not in ("content", "comments")
        )
        hints |= HINT["faint" if is_weak else match.lastgroup]
    return hints


@lru_cache(maxsize=4_096)
def _parse_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's hint bitmask and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        values.get(name, "") for name in ("class", "role", "itemprop", "aria-label")
    ]
    hints = _extract_hints(" ".join(names)) | _extract_hints(
        values.get("id", ""), tag in _ANCHOR_TAGS
    )
    if "-" in tag:
        hints |= _extract_hints(tag)
    elif tag not in _KIND_OF_TAG:
        hints &= _INLINE_HINT_MASK
    return hints, "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )


class _PageParser:
    """Parser that appends one page to `nodes` and `blocks`. Only elements containing text become nodes."""

    def __init__(self, page: int, nodes: list[tuple], blocks: list[tuple]):
        self._page = page
        self._nodes = nodes
        self._blocks = blocks
        self._open: list[tuple[str, int]] = []
        self._n_open: Counter[str] = Counter()
        self._path = [len(nodes)]
        self._runs: list[str] = []
        self._line, self._is_spaced = len(blocks), False
        self._link_chars = self._n_unseen = 0
        self._link_depth = self._hidden_depth = None
        nodes.append((page, -1, 0, KIND["page"], 0, 0))

    def read(self, source: str) -> None:
        parts = iter([*_MARKUP.split(source), None, None, None, None])
        for text, _, closing, tag, attributes in zip(*[parts] * 5):
            if text and self._hidden_depth is None and not self._n_unseen:
                if "&" in text:
                    text = html.unescape(
                        _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text)
                    )
                self._runs.append(text)
                self._link_chars += len(text) * (self._link_depth is not None)
            if (tag := tag and tag.lower()) in _NON_RENDERED_TAGS:
                self._n_unseen = max(
                    0,
                    self._n_unseen + (-1 if closing else not attributes.endswith("/")),
                )
            elif closing and not self._n_unseen:
                self._end(tag)
            elif tag and not self._n_unseen:
                self._start(tag, attributes)
        self._end_line()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _KIND_OF_TAG
        should_parse = (
            "-" in tag or attributes and _RELEVANT_ATTRIBUTE.search(attributes)
        )
        hints, is_hidden = (
            _parse_element(tag, attributes) if should_parse else (0, False)
        )
        if is_block:
            self._end_line()
            if self._n_open["p"]:
                self._end("p")
            while self._open and self._open[-1][0] in _ENDED_BY.get(tag, ()):
                self._end(self._open[-1][0])
        elif tag == "br":
            self._runs.append(" ")
        # Also track inline elements nested in an open element with the same tag, so end tags match up.
        is_tracked = (
            is_block
            or (hints or is_hidden or self._n_open[tag])
            and not attributes.endswith("/")
        )
        if is_tracked and tag not in _VOID_TAGS and tag not in ("html", "body"):
            if self._hidden_depth is None and is_hidden:
                self._hidden_depth = len(self._open)
            elif self._hidden_depth is None:
                self._end_block()
            self._open.append((tag, hints))
            self._n_open[tag] += 1
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if tag in _KIND_OF_TAG:
            self._end_line()
        if self._n_open[tag]:
            if self._hidden_depth is None:
                self._end_block()
            closed_tag = None
            while closed_tag != tag:
                closed_tag, _ = self._open.pop()
                self._n_open[closed_tag] -= 1
            depth = len(self._open)
            del self._path[depth + 1 :]
            if self._link_depth is not None and depth < self._link_depth:
                self._link_depth = None
            if self._hidden_depth is not None and depth <= self._hidden_depth:
                self._hidden_depth = None

    def _end_line(self) -> None:
        self._end_block()
        self._line = len(self._blocks)

    def _end_block(self) -> None:
        if not self._runs:
            return
        raw_text = "".join(self._runs)
        if text := " ".join(raw_text.split()):
            nodes, path = self._nodes, self._path
            for tag, hints in self._open[len(path) - 1 :]:
                kind = _KIND_OF_TAG.get(tag, KIND["division"])
                nodes.append((self._page, path[-1], len(path), kind, hints, 0))
                path.append(len(nodes) - 1)
            link_chars = min(self._link_chars, len(text))
            nodes.append(
                (self._page, path[-1], len(path), KIND["block"], 0, link_chars)
            )
            self._blocks.append(
                (text, self._line, self._is_spaced or raw_text[0].isspace())
            )
        self._runs, self._link_chars, self._is_spaced = [], 0, raw_text[-1:].isspace()


def parse_pages(sources: Iterable[str]) -> Forest:
    """Parse HTML pages into trees, decoding character references and collapsing whitespace in blocks."""
    nodes, blocks = [], []
    for page, source in enumerate(sources):
        _PageParser(page, nodes, blocks).read(
            source.removeprefix("\N{BYTE ORDER MARK}")
        )
    block_columns = ([block[field] for block in blocks] for field in range(3))
    return Forest(*np.array(nodes, np.int64).reshape(-1, 6).T, *block_columns)
