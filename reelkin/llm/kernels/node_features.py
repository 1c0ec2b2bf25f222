"""Language-independent DOM node features for the content extraction model."""

from __future__ import annotations

import numpy as np

from reelkin.llm.kernels.dom import HINT, KIND, BOILERPLATE_HINT_MASK, Forest
from reelkin.llm.kernels.tree_crf import Trees

_SENTENCE_ENDS = tuple('.!?"”…。')
BOILERPLATE_KINDS = [
    KIND[name] for name in ("navigation", "aside", "footer", "form", "control")
]
_PROSE_KINDS = [
    KIND[name]
    for name in ("block", "title", "heading", "paragraph", "quotation", "list")
]
_CONTENT_KINDS = [
    KIND[name]
    for name in ("heading", "paragraph", "quotation", "list", "table", "figure")
]

# When selecting a page's core node, text marked as boilerplate is down-weighted by this factor,
# and a title counts as this many characters.
_BOILERPLATE_HINT_WEIGHT = 0.01
_TITLE_CHARS = 200


def _core_features(
    forest: Forest, trees: Trees, plain_chars: np.ndarray, is_boilerplate: np.ndarray
) -> list[np.ndarray]:
    """Compute features relative to each page's core node, the one with the most prose in its children."""
    kinds = forest.kinds
    parents = forest.parents
    nodes = np.arange(len(plain_chars))
    is_prose = np.isin(kinds, _PROSE_KINDS)
    scores = (
        np.bincount(parents[is_prose], plain_chars[is_prose], len(nodes))
        * ~is_prose
        * (kinds != KIND["item"])
    )
    has_title = np.bincount(parents[kinds == KIND["title"]], minlength=len(nodes)) > 0
    scores = scores + has_title * np.minimum(_TITLE_CHARS, 2 * scores)
    scores = scores * _BOILERPLATE_HINT_WEIGHT ** trees.gather_down(
        is_boilerplate
    ).clip(max=4)
    relative_scores = (
        scores
        / np.maximum(np.maximum.reduceat(scores, trees.roots), 1e-9)[forest.pages]
    )
    page_cores = np.minimum.reduceat(
        np.where(relative_scores == 1, nodes, len(nodes)), trees.roots
    )
    core = np.where(page_cores < len(nodes), page_cores, trees.roots)[forest.pages]
    has_core = trees.gather_up(nodes == core) > 0
    in_core = trees.gather_down(nodes == core) > 0
    is_disjoint = ~has_core & ~in_core
    matches_core = (
        (kinds == kinds[core])
        & (forest.hints == forest.hints[core])
        & (forest.hints != 0)
    )
    return [
        relative_scores,
        nodes == core,
        has_core & ~in_core,
        in_core & ~has_core,
        is_disjoint & (nodes < core),
        is_disjoint & (nodes > core),
        is_disjoint & (parents == parents[core]),
        is_disjoint & (parents == parents[core]) & matches_core,
    ]


def node_features(forest: Forest, trees: Trees) -> np.ndarray:
    """Build a feature matrix of shape (n_features, n_nodes), with values from 0 to about 1."""
    kinds = forest.kinds
    hints = forest.hints
    blocks = forest.blocks
    node_chars, node_sentences = np.zeros((2, len(kinds)))
    node_chars[blocks] = list(map(len, forest.texts))
    node_sentences[blocks] = [text.endswith(_SENTENCE_ENDS) for text in forest.texts]

    def get_root_values(values: np.ndarray) -> np.ndarray:
        return values[trees.roots][forest.pages]

    chars = trees.gather_up(node_chars).clip(1)
    node_plain_chars = node_chars - forest.link_chars
    plain_chars = trees.gather_up(node_plain_chars)
    n_blocks = trees.gather_up(node_chars > 0).clip(1)
    has_title = trees.gather_up(kinds == KIND["title"]) > 0
    is_landmark = np.isin(kinds, [KIND["article"], KIND["main"]])
    has_landmark = trees.gather_up(is_landmark) > 0
    # A wrapper around the title or main content is not a sidebar, even with a class such as "with-sidebar".
    is_wrapper = trees.gather_up(kinds == KIND["main"]).astype(bool) | has_title & (
        2 * plain_chars > get_root_values(plain_chars)
    )
    is_boilerplate = (
        np.isin(kinds, BOILERPLATE_KINDS) | (hints & BOILERPLATE_HINT_MASK != 0)
    ) & ~is_wrapper
    content_chars = trees.gather_up(
        node_plain_chars
        * _BOILERPLATE_HINT_WEIGHT ** trees.gather_down(is_boilerplate).clip(max=1)
    )
    in_landmark = trees.gather_down(is_landmark) > 0
    is_titled_landmark = is_landmark & has_title
    in_titled_landmark = trees.gather_down(is_titled_landmark) > 0
    # Classify an element with a weak hint by whether it contains its text directly, as a section does.
    has_weak_hint = (hints & HINT["faint"] != 0) & ~is_boilerplate
    is_content = np.isin(kinds, _CONTENT_KINDS)
    child_chars = np.bincount(
        forest.parents[is_content], plain_chars[is_content], len(kinds)
    )
    is_section = np.where(is_content, plain_chars, child_chars) > 0.6 * chars
    features = [
        np.ones(len(kinds)),
        *(kinds == kind for kind in KIND.values()),
        *((hints & hint != 0) & ~is_wrapper for hint in HINT.values()),
        is_boilerplate,
        has_weak_hint & is_section,
        has_weak_hint & ~is_section & ~is_wrapper,
        1 - plain_chars / chars,
        (2 * plain_chars < chars) & (n_blocks > 1),
        np.log(chars) / 10,
        np.log(chars / n_blocks) / 6,
        n_blocks == 1,
        trees.gather_up(node_sentences) / n_blocks,
        plain_chars / get_root_values(plain_chars).clip(1),
        content_chars / get_root_values(content_chars).clip(1),
        has_title,
        has_title & (kinds == KIND["header"]),
        has_title & (hints & HINT["content"] != 0),
        has_landmark,
        in_landmark,
        trees.gather_down(kinds == KIND["article"]) > 0,
        get_root_values(has_landmark) & ~has_landmark & ~in_landmark,
        (get_root_values(trees.gather_up(is_titled_landmark)) > 0)
        & ~has_title
        & ~in_titled_landmark,
        trees.gather_up(kinds == KIND["control"]) / n_blocks > 0.2,
        *_core_features(forest, trees, plain_chars, is_boilerplate),
    ]
    return np.array(features, np.float32)
