"""Extract the main text of web pages with a tree-structured CRF over their DOM nodes.

Each node is classified as *frame* (wrapping the article), *content* or *boilerplate*. Parent-child
potentials propagate evidence through the tree, so a short paragraph can be kept based on its neighbours
and a well-written comment dropped based on its container. Weights are trained on a bounded sample of
labelled pages. Extraction is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import accumulate, compress, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.kernels.arrays import binary_column, flatten_bytes, lengths_to_offsets
from reelkin.llm.kernels.dom import (
    HINT,
    KIND,
    BOILERPLATE_HINT_MASK,
    Forest,
    parse_pages,
)
from reelkin.llm.kernels.node_features import BOILERPLATE_KINDS, node_features
from reelkin.llm.kernels.tree_crf import Trees, fit_weights
from reelkin.llm.page_layouts import generate_pages
from reelkin.llm.rows import sanitize_text
from reelkin.llm.tasks import map_batches
from reelkin.sources.outputs import publish, read_published
from reelkin.sources.scratch import materialize

STATES = FRAME, CONTENT, BOILERPLATE = range(3)

BLOCK_SEPARATOR = "\n\n"

_EXAMPLES_SCHEMA = "draw bigint, n_nodes bigint, shape binary, features binary"


def _page_spans(forest: Forest) -> list[slice]:
    """Return each page's slice of the forest's blocks."""
    offsets = np.searchsorted(
        forest.pages[forest.blocks], np.arange(forest.pages.max(initial=-1) + 2)
    )
    return [slice(*span) for span in pairwise(offsets.tolist())]


def _join_content_blocks(forest: Forest, node_mask: np.ndarray) -> list[str]:
    """Concatenate each page's selected blocks. Within a line, add a space only where the source had one."""
    block_mask = node_mask[forest.blocks].tolist()
    n_spaces = list(accumulate(forest.spaced))

    def render_line(blocks: Iterable[int]) -> str:
        unspaced_runs = groupby(blocks, n_spaces.__getitem__)
        return " ".join(
            ["".join(map(forest.texts.__getitem__, run)) for _, run in unspaced_runs]
        )

    def render_page(span: slice) -> str:
        by_line = groupby(
            compress(range(span.start, span.stop), block_mask[span]),
            forest.lines.__getitem__,
        )
        return BLOCK_SEPARATOR.join([render_line(blocks) for _, blocks in by_line])

    return list(map(render_page, _page_spans(forest)))


def _label_node_states(
    forest: Forest, trees: Trees, main_texts: list[str]
) -> np.ndarray:
    """Label nodes by aligning blocks with the main text. Nodes above its innermost container are the frame."""
    is_main = np.zeros(len(forest.kinds), bool)
    in_boilerplate = forest.hints[forest.parents] & BOILERPLATE_HINT_MASK != 0
    blocks = forest.blocks
    is_part_of_line = np.bincount(forest.lines, minlength=1)[forest.lines] > 1
    for span, main_text in zip(_page_spans(forest), main_texts):
        target_blocks = [
            " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
        ]
        for start, _, size in SequenceMatcher(
            None, forest.texts[span], target_blocks
        ).get_matching_blocks():
            is_main[blocks[span][start : start + size]] = True
        target_text = " ".join(target_blocks)
        for index in span.start + np.flatnonzero(is_part_of_line[span]):
            is_main[blocks[index]] = (
                forest.texts[index] in target_text and not in_boilerplate[blocks[index]]
            )
    n_main = trees.gather_up(is_main)
    has_all_content = (n_main == n_main[trees.roots][forest.pages]) & ~is_main
    is_frame = trees.gather_up(has_all_content) > 1
    non_content_states = np.where(forest.parents < 0, FRAME, BOILERPLATE)
    return np.select([n_main == 0, is_frame], [non_content_states, FRAME], CONTENT)


def _sample_pages(pages: DataFrame, n_pages: int) -> DataFrame:
    """Sample the distinct pages with the smallest hashes, prepended as ``draw``. Other pages are not shuffled."""
    hashed = pages.select(F.xxhash64(*pages.columns).alias("draw"), "*")
    [max_hash] = (
        hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(n_pages)
        .agg(F.max("draw"))
        .first()
    )
    return hashed.filter(F.col("draw") <= F.lit(max_hash)).distinct()


def _label_by_markup(sources: pa.Array) -> list:
    forest = parse_pages(sources.to_pylist())
    trees = Trees(forest.parents, forest.depths)
    is_article = forest.kinds == KIND["article"]
    has_title = trees.gather_up(forest.kinds == KIND["title"]) > 0
    is_boilerplate = (
        np.isin(forest.kinds, BOILERPLATE_KINDS)
        | (forest.hints & BOILERPLATE_HINT_MASK != 0)
    ) & ~has_title
    in_article = trees.gather_down(is_article & has_title) > 0
    texts = _join_content_blocks(
        forest, in_article & (trees.gather_down(is_boilerplate) == 0)
    )
    is_unambiguous = (trees.gather_up(is_article)[trees.roots] == 1) & np.array(
        list(map(bool, texts))
    )
    is_unambiguous &= (
        trees.gather_up(in_article & (forest.hints & HINT["faint"] != 0))[trees.roots]
        == 0
    )
    return [sources.filter(is_unambiguous), list(compress(texts, is_unambiguous))]


def _build_examples(draws: pa.Array, sources: pa.Array, main_texts: pa.Array) -> list:
    """Pack each page's nodes into two binary columns: (parent offset, depth, state) and features."""
    forest = parse_pages(sources.to_pylist())
    trees = Trees(forest.parents, forest.depths)
    states = _label_node_states(forest, trees, main_texts.to_pylist())
    n_nodes = np.bincount(forest.pages)
    structure = np.array(
        [np.arange(len(states)) - forest.parents, forest.depths, states], np.int32
    )
    matrices = (structure, node_features(forest, trees).astype(np.float16))
    offsets = lengths_to_offsets(n_nodes)
    return [
        draws,
        n_nodes,
        *(
            binary_column(matrix.T.ravel(), offsets * len(matrix))
            for matrix in matrices
        ),
    ]


def bootstrap_labels(
    pages: DataFrame, n_sampled: int = 100, n_synthetic: int = 700
) -> DataFrame:
    """Generate ``html, main_text`` training data for a corpus with no manual labels.

    Of `n_sampled` pages, those with a single ``article`` containing a title are labelled from their
    markup. `n_synthetic` pages from `page_layouts` are added to cover layouts with ambiguous markup.
    """
    sample = _sample_pages(
        pages.select("page_id", sanitize_text("html")), n_sampled
    ).select("html")
    labelled = map_batches(sample, _label_by_markup, "html string, main_text string")
    return labelled.unionByName(generate_pages(pages.sparkSession, n_synthetic))


@dataclass(frozen=True)
class ExtractionModel:
    """Tree CRF with weights indexed by parent state, node state and node feature."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_pages: int = 1_000,
        max_nodes: int = 400_000,
        l2_penalty: float = 0.3,
        n_steps: int = 80,
    ) -> ExtractionModel:
        """Train on a sample of ``html, main_text`` rows, skipping rows where either is null.

        ``main_text`` holds the page's target blocks, separated by blank lines. Pages of any length are
        sampled in hash order until `max_pages` pages or `max_nodes` total nodes are reached. Parsing runs
        on the executors, and only the packed node data is collected to the driver.
        """
        labelled = labelled.dropna(subset=["html", "main_text"])
        sample = _sample_pages(
            labelled.select(sanitize_text("html"), sanitize_text("main_text")),
            max_pages,
        )
        examples = materialize(map_batches(sample, _build_examples, _EXAMPLES_SCHEMA))
        sizes = sorted(examples.select("draw", "n_nodes").collect())
        if not sizes:
            raise ValueError("There is no labelled page to learn from.")
        cutoff = min(
            np.searchsorted(np.cumsum([n for _, n in sizes]), max_nodes), len(sizes) - 1
        )
        train_set = (
            examples.filter(F.col("draw") <= sizes[cutoff].draw)
            .toArrow()
            .sort_by("draw")
        )
        structure, features = (
            flatten_bytes(train_set[name].combine_chunks())[0]
            for name in ("shape", "features")
        )
        parent_offsets, depths, states = structure.view(np.int32).reshape(-1, 3).T
        trees = Trees(
            np.where(depths > 0, np.arange(len(depths)) - parent_offsets, -1), depths
        )
        features = (
            features.view(np.float16)
            .reshape(len(states), -1)
            .T.astype(np.float64, order="C")
        )
        return cls(
            fit_weights(trees, features, states, len(STATES), l2_penalty, n_steps)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory. Any previous version stays active until the write completes."""
        publish(spark, path, {}, {"weights": self.weights.tolist()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ExtractionModel:
        """Load a model written by `save`."""
        _, settings = read_published(spark, path)
        return cls(np.array(settings["weights"]))

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's marginal probability of being content, conditioned on its whole page."""
        trees = Trees(forest.parents, forest.depths)
        joint, _ = trees.infer(
            np.tensordot(
                self.weights.astype(np.float32), node_features(forest, trees), 1
            )
        )
        return joint[:, CONTENT].sum(axis=0)

    def main_texts(self, sources: list[str], threshold: float = 0.5) -> list[str]:
        """Return the text of each page's blocks with a content marginal above `threshold`, in document order."""
        forest = parse_pages(sources)
        return _join_content_blocks(forest, self.content_marginals(forest) > threshold)


def extract_main_text(
    pages: DataFrame, model: ExtractionModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each ``page_id, url, html`` row, parsing the whole page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by
    a blank line. Pages that are null, empty or have no article produce empty text. Null ids and URLs pass
    through, duplicate rows are preserved, and other columns are ignored.
    """

    def extract_batch(page_ids: pa.Array, urls: pa.Array, sources: pa.Array) -> list:
        return [page_ids, urls, model.main_texts(sources.to_pylist(), threshold)]

    sanitized = pages.select("page_id", "url", sanitize_text("html"))
    texts = map_batches(
        sanitized, extract_batch, "page_id bigint, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
