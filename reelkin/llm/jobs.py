"""Batch jobs that run the corpus operators against input and output paths.

Tables are stored as Parquet. Output paths must not already exist, which prevents accidentally
overwriting a corpus. Only models and indexes can be saved to an existing path, as a new version.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reelkin.llm import (
    captures,
    chat,
    periodic_runs,
    simhash,
    token_alignment,
    token_counts,
    warc,
)
from reelkin.llm.byte_bpe import ByteBpe, read_ranks
from reelkin.llm.decontamination import drop_contaminated
from reelkin.llm.html_extraction import (
    ExtractionModel,
    bootstrap_labels,
    extract_main_text,
)
from reelkin.llm.json_tokenizer import tokenize
from reelkin.llm.kernels.http_bodies import MAX_BODY_BYTES
from reelkin.llm.kernels.periods import RunRule
from reelkin.llm.kernels.spaced_seeds import SeedScheme
from reelkin.llm.language_id import LanguageModel, drop_unidentified
from reelkin.llm.licenses import scan_licenses
from reelkin.llm.pivot_search import PivotIndex, quantize
from reelkin.llm.token_files import write_token_files
from reelkin.sources.scratch import frees_scratch, materialize

log = logging.getLogger("reelkin")

# The report is stored inside the table directory; the leading underscore makes table readers skip it.
DAMAGE_FOLDER = "_damage"


@frees_scratch
def archive_pages(
    spark: SparkSession, pages: str, archives: str, min_revisit_bytes: int = 0
) -> None:
    """Write pages (page_id, url, html) as WARC files, with revisit records for duplicate payloads."""
    warc.write_archives(spark.read.parquet(pages), archives, min_revisit_bytes)


@frees_scratch
def read_crawl(
    spark: SparkSession, archives: str, pages: str, largest_body: int = MAX_BODY_BYTES
) -> None:
    """Assemble captures from a directory of WARC files and write the decoded HTML pages.

    Corrupt byte ranges are skipped and reported in PAGES/_damage.
    """
    records = materialize(warc.read_records(spark, archives))
    captures.extract_html_pages(
        captures.assemble_captures(records), largest_body
    ).write.parquet(pages)
    corrupt_records = warc.report_corrupt_records(records)
    corrupt_records.write.parquet(f"{pages}/{DAMAGE_FOLDER}")
    if n_corrupt := corrupt_records.count():
        log.warning(
            "Skipped %s damaged stretches; see %s/%s.", n_corrupt, pages, DAMAGE_FOLDER
        )


@frees_scratch
def train_extractor(spark: SparkSession, pages: str, model: str) -> None:
    """Train an article extractor on the main_text column, or on markup-derived labels if it is missing."""
    df = spark.read.parquet(pages)
    ExtractionModel.fit(df if "main_text" in df.columns else bootstrap_labels(df)).save(
        spark, model
    )


@frees_scratch
def extract_text(spark: SparkSession, model: str, pages: str, documents: str) -> None:
    """Extract each page's article with a saved model and write it as a document with the page's id."""
    articles = extract_main_text(
        spark.read.parquet(pages), ExtractionModel.load(spark, model)
    )
    articles.withColumnRenamed("page_id", "doc_id").write.parquet(documents)


@frees_scratch
def train_languages(spark: SparkSession, labelled: str, model: str) -> None:
    """Train a language identification model on a table with text and lang columns."""
    LanguageModel.fit(spark.read.parquet(labelled)).save(spark, model)


@frees_scratch
def keep_languages(
    spark: SparkSession, model: str, documents: str, output: str, min_score: float = 0.0
) -> None:
    """Filter documents to the languages supported by a saved model."""
    filtered = drop_unidentified(
        spark.read.parquet(documents), LanguageModel.load(spark, model), min_score
    )
    filtered.write.parquet(output)


@frees_scratch
def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> None:
    """Remove near-duplicate documents, keeping the one with the smallest id in each group."""
    deduplicated = simhash.drop_near_duplicates(
        spark.read.parquet(documents), shingle_words, max_distance
    )
    deduplicated.write.parquet(output)


@frees_scratch
def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    shortest_item: int = SeedScheme.shortest_item,
) -> None:
    """Drop documents that contain a passage from a benchmark (item_id, text).

    All items are checked regardless of length, unless a minimum word count is specified.
    """
    tables = map(spark.read.parquet, (documents, benchmark))
    scheme = SeedScheme(shortest_item=shortest_item)
    drop_contaminated(*tables, scheme).write.parquet(output)


@frees_scratch
def report_licenses(
    spark: SparkSession, documents: str, output: str, licenses: str | None = None
) -> None:
    """Report each document's licences, using the built-in set or a reference table (license_id, text)."""
    custom_licenses = spark.read.parquet(licenses) if licenses else None
    scan_licenses(spark.read.parquet(documents), custom_licenses).write.parquet(output)


@frees_scratch
def format_chats(
    spark: SparkSession, messages: str, output: str, trained_role: str = "assistant"
) -> None:
    """Format messages (conv_id, turn, role, and parts or text) with loss spans and placeholders."""
    df = spark.read.parquet(messages)
    if "parts" not in df.columns:
        df = df.withColumn("parts", chat.text_parts("text"))
    chat.format_conversations(df, trained_role=trained_role).write.parquet(output)


@frees_scratch
def encode_documents(
    spark: SparkSession, documents: str, ranks_file: str, output: str
) -> None:
    """Write each document's byte-level BPE token ids and offsets, using a local ranks file."""
    ByteBpe(spark, read_ranks(ranks_file)).encode(
        spark.read.parquet(documents)
    ).write.parquet(output)


@frees_scratch
def write_tokens(
    spark: SparkSession,
    documents: str,
    tokenizer_file: str,
    output: str,
    end_id: int | None = None,
) -> None:
    """Tokenize documents with a local tokenizer definition and write Huffman-coded files in id order."""
    write_token_files(
        tokenize(spark.read.parquet(documents), tokenizer_file, end_id, packed=True),
        output,
    )


def find_loops(
    spark: SparkSession,
    documents: str,
    output: str,
    min_length: int = RunRule.min_length,
    min_repeats: int = RunRule.min_repeats,
) -> None:
    """Report the spans in each document where a word or phrase repeats consecutively."""
    report = periodic_runs.report_runs(
        spark.read.parquet(documents), RunRule(min_length, min_repeats)
    )
    report.drop("collapsed").write.parquet(output)


def collapse_loops(
    spark: SparkSession,
    documents: str,
    output: str,
    min_length: int = RunRule.min_length,
    min_repeats: int = RunRule.min_repeats,
) -> None:
    """Write the documents with each run of consecutive repeats collapsed to its first occurrence."""
    rule = RunRule(min_length, min_repeats)
    periodic_runs.collapse_runs(spark.read.parquet(documents), rule).write.parquet(
        output
    )


@frees_scratch
def align_tokenizers(
    spark: SparkSession, documents: str, file_a: str, file_b: str, output: str
) -> None:
    """Align two local tokenizers on documents and write OUTPUT/alignments, OUTPUT/pairs and OUTPUT/scores."""
    aligned = token_alignment.align_tokens(
        spark.read.parquet(documents), file_a, file_b
    ).drop("groups")
    aligned.write.parquet(f"{output}/alignments", compression="zstd")
    aligned = spark.read.parquet(f"{output}/alignments").select(
        "doc_id", "n_links", "pairs", "pair_links"
    )
    token_alignment.count_pairs(aligned).write.parquet(f"{output}/pairs")
    scores = token_alignment.score_links(aligned, spark.read.parquet(f"{output}/pairs"))
    scores.write.parquet(f"{output}/scores")


def count_tokens(
    spark: SparkSession, documents: str, tokenizer_file: str, counted: str
) -> None:
    """Write each document with token counts for all its prefixes, using a local tokenizer definition."""
    prefix_counts = token_counts.count_prefixes(
        spark.read.parquet(documents), tokenizer_file
    )
    # Adjacent counts are close, so delta encoding needs only a few bits per value.
    delta_encoding_options = {
        "parquet.enable.dictionary": False,
        "parquet.writer.version": "v2",
    }
    prefix_counts.write.options(**delta_encoding_options).parquet(counted)


def truncate_documents(
    spark: SparkSession, counted: str, budget: int, output: str
) -> None:
    """Truncate documents to the longest prefix within a token budget, using precomputed token counts."""
    token_counts.truncate(spark.read.parquet(counted), budget).drop(
        "counts"
    ).write.parquet(output)


def compare_budgets(
    spark: SparkSession, counted: str, output: str, budgets: Sequence[int]
) -> None:
    """Report how many documents, tokens and characters each token budget would truncate."""
    token_counts.budget_report(spark.read.parquet(counted), budgets).write.parquet(
        output
    )


@frees_scratch
def index_vectors(spark: SparkSession, embeddings: str, index: str) -> None:
    """Quantize embeddings (vec_id, embedding) and save them as an index with their pivot distances."""
    PivotIndex.build(quantize(spark.read.parquet(embeddings))).save(spark, index)


@frees_scratch
def search_vectors(
    spark: SparkSession, index: str, queries: str, output: str, k: int = 5
) -> None:
    """Find each query's top-k matches by inner product in a saved index, excluding its own vec_id."""
    PivotIndex.load(spark, index).search(
        quantize(spark.read.parquet(queries)), k
    ).write.parquet(output)


COMMANDS: dict[str, Callable] = {
    "archive-pages": archive_pages,
    "read-crawl": read_crawl,
    "train-extractor": train_extractor,
    "extract-text": extract_text,
    "train-languages": train_languages,
    "keep-languages": keep_languages,
    "deduplicate": deduplicate,
    "decontaminate": decontaminate,
    "scan-licenses": report_licenses,
    "format-chats": format_chats,
    "encode": encode_documents,
    "write-tokens": write_tokens,
    "find-loops": find_loops,
    "collapse-loops": collapse_loops,
    "align-tokens": align_tokenizers,
    "count-tokens": count_tokens,
    "truncate": truncate_documents,
    "compare-budgets": compare_budgets,
    "index-vectors": index_vectors,
    "search-vectors": search_vectors,
}
