"""Predefined queries over the corpus tables. Each takes a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import captures, token_alignment, token_files, warc
from reelkin.llm.byte_bpe import ByteBpe, read_ranks
from reelkin.llm.decontamination import build_contamination_report
from reelkin.llm.html_extraction import (
    ExtractionModel,
    bootstrap_labels,
    extract_main_text,
)
from reelkin.llm.json_tokenizer import tokenize
from reelkin.llm.language_id import LanguageModel, identify_languages
from reelkin.llm.licenses import scan_licenses
from reelkin.llm.pivot_search import PivotIndex, quantize
from reelkin.llm.simhash import near_duplicate_groups
from reelkin.llm.tables import read_table, vocabulary_path
from reelkin.llm.token_counts import count_prefixes
from reelkin.operators.joins import lookup_join
from reelkin.sources.scratch import materialize, new_scratch_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
END_ID = 2
TOKEN_LIMIT = 1_024

QUERY_EVERY = 50
N_NEIGHBOURS = 5

N_FOLDS = 4
HELD_OUT_FOLD = 2


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantized inner product."""
    index = PivotIndex.build(quantize(read_table(spark, data_dir, "embeddings")))
    return index.search(
        index.table.filter(F.col("vec_id") % QUERY_EVERY == 0), N_NEIGHBOURS
    )


TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_EVERY} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= {N_NEIGHBOURS}
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest document id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def encode_byte_bpe_with_digests(documents: DataFrame) -> DataFrame:
    """Return each document's token ids and offsets, with SHA-256 digests of the ids and decoded bytes."""
    tokenizer = ByteBpe(documents.sparkSession, read_ranks(vocabulary_path(RANKS_FILE)))
    return tokenizer.encode(documents, round_trip=True).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        "offsets",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded bytes."""
    return encode_byte_bpe_with_digests(read_table(spark, data_dir, "documents")).drop(
        "ids", "offsets"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token files, read them back and summarize each document."""
    documents = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    tokens = tokenize(documents, vocabulary_path(TOKENIZER_FILE), END_ID, packed=True)
    token_files.write_token_files(tokens, output_dir)
    return token_files.read_token_files(spark, output_dir, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read the captures back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = materialize(warc.read_records(spark, archive_dir, payloads=False))
    pages = materialize(
        captures.assemble_captures(records).select(
            "capture_id",
            captures.get_metadata_field("page-id").cast("long").alias("page_id"),
            *(
                f"response.{name}"
                for name in ("payload_bytes", "payload_digest", "record_type")
            ),
            F.col("response.refers_to").alias("original_id"),
        )
    )
    revisited_ids = materialize(pages.select("original_id").dropna().distinct())
    originals = pages.selectExpr("capture_id AS original_id", "page_id AS refers_to")
    originals = materialize(
        lookup_join(originals, revisited_ids, "original_id", "left_semi")
    )
    return lookup_join(pages, originals, "original_id", "left").drop(
        "capture_id", "original_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(documents, benchmark)


def held_out_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on all but the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    predictions = identify_languages(
        documents, LanguageModel.fit(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, ExtractionModel.fit(bootstrap_labels(pages)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    paths = map(vocabulary_path, (TOKENIZER_FILE, PIECES_FILE))
    aligned = token_alignment.align_tokens(
        read_table(spark, data_dir, "documents"), *paths, positions=False
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    materialized = materialize(
        aligned.withColumn("groups_sha256", digest).drop("groups"), compression="zstd"
    )
    scored = token_alignment.score_links(
        materialized, materialize(token_alignment.count_pairs(materialized))
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return scored.select("doc_id", *count_columns, "groups_sha256", "is_aligned")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length limit."""
    counts = count_prefixes(
        read_table(spark, data_dir, "documents"), vocabulary_path(TOKENIZER_FILE)
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )
