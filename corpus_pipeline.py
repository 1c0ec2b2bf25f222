"""Corpus pipeline: language identification, near-deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last are filters that drop rejected documents and leave the rest unchanged. Every stage accepts an
empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm.decontamination import drop_contaminated
from reelkin.llm.language_id import LanguageModel, drop_unidentified
from reelkin.llm.queries import encode_byte_bpe_with_digests
from reelkin.llm.simhash import drop_near_duplicates
from reelkin.llm.tables import read_table
from reelkin.sources.scratch import materialize_in_scope


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents it cannot identify.

    Drops texts that are null, empty or have no letters, and those whose n-grams match no learned language.
    A null label alone does not exclude a document. Raises ``ValueError`` if there are texts but no labels.
    """
    return drop_unidentified(docs, LanguageModel.fit(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id (nulls last) per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE, treating null text as empty.

    Returns the token ids and offsets, with digests of these and of the decoded text.
    """
    return encode_byte_bpe_with_digests(docs)


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage and releasing its temporary tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_in_scope(spark, stage, spark, docs, sf_dir)
    return docs
