"""Test the pipeline with injected rows for each filter stage, and every query on empty tables."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelkin.llm import queries
from reelkin.llm.tables import read_table
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import write_tables

QUERIES = [
    corpus_pipeline.run,
    queries.top_inner_products,
    queries.simhash_groups,
    queries.byte_bpe_round_trip,
    queries.token_file_round_trip,
    queries.warc_round_trip,
    queries.benchmark_contamination,
    queries.held_out_languages,
    queries.page_main_texts,
    queries.document_licenses,
]

# Synthetic benchmark question.
QUESTION = "which of the seven small green boats left the northern harbour before the first storm arrived"


def test_each_stage_drops_only_expected_rows(spark, sample_dir, tmp_path):
    sample = collect_rows(pq.read_table(f"{sample_dir}/documents.parquet"))
    row_by_length_bucket = {
        len(row[1]) // 60: row for row in sample if 1_000 < len(row[1]) < 5_000
    }
    valid_rows = list(
        {row[1][500:520]: row for row in row_by_length_bucket.values()}.values()
    )
    _, text, lang, *_ = valid_rows[0]
    long_text_row = (
        5_000,
        " ".join(row[1] for row in sample if row[2] == "fr"),
        None,
        None,
        None,
    )
    near_duplicate = f"{long_text_row[1]} les"
    null_id_row = (None, *valid_rows.pop()[1:])
    valid_rows += [long_text_row, null_id_row]
    dropped_by_stage = {
        "language_id": [
            (6_000, None, "en"),
            (6_001, "", None),
            (6_002, "12 + 30 = 42", "de"),
        ],
        "simhash_near_dedup": [
            valid_rows[1],
            null_id_row,
            (7_000, text, lang),
            (7_001, near_duplicate, "fr"),
        ],
        "benchmark_decontamination": [
            (8_000, f"{text[:900]} {QUESTION.replace('green', 'red')}", lang)
        ],
    }
    rows = valid_rows + [
        row for stage_rows in dropped_by_stage.values() for row in stage_rows
    ]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, QUESTION)])

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    documents_df = source_df = read_table(spark, data_dir, "documents")
    for name, stage in filter_stages:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert documents_df.columns == source_df.columns
        assert_same_rows(
            documents_df.select("doc_id", "text"), [row[:2] for row in rows]
        )
    encoded = encode(spark, documents_df, data_dir).toArrow()
    digests_df = documents_df.selectExpr("doc_id", "sha2(text, 256)")
    assert_same_rows(encoded.select(["doc_id", "decoded_sha256"]), digests_df)
    assert_same_rows(corpus_pipeline.run(spark, data_dir), encoded)


@pytest.fixture(scope="module")
def on_empty_tables(side_by_side, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def run_query(spark, query):
        return query(spark, data_dir).collect()

    return {query: side_by_side(run_query, query) for query in QUERIES}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(on_empty_tables, query):
    assert on_empty_tables[query].result() == []
