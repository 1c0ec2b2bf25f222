"""End-to-end CLI tests for the corpus jobs, chained so that each job reads an upstream job's output."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from reelkin.cli import main
from reelkin.llm import queries
from reelkin.llm.jobs import COMMANDS
from reelkin.llm.kernels.linear_svm import N_FEATURES
from reelkin.llm.language_id import LanguageModel
from reelkin.llm.tables import vocabulary_path
from reelkin.llm.token_files import read_token_files
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import write_tables


def run(*args) -> None:
    main([str(arg) for arg in args], COMMANDS)


def read_parquet_rows(path, *columns: str) -> list[tuple]:
    return collect_rows(pq.read_table(path, columns=list(columns)))


def test_extracts_documents_from_crawl(spark, sample_dir, tmp_path):
    pages = read_parquet_rows(f"{sample_dir}/pages.parquet", "page_id", "url", "html")[
        :12
    ]
    write_tables(tmp_path, pages=pages)
    run("archive-pages", tmp_path / "pages.parquet", tmp_path / "crawl")
    run("read-crawl", tmp_path / "crawl", tmp_path / "fetched")
    assert_same_rows(
        read_parquet_rows(tmp_path / "fetched", "html"), [page[2:] for page in pages]
    )

    run("train-extractor", tmp_path / "fetched", tmp_path / "model")
    run("extract-text", tmp_path / "model", tmp_path / "fetched", tmp_path / "articles")
    articles = dict(read_parquet_rows(tmp_path / "articles", "doc_id", "text"))
    for page_id, html in read_parquet_rows(tmp_path / "fetched", "page_id", "html"):
        assert 0 < len(articles[page_id]) < len(html) and "</" not in articles[page_id]


def test_cleans_and_tokenizes_unlabelled_documents(spark, sample_dir, tmp_path):
    train_path = f"{sample_dir}/documents.parquet"
    text_by_lang = {
        lang: text
        for lang, text in read_parquet_rows(train_path, "lang", "text")
        if 1_000 < len(text) < 5_000
    }
    clean = text_by_lang["en"]
    contaminated = text_by_lang["fr"]
    write_tables(
        tmp_path,
        documents=[(1, clean), (2, clean), (3, contaminated), (4, "42")],
        benchmark=[(1, contaminated)],
    )
    run("train-languages", train_path, tmp_path / "model")
    run(
        "keep-languages",
        tmp_path / "model",
        tmp_path / "documents.parquet",
        tmp_path / "known",
    )
    run("deduplicate", tmp_path / "known", tmp_path / "distinct")
    run(
        "decontaminate",
        tmp_path / "distinct",
        tmp_path / "benchmark.parquet",
        tmp_path / "clean",
    )
    assert read_parquet_rows(tmp_path / "clean", "doc_id", "text") == [(1, clean)]

    run(
        "encode",
        tmp_path / "clean",
        vocabulary_path("byte_bpe_50k.tiktoken"),
        tmp_path / "ids",
    )
    run(
        "write-tokens",
        tmp_path / "clean",
        vocabulary_path(queries.TOKENIZER_FILE),
        tmp_path / "tokens",
    )
    tokens_df = read_token_files(spark, f"{tmp_path}/tokens").select("doc_id", "ids")
    assert_same_rows(tokens_df, read_parquet_rows(tmp_path / "ids", "doc_id", "ids"))


def test_searches_saved_vector_index(spark, tmp_path):
    write_tables(
        tmp_path, embeddings=[(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.5, 0.5])]
    )
    query_dir = write_tables(tmp_path / "later", embeddings=[(9, [0.0, 1.0])])
    run("index-vectors", tmp_path / "embeddings.parquet", tmp_path / "index")
    run(
        "search-vectors",
        tmp_path / "index",
        f"{query_dir}/embeddings.parquet",
        tmp_path / "best",
        "--k",
        2,
    )
    assert_same_rows(
        pq.read_table(tmp_path / "best"), [(9, 1, 2, 65_536), (9, 2, 3, 32_768)]
    )


def test_writes_reports_without_overwriting_existing_tables(spark, tmp_path):
    # The conversation turn and the licence are synthetic.
    license_text = "Anyone may hum this tune."
    write_tables(
        tmp_path,
        documents=[(1, license_text.upper()), (2, None)],
        conversations=[(1, 0, "user", "a < b")],
    )
    pq.write_table(
        pa.table({"license_id": ["Hum-1"], "text": [license_text]}), tmp_path / "own"
    )
    run(
        "scan-licenses",
        tmp_path / "documents.parquet",
        tmp_path / "found",
        "--licenses",
        tmp_path / "own",
    )
    run("format-chats", tmp_path / "conversations.parquet", tmp_path / "chats")
    with pytest.raises(AnalysisException, match="already exists"):
        run("format-chats", tmp_path / "conversations.parquet", tmp_path / "found")
    assert_same_rows(
        read_parquet_rows(tmp_path / "found", "doc_id", "has_license"),
        [(1, True), (2, False)],
    )
    assert read_parquet_rows(tmp_path / "chats", "formatted") == [
        ("<turn user>a &lt; b</turn>\n",)
    ]


@pytest.mark.parametrize("families, n_machines", [([], 0), ([["de", "en"], ["fr"]], 2)])
def test_language_model_save_load_round_trip(spark, tmp_path, families, n_machines):
    rng = np.random.default_rng(0)
    languages = sum(families, [])
    matrices = (
        rng.random((n_rows, N_FEATURES), np.float32)
        for n_rows in (n_machines, len(languages))
    )
    model = LanguageModel(families, *matrices, dict.fromkeys(languages, 2.5))
    model.save(spark, str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert loaded.families == families and np.array_equal(
        loaded.machines, model.machines
    )
    assert loaded.floors == model.floors and np.array_equal(
        loaded.profiles, model.profiles
    )


def test_collapses_repeats_then_counts_truncates_and_aligns_tokens(spark, tmp_path):
    write_tables(tmp_path, documents=[(1, "so " * 9 + "it ends here"), (2, "short")])
    vocab_paths = [
        vocabulary_path(name) for name in (queries.TOKENIZER_FILE, queries.PIECES_FILE)
    ]
    run("find-loops", tmp_path / "documents.parquet", tmp_path / "loops")
    run("collapse-loops", tmp_path / "documents.parquet", tmp_path / "collapsed")
    run("count-tokens", tmp_path / "collapsed", vocab_paths[0], tmp_path / "counted")
    run("truncate", tmp_path / "counted", 3, tmp_path / "cut")
    run("compare-budgets", tmp_path / "counted", tmp_path / "budgets", 3, 4)
    run("align-tokens", tmp_path / "cut", *vocab_paths, tmp_path / "aligned")
    assert read_parquet_rows(tmp_path / "loops", "doc_id", "n_dropped") == [
        (1, 8),
        (2, 0),
    ]
    assert read_parquet_rows(tmp_path / "cut", "text", "is_truncated") == [
        ("so it ends", True),
        ("short", False),
    ]
    assert_same_rows(
        read_parquet_rows(tmp_path / "budgets", "budget", "tokens_lost"),
        [(3, 1), (4, 0)],
    )
    assert_same_rows(
        read_parquet_rows(tmp_path / "aligned/scores", "doc_id", "n_best"),
        [(1, 3), (2, 1)],
    )
