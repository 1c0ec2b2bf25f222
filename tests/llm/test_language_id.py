"""Test language identification accuracy on held-out data, and its components against reference implementations."""

import math
import random
import re
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelkin.llm import queries
from reelkin.llm.kernels import linear_svm, sections
from reelkin.llm.kernels.linear_svm import (
    N_FEATURES,
    SparseRows,
    predict_one_vs_one,
    fit_svm,
    gram_features,
)
from reelkin.llm.language_id import LanguageModel, drop_unidentified, identify_languages
from reelkin.llm.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    make_edge_case_documents,
    table,
    write_tables,
)


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    n_rows, n_cols = matrix.shape
    return SparseRows(
        np.tile(np.arange(n_cols), n_rows),
        matrix.ravel(),
        np.arange(n_rows + 1) * n_cols,
    )


@pytest.fixture(scope="module")
def sample(sample_dir):
    return collect_rows(
        pq.read_table(
            f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "lang"]
        )
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return LanguageModel.fit(
        read_table(spark, sample_dir, "documents"), rows_per_side=100
    )


def test_features_match_per_text_ngram_frequencies():
    texts = ["", "Abab, AB!", "12 ?", "é", "", "ba  ab"]
    for order, rows in enumerate(gram_features(pa.array(texts)), start=1):
        for text, values in zip(texts, np.split(rows.values, rows.offsets[1:-1])):
            tokens = re.findall(r"[^\W\d]+", text.lower())
            padded = f" {' '.join(tokens)} " if tokens else ""
            ngrams = Counter(
                padded[i : i + order] for i in range(len(padded) - order + 1)
            )
            assert sorted(4 * values**2) == pytest.approx(
                sorted(n / ngrams.total() for n in ngrams.values())
            )


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 3)).astype(np.float32)
    labels = np.repeat([1, -1], 30)
    features[:30, 0] += 2
    weights = fit_svm(to_sparse_rows(features), labels, cost=0.5, epochs=300)[:3]
    slack = np.maximum(0, 1 - labels * (features @ weights))
    assert weights == pytest.approx(2 * 0.5 * (slack * labels) @ features, abs=1e-3)


def test_one_vs_one_selects_by_votes_and_breaks_ties_by_min_margin():
    margins = np.array([[1, 2, 9], [-1, 5, 0.5], [1, -0.2, 0.1], [0, 0, 0]])
    predictions, min_margins = predict_one_vs_one(
        [to_sparse_rows(margins)], np.eye(3, N_FEATURES), 3
    )
    assert (predictions.tolist(), min_margins.tolist()) == (
        [0, 1, 2, 0],
        [1, 0.5, -0.1, 0],
    )


def test_trains_classifiers_between_and_within_language_families(model):
    assert model.families == [["de", "en"], ["es", "fr"]]
    assert len(model.machines) == 3


def test_identifies_held_out_documents_without_label_leakage(spark, tmp_path, sample):
    held_out_ids = {
        doc_id for doc_id, *_ in sample if crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        (doc_id, text, "xx" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in sample
    ]
    rows = collect_rows(
        queries.held_out_languages(spark, write_tables(tmp_path, documents=masked_rows))
    )
    true_labels = {doc_id: lang for doc_id, _, lang in sample}
    assert {
        doc_id for doc_id, is_held_out, *_ in rows if is_held_out
    } == held_out_ids and len(rows) == len(sample)
    assert all(lang != "xx" and 0 <= score <= 1 for *_, lang, score in rows)
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, is_held_out, lang, _ in rows
                if is_held_out
            ]
        )
        > 0.98
    )


def test_classification_uses_full_text(model, sample):
    english, french = (
        " ".join(text for _, text, label in sample if label == lang)
        for lang in ("en", "fr")
    )
    assert (
        model.classify(pa.array([english[:50_000] + french]))[0]["lang"].as_py() == "fr"
    )


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(
    spark, tmp_path, model, sample
):
    rows = make_edge_case_documents()
    predictions_df = identify_languages(
        table(spark, tmp_path / "odd", "documents", rows), model
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "lang_pred = 'und' AND score = 0"), expected
    )

    valid_rows = [row for row in sample if len(row[1]) > 500][:50]
    documents_df = table(
        spark, tmp_path / "mixed", "documents", [*valid_rows, valid_rows[0], *rows[:3]]
    )
    filtered_df = drop_unidentified(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang"), [*valid_rows, valid_rows[0]]
    )


def test_training_is_invariant_to_partitioning_and_duplicates(spark, sample_dir, model):
    documents_df = read_table(spark, sample_dir, "documents")
    retrained_model = LanguageModel.fit(
        documents_df.union(documents_df).repartition(5), rows_per_side=100
    )
    assert (retrained_model.machines == model.machines).all()


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0.0)), ("tlh", ("tlh", 1.0))]
)
def test_handles_zero_or_one_training_label(spark, tmp_path, label, expected):
    data_dir = write_tables(
        tmp_path, documents=[(0, "some words", label), (1, None, "en")]
    )
    predictions_df = queries.held_out_languages(spark, data_dir).drop("held_out")
    assert_same_rows(predictions_df, [(0, *expected), (1, "und", 0.0)])


def reference_prediction(model: LanguageModel, text: str) -> tuple[str, float]:
    code_points = [0, *map(ord, "\0".join(re.findall(r"[^\W\d_]+", text.lower()))), 0]
    features = {}
    for order in range(4):
        bucket_counts = Counter()
        for ngram, count in Counter(
            zip(*(code_points[i:] for i in range(order + 1)))
        ).items():
            ngram_hash = 0
            for code_point in ngram:
                ngram_hash = (ngram_hash ^ code_point + 1) * 0x9E3779B1 % 2**32
            bucket_counts[order << 14 | ngram_hash >> 18] += count
        features |= {
            bucket: math.sqrt(count / bucket_counts.total() / 4)
            for bucket, count in bucket_counts.items()
        }
    margins = iter(model.machines[:, list(features)] @ list(features.values()))

    def predict_class(n_classes: int) -> tuple[int, float]:
        class_margins = [[math.inf] for _ in range(n_classes)]
        for first, second in combinations(class_margins, 2):
            first.append(margin := next(margins))
            second.append(-margin)
        best = max(
            range(n_classes),
            key=lambda i: (sum(m > 0 for m in class_margins[i]), min(class_margins[i])),
        )
        return best, min(class_margins[best])

    family, family_margin = predict_class(len(model.families))
    member, margin = [predict_class(len(members)) for members in model.families][family]
    return model.families[family][member], math.tanh(
        2 * max(0, min(margin, family_margin))
    )


def test_predictions_match_python_reference(model, sample):
    texts = [text for _, text, _ in sample[:80]] + EDGE_CASE_TEXTS[3:5]
    for text, actual in zip(texts, model.classify(pa.array(texts)).to_pylist()):
        language, score = reference_prediction(model, text)
        assert (actual["lang"], actual["score"]) == (
            language,
            pytest.approx(score, abs=1e-4),
        )


def test_section_splitting_preserves_features(sample, monkeypatch):
    texts = pa.array(
        [
            sample[0][1],
            "",
            "ab",
            "1 " * 40 + "a " + "2 " * 40 + "é b",
            "3 " * 40,
            "x",
            "y " * 30,
        ]
    )
    unsplit_features = list(gram_features(texts))
    for module in (linear_svm, sections):
        monkeypatch.setattr(module, "SECTION_BYTES", 10)
    for expected, actual in zip(unsplit_features, gram_features(texts), strict=True):
        assert all(map(np.array_equal, expected, actual))


# Synthetic sentences in languages missing from the sample, plus gibberish.
UNSUPPORTED_LANGUAGE_TEXTS = [
    "Talvella järvi jäätyy, ja lapset luistelevat sen yli kouluun joka aamu.",
    "Wczoraj wieczorem poszliśmy z przyjaciółmi nad rzekę, żeby łowić ryby.",
    "ذهب الأطفال إلى المدرسة في الصباح الباكر",
    "asdf jkl qwer zxcv hjkl sdfg poiu mnbv lkjh wert",
]


def test_drops_unknown_languages_and_keeps_known_languages(
    spark, tmp_path, model, sample
):
    documents_df = table(
        spark,
        tmp_path,
        "documents",
        [
            *sample,
            *assign_doc_ids(
                UNSUPPORTED_LANGUAGE_TEXTS, first_id=-len(UNSUPPORTED_LANGUAGE_TEXTS)
            ),
        ],
    )
    retained_ids = [
        doc_id
        for (doc_id,) in collect_rows(
            drop_unidentified(documents_df, model).select("doc_id")
        )
    ]
    assert min(retained_ids) >= 0 and len(retained_ids) >= 0.998 * len(sample)


def test_unlabelled_corpus_raises_instead_of_dropping_all_rows(spark, tmp_path):
    documents_df = table(
        spark, tmp_path, "documents", [(1, "some words"), (2, "42", "en")]
    )
    empty_model = LanguageModel.fit(documents_df)
    with pytest.raises(ValueError, match="no language"):
        drop_unidentified(documents_df, empty_model)
    assert (
        drop_unidentified(documents_df.filter("doc_id = 2"), empty_model).collect()
        == []
    )


def test_clusters_sixty_synthetic_languages_into_families(spark, tmp_path):
    def generate_syllables(seed: str, count: int) -> list[str]:
        rng = random.Random(seed)
        return [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3))
            for _ in range(count)
        ]

    def generate_text(label: str, doc_id: int) -> str:
        rng = random.Random(f"{label}{doc_id}")
        syllables = generate_syllables(label[0], 20) + generate_syllables(label, 8)
        return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(30))

    families = [
        [f"{family}x{member}" for member in "abcde"] for family in "abcdefghijkl"
    ]
    labels = sum(families, [])
    rows = [
        (doc_id, generate_text(label, doc_id), label)
        for label in labels
        for doc_id in range(6)
    ]
    trained_model = LanguageModel.fit(table(spark, tmp_path, "documents", rows))
    assert trained_model.families == families
    predictions = trained_model.classify(
        pa.array([generate_text(label, -1) for label in labels])
    )
    assert predictions.field("lang").to_pylist() == labels
