"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear SVMs on character n-grams. Each classifier is trained on only two
classes, so its weights focus on the features that distinguish closely related languages. Each is
fitted in its own task on a bounded sample. Prediction uses the full text and requires no shuffle.

The classifiers only choose among known languages. Unknown languages are detected with a *familiarity*
score: the likelihood of a text's n-grams in the predicted language, compared with its holdout texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.kernels.arrays import (
    flatten_values,
    list_column,
    offsets_to_segment_ids,
)
from reelkin.llm.kernels.language_profiles import (
    mean_log_likelihood_ratio,
    compute_ngram_weights,
    cluster_profiles,
)
from reelkin.llm.kernels.linear_svm import (
    N_FEATURES,
    SparseRows,
    predict_one_vs_one,
    fit_svm,
    gram_features,
)
from reelkin.llm.rows import sanitize_text
from reelkin.llm.tasks import make_batch_udf, map_batches
from reelkin.operators.joins import spread
from reelkin.operators.ordering import top_per_group
from reelkin.sources.outputs import publish, read_published
from reelkin.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# ISO 639-1 codes by family. Other labels are assigned a family by n-gram similarity.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv ms su tl",
}

# The model is broadcast to every executor, and each classifier adds 256 kB.
MAX_CLASSIFIERS = 1_000

# Every Nth sampled text is held out of its language's profile to calibrate the familiarity threshold.
HOLDOUT_INTERVAL = 4

# The threshold is set this fraction below the `_OUTLIER_FRACTION` quantile of holdout familiarity.
THRESHOLD_MARGIN = 0.3
_OUTLIER_FRACTION = 0.02

# Sampling twice the target size plus this margin keeps the probability of too few rows below 1e-20.
_OVERSAMPLING_MARGIN = 60


def _get_family(label: str, families: Mapping[str, str]) -> str | None:
    code = label.lower().replace("_", "-").partition("-")[0]
    return next(
        (family for family, codes in families.items() if code in codes.split()), None
    )


def _iter_class_pairs(
    families: list[list[str]],
) -> Iterator[tuple[list[str], list[str]]]:
    """Yield the two language groups of each classifier: family pairs, then pairs within each family."""
    yield from combinations(families, 2)
    for family in families:
        yield from combinations([[language] for language in family], 2)


def _build_examples(
    labels: pa.Array, ranks: pa.Array, texts: pa.Array
) -> list[pa.Array]:
    parts = list(gram_features(texts))
    text_order = np.argsort(
        np.concatenate([offsets_to_segment_ids(part.offsets) for part in parts]),
        kind="stable",
    )
    columns, values, offsets = zip(*parts)
    columns, values = np.concatenate(columns).astype(np.int32), np.concatenate(values)
    return [
        labels,
        ranks,
        *(list_column(flat[text_order], sum(offsets)) for flat in (columns, values)),
    ]


def _select_smallest_hashes(hashes: DataFrame, sample_size: int) -> DataFrame:
    """Select the `sample_size` smallest hashes per language, with their rank in ``pos``.

    `hashes` must be distinct and materialized. Hashes are uniformly distributed, so a language's row
    count gives a cutoff that retains about twice the sample size. Only those rows are ranked,
    regardless of how many the language has.
    """
    counts = materialize(hashes.groupBy("lang").count())
    if counts.count() > MAX_CLASSIFIERS:
        raise ValueError(f"There are more than {MAX_CLASSIFIERS} different labels.")
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = hashes.join(F.broadcast(counts), "lang").filter(
        expected_rank <= 2 * sample_size + _OVERSAMPLING_MARGIN
    )
    return top_per_group(candidates.drop("count"), ["lang"], ["draw"], sample_size)


def _build_training_sample(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample each language's distinct texts by smallest hash and return their features, ranked in ``pos``."""
    texts = labelled.select(F.col("lang").cast("string"), sanitize_text("text"))
    texts = texts.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    texts = texts.withColumn("draw", F.xxhash64("text"))
    # Sample on hashes alone so that only the selected texts are shuffled.
    hashes = materialize(texts.select("lang", "draw").distinct())
    sampled_hashes = materialize(_select_smallest_hashes(hashes, rows_per_language))
    sample = (
        texts.join(F.broadcast(sampled_hashes), ["lang", "draw"])
        .select("lang", "pos", "text")
        .distinct()
    )
    schema = "lang string, pos bigint, columns array<int>, values array<float>"
    return materialize(map_batches(sample, _build_examples, schema))


def _collect_weight_matrix(weights_df: DataFrame) -> np.ndarray:
    """Collect ``machine, weights`` rows (at most `MAX_CLASSIFIERS`) into a matrix ordered by ``machine``."""
    weights, _ = flatten_values(
        weights_df.toArrow().sort_by("machine")["weights"].combine_chunks()
    )
    return weights.reshape(-1, N_FEATURES)


def _create_weights_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    indices = np.arange(len(matrix) + 1)
    weights = list_column(matrix.ravel(), indices * N_FEATURES)
    return spark.createDataFrame(
        pa.table({"machine": indices[:-1], "weights": weights})
    )


def _to_sparse_rows(columns: pa.Array, values: pa.Array) -> SparseRows:
    columns, offsets = flatten_values(columns)
    return SparseRows(columns, flatten_values(values)[0], offsets)


def _compute_profiles(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the sorted languages and their mean n-gram frequencies, excluding holdout texts."""

    def compute_mean_frequencies(key: tuple, rows: pa.Table) -> pa.Table:
        features = _to_sparse_rows(
            *(rows[name].combine_chunks() for name in ("columns", "values"))
        )
        means = np.bincount(features.columns, features.values**2, N_FEATURES) / len(
            rows
        )
        return pa.table({"lang": [key[0].as_py()], "means": [means.astype(np.float32)]})

    by_language = spread(
        sample.filter(f"pos % {HOLDOUT_INTERVAL} > 0"), "lang"
    ).groupBy("lang")
    table = by_language.applyInArrow(
        compute_mean_frequencies, "lang string, means array<float>"
    ).toArrow()
    languages, means = table.sort_by("lang").columns
    return languages.to_pylist(), flatten_values(means.combine_chunks())[0].reshape(
        -1, N_FEATURES
    )


def _compute_thresholds(
    sample: DataFrame, languages: list[str], weights: np.ndarray
) -> dict[str, float]:
    """Compute the familiarity threshold for each language with at least one holdout text."""
    weights_bc = sample.sparkSession.sparkContext.broadcast(
        dict(zip(languages, weights))
    )

    def compute_low_quantile(key: tuple, rows: pa.Table) -> pa.Table:
        features = _to_sparse_rows(
            *(rows[name].combine_chunks() for name in ("columns", "values"))
        )
        quantile = np.quantile(
            mean_log_likelihood_ratio([features], weights_bc.value[key[0].as_py()]),
            _OUTLIER_FRACTION,
        )
        return pa.table({"lang": [key[0].as_py()], "low": [float(quantile)]})

    holdout = spread(sample.filter(f"pos % {HOLDOUT_INTERVAL} = 0"), "lang").groupBy(
        "lang"
    )
    quantiles = holdout.applyInArrow(
        compute_low_quantile, "lang string, low double"
    ).collect()
    return {
        language: quantile - THRESHOLD_MARGIN * abs(quantile)
        for language, quantile in quantiles
    }


def _group_into_families(
    languages: list[str], profiles: np.ndarray, listed: Mapping[str, str]
) -> list[list[str]]:
    known_families: dict[str, list[int]] = {}
    for index, language in enumerate(languages):
        if family := _get_family(language, listed):
            known_families.setdefault(family, []).append(index)
    return [
        [languages[i] for i in family]
        for family in cluster_profiles(profiles, list(known_families.values()))
    ]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with thresholds for detecting unknown languages.

    Attributes:
        families: Language labels grouped by family.
        machines: SVM weights, one row per class pair from `_iter_class_pairs`.
        profiles: Weights from `compute_ngram_weights`, one row per language in alphabetical order.
        floors: Minimum familiarity per language. Languages with too few texts have no threshold.
    """

    families: list[list[str]]
    machines: np.ndarray
    profiles: np.ndarray
    floors: dict[str, float]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        rows_per_side: int = 1_000,
        cost: float = 10.0,
        epochs: int = 12,
        families: Mapping[str, str] = FAMILIES,
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, using at most `rows_per_side` texts per class for each classifier.

        Rows with no label or no letters are ignored, and the rest are deduplicated. Sampling is based
        on text hashes, so the model does not depend on row order or partitioning.
        Labels may be any strings; those not in `families` are clustered by n-gram similarity.
        """
        spark = labelled.sparkSession

        def fit_classifier(key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by(
                [("lang", "ascending"), ("pos", "ascending")]
            ).combine_chunks()
            features = _to_sparse_rows(
                rows["columns"].chunk(0), rows["values"].chunk(0)
            )
            weights = fit_svm(features, rows["sign"].to_numpy(), cost, epochs)
            return pa.table({"machine": [key[0].as_py()], "weights": [weights]})

        with scratch_scope(spark):
            sample = _build_training_sample(labelled, rows_per_side)
            languages, profiles = _compute_profiles(sample)
            members = _group_into_families(languages, profiles, families)
            class_pairs = list(_iter_class_pairs(members))
            if len(class_pairs) > MAX_CLASSIFIERS:
                raise ValueError(
                    f"{len(class_pairs)} machines are too many for one model."
                )
            assignments = [
                (
                    classifier_id,
                    language,
                    sign,
                    max(1, rows_per_side // len(class_languages)),
                )
                for classifier_id, class_pair in enumerate(class_pairs)
                for sign, class_languages in zip((1, -1), class_pair)
                for language in class_languages
            ]
            assignments = spark.createDataFrame(
                assignments, "machine bigint, lang string, sign int, quota bigint"
            )
            rows = spread(
                sample.join(F.broadcast(assignments), "lang").filter("pos <= quota"),
                "machine",
            )
            fitted = rows.groupBy("machine").applyInArrow(
                fit_classifier, "machine bigint, weights array<float>"
            )
            weights = compute_ngram_weights(profiles)
            return cls(
                members,
                _collect_weight_matrix(fitted),
                weights,
                _compute_thresholds(sample, languages, weights),
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory. Any previous version stays in use until the write completes."""
        tables = {
            name: _create_weights_df(spark, getattr(self, name))
            for name in ("machines", "profiles")
        }
        publish(spark, path, tables, {"families": self.families, "floors": self.floors})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by `save`."""
        tables, settings = read_published(spark, path)
        return cls(
            **settings,
            **{name: _collect_weight_matrix(table) for name, table in tables.items()},
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return ``lang, score, is_familiar`` for each text. `texts` must not contain nulls."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_familiar = np.zeros(len(texts), bool)
        if self.families:
            features = list(gram_features(texts))
            class_counts = [len(self.families), *map(len, self.families)]
            family_svms, *language_svms = np.split(
                self.machines, np.cumsum([n * (n - 1) // 2 for n in class_counts])
            )
            family_ids, family_margins = predict_one_vs_one(
                features, family_svms, len(self.families)
            )
            profiles = dict(zip(sorted(chain(*self.families)), self.profiles))
            for family_id in np.unique(family_ids):
                family, mask = self.families[family_id], (family_ids == family_id) & (
                    np.diff(features[0].offsets) > 0
                )
                family_features = [part.take(mask) for part in features]
                language_ids, margins = predict_one_vs_one(
                    family_features, language_svms[family_id], len(family)
                )
                languages[mask] = np.array(family, object)[language_ids]
                scores[mask] = np.tanh(
                    2 * np.minimum(margins, family_margins[mask]).clip(0)
                )
                for language in set(languages[mask]):
                    meets_threshold = mean_log_likelihood_ratio(
                        family_features, profiles[language]
                    ) >= self.floors.get(language, -np.inf)
                    is_familiar[mask] |= meets_threshold & (languages[mask] == language)
        columns = [pa.array(languages, pa.string()), scores, is_familiar]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "is_familiar"])

    def prediction(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return a ``lang, score, is_familiar`` struct column computed solely from each row's full text.

        The score ranges from 0 to 1 and increases with the smallest decision margin across both stages.
        Null texts and texts with no letters are `UNDETERMINED` with a score of 0, as are all texts
        if the model has no languages. Any other text is assigned the closest known language, and
        ``is_familiar`` indicates whether it meets that language's familiarity threshold.
        """
        model_bc = spark.sparkContext.broadcast(self)
        return_type = "struct<lang: string, score: double, is_familiar: boolean>"
        return make_batch_udf(
            spark, lambda texts: model_bc.value.classify(texts), return_type
        )(sanitize_text(text_col))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, is_familiar`` for each ``doc_id, text`` row, regardless of its ID."""
    predictions = documents.select(
        "doc_id", model.prediction(documents.sparkSession).alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "found.lang AS lang_pred", "found.score", "found.is_familiar"
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.0
) -> DataFrame:
    """Filter to rows that meet their predicted language's familiarity threshold and `min_score`.

    A model with no languages would drop the entire corpus, so it is rejected if any text contains a letter.
    """
    if (
        not model.families
        and not documents.filter(sanitize_text("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "The model has learned no language, since no text with a letter had a label."
        )
    spark = documents.sparkSession
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def is_identified(texts: pa.Array) -> pa.Array:
        _, score, is_familiar = model_bc.value.classify(texts).flatten()
        return pc.and_(is_familiar, pc.greater_equal(score, min_score))

    return documents.filter(
        make_batch_udf(spark, is_identified, "boolean")(sanitize_text("text"))
    )
