"""Test that ALS iterations over packed link blocks match Spark ML's factors for any block layout."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS

from reelkin.functions import kernels
from reelkin.operators import link_blocks
from reelkin.operators.als import TrainingSet
from reelkin.operators.factor_model import AlsSettings, solve_factors
from reelkin.sources.scratch import materialize
from tests.comparison import collect_rows
from tests.costs import measure_shuffle_bytes


@pytest.fixture(scope="module")
def links(spark):
    """Synthetic links with 1-based IDs. Users 1 to 3 have strengths too large for iterative descent to converge."""
    strength_expr = "(1D + pmod(hash(id), 5)) * if(id div 30 < 3, pow(30, id div 30 + 3.5), 1) AS strength"
    cells_df = spark.range(40 * 30).filter("pmod(xxhash64(id), 3) = 0")
    return materialize(
        cells_df.selectExpr(
            "id div 30 + 1 AS user_id", "id % 30 + 1 AS movie_id", strength_expr
        )
    )


@pytest.mark.parametrize(
    ("implicit", "in_pieces"), [(True, False), (True, True), (False, True)]
)
def test_fit_matches_spark_ml_without_passing_it_the_links(
    links, implicit, in_pieces, monkeypatch
):
    links = links if implicit else links.filter("user_id > 3")
    settings = AlsSettings(rank=4, reg=0.5, sweeps=4, implicit=implicit, blocks=2)
    options = {
        "rank": 4,
        "regParam": 0.5,
        "maxIter": 3,
        "alpha": settings.alpha,
        "seed": settings.seed,
    }
    columns = {"userCol": "movie_id", "itemCol": "user_id", "ratingCol": "strength"}
    reference_model = (
        ALS(implicitPrefs=implicit, nonnegative=implicit, **options, **columns)
        .setNumBlocks(2)
        .fit(links)
    )
    movie_factors_df = materialize(
        reference_model.userFactors.selectExpr(
            "bigint(id) AS movie_id", "features AS factors"
        )
    )
    expected = dict(
        collect_rows(solve_factors(links, "user_id", movie_factors_df, settings))
    )

    if in_pieces:
        for name, value in {
            "PIECE_ROWS": 10,
            "BLOCK_LINKS": 600,
            "BAND_KEYS": 60,
        }.items():
            monkeypatch.setattr(link_blocks, name, value)
    fit_row_counts, original_fit = [], ALS.fit
    monkeypatch.setattr(
        ALS,
        "fit",
        lambda self, df: fit_row_counts.append(df.count()) or original_fit(self, df),
    )
    actual = dict(collect_rows(TrainingSet(links).fit(settings).users))
    assert fit_row_counts == [30] and actual.keys() == expected.keys()
    assert all(
        actual[user] == pytest.approx(vector, abs=1e-4)
        for user, vector in expected.items()
    )


def test_groups_links_across_batches_including_null_keys():
    links = pa.record_batch(
        {"key": [2**40, None] * 2, "label": [9, 4, -1, 2], "value": [1, 2, 3, 4]}
    )
    [grouped] = kernels.gathered_links(
        [links[:1], links[:0], links[1:]], ["key"], ["label", "value"]
    )
    assert grouped.to_pydict() == {
        "key": [2**40, None],
        "label": [[-1, 9], [2, 4]],
        "value": [[3, 1], [4, 2]],
    }


def test_block_partitioning_shuffles_few_bytes_per_link(spark):
    pairs_df = spark.range(400_000).selectExpr(
        "id div 40 AS user_id", "pmod(xxhash64(id), 3000) AS movie_id"
    )
    training = TrainingSet(
        pairs_df.distinct().selectExpr("*", "1D + pmod(hash(*), 5) AS strength")
    )
    assert 0 < measure_shuffle_bytes(spark, training.held_in_place) < 2 * 7 * 400_000


def test_block_packing_is_independent_of_batch_size(monkeypatch):
    columns = {
        "block": [5, 5, 6, 5, 5, 5],
        "key": [2**40, 3, 8, 3, 2**40, 3],
        "piece": [-1, 1, -1, 0, -1, 1],
    }
    links = pa.record_batch(
        columns | {"label": [9, 4, 1, 2, -1, 0], "strength": np.arange(6.0)}
    )
    for batch_size in (1, 100):
        monkeypatch.setattr(kernels, "DEALT_LINKS", batch_size)
        partitioned = pa.Table.from_batches(
            kernels.dealt_links([links[:2], links[:0], links[2:]])
        )
        [content] = kernels.packed_links(
            partitioned.filter(partitioned["block"].to_numpy() == 5), 2
        )["content"]
        required_labels, *parts = pickle.loads(content.as_py())
        actual = [
            [
                array.tolist()
                for array in (
                    keys,
                    lengths,
                    np.concatenate(required_labels)[label_indices],
                    levels[codes],
                )
            ]
            for keys, lengths, label_indices, levels, codes in parts
        ]
        assert actual == [
            [[2**40], [2], [-1, 9], [4, 0]],
            [[3, 3], [1, 2], [2, 0, 4], [3, 5, 1]],
        ]
