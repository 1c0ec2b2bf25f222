"""Jobs that find the users with the most similar movie sets (twins) and check their rating correlation."""

from __future__ import annotations

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.defaults import (
    MIN_ACTIVITY,
    NUM_HASHES,
    SEED,
    TOP_PAIRS,
    SIMILARITY_THRESHOLD,
)
from reelkin.functions.similarity import Banding
from reelkin.operators.correlation import with_correlations
from reelkin.operators.minhash import signatures_of_sets, top_candidate_pairs
from reelkin.operators.pairs import (
    PAIR_KEYS,
    sample_control_pairs,
    normalize_pairs,
    distinct_pair_users,
)
from reelkin.operators.ratings import movie_sets
from reelkin.sources import artifacts
from reelkin.sources.outputs import overwrite_parquet
from reelkin.sources.rating_source import open_ratings
from reelkin.sources.scratch import frees_scratch, materialize_in_scope

log = logging.getLogger("reelkin")

# Correlation report: line templates by cohort, the fallback for a cohort with no mean, and file names.
REPORT_LINES = {
    "twin": "Average correlation for top {n_pairs} similar pairs: {mean_r:.4f}",
    "random": "Average correlation for {n_pairs} random pairs: {mean_r:.4f}",
}
NO_MEAN_LINE = "No valid {cohort} correlations computed."
REPORT_FILES = ("validation_stats.txt", "correlation_summary.txt")

CORRELATIONS_SCHEMA = "cohort string, user1 bigint, user2 bigint, jaccard double, n_common bigint, r double"


def build_sets(
    spark: SparkSession, ratings: str, sets: str, min_movies: int = MIN_ACTIVITY
) -> DataFrame:
    """Write each user's set of rated movies to Parquet, overwriting existing output."""
    return overwrite_parquet(
        movie_sets(open_ratings(spark, ratings).ids, min_movies), sets
    )


def build_signatures(
    spark: SparkSession, sets: str, signatures: str, num_hashes: int = NUM_HASHES
) -> DataFrame:
    """Write a MinHash signature for each stored set, overwriting existing output."""
    return overwrite_parquet(
        signatures_of_sets(artifacts.read_sets(spark, sets), num_hashes), signatures
    )


def search_signatures(
    spark: SparkSession,
    signatures: str,
    pairs_csv: str,
    n_pairs: int = TOP_PAIRS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Write the most similar pairs of stored signatures to one CSV file, by descending similarity.

    The threshold tunes the LSH index to find pairs above it; it does not filter pairs by score.
    """
    signatures_df = artifacts.read_signatures(spark, signatures)
    first_row = signatures_df.first()
    banding = Banding.for_threshold(
        threshold, len(first_row.signature) if first_row else NUM_HASHES
    )
    top_pairs = materialize_in_scope(
        spark, top_candidate_pairs, signatures_df, banding, n_pairs
    )
    artifacts.write_pairs_csv(top_pairs, pairs_csv)
    return top_pairs


def find_twins(
    spark: SparkSession,
    sets: str,
    signatures: str,
    pairs_csv: str,
    n_pairs: int = TOP_PAIRS,
    threshold: float = SIMILARITY_THRESHOLD,
    num_hashes: int = NUM_HASHES,
) -> DataFrame:
    """Build MinHash signatures for the stored sets and write the top pairs by estimated similarity to CSV."""
    build_signatures(spark, sets, signatures, num_hashes)
    return search_signatures(spark, signatures, pairs_csv, n_pairs, threshold)


@frees_scratch
def validate_twins(
    spark: SparkSession,
    pairs_csv: str,
    ratings: str,
    output: str,
    n_pairs: int = TOP_PAIRS,
    pool: Literal["all", "twins"] = "all",
    seed: int = SEED,
) -> DataFrame:
    """Compare the mean rating correlation of similar user pairs with that of random control pairs.

    Control pairs are sampled from all users, or from the users in PAIRS_CSV with pool ``twins``. Writes
    a two-line report to OUTPUT, and saves and returns each pair's ``cohort``, ``n_common`` and ``r``.
    """
    source = open_ratings(spark, ratings)
    similar_pairs = normalize_pairs(artifacts.read_pairs_csv(spark, pairs_csv))
    users = {"all": source.users, "twins": distinct_pair_users(similar_pairs)}[pool]
    control_pairs = sample_control_pairs(users, n_pairs, seed).selectExpr(
        "'random' AS cohort", *PAIR_KEYS
    )
    cohorts = similar_pairs.selectExpr("'twin' AS cohort", "*").unionByName(
        control_pairs, allowMissingColumns=True
    )
    correlations = with_correlations(cohorts, source.ratings, source.precedence)
    correlations = overwrite_parquet(correlations, f"{output}/correlations")

    means = dict(correlations.groupBy("cohort").avg("r").collect())
    log.info(
        "Unrounded mean correlation: twins %r, random pairs %r",
        means.get("twin"),
        means.get("random"),
    )
    lines = [
        (
            NO_MEAN_LINE.format(cohort=cohort)
            if means.get(cohort) is None
            else template.format(n_pairs=n_pairs, mean_r=means[cohort])
        )
        for cohort, template in REPORT_LINES.items()
    ]
    artifacts.write_report(spark, lines, *(f"{output}/{name}" for name in REPORT_FILES))
    return correlations


def read_correlations(spark: SparkSession, output: str) -> DataFrame:
    """Read the pair correlations that `validate_twins` wrote to its output directory."""
    return spark.read.schema(CORRELATIONS_SCHEMA).parquet(f"{output}/correlations")


def summarize_cohorts(correlations: DataFrame) -> DataFrame:
    """Summarize `validate_twins` output in one row: pair count, valid pair count and mean r per cohort.

    ``drawn_pairs`` lists the control pairs as ``smaller:larger`` so that the sample can be verified.
    """
    agg_exprs = (
        expr
        for cohort in REPORT_LINES
        for expr in (
            f"count_if(cohort = '{cohort}') AS {cohort}_pairs",
            f"count(r) FILTER (WHERE cohort = '{cohort}') AS {cohort}_valid",
            f"avg(r) FILTER (WHERE cohort = '{cohort}') AS {cohort}_mean_r",
        )
    )
    control_pair = F.when(F.col("cohort") == "random", F.concat_ws(":", *PAIR_KEYS))
    return correlations.agg(
        *map(F.expr, agg_exprs),
        F.sort_array(F.collect_list(control_pair)).alias("drawn_pairs"),
    )
