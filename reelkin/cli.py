"""Command-line interface with one subcommand per job. Master and resources come from the Spark config."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from reelkin.jobs import (
    ingest,
    kept_tables,
    recommenders,
    studies,
    twin_index,
    twins,
    updates,
)
from reelkin.plans.catalog import all_queries
from reelkin.sources.outputs import overwrite_parquet
from reelkin.sources.tables import read_parquet
from reelkin.streaming.charts import DailyTrending, TopMovies
from reelkin.streaming.landing import FeedLanding
from reelkin.streaming.list_hits import ListHits
from reelkin.streaming.runner import read_stream
from reelkin.streaming.users import RecentHistories, TwinMatches, UserSets

STREAM_JOBS = {
    "landing": FeedLanding,
    "top-movies": TopMovies,
    "trending": DailyTrending,
    "user-sets": UserSets,
    "recent-histories": RecentHistories,
    "list-hits": ListHits,
    "twin-matches": TwinMatches,
}


def run_stream(
    spark: SparkSession,
    job: Literal[*STREAM_JOBS],
    output: str,
    inboxes: Sequence[str],
    interval: str | None = None,
    files_per_batch: int | None = None,
    history: str | None = None,
) -> None:
    """Start or resume a streaming job that reads Parquet files from its input directories.

    Without a trigger interval, such as "1 minute", the job processes all available data and stops.
    list-hits takes the served recommendation lists followed by the feed; twin-matches requires the
    rating history on its first run.
    """
    stream_job = STREAM_JOBS[job](spark, output)
    if len(inboxes) != len(stream_job.inputs):
        raise SystemExit(
            f"{job} takes one inbox for each of: {', '.join(stream_job.inputs)}"
        )
    if isinstance(stream_job, TwinMatches) and history:
        stream_job.index_history(read_parquet(spark, history, "ratings"))
    streams = (
        read_stream(spark, *source, files_per_batch)
        for source in zip(inboxes, stream_job.inputs)
    )
    stream_job.start(*streams, interval=interval).awaitTermination()


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a directory of tables; write the result as Parquet or show its first rows."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    if output:
        overwrite_parquet(result, output)
    else:
        result.show()


COMMANDS: dict[str, Callable] = {
    "ingest": ingest.ingest_exports,
    "import-ratings": ingest.import_ratings,
    "merge-exports": ingest.merge_exports,
    "merge-feed": updates.merge_feed,
    "export-table": kept_tables.export_table,
    "compact-table": kept_tables.compact_table,
    "build-sets": twins.build_sets,
    "find-twins": twins.find_twins,
    "validate-twins": twins.validate_twins,
    "update-twins": updates.update_twins,
    "build-index": twin_index.build_index,
    "look-up": twin_index.look_up_active_users,
    "twin-study": studies.twin_study,
    "split": recommenders.split_by_recency,
    "split-by-time": recommenders.split_by_time,
    "refresh-split": updates.refresh_split,
    "score-popularity": recommenders.score_popularity,
    "tune-als": recommenders.tune_factor_model,
    "score-popularity-on": recommenders.score_popularity_on,
    "tune-als-on": recommenders.tune_factor_model_on,
    "train-als": recommenders.train_factor_model,
    "refresh-als": recommenders.refresh_factor_model,
    "evaluate-als": recommenders.evaluate_on_feed,
    "serve": recommenders.serve_requests,
    "audiences": recommenders.choose_audiences,
    "recommend": recommenders.recommend_unseen,
    "recommend-new": recommenders.recommend_to_newcomers,
    "recommender-study": studies.recommender_study,
    "study-splits": studies.study_given_splits,
    "stream": run_stream,
    "query": run_query,
}


def _get_argument_options(type_hint) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter's type hint."""
    type_args = get_args(type_hint)
    if type(None) in type_args:
        return _get_argument_options(type_args[0])
    if get_origin(type_hint) is Literal:
        return {"choices": type_args}
    if get_origin(type_hint) is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    return {"type": type_hint}


def build_parser(
    jobs: Mapping[str, Callable] = COMMANDS, prog: str = "reelkin"
) -> argparse.ArgumentParser:
    """Build the CLI parser, mapping required job parameters to positional arguments and the rest to options."""
    parser = argparse.ArgumentParser(prog=prog, description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            options = _get_argument_options(type_hints[parameter.name])
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **options,
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = COMMANDS,
    prog: str = "reelkin",
) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(build_parser(jobs, prog).parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelkin").setLevel(logging.INFO)
    jobs[command](
        SparkSession.builder.appName(f"{prog} {command}").getOrCreate(), **arguments
    )
