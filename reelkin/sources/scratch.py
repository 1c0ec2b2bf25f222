"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result used by several downstream steps is written once as Parquet. This truncates its lineage,
protects it from executor loss, and gives the planner accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reelkin.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_session_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which Spark also uses for its own checkpoints.

    The setting is optional only in local mode, which falls back to a temporary directory removed on exit.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelkin-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_session_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    session_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if session_key not in _session_folders:
        _session_folders[session_key] = filesystem.make_session_folder(
            spark, checkpoint_dir
        )
    return _session_folders[session_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, valid until the enclosing `scratch_scope` or the application ends."""
    return f"{_scope_folder.get() or _get_session_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data that the current thread created inside the block.

    Results must be collected or written elsewhere before the block exits.
    """
    with filesystem.temporary_folder(spark, get_checkpoint_dir(spark)) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def frees_scratch(job: Callable) -> Callable:
    """Decorate a job to run in a `scratch_scope`.

    The job must take the SparkSession as its first argument and write its results outside scratch space.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def _stored(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to scratch space and return a DataFrame that reads them back."""
    return _stored(rows, new_scratch_path(rows.sparkSession, "table"), compression)


def materialize_in_scope(
    spark: SparkSession, func: Callable[..., DataFrame], *args
) -> DataFrame:
    """Materialize the result of ``func(*args)`` and delete any other scratch data the call created."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _stored(func(*args), path)


@contextmanager
def loop_state(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes an iteration's state, then deletes the previous iteration's."""
    with ExitStack() as stack:

        def checkpoint_state(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                temp_dir = stack.enter_context(
                    filesystem.temporary_folder(spark, get_checkpoint_dir(spark))
                )
                return _stored(rows, f"{temp_dir}/state")

        yield checkpoint_state
