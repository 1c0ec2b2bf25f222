"""Helpers for running streaming jobs one micro-batch at a time."""

from functools import partial

from reelkin.streaming.runner import read_stream
from tests.costs import measure_bytes_read
from tests.made_up import write_table


class MicroBatchRunner:
    """Run a streaming job one micro-batch at a time, restarting the query for each batch."""

    def __init__(self, spark, base_dir, job_cls, **options):
        self.job = job_cls(spark, str(base_dir / "job"), **options)
        self._spark = spark
        self._inbox = base_dir / "inbox"
        self._n_batches = 0

    def deliver(self, rows: list[tuple]) -> int:
        """Process one batch and return the table bytes read. Store the state operator metrics in `state`."""
        [table_name], self._n_batches = self.job.inputs, self._n_batches + 1
        write_table(self._inbox / f"{self._n_batches}.parquet", table_name, rows)
        bytes_read = []
        apply_batch = partial(type(self.job).apply, self.job)
        self.job.apply = lambda *args: bytes_read.append(
            measure_bytes_read(self._spark, lambda: apply_batch(*args))
        )
        query = self.job.start(read_stream(self._spark, str(self._inbox), table_name))
        query.awaitTermination()
        [self.state] = query.lastProgress.stateOperators
        return sum(bytes_read)

    def assert_touched_only(self, n_keys: int, of: int) -> None:
        metrics = self.state.customMetrics
        assert (self.state.numRowsUpdated, self.state.numRowsTotal) == (n_keys, of)
        assert (
            metrics["rocksdbGetCount"] <= 2 * n_keys + 10
            and metrics["rocksdbPutCount"] == n_keys
        )


def make_rating_event(
    event_id: int, user_id: int, movie_id: int, ts: int, rating: float = 3.0
) -> tuple:
    return event_id, user_id, movie_id, rating, ts, "rate", 1
