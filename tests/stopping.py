"""Inject failures after table writes to simulate cluster loss. Requires the `stoppable_writes` fixture."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.errors import StreamingQueryException

# Writes remaining until the injected failure, keyed by lakehouse or database name.
_write_countdowns: dict[str, Iterator[int]] = {}


class Stopped(Exception):
    """Raised to simulate a job failure."""


def with_failure_injection(write_method: Callable) -> Callable:
    """Wrap a `DataFrameWriter` method to raise after writing when the target's countdown reaches zero."""

    def wrapper(writer, target, *args, **kwargs):
        write_method(writer, target, *args, **kwargs)
        if any(
            name in target and next(countdown) == 0
            for name, countdown in _write_countdowns.copy().items()
        ):
            raise Stopped

    return wrapper


@contextmanager
def stopping_after(table_writes: int, name: str) -> Iterator[None]:
    """Fail after `table_writes` writes to tables under `name`, before the job can record the last write."""
    _write_countdowns[name] = count(table_writes - 1, -1)
    try:
        yield
    finally:
        del _write_countdowns[name]


def run_with_injected_failures(job: Callable[[], object], name: str) -> int:
    """Retry `job` until it completes, failing it after one write, then two, and so on. Return the failure count."""
    for failure_count in count():
        try:
            with stopping_after(failure_count + 1, name):
                job()
            return failure_count
        except Stopped:
            continue
        except StreamingQueryException as error:
            if Stopped.__name__ not in str(error):
                raise
