"""Run test jobs concurrently, since Spark query planning dominates runtime on small data."""

from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def side_by_side(
    tasks: Mapping[Hashable, Callable],
) -> Iterator[dict[Hashable, Future]]:
    """Submit tasks to a thread pool in order and yield their futures by key.

    A task's exception is raised when ``result()`` is called on its future.
    """
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {key: pool.submit(task) for key, task in tasks.items()}
    finally:
        pool.shutdown(cancel_futures=True)
