"""Run small Spark jobs concurrently, since a single job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

THREADS = 6


@contextmanager
def side_by_side(
    function: Callable, arguments: Mapping[tuple, tuple]
) -> Iterator[Callable]:
    """Submit `function` to a thread pool for each case and yield a callable that waits for a given case's result."""
    pool = ThreadPoolExecutor(THREADS)
    futures = {case: pool.submit(function, *args) for case, args in arguments.items()}
    try:
        yield lambda *case: futures[case].result()
    finally:
        pool.shutdown(cancel_futures=True)
