"""Helpers for caching expensive results across tests. Small jobs use few cores, so they are best run concurrently."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock


def thread_safe_cache(compute: Callable) -> Callable:
    """Like ``functools.cache``, but concurrent callers wait for an in-flight result instead of recomputing it."""
    cached_compute = cache(compute)
    locks = defaultdict(Lock)

    def wrapper(*args: object, **kwargs: object) -> object:
        with locks[args, *kwargs.items()]:
            return cached_compute(*args, **kwargs)

    return wrapper


@contextmanager
def started_early(compute: Callable, cases: Collection) -> Iterator[None]:
    """Warm a ``thread_safe_cache`` function's cache for all cases in background threads.

    Exceptions are not cached, so a failure recurs in the test that requests that case.
    """
    with ThreadPoolExecutor(len(cases)) as executor:
        for case in cases:
            executor.submit(compute, case)
        yield
