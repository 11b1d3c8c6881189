"""Parallelism control for MLlib's histogram aggregation during training."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark import SparkContext

_PARALLELISM = "spark.default.parallelism"
_parallelism_lock = Lock()
_fits = 0


@contextmanager
def merged_in_few_tasks(context: SparkContext) -> Iterator[None]:
    """Make MLlib merge histograms in one task per core within the block. The fitted model is unaffected.

    Each tree level has only a few nodes, but unless ``spark.default.parallelism`` is set, MLlib launches a merge task
    per input partition, and even empty tasks report back to the driver. The setting is application-wide, so it is
    unset only when the last concurrent fit finishes. A value set by the application is never overridden.
    """
    global _fits
    conf = context._jsc.sc().conf()
    with _parallelism_lock:
        owns_setting = _fits > 0 or not conf.contains(_PARALLELISM)
        if owns_setting:
            conf.set(_PARALLELISM, str(context.defaultParallelism))
            _fits += 1
    try:
        yield
    finally:
        if owns_setting:
            with _parallelism_lock:
                _fits -= 1
                if not _fits:
                    conf.remove(_PARALLELISM)
