"""Partition sizing for highly compressed data, where Spark's default byte limits produce oversized tasks.

A record takes about 12 bytes in Parquet but about 250 in a sort or hash table. With Spark's default limits, a task
would receive millions of records and spill to disk. The limits are session-level settings, so lower values are
applied in a separate session, leaving the caller's session unchanged.
"""

import math
import re
from collections.abc import Callable, Mapping
from functools import lru_cache
from random import Random

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from panelcast.sources.files import get_file_size
from panelcast.sources.scratch import checkpoint, materialise

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Per-task byte limits for file scans and coalesced shuffle partitions. A lower session limit takes precedence.
# A task writing to more than 200 shuffle partitions also buffers its output in memory, on top of the records it sorts.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 * 1024**2,
    _ADVISORY_PARTITION_SIZE_KEY: 8 * 1024**2,
}
# Full records compress less than narrow rows in a shuffle, so they can use a higher per-task byte limit.
RECORD_SHUFFLE_BYTES = 32 * 1024**2
# Input file bytes per shuffle partition. The data is about six times larger once shuffled.
FILE_BYTES_PER_PARTITION = 4 * 1024**2
MAX_PARTITIONS = 2**16
_FILE_SAMPLE_SIZE = 32


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch("([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@lru_cache(maxsize=16)
def _get_or_create_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a session on the same SparkContext with the given SQL and file system settings, cached for reuse."""
    session = spark.newSession()
    for key, value in settings.difference(session.conf.getAll.items()):
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def _get_small_task_session(
    spark: SparkSession, task_bytes: Mapping[str, int] = TASK_BYTES, partitions: int = 1
) -> SparkSession:
    overrides = {
        key: str(min(limit, _parse_byte_size(spark.conf.get(key))))
        for key, limit in task_bytes.items()
    }
    if partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    ):
        overrides |= dict.fromkeys(
            (_SHUFFLE_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY), str(partitions)
        )
    return _get_or_create_session(
        spark, frozenset({**spark.conf.getAll, **overrides}.items())
    )


def _estimate_shuffle_partitions(table: DataFrame) -> int:
    """Estimate the shuffle partition count from input size, rounded up to a power of two so sessions are reused."""
    paths = sorted(table.inputFiles())
    sample_paths = Random(0).sample(paths, min(len(paths), _FILE_SAMPLE_SIZE))
    input_bytes = sum(
        get_file_size(table.sparkSession, path) * len(paths) / len(sample_paths)
        for path in sample_paths
    )
    return min(
        2 ** math.ceil(math.log2(max(input_bytes / FILE_BYTES_PER_PARTITION, 1))),
        MAX_PARTITIONS,
    )


def _bind_to_session(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Rebind ``table`` to ``spark`` through a union with an empty DataFrame.

    A union inherits the session of its left input, and the optimiser prunes that input because it is empty.
    """
    return (
        spark.range(0)
        .where("false")
        .select()
        .unionByName(table, allowMissingColumns=True)
    )


def read_in_small_tasks(
    spark: SparkSession, read: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Call ``read`` with a capped partition size, so task count scales with input, and bind the result to ``spark``."""
    return _bind_to_session(spark, read(_get_small_task_session(spark).read))


def with_scaled_partitions(table: DataFrame) -> DataFrame:
    """Scale the shuffle partition count with input file size, rebinding large inputs to a separate session.

    With a fixed partition count, each post-shuffle task would sort more data as the input grows.
    """
    task_bytes = {**TASK_BYTES, _ADVISORY_PARTITION_SIZE_KEY: RECORD_SHUFFLE_BYTES}
    num_partitions = _estimate_shuffle_partitions(table)
    if num_partitions == 1:
        return table
    return _bind_to_session(
        _get_small_task_session(table.sparkSession, task_bytes, num_partitions), table
    )


def materialise_in_small_tasks(table: DataFrame) -> DataFrame:
    """Run ``materialise`` with small partitions. Narrow rows compress so well that Spark would over-coalesce them."""
    spark = table.sparkSession
    return materialise(
        _bind_to_session(
            _get_small_task_session(
                spark, partitions=_estimate_shuffle_partitions(table)
            ),
            table,
        ),
        spark,
    )


def checkpoint_in_small_tasks(table: DataFrame) -> DataFrame:
    """Run ``checkpoint`` with the shuffle settings from ``with_scaled_partitions``."""
    return _bind_to_session(
        table.sparkSession, checkpoint(with_scaled_partitions(table))
    )
