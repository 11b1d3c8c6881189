"""Global sorting and row numbering without moving all rows to a single partition."""

import math
import sys
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
)

from panelcast.operators.joins import Lookup
from panelcast.sources.scratch import materialise

# Spark pads part file numbers to five digits; with more files, file name order no longer matches row order.
MAX_ORDERED_FILES = 100_000

KEY_RANGE = "key_range"
# Reference table rows per range. Ranges shrink towards the minimum if cores would otherwise be idle.
MIN_RANGE_ROWS, MAX_RANGE_ROWS = 20_000, 500_000
_SAMPLES_PER_RANGE = 1000
# A key is hot if more boundaries than this fall on it: its range then has several times as many rows as the others.
_MAX_BOUNDARIES_PER_KEY = 2


def range_partition_for_write(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition so that the output files, in file name order, hold ascending key ranges."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
        > MAX_ORDERED_FILES
    ):
        return rows.repartitionByRange(MAX_ORDERED_FILES, *keys)
    return rows.repartitionByRange(*keys)


def sort_for_write(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort so that the output is globally ordered when read in file name order."""
    return range_partition_for_write(rows, keys).sortWithinPartitions(*keys)


@dataclass(frozen=True)
class KeyRanges:
    """Ascending ranges of a numeric key. The boundaries in ``cuts`` are approximate quantiles and may repeat."""

    key: str
    cuts: Sequence[float]

    @classmethod
    def of(cls, guide: DataFrame, key: str) -> "KeyRanges":
        """Compute ranges of roughly equal size by sampling ``guide``, a reference table that is cheap to scan."""
        keys = guide.select(key)
        cores = guide.sparkSession.sparkContext.defaultParallelism
        n_rows = keys.count()
        n_ranges = min(
            cores * math.ceil(n_rows / MAX_RANGE_ROWS / cores),
            n_rows // MIN_RANGE_ROWS,
            MAX_ORDERED_FILES,
        )
        if n_ranges < 2:
            return cls(key, [])
        sample = keys.sample(min(_SAMPLES_PER_RANGE * n_ranges / n_rows, 1.0), seed=0)
        return cls(
            key,
            sample.approxQuantile(
                key, [i / n_ranges for i in range(1, n_ranges)], 0.05 / n_ranges
            ),
        )

    @classmethod
    def if_balanced(cls, guide: DataFrame, key: str) -> "KeyRanges | None":
        """Return the table's key ranges, or None if there is only one range or any range has a hot key."""
        ranges = cls.of(guide, key)
        return (
            ranges
            if ranges.cuts
            and max(Counter(ranges.cuts).values()) <= _MAX_BOUNDARIES_PER_KEY
            else None
        )

    def partition(self, rows: DataFrame) -> DataFrame:
        """Repartition into one partition per range, in order, and add the partition id as ``key_range``.

        Tables partitioned this way can be grouped and joined on the key and ``key_range`` without another shuffle.
        """
        bounds = sorted(set(self.cuts))
        # Bucketizer requires at least two buckets; the last one here stays empty.
        splits = [-math.inf, *bounds, sys.float_info.max, math.inf]
        binner = Bucketizer(splits=splits, inputCol=self.key, outputCol=KEY_RANGE)
        range_id = least(coalesce(col(KEY_RANGE).cast("int"), lit(0)), lit(len(bounds)))
        return (
            binner.transform(rows)
            .withColumn(KEY_RANGE, range_id)
            .repartitionById(len(bounds) + 1, col(KEY_RANGE))
        )


def range_partition_by_reference(
    rows: DataFrame, key: str, guide: DataFrame
) -> DataFrame:
    """Partition like ``range_partition_for_write`` on one numeric key, adding the partition id as ``key_range``.

    Spark's range partitioning evaluates its input twice, once just to sample it. Here the boundaries come from
    ``guide``, a reference table that is cheap to scan and has a similar key distribution. It only affects file sizes.
    """
    return KeyRanges.of(guide, key).partition(rows)


def sort_by_reference(rows: DataFrame, key: str, guide: DataFrame) -> DataFrame:
    """Sort like ``sort_for_write``, evaluating ``rows`` only once; see ``range_partition_by_reference``."""
    return (
        range_partition_by_reference(rows, key, guide)
        .drop(KEY_RANGE)
        .sortWithinPartitions(key)
    )


def number_rows(
    rows: DataFrame, block: Column, name: str, start: int, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows consecutively from ``start`` in input order, restarting for each ``within`` group.

    ``block`` is a sortable id for contiguous rows that one task reads sequentially, such as a file or a sorted
    partition. Only one count per block goes through the window that computes each block's starting offset.
    """
    indexed = materialise(
        rows.withColumns({"block": block, "tick": monotonically_increasing_id()})
    )
    block_keys = [*within, "block"]
    block_stats = indexed.groupBy(*block_keys).agg(
        count("*").alias("rows"), F.min("tick").alias("first_tick")
    )
    rows_before = F.sum("rows").over(
        Window.partitionBy(*within).orderBy("block")
    ) - col("rows")
    offsets = Lookup.of(
        block_stats.select(
            *block_keys, (rows_before - col("first_tick") + start).alias("shift")
        )
    )
    return offsets.attach(indexed, block_keys, ["tick"]).selectExpr(
        f"tick + shift AS {name}", *rows.columns
    )
