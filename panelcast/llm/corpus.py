"""Column expressions and DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from panelcast.sources.scratch import materialise
from panelcast.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_ENTRIES_PER_PACKED_ROW = 32


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key(*extra_cols: Column) -> Column:
    """Hash id, text and ``extra_cols`` into a non-null key that distinguishes documents with null or duplicate ids."""
    return xxhash64(doc_id(), text_or_empty(), *extra_cols).alias("doc_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it in a loop over an array."""
    return transform(array(value), lambda x: body(x))[0]


def nest_documents(docs: DataFrame, key: Column) -> DataFrame:
    """Nest each row in a ``document`` struct alongside ``key`` to avoid column name collisions in joins."""
    return docs.select(key, struct("*").alias("document"))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    Its upstream shuffle files are no longer needed, so Spark is configured to delete them once the write completes.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialise(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def num_partitions_for(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions (at least one) needed to keep each within ``partition_size``."""
    return max(1, -(-(total_size or 0) // partition_size))


def num_shards_for(num_entries: int | None, shard_size: int) -> int:
    """Return the shard count N for a shuffle in which each of N senders emits one packed row of entries per shard.

    Beyond billions of entries, N grows with the square root of the total; otherwise packed rows would shrink to a
    single entry each.
    """
    return min(
        num_partitions_for(num_entries, shard_size),
        1 + math.isqrt((num_entries or 0) // _MIN_ENTRIES_PER_PACKED_ROW),
    )


def repartition_by_index(df: DataFrame, index_col: str, num_indices: int) -> DataFrame:
    """Repartition by an index column with values in ``range(num_indices)``.

    Hash partitioning would assign several indices to some partitions and leave others empty.
    """
    num_partitions = min(
        num_indices, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.withColumn(index_col, col(index_col).cast("int")).repartitionById(
        num_partitions, index_col
    )
