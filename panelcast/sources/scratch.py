"""Intermediate tables, written to the cluster's shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, from the session config or else the context's checkpoint directory.

    If neither is set, local mode falls back to the system temporary directory; other modes raise ``RuntimeError``.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return folder or tempfile.gettempdir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within a block or decorated function when it exits.

    Jobs and micro-batches use this so that long-running applications do not accumulate intermediate tables.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage, deleted when the enclosing scope (or else the application) exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if exit_stack := _scope.get():
        exit_stack.callback(folder.remove)
    return folder.path


def materialise(
    table: DataFrame, spark: SparkSession | None = None, by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, using ``spark`` if given, to truncate its lineage.

    Using Parquet rather than a checkpoint gives downstream reads column pruning, as well as partition pruning
    when ``by`` names a partition column.
    """
    spark = spark or table.sparkSession
    path = f"{create_scratch_folder(spark)}/table"
    table.write.parquet(path, partitionBy=by)
    return spark.read.schema(table.schema).parquet(path)


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving row order.

    This is cheaper than ``materialise`` when every downstream read needs all columns. An existing checkpoint
    directory is left unchanged; a temporary one is set only if the session has none.
    """
    spark = table.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            TemporaryFolder(spark, get_shared_folder(spark)).path
        )
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()
