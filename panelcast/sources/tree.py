"""Recursive file listing and reading on the executors, including empty and hidden files.

Spark's built-in listing skips empty files and names starting with a dot or underscore, so it would silently drop a
failed upload or an office named ``_north``. Any file system supported by PyArrow can be used.
"""

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from panelcast.sources.files import qualify_path
from panelcast.sources.scratch import materialise

_ENTRY_SCHEMA = "file_path string, is_folder boolean, length bigint, modified_ns bigint"
_FOLDERS_PER_TASK = 200
_BYTES_PER_TASK = 32 * 1024 * 1024


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a Hadoop folder path to a PyArrow-compatible URI."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", qualify_path(spark, folder)
    ).groups("")
    return f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"


def list_tree(spark: SparkSession, folder: str) -> DataFrame:
    """List every file's relative ``file_path``, ``length`` and ``modified_ns``, running one job per directory level."""
    uri = _to_arrow_uri(spark, folder)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            if entries := file_system.get_file_info(
                FileSelector(f"{root}/{prefix}".rstrip("/"))
            ):
                yield pa.record_batch(
                    {
                        "file_path": [prefix + entry.base_name for entry in entries],
                        "is_folder": [
                            entry.type == FileType.Directory for entry in entries
                        ],
                        "length": pa.array(
                            [entry.size for entry in entries], pa.int64()
                        ),
                        "modified_ns": pa.array(
                            [entry.mtime_ns for entry in entries], pa.int64()
                        ),
                    }
                )

    level_dfs = []
    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("prefix"))
    while True:
        level_dfs.append(
            materialise(folders_df.mapInArrow(list_folders, _ENTRY_SCHEMA))
        )
        folders_df = (
            level_dfs[-1].where("is_folder").selectExpr("file_path || '/' AS prefix")
        )
        if not (num_folders := folders_df.count()):
            return (
                reduce(DataFrame.union, level_dfs)
                .where("NOT is_folder")
                .drop("is_folder")
            )
        folders_df = folders_df.repartition(
            num_folders // _FOLDERS_PER_TASK + 1, "prefix"
        )


def read_listed_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Return ``(file_path, file_bytes)`` for rows from ``list_tree``. Files are opened only if their bytes are used."""
    spark = listing_df.sparkSession
    uri, (total_bytes,) = (
        _to_arrow_uri(spark, folder),
        listing_df.selectExpr("coalesce(sum(length), 0)").first(),
    )

    @arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        file_system, root = FileSystem.from_uri(uri)

        def read_file(path: str) -> bytes:
            with file_system.open_input_file(f"{root}/{path}") as file:
                return file.read()

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    num_partitions = max(
        total_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return listing_df.repartition(num_partitions, "file_path").select(
        "file_path", read_files("file_path").alias("file_bytes")
    )
