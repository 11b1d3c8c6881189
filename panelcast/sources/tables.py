"""Schemas and readers for the input tables. Each is stored as ``<name>.parquet``, either a single file or a folder."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.schema import (
    EXTRACT_YEAR,
    RECORD_ID,
    RECORD_TYPES,
    STUDENT,
    YEAR,
    to_ddl,
    require_columns,
)
from panelcast.sources.files import is_file
from panelcast.sources.tasks import read_in_small_tasks

BYTES_PER_BATCH = 256 * 1024**3

_RECORD_TABLE_TYPES = {RECORD_ID: "bigint", EXTRACT_YEAR: "int", **RECORD_TYPES}

TABLE_TYPES = {
    "enrolments": _RECORD_TABLE_TYPES,
    "extracts_old": _RECORD_TABLE_TYPES,
    "extracts_new": {
        **_RECORD_TABLE_TYPES,
        "hispanic_ind": "int",
        "economic_code": "int",
        "special_ed_code": "int",
    },
    "resubmissions": {
        "change_id": "bigint",
        "sent_at": "timestamp",
        "is_withdrawal": "boolean",
        **_RECORD_TABLE_TYPES,
    },
    "excluded_years": {STUDENT: "bigint", YEAR: "int"},
    "excluded_records": {RECORD_ID: "bigint"},
    "workbooks": {"file_path": "string", "file_bytes": "binary"},
    "csv_lines": {"line_id": "bigint", "line_text": "string"},
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def is_table_path(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet and cast it to the schema of ``table_name``. Missing columns raise instead of being null-filled."""
    column_types = TABLE_TYPES[table_name]
    df = read_in_small_tasks(spark, lambda reader: reader.parquet(path))
    require_columns(df, list(column_types), path)
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in column_types.items()
        )
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return reader options that split a backlog into micro-batches, so an interruption loses at most one batch."""
    return (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )


def stream_with_schema(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` using the schema of ``table_name``."""
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table_name])).options(
        **batch_limit_options(files_per_batch)
    )
    # The file source requires a folder or glob, so convert a single file path to a glob matching only that file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    return stream_with_schema(spark, table_path(data_dir, table_name), table_name)


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as per-trial metrics. Uses Arrow to avoid Python worker tasks."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(column_types)
    }
    return spark.createDataFrame(pa.table(columns), to_ddl(column_types))
