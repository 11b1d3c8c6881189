"""Builders for test records. All students, schools and values are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import TABLE_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def record(
    student: int | None,
    year: int = 2024,
    grade: int | str | None = 3,
    days=(180, 170, 2),
    **others,
) -> dict:
    """Build a record with valid defaults. ``days`` holds the enrolled, present and unexcused day counts."""
    enrolled, present, unexcused = days
    return {
        "extract_year": year,
        "student_id": student,
        "school_year": f"{year}-{year + 1}",
        "district_code": 1,
        "district_name": "North",
        "location_id": 10,
        "school_name": "A",
        "student_grade_level": None if grade is None else str(grade),
        "curr_grade_ord": 1,
        "student_gender": "Female",
        "ethnic_code": "B",
        "hispanic_ind": "No",
        "economic_code": "N",
        "special_ed_code": "N",
        "eng_prof_code": "NT",
        "total_days_enrolled": enrolled,
        "total_days_present": present,
        "total_days_unexcused_absent": unexcused,
        **others,
    }


def make_change(
    change_id: int, offset_hours: int, record_id: int, new_record: dict | None
) -> dict:
    """Build a correction sent ``offset_hours`` into July 2025 (UTC), or a withdrawal if ``new_record`` is None."""
    sent_at = datetime(2025, 7, 1, tzinfo=UTC) + timedelta(hours=offset_hours)
    metadata = {
        "change_id": change_id,
        "sent_at": sent_at,
        "is_withdrawal": new_record is None,
        "record_id": record_id,
    }
    return {**(new_record or {}), **metadata}


def assign_record_ids(records: Iterable[Mapping]) -> list[dict]:
    """Return the records with ``record_id`` set to their 1-based position, preserving existing IDs."""
    return [
        {"record_id": record_id, **row}
        for record_id, row in enumerate(records, start=1)
    ]


def to_arrow_table(rows: Iterable[Mapping], table_name: str = "enrolments") -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(
    spark: SparkSession, rows: Iterable[Mapping], table_name: str = "enrolments"
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(to_arrow_table(assign_record_ids(rows), table_name))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_TYPES:
        pq.write_table(
            to_arrow_table(assign_record_ids(tables.get(name, ())), name),
            folder / f"{name}.parquet",
        )
    return str(folder)
