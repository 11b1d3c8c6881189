"""Strict line-by-line parser for the merged CSV file of records.

Spark's CSV reader tolerates misplaced quotes and does not report why a line is malformed. This parser assigns each
line a status using regular expressions that run in the JVM, so bad lines can be quarantined with their text and reason.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from panelcast.functions.codes import is_full_match
from panelcast.operators.ordering import number_rows
from panelcast.schema import RECORD_COLUMNS, RECORD_TYPES
from panelcast.sources.scratch import materialise
from panelcast.sources.tables import is_table_path, read_with_schema

LINE_ID = "line_id"
HEADER_PREFIX = "STUDENT_ID,"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"-?[0-9]+(?:\.0)?"
_DAY_COUNT_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, returning null if a quote is misplaced or unclosed."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match(terminated_line, f"(?:{_FIELD_PATTERN},)*+"),
        transform(
            regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),")),
            unquote_field,
        ),
    )


def _parse_number(field: Column, data_type: str) -> Column:
    """Parse a numeric field, returning null if its format is invalid or it overflows ``data_type``."""
    if data_type == "double":
        return when(is_full_match(field, _DAY_COUNT_PATTERN), field.try_cast(data_type))
    return when(
        is_full_match(field, _INTEGER_PATTERN),
        substring_index(field, ".", 1).try_cast(data_type),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into record columns and a ``status``. The raw text is set to null for ``ok`` lines.

    ``bad_shape`` means invalid quoting or the wrong field count, and ``bad_number`` means a numeric field failed to
    parse. Headers and empty lines are marked ``skipped``.
    """
    line = col("line_text")
    passthrough_columns = [name for name in lines_df.columns if name != "line_text"]
    numeric_types = {
        name: data_type
        for name, data_type in RECORD_TYPES.items()
        if data_type != "string"
    }
    status = (
        when((line == "") | line.startswith(HEADER_PREFIX), "skipped")
        .when(~col("has_shape"), "bad_shape")
        .when(
            reduce(
                or_,
                (isnull(name) & isnotnull(f"{name}_text") for name in numeric_types),
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    field_exprs = (
        f"nullif(get(fields, {index}), '') AS {name}{'_text' if name in numeric_types else ''}"
        for index, name in enumerate(RECORD_COLUMNS)
    )
    return (
        lines_df.withColumn("fields", _split_fields(line))
        .selectExpr(
            *lines_df.columns,
            f"array_size(fields) <=> {len(RECORD_COLUMNS)} AS has_shape",
            *field_exprs,
        )
        .withColumns(
            {
                name: _parse_number(col(f"{name}_text"), data_type)
                for name, data_type in numeric_types.items()
            }
        )
        .withColumn("status", status)
        .selectExpr(
            *passthrough_columns,
            "IF(status = 'ok', NULL, line_text) AS line_text",
            "status",
            *RECORD_COLUMNS,
        )
    )


def read_parsed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse the data lines of a text file, a folder of text files in name order, or a ``.parquet`` table of lines.

    Large text files are still read in parallel; ``line_id`` is the 1-based line number. The result is materialised,
    so lines are parsed only once for both ``filter_well_formed`` and ``filter_malformed``.
    """
    if is_table_path(path):
        parsed_df = materialise(parse_lines(read_with_schema(spark, path, "csv_lines")))
    else:
        file_split = struct("_metadata.file_path", "_metadata.file_block_start")
        lines_df = (
            spark.read.schema("line_text string")
            .text(path)
            .withColumn("piece", file_split)
        )
        parsed_df = number_rows(
            parse_lines(lines_df), col("piece"), LINE_ID, start=1
        ).drop("piece")
    return parsed_df.where(col("status") != "skipped")


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return parsed_df.where(col("status") == "ok").drop("line_text", "status")


def filter_malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text and status."""
    return parsed_df.where(col("status") != "ok").select(LINE_ID, "line_text", "status")
