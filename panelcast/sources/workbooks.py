"""Ingestion of raw workbooks, laid out as one folder per reporting office with one workbook per year."""

from functools import cached_property, partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    substring_index,
    when,
    xxhash64,
)

from panelcast.functions.codes import ascii_lower, is_full_match
from panelcast.functions.numbers import finite_or_null
from panelcast.schema import (
    EXTRACT_YEAR,
    RECORD_COLUMNS,
    RECORD_TYPES,
    STUDENT,
    YearRange,
)
from panelcast.sources import xlsx
from panelcast.sources.scratch import materialise, scratch_scope
from panelcast.sources.tables import is_table_path, read_with_schema
from panelcast.sources.tree import list_tree, read_listed_files

# Pickle the decoder module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

WORKBOOK_NAME_PATTERN = r"(?:\A|/)([0-9]{4})_attendance_data\.xlsx\z"
WORKBOOK_ORDER = ("file_path", "sheet_row")

_DECODED_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "headers": pa.map_(pa.int32(), pa.string()),
        "problem": pa.string(),
    }
)
_DECODED_DDL = "file_path string, sheet_row int, cells array<string>, headers map<int, string>, problem string"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,4})?"


def read_raw_files(spark: SparkSession, raw: str) -> DataFrame:
    """Read ``(file_path, file_bytes)`` for each file in a folder tree or in a ``.parquet`` table of packed files.

    Packing files into Parquet avoids the overhead of millions of small files.
    """
    return (
        read_with_schema(spark, raw, "workbooks")
        if is_table_path(raw)
        else read_listed_files(list_tree(spark, raw), raw)
    )


@scratch_scope()
def fingerprint(spark: SparkSession, raw: str) -> str:
    """Hash the paths, sizes and modification times of the files under ``raw`` without opening them."""
    if is_table_path(raw):
        listing_df = spark.read.load(raw, "binaryFile", recursiveFileLookup=True).drop(
            "content"
        )
    else:
        listing_df = list_tree(spark, raw)
    return listing_df.select(
        concat_ws("-", count("*"), F.hex(bit_xor(xxhash64(*listing_df.columns))))
    ).first()[0]


def parse_workbook_year() -> Column:
    """Extract the year from a workbook's file name, returning null for any other file."""
    return regexp_extract("file_path", WORKBOOK_NAME_PATTERN, 1).try_cast("int")


def _parent_folder() -> Column:
    name_length = length(substring_index("file_path", "/", -1))
    return left("file_path", length("file_path") - name_length - 1).alias("folder")


def infer_year_range(files_df: DataFrame) -> YearRange:
    """Return the range from the earliest to the latest year in the workbook file names."""
    first_year, last_year = files_df.select(
        F.min(parse_workbook_year()), F.max(parse_workbook_year())
    ).first()
    if first_year is None:
        raise ValueError("no file is named <year>_attendance_data.xlsx")
    return YearRange(first_year, last_year)


def years_by_folder(files_df: DataFrame) -> DataFrame:
    """Summarise each folder's year range, missing years within it, and counts of workbooks and unrecognised files."""
    first_year = F.min("year")
    last_year = F.max("year")
    missing_years = array_join(
        array_except(sequence(first_year, last_year), collect_set("year")).cast(
            "array<string>"
        ),
        ",",
    )
    return (
        files_df.select(_parent_folder(), parse_workbook_year().alias("year"))
        .groupBy("folder")
        .agg(
            first_year.alias("first_year"),
            last_year.alias("last_year"),
            count("year").alias("workbook_files"),
            count_if(isnull("year")).alias("stray_files"),
            coalesce(missing_years, lit("")).alias("missing_years"),
        )
    )


def _cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a cell to ``data_type``, returning null if it is not a valid value of that type."""
    if data_type == "string":
        return cell
    numeric_text = when(is_full_match(cell, _NUMBER_PATTERN), cell)
    if data_type == "double":
        return finite_or_null(numeric_text.try_cast("double"))
    decimal_value = numeric_text.try_cast("decimal(38, 18)")
    return when(is_full_match(cell, "[0-9]+"), cell.try_cast(data_type)).when(
        decimal_value % 1 == 0, decimal_value.try_cast(data_type)
    )


class Workbooks:
    """Reader for the workbooks in a set of raw files. Each is decoded once on an executor and reused by all methods."""

    def __init__(self, files_df: DataFrame):
        self.files = files_df

    @cached_property
    def _decoded(self) -> DataFrame:
        workbooks_df = self.files.where(parse_workbook_year().isNotNull())
        # Decoding costs far more per byte than Spark assumes when planning a scan, so repartition to use every core.
        parallelism = workbooks_df.sparkSession.sparkContext.defaultParallelism
        if workbooks_df.rdd.getNumPartitions() < parallelism:
            workbooks_df = workbooks_df.repartition(parallelism, "file_path")
        decode = partial(
            xlsx.decode_batches, columns=RECORD_COLUMNS, schema=_DECODED_SCHEMA
        )
        typed_columns = {
            name: _cast_cell(col("cells")[index], data_type)
            for index, (name, data_type) in enumerate(RECORD_TYPES.items())
        }
        decoded_df = workbooks_df.mapInArrow(decode, _DECODED_DDL).withColumns(
            {EXTRACT_YEAR: parse_workbook_year(), **typed_columns}
        )
        return materialise(decoded_df.drop("cells"))

    def records(self) -> DataFrame:
        """Return one typed record per non-empty row below the header, regardless of header case or column order."""
        return self._decoded.where(isnotnull("sheet_row")).selectExpr(
            *WORKBOOK_ORDER, EXTRACT_YEAR, *RECORD_COLUMNS
        )

    def unreadable(self) -> DataFrame:
        """Return the workbooks that could not be read, with the failure reason."""
        return self._decoded.where(isnotnull("problem")).selectExpr(
            "file_path", EXTRACT_YEAR, "problem AS reason"
        )

    def missing_years(self, years: YearRange) -> DataFrame:
        """For each folder containing workbooks, return one row per year in ``years`` with no readable workbook."""
        readable_years = collect_set(when(isnull("problem"), col(EXTRACT_YEAR)))
        return (
            self._decoded.where(isnull("sheet_row"))
            .groupBy(_parent_folder())
            .agg(array_except(lit(list(years)), readable_years).alias("missing"))
            .select("folder", explode("missing").alias(EXTRACT_YEAR))
        )

    def ledger(self) -> DataFrame:
        """Return each file's ingestion status (``landed``, ``unreadable``, ``stray``) and record and student counts."""
        workbooks_df = self._decoded.groupBy("file_path").agg(
            when(count("problem") > 0, "unreadable")
            .otherwise("landed")
            .alias("status"),
            F.max(EXTRACT_YEAR).alias(EXTRACT_YEAR),
            count("sheet_row").alias("records"),
            count_distinct(STUDENT).alias("students"),
        )
        unrecognised_df = self.files.where(parse_workbook_year().isNull()).selectExpr(
            "file_path", "'stray' AS status", "0L AS records", "0L AS students"
        )
        return workbooks_df.unionByName(unrecognised_df, allowMissingColumns=True)

    def header_audit(self) -> DataFrame:
        """Summarise each raw header by year: mapped column, workbook counts with and without it, and position range."""
        readable_df = self._decoded.where(isnotnull("headers"))
        header_stats_df = (
            readable_df.select(
                "file_path",
                EXTRACT_YEAR,
                explode("headers").alias("position", "header"),
            )
            .groupBy(EXTRACT_YEAR, "header")
            .agg(
                count_distinct("file_path").alias("files"),
                F.min("position").alias("min_position"),
                F.max("position").alias("max_position"),
            )
        )
        # Safe to broadcast: at most one row per four-digit year.
        yearly_counts_df = broadcast(readable_df.groupBy(EXTRACT_YEAR).count())
        normalised_header = ascii_lower(col("header"))
        return header_stats_df.join(yearly_counts_df, EXTRACT_YEAR).select(
            EXTRACT_YEAR,
            "header",
            when(normalised_header.isin(*RECORD_COLUMNS), normalised_header).alias(
                "record_column"
            ),
            "files",
            (col("count") - col("files")).alias("files_without"),
            "min_position",
            "max_position",
        )
