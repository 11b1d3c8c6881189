"""Queries that ingest the raw workbooks or the merged CSV file."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs import full_run, merge, prepare
from panelcast.queries.inputs import Study, write_settings_file
from panelcast.schema import LONG_COLUMNS
from panelcast.sources.scratch import create_scratch_folder
from panelcast.sources.tables import read_table, table_path
from panelcast.sources.workbooks import Workbooks, years_by_folder


def discover_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year range, missing years and unrecognised file count for each raw data folder."""
    return years_by_folder(read_table(spark, data_dir, "workbooks"))


def audit_workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in header spellings and positions across years."""
    return Workbooks(read_table(spark, data_dir, "workbooks")).header_audit()


def merge_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all workbooks and read the records back from the job's CSV output."""
    return merge.merge_workbooks(
        spark, table_path(data_dir, "workbooks"), create_scratch_folder(spark)
    ).read("merged")


def read_merged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status of each data line in the merged CSV file, with its record if well formed."""
    release = prepare.load_merged_csv(
        spark, table_path(data_dir, "csv_lines"), create_scratch_folder(spark)
    )
    records = release.read("records").selectExpr("'ok' AS status", "*")
    return (
        release.read("malformed_lines")
        .drop("line_text")
        .unionByName(records, allowMissingColumns=True)
    )


def prepare_training_tables(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Run the cleaning job on the merged CSV file and return the union of its published long and short tables."""
    release = prepare.prepare_csv(
        spark,
        table_path(data_dir, "csv_lines"),
        study.years,
        create_scratch_folder(spark),
    )
    long_table, short_table = (
        release.read(name).selectExpr(f"'{name}' AS table_name", "*")
        for name in ("long", "short")
    )
    return long_table.unionByName(short_table, allowMissingColumns=True).selectExpr(
        "table_name", *LONG_COLUMNS
    )


def workbooks_to_alerts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Run the full pipeline on the raw workbooks and return the alerts table."""
    workbooks_path = table_path(data_dir, "workbooks")
    return full_run.run_all(
        spark,
        workbooks_path,
        create_scratch_folder(spark),
        write_settings_file(spark, study),
    ).read("alerts")
