"""Queries that apply district corrections to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs import correct
from panelcast.queries.inputs import Study
from panelcast.sources.scratch import create_scratch_folder
from panelcast.sources.tables import read_table


def apply_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into the stored enrolment records and return the result."""
    store = correct.store_records(
        read_table(spark, data_dir, "enrolments"), create_scratch_folder(spark)
    )
    return correct.read_records(
        correct.apply_resubmissions(
            read_table(spark, data_dir, "resubmissions"), store.folder
        )
    )


def refresh_panel(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Apply corrections to the stored panel and return the inserted, updated and deleted student-years."""
    records = read_table(spark, data_dir, "enrolments")
    exclusions = read_table(spark, data_dir, "excluded_years")
    store = correct.store_panel(
        records, study.years, create_scratch_folder(spark), exclusions
    )
    return correct.refresh_panel(
        read_table(spark, data_dir, "resubmissions"), store.folder
    ).read("panel_changes")
