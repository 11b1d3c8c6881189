"""Queries over student histories: cohorts, gaps and derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name

from panelcast.jobs.prepare import ordered_histories
from panelcast.operators.ordering import number_rows
from panelcast.operators.profile import count_non_null
from panelcast.plans import audits, histories
from panelcast.queries.inputs import (
    Study,
    clean_histories,
    load_flagged_histories,
    long_table,
    publish_and_read_back,
    load_short_table,
    load_wide_table,
)
from panelcast.sources.tables import read_table


def assign_cohorts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Assign each student a cohort by history length, which determines the forecast method."""
    return histories.assign_cohorts(
        clean_histories(spark, data_dir, study), study.years
    )


def training_long(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the published long table: one row per modelled student and year, with missing years imputed."""
    return publish_and_read_back("long", long_table(spark, data_dir, study))


def training_wide(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the published wide table: one row per modelled student."""
    return publish_and_read_back("wide", load_wide_table(spark, data_dir, study))


def short_history(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the published yearly rows of current students with too little history for the model."""
    return publish_and_read_back("short", load_short_table(spark, data_dir, study))


def export_sorted_histories(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Export the long table as sorted CSV files and read it back, adding each row's position across the files."""
    enrolments_df = read_table(spark, data_dir, "enrolments")
    exclusions_df = read_table(spark, data_dir, "excluded_years")
    long_df = histories.build_long_table(
        ordered_histories(
            enrolments_df, study.years, exclusions_df, guide=enrolments_df
        ),
        study.years,
    )
    return number_rows(
        publish_and_read_back("long", long_df, "csv"),
        input_file_name(),
        "row_position",
        start=1,
    )


def history_gaps(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each run of consecutive missing years and how many of those years were dropped by cleaning."""
    return audits.find_history_gaps(
        load_flagged_histories(spark, data_dir, study), study.years
    )


def impute_grades_by_distance(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compare step-based and distance-based grade imputation for each imputed year."""
    return audits.compare_grade_fills(
        clean_histories(spark, data_dir, study), study.years
    )


def imputation_error(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Measure the leave-one-out imputation error on observed attendance rates."""
    return audits.imputation_error(clean_histories(spark, data_dir, study), study.years)


def profile_training_wide(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the data type and non-null count of each column in the wide table."""
    return count_non_null(load_wide_table(spark, data_dir, study))


def forecast_coverage(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count each district's current students by forecast method."""
    return audits.forecast_coverage(
        load_flagged_histories(spark, data_dir, study), study.years
    )
