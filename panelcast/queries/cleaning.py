"""Queries for cleaning and auditing enrolment records."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs import prepare
from panelcast.plans import audits, cleaning, directories
from panelcast.queries.inputs import (
    Study,
    clean_histories,
    load_flagged_years,
    publish_and_read_back,
)
from panelcast.schema import DISTRICT, EXTRACT_YEAR, RECORD_ID, STUDENT
from panelcast.sources.scratch import create_scratch_folder
from panelcast.sources.tables import read_table


def encode_records(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return valid records with year, grade and coded attributes encoded as integers."""
    return cleaning.encode_records(
        read_table(spark, data_dir, "enrolments"), study.years
    )


def rejected_records(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return quarantined records with the rejection reason and the column that failed validation."""
    rejected = cleaning.reject_records(
        read_table(spark, data_dir, "enrolments"), study.years
    )
    quarantine = publish_and_read_back("rejected_records", rejected)
    return quarantine.select(
        RECORD_ID, EXTRACT_YEAR, STUDENT, DISTRICT, "reason", "column_name"
    )


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate enrolment records."""
    return audits.resent_records(read_table(spark, data_dir, "enrolments"))


def overlapping_enrolments(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Find student IDs enrolled in multiple schools at the same time."""
    return audits.find_overlapping_enrolments(encode_records(spark, data_dir, study))


def collapse_student_years(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Aggregate records to one row per student and year, before applying outlier rules."""
    return cleaning.aggregate_student_years(
        read_table(spark, data_dir, "enrolments"), study.years
    )


def flag_outliers(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the outlier flags for each student-year."""
    return load_flagged_years(spark, data_dir, study)


def clean_panel(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Publish and return the clean panel: one row per student and year, with the attendance rate."""
    records = read_table(spark, data_dir, "enrolments")
    exclusions = read_table(spark, data_dir, "excluded_years")
    return prepare.clean(
        records, study.years, create_scratch_folder(spark), exclusions
    ).read("panel")


def gender_conflicts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Find students whose recorded gender differs between years."""
    return audits.find_gender_conflicts(clean_histories(spark, data_dir, study))


def cleaning_losses(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count the student-years removed by each outlier rule, per district and year."""
    return audits.summarise_cleaning_losses(load_flagged_years(spark, data_dir, study))


def student_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's first school and latest non-null attributes from the raw records."""
    return directories.student_snapshot(read_table(spark, data_dir, "enrolments"))


def school_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current name per school, for labelling forecasts."""
    return directories.school_directory(read_table(spark, data_dir, "enrolments"))
