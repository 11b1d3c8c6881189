"""Queries that run a streaming job over all available input and return its published output."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.histories import filter_active_students
from panelcast.plans.merging import REPAIR_YEAR, filter_extract_year
from panelcast.queries.inputs import Study, clean_histories, trained_model
from panelcast.schema import RECORD_ID, STUDENT
from panelcast.sources.releases import Release
from panelcast.sources.scratch import materialise, create_scratch_folder
from panelcast.sources.tables import read_table, stream_table
from panelcast.streaming import corrections, records, workbooks


def stream_land_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion ledger with each incoming file's status: landed, unreadable or stray."""
    out_dir = create_scratch_folder(spark)
    workbooks.land_workbooks(
        stream_table(spark, data_dir, "workbooks"), out_dir
    ).awaitTermination()
    return Release(spark, out_dir).read("ledger")


def stream_student_years(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each student's yearly day totals, latest school and attendance rate, quarantining invalid records."""
    enrolments_stream = stream_table(spark, data_dir, "enrolments")
    out_dir = create_scratch_folder(spark)
    records.track_student_years(
        enrolments_stream, study.years, out_dir
    ).awaitTermination()
    return Release(spark, out_dir).read("student_years").drop(RECORD_ID)


def stream_district_intake(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return ingested record counts and cumulative attendance per district and extract."""
    out_dir = create_scratch_folder(spark)
    records.monitor_intake(
        stream_table(spark, data_dir, "enrolments"), study.years, out_dir
    ).awaitTermination()
    return Release(spark, out_dir).read("intake")


def stream_resolve_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final deduplication decision for each record in the repair year."""
    extract_stream = filter_extract_year(
        stream_table(spark, data_dir, "extracts_new"), REPAIR_YEAR
    )
    out_dir = create_scratch_folder(spark)
    previous_df = filter_extract_year(
        read_table(spark, data_dir, "extracts_old"), REPAIR_YEAR - 1
    )
    records.resolve_duplicates(extract_stream, previous_df, out_dir).awaitTermination()
    return (
        Release(spark, out_dir)
        .read("decisions")
        .select(RECORD_ID, STUDENT, "bucket", "kept", "branch")
    )


def stream_corrected_attendance(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return school attendance totals after applying corrections that update, reassign or delete records."""
    corrections_stream = stream_table(spark, data_dir, "resubmissions")
    out_dir = create_scratch_folder(spark)
    enrolments_df = read_table(spark, data_dir, "enrolments")
    corrections.track_school_totals(
        corrections_stream, enrolments_df, study.years, out_dir
    ).awaitTermination()
    return Release(spark, out_dir).read("school_totals")


def stream_resubmission_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrections submitted per day and district."""
    out_dir = create_scratch_folder(spark)
    corrections.count_activity(
        stream_table(spark, data_dir, "resubmissions"), out_dir
    ).awaitTermination()
    return Release(spark, out_dir).read("activity")


def stream_refresh_forecasts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return every student's forecast after applying corrections, using a model trained on the uncorrected data."""
    corrections_stream = stream_table(spark, data_dir, "resubmissions")
    out_dir = create_scratch_folder(spark)
    enrolments_df = read_table(spark, data_dir, "enrolments")
    exclusions_df = read_table(spark, data_dir, "excluded_years")
    active_histories_df = materialise(
        filter_active_students(clean_histories(spark, data_dir, study), study.years)
    )
    model_dir = trained_model(spark, data_dir, study, active_histories_df).folder
    query = corrections.refresh_forecasts(
        corrections_stream,
        enrolments_df,
        model_dir,
        out_dir,
        exclusions_df,
        cleaned_records=active_histories_df,
    )
    query.awaitTermination()
    return Release(spark, out_dir).read("forecasts")
