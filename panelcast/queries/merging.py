"""Queries that profile, deduplicate and merge the yearly extracts."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs import merge
from panelcast.operators.profile import count_distinct_values
from panelcast.plans import audits, duplicates, histories, merging
from panelcast.plans.cleaning import clean_histories
from panelcast.plans.merging import REPAIR_YEAR, filter_extract_year
from panelcast.queries.inputs import (
    MERGE_TABLES,
    Study,
    load_harmonised_extracts,
    run_incremental_merge,
)
from panelcast.schema import EXTRACT_YEAR, RECORD_COLUMNS, YearRange
from panelcast.sources.releases import Release
from panelcast.sources.scratch import create_scratch_folder
from panelcast.sources.tables import read_table


def _load_current_and_previous_extracts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the repair year's extract, mapped to the old codes, and the previous year's extract."""
    current_df = merging.map_to_old_codes(
        filter_extract_year(read_table(spark, data_dir, "extracts_new"), REPAIR_YEAR)
    )
    previous_df = filter_extract_year(
        read_table(spark, data_dir, "extracts_old"), REPAIR_YEAR - 1
    )
    return merging.replace_nan_with_null(current_df).drop(EXTRACT_YEAR), previous_df


def harmonise_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all extract records, mapped to the old schema's codes."""
    return load_harmonised_extracts(spark, data_dir)


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrecognised code values, to detect schema changes before merging."""
    return audits.find_unknown_codes(load_harmonised_extracts(spark, data_dir))


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null and distinct counts for each column of each extract."""
    return count_distinct_values(
        load_harmonised_extracts(spark, data_dir), EXTRACT_YEAR, RECORD_COLUMNS
    )


def classify_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify students with duplicate records in the repair year by which fields conflict."""
    current_df, _ = _load_current_and_previous_extracts(spark, data_dir)
    return duplicates.classify_duplicates(current_df)


def check_grade_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's grade in the repair year follows from the previous year's grade."""
    current_df, previous_df = _load_current_and_previous_extracts(spark, data_dir)
    return duplicates.check_grade_progression(
        current_df, duplicates.get_prior_grades(previous_df)
    )


def resolve_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the repair year and return each retained record with the rule that selected it."""
    current_df, previous_df = _load_current_and_previous_extracts(spark, data_dir)
    return duplicates.resolve_duplicates(
        current_df, duplicates.get_prior_grades(previous_df)
    )


def resolve_duplicates_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each year in turn, using the previous year's deduplicated records."""
    return duplicates.resolve_duplicates_by_year(
        load_harmonised_extracts(spark, data_dir)
    )


def repair_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair year's deduplicated records with missing gender and ethnicity imputed."""
    current_df, previous_df = _load_current_and_previous_extracts(spark, data_dir)
    deduplicated_df = duplicates.resolve_duplicates(
        current_df, duplicates.get_prior_grades(previous_df)
    )
    return merging.repair_demographics(deduplicated_df, previous_df)


def reconcile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts and enrolled days between the merge's input and output, per year and district."""
    return merging.reconcile(
        load_harmonised_extracts(spark, data_dir),
        read_table(spark, data_dir, "excluded_records"),
    )


def merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge job on the loaded extracts and return the published merged table."""
    old_df, new_df, exclusions_df = (
        read_table(spark, data_dir, name) for name in MERGE_TABLES
    )
    return merge.merge_extracts(
        old_df, new_df, create_scratch_folder(spark), exclusions_df
    ).read("merged")


def append_new_year(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compare each student's cohort before and after the latest extract is appended to the stored merged table."""
    initial_release, updated_release = run_incremental_merge(spark, data_dir, study)

    def compute_cohorts(release: Release, years: YearRange) -> DataFrame:
        histories_df = clean_histories(
            release.read("merged"), years, order=release.notes["order"]
        )
        return histories.assign_cohorts(histories_df, years)

    return histories.compare_cohorts(
        compute_cohorts(initial_release, study.years),
        compute_cohorts(updated_release, study.extract_years),
    )
