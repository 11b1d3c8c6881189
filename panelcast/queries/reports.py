"""Queries that report observed attendance."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans import reports, schools
from panelcast.queries.inputs import Study, clean_histories, load_panel
from panelcast.sources.tables import read_table


def attendance_rollup(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Roll up yearly attendance by district, school and grade, with overall totals."""
    return reports.build_attendance_rollup(load_panel(spark, data_dir, study))


def subgroup_attendance(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compare each student subgroup's attendance with its district mean."""
    return reports.compute_subgroup_attendance(load_panel(spark, data_dir, study))


def school_trends(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compare each school's attendance year over year."""
    return schools.compute_school_trends(load_panel(spark, data_dir, study))


def school_feeder_groups(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Group schools into connected components, linking each to its students' most common destination school."""
    return schools.find_feeder_groups(load_panel(spark, data_dir, study))


def school_adjusted_rates(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each school's attendance rate, adjusted for student fixed effects."""
    return schools.compute_adjusted_rates(clean_histories(spark, data_dir, study))


def approx_student_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct student counts per district and extract year, with totals."""
    return reports.approx_student_counts(read_table(spark, data_dir, "enrolments"))


def approx_rate_quantiles(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return approximate attendance rate quantiles per district and year."""
    return reports.approx_rate_quantiles(load_panel(spark, data_dir, study))


def approx_rate_percentiles(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each student's approximate attendance percentile within their grade and year."""
    return reports.approx_rate_percentiles(load_panel(spark, data_dir, study))
