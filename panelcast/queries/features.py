"""Feature engineering queries for the forecast models."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.models import encoding
from panelcast.models.split import with_split
from panelcast.plans import features, histories
from panelcast.queries.inputs import (
    Study,
    clean_histories,
    feature_table,
    load_panel,
    publish_and_read_back,
)
from panelcast.schema import LABEL, SCHOOL_KEY, STUDENT
from panelcast.sources.scratch import materialise


def build_features(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Build the wide table with lagged rates, rate deltas and grade-by-demographic feature crosses."""
    return feature_table(spark, data_dir, study)


def training_matrix(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the features available before the final year, with that year's rate as the label."""
    return features.build_training_matrix(
        feature_table(spark, data_dir, study), study.years.last
    )


def scoring_matrix(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the features shifted forward one year, to forecast the year after the final year."""
    return features.build_scoring_matrix(
        feature_table(spark, data_dir, study), study.years
    )


def holdout_split(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Assign each modelled student to the training or holdout set."""
    students = histories.with_cohorts(
        clean_histories(spark, data_dir, study), study.years
    )
    return with_split(students.where(histories.is_modelled()).select(STUDENT))


def category_dictionary(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Publish and return the category-to-index mapping for every string feature."""
    return publish_and_read_back(
        "category_dictionary",
        encoding.build_category_index(training_matrix(spark, data_dir, study)),
    )


def school_mean_encoding(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return leave-one-out target encodings of each student's district and school."""
    labels = training_matrix(spark, data_dir, study).select(STUDENT, *SCHOOL_KEY, LABEL)
    return encoding.school_mean_encoding(materialise(labels))


def feature_drift(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Measure the drift in each numeric feature between the training and scoring matrices."""
    return features.compute_feature_drift(
        feature_table(spark, data_dir, study), study.years
    )


def point_in_time_examples(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Build one example per student and target year, with features from earlier observed years only."""
    return features.build_point_in_time_examples(
        load_panel(spark, data_dir, study), study.years
    )
