"""Query configuration, and the loading and preparation steps shared across queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.jobs.merge import add_extracts, merge_extracts
from panelcast.jobs.notes import record_year_range
from panelcast.jobs.predict import predict
from panelcast.jobs.prepare import prepare_records
from panelcast.jobs.train import train
from panelcast.models.settings import QUICK_SETTINGS, QUICK_TRIALS, Settings
from panelcast.plans import cleaning, features, histories, merging
from panelcast.schema import EXTRACT_YEAR, YearRange
from panelcast.sources.files import create_text_atomically
from panelcast.sources.releases import Release, publish
from panelcast.sources.scratch import create_scratch_folder
from panelcast.sources.tables import read_table
from panelcast.sources.tasks import with_scaled_partitions

YEARS = YearRange(2019, 2024)
MERGE_TABLES = ("extracts_old", "extracts_new", "excluded_records")


@dataclass(frozen=True)
class Study:
    """The school years, model hyperparameters and tuning trials for a query.

    The default model is small enough to run in seconds; use ``Settings()`` for the full-size model.
    """

    years: YearRange = YEARS
    settings: Settings = QUICK_SETTINGS
    trials: int = QUICK_TRIALS

    @property
    def extract_years(self) -> YearRange:
        """The year range of the extracts, which extends one year past the enrolment records."""
        return YearRange(self.years.first, self.years.next)


def load_harmonised_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts of both schemas, mapped to the old schema's codes."""
    return merging.harmonise(
        read_table(spark, data_dir, "extracts_old"),
        read_table(spark, data_dir, "extracts_new"),
    )


def _load_observed_histories(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    return cleaning.observed_histories(
        read_table(spark, data_dir, "enrolments"), study.years
    )


def load_flagged_years(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Load every observed student-year with its outlier flags."""
    exclusions_df = read_table(spark, data_dir, "excluded_years")
    return cleaning.flag_outliers(
        _load_observed_histories(spark, data_dir, study), study.years, exclusions_df
    )


def load_flagged_histories(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Load each student's history, both before and after outlier removal."""
    exclusions_df = read_table(spark, data_dir, "excluded_years")
    return cleaning.drop_outliers(
        _load_observed_histories(spark, data_dir, study), study.years, exclusions_df
    )


def clean_histories(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Load the clean panel with one row per student."""
    exclusions_df = read_table(spark, data_dir, "excluded_years")
    return cleaning.clean_histories(
        read_table(spark, data_dir, "enrolments"), study.years, exclusions_df
    )


def load_panel(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Load the clean panel with one row per student and year."""
    return cleaning.explode_histories(clean_histories(spark, data_dir, study))


def long_table(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Load the long table: one row per modelled student and year."""
    return histories.build_long_table(
        clean_histories(spark, data_dir, study), study.years
    )


def load_short_table(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Load the observed years of short-history students, who get a blended forecast."""
    return histories.build_short_history(
        clean_histories(spark, data_dir, study), study.years
    )


def load_wide_table(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Load the wide table: one row per modelled student."""
    return histories.build_wide_table(
        clean_histories(spark, data_dir, study), study.years
    )


def feature_table(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Load the wide table and add the model's derived features."""
    return features.build_features(load_wide_table(spark, data_dir, study), study.years)


def publish_and_read_back(
    table_name: str, df: DataFrame, file_format: str = "parquet"
) -> DataFrame:
    """Publish one table to a scratch folder and read it back."""
    with publish(df.sparkSession, create_scratch_folder(df.sparkSession)) as release:
        release.write(table_name, df, file_format=file_format)
    return release.read(table_name)


def write_wide_table(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    cleaned: DataFrame | None = None,
) -> str:
    """Write the wide table (the only one training reads) to a scratch folder and return its path. Reuse ``cleaned`` histories if given."""
    wide_df = (
        load_wide_table(spark, data_dir, study)
        if cleaned is None
        else histories.build_wide_table(cleaned, study.years)
    )
    with publish(spark, create_scratch_folder(spark)) as release:
        release.write("wide", with_scaled_partitions(wide_df))
        record_year_range(release, study.years)
    return release.folder


def write_settings_file(spark: SparkSession, study: Study) -> str:
    """Write the study's settings to a scratch JSON file and return its path, for jobs that take a settings file."""
    path = f"{create_scratch_folder(spark)}/settings.json"
    create_text_atomically(spark, path, study.settings.to_json())
    return path


def trained_model(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    cleaned: DataFrame | None = None,
    tune: bool = False,
) -> Release:
    """Run the training job and return its release. Pass ``cleaned`` to reuse clean histories the caller also needs."""
    tables_dir = write_wide_table(spark, data_dir, study, cleaned)
    return train(
        spark,
        tables_dir,
        create_scratch_folder(spark),
        write_settings_file(spark, study),
        tune,
        study.trials,
    )


def train_and_predict(tables_release: Release, study: Study) -> Release:
    """Run the training and prediction jobs on the prepared tables and return the prediction release."""
    spark = tables_release.spark
    model_release = train(
        spark,
        tables_release.folder,
        create_scratch_folder(spark),
        write_settings_file(spark, study),
    )
    return predict(
        spark, model_release.folder, tables_release.folder, create_scratch_folder(spark)
    )


def published_forecasts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> Release:
    """Run cleaning, training and prediction on the enrolment records and return the predictions and alerts release."""
    enrolments_df = read_table(spark, data_dir, "enrolments")
    exclusions_df = read_table(spark, data_dir, "excluded_years")
    tables_release = prepare_records(
        enrolments_df,
        study.years,
        create_scratch_folder(spark),
        exclusions_df,
        "parquet",
        guide=enrolments_df,
    )
    return train_and_predict(tables_release, study)


def run_incremental_merge(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> tuple[Release, Release]:
    """Merge the extracts up to the study's last year, then add the later ones, and return both releases."""
    old_df, new_df, exclusions_df = (
        read_table(spark, data_dir, name) for name in MERGE_TABLES
    )
    initial_release = merge_extracts(
        old_df,
        new_df.where(col(EXTRACT_YEAR) <= study.years.last),
        create_scratch_folder(spark),
        exclusions_df,
    )
    return initial_release, add_extracts(
        old_df, new_df, study.years.next, initial_release.folder, exclusions_df
    )
