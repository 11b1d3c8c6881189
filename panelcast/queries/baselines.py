"""Queries for baseline forecasts, which need no trained model."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs import predict
from panelcast.models.tuning import backtest_years
from panelcast.plans import baselines, histories, predictions
from panelcast.queries.inputs import (
    Study,
    clean_histories,
    load_panel,
    load_short_table,
)
from panelcast.sources.releases import Release
from panelcast.sources.scratch import checkpoint, materialise, create_scratch_folder


def _materialise_short_table(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    return materialise(
        load_short_table(spark, data_dir, study).select(*baselines.BLEND_COLUMNS)
    )


def _publish_baseline(spark: SparkSession, data_dir: str, study: Study) -> Release:
    return predict.predict_without_model(
        clean_histories(spark, data_dir, study),
        study.years,
        create_scratch_folder(spark),
    )


def peer_group_means(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the mean attendance rate of short-history students by district, location ID and grade."""
    return baselines.peer_group_means(load_short_table(spark, data_dir, study))


def blended_forecast(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each short-history student's blended forecast and its four component means."""
    return baselines.blended_forecast(_materialise_short_table(spark, data_dir, study))


def district_outlook(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Summarise next year's attendance forecasts for short-history students by district."""
    return baselines.district_forecast_summary(
        _materialise_short_table(spark, data_dir, study)
    )


def baseline_forecast(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return a baseline forecast for every eligible student."""
    students = checkpoint(
        histories.filter_active_students(
            clean_histories(spark, data_dir, study), study.years
        )
    )
    return baselines.baseline_forecast(students, study.years)


def baseline_predictions(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Publish the baseline forecasts and return the predictions table."""
    return _publish_baseline(spark, data_dir, study).read("predictions")


def baseline_alerts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Rebuild and return the alerts table from the stored baseline predictions."""
    return predict.rebuild_alerts(
        spark, _publish_baseline(spark, data_dir, study).folder
    ).read("alerts")


def lowest_forecasts_per_school(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the ten current students with the lowest baseline forecasts in each school."""
    return predictions.rank_lowest_forecasts_per_school(
        baseline_predictions(spark, data_dir, study), study.years
    )


def absence_watchlist(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return current students with a baseline forecast below 90%, with counts of their years below that threshold."""
    return predictions.build_absence_watchlist(
        baseline_predictions(spark, data_dir, study), study.years
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return error metrics for three baselines in each of the last three years, as a benchmark for the model."""
    return baselines.baseline_backtest(
        load_panel(spark, data_dir, study), backtest_years(study.years)
    )
