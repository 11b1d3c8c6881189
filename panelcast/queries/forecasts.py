"""Queries that train a model. Unlike the jobs, they default to a small model; override this through ``study``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelcast.jobs import predict, train
from panelcast.jobs.prepare import prepare_records
from panelcast.models import evaluation, out_of_time, scoring, tuning
from panelcast.models.explain import Explainer
from panelcast.models.split import SPLIT
from panelcast.plans import features, predictions
from panelcast.plans.cleaning import clean_panel
from panelcast.queries.inputs import (
    Study,
    feature_table,
    load_harmonised_extracts,
    run_incremental_merge,
    load_panel,
    published_forecasts,
    write_settings_file,
    train_and_predict,
    trained_model,
    write_wide_table,
)
from panelcast.schema import LABEL, PREDICTION, STUDENT, YEAR
from panelcast.sources.scratch import materialise, create_scratch_folder
from panelcast.sources.tasks import with_scaled_partitions

_SCORED = (STUDENT, SPLIT, LABEL, PREDICTION)


def _examples(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return features.build_point_in_time_examples(
        load_panel(spark, data_dir, study), study.years
    )


def train_forecaster(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Run the training job and return each labelled student's split, label and prediction."""
    return trained_model(spark, data_dir, study).read("evaluation").select(*_SCORED)


def train_tuned_forecaster(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Like ``train_forecaster``, but tune hyperparameters first and include the best trial and its backtest RMSE."""
    model_release = trained_model(spark, data_dir, study, tune=True)
    best_trial = lit(model_release.notes["best_trial"])
    search_rmse = lit(model_release.notes["search_rmse"]).cast("double")
    return model_release.read("evaluation").select(
        *_SCORED, best_trial.alias("trial"), search_rmse.alias("search_rmse")
    )


def backtest_forecaster(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the holdout error of one set of hyperparameters for each of the last three years."""
    features_df = materialise(
        with_scaled_partitions(feature_table(spark, data_dir, study)), spark
    )
    return tuning.backtest(features_df, study.years, study.settings)


def search_parameters(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Run a hyperparameter search and return each trial's settings and backtest error, flagging the best trial."""
    tables_dir = write_wide_table(spark, data_dir, study)
    base_settings_path = write_settings_file(spark, study)
    return train.search_settings(
        spark,
        tables_dir,
        create_scratch_folder(spark),
        base_settings_path,
        study.trials,
    ).read("trials")


def score_next_year(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Forecast next year with the saved model for every student with enough history."""
    model_release = trained_model(spark, data_dir, study)
    return scoring.score_next_year(
        train.load_model(model_release), model_release.read("features"), study.years
    )


def multi_year_forecast(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Forecast the next three years recursively with the saved model, feeding each forecast into the next."""
    model_release = trained_model(spark, data_dir, study)
    return scoring.forecast_years_ahead(
        train.load_model(model_release), model_release.read("features"), study.years
    )


def forecast_predictions(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the published predictions table: history and forecast rows, with district, school and grade means."""
    return published_forecasts(spark, data_dir, study).read("predictions")


def forecast_alerts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the published alerts table: every history row with that student's forecasts."""
    return published_forecasts(spark, data_dir, study).read("alerts")


def forecast_rollup(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return next year's mean forecast and the last known rate, with one row per district, school and grade."""
    next_year_df = forecast_predictions(spark, data_dir, study).where(
        col(YEAR) == study.years.next
    )
    return predictions.build_forecast_rollup(next_year_df)


def holdout_error_by_group(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the model's holdout error by district, student group and label type."""
    model_release = trained_model(spark, data_dir, study)
    return evaluation.error_by_group(model_release.read("evaluation"), study.years)


def learning_curve(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the training and holdout error after each tree, to help choose the number of trees."""
    model_release = trained_model(spark, data_dir, study)
    return evaluation.learning_curve(
        train.load_model(model_release), model_release.read("features"), study.years
    )


def realised_forecast_error(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compare forecasts made without the latest extract against the actual attendance in that extract."""
    initial_release, updated_release = run_incremental_merge(spark, data_dir, study)
    order = initial_release.notes["order"]
    tables_dir = create_scratch_folder(spark)
    extracts_df = load_harmonised_extracts(spark, data_dir)
    tables_release = prepare_records(
        initial_release.read("merged"),
        study.years,
        tables_dir,
        file_format="parquet",
        order=order,
        guide=extracts_df,
    )
    actuals_df = clean_panel(
        updated_release.read("merged"), study.extract_years, order=order
    )
    return predictions.compute_forecast_error(
        train_and_predict(tables_release, study).read("predictions"),
        actuals_df,
        study.years,
    )


def feature_importance(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Rank the model's features by how much they reduce the training error."""
    return Explainer(
        spark, train.model_folder(trained_model(spark, data_dir, study))
    ).importance()


def explain_forecasts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the feature contributions to each student's forecast as Shapley values."""
    model_release = trained_model(spark, data_dir, study)
    explainer = Explainer(spark, train.model_folder(model_release))
    return explainer.contributions(
        features.build_scoring_matrix(model_release.read("features"), study.years)
    )


def out_of_time_forecast(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Forecast the study's last year and the next, with both years excluded from training."""
    examples_df = _examples(spark, data_dir, study)
    out_dir = create_scratch_folder(spark)
    return predict.predict_out_of_time(
        examples_df, study.years.last, study.settings, out_dir
    ).read("forecasts")


def forecast_intervals(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return 80% prediction intervals for each student's attendance rate in the study's last year and the next."""
    return out_of_time.intervals(
        _examples(spark, data_dir, study), study.years.last, study.settings
    )


def low_attendance_risk(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each student's probability of attendance below 90% in the study's last year and the next."""
    return out_of_time.low_attendance_risk(
        _examples(spark, data_dir, study), study.years.last, study.settings
    )
