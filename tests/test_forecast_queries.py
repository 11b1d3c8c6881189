"""Check model-training queries on the supplied tables for holdout accuracy and cross-query consistency."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelcast.jobs import train
from panelcast.models.settings import QUICK_SETTINGS
from panelcast.queries import baselines_sql, features, forecasts, inputs, merging_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.sharing import thread_safe_cache, started_early

# Training is deterministic, so these queries share one cached run of each job.
cached_trained_model = thread_safe_cache(inputs.trained_model)
cached_published_forecasts = thread_safe_cache(inputs.published_forecasts)

# Queries that run their own job, slowest first.
SLOW_QUERIES = (
    forecasts.train_tuned_forecaster,
    forecasts.realised_forecast_error,
    forecasts.search_parameters,
    forecasts.forecast_predictions,
    forecasts.backtest_forecaster,
    forecasts.multi_year_forecast,
    forecasts.explain_forecasts,
)


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    run_query = thread_safe_cache(
        lambda query: query(spark, medium_dir).toArrow().to_pandas()
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forecasts, "trained_model", cached_trained_model)
        patch.setattr(forecasts, "published_forecasts", cached_published_forecasts)
        with started_early(run_query, SLOW_QUERIES):
            yield run_query


@pytest.fixture(scope="module")
def feature_table(spark, medium_dir):
    return (
        cached_trained_model(spark, medium_dir, inputs.Study())
        .read("features")
        .toArrow()
        .to_pandas()
    )


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def compute_holdout_errors(scored_df):
    """Return the holdout RMSE of the model and of a baseline that always predicts the mean training label."""
    holdout_df = scored_df[scored_df.split == "holdout"]
    mean_label = scored_df[scored_df.split == "train"].label.mean()
    assert len(holdout_df) >= 500
    return rmse(holdout_df.prediction - holdout_df.label), rmse(
        mean_label - holdout_df.label
    )


def test_holdout_is_20_percent_overall_and_per_large_district_and_id_range(
    result, feature_table
):
    split_df = result(features.holdout_split).merge(
        feature_table, how="outer", validate="1:1"
    )
    assert len(split_df) == len(feature_table) and set(split_df.split) == {
        "train",
        "holdout",
    }
    id_halves = split_df.groupby(split_df.student_id > split_df.student_id.median())
    groups = [(None, split_df), *split_df.groupby("district_code"), *id_halves]
    for _, group_df in groups:
        assert len(group_df) < 100 or abs(
            (group_df.split == "holdout").sum() - len(group_df) / 5
        ) <= 2.5 * np.sqrt(len(group_df))


def test_trained_model_beats_constant_baseline_and_reports_rmse(
    spark, medium_dir, result, feature_table
):
    scored_df = result(forecasts.train_forecaster)
    model_rmse, baseline_rmse = compute_holdout_errors(scored_df)
    assert model_rmse <= 0.8 * baseline_rmse
    assert (
        len(scored_df.merge(result(features.holdout_split)))
        == feature_table.attendance_rate_2024.count()
    )
    metadata = cached_trained_model(spark, medium_dir, inputs.Study()).notes
    assert (
        metadata["observed_holdout_rmse"]
        > metadata["holdout_rmse"]
        == pytest.approx(model_rmse)
    )


def test_backtest_beats_baseline_each_year_and_last_year_matches_trained_model(result):
    backtest_df = result(forecasts.backtest_forecaster).sort_values("target_year")
    assert backtest_df.target_year.tolist() == [2022, 2023, 2024]
    assert (backtest_df.rmse <= 0.8 * backtest_df.constant_rmse).all()
    assert backtest_df.mean_rmse.tolist() == pytest.approx(
        [backtest_df.rmse.mean()] * 3
    )
    scored_df = result(forecasts.train_forecaster)
    last_fold = backtest_df.iloc[-1]
    assert (last_fold.students, last_fold.holdout_students) == (
        len(scored_df),
        (scored_df.split == "holdout").sum(),
    )
    assert (last_fold.rmse, last_fold.constant_rmse) == pytest.approx(
        compute_holdout_errors(scored_df)
    )


def test_hyperparameter_search_starts_from_training_settings_and_flags_best_trial(
    result,
):
    trials_df = result(forecasts.search_parameters).set_index("trial")
    assert sorted(trials_df.index) == [0, 1, 2]
    assert (trials_df.trees[0], trials_df.learning_rate[0]) == (
        QUICK_SETTINGS.trees,
        QUICK_SETTINGS.learning_rate,
    )
    assert trials_df.mean_rmse[0] == pytest.approx(
        result(forecasts.backtest_forecaster).mean_rmse[0]
    )
    assert trials_df.index[trials_df.is_best].tolist() == [trials_df.mean_rmse.idxmin()]


def test_tuned_training_saves_model_from_best_trial(spark, medium_dir, result):
    scored_df = result(forecasts.train_tuned_forecaster)
    (best_trial,) = result(forecasts.search_parameters).query("is_best").itertuples()
    assert set(scored_df.trial) == {
        best_trial.trial
    } and scored_df.search_rmse.unique() == pytest.approx([best_trial.mean_rmse])
    model_rmse, baseline_rmse = compute_holdout_errors(scored_df)
    assert (
        model_rmse == pytest.approx(best_trial.rmse_2024)
        and model_rmse <= 0.8 * baseline_rmse
    )
    tuned_release = cached_trained_model(spark, medium_dir, tune=True)
    (settings_dir,) = tuned_release.locations("best_settings")
    assert (
        train.read_settings(spark, f"{settings_dir}/settings.json")
        == train.load_model(tuned_release).settings
    )


def test_next_year_forecast_correlates_more_with_latest_year_than_prior_year(
    result, feature_table
):
    scored_df = result(forecasts.score_next_year).merge(
        feature_table, how="outer", validate="1:1"
    )
    assert (
        set(scored_df.school_year) == {2025} and np.isfinite(scored_df.prediction).all()
    )
    assert scored_df.last_rate.equals(scored_df.attendance_rate_2024)
    assert abs(scored_df.prediction.mean() - scored_df.last_rate.mean()) < 0.02
    assert scored_df.prediction.corr(scored_df.last_rate) > scored_df.prediction.corr(
        scored_df.attendance_rate_2023
    )


def test_multi_year_forecast_extends_next_year_forecast(result):
    forecast_df = result(forecasts.multi_year_forecast)
    pivoted_df = forecast_df.pivot(index="student_id", columns="school_year")
    rates = pivoted_df.prediction
    grades = pivoted_df.expected_grade
    assert rates[2025].equals(
        result(forecasts.score_next_year)
        .set_index("student_id")
        .prediction.sort_index()
    )
    assert list(rates.columns) == [2025, 2026, 2027] and np.isfinite(rates).all(
        axis=None
    )
    assert 0.85 < rates[2027].corr(rates[2026]) < 1
    assert (grades[2027] == grades[2025] + 2).all() and forecast_df.at_school.equals(
        forecast_df.expected_grade <= 12
    )


def test_predictions_and_alerts_combine_model_and_blended_forecasts(
    spark, medium_dir, result
):
    scores = pa.Table.from_pandas(
        result(forecasts.score_next_year)[["student_id", "prediction"]]
    )
    union_sql = f"(FROM scores UNION ALL SELECT student_id, prediction FROM ({baselines_sql.BLENDED_FORECAST}))"
    expected = run_sql(
        baselines_sql.predictions_table_sql(union_sql), medium_dir, scores=scores
    )
    assert_same_rows(forecasts.forecast_predictions(spark, medium_dir), expected)
    assert_same_rows(
        forecasts.forecast_alerts(spark, medium_dir),
        run_sql(baselines_sql.alerts_table_sql("p"), p=expected),
    )


def test_prediction_files_are_sorted_by_student_and_year(spark, medium_dir):
    predictions_df = pd.read_parquet(
        *cached_published_forecasts(spark, medium_dir).locations("predictions")
    )
    assert predictions_df.set_index(
        ["student_id", "school_year"]
    ).index.is_monotonic_increasing


def test_rollup_matches_predictions_table(result, feature_table):
    rollup_df = result(forecasts.forecast_rollup)
    next_year_df = result(forecasts.forecast_predictions).query("school_year == 2025")
    totals_df = rollup_df.groupby("group_level")[
        ["students", "modelled_students"]
    ].sum()
    assert (
        totals_df.to_numpy().tolist() == [[len(next_year_df), len(feature_table)]] * 3
    )
    joined_df = next_year_df.merge(
        rollup_df.query("group_level == 'school'"),
        on=["district_code", "location_id"],
        how="left",
    )
    assert np.allclose(joined_df.mean_prediction, joined_df.predictions_school)


def test_group_errors_aggregate_to_overall_error(result):
    scored_df = result(forecasts.train_forecaster)
    group_errors_df = result(forecasts.holdout_error_by_group)
    errors = (scored_df.prediction - scored_df.label)[scored_df.split == "holdout"]
    assert set(group_errors_df.dimension) == {
        "all",
        "district_code",
        "econ_x_grade_band_2024",
        "is_imputed_2024",
    }
    for _, group_df in group_errors_df.groupby("dimension"):
        assert (group_df.students.sum(), group_df.holdout_students.sum()) == (
            len(scored_df),
            len(errors),
        )
        assert (group_df.bias * group_df.holdout_students).sum() == pytest.approx(
            errors.sum()
        )
        assert (group_df.rmse**2 * group_df.holdout_students).sum() == pytest.approx(
            (errors**2).sum()
        )


def test_learning_curve_decreases_to_full_model_rmse(result):
    curve_df = result(forecasts.learning_curve).sort_values("trees")
    model_rmse, _ = compute_holdout_errors(result(forecasts.train_forecaster))
    assert (
        curve_df.trees.tolist() == list(range(1, QUICK_SETTINGS.trees + 1))
        and curve_df.train_rmse.is_monotonic_decreasing
    )
    assert (
        curve_df.holdout_rmse.iloc[0]
        > curve_df.holdout_rmse.iloc[-1]
        == pytest.approx(model_rmse)
    )


def test_realised_error_covers_all_students_eligible_before_new_extract(
    medium_dir, result
):
    errors_df = result(forecasts.realised_forecast_error)
    overall_df = errors_df[errors_df.district_code.isna()].set_index("source")
    cohort_counts = (
        run_sql(merging_sql.COHORTS_WITH_NEW_YEAR, medium_dir)
        .to_pandas()
        .cohort_before.value_counts()
    )
    assert overall_df.students.to_dict() == {
        "model": cohort_counts["complete"] + cohort_counts["impute"],
        "blend": cohort_counts["short"],
    }
    district_errors_by_source = errors_df.dropna(subset="district_code").groupby(
        "source"
    )
    assert (
        district_errors_by_source["observed"].sum().to_dict()
        == overall_df.observed.to_dict()
    )
    assert (0 < overall_df.observed).all() and (overall_df.bias.abs() < 0.02).all()


def test_latest_attendance_rate_is_among_most_important_features(result):
    importance_df = result(forecasts.feature_importance).sort_values("place")
    assert importance_df.place.tolist() == list(range(1, 62))
    assert (
        importance_df.importance.is_monotonic_decreasing
        and importance_df.importance.sum() == pytest.approx(1)
    )
    assert "attendance_rate_2023" in importance_df.column_name.tolist()[:5]


def test_base_rate_and_feature_contributions_sum_to_each_prediction(result):
    contributions_df = result(forecasts.explain_forecasts).sort_values(
        ["student_id", "place"]
    )
    by_student = contributions_df.groupby("student_id")
    predictions = (
        result(forecasts.score_next_year)
        .set_index("student_id")
        .prediction.sort_index()
    )
    assert np.allclose(
        by_student.base_rate.first() + by_student.contribution.sum(),
        predictions,
        rtol=0,
        atol=1e-9,
    )
    assert by_student.contribution.apply(
        lambda values: values.abs().is_monotonic_decreasing
    ).all()
