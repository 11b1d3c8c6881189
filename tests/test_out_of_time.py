import logging

import numpy as np
import pytest
from panelcast.queries import features, forecasts
from panelcast.queries.features_sql import POINT_IN_TIME_EXAMPLES
from panelcast.sources.scratch import materialise
from tests.support.compare import run_sql
from tests.support.sharing import thread_safe_cache, started_early


@pytest.fixture(scope="module")
def examples(medium_dir):
    return run_sql(POINT_IN_TIME_EXAMPLES, medium_dir).to_pandas()


@pytest.fixture(scope="module")
def labelled_2024(spark, medium_dir, examples):
    """Yield a query runner that checks ``output_cols`` are finite for all 2024+ examples and returns labelled rows."""
    get_result = thread_safe_cache(
        lambda query: query(spark, medium_dir).toArrow().to_pandas()
    )

    def run_query(query, *output_cols):
        predictions = get_result(query)
        holdout = examples[examples.target_year >= 2024][
            ["student_id", "target_year", "label"]
        ]
        matched = predictions.merge(holdout, validate="1:1")
        assert len(matched) == len(predictions) == len(holdout) and np.isfinite(
            predictions[list(output_cols)]
        ).all(axis=None)
        return matched.dropna(subset="label")

    with started_early(
        get_result, [forecasts.forecast_intervals, forecasts.low_attendance_risk]
    ):
        yield run_query


def test_out_of_time_forecast_beats_mean_baseline_and_logs_rmse(
    labelled_2024, examples, caplog
):
    with caplog.at_level(logging.INFO, "panelcast"):
        holdout = labelled_2024(forecasts.out_of_time_forecast, "prediction")
    rmse = np.sqrt(np.mean((holdout.prediction - holdout.label) ** 2))
    assert rmse <= 0.8 * np.sqrt(
        np.mean(
            (examples[examples.target_year < 2024].label.mean() - holdout.label) ** 2
        )
    )
    assert caplog.records[-1].args == (2024, pytest.approx(rmse))


def test_intervals_have_80_percent_coverage_and_are_narrower_than_global_interval(
    labelled_2024,
):
    holdout = labelled_2024(forecasts.forecast_intervals, "lower_rate", "upper_rate")
    widths = holdout.upper_rate - holdout.lower_rate
    assert (
        0.74
        <= holdout.label.between(holdout.lower_rate, holdout.upper_rate).mean()
        <= 0.88
    )
    assert widths.min() >= 0 and widths.mean() < holdout.label.quantile(
        0.9
    ) - holdout.label.quantile(0.1)


def test_risk_scores_have_high_auc_and_are_calibrated(labelled_2024):
    holdout = labelled_2024(forecasts.low_attendance_risk, "risk")
    is_low = holdout.label < 0.9
    auc = (holdout.risk.rank()[is_low].mean() - (is_low.sum() + 1) / 2) / (
        ~is_low
    ).sum()
    assert (holdout.is_low == is_low).all() and holdout.risk.between(0, 1).all()
    assert auc >= 0.85
    assert abs(holdout.risk.mean() - is_low.mean()) <= 0.07


@pytest.fixture(scope="module")
def awkward_examples(spark, awkward_dir):
    return materialise(features.point_in_time_examples(spark, awkward_dir))
