"""Single-year and multi-year forecasting with a fitted model."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from panelcast.models.forecaster import Forecaster
from panelcast.operators.wide import year_column_name
from panelcast.plans.features import (
    build_features,
    build_scoring_matrix,
    with_forecast_year,
)
from panelcast.schema import GRADE, PREDICTION, RATE, STUDENT, YEAR, YearRange
from panelcast.sources.scratch import materialise
from panelcast.vocabulary import FINAL_GRADE


def score_next_year(
    model: Forecaster, features_df: DataFrame, years: YearRange
) -> DataFrame:
    """Return each student's ``prediction`` for the next year, along with their ``last_rate``."""
    # After the one-year feature shift, the last year's rate is in the previous year's column.
    last_rate = col(year_column_name(RATE, years.last - 1)).alias("last_rate")
    scored_df = model.predict(build_scoring_matrix(features_df, years))
    return scored_df.select(STUDENT, lit(years.next).alias(YEAR), last_rate, PREDICTION)


def forecast_years_ahead(
    model: Forecaster, features_df: DataFrame, years: YearRange, horizon: int = 3
) -> DataFrame:
    """Return one row per student and future year, recursively feeding each year's forecast into the next.

    The first year matches ``score_next_year``. Later years build on earlier forecasts, so they regress to the mean.
    ``at_school`` becomes false once the student's expected grade exceeds the final grade.
    """
    forecast_dfs = []
    for years_ahead in range(1, horizon + 1):
        scored_df = model.predict(build_scoring_matrix(features_df, years))
        wide_df = with_forecast_year(scored_df, years, col(PREDICTION))
        if years_ahead < horizon:
            wide_df = materialise(wide_df)
            features_df = build_features(wide_df, years)
        else:
            wide_df = materialise(
                wide_df.select(
                    STUDENT,
                    year_column_name(GRADE, years.last),
                    year_column_name(RATE, years.last),
                )
            )
        grade = col(year_column_name(GRADE, years.last))
        forecast_dfs.append(
            wide_df.select(
                STUDENT,
                lit(years.last + years_ahead).alias(YEAR),
                lit(years_ahead).alias("years_ahead"),
                grade.alias("expected_grade"),
                (grade <= FINAL_GRADE).alias("at_school"),
                col(year_column_name(RATE, years.last)).alias(PREDICTION),
            )
        )
    return reduce(DataFrame.union, forecast_dfs)
