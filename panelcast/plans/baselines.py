"""Baseline forecasts: a blend of student and peer group means, and the last observed rate carried forward."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    first,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
)

from panelcast.functions.aggregates import last_non_null, mae, rmse
from panelcast.functions.numbers import mean_of_non_null, ratio
from panelcast.operators.changes import upsert_rows
from panelcast.operators.hierarchy import LEVEL
from panelcast.operators.joins import Lookup, join_lookups
from panelcast.operators.panel import HISTORY, cumulative_window
from panelcast.plans.cleaning import PANEL_VALUES
from panelcast.plans.histories import build_short_history
from panelcast.schema import (
    DISTRICT,
    GRADE,
    LOCATION,
    PREDICTION,
    RATE,
    STUDENT,
    YEAR,
    YearRange,
)
from panelcast.sources.scratch import materialise

# Peer groups for the blended forecast. Schools are grouped by school number alone, regardless of district.
PEER_GROUPS = {"district": DISTRICT, "location": LOCATION, "grade": GRADE}
BLENDED_MEANS = ("own_mean", *(f"{level}_mean" for level in PEER_GROUPS))
BLEND_COLUMNS = (STUDENT, YEAR, *PEER_GROUPS.values(), RATE)


def _peer_totals(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute row count, rate count and rate sum per peer group, using each year's own district, school and grade."""
    group_cols = [
        col(key).cast("bigint").alias(level) for level, key in PEER_GROUPS.items()
    ]
    return (
        df.unpivot([*within, RATE], group_cols, LEVEL, "group_key")
        .groupBy(*within, LEVEL, "group_key")
        .agg(
            count("*").alias("student_years"),
            count(RATE).alias("rates"),
            F.sum(RATE).alias("rate_sum"),
        )
    )


def peer_group_means(short_history: DataFrame) -> DataFrame:
    """Compute the mean rate for each district, school number and grade across all years."""
    return (
        _peer_totals(short_history)
        .withColumn("mean_rate", ratio("rate_sum", "rates"))
        .drop("rates", "rate_sum")
    )


def _blend(
    students: DataFrame, peer_means: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join the three peer means to rows with an ``own_mean``, and average the non-null means as ``prediction``."""
    means_lookup, lookups = Lookup.of(peer_means), []
    for level, key in PEER_GROUPS.items():
        columns = (
            *within,
            col("group_key").alias(key),
            col("mean_rate").alias(f"{level}_mean"),
        )
        lookups.append(
            (means_lookup.where(col(LEVEL) == level).select(*columns), [*within, key])
        )
    blended_mean = mean_of_non_null(*map(col, BLENDED_MEANS))
    return join_lookups(students, lookups, [STUDENT]).withColumn(
        PREDICTION, blended_mean
    )


def _blend_students(short_history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per student with the blended forecast, its four component means and any ``extra_aggs``."""
    students = short_history.groupBy(STUDENT).agg(
        avg(RATE).alias("own_mean"),
        min_by(DISTRICT, YEAR).alias(DISTRICT),
        min_by(LOCATION, YEAR).alias(LOCATION),
        max_by(GRADE, YEAR).alias(GRADE),
        *extra_aggs,
    )
    return _blend(students, peer_group_means(short_history))


def blended_forecast(short_history: DataFrame) -> DataFrame:
    """Forecast by averaging the mean rates of each student and of their first district, first school and latest grade.

    ``short_history`` is scanned twice, so it should be materialised.
    """
    return _blend_students(short_history).select(STUDENT, *BLENDED_MEANS, PREDICTION)


def last_non_null_and_blend(short_history: DataFrame) -> DataFrame:
    """Return each student's latest non-null value per column, with the blended forecast as ``prediction``."""
    latest_values = struct(
        *(
            last_non_null(name, YEAR)
            for name in short_history.columns
            if name != STUDENT
        )
    )
    return _blend_students(short_history, latest_values.alias("latest")).select(
        STUDENT, "latest.*", PREDICTION
    )


def district_forecast_summary(short_history: DataFrame) -> DataFrame:
    """Compute the mean blended forecast and mean last rate of short-history students, by their latest district."""
    return (
        _blend_students(
            short_history,
            max_by(DISTRICT, YEAR).alias("last_district"),
            max_by(RATE, YEAR).alias("last_rate"),
        )
        .groupBy(col("last_district").alias(DISTRICT))
        .agg(
            count("*").alias("students"),
            avg(PREDICTION).alias("mean_prediction"),
            avg("last_rate").alias("mean_last_rate"),
        )
    )


def carry_forward_last_rate(histories: DataFrame) -> DataFrame:
    """Add the last observed rate to clean histories as ``prediction``, or null if the student has no rate."""
    non_null_rates = (
        f"array_compact(transform({HISTORY}, entry -> {PANEL_VALUES[RATE]}))"
    )
    return histories.selectExpr(
        "*", f"try_element_at({non_null_rates}, -1) AS {PREDICTION}"
    )


def baseline_forecast(histories: DataFrame, years: YearRange) -> DataFrame:
    """Forecast every student, using the ``blend`` where available and the last rate ``carried`` forward otherwise.

    ``histories`` holds the clean histories to forecast. It is scanned several times, so it should be materialised.
    """
    return upsert_rows(
        carry_forward_last_rate(histories).selectExpr(
            STUDENT, "'carried' AS source", PREDICTION
        ),
        blended_forecast(build_short_history(histories, years)).selectExpr(
            STUDENT, "'blend' AS source", PREDICTION
        ),
        [STUDENT],
    )


def baseline_backtest(panel: DataFrame, target_years: Sequence[int]) -> DataFrame:
    """Compute the error of three baseline forecasts for each target year, forecasting from earlier years only."""
    window = cumulative_window(STUDENT, YEAR)
    features = materialise(
        panel.where(isnotnull(RATE)).select(
            *BLEND_COLUMNS,
            struct(
                first(DISTRICT).over(window).alias(DISTRICT),
                first(LOCATION).over(window).alias(LOCATION),
                lag(GRADE).over(window).alias(GRADE),
                lag(RATE).over(window).alias("last_rate"),
                avg(RATE)
                .over(window.rowsBetween(Window.unboundedPreceding, -1))
                .alias("own_mean"),
            ).alias("before"),
        )
    )
    peer_means = (
        _peer_totals(features, [YEAR])
        .withColumn("target_year", explode(lit(list(target_years))))
        .where(col(YEAR) < col("target_year"))
        .groupBy("target_year", LEVEL, "group_key")
        .agg(ratio(F.sum("rate_sum"), F.sum("rates")).alias("mean_rate"))
    )
    test_df = features.where(
        col(YEAR).isin(*target_years) & isnotnull("before.last_rate")
    ).select(STUDENT, col(YEAR).alias("target_year"), RATE, "before.*")
    error = col("forecast") - col(RATE)
    return (
        _blend(test_df, peer_means, ["target_year"])
        .withColumnRenamed(PREDICTION, "blend")
        .unpivot(
            ["target_year", RATE],
            ["last_rate", "own_mean", "blend"],
            "method",
            "forecast",
        )
        .groupBy("target_year", "method")
        .agg(
            count("*").alias("students"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
        )
    )
