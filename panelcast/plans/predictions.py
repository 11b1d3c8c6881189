"""The published forecast tables: predictions, alerts and the summaries derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    last,
    lit,
    nvl2,
    row_number,
    struct,
    when,
)

from panelcast.functions.aggregates import rmse
from panelcast.functions.numbers import ratio
from panelcast.operators.hierarchy import LEVEL, attach_level_means, roll_up
from panelcast.operators.ordering import KEY_RANGE, range_partition_by_reference
from panelcast.operators.wide import year_column_name
from panelcast.plans.baselines import last_non_null_and_blend
from panelcast.schema import (
    ATTRIBUTES,
    DISTRICT,
    GRADE,
    HIERARCHY,
    IS_IMPUTED,
    LONG_COLUMNS,
    PREDICTION,
    RATE,
    SCHOOL_KEY,
    STUDENT,
    STUDENT_YEAR_KEY,
    YEAR,
    YearRange,
)
from panelcast.sources.scratch import checkpoint, materialise
from panelcast.vocabulary import LOW_ATTENDANCE_THRESHOLD

FORECAST = "predictions"
FORECAST_COLUMNS = (FORECAST, *(f"{FORECAST}_{level}" for level in HIERARCHY))
_CARRIED_MEASURES = (GRADE, RATE, IS_IMPUTED)


def with_last_known(wide: DataFrame, years: YearRange) -> DataFrame:
    """Add each student's last non-null grade, rate and ``is_imputed`` to the wide table, without a year suffix."""

    def last_non_null_expr(measure: str) -> str:
        return f"coalesce({', '.join(year_column_name(measure, year) for year in sorted(years, reverse=True))}) AS {measure}"

    return wide.selectExpr("*", *map(last_non_null_expr, _CARRIED_MEASURES))


def build_predictions_table(
    long: DataFrame, short: DataFrame, forecasts: DataFrame, years: YearRange
) -> DataFrame:
    """Union the history rows with one forecast row per student, and add the mean forecast at each hierarchy level.

    ``forecasts`` is the ``with_last_known`` table of the students in ``long``, with their ``prediction``; students in
    ``short`` get the blend. Forecast rows have no day counts, and carry the last grade forward without incrementing
    it. The two tables have no students in common, so no join on student is needed.
    """
    columns = (
        STUDENT,
        f"{years.next} AS {YEAR}",
        *ATTRIBUTES,
        *_CARRIED_MEASURES,
        f"{PREDICTION} AS {FORECAST}",
    )
    short = short.withColumn(IS_IMPUTED, lit(None).cast("int"))
    forecast_rows = materialise(
        forecasts.selectExpr(*columns).union(
            last_non_null_and_blend(short).selectExpr(*columns)
        )
    )
    all_rows = long.unionByName(short).unionByName(
        forecast_rows, allowMissingColumns=True
    )
    with_means = attach_level_means(
        all_rows, forecast_rows, HIERARCHY, FORECAST, STUDENT_YEAR_KEY
    )
    return with_means.selectExpr(*LONG_COLUMNS, *FORECAST_COLUMNS)


def build_alerts_table(predictions: DataFrame, years: YearRange) -> DataFrame:
    """Join the four forecasts from each student's forecast row onto their history rows. No threshold is applied."""
    history_rows = predictions.where(col(YEAR) <= years.last).drop(*FORECAST_COLUMNS)
    forecast_rows = predictions.where(col(YEAR) == years.next).select(
        STUDENT, *FORECAST_COLUMNS
    )
    return history_rows.join(forecast_rows, STUDENT, "left")


def build_predictions_and_alerts(
    predictions: DataFrame, years: YearRange, students: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the predictions and their alerts (see ``build_alerts_table``), both sorted by student and year.

    Both share one checkpointed shuffle. Range partitioning by student co-locates each student's few rows, so the
    window needs no extra shuffle. Partition boundaries come from ``students`` if given: a persisted table with about
    one row per student and year, which is cheaper to read.
    """
    forecast_struct = when(col(YEAR) == years.next, struct(*FORECAST_COLUMNS))
    student_window = Window.partitionBy(STUDENT, KEY_RANGE).orderBy(YEAR)
    unbounded_window = student_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned = range_partition_by_reference(
        predictions, STUDENT, predictions if students is None else students
    )
    checkpointed = checkpoint(
        partitioned.withColumn(
            "coming", last(forecast_struct).over(unbounded_window)
        ).drop(KEY_RANGE)
    )
    return checkpointed.drop("coming"), checkpointed.where(
        col(YEAR) <= years.last
    ).select(*LONG_COLUMNS, "coming.*")


def build_forecast_rollup(forecast_rows: DataFrame) -> DataFrame:
    """Roll up forecast rows by district, school and grade. Means are computed over students, not subgroup means."""
    agg_exprs = {
        "students": count("*"),
        "modelled_students": count(IS_IMPUTED),
        "rates": count(RATE),
        "rate_sum": F.sum(RATE),
        "forecasts": count(FORECAST),
        "forecast_sum": F.sum(FORECAST),
    }
    return roll_up(forecast_rows, HIERARCHY, agg_exprs).select(
        LEVEL,
        *HIERARCHY.values(),
        "students",
        "modelled_students",
        ratio("rate_sum", "rates").alias("mean_last_rate"),
        ratio("forecast_sum", "forecasts").alias("mean_prediction"),
    )


def rank_lowest_forecasts_per_school(
    predictions: DataFrame, years: YearRange, max_rank: int = 10
) -> DataFrame:
    """Rank the students with the lowest forecasts in each school, excluding those whose last year was imputed.

    Forecasts are compared to nine decimals so that floating-point error does not affect the ranking. Spark applies
    the limit within each task before the shuffle, so even a very large school shuffles only a few rows per task.
    """
    observed_last_year = ~col(IS_IMPUTED).eqNullSafe(1)
    rank_window = Window.partitionBy(*SCHOOL_KEY).orderBy(F.round(FORECAST, 9), STUDENT)
    return (
        predictions.where(
            (col(YEAR) == years.next) & isnotnull(FORECAST) & observed_last_year
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= max_rank)
        .select(*SCHOOL_KEY, "place", STUDENT, GRADE, FORECAST, f"{FORECAST}_school")
    )


def build_absence_watchlist(
    predictions: DataFrame,
    years: YearRange,
    threshold: float = LOW_ATTENDANCE_THRESHOLD,
) -> DataFrame:
    """Return the students observed in the last year whose forecast is below ``threshold``.

    ``low_years`` counts all years below the threshold, and ``low_years_running`` the consecutive ones just before the
    forecast year, so 0 marks a new case. Both exclude imputed years. Forecasts are compared to nine decimals.
    """
    year = col(YEAR)
    is_observed = ~col(IS_IMPUTED).eqNullSafe(1)
    at_risk = predictions.where(
        (year == years.next) & is_observed & (F.round(FORECAST, 9) < threshold)
    )
    low_years_by_student = (
        predictions.where((year <= years.last) & is_observed & (col(RATE) < threshold))
        .groupBy(STUDENT)
        .agg(collect_set(YEAR).alias("low"))
    )
    low_years = coalesce("low", array())
    year_before_streak = array_max(
        array_except(lit([years.first - 1, *years]), low_years)
    )
    return at_risk.join(low_years_by_student, STUDENT, "left").select(
        *SCHOOL_KEY,
        STUDENT,
        GRADE,
        col(FORECAST).alias(PREDICTION),
        array_size(low_years).alias("low_years"),
        (years.last - year_before_streak).alias("low_years_running"),
    )


def compute_forecast_error(
    predictions: DataFrame, panel: DataFrame, years: YearRange
) -> DataFrame:
    """Evaluate published forecasts against the actual rates in a later clean ``panel`` that covers the forecast year.

    Returns one row per ``source`` and district, plus a total per source with a null district. The metrics cover the
    ``observed`` students; ``carried_rmse`` is the RMSE of a baseline that carries their last known rate forward.
    """
    source = nvl2(IS_IMPUTED, lit("model"), lit("blend")).alias("source")
    is_forecast_year = col(YEAR) == years.next
    forecast_rows = predictions.where(is_forecast_year).select(
        STUDENT, source, DISTRICT, FORECAST, col(RATE).alias("last")
    )
    error = col(FORECAST) - col(RATE)
    return (
        forecast_rows.join(
            panel.where(is_forecast_year).select(STUDENT, RATE), STUDENT, "left"
        )
        .groupingSets([["source", DISTRICT], ["source"]], "source", DISTRICT)
        .agg(
            count("*").alias("students"),
            count(error).alias("observed"),
            rmse(error).alias("rmse"),
            avg(error).alias("bias"),
            rmse(col("last") - col(RATE)).alias("carried_rmse"),
        )
    )
