"""Feature engineering for the forecast models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lead,
    lit,
    row_number,
    stddev_samp,
    when,
)

from panelcast.functions.crosses import econ_x_grade_band, grade_x_gender
from panelcast.functions.numbers import ratio
from panelcast.operators.panel import cumulative_window
from panelcast.operators.wide import (
    next_year_column,
    year_column_name,
    columns_as_of,
    shift_year_columns,
    parse_column_year,
)
from panelcast.schema import (
    ATTRIBUTES,
    ENROLLED,
    GENDER,
    GRADE,
    IS_IMPUTED,
    LABEL,
    PRESENT,
    RATE,
    SCHOOL_KEY,
    STUDENT,
    UNEXCUSED,
    YEAR,
    YearRange,
)

TARGET_YEAR = "target_year"
RATE_LAGS = (1, 2)


def build_features(wide: DataFrame, years: YearRange) -> DataFrame:
    """Add yearly features to the wide table: lagged rates, the rate delta, and two grade-by-demographic crosses.

    Lags and deltas that would need data from before the first year are omitted.
    """
    rate = {year: col(year_column_name(RATE, year)) for year in years}
    grade = {year: col(year_column_name(GRADE, year)) for year in years}
    feature_exprs: dict[str, dict[int, Column]] = {
        **{
            f"att_rate_prev{lag}": {
                year: rate[year - lag] for year in list(years)[lag:]
            }
            for lag in RATE_LAGS
        },
        "delta_attendance": {
            year: rate[year] - rate[year - 1] for year in list(years)[1:]
        },
        "grade_x_gender": {
            year: grade_x_gender(grade[year], col(GENDER)) for year in years
        },
        "econ_x_grade_band": {
            year: econ_x_grade_band(col("economic_code"), grade[year]) for year in years
        },
    }
    return wide.withColumns(
        {
            year_column_name(feature, year): expr
            for feature, exprs in feature_exprs.items()
            for year, expr in exprs.items()
        }
    )


def build_training_matrix(features: DataFrame, target_year: int) -> DataFrame:
    """Select the features available before ``target_year``, with that year's rate as ``label``."""
    return features.selectExpr(
        *columns_as_of(features.columns, target_year - 1),
        f"{year_column_name(RATE, target_year)} AS {LABEL}",
    )


def build_scoring_matrix(features: DataFrame, years: YearRange) -> DataFrame:
    """Shift the last year's training features forward one year, so the same model can forecast the next year."""
    return shift_year_columns(features, columns_as_of(features.columns, years.last - 1))


def with_forecast_year(
    scoring_matrix: DataFrame, years: YearRange, rate: Column
) -> DataFrame:
    """Convert a scoring matrix back to a wide table, deriving its missing last year from the attendance ``rate``.

    Assumes that each student advances one grade, with the same enrolled days and the same share of unexcused
    absences as in the prior year.
    """
    enrolled, present, unexcused, grade = (
        col(year_column_name(measure, years.last - 1))
        for measure in (ENROLLED, PRESENT, UNEXCUSED, GRADE)
    )
    unexcused_share = coalesce(ratio(unexcused, enrolled - present), lit(0.0))
    forecast_exprs = {
        RATE: rate,
        ENROLLED: enrolled,
        PRESENT: enrolled * rate,
        UNEXCUSED: enrolled * greatest(1 - rate, lit(0.0)) * unexcused_share,
        GRADE: grade + 1,
        IS_IMPUTED: lit(0),
    }
    wide = scoring_matrix.withColumns(
        {
            year_column_name(measure, years.last): expr
            for measure, expr in forecast_exprs.items()
        }
    )
    return wide.selectExpr(
        STUDENT,
        *ATTRIBUTES,
        *(
            year_column_name(measure, year)
            for measure in forecast_exprs
            for year in years
        ),
    )


def compute_feature_drift(features: DataFrame, years: YearRange) -> DataFrame:
    """Compute the count, mean and standard deviation of each yearly numeric feature, for training and for scoring."""
    dtypes = dict(features.dtypes)
    feature_cols = [
        name
        for name in columns_as_of(dtypes, years.last - 1)
        if parse_column_year(name) and dtypes[name] != "string"
    ]

    def summary_stats(dataset: str) -> list[Column]:
        agg_funcs = {"values": count, "mean": avg, "stddev": stddev_samp}
        return [
            agg_func(dataset).alias(f"{dataset}_{name}")
            for name, agg_func in agg_funcs.items()
        ]

    # Inline the array: as a separate column, a later filter would make Spark infer exponentially many constraints.
    pairs = ", ".join(
        f"struct(double({name}) AS training, double({next_year_column(name)}) AS scoring)"
        for name in feature_cols
    )
    unpivoted = features.selectExpr(
        f"posexplode(array({pairs})) AS (input, pair)"
    ).select("input", "pair.*")
    # Add a null row per feature so that every feature appears in the output, even when there are no students.
    null_rows = features.sparkSession.range(
        len(feature_cols), numPartitions=1
    ).selectExpr("int(id) AS input")
    return (
        unpivoted.unionByName(null_rows, allowMissingColumns=True)
        .groupBy("input")
        .agg(
            lit(feature_cols)[col("input")].alias("column_name"),
            *summary_stats("training"),
            *summary_stats("scoring"),
        )
        .drop("input")
    )


def build_point_in_time_examples(panel: DataFrame, years: YearRange) -> DataFrame:
    """Build one example per student and target year, using only earlier observed years to prevent label leakage.

    Each panel row aggregates the history to date and uses the student's next row as its target. Rows in the last
    year target the forecast year and have no label.
    """
    window = cumulative_window(STUDENT, YEAR)
    year, rate = col(YEAR), col(RATE)
    target_year = coalesce(
        lead(YEAR).over(window), when(year == years.last, years.next)
    )
    rate_lag2 = when(year == target_year - 2, rate).when(
        F.lag(YEAR).over(window) == target_year - 2, F.lag(RATE).over(window)
    )
    examples = panel.select(
        STUDENT,
        target_year.alias(TARGET_YEAR),
        lead(RATE).over(window).alias(LABEL),
        row_number().over(window).alias("years_before"),
        avg(RATE).over(window).alias("mean_before"),
        year.alias("known_year"),
        *SCHOOL_KEY,
        GRADE,
        "economic_code",
        "special_ed_code",
        when(year == target_year - 1, rate).alias("rate_prev1"),
        rate_lag2.alias("rate_prev2"),
    )
    return examples.where(isnotnull(TARGET_YEAR)).withColumn(
        "delta_prev", col("rate_prev1") - col("rate_prev2")
    )
