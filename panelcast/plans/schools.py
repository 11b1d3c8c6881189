"""School-level comparisons: year-over-year trends, student-adjusted attendance rates and feeder groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lead,
    min_by,
    struct,
    when,
)

from panelcast.operators.chains import find_connected_components
from panelcast.operators.joins import Lookup
from panelcast.operators.panel import HISTORY, lag_one_period, cumulative_window
from panelcast.plans.cleaning import PANEL_VALUES
from panelcast.schema import RATE, SCHOOL_KEY, STUDENT, YEAR
from panelcast.sources.scratch import cached, materialise

ADJUSTMENT_ITERATIONS = 10


def compute_school_trends(panel: DataFrame) -> DataFrame:
    """Compare each school's mean rate year over year, overall and for the same students at any previous school."""
    rate = col(RATE)
    previous_rate = col("earlier_rate")
    school_years = (
        panel.where(rate.isNotNull())
        .withColumn(
            "earlier_rate", lag_one_period(RATE, cumulative_window(STUDENT, YEAR), YEAR)
        )
        .groupBy(*SCHOOL_KEY, YEAR)
        .agg(
            count("*").alias("students"),
            avg(rate).alias("mean_rate"),
            struct(
                count(previous_rate).alias("matched_students"),
                avg(when(previous_rate.isNotNull(), rate)).alias("matched_rate"),
                avg(previous_rate).alias("matched_previous_rate"),
                count_if(rate < previous_rate).alias("students_worse"),
            ).alias("matched"),
        )
    )
    previous_mean_rate = lag_one_period(
        "mean_rate", Window.partitionBy(*SCHOOL_KEY).orderBy(YEAR), YEAR
    )
    return school_years.select(
        *SCHOOL_KEY,
        YEAR,
        "students",
        "mean_rate",
        previous_mean_rate.alias("previous_mean_rate"),
        "matched.*",
    )


def _find_next_schools(panel: DataFrame) -> DataFrame:
    """Find the most common next-year destination of each school's leavers, breaking ties by lowest school key."""
    student_window = cumulative_window(STUDENT, YEAR)
    next_school = lead("school").over(student_window)
    is_move = (lead(YEAR).over(student_window) == col(YEAR) + 1) & (
        next_school != col("school")
    )
    move_count = when(isnotnull("destination"), col("count")).otherwise(0)
    return (
        panel.withColumn("school", struct(*SCHOOL_KEY))
        .withColumn("destination", when(is_move, next_school))
        .groupBy("school", "destination")
        .count()
        .groupBy("school")
        .agg(
            min_by("destination", struct(-move_count, "destination")).alias("next"),
            F.max(move_count).alias("moves"),
        )
    )


def find_feeder_groups(panel: DataFrame) -> DataFrame:
    """Link each school to its most common next school and label each connected component by its lowest school key."""
    edges = materialise(_find_next_schools(panel)).withColumnRenamed("school", "node")
    components = find_connected_components(
        edges.select("node", coalesce("next", "node").alias("next"))
    )
    return edges.join(components, "node").selectExpr(
        "node.*",
        *(f"next.{key} AS next_{key}" for key in SCHOOL_KEY),
        "moves",
        *(f"group.{key} AS group_{key}" for key in SCHOOL_KEY),
        "group_size",
    )


def _aggregate_by_path_and_school(histories: DataFrame) -> DataFrame:
    """Aggregate rates by school and ``path``, the sorted array of a student's schools in years with a non-null rate."""
    school_expr = f"struct({', '.join(PANEL_VALUES[key] for key in SCHOOL_KEY)})"
    years_expr = f"transform({HISTORY}, entry -> struct({school_expr} AS school, {PANEL_VALUES[RATE]} AS rate))"
    return (
        histories.selectExpr(
            f"filter({years_expr}, year -> year.rate IS NOT NULL) AS years"
        )
        .selectExpr(
            "years",
            "sort_array(years.school) AS path",
            "try_divide(aggregate(years.rate, 0D, (total, rate) -> total + rate), array_size(years)) AS own_mean",
        )
        .selectExpr("path", "own_mean", "inline_outer(years)")
        .selectExpr("path", "school.*", "rate", "own_mean")
        .groupBy("path", *SCHOOL_KEY)
        .agg(
            count("rate").alias("rows"),
            F.sum("rate").alias("rate_sum"),
            F.sum(col("rate") - col("own_mean")).alias("above_own_mean"),
        )
        .where("rows > 0")
    )


def compute_adjusted_rates(
    histories: DataFrame, iterations: int = ADJUSTMENT_ITERATIONS
) -> DataFrame:
    """Adjust each school's rate for its student mix by alternately estimating student and school fixed effects.

    A student's effect is their mean rate minus the overall mean and the mean school effect across their rows.
    Substituting this into the school update removes the rates from the loop: a school's new effect is the mean,
    over its rows, of (rate - student mean rate) + (mean school effect on the student's path). The first term is
    constant and the second depends only on the path, so each iteration processes paths rather than students.
    """
    if iterations < 1:
        raise ValueError("adjusting takes at least one sweep")

    def estimate_school_effects(df: DataFrame, path_effect_expr: str) -> DataFrame:
        return (
            df.selectExpr("*", f"{path_effect_expr} AS path_effect")
            .groupBy(*SCHOOL_KEY)
            .agg(
                expr("sum(rows) AS student_years"),
                expr("sum(rate_sum) / sum(rows) AS mean_rate"),
                expr("sum(above_own_mean + rows * path_effect) / sum(rows) AS effect"),
            )
        )

    mean_effect_expr = "sum(rows * effect) OVER (PARTITION BY path) / sum(rows) OVER (PARTITION BY path)"
    # Partition and sort by the window key before caching, so each iteration shuffles only per-school totals.
    with cached(
        _aggregate_by_path_and_school(histories)
        .repartition("path")
        .sortWithinPartitions("path")
    ) as path_totals:
        schools = Lookup.of(estimate_school_effects(path_totals, "0D"))
        for _ in range(iterations - 1):
            with_effects = schools.select(*SCHOOL_KEY, "effect").attach(
                path_totals, SCHOOL_KEY, ["path"]
            )
            schools = schools.revised(
                estimate_school_effects(with_effects, mean_effect_expr)
            )

    overall_mean = schools.table.selectExpr(
        "sum(student_years * mean_rate) / sum(student_years)"
    ).scalar()
    return schools.table.withColumn("adjusted_rate", overall_mean + col("effect")).drop(
        "effect"
    )
