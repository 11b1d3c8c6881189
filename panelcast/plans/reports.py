"""Observed attendance and enrolment, aggregated by district and student subgroup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
)

from panelcast.functions.crosses import econ_x_grade_band, grade_x_gender
from panelcast.functions.numbers import ratio
from panelcast.operators.hierarchy import LEVEL, roll_up
from panelcast.operators.percentiles import SKETCH_ACCURACY, with_percentile
from panelcast.schema import (
    DAY_COUNTS,
    DISTRICT,
    ENROLLED,
    EXTRACT_YEAR,
    GENDER,
    GRADE,
    HIERARCHY,
    PRESENT,
    RATE,
    STUDENT,
    UNEXCUSED,
    YEAR,
)
from panelcast.sources.scratch import materialise

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# An HLL sketch with 2**14 buckets has a standard error under 1% and takes about 8 KB; small sets are counted exactly.
SKETCH_LOG_BUCKETS = 14


def build_attendance_rollup(panel: DataFrame) -> DataFrame:
    """Compute the mean and pooled attendance rates per year, overall and by district, school and grade."""
    agg_exprs = {
        "students": count("*"),
        "rates": count(RATE),
        "rate_sum": F.sum(RATE),
        **{name: F.sum(name) for name in DAY_COUNTS},
    }
    return roll_up(panel, HIERARCHY, agg_exprs, within=[YEAR], top="all").select(
        YEAR,
        LEVEL,
        *HIERARCHY.values(),
        "students",
        ratio("rate_sum", "rates").alias("mean_rate"),
        ratio(PRESENT, ENROLLED).alias("pooled_rate"),
        ratio(UNEXCUSED, ENROLLED).alias("unexcused_share"),
    )


def compute_subgroup_attendance(panel: DataFrame) -> DataFrame:
    """Compute each subgroup's mean rate per year and district, across five dimensions, alongside the district mean."""
    dimensions = {
        "ethnic_code": col("ethnic_code"),
        "special_ed_code": col("special_ed_code").cast("string"),
        "eng_prof_code": col("eng_prof_code").cast("string"),
        "grade_x_gender": grade_x_gender(col(GRADE), col(GENDER)),
        "econ_x_grade_band": econ_x_grade_band(col("economic_code"), col(GRADE)),
    }
    subgroups = (
        panel.withColumns(dimensions)
        .unpivot([YEAR, DISTRICT, RATE], list(dimensions), "dimension", "subgroup")
        .groupBy(YEAR, DISTRICT, "dimension", "subgroup")
        .agg(
            count("*").alias("students"),
            count(RATE).alias("rates"),
            F.sum(RATE).alias("rate_sum"),
        )
    )
    # Every dimension counts each student once, so the district mean can be derived from the subgroup totals.
    district_window = Window.partitionBy(YEAR, DISTRICT)
    district_rate = ratio(
        F.sum("rate_sum").over(district_window), F.sum("rates").over(district_window)
    )
    rate_exprs = {
        "mean_rate": ratio("rate_sum", "rates"),
        "district_rate": district_rate,
    }
    return subgroups.withColumns(rate_exprs).drop("rates", "rate_sum")


def approx_student_counts(records: DataFrame) -> DataFrame:
    """Count records and approximate distinct students per district and extract year, with subtotals and a grand total.

    The totals merge the per-group HLL sketches, so no student is double-counted and the records are scanned once.
    """
    return (
        records.dropna(subset=[STUDENT, DISTRICT])
        .groupBy(DISTRICT, EXTRACT_YEAR)
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(STUDENT, SKETCH_LOG_BUCKETS).alias("sketch"),
        )
        .cube(DISTRICT, EXTRACT_YEAR)
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("students"),
        )
    )


def approx_rate_quantiles(panel: DataFrame) -> DataFrame:
    """Compute approximate rate quantiles per year and district, and per year across all districts."""
    quantiles = percentile_approx(RATE, list(QUANTILES.values()), SKETCH_ACCURACY)
    return (
        panel.where(isnotnull(RATE))
        .groupingSets([[YEAR, DISTRICT], [YEAR]], YEAR, DISTRICT)
        .agg(
            count("*").alias("students"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_rate_percentiles(panel: DataFrame) -> DataFrame:
    """Compute the approximate percentile rank of each student's rate within their grade and year."""
    student_rates = materialise(
        panel.where(isnotnull(RATE)).select(STUDENT, YEAR, GRADE, RATE)
    )
    return with_percentile(student_rates, [YEAR, GRADE], RATE, [STUDENT]).select(
        *student_rates.columns, "peers", "percentile"
    )
