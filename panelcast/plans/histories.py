"""Cohort assignment by history length, and the training tables for the forecasts.

``histories`` is the output of ``clean_histories``, with one row per student. No function here shuffles it.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from panelcast.functions.numbers import interpolate, round_days
from panelcast.operators.panel import HISTORY, LAST_RECORD, fill_gaps
from panelcast.operators.wide import year_column_name, pivot_years
from panelcast.plans.cleaning import PANEL_VALUES, explode_histories
from panelcast.schema import (
    ATTRIBUTES,
    DAY_COUNTS,
    GRADE,
    IS_IMPUTED,
    RATE,
    STUDENT,
    YEAR,
    YearRange,
)
from panelcast.vocabulary import PRE_KINDERGARTEN

MAX_FILLED_YEARS = 2
YEARLY_MEASURES = (RATE, *DAY_COUNTS, GRADE, IS_IMPUTED)

# An imputed entry copies the last record of an observed year, so its year differs from that record's year.
SOURCE_YEAR = f"entry.{LAST_RECORD}.{YEAR}"
IS_GAP = f"({SOURCE_YEAR} != entry.{YEAR}) IS TRUE"

# "step" adds one to the source year's grade, regardless of distance or direction. "distance" adds the signed offset
# from the source year, so earlier years get lower grades.
GradeFill = Literal["step", "distance"]
GRADE_FILL_EXPRS = {
    "step": f"{PANEL_VALUES[GRADE]} + int({IS_GAP})",
    "distance": f"{PANEL_VALUES[GRADE]} + (entry.{YEAR} - {SOURCE_YEAR})",
}


def is_modelled() -> Column:
    """Return whether a row of ``with_cohorts`` is forecast by the model."""
    return col("cohort").isin("complete", "impute")


def with_cohorts(histories: DataFrame, years: YearRange) -> DataFrame:
    """Add each student's ``cohort`` and ``late_entrant`` flag.

    ``complete`` and ``impute`` students are forecast by the model and ``short`` students by the blend; ``departed``
    students get no forecast. A late entrant is a student whose pre-kindergarten year explains the length of their
    history: their early years are missing because they had not started school.
    """
    observed_years = f"array_size({HISTORY})"
    cohort = f"""CASE
        WHEN {observed_years} = {len(years)} THEN 'complete'
        WHEN {observed_years} >= {max(len(years) - MAX_FILLED_YEARS, 1)} THEN 'impute'
        WHEN try_element_at({HISTORY}, -1).{YEAR} = {years.last} THEN 'short'
        ELSE 'departed' END"""
    is_entry_year = f"entry.{YEAR} = {years.next} - {observed_years} AND {PANEL_VALUES[GRADE]} = {PRE_KINDERGARTEN}"
    return histories.selectExpr("*", f"{cohort} AS cohort").selectExpr(
        "*",
        f"cohort = 'impute' AND exists({HISTORY}, entry -> {is_entry_year}) AS late_entrant",
    )


def assign_cohorts(histories: DataFrame, years: YearRange) -> DataFrame:
    """Return one row per student with their cohort and the length and year range of their history."""
    return with_cohorts(histories, years).selectExpr(
        STUDENT,
        f"array_size({HISTORY}) AS years_seen",
        f"array_min({HISTORY}.{YEAR}) AS first_year",
        f"array_max({HISTORY}.{YEAR}) AS last_year",
        "cohort",
        "late_entrant",
    )


def filter_active_students(histories: DataFrame, years: YearRange) -> DataFrame:
    """Filter out the histories of departed students."""
    return (
        with_cohorts(histories, years)
        .where("cohort != 'departed'")
        .select(*histories.columns)
    )


def build_short_history(histories: DataFrame, years: YearRange) -> DataFrame:
    """Return one row per observed year for each active student whose history is too short for the model."""
    return explode_histories(with_cohorts(histories, years).where("cohort = 'short'"))


def _impute_entry(year: Column, source: Column, following: Column) -> Column:
    source_year = source[YEAR]
    following_year = following[YEAR]
    is_after_source = year > source_year
    has_started_school = (year >= source_year) | ~col("late_entrant")

    def impute_days(name: str) -> Column:
        interpolated = interpolate(
            year, (source_year, source[name]), (following_year, following[name])
        )
        return round_days(
            when(is_after_source, interpolated).when(has_started_school, source[name])
        ).alias(name)

    return struct(
        year.alias(YEAR),
        when(has_started_school, source[LAST_RECORD]).alias(LAST_RECORD),
        *map(impute_days, DAY_COUNTS),
    )


def _impute_history(years: YearRange) -> Column:
    imputed = when(
        col("cohort") == "impute",
        fill_gaps(YEAR, (years.first, years.last), _impute_entry),
    )
    return imputed.otherwise(col(HISTORY))


def impute_modelled_histories(histories: DataFrame, years: YearRange) -> DataFrame:
    """Return the histories of modelled students, imputing an entry for every missing year in the range.

    Day counts are interpolated across interior gaps and forward- or back-filled at the ends. If a history has a gap,
    all its day counts are rounded to whole days. A late entrant's values stay null before they started school.
    """
    return (
        with_cohorts(histories, years)
        .where(is_modelled())
        .withColumn(HISTORY, _impute_history(years))
    )


def with_gaps_filled(histories: DataFrame, years: YearRange) -> DataFrame:
    """Return all histories, with those of modelled students imputed as in ``impute_modelled_histories``.

    The result yields the same long, wide and short tables. Persisting it avoids repeating the imputation for each.
    """
    return (
        with_cohorts(histories, years)
        .withColumn(HISTORY, _impute_history(years))
        .select(*histories.columns)
    )


def _long_column_exprs(grade_fill: GradeFill) -> dict[str, str]:
    return {
        **PANEL_VALUES,
        GRADE: GRADE_FILL_EXPRS[grade_fill],
        IS_IMPUTED: f"int({IS_GAP})",
    }


def build_long_table(
    histories: DataFrame, years: YearRange, grade_fill: GradeFill = "step"
) -> DataFrame:
    """Return one row per modelled student and year in the range, with imputed years flagged in ``is_imputed``.

    Rates are derived from the imputed day counts and are never interpolated directly.
    """
    return explode_histories(
        impute_modelled_histories(histories, years), _long_column_exprs(grade_fill)
    )


def build_wide_table(
    histories: DataFrame,
    years: YearRange,
    grade_fill: GradeFill = "step",
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the values of ``build_long_table`` pivoted to one row per student.

    Each row has the latest attributes, a column per measure and year, and any ``passthrough_cols`` of ``histories``.
    Fails at execution time if a student has a duplicate year.
    """
    column_exprs = _long_column_exprs(grade_fill)
    measures = ", ".join(f"{column_exprs[name]} AS {name}" for name in YEARLY_MEASURES)
    with_measures = impute_modelled_histories(histories, years).selectExpr(
        STUDENT,
        *passthrough_cols,
        f"try_element_at({HISTORY}, -1).{LAST_RECORD} AS latest",
        f"transform({HISTORY}, entry -> struct(entry.{YEAR}, {measures})) AS {HISTORY}",
    )
    return pivot_years(with_measures, STUDENT, YEAR, years, YEARLY_MEASURES).selectExpr(
        STUDENT,
        *(f"latest.{name}" for name in ATTRIBUTES),
        *(
            year_column_name(measure, year)
            for measure in YEARLY_MEASURES
            for year in years
        ),
        *passthrough_cols,
    )


def compare_cohorts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``assign_cohorts`` results with a full outer join on student."""
    return before.selectExpr(
        STUDENT, "years_seen AS years_before", "cohort AS cohort_before"
    ).join(
        after.selectExpr(
            STUDENT,
            "years_seen AS years_after",
            "cohort AS cohort_after",
            "late_entrant AS late_entrant_after",
        ),
        STUDENT,
        "full",
    )
