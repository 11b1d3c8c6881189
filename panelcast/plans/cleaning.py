"""Clean the combined records into a panel with one validated entry per student and school year."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from panelcast.functions.codes import code_to_number, parse_start_year
from panelcast.functions.numbers import is_finite
from panelcast.operators.ordering import KEY_RANGE, KeyRanges
from panelcast.operators.panel import (
    HISTORY,
    LAST_RECORD,
    aggregate_histories,
    with_history,
)
from panelcast.schema import (
    ATTRIBUTES,
    DAY_COUNTS,
    DISTRICT,
    ENCODED_COLUMNS,
    ENROLLED,
    GENDER,
    GRADE,
    PRESENT,
    RATE,
    RECORD_COLUMNS,
    RECORD_ID,
    STUDENT,
    UNEXCUSED,
    YEAR,
    YearRange,
)
from panelcast.sources.tasks import with_scaled_partitions
from panelcast.vocabulary import CODE_ENCODINGS, FINAL_GRADE

MAX_DAYS_ENROLLED = 300

# SQL expressions that extract each student-year column from a history ``entry``.
ENTRY_VALUES = {
    YEAR: f"entry.{YEAR}",
    **{name: f"entry.{LAST_RECORD}.{name}" for name in (GRADE, *ATTRIBUTES)},
    **{name: f"entry.{name}" for name in DAY_COUNTS},
}
# In the clean panel, every enrolled year takes its gender from the student-level column.
PANEL_VALUES = {
    **ENTRY_VALUES,
    GENDER: f"nvl2(entry.{LAST_RECORD}, {GENDER}, NULL)",
    RATE: f"try_divide(entry.{PRESENT}, entry.{ENROLLED})",
}

# SQL predicates that flag the history ``entry`` at ``index`` as an outlier.
_YEARLY_RULES = {
    "bad_sum": f"entry.{PRESENT} + entry.{UNEXCUSED} > entry.{ENROLLED}",
    "over_300": f"entry.{ENROLLED} > {MAX_DAYS_ENROLLED}D",
    "demoted": f"({ENTRY_VALUES[GRADE]} < get({HISTORY}, index - 1).{LAST_RECORD}.{GRADE}) IS TRUE",
    "hand_listed": f"array_contains(listed_years, entry.{YEAR}) IS TRUE",
}
OUTLIER_RULES = ("ever_grade_12", *_YEARLY_RULES)


class _ValidationRule(NamedTuple):
    """A condition that valid records satisfy, with the reason and column to report on failure."""

    condition: Column
    reason: str
    column_name: str


def _parse_integer_columns(years: YearRange) -> dict[str, Column]:
    """Return expressions that parse string columns to integers, in schema order. Unparseable values become null."""
    codes = {
        name: code_to_number(col(name), encoding)
        for name, encoding in CODE_ENCODINGS.items()
    }
    return {YEAR: parse_start_year(col(YEAR), usual=years), **codes}


def _build_validation_rules(
    parsed_cols: Mapping[str, Column], years: YearRange
) -> list[_ValidationRule]:
    has_value = {
        name: is_finite(col(name)) if name in DAY_COUNTS else isnotnull(name)
        for name in RECORD_COLUMNS
    }
    return [
        *(
            _ValidationRule(condition, "missing_value", name)
            for name, condition in has_value.items()
        ),
        *(
            _ValidationRule(isnotnull(parsed), "unreadable", name)
            for name, parsed in parsed_cols.items()
        ),
        _ValidationRule(parsed_cols[YEAR].isin(*years), "year_out_of_range", YEAR),
    ]


def _all_rules_pass(rules: Sequence[_ValidationRule]) -> Column:
    return reduce(and_, (rule.condition for rule in rules))


def is_valid_record(years: YearRange) -> Column:
    """Return whether a record is complete, parseable and within ``years``. The result is never null."""
    return _all_rules_pass(
        _build_validation_rules(_parse_integer_columns(years), years)
    )


def encode_records(
    records: DataFrame, years: YearRange, order: Sequence[str] = (RECORD_ID,)
) -> DataFrame:
    """Return the valid records and their ``order`` columns, encoding year, grade and coded attributes as integers."""
    parsed_cols = _parse_integer_columns(years)
    valid_df = records.where(
        _all_rules_pass(_build_validation_rules(parsed_cols, years))
    )
    return valid_df.withColumns(parsed_cols).selectExpr(*order, *ENCODED_COLUMNS)


def reject_records(records: DataFrame, years: YearRange) -> DataFrame:
    """Return the full records ``encode_records`` drops, with the first failed rule's ``reason`` and ``column_name``."""
    failures = (
        when(
            ~condition,
            F.expr(
                f"array(struct('{reason}' AS reason, '{column_name}' AS column_name))"
            ),
        )
        for condition, reason, column_name in _build_validation_rules(
            _parse_integer_columns(years), years
        )
    )
    # Most records are valid, and filtering them out is cheaper than searching each one for its first failure.
    return records.where(~is_valid_record(years)).select(
        "*", inline(coalesce(*failures))
    )


def explode_histories(
    histories: DataFrame, exprs: Mapping[str, str] = PANEL_VALUES
) -> DataFrame:
    """Explode histories to one row per student and ``entry``, selecting the given SQL expressions as columns."""
    # Histories are never empty. With a plain explode, Spark would evaluate each one again just to check that.
    entries = histories.selectExpr("*", f"explode_outer({HISTORY}) AS entry")
    return entries.selectExpr(
        STUDENT, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def observed_histories(
    records: DataFrame,
    years: YearRange,
    order: Sequence[str] = (RECORD_ID,),
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Build each student's ``history`` from valid records, with the summed day counts and last record per year."""
    encoded = encode_records(records, years, order)
    if ranges is None:
        return aggregate_histories(encoded, STUDENT, YEAR, years, DAY_COUNTS, order)
    return aggregate_histories(
        ranges.partition(encoded),
        STUDENT,
        YEAR,
        years,
        DAY_COUNTS,
        order,
        within=[KEY_RANGE],
    )


def aggregate_student_years(
    records: DataFrame, years: YearRange, order: Sequence[str] = (RECORD_ID,)
) -> DataFrame:
    """Return one row per entry of ``observed_histories``, with its number of source ``records``."""
    attribute_cols = (GRADE, *ATTRIBUTES)
    return with_scaled_partitions(
        encode_records(records, years, order)
        .groupBy(STUDENT, YEAR)
        .agg(
            F.max(struct(*order, *attribute_cols)).alias(LAST_RECORD),
            *(F.sum(name).alias(name) for name in DAY_COUNTS),
            count("*").alias("records"),
        )
        .selectExpr(
            STUDENT,
            YEAR,
            *(f"{LAST_RECORD}.{name}" for name in attribute_cols),
            *DAY_COUNTS,
            "records",
        )
    )


def _with_rule_inputs(
    observed: DataFrame, years: YearRange, exclusions: DataFrame | None
) -> DataFrame:
    """Add the student-level columns that the outlier rules require: ``ever_grade_12`` and ``listed_years``."""
    students = observed.withColumn(
        "ever_grade_12", array_contains(f"{HISTORY}.{LAST_RECORD}.{GRADE}", FINAL_GRADE)
    )
    if exclusions is None:
        return students.withColumn("listed_years", lit(None).cast("array<int>"))
    # Joining without the year preserves the histories' partitioning even if the exclusions are too large to broadcast.
    join_keys = [STUDENT, KEY_RANGE] if KEY_RANGE in observed.columns else [STUDENT]
    in_range = exclusions.where(col(YEAR).between(years.first, years.last))
    return students.join(
        in_range.groupBy(*join_keys).agg(collect_set(YEAR).alias("listed_years")),
        join_keys,
        "left",
    )


def flag_outliers(
    observed: DataFrame, years: YearRange, exclusions: DataFrame | None = None
) -> DataFrame:
    """Return one row per student and observed year, with a flag per outlier rule and ``kept`` if no flag is set.

    All rules run once on the unfiltered history: for grades 5, 3, 4, only the 3 is a demotion. Students who reach the
    final grade have their whole history flagged, as they have no next year to forecast.
    """
    flags = (f"{rule} AS {name}" for name, rule in _YEARLY_RULES.items())
    return (
        _with_rule_inputs(observed, years, exclusions)
        .selectExpr("*", f"posexplode({HISTORY}) AS (index, entry)")
        .selectExpr(
            STUDENT, ENTRY_VALUES[YEAR], ENTRY_VALUES[DISTRICT], "ever_grade_12", *flags
        )
        .withColumn("kept", ~greatest(*OUTLIER_RULES))
    )


def drop_outliers(
    observed: DataFrame, years: YearRange, exclusions: DataFrame | None = None
) -> DataFrame:
    """Filter each ``history`` to the years ``flag_outliers`` keeps, if any, preserving the original as ``observed``."""
    is_outlier = " OR ".join(f"({rule})" for rule in _YEARLY_RULES.values())
    filtered = F.expr(
        f"IF(ever_grade_12, array(), filter({HISTORY}, (entry, index) -> NOT ({is_outlier})))"
    )
    return with_history(
        _with_rule_inputs(observed, years, exclusions).withColumn(
            "observed", col(HISTORY)
        ),
        filtered,
    )


def clean_histories(
    records: DataFrame,
    years: YearRange,
    exclusions: DataFrame | None = None,
    order: Sequence[str] = (RECORD_ID,),
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Return each student's latest gender and ``history`` of years that pass all rules, omitting students with none.

    ``exclusions`` lists ``(student_id, school_year)`` pairs to drop. ``order`` determines which record is last.
    Given balanced ``ranges`` of students, each history is built in its range's partition with no further shuffle.
    """
    if ranges is not None and exclusions is not None:
        exclusions = ranges.partition(exclusions)
    return (
        drop_outliers(
            observed_histories(records, years, order, ranges), years, exclusions
        )
        .where(f"array_size({HISTORY}) > 0")
        .selectExpr(
            STUDENT,
            f"try_element_at({HISTORY}, -1).{LAST_RECORD}.{GENDER} AS {GENDER}",
            HISTORY,
        )
    )


def clean_panel(
    records: DataFrame,
    years: YearRange,
    exclusions: DataFrame | None = None,
    order: Sequence[str] = (RECORD_ID,),
) -> DataFrame:
    """Explode the output of ``clean_histories`` to one row per student and year, with the attendance rate."""
    return explode_histories(clean_histories(records, years, exclusions, order))
