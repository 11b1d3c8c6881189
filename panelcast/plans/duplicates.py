"""Deduplication of student records within an extract.

Placeholder ids are heavily skewed, so this module avoids windows partitioned by student. It aggregates each
student's records and joins the result back instead.
"""

from collections.abc import Sequence
from enum import IntEnum
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from panelcast.functions.aggregates import row_order_key
from panelcast.functions.codes import code_to_number
from panelcast.operators.joins import salted_join
from panelcast.schema import EXTRACT_YEAR, GRADE, RECORD_ID, SCHOOL_NAME, STUDENT
from panelcast.sources.scratch import materialise
from panelcast.vocabulary import CODE_ENCODINGS, PRE_KINDERGARTEN

# When to keep the record with the highest unexpected grade: for every student with conflicting grades ("always"),
# or only for those with no record in the grade expected from last year's ("unresolved").
Fallback = Literal["always", "unresolved"]


class KeepReason(IntEnum):
    """The reason a record is kept. This is the primary sort key within each year of the merged table."""

    SOLE = 0
    FIRST_COPY = 1
    LAST_AT_SCHOOL = 2
    FOLLOWS_PRIOR_GRADE = 3
    HIGHEST_OTHER_GRADE = 4
    LAST_OF_ALL = 5


def parse_grade() -> Column:
    """Parse the grade code into a numeric ``grade``, or null if it is invalid."""
    return code_to_number(col(GRADE), CODE_ENCODINGS[GRADE]).alias("grade")


def _expected_grade() -> Column:
    """Return the grade after ``prior_grade``, defaulting to pre-kindergarten if there is no prior grade."""
    return coalesce(col("prior_grade") + 1, lit(PRE_KINDERGARTEN))


def _conflict_type(grade_count: Column, school_count: Column) -> Column:
    """Classify the conflict between a student's records from their distinct grade and school counts."""
    return (
        when((grade_count > 1) & (school_count == 1), "grade")
        .when((grade_count == 1) & (school_count > 1), "school")
        .when((grade_count > 1) & (school_count > 1), "both")
        .otherwise("other")
    )


def classify_duplicates(extract: DataFrame) -> DataFrame:
    """Return the record, grade and school counts and the conflict type for each student with duplicates."""
    return (
        extract.where(isnotnull(STUDENT))
        .groupBy(STUDENT)
        .agg(
            count("*").alias("records"),
            count_distinct(parse_grade()).alias("grades"),
            count_distinct(SCHOOL_NAME).alias("schools"),
        )
        .where(col("records") > 1)
        .withColumn("bucket", _conflict_type(col("grades"), col("schools")))
    )


def get_prior_grades(
    prior_extract: DataFrame, order: Sequence[str] = (RECORD_ID,)
) -> DataFrame:
    """Return each student's ``prior_grade`` from their first record in the prior extract, even if it is null."""
    first_grade = min_by(parse_grade(), row_order_key(order))
    return (
        prior_extract.where(isnotnull(STUDENT))
        .groupBy(STUDENT)
        .agg(first_grade.alias("prior_grade"))
    )


def check_grade_progression(
    extract: DataFrame, prior_grades: DataFrame, order: Sequence[str] = (RECORD_ID,)
) -> DataFrame:
    """Flag in ``follows`` whether each record has the grade expected from the student's prior grade."""
    return salted_join(
        extract.select(*order, STUDENT, parse_grade()), prior_grades, [STUDENT], order
    ).select(
        *order,
        STUDENT,
        "grade",
        "prior_grade",
        (col("prior_grade") + 1).alias("expected_grade"),
        col("grade").eqNullSafe(_expected_grade()).alias("follows"),
    )


def _aggregate_duplicate_enrolments(
    records: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Aggregate duplicates by student, grade and school into a record count and the first and last sort key.

    The per-student counts are used both to find students with duplicates and to pick the placeholder ids to salt.
    """
    student_records = records.where(isnotnull(STUDENT))
    counts = student_records.groupBy(STUDENT).count().where(col("count") > 1)
    duplicates = salted_join(
        student_records, counts.select(STUDENT), [STUDENT], order, "left_semi", counts
    )
    return duplicates.groupBy(STUDENT, "grade", SCHOOL_NAME).agg(
        count("*").alias("records"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
    )


def _count_distinct_up_to_two(column: str) -> Column:
    """Count a group's distinct non-null values, capped at two. Uses min and max to avoid a full distinct count."""
    return array_size(
        array_distinct(array_compact(array(F.min(column), F.max(column))))
    )


def _summarise_student_duplicates(
    enrolments: DataFrame, prior_grades: DataFrame, fallback: Fallback
) -> DataFrame:
    """Return the conflict type, expected grade and sort keys of candidate records for each student with duplicates."""
    is_expected = col("grade") == _expected_grade()
    fallback_key = min_by(
        "first_place",
        when(~is_expected, struct(-col("grade").cast("bigint"), "first_place")),
    )
    fallback_exprs = {
        "always": fallback_key,
        "unresolved": when(~bool_or(is_expected), fallback_key),
    }
    return (
        enrolments.join(prior_grades, STUDENT, "left")
        .groupBy(STUDENT)
        .agg(
            _conflict_type(
                _count_distinct_up_to_two("grade"),
                _count_distinct_up_to_two(SCHOOL_NAME),
            ).alias("bucket"),
            F.max(_expected_grade()).alias("due_grade"),
            F.min("first_place").alias("first_place"),
            F.max("last_place").alias("last_place"),
            fallback_exprs[fallback].alias("fallback_place"),
        )
    )


def flag_duplicates(
    extract: DataFrame,
    prior_grades: DataFrame,
    order: Sequence[str] = (RECORD_ID,),
    fallback: Fallback = "always",
) -> DataFrame:
    """Tag each record of an extract with its conflict type (``bucket``) and keep reason (``branch``, null to drop).

    Simple duplicates keep the first record, transfers keep the last record at each school, and conflicts on both
    grade and school keep the last record. Grade conflicts keep the records in the grade expected from
    ``prior_grades``; see also ``Fallback``.
    """
    # Wrap the school name in a struct to make the join key null-safe.
    records = extract.withColumns(
        {
            "grade": parse_grade(),
            "place": row_order_key(order),
            "school": struct(SCHOOL_NAME),
        }
    )
    enrolments = materialise(_aggregate_duplicate_enrolments(records, order))
    school_stats = enrolments.groupBy(STUDENT, struct(SCHOOL_NAME).alias("school")).agg(
        F.sum("records").alias("count"),
        F.max("last_place").alias("last_place_at_school"),
    )
    summaries = school_stats.join(
        _summarise_student_duplicates(enrolments, prior_grades, fallback), STUDENT
    )

    conflict = col("bucket")
    sort_key = col("place")
    keep_reason = (
        when(conflict.isNull(), KeepReason.SOLE.value)
        .when(
            (conflict == "other") & (sort_key == col("first_place")),
            KeepReason.FIRST_COPY.value,
        )
        .when(
            (conflict == "school") & (sort_key == col("last_place_at_school")),
            KeepReason.LAST_AT_SCHOOL.value,
        )
        .when(
            (conflict == "grade") & (col("grade") == col("due_grade")),
            KeepReason.FOLLOWS_PRIOR_GRADE.value,
        )
        .when(
            (conflict == "grade") & (sort_key == col("fallback_place")),
            KeepReason.HIGHEST_OTHER_GRADE.value,
        )
        .when(
            (conflict == "both") & (sort_key == col("last_place")),
            KeepReason.LAST_OF_ALL.value,
        )
    )
    flagged = salted_join(
        records, summaries, [STUDENT, "school"], order, counts=school_stats
    ).withColumn("branch", keep_reason)
    return flagged.selectExpr(
        *order,
        "bucket",
        "branch",
        *(name for name in extract.columns if name not in order),
    )


def resolve_duplicates(
    extract: DataFrame,
    prior_grades: DataFrame,
    order: Sequence[str] = (RECORD_ID,),
    fallback: Fallback = "always",
) -> DataFrame:
    """Return the records that ``flag_duplicates`` keeps, with their ``branch``. Every student keeps at least one."""
    return (
        flag_duplicates(extract, prior_grades, order, fallback)
        .where(isnotnull("branch"))
        .drop("bucket")
    )


def resolve_duplicates_by_year(
    records: DataFrame, order: Sequence[str] = (RECORD_ID,)
) -> DataFrame:
    """Deduplicate each extract year in order, using the prior year's result and the ``unresolved`` fallback."""
    records = materialise(
        records.select(EXTRACT_YEAR, *order, STUDENT, GRADE, SCHOOL_NAME),
        by=EXTRACT_YEAR,
    )
    empty = records.withColumn("branch", lit(KeepReason.SOLE.value)).limit(0)
    deduplicated_by_year: dict[int, DataFrame] = {}
    for (year,) in sorted(records.select(EXTRACT_YEAR).distinct().collect()):
        prior_grades = get_prior_grades(
            deduplicated_by_year.get(year - 1, empty), order
        )
        extract = records.where(col(EXTRACT_YEAR) == year)
        deduplicated_by_year[year] = materialise(
            resolve_duplicates(extract, prior_grades, order, "unresolved")
        )
    all_years = reduce(DataFrame.unionByName, deduplicated_by_year.values(), empty)
    return all_years.select(EXTRACT_YEAR, *order, STUDENT, parse_grade(), "branch")
