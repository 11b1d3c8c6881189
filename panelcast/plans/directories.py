"""Student and school dimension tables built from the raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    least,
    min_by,
    struct,
    when,
)

from panelcast.schema import (
    ATTRIBUTES,
    EXTRACT_YEAR,
    GRADE,
    RECORD_ID,
    SCHOOL_KEY,
    SCHOOL_NAME,
    STUDENT,
)
from panelcast.sources.tasks import with_scaled_partitions


def student_snapshot(records: DataFrame) -> DataFrame:
    """Return the year and school of each student's first record, with their last non-null grade and attributes.

    Most records are complete, so the aggregation tracks only the latest complete record, as a single struct.
    Tracking a sort key per column is only needed for the few records that contain nulls.
    """
    order_cols = (EXTRACT_YEAR, RECORD_ID)
    value_cols = (GRADE, *ATTRIBUTES)
    is_complete = col("is_whole")

    def latest_from_incomplete(name: str) -> Column:
        return F.max(
            when(~is_complete & isnotnull(name), struct(*order_cols, name))
        ).alias(name)

    def latest_overall(name: str) -> Column:
        return greatest(
            struct(*(f"last_whole.{field}" for field in (*order_cols, name))), name
        )[name].alias(name)

    return with_scaled_partitions(
        records.where(isnotnull(STUDENT))
        .withColumn("is_whole", least(*map(isnotnull, value_cols)))
        .groupBy(STUDENT)
        .agg(
            count("*").alias("records"),
            F.min(struct(*order_cols, *SCHOOL_KEY)).alias("first"),
            F.max(EXTRACT_YEAR).alias("last_extract_year"),
            F.max(when(is_complete, struct(*order_cols, *value_cols))).alias(
                "last_whole"
            ),
            *map(latest_from_incomplete, value_cols),
        )
        .select(
            STUDENT,
            "records",
            *(
                col(f"first.{name}").alias(f"first_{name}")
                for name in (EXTRACT_YEAR, *SCHOOL_KEY)
            ),
            "last_extract_year",
            *map(latest_overall, value_cols),
        )
    )


def school_directory(records: DataFrame) -> DataFrame:
    """Return each school's current name, first and last extract year, and distinct student count.

    The current name is the most frequent one in the latest extract that has a name for the school.
    """
    school_records = records.dropna(subset=list(SCHOOL_KEY))
    name_sort_key = struct(
        -col(EXTRACT_YEAR).cast("bigint"), -col("count"), SCHOOL_NAME
    )
    names = (
        school_records.groupBy(*SCHOOL_KEY, EXTRACT_YEAR, SCHOOL_NAME)
        .count()
        .groupBy(*SCHOOL_KEY)
        .agg(
            min_by(SCHOOL_NAME, when(isnotnull(SCHOOL_NAME), name_sort_key)).alias(
                SCHOOL_NAME
            ),
            count_distinct(SCHOOL_NAME).alias("spellings"),
            F.min(EXTRACT_YEAR).alias("first_extract_year"),
            F.max(EXTRACT_YEAR).alias("last_extract_year"),
        )
    )
    return names.join(
        school_records.groupBy(*SCHOOL_KEY).agg(
            count_distinct(STUDENT).alias("students")
        ),
        list(SCHOOL_KEY),
    )
