"""Streaming jobs for incoming records. Records can arrive years late, so no job uses a watermark to drop late data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from panelcast.concurrency import run_concurrently
from panelcast.functions.aggregates import sum_or_zero
from panelcast.functions.codes import parse_start_year
from panelcast.functions.numbers import ratio
from panelcast.operators.joins import Lookup
from panelcast.plans.cleaning import encode_records, is_valid_record, reject_records
from panelcast.plans.duplicates import flag_duplicates, get_prior_grades
from panelcast.schema import (
    DAY_COUNTS,
    DISTRICT,
    ENROLLED,
    EXTRACT_YEAR,
    GRADE,
    PRESENT,
    RATE,
    RECORD_ID,
    SCHOOL_KEY,
    SCHOOL_NAME,
    STUDENT,
    STUDENT_YEAR_KEY,
    YEAR,
    YearRange,
)
from panelcast.sources.releases import DraftRelease
from panelcast.sources.scratch import materialise
from panelcast.streaming.batches import publish_batches


def _merge_partial_totals(student_years: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per student and year, taking school and grade from the highest record id."""
    return student_years.groupBy(*STUDENT_YEAR_KEY).agg(
        F.sum("records").alias("records"),
        *(max_by(name, RECORD_ID).alias(name) for name in (*SCHOOL_KEY, GRADE)),
        *(F.sum(name).alias(name) for name in DAY_COUNTS),
        F.max(RECORD_ID).alias(RECORD_ID),
    )


def track_student_years(
    records: DataFrame, years: YearRange, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``student_years``: day totals and rate, plus the highest ``record_id`` and its school and grade.

    Invalid records are appended to ``rejected_records`` in the same release. The table is the only state: each batch
    is merged into the existing totals, and only the affected student-years are upserted.
    """

    def process_batch(draft: DraftRelease, batch_df: DataFrame) -> None:
        totals = _merge_partial_totals(
            encode_records(batch_df, years).withColumn("records", lit(1))
        )
        if "student_years" in draft.names:
            batch_totals = Lookup.of(totals)
            existing_df = draft.read(
                "student_years",
                batch_totals.select(*STUDENT_YEAR_KEY).as_filter(STUDENT_YEAR_KEY),
            )
            totals = _merge_partial_totals(
                batch_totals.table.unionByName(existing_df.drop(RATE))
            )
        writes = [
            partial(
                draft.upsert,
                "student_years",
                totals.withColumn(RATE, ratio(PRESENT, ENROLLED)),
                STUDENT_YEAR_KEY,
            ),
            partial(draft.append, "rejected_records", reject_records(batch_df, years)),
        ]
        run_concurrently(draft.spark, writes)

    return publish_batches(records, out_dir, process_batch, interval)


def monitor_intake(
    records: DataFrame, years: YearRange, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``intake``: running counts of all, invalid and late records, and day totals, per extract and district."""
    is_valid = col("usable")
    totals = (
        records.withColumn("usable", is_valid_record(years))
        .groupBy(EXTRACT_YEAR, DISTRICT)
        .agg(
            count("*").alias("records"),
            count_if(~is_valid).alias("unusable"),
            count_if(
                is_valid & (parse_start_year(col(YEAR)) < col(EXTRACT_YEAR))
            ).alias("late_records"),
            sum_or_zero(when(is_valid, col(ENROLLED))).alias("days_enrolled"),
            sum_or_zero(when(is_valid, col(PRESENT))).alias("days_present"),
        )
        .withColumn("pooled_rate", ratio("days_present", "days_enrolled"))
    )
    return publish_batches(
        totals,
        out_dir,
        lambda draft, df: draft.write("intake", df),
        interval,
        "complete",
    )


def resolve_duplicates(
    extract: DataFrame,
    previous_extract: DataFrame,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``decisions``: whether each record of a streamed extract is ``kept`` by deduplication, and why.

    A new record can cause an earlier one to be dropped or reinstated, so all records of the students in a batch are
    re-evaluated and the changed decisions are upserted. Existing records are read from the table instead of being
    held in per-student state, which would overflow on a hot key such as a placeholder id.
    """
    input_cols = (RECORD_ID, STUDENT, GRADE, SCHOOL_NAME)
    decision = struct("bucket", "branch")

    def process_batch(draft: DraftRelease, batch_df: DataFrame) -> None:
        incoming_df = materialise(batch_df, draft.spark)
        student_filter = Lookup.of(
            incoming_df.select(STUDENT).dropna().distinct()
        ).as_filter([RECORD_ID])
        records = incoming_df.withColumn(
            "earlier", lit(None).cast("struct<bucket: string, branch: int>")
        )
        if "decisions" in draft.names:
            existing_df = draft.read("decisions", student_filter).select(
                *input_cols, decision.alias("earlier")
            )
            records = materialise(records.unionByName(existing_df))
        flagged_df = flag_duplicates(
            records, get_prior_grades(student_filter(previous_extract))
        )
        changed_df = flagged_df.where(~decision.eqNullSafe(col("earlier"))).withColumn(
            "kept", isnotnull("branch")
        )
        draft.upsert(
            "decisions",
            changed_df.select(*input_cols, "bucket", "kept", "branch"),
            [RECORD_ID],
        )

    return publish_batches(
        extract.select(*input_cols), out_dir, process_batch, interval
    )
