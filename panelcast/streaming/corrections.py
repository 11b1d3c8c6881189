"""Streaming jobs for district corrections. Messages may be duplicated or weeks late without affecting the results."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from panelcast.concurrency import run_concurrently
from panelcast.functions.numbers import ratio, utc_date
from panelcast.jobs.correct import merge_changes, read_records, write_records
from panelcast.jobs.notes import get_year_range
from panelcast.jobs.train import load_model
from panelcast.models.scoring import score_next_year
from panelcast.operators.joins import Lookup
from panelcast.plans import histories
from panelcast.plans.baselines import BLEND_COLUMNS, blended_forecast
from panelcast.plans.cleaning import clean_histories, encode_records
from panelcast.plans.features import build_features
from panelcast.schema import (
    DISTRICT,
    ENROLLED,
    PREDICTION,
    PRESENT,
    SCHOOL_KEY,
    STUDENT,
    YEAR,
    YearRange,
)
from panelcast.sources.releases import DraftRelease, Release, publish
from panelcast.sources.scratch import materialise, scratch_scope
from panelcast.sources.tasks import materialise_in_small_tasks
from panelcast.streaming.batches import publish_batches


def count_activity(
    changes: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``activity``: deduplicated counts of changes and withdrawals per UTC send date and district.

    Duplicates can arrive at any time, so the deduplication state never expires: it holds one id per message.
    """
    counts = (
        changes.select(
            "change_id",
            utc_date(col("sent_at")).alias("sent_day"),
            DISTRICT,
            "is_withdrawal",
        )
        .dropDuplicates(["change_id"])
        .groupBy("sent_day", DISTRICT)
        .agg(
            count("*").alias("changes"), count_if("is_withdrawal").alias("withdrawals")
        )
    )
    return publish_batches(
        counts,
        out_dir,
        lambda draft, df: draft.write("activity", df),
        interval,
        "complete",
    )


def _aggregate_school_totals(records: DataFrame, years: YearRange) -> DataFrame:
    return (
        encode_records(records, years)
        .groupBy(YEAR, *SCHOOL_KEY)
        .agg(
            count("*").alias("records"),
            F.sum(ENROLLED).alias("days_enrolled"),
            F.sum(PRESENT).alias("days_present"),
        )
        .withColumn("pooled_rate", ratio("days_present", "days_enrolled"))
    )


@scratch_scope()
def _bootstrap_tables(
    records: DataFrame, out_dir: str, derive: Callable[[DraftRelease], None]
) -> None:
    """On the first run, publish the uncorrected ``records`` together with the derived tables written by ``derive``."""
    if not Release(records.sparkSession, out_dir).number:
        with publish(records.sparkSession, out_dir) as draft:
            run_concurrently(
                draft.spark,
                [partial(write_records, draft, records), partial(derive, draft)],
            )


def track_school_totals(
    changes: DataFrame,
    records: DataFrame,
    years: YearRange,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``school_totals`` over the corrected records, bootstrapping from ``records`` on the first run.

    Totals are recomputed for every school that gains or loses a record in a batch. Applying deltas instead would lose
    floating-point precision: subtracting a mistyped 1e18 from a sum does not recover the smaller terms.
    """
    _bootstrap_tables(
        records,
        out_dir,
        lambda draft: draft.write(
            "school_totals", _aggregate_school_totals(records, years)
        ),
    )

    def process_batch(draft: DraftRelease, batch_df: DataFrame) -> None:
        affected_schools = Lookup.of(
            merge_changes(draft, materialise(batch_df, draft.spark), SCHOOL_KEY)
        )
        totals = materialise_in_small_tasks(
            _aggregate_school_totals(read_records(draft, affected_schools), years)
        )
        draft.upsert("school_totals", totals, SCHOOL_KEY, clear=affected_schools.table)

    return publish_batches(changes, out_dir, process_batch, interval)


def refresh_forecasts(
    changes: DataFrame,
    records: DataFrame,
    model_dir: str,
    out_dir: str,
    exclusions: DataFrame | None = None,
    interval: str | None = None,
    cleaned_records: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain ``forecasts`` over the corrected ``records``, using the model loaded from ``model_dir`` at startup.

    Only the students affected by a batch are re-cleaned and rescored. Their peers' blended forecasts change too, so
    all short histories are stored and the blend is recomputed over them. If the cleaned histories of ``records`` are
    already materialised, e.g. for training, pass them as ``cleaned_records`` to avoid that shuffle on the first run.
    """
    spark = records.sparkSession
    model_release = Release(spark, model_dir)
    model = load_model(model_release)
    years = get_year_range(model_release)

    def clean_records(student_records: DataFrame) -> DataFrame:
        return materialise(
            histories.filter_active_students(
                clean_histories(student_records, years, exclusions), years
            )
        )

    def upsert_forecasts(
        draft: DraftRelease, cleaned_df: DataFrame, students: DataFrame | None
    ) -> None:
        draft.upsert(
            "short",
            histories.build_short_history(cleaned_df, years).select(*BLEND_COLUMNS),
            [STUDENT],
            clear=students,
        )
        predictions = score_next_year(
            model,
            build_features(histories.build_wide_table(cleaned_df, years), years),
            years,
        )
        forecasts = predictions.selectExpr(
            STUDENT, "'model' AS source", PREDICTION
        ).union(
            blended_forecast(draft.read("short")).selectExpr(
                STUDENT, "'blend' AS source", PREDICTION
            )
        )
        draft.upsert("forecasts", forecasts, [STUDENT], clear=students)

    def write_initial_forecasts(draft: DraftRelease) -> None:
        upsert_forecasts(
            draft,
            clean_records(records) if cleaned_records is None else cleaned_records,
            None,
        )

    _bootstrap_tables(records, out_dir, write_initial_forecasts)

    def process_batch(draft: DraftRelease, batch_df: DataFrame) -> None:
        affected_students = Lookup.of(
            merge_changes(draft, materialise(batch_df, spark))
        )
        upsert_forecasts(
            draft,
            clean_records(read_records(draft, affected_students)),
            affected_students.table,
        )

    return publish_batches(changes, out_dir, process_batch, interval)
