"""Clean the merged records and prepare the input tables for training and prediction."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.concurrency import run_concurrently
from panelcast.jobs.notes import record_year_range, get_year_range
from panelcast.operators.ordering import KeyRanges, sort_for_write, sort_by_reference
from panelcast.plans import cleaning, histories
from panelcast.plans.histories import GradeFill
from panelcast.schema import RECORD_ID, STUDENT, YEAR, YearRange
from panelcast.sources import merged_csv
from panelcast.sources.releases import DraftRelease, Release, publish
from panelcast.sources.scratch import scratch_scope
from panelcast.sources.tasks import checkpoint_in_small_tasks


@scratch_scope()
def load_merged_csv(spark: SparkSession, merged_file: str, out_dir: str) -> Release:
    """Parse a stacked CSV file and publish its typed ``records`` and ``malformed_lines``."""
    parsed = merged_csv.read_parsed_lines(spark, merged_file)
    with publish(spark, out_dir) as out:
        tables = {
            "records": merged_csv.filter_well_formed(parsed),
            "malformed_lines": merged_csv.filter_malformed(parsed),
        }
        run_concurrently(
            spark, [partial(out.write, name, df) for name, df in tables.items()]
        )
    return out


def _write_rejected_records(
    out: DraftRelease, records: DataFrame, years: YearRange
) -> None:
    out.write("rejected_records", cleaning.reject_records(records, years))


def clean(
    records: DataFrame,
    years: YearRange,
    out_dir: str,
    exclusions: DataFrame | None = None,
) -> Release:
    """Publish the clean ``panel``, partitioned by school year, and the ``rejected_records``."""
    panel = cleaning.clean_panel(records, years, exclusions)
    with publish(records.sparkSession, out_dir) as out:
        run_concurrently(
            out.spark,
            [
                lambda: out.write("panel", panel, by=YEAR),
                lambda: _write_rejected_records(out, records, years),
            ],
        )
    return out


def ordered_histories(
    records: DataFrame,
    years: YearRange,
    exclusions: DataFrame | None = None,
    order: Sequence[str] = (RECORD_ID,),
    guide: DataFrame | None = None,
    filled: bool = False,
) -> DataFrame:
    """Return the clean histories of active students, sorted by student and checkpointed. Fill gaps if ``filled``.

    ``guide`` is an optional Parquet table with roughly the same student ids as ``records``. It supplies the range
    partition bounds, so the histories are computed once instead of twice. Unless the records are heavily skewed
    towards one student, the histories are also built directly in their output partitions, which avoids a shuffle.
    """
    key_ranges = None if guide is None else KeyRanges.if_balanced(guide, STUDENT)
    students = histories.filter_active_students(
        cleaning.clean_histories(records, years, exclusions, order, key_ranges), years
    )
    if key_ranges is None:
        sorted_histories = (
            sort_for_write(students, [STUDENT])
            if guide is None
            else sort_by_reference(students, STUDENT, guide)
        )
    else:
        sorted_histories = students.sortWithinPartitions(STUDENT)
    return checkpoint_in_small_tasks(
        histories.with_gaps_filled(sorted_histories, years)
        if filled
        else sorted_histories
    )


def _write_tables(
    out: DraftRelease,
    records: DataFrame,
    years: YearRange,
    order: Sequence[str],
    exclusions: DataFrame | None,
    file_format: str,
    grade_fill: GradeFill,
    guide: DataFrame | None = None,
) -> None:
    # Each student's rows come from one history, so sorting the histories once orders all three tables.
    build_histories = partial(
        ordered_histories, records, years, exclusions, order, guide, filled=True
    )
    sorted_histories, _ = run_concurrently(
        out.spark,
        [build_histories, partial(_write_rejected_records, out, records, years)],
    )
    tables = {
        "long": histories.build_long_table(sorted_histories, years, grade_fill),
        "wide": histories.build_wide_table(sorted_histories, years, grade_fill),
        "short": histories.build_short_history(sorted_histories, years),
    }
    run_concurrently(
        out.spark,
        [
            partial(out.write, name, df, file_format=file_format)
            for name, df in tables.items()
        ],
    )
    record_year_range(out, years)


def prepare_records(
    records: DataFrame,
    years: YearRange,
    out_dir: str,
    exclusions: DataFrame | None = None,
    file_format: str = "csv",
    grade_fill: GradeFill = "step",
    order: Sequence[str] = (RECORD_ID,),
    guide: DataFrame | None = None,
) -> Release:
    """Publish the ``long``, ``wide`` and ``short`` tables, ordered by student and year, and the ``rejected_records``.

    ``exclusions`` lists ``(student_id, school_year)`` pairs to drop, and ``order`` determines the latest record.
    Nothing is published if a duplicate student-year is found while building the wide table. For ``guide``, see
    ``ordered_histories``.
    """
    with publish(records.sparkSession, out_dir) as out:
        _write_tables(
            out, records, years, order, exclusions, file_format, grade_fill, guide
        )
    return out


@scratch_scope()
def prepare_csv(
    spark: SparkSession,
    merged_file: str,
    years: YearRange,
    out_dir: str,
    exclusions: DataFrame | None = None,
    file_format: str = "csv",
    grade_fill: GradeFill = "step",
) -> Release:
    """Like ``prepare_records``, but read a stacked CSV file in line order and also publish ``malformed_lines``."""
    parsed = merged_csv.read_parsed_lines(spark, merged_file)
    records = merged_csv.filter_well_formed(parsed)
    with publish(spark, out_dir) as out:
        _write_tables(
            out,
            records,
            years,
            [merged_csv.LINE_ID],
            exclusions,
            file_format,
            grade_fill,
        )
        out.write("malformed_lines", merged_csv.filter_malformed(parsed))
    return out


def prepare_merged(
    spark: SparkSession,
    merged_dir: str,
    out_dir: str,
    years: YearRange | None = None,
    exclusions: DataFrame | None = None,
    file_format: str = "csv",
    grade_fill: GradeFill = "step",
) -> Release:
    """Like ``prepare_records``, but read the output of a merge job. ``years`` defaults to its workbooks' range."""
    merged = Release(spark, merged_dir)
    records = merged.read("merged")
    years = years or get_year_range(merged)
    with publish(spark, out_dir) as out:
        _write_tables(
            out,
            records,
            years,
            merged.notes["order"],
            exclusions,
            file_format,
            grade_fill,
        )
        out.notes["made_from"] = merged.identity
    return out
