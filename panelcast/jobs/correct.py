"""Apply district corrections to the stored records and incrementally refresh the derived panel."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.concurrency import run_concurrently
from panelcast.jobs.notes import record_year_range, get_year_range
from panelcast.operators.changes import diff_tables
from panelcast.operators.joins import Lookup
from panelcast.plans import corrections
from panelcast.plans.cleaning import clean_panel
from panelcast.schema import (
    EXTRACT_YEAR,
    RECORD_ID,
    STUDENT,
    STUDENT_YEAR_KEY,
    YEAR,
    YearRange,
)
from panelcast.sources.releases import DraftRelease, Release, publish
from panelcast.sources.scratch import materialise, scratch_scope
from panelcast.sources.tasks import with_scaled_partitions


def write_records(out: DraftRelease, records: DataFrame) -> None:
    """Write the initial ``records`` table, partitioned by extract year and sorted by id to enable data skipping."""
    out.write(
        "records",
        corrections.to_stored_schema(records).sortWithinPartitions(
            EXTRACT_YEAR, RECORD_ID
        ),
        by=EXTRACT_YEAR,
    )


def read_records(store: Release, keys: Lookup | None = None) -> DataFrame:
    """Read the current version of the records, optionally filtered to ``keys`` such as students or schools."""
    stored = (
        store.read("records", keys.as_filter([RECORD_ID]))
        if keys
        else store.read("records")
    )
    return corrections.current_records(stored)


def merge_changes(
    out: DraftRelease, changes: DataFrame, key_cols: Sequence[str] = (STUDENT,)
) -> DataFrame:
    """Upsert changes into the stored records and return the ``key_cols`` values that lost or gained a record."""
    changed_ids = Lookup.of(changes.select(RECORD_ID).distinct())
    min_id, max_id = changed_ids.table.select(
        F.min(RECORD_ID), F.max(RECORD_ID)
    ).first()
    # With too many ids to broadcast, only prefilter: the join below is exact and shuffles the remaining rows once.
    stored = out.read(
        "records",
        (
            changed_ids.as_filter([RECORD_ID])
            if changed_ids.is_small
            else changed_ids.as_screen()
        ),
    )
    stored = stored.where(col(RECORD_ID).between(min_id, max_id))
    applicable_changes = materialise(
        with_scaled_partitions(
            corrections.select_applicable_changes(stored, changes, remember=key_cols)
        )
    )
    out.upsert("records", applicable_changes.drop("before", "alters"), [RECORD_ID])
    return corrections.affected_keys(applicable_changes)


def store_records(records: DataFrame, store_dir: str) -> Release:
    """Publish the base ``records`` table for later corrections, partitioned by extract year."""
    with publish(records.sparkSession, store_dir) as out:
        write_records(out, records)
    return out


@scratch_scope()
def apply_resubmissions(changes: DataFrame, store_dir: str) -> Release:
    """Upsert changes into the stored records. This is idempotent: replayed or stale changes have no effect."""
    with publish(changes.sparkSession, store_dir, carry_over=True) as out:
        if "panel" in out.names:
            raise ValueError(
                f"{store_dir} also holds a panel; use refresh_panel, so that it does not fall behind"
            )
        merge_changes(out, changes)
    return out


def store_panel(
    records: DataFrame,
    years: YearRange,
    store_dir: str,
    exclusions: DataFrame | None = None,
) -> Release:
    """Publish the ``records``, their clean ``panel`` partitioned by school year, and any ``exclusions``."""
    panel = clean_panel(records, years, exclusions)
    with publish(records.sparkSession, store_dir) as out:
        writes = [
            partial(out.write, "panel", panel, by=YEAR),
            partial(write_records, out, records),
        ]
        if exclusions is not None:
            writes.append(
                partial(out.write, "exclusions", exclusions.select(*STUDENT_YEAR_KEY))
            )
        run_concurrently(out.spark, writes)
        record_year_range(out, years)
    return out


@scratch_scope()
def refresh_panel(changes: DataFrame, store_dir: str) -> Release:
    """Upsert changes into the stored records, recompute the panel for affected students, and publish ``panel_changes``.

    Every cleaning rule applies per student, so the result equals a full rebuild with the stored exclusions.
    """
    with publish(changes.sparkSession, store_dir, carry_over=True) as out:
        affected_students = Lookup.of(merge_changes(out, changes))
        before = out.read("panel", affected_students.as_filter(STUDENT_YEAR_KEY))
        exclusions = out.read("exclusions") if "exclusions" in out.names else None
        after = materialise(
            clean_panel(
                read_records(out, affected_students), get_year_range(out), exclusions
            )
        )
        writes = [
            partial(
                out.write, "panel_changes", diff_tables(before, after, STUDENT_YEAR_KEY)
            ),
            partial(
                out.upsert, "panel", after, [STUDENT], clear=affected_students.table
            ),
        ]
        run_concurrently(out.spark, writes)
    return out
