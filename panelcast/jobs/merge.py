"""Load and merge the yearly extracts."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.concurrency import run_concurrently
from panelcast.jobs.notes import record_year_range
from panelcast.plans import merging
from panelcast.plans.duplicates import Fallback
from panelcast.schema import EXTRACT_YEAR, RECORD_COLUMNS
from panelcast.sources.releases import Release, publish
from panelcast.sources.scratch import scratch_scope
from panelcast.sources.workbooks import (
    WORKBOOK_ORDER,
    Workbooks,
    fingerprint,
    read_raw_files,
    infer_year_range,
)
from panelcast.vocabulary import FIRST_NEW_LAYOUT_YEAR

logger = logging.getLogger(__name__)


@scratch_scope()
def ingest_workbooks(spark: SparkSession, raw: str, out_dir: str) -> Release:
    """Publish the workbooks under ``raw`` as ``records``, partitioned by extract year.

    Files that cannot be read are listed in ``unreadable_workbooks``.
    """
    workbooks = Workbooks(read_raw_files(spark, raw))
    with publish(spark, out_dir) as out:
        writes = [
            partial(out.write, "records", workbooks.records(), by=EXTRACT_YEAR),
            partial(out.write, "unreadable_workbooks", workbooks.unreadable()),
        ]
        run_concurrently(spark, writes)
    return out


@scratch_scope()
def merge_workbooks(
    spark: SparkSession,
    raw: str,
    out_dir: str,
    exclusions: DataFrame | None = None,
    repair_year: int = merging.REPAIR_YEAR,
    fallback: Fallback = "always",
    file_format: str = "csv",
) -> Release:
    """Publish the workbooks under ``raw`` as one ``merged`` table, including its ordering columns.

    ``unreadable_workbooks`` and ``missing_years`` report each folder's bad or missing files; its other files are
    still loaded. ``exclusions`` lists ``repair_year`` records to drop, keyed by ``file_path`` and ``sheet_row``.
    """
    input_fingerprint = fingerprint(spark, raw)
    workbooks = Workbooks(read_raw_files(spark, raw))
    years = infer_year_range(workbooks.files)
    logger.info("Merging the workbooks of %d to %d", years.first, years.last)

    records = workbooks.records()
    is_new_layout = col(EXTRACT_YEAR) >= FIRST_NEW_LAYOUT_YEAR
    harmonised = merging.harmonise(
        records.where(~is_new_layout), records.where(is_new_layout), WORKBOOK_ORDER
    )
    merged = merging.merge(
        harmonised, exclusions, WORKBOOK_ORDER, repair_year, fallback
    )
    columns = (*WORKBOOK_ORDER, EXTRACT_YEAR, "branch", *RECORD_COLUMNS)
    with publish(spark, out_dir) as out:
        writes = [
            partial(
                out.write,
                "merged",
                merged.selectExpr(*columns),
                file_format=file_format,
            ),
            partial(out.write, "unreadable_workbooks", workbooks.unreadable()),
            partial(out.write, "missing_years", workbooks.missing_years(years)),
        ]
        run_concurrently(spark, writes)
        out.notes.update(
            made_from=input_fingerprint,
            order=merging.merged_order_columns(WORKBOOK_ORDER),
        )
        record_year_range(out, years)
    return out


@scratch_scope()
def merge_extracts(
    old: DataFrame, new: DataFrame, out_dir: str, exclusions: DataFrame | None = None
) -> Release:
    """Merge already loaded old- and new-layout extracts and publish them as ``merged``, partitioned by extract year."""
    merged = merging.merge(merging.harmonise(old, new), exclusions)
    with publish(old.sparkSession, out_dir) as out:
        out.write("merged", merged, by=EXTRACT_YEAR)
        out.notes["order"] = merging.merged_order_columns()
    return out


@scratch_scope()
def add_extracts(
    old: DataFrame,
    new: DataFrame,
    from_year: int,
    out_dir: str,
    exclusions: DataFrame | None = None,
) -> Release:
    """Add the extracts for ``from_year`` onwards to the table published by ``merge_extracts``.

    Partitions for earlier years are neither read nor rewritten. Existing partitions for added years are overwritten.
    """
    records = merging.harmonise(old, new)
    needs_repair = from_year <= merging.REPAIR_YEAR
    merged = (
        merging.merge(records, exclusions)
        if needs_repair
        else merging.to_merged_schema(records)
    )
    with publish(old.sparkSession, out_dir, carry_over=True) as out:
        out.replace_partitions("merged", merged.where(col(EXTRACT_YEAR) >= from_year))
    return out
