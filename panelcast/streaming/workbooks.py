"""Incremental workbook ingestion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.concurrency import run_concurrently
from panelcast.schema import EXTRACT_YEAR
from panelcast.sources.releases import DraftRelease, Release
from panelcast.sources.scratch import materialise, scratch_scope
from panelcast.sources.tree import list_tree, read_listed_files
from panelcast.sources.workbooks import Workbooks
from panelcast.streaming.batches import publish_batches


def _land_batch(out: DraftRelease, files: DataFrame) -> None:
    workbooks = Workbooks(files)
    appends = [
        partial(out.append, "records", workbooks.records(), by=EXTRACT_YEAR),
        partial(out.append, "unreadable_workbooks", workbooks.unreadable()),
        partial(out.append, "ledger", workbooks.ledger()),
    ]
    run_concurrently(out.spark, appends)


def land_workbooks(
    files: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of binary files, appending to ``records`` by extract year and logging each file in ``ledger``.

    Unreadable files are quarantined in ``unreadable_workbooks`` without failing the stream.
    """
    return publish_batches(files, out_dir, _land_batch, interval)


@scratch_scope()
def land_new_files(
    spark: SparkSession, raw: str, out_dir: str, at_least: int = 0
) -> Release:
    """Ingest the files under ``raw`` that are not yet in the ledger. Batch equivalent of ``land_workbooks``.

    The ledger is committed atomically with the records, so an interrupted run never loses or duplicates a file.
    """
    draft = DraftRelease(spark, out_dir, carry_over=True, at_least=at_least)
    new_files = list_tree(spark, raw)
    if "ledger" in draft.names:
        new_files = materialise(
            new_files.join(draft.read("ledger"), "file_path", "left_anti")
        )
        if new_files.isEmpty():
            return Release(spark, out_dir, at_least)
    _land_batch(draft, read_listed_files(new_files, raw))
    draft.commit()
    return draft


def watch_tree(
    spark: SparkSession, raw: str, out_dir: str, interval: str
) -> StreamingQuery:
    """Run ``land_new_files`` every ``interval``, e.g. ``"5 minutes"``. Spark's file stream source would miss some files."""
    last_seen_release = 0

    def poll_for_files(tick_df: DataFrame, batch_id: int) -> None:
        nonlocal last_seen_release
        last_seen_release = land_new_files(
            spark, raw, out_dir, last_seen_release
        ).number

    rate_stream = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    writer = rate_stream.writeStream.foreachBatch(poll_for_files).trigger(
        processingTime=interval
    )
    return writer.start(checkpointLocation=f"{out_dir.rstrip('/')}/checkpoint")
