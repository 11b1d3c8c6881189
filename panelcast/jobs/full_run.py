"""Run all four jobs in order, from raw workbooks to predictions and alerts."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from panelcast.jobs import merge, predict, prepare, train
from panelcast.models.settings import DEFAULT_TRIALS
from panelcast.sources.releases import Release
from panelcast.sources.workbooks import fingerprint

logger = logging.getLogger(__name__)


def run_all(
    spark: SparkSession,
    raw: str,
    out_dir: str,
    settings_file: str | None = None,
    tune: bool = False,
    trials: int = DEFAULT_TRIALS,
) -> Release:
    """Run merge, prepare, train and predict into subfolders of ``out_dir``, and return the forecast release.

    A job is skipped if its published output was built from the same inputs. An interrupted run therefore resumes at
    the first unfinished job, and changing workbooks or settings reruns only the downstream jobs. Intermediate tables
    use Parquet because they are read back immediately.
    """

    def run_if_stale(
        name: str, lineage: str | dict, job: Callable[[str], Release]
    ) -> Release:
        published = Release(spark, f"{out_dir.rstrip('/')}/{name}")
        if published.notes.get("made_from") != lineage:
            return job(published.folder)
        logger.info("%s is up to date", published.folder)
        return published

    settings = train.read_settings(spark, settings_file)
    merged = run_if_stale(
        "merged",
        fingerprint(spark, raw),
        lambda job_dir: merge.merge_workbooks(
            spark, raw, job_dir, file_format="parquet"
        ),
    )
    tables = run_if_stale(
        "tables",
        merged.identity,
        lambda job_dir: prepare.prepare_merged(
            spark, merged.folder, job_dir, file_format="parquet"
        ),
    )
    model_release = run_if_stale(
        "model",
        train.made_from(tables, settings, trials if tune else None),
        lambda job_dir: train.train(
            spark, tables.folder, job_dir, settings_file, tune, trials
        ),
    )
    return run_if_stale(
        "forecasts",
        predict.made_from(model_release, tables),
        lambda job_dir: predict.predict(
            spark, model_release.folder, tables.folder, job_dir
        ),
    )
