"""Train the forecast model, with optional hyperparameter tuning."""

import logging
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.concurrency import run_concurrently
from panelcast.jobs.notes import record_year_range, get_year_range
from panelcast.models.evaluation import evaluate, holdout_errors
from panelcast.models.forecaster import Forecaster, training_rows
from panelcast.models.settings import DEFAULT_TRIALS, Settings
from panelcast.models.tuning import Search
from panelcast.plans.features import build_features, build_training_matrix
from panelcast.schema import YearRange
from panelcast.sources import files
from panelcast.sources.releases import DraftRelease, Release, publish
from panelcast.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)


def read_settings(spark: SparkSession, settings_file: str | None) -> Settings:
    """Read settings from a JSON file, or return the full-size model's defaults if no file is given."""
    return (
        Settings.from_json(files.read_text(spark, settings_file))
        if settings_file
        else Settings()
    )


def made_from(tables: Release, settings: Settings, trials: int | None) -> dict:
    """Return the model's lineage: all inputs that determine the result of a training run."""
    return {"tables": tables.identity, "settings": asdict(settings), "trials": trials}


def _write_features(out: DraftRelease, tables: Release) -> tuple[DataFrame, YearRange]:
    years = get_year_range(tables)
    out.write("features", build_features(tables.read("wide"), years))
    record_year_range(out, years)
    return out.read("features"), years


def _write_search(
    out: DraftRelease, tables: Release, base_settings: Settings, trials: int
) -> Settings:
    journal_path = f"{out.folder}/search_journal/{tables.identity}"
    search = Search.run(
        out.read("features"),
        get_year_range(tables),
        base_settings,
        trials,
        journal_path,
    )
    out.write("trials", search.trials(out.spark))
    files.create_text_atomically(
        out.spark,
        f"{out.new_folder('best_settings')}/settings.json",
        search.best_settings.to_json(),
    )
    out.notes.update(best_trial=search.best_trial, search_rmse=search.best_error)
    return search.best_settings


def _save_and_verify(out: DraftRelease, fitted: Forecaster) -> None:
    fitted.save(out.spark, out.new_folder("model"))
    if not load_model(out).predicts_like(fitted):
        raise RuntimeError(
            f"the model read back from {model_folder(out)} is not the one that was saved"
        )


def _write_evaluation(
    out: DraftRelease, fitted: Forecaster, features: DataFrame, years: YearRange
) -> None:
    out.write("evaluation", evaluate(fitted, features, years))
    out.notes.update(holdout_errors(out.read("evaluation"), years))


@scratch_scope()
def search_settings(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    settings_file: str | None = None,
    trials: int = DEFAULT_TRIALS,
) -> Release:
    """Publish the ``trials`` of a search, and in ``best_settings`` a ``settings.json`` to pass to ``train``."""
    tables = Release(spark, tables_dir)
    base_settings = read_settings(spark, settings_file)
    with publish(spark, out_dir) as out:
        _write_features(out, tables)
        _write_search(out, tables, base_settings, trials)
    return out


@scratch_scope()
def train(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str,
    settings_file: str | None = None,
    tune: bool = False,
    trials: int = DEFAULT_TRIALS,
) -> Release:
    """Fit a model of the final year's rate on the prepared tables and publish ``features``, ``model``, ``evaluation``.

    Nothing is published unless the reloaded model gives the same predictions. Metrics are stored in the release's
    notes: ``holdout_rmse``, and ``observed_holdout_rmse``, which excludes labels imputed by gap filling.
    If no student's history is long enough to be modelled, only the empty ``features`` table is published.
    """
    tables = Release(spark, tables_dir)
    settings = read_settings(spark, settings_file)
    with publish(spark, model_dir) as out:
        out.notes["made_from"] = made_from(tables, settings, trials if tune else None)
        features, years = _write_features(out, tables)
        out.notes["modelled_students"] = features.count()
        if not out.notes["modelled_students"]:
            logger.warning(
                "No history covers enough of %d to %d, so no model is fitted",
                years.first,
                years.last,
            )
            return out
        if tune:
            settings = _write_search(out, tables, settings, trials)

        fitted = Forecaster.fit(
            training_rows(build_training_matrix(features, years.last), settings.seed),
            settings,
        )
        writes = [
            partial(_save_and_verify, out, fitted),
            partial(_write_evaluation, out, fitted, features, years),
        ]
        run_concurrently(spark, writes)
    logger.info("Holdout root mean squared error: %s", out.notes["holdout_rmse"])
    return out


def model_folder(model_release: Release) -> str:
    """Return the folder where ``train`` saved its model."""
    if model_release.notes.get("modelled_students") == 0:
        raise ValueError(
            f"{model_release.folder} holds no model, because no student's history was long enough for one"
        )
    (folder,) = model_release.locations("model")
    return folder


def load_model(model_release: Release) -> Forecaster:
    """Load the model published by ``train``."""
    return Forecaster.load(model_release.spark, model_folder(model_release))
