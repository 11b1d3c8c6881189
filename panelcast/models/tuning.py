"""Backtesting across multiple target years, and hyperparameter search."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from panelcast.concurrency import run_concurrently
from panelcast.functions.aggregates import rmse
from panelcast.models.encoding import FEATURES
from panelcast.models.forecaster import (
    fit_encoder,
    fit_trees,
    training_rows,
    build_training_set,
)
from panelcast.models.settings import DEFAULT_TRIALS, Settings, candidate_settings
from panelcast.models.split import is_held_out
from panelcast.operators.wide import year_column_name
from panelcast.plans.features import build_training_matrix
from panelcast.schema import LABEL, PREDICTION, YearRange
from panelcast.sources import files
from panelcast.sources.scratch import checkpoint
from panelcast.sources.tables import create_small_table

logger = logging.getLogger(__name__)

BACKTEST_YEARS = 3
# Each running fit caches all its rows on the executors. This per-core row budget limits the number of concurrent fits.
CACHED_ROWS_PER_CORE = 750_000
_SEARCHED_TYPES = {
    "trees": "int",
    "learning_rate": "double",
    "max_leaves": "int",
    "min_leaf_rows": "int",
    "column_share": "double",
    "row_share": "double",
}


def backtest_years(years: YearRange) -> list[int]:
    """Return the last years of the range, which are used as backtest targets."""
    return list(years)[-BACKTEST_YEARS:]


def _mean(errors: Sequence[float | None]) -> float | None:
    non_null_errors = [error for error in errors if error is not None]
    return fmean(non_null_errors) if non_null_errors else None


@dataclass(frozen=True)
class _TargetYear:
    """Encoded training and holdout sets for one target year, prepared once and reused across trials."""

    year: int
    train: DataFrame
    train_students: int
    holdout: DataFrame
    holdout_students: int
    constant_rmse: float | None

    @classmethod
    def prepare(
        cls, features_df: DataFrame, year: int, settings: Settings
    ) -> "_TargetYear":
        """Encode the features available before ``year``, fitting the encoder on that year's training students."""
        matrix_df = build_training_matrix(features_df, year)
        train_df = training_rows(matrix_df, settings.seed)
        holdout_df = matrix_df.where(isnotnull(LABEL) & is_held_out(settings.seed))
        encoder = fit_encoder(train_df)
        return cls(
            year,
            build_training_set(encoder, train_df, settings),
            encoder.training_rows,
            checkpoint(encoder.for_scoring(holdout_df).select(FEATURES, LABEL)),
            *holdout_df.select(
                count("*"), rmse(col(LABEL) - encoder.mean_label)
            ).first(),
        )

    def error_of(self, settings: Settings) -> float | None:
        """Fit a model and return its holdout RMSE, or ``None`` if the holdout set is empty."""
        scored_df = fit_trees(self.train, settings).transform(self.holdout)
        # Round away floating-point noise from the summation order, so it cannot break ties between trials.
        (error,) = scored_df.select(
            F.round(rmse(col(PREDICTION) - col(LABEL)), 12)
        ).first()
        logger.info("Holdout error %s in %d with %s", error, self.year, settings)
        return error

    def recorded_error_of(
        self, settings: Settings, cache_dir: str | None
    ) -> float | None:
        """Like ``error_of``, but cached in ``cache_dir`` if given. New results are written immediately."""
        if cache_dir is None:
            return self.error_of(settings)
        spark = self.train.sparkSession
        path = f"{cache_dir}/{self.year}_{sha256(settings.to_json().encode()).hexdigest()}.json"
        if not files.is_file(spark, path):
            files.create_text_atomically(
                spark, path, json.dumps(self.error_of(settings))
            )
        return json.loads(files.read_text(spark, path))


def _evaluate_candidates(
    features_df: DataFrame,
    years: YearRange,
    candidates: Sequence[Settings],
    cache_dir: str | None = None,
) -> tuple[list[_TargetYear], list[tuple[float | None, ...]]]:
    """Return the target years and each candidate's holdout RMSE per year. Each fit is a separate distributed job."""
    spark = features_df.sparkSession
    prepare_jobs = (
        partial(_TargetYear.prepare, features_df, year, candidates[0])
        for year in backtest_years(years)
    )
    targets = run_concurrently(spark, prepare_jobs)
    fit_jobs = (
        partial(target.recorded_error_of, settings, cache_dir)
        for settings in candidates
        for target in targets
    )
    max_cached_rows = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    max_concurrency = max(
        1, max_cached_rows // max(target.train_students for target in targets)
    )
    return targets, list(
        batched(run_concurrently(spark, fit_jobs, max_concurrency), len(targets))
    )


def backtest(features_df: DataFrame, years: YearRange, settings: Settings) -> DataFrame:
    """Fit a model for each backtest year on features from earlier years, and compare it with a constant baseline.

    Students are held out within the target year, so this does not measure out-of-time error.
    """
    targets, (errors,) = _evaluate_candidates(features_df, years, [settings])
    rows = [
        (
            target.year,
            target.train_students + target.holdout_students,
            target.holdout_students,
            error,
            target.constant_rmse,
        )
        for target, error in zip(targets, errors)
    ]
    schema = {
        "target_year": "int",
        "students": "bigint",
        "holdout_students": "bigint",
        "rmse": "double",
        "constant_rmse": "double",
    }
    return create_small_table(features_df.sparkSession, rows, schema).withColumn(
        "mean_rmse", lit(_mean(errors)).cast("double")
    )


@dataclass(frozen=True)
class Search:
    """Hyperparameter search results: the candidates in trial order, with their backtest RMSE per target year."""

    target_years: list[int]
    candidates: list[Settings]
    errors: list[tuple[float | None, ...]]

    @classmethod
    def run(
        cls,
        features_df: DataFrame,
        years: YearRange,
        base: Settings,
        trials: int = DEFAULT_TRIALS,
        cache_dir: str | None = None,
    ) -> "Search":
        """Run a random search. Trial 0 is ``base``, so the best trial is never worse than it on the backtest.

        ``cache_dir`` must be specific to these features. It lets an interrupted search skip completed fits on resume.
        """
        candidates = candidate_settings(base, trials)
        _, errors = _evaluate_candidates(features_df, years, candidates, cache_dir)
        return cls(backtest_years(years), candidates, errors)

    @property
    def best_trial(self) -> int:
        """The index of the trial with the lowest mean RMSE. Ties go to the earliest trial."""
        means = {
            trial: mean
            for trial, errors in enumerate(self.errors)
            if (mean := _mean(errors)) is not None
        }
        return min(means, key=means.get, default=0)

    @property
    def best_settings(self) -> Settings:
        """The settings of the best trial."""
        return self.candidates[self.best_trial]

    @property
    def best_error(self) -> float | None:
        """The mean RMSE of the best trial."""
        return _mean(self.errors[self.best_trial])

    def trials(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial with its settings, its yearly and mean RMSE, and an ``is_best`` flag."""
        best = self.best_trial
        rows = [
            (
                trial,
                *(getattr(settings, name) for name in _SEARCHED_TYPES),
                *errors,
                _mean(errors),
                trial == best,
            )
            for trial, (settings, errors) in enumerate(
                zip(self.candidates, self.errors)
            )
        ]
        rmse_fields = {
            year_column_name("rmse", year): "double" for year in self.target_years
        }
        schema = {
            "trial": "int",
            **_SEARCHED_TYPES,
            **rmse_fields,
            "mean_rmse": "double",
            "is_best": "boolean",
        }
        return create_small_table(spark, rows, schema)
