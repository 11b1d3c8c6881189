"""Gradient-boosted regression trees that forecast a student's attendance rate."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from panelcast.models.encoding import FEATURES, InputEncoder
from panelcast.models.histograms import merged_in_few_tasks
from panelcast.models.settings import Settings
from panelcast.models.split import is_held_out
from panelcast.schema import ATTRIBUTES, LABEL, STUDENT
from panelcast.sources import files
from panelcast.sources.scratch import checkpoint

# Candidate split thresholds per feature.
BINS = 64
_VALIDATION_INDICATOR = "validates"


def fit_encoder(
    train_df: DataFrame, key_cols: Sequence[str] = (STUDENT,)
) -> InputEncoder:
    """Fit an encoder on all columns except the key and label. String columns and attributes are categorical."""
    dtypes = {
        name: dtype for name, dtype in train_df.dtypes if name not in (*key_cols, LABEL)
    }
    categorical_cols = [
        name
        for name, dtype in dtypes.items()
        if dtype == "string" or name in ATTRIBUTES
    ]
    return InputEncoder.fit(
        train_df,
        categorical_cols,
        [name for name in dtypes if name not in categorical_cols],
    )


def build_training_set(
    encoder: InputEncoder,
    train_df: DataFrame,
    settings: Settings,
    key_cols: Sequence[str] = (STUDENT,),
) -> DataFrame:
    """Encode the rows ``encoder`` was fitted on and checkpoint them, since training makes multiple passes.

    MLlib samples per partition, so partitioning and sort order depend only on the key and the row count. The same
    rows and settings then produce the same model, regardless of the cluster or the source file layout.
    """
    num_partitions = math.ceil(encoder.training_rows / settings.rows_per_task)
    encoded_df = encoder.for_training(train_df).select(*key_cols, FEATURES, LABEL)
    return checkpoint(
        encoded_df.repartition(num_partitions, *key_cols).sortWithinPartitions(
            *key_cols
        )
    )


def fit_trees(vectors: DataFrame, settings: Settings) -> GBTRegressionModel:
    """Fit boosted trees with squared loss on ``build_training_set`` output, with early stopping if configured."""
    booster = GBTRegressor(lossType="squared", maxBins=BINS, **settings.mllib_params())
    if settings.validation_share:
        vectors = vectors.withColumn(
            _VALIDATION_INDICATOR,
            is_held_out(settings.seed + 1, settings.validation_share),
        )
        booster.setParams(
            validationIndicatorCol=_VALIDATION_INDICATOR, validationTol=0.0
        )
    with merged_in_few_tasks(vectors.sparkSession.sparkContext):
        return booster.fit(vectors)


def training_rows(matrix_df: DataFrame, seed: int) -> DataFrame:
    """Return the labelled students outside the holdout set. Only these are used to fit a model and its encodings."""
    return matrix_df.where(isnotnull(LABEL) & ~is_held_out(seed))


@dataclass(frozen=True)
class Forecaster:
    """A fitted tree ensemble with its input encoder and training settings."""

    encoder: InputEncoder
    trees: GBTRegressionModel
    settings: Settings

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        settings: Settings,
        key_cols: Sequence[str] = (STUDENT,),
    ) -> "Forecaster":
        """Fit ``label`` on all other non-key columns. ``train_df`` is read several times, so materialise it first."""
        encoder = fit_encoder(train_df, key_cols)
        return cls(
            encoder,
            fit_trees(
                build_training_set(encoder, train_df, settings, key_cols), settings
            ),
            settings,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, which is never null and not clipped. Raises if an input column is missing."""
        return self.trees.transform(self.encoder.for_scoring(df)).drop(FEATURES)

    def predicts_like(self, other: "Forecaster") -> bool:
        """Return whether both models have the same inputs, category effects and trees, and thus equal predictions."""
        left_df = self.encoder.effects.table
        right_df = other.encoder.effects.table
        return (
            self.encoder.inputs == other.encoder.inputs
            and self.trees.toDebugString == other.trees.toDebugString
            and left_df.union(right_df)
            .groupBy(*left_df.columns)
            .count()
            .where("count != 2")
            .isEmpty()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the trees, input encoder and settings to a new folder."""
        self.encoder.save(spark, folder)
        self.trees.save(f"{folder}/trees")
        files.create_text_atomically(
            spark, f"{folder}/settings.json", self.settings.to_json()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forecaster":
        """Load a model written by ``save``."""
        settings = Settings.from_json(files.read_text(spark, f"{folder}/settings.json"))
        return cls(
            InputEncoder.load(spark, folder),
            GBTRegressionModel.load(f"{folder}/trees"),
            settings,
        )
