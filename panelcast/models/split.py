"""Deterministic train/holdout split of students."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

from panelcast.models.settings import DEFAULT_SEED
from panelcast.schema import STUDENT

HOLDOUT_FRACTION = 0.2
SPLIT = "split"


def is_held_out(seed: int = DEFAULT_SEED, fraction: float = HOLDOUT_FRACTION) -> Column:
    """Return a predicate that selects a pseudo-random fraction of students, 20% by default.

    Unlike ``randomSplit``, it depends only on the student ID and the seed, so repartitioning, task retries and newly
    added students cannot change a student's assignment.
    """
    normalised_hash = shiftrightunsigned(xxhash64(lit(seed), STUDENT), 11) / 2**53
    return normalised_hash < fraction


def with_split(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``split`` column with the value ``train`` or ``holdout``."""
    return df.withColumn(SPLIT, when(is_held_out(seed), "holdout").otherwise("train"))
