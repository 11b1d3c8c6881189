"""Keyed changes: picking the newest, laying them over a table, and telling what differs between two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, IntegerType, StructField

from panelcast.functions.aggregates import position

PATCH_FIELDS = (
    StructField("patch_number", IntegerType()),
    StructField("is_removal", BooleanType()),
)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The last row of each key. An aggregate rather than a window, so a key's many rows never meet in one task."""
    values = [name for name in rows.columns if name not in key]
    return (
        rows.groupBy(*key)
        .agg(max_by(struct(*values), position(order)).alias("last"))
        .select(*key, "last.*")
    )


def override(rows: DataFrame, preferred: DataFrame, key: Sequence[str]) -> DataFrame:
    """Both sets of rows; where they share a key, only the preferred ones."""
    return rows.join(preferred, list(key), "left_anti").unionByName(preferred)


def as_patch(rows: DataFrame, cleared_keys: DataFrame | None, number: int) -> DataFrame:
    """Describe one upsert: the rows that it sets, and the keys that it empties unless it also sets them."""
    patch = rows.withColumn("is_removal", lit(False))
    if cleared_keys is not None:
        patch = patch.unionByName(
            cleared_keys.withColumn("is_removal", lit(True)), allowMissingColumns=True
        )
    return patch.withColumn("patch_number", lit(number))


def patched_rows(patches: DataFrame, key: Sequence[str]) -> DataFrame:
    """What a series of upserts leaves behind: for each key, the rows of the last patch that names it."""
    newest = patches.groupBy(*key).agg(F.max("patch_number").alias("patch_number"))
    set_rows = patches.where(~col("is_removal")).join(
        newest, [*key, "patch_number"], "left_semi"
    )
    return set_rows.drop("patch_number", "is_removal")


def merged_patch(patches: DataFrame, key: Sequence[str]) -> DataFrame:
    """One patch with the effect of a whole series."""
    return as_patch(
        patched_rows(patches, key),
        patches.where("is_removal").select(*key).distinct(),
        0,
    )


def differences(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows ``added``, ``changed`` or ``removed`` between two tables with unique keys.

    Removed rows show their old values, the others their new ones.
    """
    values = struct(*(name for name in old.columns if name not in key))
    both = old.select(*key, values.alias("old")).join(
        new.select(*key, values.alias("new")), list(key), "full"
    )
    kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        both.where(~equal_null("old", "new"))
        .select(kind.alias("change_kind"), *key, coalesce("new", "old").alias("shown"))
        .select("change_kind", *key, "shown.*")
    )
