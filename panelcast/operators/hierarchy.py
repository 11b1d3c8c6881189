"""Totals and means at every level of a hierarchy, such as district, school and grade."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, count, grouping_id, lit

from panelcast.functions.numbers import ratio
from panelcast.operators.joins import Lookup, join_lookups

LEVEL = "group_level"


def roll_up(
    df: DataFrame,
    levels: Mapping[str, str],
    aggregates: Mapping[str, Column],
    within: Sequence[str] = (),
    top: str | None = None,
) -> DataFrame:
    """Compute sums and counts for every group at every level. Keys below a row's level are null.

    ``levels`` maps each level name to the grouping key it adds, coarsest first. ``top`` names an optional grand total
    level. The input is aggregated once at the finest grain, and coarser levels are summed from that result.
    """
    key_cols = list(levels.values())
    finest_df = df.groupBy(*within, *key_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    depths = range(0 if top else 1, len(key_cols) + 1)
    level_names = array(
        *(lit(name).cast("string") for name in (*reversed(levels), top))
    )
    return finest_df.groupingSets(
        [[*within, *key_cols[:depth]] for depth in depths], *within, *key_cols
    ).agg(
        level_names[bit_count(grouping_id())].alias(LEVEL),
        *(F.sum(name).alias(name) for name in aggregates),
    )


def attach_level_means(
    df: DataFrame,
    members_df: DataFrame,
    levels: Mapping[str, str],
    value_col: str,
    id_cols: Sequence[str],
) -> DataFrame:
    """Add ``<value_col>_<level>`` for each level: the mean over the ``members_df`` rows with matching keys.

    The mean is null if a key is null or the group has no values. Means are aggregated and joined back because a
    window would shuffle all rows of the largest group to a single task.
    """
    group_totals = Lookup.of(
        roll_up(
            members_df, levels, {"total": F.sum(value_col), "values": count(value_col)}
        )
    )
    lookups = []
    for depth, level in enumerate(levels, start=1):
        join_keys = list(levels.values())[:depth]
        mean = ratio("total", "values").alias(f"{value_col}_{level}")
        lookups.append(
            (
                group_totals.where(col(LEVEL) == level).select(*join_keys, mean),
                join_keys,
            )
        )
    return join_lookups(df, lookups, id_cols)
