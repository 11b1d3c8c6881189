"""Approximate percentile ranks, computed without sorting each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, percentile_approx, when

from panelcast.operators.joins import Lookup

# The maximum rank error is one bucket of 1 / 2**SEARCH_STEPS plus the sketch's 1 / SKETCH_ACCURACY: 0.005 in total.
SEARCH_STEPS = 8
SKETCH_ACCURACY = 1000


def with_percentile(
    df: DataFrame, group_cols: Sequence[str], value_col: str, row_id: Sequence[str]
) -> DataFrame:
    """Add each row's group size as ``peers``, and the fraction of the group at or below its value as ``percentile``.

    A mergeable sketch computes evenly spaced quantiles per group, and each row is ranked against those.
    """
    num_buckets = 2**SEARCH_STEPS
    probabilities = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    quantiles = percentile_approx(
        value_col, expr(f"array({probabilities})"), SKETCH_ACCURACY
    )
    group_stats = Lookup.of(
        df.groupBy(*group_cols).agg(count("*").alias("peers"), quantiles.alias("cuts"))
    )
    ranked = group_stats.attach(df, group_cols, row_id).withColumn("passed", lit(0))
    bucket = col("passed")
    # An unrolled binary search supports codegen, whereas a higher-order function over the array would not.
    for stride in (2**power for power in reversed(range(SEARCH_STEPS))):
        reaches_quantile = col("cuts")[bucket + (stride - 1)] <= col(value_col)
        ranked = ranked.withColumn(
            "passed", when(reaches_quantile, bucket + stride).otherwise(bucket)
        )
    return ranked.withColumn("percentile", (bucket + 1) / num_buckets).drop(
        "cuts", "passed"
    )
