"""Column profiling that scans each column once."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, when


def count_non_null(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, the total row count and its non-null count."""
    entries = ", ".join(
        f"struct('{name}' AS column_name, '{dtype}' AS data_type, count(*) AS row_count, count({name}) AS non_null)"
        for name, dtype in df.dtypes
    )
    return df.selectExpr(f"array({entries}) AS entries").select(inline("entries"))


def count_distinct_values(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Return the record count, non-null count and exact distinct count for each group and column.

    Columns of the same type are counted together, so numbers are compared by value and never cast to strings.
    """
    dtypes = dict(df.select(*columns).dtypes)

    def count_values_for_type(dtype: str) -> DataFrame:
        unpivoted = df.unpivot(
            [by],
            [name for name in columns if dtypes[name] == dtype],
            "column_name",
            "value",
        )
        counts = unpivoted.groupBy(by, "column_name", "value").count()
        return counts.selectExpr(
            by, "column_name", "value IS NOT NULL AS filled", "count"
        )

    value_counts = reduce(
        DataFrame.union, map(count_values_for_type, sorted(set(dtypes.values())))
    )
    return value_counts.groupBy(by, "column_name").agg(
        F.sum("count").alias("records"),
        F.sum(when(col("filled"), col("count")).otherwise(0)).alias("non_null"),
        count_if("filled").alias("distinct_values"),
    )
