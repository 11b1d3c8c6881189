"""Wide tables: one row per entity, with ``<measure>_<year>`` columns for each time-varying measure."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from panelcast.operators.panel import HISTORY, with_history

_YEAR_COLUMN_PATTERN = re.compile(r"(?P<measure>.+)_(?P<year>[0-9]{4})")


def year_column_name(measure: str, year: int) -> str:
    """Return the column name for a measure in the given year."""
    return f"{measure}_{year}"


def parse_column_year(column: str) -> int | None:
    """Return the year in which a column's value becomes known, or None if it has no year suffix."""
    match = _YEAR_COLUMN_PATTERN.fullmatch(column)
    return int(match["year"]) if match else None


def next_year_column(column: str) -> str:
    """Return the column name for the same measure in the next year. Names without a year suffix are unchanged."""
    match = _YEAR_COLUMN_PATTERN.fullmatch(column)
    return (
        year_column_name(match["measure"], int(match["year"]) + 1) if match else column
    )


def columns_as_of(columns: Iterable[str], year: int) -> list[str]:
    """Return the columns for ``year`` or earlier, plus those without a year suffix."""
    return [name for name in columns if (parse_column_year(name) or year) <= year]


def shift_year_columns(wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, taking each value from the next year's column, or null if that column does not exist."""
    dtypes = dict(wide_df.dtypes)

    def build_source_sql(name: str) -> str:
        next_col = next_year_column(name)
        return next_col if next_col in dtypes else f"CAST(NULL AS {dtypes[name]})"

    return wide_df.selectExpr(
        *(f"{build_source_sql(name)} AS {name}" for name in columns)
    )


def pivot_years(
    histories: DataFrame,
    entity: str,
    period: str,
    years: Iterable[int],
    measures: Sequence[str],
) -> DataFrame:
    """Add a column per measure and year, taken from each entity's ``history``.

    Evaluation fails unless each entity has exactly one entry per year, rather than silently choosing among duplicates.
    """
    years = list(years)
    error_msg = format_string(
        f"{entity} %s does not have exactly one row for each {period}", entity
    )
    validated = when(col(HISTORY)[period] == lit(years), col(HISTORY)).otherwise(
        raise_error(error_msg)
    )
    pivot_exprs = (
        f"get({HISTORY}, {index}).{measure} AS {year_column_name(measure, year)}"
        for measure in measures
        for index, year in enumerate(years)
    )
    return with_history(histories, validated).selectExpr("*", *pivot_exprs)
