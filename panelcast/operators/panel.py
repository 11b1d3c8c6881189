"""Aggregation and gap filling for panel data: tables with one row per entity and period.

During processing, a panel is stored as one row per entity, with a ``history`` array holding one entry per period in
chronological order. The array size is bounded by the number of periods, regardless of the entity's record count, and
rules that scan it need no sort, window or additional shuffle.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    lag,
    lit,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
)

from panelcast.functions.numbers import split_for_exact_sum

HISTORY = "history"
# The entry field that holds the period's last record. It stays a struct and is flattened only at the end.
LAST_RECORD = "last_record"

# Maximum periods per aggregation. This bounds the plan size and the per-record cost for any range of periods.
_SLOTS = 8
# Splitting values in two at this unit gives exact sums for up to four million values >= 1 with totals below 2**33.
_SUM_UNITS = (2**-20,)


def aggregate_histories(
    records: DataFrame,
    entity: str,
    period: str,
    periods: Collection[int],
    sum_cols: Sequence[str],
    order_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Build each entity's ``history``: per observed period, ``sum_cols`` totals and ``last_record`` by ``order_cols``.

    All records must fall within ``periods``, which must be consecutive. The sums are independent of record order.
    Grouping by entity alone, with one slot per period, allows partial aggregation before the shuffle, so even an
    entity with a third of all records shuffles one row per task. If there are more periods than slots, they are
    aggregated in chunks, and a second shuffle merges each entity's few chunks.

    ``within`` lists columns to keep that are determined by the entity. Records partitioned by them are not shuffled.
    """
    keys = (entity, *within)
    attribute_cols = [
        name for name in records.columns if name not in (*keys, *sum_cols, *order_cols)
    ]
    parts = {
        name: {
            f"{name}_{n}": part
            for n, part in enumerate(split_for_exact_sum(name, _SUM_UNITS))
        }
        for name in sum_cols
    }
    slotted = records.selectExpr(
        *keys,
        f"({period} - {min(periods)}) DIV {_SLOTS} AS stretch",
        f"({period} - {min(periods)}) % {_SLOTS} AS slot",
        f"struct({', '.join([*order_cols, *attribute_cols])}) AS {LAST_RECORD}",
        *(
            f"{part} AS {alias}"
            for name in sum_cols
            for alias, part in parts[name].items()
        ),
    )

    def build_slot_sql(slot: int) -> str:
        slot_filter = f"FILTER (WHERE slot = {slot})"
        last_record = f"max({LAST_RECORD}) {slot_filter}"
        totals = (
            f"{' + '.join(f'sum({alias}) {slot_filter}' for alias in parts[name])} AS {name}"
            for name in sum_cols
        )
        entry = f"struct(({last_record}).{period} AS {period}, {last_record} AS {LAST_RECORD}, {', '.join(totals)})"
        return f"IF({last_record} IS NULL, array(), array({entry}))"

    # Filtering out empty slots with a higher-order function would disable codegen for all these expressions.
    entries = expr(
        f"concat({', '.join(map(build_slot_sql, range(min(len(periods), _SLOTS))))}) AS {HISTORY}"
    )
    if len(periods) <= _SLOTS:
        return slotted.groupBy(*keys).agg(entries)
    chunks = slotted.groupBy(*keys, "stretch").agg(entries)
    return chunks.groupBy(*keys).agg(
        sort_array(flatten(collect_list(HISTORY))).alias(HISTORY)
    )


def with_history(histories: DataFrame, history: Column) -> DataFrame:
    """Replace the ``history`` column with an expression that is evaluated once per row.

    The expression is wrapped in a generator, because Spark would inline a plain projection into each downstream filter.
    """
    other_cols = (name for name in histories.columns if name != HISTORY)
    return histories.select(*other_cols, explode(array(history)).alias(HISTORY))


def explode_with_neighbours(histories: DataFrame) -> DataFrame:
    """Explode histories to one row per ``entry``, with the adjacent entries (or null) as ``before`` and ``after``."""
    index = col("index")
    return histories.select(
        "*", posexplode(HISTORY).alias("index", "entry")
    ).withColumns({"before": get(HISTORY, index - 1), "after": get(HISTORY, index + 1)})


def fill_gaps(
    period: str,
    span: tuple[int, int],
    make_entry: Callable[[Column, Column, Column], Column],
) -> Column:
    """Return a history with an entry for every period in ``span``, which must cover the existing ``history``.

    ``make_entry`` receives a period, its source entry and the entry after that source, if any. The source is the
    period's own entry, falling back to the nearest earlier one, then the nearest later one. Each entry generates the
    periods up to the next entry, which avoids joining a calendar table.
    """
    first, last = span

    def expand_entry(source: Column, index: Column) -> Column:
        next_entry = get(HISTORY, index + 1)
        start = when(index == 0, first).otherwise(source[period])
        periods = sequence(start, coalesce(next_entry[period] - 1, lit(last)))
        return transform(
            periods, lambda target_period: make_entry(target_period, source, next_entry)
        )

    return flatten(transform(HISTORY, expand_entry))


def cumulative_window(entity: str, period: str) -> WindowSpec:
    """Return a window over an entity's rows from its first period through the current one."""
    return Window.partitionBy(entity).orderBy(period)


def lag_one_period(column: str, window: WindowSpec, period: str) -> Column:
    """Return the value from exactly one period earlier, or null if that period is missing."""
    return when(lag(period).over(window) == col(period) - 1, lag(column).over(window))
