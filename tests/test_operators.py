from bisect import bisect_right
from functools import reduce
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from panelcast.functions.numbers import interpolate
from panelcast.operators.chains import find_connected_components
from panelcast.operators.changes import diff_tables, upsert_rows
from panelcast.operators.joins import Lookup, join_lookups, salted_join
from panelcast.operators.ordering import number_rows
from panelcast.operators.panel import (
    aggregate_histories,
    fill_gaps,
    explode_with_neighbours,
)
from panelcast.operators.percentiles import with_percentile
from panelcast.operators.wide import columns_as_of, shift_year_columns, pivot_years
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.settings import LARGE_SCALE_SETTINGS

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
half_step_floats = st.integers(0, 400).map(lambda number: number / 2)


@pytest.fixture
def skewed_rows(spark):
    """Return 9,000 rows in which a third share one hot key and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(9000).withColumn("key", key)


@pytest.fixture
def even_keys(spark):
    return (
        spark.range(9000)
        .where("id % 2 = 0 OR id = 7")
        .selectExpr("id AS key", "-id AS value")
    )


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_salted_join_matches_plain_join(skewed_rows, even_keys, as_if_huge, how):
    assert_same_rows(
        salted_join(skewed_rows, even_keys, ["key"], ["id"], how),
        skewed_rows.join(even_keys, "key", how),
    )


def test_salted_join_balances_hot_and_null_keys_across_partitions(
    skewed_rows, even_keys, as_if_huge, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    partition_counts = (
        salted_join(skewed_rows, even_keys, ["key"], ["id"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < 1.3 * 9000 / 8


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure):
    lookup = Lookup.of(
        spark.range(10).select("id", repeat(lit("x"), 1000).alias("text"))
    )
    assert 10_000 < lookup.size < 11_000
    assert lookup.is_small
    configure({"spark.panelcast.broadcastBytes": "10000"})
    assert not lookup.is_small


def test_filtering_large_lookup_can_make_it_broadcastable(spark, configure):
    configure({"spark.panelcast.broadcastBytes": "1000"})
    lookup = Lookup.of(spark.range(1000))
    assert not lookup.is_small and lookup.where(col("id") < 10).is_small


def test_join_lookups_with_mixed_sizes_matches_plain_joins(
    spark, skewed_rows, even_keys, configure
):
    configure({**LARGE_SCALE_SETTINGS, "spark.panelcast.broadcastBytes": "1000"})
    df = skewed_rows.selectExpr("*", "nullif(id % 500, 3) AS other", "id % 4 AS few")
    tables = {
        "key": even_keys,
        "few": spark.range(3).selectExpr("id AS few", "id * 10 AS of_few"),
        "other": spark.range(400).selectExpr("id AS other", "string(id) AS of_other"),
    }
    lookups = [(Lookup.of(table), [key]) for key, table in tables.items()]
    assert [lookup.is_small for lookup, _ in lookups] == [False, True, False]
    expected = reduce(
        lambda joined, key: joined.join(tables[key], key, "left"), tables, df
    )
    assert_same_rows(
        join_lookups(df, lookups, ["id"]).select(*expected.columns), expected
    )


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(1, 3), half_step_floats), min_size=1
    ),
    st.integers(1, 5),
)
def test_aggregate_histories_sums_and_keeps_last_record_for_any_partitioning(
    spark, enrolments, num_partitions
):
    records = [
        (entity, period, days, f"record {i}", i)
        for i, (entity, period, days) in enumerate(enrolments)
    ]
    expected = {}
    for entity, period, days, name, _ in records:
        _, total_days, count = expected.get((entity, period), (None, 0.0, 0))
        expected[entity, period] = (name, total_days + days, count + 1)
    df = spark.createDataFrame(
        records, "entity int, period int, days double, name string, id int"
    )
    repartitioned = df.withColumn("one", lit(1)).repartition(num_partitions)
    aggregated = aggregate_histories(
        repartitioned, "entity", "period", range(1, 4), ["days", "one"], ["id"]
    )
    actual = [
        ((entity, entry.period), (entry.last_record.name, entry.days, entry.one))
        for entity, history in collect_sorted_rows(aggregated, "entity", "history")
        for entry in history
    ]
    assert actual == sorted(expected.items())


@fast_hypothesis_settings
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 3), st.integers(1, 7)), half_step_floats, min_size=1
    )
)
def test_fill_gaps_interpolates_interior_and_extends_boundary_values(spark, observed):
    rows = [(*key, days) for key, days in observed.items()]
    panel = spark.createDataFrame(rows, "entity int, period int, days double")

    def build_entry(period, source, next_entry):
        interpolated = interpolate(
            period, (source.period, source.days), (next_entry.period, next_entry.days)
        )
        days = when(period > source.period, interpolated).otherwise(source.days)
        return struct(period.alias("period"), days.alias("days"))

    histories = aggregate_histories(
        panel, "entity", "period", range(1, 8), ["days"], []
    )
    filled = collect_sorted_rows(
        histories.select("entity", inline(fill_gaps("period", (1, 7), build_entry))),
        *panel.columns,
    )
    expected = []
    for entity in sorted({entity for entity, _ in observed}):
        periods, days = zip(
            *sorted(
                (period, days)
                for (key, period), days in observed.items()
                if key == entity
            )
        )
        expected += [
            (entity, period, pytest.approx(np.interp(period, periods, days)))
            for period in range(1, 8)
        ]
    assert filled == expected


def test_explode_with_neighbours_adds_adjacent_entries_or_null(spark):
    histories = spark.createDataFrame(
        [(1, [10, 20]), (2, [30]), (3, [])], "id int, history array<int>"
    )
    actual = collect_sorted_rows(
        explode_with_neighbours(histories), "entry", "before", "after"
    )
    assert actual == [(10, None, 20), (20, 10, None), (30, None, None)]


def create_history_df(spark, entity, *entries):
    return spark.createDataFrame(
        [(entity, entries)], "id int, history array<struct<year: int, rate: double>>"
    )


def test_pivot_years_creates_one_column_per_year(spark):
    histories = create_history_df(spark, 1, (2019, 0.5), (2020, None), (2021, 0.7))
    wide = pivot_years(histories, "id", "year", [2019, 2020, 2021], ["rate"]).drop(
        "history"
    )
    assert wide.first().asDict() == {
        "id": 1,
        "rate_2019": 0.5,
        "rate_2020": None,
        "rate_2021": 0.7,
    }


@pytest.mark.parametrize("years", [[2019, 2019], [2019, 2020, 2020], [2020]])
def test_pivot_years_error_identifies_entity_with_duplicate_or_missing_year(
    spark, years
):
    histories = create_history_df(spark, 41, *((year, 0.5) for year in years))
    with pytest.raises(
        SparkRuntimeException, match="id 41 does not have exactly one row for each year"
    ):
        pivot_years(histories, "id", "year", [2019, 2020], ["rate"]).select(
            "id"
        ).collect()


def test_columns_as_of_keeps_undated_columns_and_excludes_future_years():
    assert columns_as_of(["id", "rate_2019", "rate_prev1_2020", "rate_2021"], 2020) == [
        "id",
        "rate_2019",
        "rate_prev1_2020",
    ]


def test_shift_year_columns_uses_next_year_value_or_null(spark):
    wide = spark.createDataFrame(
        [(1, 10, 20, 30)], "id int, x_2019 int, x_2020 int, x_2021 int"
    )
    assert tuple(shift_year_columns(wide, wide.columns).first()) == (1, 20, 30, None)


def test_number_rows_continues_across_partitions_and_restarts_per_group(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    ordered = (
        spark.range(1000)
        .selectExpr("id >= 700 AS late", "id")
        .repartition(5)
        .orderBy("late", "id")
    )
    numbered = number_rows(
        ordered, spark_partition_id(), "number", start=0, within=["late"]
    )
    assert collect_sorted_rows(numbered, "id", "number") == [
        (i, i % 700) for i in range(1000)
    ]


def test_upsert_rows_overwrites_existing_value_with_null(spark):
    existing = spark.createDataFrame([(1, 0.5), (2, 0.6)], "id int, value double")
    updates = spark.createDataFrame([(2, None), (3, 0.7)], "id int, value double")
    assert collect_sorted_rows(
        upsert_rows(existing, updates, ["id"]), "id", "value"
    ) == [(1, 0.5), (2, None), (3, 0.7)]


def test_diff_tables_uses_null_safe_equality(spark):
    old = spark.createDataFrame(
        [(1, None), (2, None), (3, "gone")], "id int, value string"
    )
    new = spark.createDataFrame([(1, None), (2, ""), (4, None)], "id int, value string")
    actual = collect_sorted_rows(
        diff_tables(old, new, ["id"]), "id", "change_kind", "value"
    )
    assert actual == [(2, "changed", ""), (3, "removed", "gone"), (4, "added", None)]


def test_connected_components_match_reference_on_long_chains_and_cycles(spark):
    rng = Random(3)
    edges = {node: node + 1 for node in range(150)} | {150: 144}
    edges |= {node: node - 1 for node in range(201, 240)} | {200: 200}
    edges |= {node: rng.randrange(300, 400) for node in range(300, 400)} | {500: 500}
    component_by_node = {node: {node} for node in edges}
    for node, next_node in edges.items():
        merged = component_by_node[node] | component_by_node[next_node]
        component_by_node.update(dict.fromkeys(merged, merged))
    components = find_connected_components(
        spark.createDataFrame(list(edges.items()), "node int, next int")
    )
    expected = [
        (node, min(component), len(component))
        for node, component in sorted(component_by_node.items())
    ]
    assert collect_sorted_rows(components, "node", "group", "group_size") == expected


def test_percentiles_approximate_exact_ranks_with_ties_and_single_row_groups(spark):
    rng = Random(5)
    values = {
        "spread": [rng.random() for _ in range(20_000)],
        "tied": [0.1] * 900 + [0.2] * 100,
        "lone": [0.5],
    }
    rows = [(name, value) for name, group in values.items() for value in group]
    df = spark.createDataFrame(rows, "name string, value double")
    sorted_values = {name: sorted(group) for name, group in values.items()}
    for row in with_percentile(df, ["name"], "value", ["value"]).collect():
        assert row.peers == len(values[row.name])
        assert row.percentile == pytest.approx(
            bisect_right(sorted_values[row.name], row.value) / row.peers, abs=0.006
        )
