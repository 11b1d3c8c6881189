"""Test that key sets too large to broadcast still filter out most unmatched rows before a shuffle."""

import pytest

from panelcast.jobs import correct
from panelcast.operators.joins import Lookup
from panelcast.schema import YearRange
from tests.support.compare import collect_sorted_rows
from tests.support.records import make_change, record, table


@pytest.mark.parametrize("row_id", ["key", "id"])
def test_prefilter_keeps_all_matches_with_few_false_positives(spark, configure, row_id):
    configure({"spark.panelcast.broadcastBytes": "10000"})
    lookup = Lookup.of(spark.range(-10_000, 10_000, 20).selectExpr("id AS key"))
    df = spark.range(-10_000, 10_000).selectExpr("id", "int(nullif(id, 1)) AS key")
    assert not lookup.is_small and lookup.as_screen()(df).count() < 2000
    assert collect_sorted_rows(
        lookup.as_filter([row_id])(df), "key"
    ) == collect_sorted_rows(lookup.table, "key")


def test_prefiltered_refresh_updates_exactly_the_corrected_students(
    spark, configure, tmp_path
):
    configure({"spark.panelcast.broadcastBytes": "128"})
    correct.store_panel(
        table(spark, map(record, range(1, 201))), YearRange(2019, 2024), str(tmp_path)
    )
    student_ids = range(1, 201, 5)
    changes = table(
        spark,
        [make_change(i, 0, i, record(i, grade=4)) for i in student_ids],
        "resubmissions",
    )
    actual = correct.refresh_panel(changes, str(tmp_path)).read("panel_changes")
    expected = [(i, "changed", 180) for i in student_ids]
    assert (
        collect_sorted_rows(actual, "student_id", "change_kind", "total_days_enrolled")
        == expected
    )
