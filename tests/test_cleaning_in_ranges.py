"""Sorted histories are aggregated within their range partition, unless one student's records cause skew."""

import re

import pytest

from panelcast.jobs import prepare
from panelcast.operators import ordering
from panelcast.plans import cleaning, histories
from panelcast.queries.inputs import YEARS
from panelcast.schema import STUDENT, YearRange
from panelcast.sources.tables import read_table
from tests.support.records import record, write_tables
from tests.support.settings import LARGE_SCALE_SETTINGS

STUDENT_IDS = [-(2**63), *range(30), 2**63 - 2, 2**63 - 1]
LISTED_STUDENT_YEARS = [
    (3, 2020),
    (3, 2020),
    (17, 2024),
    (2**63 - 1, 2021),
    (99, 2020),
    (None, 2020),
    (4, None),
]


@pytest.fixture
def plan_of_ordering(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that builds sorted histories, checks them against unsorted cleaning, and returns the plan."""
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 40)
    monkeypatch.setattr(ordering, "MAX_RANGE_ROWS", 40)
    original_checkpoint = prepare.checkpoint_in_small_tasks
    monkeypatch.setattr(
        prepare,
        "checkpoint_in_small_tasks",
        lambda df: df.explain() or original_checkpoint(df),
    )

    def run_and_capture_plan(years, extra_records=()):
        enrolments = [
            record(student_id, year)
            for year in years
            for student_id in reversed(STUDENT_IDS)
            if (student_id + year) % 11
        ]
        transfers = [
            record(student_id, 2022, days=(10.1, 9.7, 0.1), school_name="B")
            for student_id in STUDENT_IDS[::3]
        ]
        exclusions = [
            {"student_id": student_id, "school_year": year}
            for student_id, year in LISTED_STUDENT_YEARS
        ]
        data_dir = write_tables(
            tmp_path,
            enrolments=[*enrolments, *transfers, record(None), *extra_records],
            excluded_years=exclusions,
        )
        records_df, exclusions_df = (
            read_table(spark, data_dir, name)
            for name in ("enrolments", "excluded_years")
        )
        sorted_rows = prepare.ordered_histories(
            records_df, years, exclusions_df, guide=records_df
        ).collect()
        expected_df = histories.filter_active_students(
            cleaning.clean_histories(records_df, years, exclusions_df), years
        )
        assert [row[STUDENT] for row in sorted_rows] == STUDENT_IDS
        assert sorted_rows == sorted(expected_df.collect())
        return capsys.readouterr().out

    return run_and_capture_plan


@pytest.mark.parametrize(
    ("years", "settings"),
    [
        (YEARS, {}),
        (YEARS, LARGE_SCALE_SETTINGS),
        (YearRange(2015, 2024), LARGE_SCALE_SETTINGS),
    ],
)
def test_records_and_exclusions_are_each_shuffled_once(
    plan_of_ordering, configure, years, settings
):
    configure(settings)
    assert len(re.findall(r"\bExchange ", plan_of_ordering(years))) == 2


def test_skewed_student_records_are_partially_aggregated_before_shuffle(
    plan_of_ordering,
):
    plan = plan_of_ordering(YEARS, [record(7, 2021, days=(0.25, 0.25, 0))] * 300)
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_max", plan)


def test_builds_histories_without_interpreted_lambda(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, enrolments=[record(1, 2023), record(1, 2020)])
    observed_df = cleaning.observed_histories(
        read_table(spark, data_dir, "enrolments"), YEARS
    )
    assert [entry.school_year for entry in observed_df.first().history] == [2020, 2023]
    observed_df.explain("formatted")
    assert "lambdafunction" not in capsys.readouterr().out
