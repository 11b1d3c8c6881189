import math
from itertools import permutations

import pytest

from panelcast.jobs import prepare
from panelcast.plans import cleaning
from panelcast.schema import DAY_COUNTS, YearRange
from tests.support.compare import collect_sorted_rows
from tests.support.records import record, table

YEARS = YearRange(2019, 2024)
TRANSFER, DEMOTED, SENIOR, OVERFULL, OVERLONG, NEVER_THERE, REGENDERED, LISTED = range(
    8
)


@pytest.fixture(scope="module")
def panel(spark):
    records = [
        record(TRANSFER, 2020, days=(90, 80, 4), school_name="A"),
        record(TRANSFER, 2020, days=(85, 70, 10), school_name="B", extract_year=2021),
        *(
            record(DEMOTED, year, grade)
            for year, grade in [(2019, 5), (2021, 3), (2022, 4)]
        ),
        *(record(SENIOR, year, grade) for year, grade in [(2019, 11), (2020, 12)]),
        *(
            record(OVERFULL, year, days=(180, 170, unexcused))
            for year, unexcused in [(2019, 10), (2020, 11)]
        ),
        *(
            record(OVERLONG, year, days=(enrolled, 170, 0))
            for year, enrolled in [(2019, 300), (2020, 301)]
        ),
        record(NEVER_THERE, 2019, days=(0, 0, 0)),
        *(
            record(REGENDERED, year, student_gender=gender)
            for year, gender in [(2019, "Male"), (2020, "Female")]
        ),
        record(REGENDERED, 2021, days=(999, 1, 1), student_gender="X"),
        *(
            record(LISTED, year, grade)
            for year, grade in [(2019, 1), (2020, 9), (2021, 3)]
        ),
    ]
    exclusions_df = spark.createDataFrame(
        [(LISTED, 2020), (LISTED, None)], "student_id bigint, school_year int"
    )
    rows = (
        cleaning.clean_panel(table(spark, records), YEARS, exclusions_df)
        .orderBy("school_year")
        .collect()
    )
    return lambda student_id, *columns: [
        tuple(row[name] for name in columns)
        for row in rows
        if row.student_id == student_id
    ]


def test_sums_enrolments_within_a_year_and_keeps_latest_school(panel):
    assert panel(TRANSFER, "school_name", *DAY_COUNTS, "attendance_rate") == [
        ("B", 175, 150, 14, 6 / 7)
    ]


def test_drops_only_the_year_with_a_grade_decrease(panel):
    assert panel(DEMOTED, "student_grade_level") == [(5,), (4,)]


def test_drops_entire_history_when_student_reaches_final_grade(panel):
    assert panel(SENIOR, "school_year") == []


@pytest.mark.parametrize("student", [OVERFULL, OVERLONG])
def test_day_count_limits_are_inclusive(panel, student):
    assert panel(student, "school_year") == [(2019,)]


def test_year_with_zero_enrolled_days_is_kept_with_null_rate(panel):
    assert panel(NEVER_THERE, "attendance_rate") == [(None,)]


def test_uses_gender_from_latest_valid_year(panel):
    assert panel(REGENDERED, "student_gender") == [("Female",), ("Female",)]


def test_manually_excluded_year_still_affects_other_rules(panel):
    assert panel(LISTED, "school_year") == [(2019,)]


def test_preserves_year_order_for_large_year_range(spark):
    enrolments = [
        record(1, year, grade)
        for year, grade in ((2024, 6), (1000, 1), (1970, 5), (2016, 4))
    ]
    panel_df = cleaning.clean_panel(table(spark, enrolments), YearRange(202, 2024))
    assert collect_sorted_rows(panel_df, "school_year", "student_grade_level") == [
        (1000, 1),
        (1970, 5),
        (2024, 6),
    ]


def test_day_totals_are_independent_of_record_order(spark):
    orderings = enumerate(permutations((60.1, 60.2, 60.3)))
    enrolments = [
        record(student_id, days=(days, 50, 0))
        for student_id, day_counts in orderings
        for days in day_counts
    ]
    panel_df = cleaning.clean_panel(table(spark, enrolments).coalesce(1), YEARS)
    assert set(collect_sorted_rows(panel_df, "total_days_enrolled")) == {
        (math.fsum((60.1, 60.2, 60.3)),)
    }


def test_quarantines_invalid_records_with_all_columns_and_first_error(spark, tmp_path):
    records_df = table(
        spark,
        [
            record(1, school_name=""),
            record(2, grade="pk", curr_grade_ord=None),
            record(3, days=(180, float("nan"), None)),
            record(4, 2091, eng_prof_code="nt", hispanic_ind="yes"),
            record(5, 2018),
        ],
    )
    release = prepare.clean(records_df, YEARS, str(tmp_path))
    rejected_df = release.read("rejected_records")
    assert rejected_df.columns == [*records_df.columns, "reason", "column_name"]
    assert collect_sorted_rows(rejected_df, "student_id", "reason", "column_name") == [
        (2, "missing_value", "curr_grade_ord"),
        (3, "missing_value", "total_days_present"),
        (4, "unreadable", "hispanic_ind"),
        (5, "year_out_of_range", "school_year"),
    ]
    assert collect_sorted_rows(release.read("panel"), "student_id") == [(1,)]
    assert [
        partition_dir.rpartition("/")[2] for partition_dir in release.locations("panel")
    ] == ["school_year=2024"]
