"""Check queries against hand-computed results on small synthetic datasets. Each covers a tie, null or boundary case."""

from collections import Counter
from math import inf, nan
from statistics import stdev

import pytest

from panelcast.queries import (
    baselines,
    cleaning,
    features,
    files,
    histories,
    merging,
    reports,
)
from tests.support.compare import collect_sorted_rows
from tests.support.records import record, write_tables
from tests.support.workbooks import to_workbook_rows

NO_DAYS = None


def make_enrolment(
    student, year, present, grade=3, school=(1, 10), **overrides
) -> dict:
    """Build a record with 100 days enrolled, so ``present`` is the rate in percent. ``NO_DAYS`` gives a null rate."""
    days = (0, 0, 0) if present is NO_DAYS else (100, present, 0)
    return record(
        student,
        year,
        grade,
        days,
        district_code=school[0],
        location_id=school[1],
        **overrides,
    )


def make_six_year_history(student, present=90, **overrides) -> list[dict]:
    return [
        make_enrolment(student, year, present, **overrides)
        for year in range(2019, 2025)
    ]


def make_new_layout_record(student, grade=3, year=2024, **overrides) -> dict:
    """Build a record in the new extract layout."""
    codes = {
        "student_gender": "F",
        "ethnic_code": "Asian",
        "hispanic_ind": 0,
        "economic_code": 0,
        "special_ed_code": 0,
    }
    return record(student, year, grade, **(codes | overrides))


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that runs a query on the given tables, filters by ``where`` and collects ``columns``, sorted."""

    def run_query(query, columns: str, enrolments=(), where="true", **tables):
        result_df = query(
            spark, write_tables(tmp_path, enrolments=enrolments, **tables)
        )
        return collect_sorted_rows(result_df.where(where), *columns.split())

    return run_query


def test_year_range_ignores_unrecognised_files(ask):
    names = [
        "a/2019_attendance_data.xlsx",
        "a/2022_attendance_data.xlsx",
        "a/2030_Attendance_data.xlsx",
        "notes.txt",
    ]
    columns = "folder first_year last_year workbook_files stray_files missing_years"
    actual = ask(
        files.discover_year_range,
        columns,
        workbooks=to_workbook_rows(dict.fromkeys(names, b"")),
    )
    assert actual == [("", None, None, 0, 1, ""), ("a", 2019, 2022, 2, 1, "2020,2021")]


def test_harmonise_maps_only_exact_new_layout_codes(ask):
    old = [record(1, 2023, "PK", (nan, 1, 0), student_gender="M")]
    new = [
        make_new_layout_record(2, "PK", economic_code=1),
        make_new_layout_record(3, "pk", economic_code=9, student_gender=None),
    ]
    columns = "student_id student_grade_level student_gender economic_code total_days_enrolled"
    actual = ask(
        merging.harmonise_extracts, columns, extracts_old=old, extracts_new=new
    )
    assert actual == [
        (1, "PK", "M", "N", None),
        (2, "-1", "Female", "F", 180),
        (3, "pk", None, "9", 180),
    ]


def test_unknown_codes_include_zero_padded_and_out_of_range_grades(ask):
    old = [
        record(1, 2023, grade) for grade in ("12", "03", "13", None, "-2", "03", "-3")
    ]
    actual = ask(
        merging.unknown_codes, "code_value records first_record_id", extracts_old=old
    )
    assert actual == [("-3", 1, 7), ("03", 2, 2), ("13", 1, 3)]


def test_profile_counts_empty_strings_but_not_nan(ask):
    old = [
        record(1, 2023, days=(nan, 1, 0), school_name=name)
        for name in ("", "A", "A", "a", None)
    ]
    where = "column_name IN ('school_name', 'total_days_enrolled')"
    actual = ask(
        merging.profile_extracts,
        "records non_null distinct_values",
        where=where,
        extracts_old=old,
    )
    assert actual == [(5, 0, 0), (5, 4, 3)]


def test_reconciliation_counts_excluded_duplicates_as_duplicates_and_repeated_exclusions_once(
    ask,
):
    new = [
        make_new_layout_record(1),
        make_new_layout_record(1),
        make_new_layout_record(2),
        make_new_layout_record(3, days=(inf, 0, 0), district_code=None),
    ]
    tables = {
        "extracts_new": new + [make_new_layout_record(1, year=2025)] * 2,
        "excluded_records": [{"record_id": 3}] * 2,
    }
    tables["excluded_records"] += [{"record_id": 2}, {"record_id": 5}]
    columns = "extract_year district_code records_in duplicates_dropped hand_excluded records_out enrolled_out"
    expected = [
        (2024, None, 1, 0, 0, 1, 0),
        (2024, 1, 3, 1, 1, 1, 180),
        (2025, 1, 2, 0, 0, 2, 360),
    ]
    assert ask(merging.reconcile_merge, columns, **tables) == expected


def test_grade_progression_uses_first_prior_record_even_with_null_grade(ask):
    old = [
        record(1, 2023, None),
        record(1, 2023, 4),
        record(2, 2023, "KF"),
        record(None, 2023, 4),
    ]
    new = [
        make_new_layout_record(1, 5),
        make_new_layout_record(1, "PK"),
        make_new_layout_record(2, 1),
        make_new_layout_record(2, "X"),
        make_new_layout_record(None, 5),
    ]
    actual = ask(
        merging.check_grade_progression,
        "record_id expected_grade follows",
        extracts_old=old,
        extracts_new=new,
    )
    assert actual == [
        (1, None, False),
        (2, None, True),
        (3, 1, True),
        (4, 1, False),
        (5, None, False),
    ]


def test_overlaps_require_over_300_days_at_different_schools(ask):
    cases = [
        (1, 150, 10),
        (1, 150, 11),
        (2, 180, 10),
        (2, 180, 10),
        (3, 151, 10),
        (3, 20, 10),
        (3, 150, 11),
    ]
    enrolments = [
        record(student, days=(days, 0, 0), location_id=school)
        for student, days, school in cases
    ]
    columns = "student_id records schools across_districts days_on_rolls"
    assert ask(cleaning.overlapping_enrolments, columns, enrolments) == [
        (3, 3, 2, False, 301)
    ]


def test_late_records_aggregate_by_school_year_with_attributes_from_max_record_id(ask):
    enrolments = [
        make_enrolment(1, 2021, 90, 5, record_id=9),
        *[make_enrolment(1, 2021, 80, 4, extract_year=2022)] * 2,
    ]
    columns = "school_year student_grade_level total_days_present records"
    assert ask(cleaning.collapse_student_years, columns, enrolments) == [
        (2021, 5, 250, 3)
    ]


OUTLIERS = {
    "enrolments": [
        record(1, 2019, 5, (300, 299, 1)),
        record(1, 2021, 3, (301, 300, 2)),
        record(1, 2022, 4),
        record(2, 2021, 11),
        record(2, 2022, 12),
    ],
    "excluded_years": [{"student_id": 2, "school_year": 2022}] * 2
    + [{"student_id": 1, "school_year": None}],
}


def test_outlier_flags_are_independent_and_boundary_values_pass(ask):
    columns = (
        "student_id school_year ever_grade_12 bad_sum over_300 demoted hand_listed kept"
    )
    assert ask(cleaning.flag_outliers, columns, **OUTLIERS) == [
        (1, 2019, False, False, False, False, False, True),
        (1, 2021, False, True, True, True, False, False),
        (1, 2022, False, False, False, False, False, True),
        (2, 2021, True, False, False, False, False, False),
        (2, 2022, True, False, False, False, True, False),
    ]


def test_year_with_multiple_flags_counts_under_each_rule_and_once_in_several_rules(ask):
    columns = "school_year student_years ever_grade_12 bad_sum hand_listed several_rules kept_share"
    expected = [
        (2019, 1, 0, 0, 0, 0, 1),
        (2021, 2, 1, 1, 0, 1, 0),
        (2022, 2, 1, 0, 1, 1, 0.5),
    ]
    assert ask(cleaning.cleaning_losses, columns, **OUTLIERS) == expected


def test_final_gender_uses_latest_valid_year_not_mode(ask):
    genders = {2019: "Male", 2020: "Male", 2021: "Male ", 2022: "Female"}
    enrolments = [
        make_enrolment(1, year, 90, student_gender=gender)
        for year, gender in genders.items()
    ]
    enrolments += [
        make_enrolment(1, 2023, 101, student_gender="X"),
        make_enrolment(2, 2020, 90),
        make_enrolment(2, 2021, 101, student_gender="Male"),
    ]
    columns = "student_id genders final_gender final_year years_changed"
    assert ask(cleaning.gender_conflicts, columns, enrolments) == [
        (1, 3, "Female", 2022, 3)
    ]


def test_snapshot_keeps_nulls_in_first_values_and_ignores_them_in_last_values(ask):
    later_record = record(1, 2022, None, school_name="", location_id=None)
    enrolments = [later_record, record(1, 2020, "KF", district_code=None), record(None)]
    columns = "records first_extract_year first_district_code student_grade_level location_id school_name"
    assert ask(cleaning.student_snapshot, columns, enrolments) == [
        (2, 2020, None, "KF", 10, "")
    ]


def test_school_directory_uses_latest_non_null_name_and_breaks_ties_by_code_point(ask):
    names = [(2019, "Old")] * 3 + [(2020, "alder"), (2020, "Birch"), (2021, None)]
    enrolments = [
        record(year % 2 or None, year, school_name=name) for year, name in names
    ]
    columns = "school_name spellings first_extract_year last_extract_year students"
    actual = ask(
        cleaning.school_directory, columns, [*enrolments, record(5, location_id=None)]
    )
    assert actual == [("Birch", 3, 2019, 2021, 1)]


def test_history_gaps_distinguish_dropped_from_missing_years(ask):
    enrolments = [
        make_enrolment(1, 2020, 90),
        make_enrolment(1, 2021, 101),
        make_enrolment(1, 2023, 90),
        *make_six_year_history(2),
        make_enrolment(3, 2020, 101),
    ]
    expected = [
        (1, 2019, 2019, "leading", 0),
        (1, 2021, 2022, "inner", 1),
        (1, 2024, 2024, "trailing", 0),
    ]
    assert (
        ask(
            histories.history_gaps,
            "student_id gap_start gap_end gap_kind years_dropped",
            enrolments,
        )
        == expected
    )


def test_grade_imputation_methods_agree_only_one_year_after_source_year(ask):
    enrolments = [
        make_enrolment(1, year, 90, year - 2021) for year in range(2021, 2025)
    ]
    enrolments += [
        make_enrolment(2, year, 90, year - 2011) for year in range(2019, 2023)
    ]
    actual = ask(
        histories.impute_grades_by_distance,
        "school_year source_year step_grade distance_grade",
        enrolments,
    )
    assert actual == [
        (2019, 2021, 1, -2),
        (2020, 2021, 1, -1),
        (2023, 2022, 12, 12),
        (2024, 2022, 12, 13),
    ]


def test_held_out_years_are_interpolated_and_rounded_half_to_even(ask):
    enrolments = [
        make_enrolment(1, year, present)
        for year, present in {2019: 80, 2020: 90, 2021: 85, 2024: 70}.items()
    ]
    actual = ask(
        histories.imputation_error,
        "school_year gap_kind cases mae",
        enrolments + make_six_year_history(2)[:3],
    )
    # 2020 interpolates to 82.5, which rounds to 82; 2021 interpolates to a quarter of the way from 90 to 70.
    expected = (
        (2019, "leading", 1, 0.1),
        (2020, "inner", 1, 0.08),
        (2021, "inner", 1, 0),
        (2024, "trailing", 1, 0.15),
    )
    assert actual == approx_rows(*expected)


def test_wide_profile_reports_nulls_for_years_before_enrolment(ask):
    enrolments = make_six_year_history(1, school_name="") + [
        make_enrolment(2, year, 90, year - 2022) for year in range(2021, 2025)
    ]
    actual = ask(
        histories.profile_training_wide,
        "column_name data_type row_count non_null",
        enrolments,
    )
    assert Counter(row[2:] for row in actual) == {(2, 2): 37, (2, 1): 10}
    assert {
        ("is_imputed_2019", "int", 2, 2),
        ("attendance_rate_2020", "double", 2, 1),
    } < set(actual)


def test_coverage_counts_students_whose_last_year_was_dropped(ask):
    dropped = [make_enrolment(student, 2024, 101, school=(2, 10)) for student in (1, 2)]
    enrolments = [
        *make_six_year_history(1)[:5],
        *dropped,
        make_enrolment(2, 2023, 90),
        make_enrolment(3, 2024, 90),
        make_enrolment(4, 2024, 90, 12),
    ]
    columns = "district_code students modelled blended uncovered uncovered_grade_12"
    actual = ask(
        histories.forecast_coverage, columns, enrolments + make_six_year_history(5)[:5]
    )
    assert actual == [(1, 2, 0, 1, 1, 1), (2, 2, 1, 0, 1, 0)]


def test_categories_are_indexed_by_code_point_with_empty_string_first(ask):
    names = ["a", "B", "", "😀", "～", "a"]
    enrolments = [
        row
        for student, name in enumerate(names)
        for row in make_six_year_history(student, NO_DAYS, school_name=name)
    ]
    actual = ask(
        features.category_dictionary,
        "code category students",
        enrolments,
        "column_name = 'school_name'",
    )
    assert actual == [(0, "", 1), (1, "B", 1), (2, "a", 2), (3, "～", 1), (4, "😀", 1)]


@pytest.mark.parametrize("own", [50, -1e18])
def test_mean_encoding_falls_back_to_wider_groups_and_excludes_own_label_even_if_extreme(
    ask, own
):
    students = {
        1: (own, (1, 10)),
        2: (80, (1, 10)),
        3: (90, (1, 11)),
        4: (NO_DAYS, (1, 10)),
        5: (70, (2, 10)),
    }
    enrolments = [
        row
        for student, (present, school) in students.items()
        for row in make_six_year_history(student, present, school=school)
    ]
    columns = "student_id district_peers district_value school_peers school_value"
    actual = ask(
        features.school_mean_encoding, columns, enrolments, "student_id IN (1, 3, 5)"
    )
    district_mean = (own + 80) / 200
    global_mean = (own + 170) / 300
    assert actual == approx_rows(
        (1, 2, 0.85, 1, 0.8),
        (3, 2, district_mean, 0, district_mean),
        (5, 0, global_mean, 0, global_mean),
    )


def test_drift_compares_consecutive_years_and_requires_two_values_for_stddev(ask):
    enrolments = [
        *make_six_year_history(1, 80),
        *make_six_year_history(2)[:4],
        make_enrolment(2, 2023, NO_DAYS),
        make_enrolment(2, 2024, 60),
    ]
    columns = "training_values training_mean training_stddev scoring_values scoring_mean scoring_stddev"
    actual = ask(
        features.feature_drift,
        columns,
        enrolments,
        "column_name = 'attendance_rate_2023'",
    )
    assert actual == approx_rows((1, 0.8, None, 2, 0.7, stdev([0.8, 0.6])))


def test_point_in_time_examples_use_only_prior_years_and_calendar_year_lags(ask):
    enrolments = [
        make_enrolment(1, 2019, 90, 1),
        make_enrolment(1, 2020, 80, 2),
        make_enrolment(1, 2021, NO_DAYS, 3),
        make_enrolment(1, 2024, 70, 6),
    ]
    enrolments += [
        make_enrolment(2, 2021, 60),
        make_enrolment(2, 2023, 50),
        make_enrolment(3, 2022, 90),
    ]
    columns = (
        "student_id target_year label years_before mean_before student_grade_level"
    )
    assert ask(
        features.point_in_time_examples,
        f"{columns} rate_prev1 rate_prev2 delta_prev",
        enrolments,
    ) == approx_rows(
        (1, 2020, 0.8, 1, 0.9, 1, 0.9, None, None),
        (1, 2021, None, 2, 0.85, 2, 0.8, 0.9, -0.1),
        (1, 2024, 0.7, 3, 0.85, 3, None, None, None),
        (1, 2025, None, 4, 0.8, 6, 0.7, None, None),
        (2, 2023, 0.5, 1, 0.6, 3, None, 0.6, None),
    )


SHORT_HISTORIES = [
    make_enrolment(1, 2023, 90, 2),
    make_enrolment(1, 2024, 60, school=(2, 10)),
    make_enrolment(2, 2024, NO_DAYS, 4, (3, 30)),
]


def test_location_peer_groups_span_districts_and_exclude_long_histories(ask):
    columns = "group_level group_key student_years mean_rate"
    actual = ask(
        baselines.peer_group_means,
        columns,
        SHORT_HISTORIES + make_six_year_history(3, 10),
        "group_level != 'grade'",
    )
    district_rows = (
        ("district", 1, 1, 0.9),
        ("district", 2, 1, 0.6),
        ("district", 3, 1, None),
    )
    assert actual == approx_rows(
        *district_rows, ("location", 10, 2, 0.75), ("location", 30, 1, None)
    )


def test_baseline_prefers_blend_even_if_null_and_otherwise_carries_latest_rate_forward(
    ask,
):
    enrolments = [
        *SHORT_HISTORIES,
        *make_six_year_history(3, 10)[:3],
        make_enrolment(3, 2022, 20),
        make_enrolment(3, 2023, NO_DAYS),
        make_enrolment(4, 2020, 9),
    ]
    actual = ask(
        baselines.baseline_forecast, "student_id source prediction", enrolments
    )
    assert actual == approx_rows(
        (1, "blend", (0.75 + 0.9 + 0.75 + 0.6) / 4),
        (2, "blend", None),
        (3, "carried", 0.2),
    )


def test_backtest_blend_uses_earliest_school_and_latest_grade_from_prior_years_only(
    ask,
):
    enrolments = [
        make_enrolment(1, 2019, 90, 1),
        make_enrolment(1, 2021, 70, 3, (2, 20)),
        make_enrolment(1, 2022, NO_DAYS, 4),
        make_enrolment(1, 2023, 100, 5),
    ]
    enrolments += [make_enrolment(2, 2020, 50, 3, (3, 10)), make_enrolment(3, 2023, 10)]
    blend = (0.8 + 0.9 + 0.7 + 0.6) / 4
    actual = ask(
        baselines.baseline_backtest, "target_year method students mae", enrolments
    )
    assert actual == approx_rows(
        (2023, "blend", 1, 1 - blend),
        (2023, "last_rate", 1, 0.3),
        (2023, "own_mean", 1, 0.2),
    )


def test_ten_lowest_forecasts_break_ties_by_id_and_exclude_departed_students(ask):
    enrolments = [
        row
        for student in range(12, 0, -1)
        for row in make_six_year_history(student, 50 if student == 12 else 80)
    ]
    actual = ask(
        baselines.lowest_forecasts_per_school,
        "place student_id",
        enrolments + make_six_year_history(13, 5)[:5],
    )
    assert actual == list(enumerate([12, *range(1, 10)], start=1))


def test_rollup_computes_mean_and_pooled_rates_separately(ask):
    enrolments = [
        record(1, days=(200, 100, 50)),
        record(2, days=(50, 50, 0)),
        make_enrolment(3, 2024, NO_DAYS, school=(2, 10)),
    ]
    columns = "group_level district_code students mean_rate pooled_rate unexcused_share"
    actual = ask(
        reports.attendance_rollup,
        columns,
        enrolments,
        "group_level IN ('all', 'school')",
    )
    rates = (0.75, 0.6, 0.2)
    assert actual == approx_rows(
        ("all", None, 3, *rates),
        ("school", 1, 2, *rates),
        ("school", 2, 1, None, None, None),
    )


def test_subgroups_use_row_level_grade_band(ask):
    enrolments = [
        make_enrolment(1, 2024, 90, 5),
        make_enrolment(2, 2024, 70, 6, economic_code="R"),
        make_enrolment(3, 2024, NO_DAYS, 9),
    ]
    where = "dimension = 'econ_x_grade_band'"
    actual = ask(
        reports.subgroup_attendance,
        "subgroup students mean_rate district_rate",
        enrolments,
        where,
    )
    assert actual == approx_rows(
        ("F_Middle", 1, 0.7, 0.8), ("N_Elem", 1, 0.9, 0.8), ("N_High", 1, None, 0.8)
    )


def test_trends_compare_consecutive_years_and_do_not_count_equal_rates_as_worse(ask):
    enrolments = [
        make_enrolment(1, 2020, 90),
        make_enrolment(1, 2021, 90),
        make_enrolment(1, 2023, 10),
        make_enrolment(3, 2021, 30),
    ]
    enrolments += [
        make_enrolment(2, 2020, 70, school=(1, 11)),
        make_enrolment(2, 2021, 60),
    ]
    columns = "school_year students mean_rate previous_mean_rate matched_students matched_previous_rate students_worse"
    assert ask(
        reports.school_trends, columns, enrolments, "location_id = 10"
    ) == approx_rows(
        (2020, 1, 0.9, None, 0, None, 0),
        (2021, 3, 0.6, 0.9, 2, 0.8, 1),
        (2023, 1, 0.1, None, 0, None, 0),
    )


def test_feeder_groups_break_ties_by_lowest_school_id_and_require_consecutive_years(
    ask,
):
    transfers = [(5, 4, 2021), (5, 3, 2021), (3, 2, 2021), (2, 3, 2021), (1, 2, 2022)]
    enrolments = [
        make_enrolment(student, year, 90, school=(1, school))
        for student, (source, target, transfer_year) in enumerate(transfers)
        for year, school in ((2020, source), (transfer_year, target))
    ]
    actual = ask(
        reports.school_feeder_groups,
        "location_id next_location_id group_location_id group_size",
        enrolments,
    )
    assert actual == [
        (1, None, 1, 1),
        (2, 3, 2, 3),
        (3, 2, 2, 3),
        (4, None, 4, 1),
        (5, 3, 2, 3),
    ]


def test_school_effects_use_exactly_ten_iterations(ask):
    enrolments = [
        make_enrolment(1, 2020, 90),
        make_enrolment(2, 2020, 80),
        make_enrolment(2, 2021, 80, school=(1, 11)),
    ]
    enrolments += [
        make_enrolment(3, 2021, 70, school=(1, 11)),
        make_enrolment(4, 2021, NO_DAYS),
    ]
    enrolments += [
        make_enrolment(5, 2020, 90),
        make_enrolment(5, 2021, 70, school=(1, 11)),
    ]
    # The mean is 0.8 and the school effects are e and -e. The transfer students imply e = 0.05,
    # and each iteration reduces the remaining error by two thirds.
    effect = 0.05 * (1 - 3**-10)
    actual = ask(
        reports.school_adjusted_rates,
        "location_id student_years adjusted_rate",
        enrolments,
    )
    assert actual == [
        pytest.approx(row, rel=1e-9)
        for row in ((10, 3, 0.8 + effect), (11, 3, 0.8 - effect))
    ]
