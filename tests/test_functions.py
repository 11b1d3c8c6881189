from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from panelcast.functions.codes import (
    ascii_lower,
    code_to_number,
    recode,
    parse_start_year,
)
from panelcast.functions.crosses import econ_x_grade_band, grade_x_gender
from panelcast.functions.numbers import (
    finite_or_null,
    mean_of_non_null,
    ratio,
    utc_date,
    round_days,
)


def assert_expression_results(spark, schema, expression, expected: dict):
    """Check ``expression`` against ``expected``, which maps each input (a scalar or tuple) to its expected output."""
    rows = [value if isinstance(value, tuple) else (value,) for value in expected]
    results = [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]
    assert dict(zip(expected, results)) == expected


def test_code_to_number_parses_only_letter_codes_and_integers(spark):
    valid_cases = {
        "PK": -1,
        "3": 3,
        "03": 3,
        "3.0": 3,
        "-1.0": -1,
        "999999999": 999_999_999,
    }
    invalid_cases = dict.fromkeys(
        ["pk", " 3", "3\n", "3.5", "3.00", "+3", "３", "1000000000", "-", ":", "", None]
    )
    assert_expression_results(
        spark,
        "code string",
        code_to_number(col("code"), {"PK": -1}),
        valid_cases | invalid_cases,
    )


def test_parse_start_year_extracts_four_digits_before_first_hyphen(spark):
    valid_cases = dict.fromkeys(["2021-2022", "2021-22", "2021", "2021-"], 2021)
    invalid_cases = dict.fromkeys(
        ["SY21/22", "21-22", " 2021-2022", "2021–2022", "20210", "", None]
    )
    assert_expression_results(
        spark, "year string", parse_start_year(col("year")), valid_cases | invalid_cases
    )
    assert_expression_results(
        spark,
        "year string",
        parse_start_year(col("year"), usual=[21, 2021, 20210]),
        valid_cases | invalid_cases,
    )


def test_recode_passes_unmapped_values_through_as_strings(spark):
    assert_expression_results(
        spark,
        "flag int",
        recode(col("flag"), {"0": "N", "1": "Y"}),
        {0: "N", 1: "Y", 9: "9", None: None},
    )


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert_expression_results(
        spark,
        "text string",
        ascii_lower(col("text")),
        {"Student_ID": "student_id", "İÉ": "İÉ"},
    )


def test_round_days_rounds_half_to_even(spark):
    assert_expression_results(
        spark,
        "days double",
        round_days(col("days")),
        {172.5: 172.0, 173.5: 174.0, 163.4: 163.0, None: None},
    )


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    non_finite_cases = dict.fromkeys([float("nan"), float("inf"), float("-inf"), None])
    assert_expression_results(
        spark,
        "days double",
        finite_or_null(col("days")),
        {-1.0: -1.0, 1e308: 1e308} | non_finite_cases,
    )


def test_ratio_is_null_for_zero_denominator_and_is_not_clipped(spark):
    assert_expression_results(
        spark,
        "part double, whole double",
        ratio("part", "whole"),
        {(0.0, 0.0): None, (3.0, 2.0): 1.5},
    )


def test_mean_of_non_null_skips_nulls(spark):
    expected = {(1.0, 2.0): 1.5, (None, 2.0): 2.0, (None, None): None}
    assert_expression_results(
        spark, "a double, b double", mean_of_non_null(col("a"), col("b")), expected
    )


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    late_evening = datetime(2025, 7, 1, 23, 30, tzinfo=UTC)
    assert_expression_results(
        spark,
        "moment timestamp",
        utc_date(col("moment")),
        {late_evening: date(2025, 7, 1)},
    )


def test_grade_x_gender_uses_placeholders_for_nulls(spark):
    expected = {
        (6, "Female"): "6_Female",
        (-1, "Male"): "-1_Male",
        (9, None): "9_nan",
        (None, "Male"): "<NA>_Male",
    }
    assert_expression_results(
        spark,
        "grade int, gender string",
        grade_x_gender(col("grade"), col("gender")),
        expected,
    )


def test_econ_x_grade_band_uses_three_grade_bands(spark):
    expected = {
        (0, 5): "N_Elem",
        (1, 6): "F_Middle",
        (1, 8): "F_Middle",
        (2, 9): "N_High",
        (None, None): "N_Elem",
    }
    assert_expression_results(
        spark,
        "support int, grade int",
        econ_x_grade_band(col("support"), col("grade")),
        expected,
    )
