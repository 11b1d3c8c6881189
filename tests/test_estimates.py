"""Check that approximate reports match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from panelcast.queries import reports
from panelcast.queries.cleaning_sql import CLEAN_PANEL
from tests.support.compare import run_sql

RATED_PANEL_SQL = f"(FROM ({CLEAN_PANEL}) WHERE attendance_rate IS NOT NULL)"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def join_with_exact_results(approx_df, exact_sql, data_dir):
    """Join approximate and exact results on their shared columns, asserting that all rows match one-to-one."""
    approx_df = approx_df.toArrow().to_pandas()
    exact_df = run_sql(exact_sql, data_dir).to_pandas()
    joined_df = approx_df.merge(exact_df, validate="1:1")
    assert len(joined_df) == len(approx_df) == len(exact_df) > 0
    return joined_df


def test_student_counts(spark, data_dir):
    exact_sql = """
        SELECT district_code, extract_year, count(*) AS records, count(DISTINCT student_id) AS exact
        FROM enrolments WHERE student_id IS NOT NULL AND district_code IS NOT NULL
        GROUP BY CUBE (district_code, extract_year)"""
    joined_df = join_with_exact_results(
        reports.approx_student_counts(spark, data_dir), exact_sql, data_dir
    )
    assert (
        (joined_df.students - joined_df.exact).abs()
        <= (0.05 * joined_df.exact).clip(lower=2)
    ).all()


def test_rate_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT school_year, district_code, count(*) AS students, list_sort(list(attendance_rate)) AS rates
        FROM {RATED_PANEL_SQL} GROUP BY school_year, ROLLUP (district_code)"""
    for group in join_with_exact_results(
        reports.approx_rate_quantiles(spark, data_dir), exact_sql, data_dir
    ).itertuples():
        assert group.p10 <= group.p50 <= group.p90
        for quantile, estimate in [
            (0.1, group.p10),
            (0.5, group.p50),
            (0.9, group.p90),
        ]:
            ranks = range(
                bisect_left(group.rates, estimate) + 1,
                bisect_right(group.rates, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * group.students) <= group.students / 100 + 1
                for rank in ranks
            )


def test_rate_percentiles(spark, data_dir):
    exact_sql = f"""
        SELECT student_id, school_year, student_grade_level, attendance_rate, count(*) OVER grade AS peers,
            cume_dist() OVER (grade ORDER BY attendance_rate) AS exact
        FROM {RATED_PANEL_SQL} WINDOW grade AS (PARTITION BY school_year, student_grade_level)"""
    joined_df = join_with_exact_results(
        reports.approx_rate_percentiles(spark, data_dir), exact_sql, data_dir
    )
    assert (
        joined_df.percentile.between(0, 1).all()
        and ((joined_df.percentile - joined_df.exact).abs() <= 0.01).all()
    )
    for _, group_df in joined_df.groupby(["school_year", "student_grade_level"]):
        sorted_df = group_df.sort_values(
            ["attendance_rate", "percentile"], ascending=[True, False]
        )
        assert sorted_df.percentile.is_monotonic_increasing
