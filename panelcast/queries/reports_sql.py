"""DuckDB SQL equivalents of the exact (non-approximate) attendance reports."""

from panelcast.queries.cleaning_sql import CLEAN_PANEL

_PANEL_WITH_RATES = f"SELECT * FROM ({CLEAN_PANEL}) WHERE attendance_rate IS NOT NULL"

ATTENDANCE_ROLLUP = f"""
SELECT school_year,
    CASE grouping(district_code, location_id, student_grade_level)
        WHEN 0 THEN 'grade' WHEN 1 THEN 'school' WHEN 3 THEN 'district' ELSE 'all' END AS group_level,
    district_code, location_id, student_grade_level, count(*) AS students, avg(attendance_rate) AS mean_rate,
    sum(total_days_present) / nullif(sum(total_days_enrolled), 0) AS pooled_rate,
    sum(total_days_unexcused_absent) / nullif(sum(total_days_enrolled), 0) AS unexcused_share
FROM ({CLEAN_PANEL})
GROUP BY school_year, ROLLUP (district_code, location_id, student_grade_level)"""

SUBGROUP_ATTENDANCE = f"""
WITH described AS (
    SELECT school_year, district_code, attendance_rate,
        avg(attendance_rate) OVER (PARTITION BY school_year, district_code) AS of_district,
        ethnic_code, special_ed_code::VARCHAR AS special_ed_code, eng_prof_code::VARCHAR AS eng_prof_code,
        student_grade_level || '_' || student_gender AS grade_x_gender,
        if(economic_code = 1, 'F_', 'N_') || CASE WHEN student_grade_level < 6 THEN 'Elem'
            WHEN student_grade_level < 9 THEN 'Middle' ELSE 'High' END AS econ_x_grade_band
    FROM ({CLEAN_PANEL}))
SELECT school_year, district_code, dimension, subgroup, count(*) AS students, avg(attendance_rate) AS mean_rate,
    any_value(of_district) AS district_rate
FROM (
    UNPIVOT described ON ethnic_code, special_ed_code, eng_prof_code, grade_x_gender, econ_x_grade_band
    INTO NAME dimension VALUE subgroup)
GROUP BY school_year, district_code, dimension, subgroup"""

SCHOOL_TRENDS = f"""
WITH rated AS ({_PANEL_WITH_RATES}),
schools AS (
    SELECT r.district_code, r.location_id, r.school_year, count(*) AS students, avg(r.attendance_rate) AS mean_rate,
        count(p.student_id) AS matched_students,
        avg(r.attendance_rate) FILTER (p.student_id IS NOT NULL) AS matched_rate,
        avg(p.attendance_rate) AS matched_previous_rate,
        count(*) FILTER (r.attendance_rate < p.attendance_rate) AS students_worse
    FROM rated AS r LEFT JOIN rated AS p ON p.student_id = r.student_id AND p.school_year = r.school_year - 1
    GROUP BY r.district_code, r.location_id, r.school_year)
SELECT s.district_code, s.location_id, s.school_year, s.students, s.mean_rate, p.mean_rate AS previous_mean_rate,
    s.matched_students, s.matched_rate, s.matched_previous_rate, s.students_worse
FROM schools AS s LEFT JOIN schools AS p
    ON p.district_code = s.district_code AND p.location_id = s.location_id AND p.school_year = s.school_year - 1"""

FEEDER_GROUPS = f"""
WITH RECURSIVE attended AS (
    SELECT student_id, school_year, [district_code, location_id] AS school FROM ({CLEAN_PANEL})),
links AS (
    SELECT a.school, b.school AS next, count(*) AS moves
    FROM attended AS a JOIN attended AS b ON b.student_id = a.student_id AND b.school_year = a.school_year + 1
    WHERE a.school <> b.school
    GROUP BY a.school, b.school
    QUALIFY row_number() OVER (PARTITION BY a.school ORDER BY count(*) DESC, b.school) = 1),
both_ways AS (SELECT school, next FROM links UNION SELECT next, school FROM links),
connected AS (
    SELECT DISTINCT school, school AS other FROM attended
    UNION
    SELECT c.school, w.next FROM connected AS c JOIN both_ways AS w ON w.school = c.other)
SELECT school[1] AS district_code, school[2] AS location_id, next[1] AS next_district_code, next[2] AS next_location_id,
    coalesce(moves, 0) AS moves, smallest[1] AS group_district_code, smallest[2] AS group_location_id, group_size
FROM (SELECT school, min(other) AS smallest, count(*) AS group_size FROM connected GROUP BY school)
LEFT JOIN links USING (school)"""


def _iteration_cte(iteration: int) -> str:
    return f"""
    sweep_{iteration} AS (
        SELECT * EXCLUDE (student_effect) REPLACE (
            avg(attendance_rate - overall - student_effect) OVER (PARTITION BY district_code, location_id) AS effect)
        FROM (
            SELECT *, avg(attendance_rate - overall - effect) OVER (PARTITION BY student_id) AS student_effect
            FROM sweep_{iteration - 1}))"""


ADJUSTED_RATES = f"""
WITH sweep_0 AS (
    SELECT student_id, district_code, location_id, attendance_rate, avg(attendance_rate) OVER () AS overall,
        0::DOUBLE AS effect
    FROM ({_PANEL_WITH_RATES})),
{", ".join(_iteration_cte(iteration) for iteration in range(1, 11))}
SELECT district_code, location_id, count(*) AS student_years, avg(attendance_rate) AS mean_rate,
    any_value(overall + effect) AS adjusted_rate
FROM sweep_10
GROUP BY district_code, location_id"""
