"""DuckDB SQL equivalents of the history queries."""

from panelcast.queries.cleaning_sql import (
    ATTRIBUTES,
    CLEAN_PANEL,
    DAY_COUNTS,
    FLAGGED_YEARS,
    STUDENT_YEARS,
    expand_template,
)

YEARS = range(2019, 2025)
MEASURES = f"attendance_rate, {DAY_COUNTS}, student_grade_level, is_imputed"


def cohorts_sql(panel: str, last_year: int = 2024) -> str:
    num_years = last_year - 2019 + 1
    return f"""
    SELECT student_id, count(*)::INTEGER AS years_seen, min(school_year) AS first_year, max(school_year) AS last_year,
        CASE WHEN years_seen = {num_years} THEN 'complete' WHEN years_seen >= {num_years} - 2 THEN 'impute'
             WHEN last_year = {last_year} THEN 'short' ELSE 'departed' END AS cohort,
        cohort = 'impute' AND bool_or(student_grade_level = -1 AND school_year = {last_year} - seen + 1) AS late_entrant
    FROM (SELECT *, count(*) OVER (PARTITION BY student_id) AS seen FROM {panel})
    GROUP BY student_id"""


def short_history_sql(panel: str) -> str:
    return f"""
    SELECT * FROM {panel}
    QUALIFY count(*) OVER (PARTITION BY student_id) <= 3 AND max(school_year) OVER (PARTITION BY student_id) = 2024"""


def imputed_years_sql(panel: str) -> str:
    """Return SQL for the long table, including the source year of each row's attributes."""
    return f"""
    WITH observed AS (FROM {panel}),
    calendar AS (
        SELECT student_id, cohort, late_entrant, first_year, unnest(range(2019, 2025))::INTEGER AS school_year
        FROM ({cohorts_sql("observed")})
        WHERE years_seen >= 4),
    estimated AS (
        SELECT c.*, coalesce(a.school_year, b.school_year) AS source_year,
            late_entrant AND c.school_year < first_year AS is_empty,
            {expand_template('''CASE WHEN a.school_year < b.school_year
                THEN a.# + (b.# - a.#) * (c.school_year - a.school_year) / (b.school_year - a.school_year)
                ELSE coalesce(a.#, b.#) END AS #''', DAY_COUNTS)}
        FROM calendar AS c
        ASOF LEFT JOIN observed AS a ON a.student_id = c.student_id AND a.school_year <= c.school_year
        ASOF LEFT JOIN observed AS b ON b.student_id = c.student_id AND b.school_year >= c.school_year),
    rounded AS (
        SELECT * REPLACE (
            {expand_template("if(is_empty, NULL, if(cohort = 'impute', round_even(#, 0), #)) AS #", DAY_COUNTS)})
        FROM estimated)
    SELECT r.student_id, r.school_year,
        s.student_grade_level + (r.school_year <> source_year)::INTEGER AS student_grade_level,
        {expand_template("s.#", ATTRIBUTES)}, {expand_template("r.#", DAY_COUNTS)},
        r.total_days_present / nullif(r.total_days_enrolled, 0) AS attendance_rate,
        (r.school_year <> source_year AND NOT is_empty)::INTEGER AS is_imputed, source_year
    FROM rounded AS r
    LEFT JOIN observed AS s ON s.student_id = r.student_id AND s.school_year = if(is_empty, NULL, source_year)"""


def long_table_sql(panel: str) -> str:
    return f"SELECT * EXCLUDE (source_year) FROM ({imputed_years_sql(panel)})"


COHORTS = cohorts_sql(f"({CLEAN_PANEL})")
SHORT_HISTORY = short_history_sql(f"({CLEAN_PANEL})")
LONG_TABLE = long_table_sql(f"({CLEAN_PANEL})")

WIDE_TABLE = f"""
SELECT student_id, {expand_template("arg_max(#, school_year) AS #", ATTRIBUTES)},
    {expand_template(", ".join(f"any_value(#) FILTER (school_year = {year}) AS #_{year}" for year in YEARS), MEASURES)}
FROM ({LONG_TABLE})
GROUP BY student_id"""

SORTED_HISTORIES = f"SELECT row_number() OVER (ORDER BY student_id, school_year) AS row_position, * FROM ({LONG_TABLE})"

HISTORY_GAPS = f"""
WITH panel AS ({CLEAN_PANEL}),
missing AS (
    SELECT student_id, unnest(range(2019, 2025))::INTEGER AS school_year FROM (SELECT DISTINCT student_id FROM panel)
    EXCEPT SELECT student_id, school_year FROM panel),
runs AS (
    SELECT *, school_year - row_number() OVER (PARTITION BY student_id ORDER BY school_year) AS run FROM missing)
SELECT student_id, min(school_year) AS gap_start, max(school_year) AS gap_end,
    CASE WHEN gap_start = 2019 THEN 'leading' WHEN gap_end = 2024 THEN 'trailing' ELSE 'inner' END AS gap_kind,
    count(records)::INTEGER AS years_dropped
FROM runs LEFT JOIN ({STUDENT_YEARS}) USING (student_id, school_year)
GROUP BY student_id, run"""

GRADE_FILLS = f"""
SELECT student_id, school_year, source_year, student_grade_level AS step_grade,
    student_grade_level - 1 + school_year - source_year AS distance_grade
FROM ({imputed_years_sql(f"({CLEAN_PANEL})")})
WHERE is_imputed = 1"""

IMPUTATION_ERROR = f"""
WITH hidden AS (
    SELECT school_year, attendance_rate,
        CASE WHEN lag(school_year) OVER w IS NULL THEN 'leading'
             WHEN lead(school_year) OVER w IS NULL THEN 'trailing' ELSE 'inner' END AS gap_kind,
        {expand_template('''coalesce(
            lag(#) OVER w + (lead(#) OVER w - lag(#) OVER w) * (school_year - lag(school_year) OVER w)
                / (lead(school_year) OVER w - lag(school_year) OVER w),
            lag(#) OVER w, lead(#) OVER w) AS guessed_#''', "total_days_present, total_days_enrolled")}
    FROM ({CLEAN_PANEL})
    WINDOW w AS (PARTITION BY student_id ORDER BY school_year)
    QUALIFY count(*) OVER (PARTITION BY student_id) >= 4),
errors AS (
    SELECT *, round_even(guessed_total_days_present, 0) / nullif(round_even(guessed_total_days_enrolled, 0), 0)
        - attendance_rate AS miss
    FROM hidden)
SELECT school_year, gap_kind, count(*) AS cases, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors
WHERE miss IS NOT NULL
GROUP BY school_year, gap_kind"""

WIDE_PROFILE = f"""
WITH wide AS ({WIDE_TABLE})
SELECT column_name,
    CASE WHEN column_name IN ('student_id', 'district_code', 'location_id') THEN 'bigint'
         WHEN column_name IN ('district_name', 'school_name', 'student_gender', 'ethnic_code') THEN 'string'
         WHEN column_name LIKE 'attendance%' OR column_name LIKE 'total%' THEN 'double' ELSE 'int' END AS data_type,
    (SELECT count(*) FROM wide) AS row_count, non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM wide) ON COLUMNS(*) INTO NAME column_name VALUE non_null)"""

FORECAST_COVERAGE = f"""
SELECT district_code, count(*) AS students, count(*) FILTER (cohort IN ('complete', 'impute')) AS modelled,
    count(*) FILTER (cohort = 'short') AS blended, students - modelled - blended AS uncovered,
    count(*) FILTER (coalesce(cohort, 'departed') = 'departed' AND ever_grade_12) AS uncovered_grade_12
FROM ({FLAGGED_YEARS}) LEFT JOIN ({COHORTS}) USING (student_id)
WHERE school_year = 2024
GROUP BY district_code"""
