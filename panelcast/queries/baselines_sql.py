"""DuckDB SQL reference implementations of the baseline forecast queries."""

from panelcast.queries.cleaning_sql import (
    CLEAN_PANEL,
    GRADE_AND_ATTRIBUTES,
    expand_template,
)
from panelcast.queries.histories_sql import LONG_TABLE, SHORT_HISTORY

_FORECAST_COLUMNS = (
    "predictions, predictions_district, predictions_school, predictions_grade"
)


def blend_sql(history: str) -> str:
    return f"""
    SELECT *, list_avg([own_mean, district_mean, location_mean, grade_mean]) AS prediction
    FROM (
        SELECT student_id, avg(attendance_rate) AS own_mean,
            first(of_district ORDER BY school_year) AS district_mean,
            first(of_location ORDER BY school_year) AS location_mean,
            last(of_grade ORDER BY school_year) AS grade_mean
        FROM (
            SELECT *, avg(attendance_rate) OVER (PARTITION BY district_code) AS of_district,
                avg(attendance_rate) OVER (PARTITION BY location_id) AS of_location,
                avg(attendance_rate) OVER (PARTITION BY student_grade_level) AS of_grade
            FROM {history})
        GROUP BY student_id)"""


def predictions_table_sql(forecasts: str) -> str:
    """Return SQL that builds the predictions table from any ``(student_id, prediction)`` relation."""
    return f"""
    WITH history AS (FROM ({LONG_TABLE}) UNION ALL BY NAME FROM ({SHORT_HISTORY})),
    coming AS (
        SELECT student_id, 2025 AS school_year, any_value(prediction) AS predictions,
            {expand_template("arg_max(h.#, h.school_year) AS #", f"{GRADE_AND_ATTRIBUTES}, attendance_rate, is_imputed")}
        FROM history AS h LEFT JOIN {forecasts} USING (student_id)
        GROUP BY student_id)
    SELECT *, avg(predictions) OVER (PARTITION BY district_code) AS predictions_district,
        avg(predictions) OVER (PARTITION BY district_code, location_id) AS predictions_school,
        avg(predictions) OVER (PARTITION BY district_code, location_id, student_grade_level) AS predictions_grade
    FROM (FROM history UNION ALL BY NAME FROM coming)"""


def alerts_table_sql(predictions: str) -> str:
    return f"""
    SELECT * REPLACE ({expand_template("first(#) OVER (PARTITION BY student_id ORDER BY school_year DESC) AS #", _FORECAST_COLUMNS)})
    FROM {predictions}
    QUALIFY school_year <= 2024"""


BLENDED_FORECAST = blend_sql(f"({SHORT_HISTORY})")

PEER_GROUP_MEANS = f"""
SELECT CASE WHEN grouping(district_code) = 0 THEN 'district' WHEN grouping(location_id) = 0 THEN 'location'
        ELSE 'grade' END AS group_level,
    coalesce(district_code, location_id, student_grade_level) AS group_key,
    count(*) AS student_years, avg(attendance_rate) AS mean_rate
FROM ({SHORT_HISTORY})
GROUP BY GROUPING SETS (district_code, location_id, student_grade_level)"""

DISTRICT_OUTLOOK = f"""
SELECT district_code, count(*) AS students, avg(prediction) AS mean_prediction, avg(attendance_rate) AS mean_last_rate
FROM ({SHORT_HISTORY}) JOIN ({BLENDED_FORECAST}) USING (student_id)
WHERE school_year = 2024
GROUP BY district_code"""

BASELINE_FORECAST = f"""
SELECT student_id, 'blend' AS source, prediction FROM ({BLENDED_FORECAST})
UNION ALL
SELECT student_id, 'carried', arg_max(attendance_rate, school_year)
FROM ({CLEAN_PANEL}) GROUP BY student_id HAVING count(*) >= 4"""

BASELINE_PREDICTIONS = predictions_table_sql(f"({BASELINE_FORECAST})")
BASELINE_ALERTS = alerts_table_sql(f"({BASELINE_PREDICTIONS})")

LOWEST_FORECASTS = f"""
SELECT district_code, location_id,
    row_number() OVER (PARTITION BY district_code, location_id ORDER BY round(predictions, 9), student_id)::INTEGER
        AS place,
    student_id, student_grade_level, predictions, predictions_school
FROM ({BASELINE_PREDICTIONS})
WHERE school_year = 2025 AND predictions IS NOT NULL
    AND student_id IN (SELECT student_id FROM ({CLEAN_PANEL}) WHERE school_year = 2024)
QUALIFY place <= 10"""

ABSENCE_WATCHLIST = f"""
WITH published AS ({BASELINE_PREDICTIONS}),
low AS (
    SELECT student_id,
        school_year + row_number() OVER (PARTITION BY student_id ORDER BY school_year DESC) = 2025 AS is_running
    FROM published SEMI JOIN ({CLEAN_PANEL}) USING (student_id, school_year)
    WHERE attendance_rate < 0.9)
SELECT district_code, location_id, student_id, student_grade_level, predictions AS prediction,
    count(is_running)::INTEGER AS low_years, count(*) FILTER (is_running)::INTEGER AS low_years_running
FROM published LEFT JOIN low USING (student_id)
WHERE school_year = 2025 AND round(predictions, 9) < 0.9
    AND student_id IN (SELECT student_id FROM ({CLEAN_PANEL}) WHERE school_year = 2024)
GROUP BY ALL"""

_BACKTEST_CASES = f"""
    SELECT # AS target_year, attendance_rate, last_rate, own_mean, prediction AS blend
    FROM (FROM rated WHERE school_year = #)
    JOIN ({blend_sql("(FROM rated WHERE school_year < #)")}) USING (student_id)
    JOIN (
        SELECT student_id, arg_max(attendance_rate, school_year) AS last_rate
        FROM rated WHERE school_year < # GROUP BY student_id) USING (student_id)"""

BASELINE_BACKTEST = f"""
WITH rated AS (FROM ({CLEAN_PANEL}) WHERE attendance_rate IS NOT NULL),
cases AS ({expand_template(_BACKTEST_CASES, "2022, 2023, 2024", " UNION ALL ")})
SELECT target_year, method, count(*) AS students,
    sqrt(avg((forecast - attendance_rate) ** 2)) AS rmse, avg(abs(forecast - attendance_rate)) AS mae
FROM (UNPIVOT cases ON last_rate, own_mean, blend INTO NAME method VALUE forecast)
GROUP BY target_year, method"""
