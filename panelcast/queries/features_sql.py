"""DuckDB SQL reference implementations of the feature queries."""

from panelcast.queries.cleaning_sql import ATTRIBUTES, CLEAN_PANEL, expand_template
from panelcast.queries.histories_sql import MEASURES, WIDE_TABLE, YEARS

# First available year for each yearly numeric feature.
_NUMERIC_FEATURE_START_YEARS = {
    **dict.fromkeys(MEASURES.split(", "), 2019),
    "att_rate_prev1": 2020,
    "att_rate_prev2": 2021,
    "delta_attendance": 2020,
}
_NUMERIC_INPUTS = [
    (feature, year)
    for feature, start_year in _NUMERIC_FEATURE_START_YEARS.items()
    for year in range(start_year, 2024)
]
_CROSSED_INPUTS = [
    (cross, year)
    for cross in ("grade_x_gender", "econ_x_grade_band")
    for year in YEARS[:-1]
]
_YEARLY_INPUTS = _NUMERIC_INPUTS + _CROSSED_INPUTS

_GRADE_X_GENDER = """coalesce(student_grade_level_#::VARCHAR, '<NA>') || '_' || coalesce(student_gender, 'nan')
    AS grade_x_gender_#"""
_ECON_X_GRADE_BAND = """if(economic_code = 1, 'F_', 'N_') || CASE
    WHEN student_grade_level_# BETWEEN 6 AND 8 THEN 'Middle'
    WHEN student_grade_level_# > 8 THEN 'High' ELSE 'Elem' END AS econ_x_grade_band_#"""

FEATURES = f"""
SELECT *,
    {", ".join(f"attendance_rate_{year - 1} AS att_rate_prev1_{year}" for year in YEARS[1:])},
    {", ".join(f"attendance_rate_{year - 2} AS att_rate_prev2_{year}" for year in YEARS[2:])},
    {", ".join(f"attendance_rate_{year} - att_rate_prev1_{year} AS delta_attendance_{year}" for year in YEARS[1:])},
    {expand_template(_GRADE_X_GENDER, "2019, 2020, 2021, 2022, 2023, 2024")},
    {expand_template(_ECON_X_GRADE_BAND, "2019, 2020, 2021, 2022, 2023, 2024")}
FROM ({WIDE_TABLE})"""

TRAINING_MATRIX = f"""
SELECT student_id, {ATTRIBUTES}, {", ".join(f"{feature}_{year}" for feature, year in _YEARLY_INPUTS)},
    attendance_rate_2024 AS label
FROM ({FEATURES})"""

SCORING_MATRIX = f"""
SELECT student_id, {ATTRIBUTES},
    {", ".join(f"f.{feature}_{year + 1} AS {feature}_{year}" for feature, year in _YEARLY_INPUTS)}
FROM ({FEATURES}) AS f"""

CATEGORY_DICTIONARY = f"""
SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INTEGER AS code,
    count(*) AS students
FROM (
    UNPIVOT ({TRAINING_MATRIX})
    ON district_name, school_name, student_gender, ethnic_code,
        {", ".join(f"{cross}_{year}" for cross, year in _CROSSED_INPUTS)}
    INTO NAME column_name VALUE category)
GROUP BY column_name, category"""

SCHOOL_MEAN_ENCODING = f"""
SELECT student_id, count(label) OVER district AS district_peers,
    coalesce(avg(label) OVER district, avg(label) OVER everyone) AS district_value,
    count(label) OVER school AS school_peers, coalesce(avg(label) OVER school, district_value) AS school_value
FROM ({TRAINING_MATRIX})
WINDOW everyone AS (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
    district AS (
        PARTITION BY district_code
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
    school AS (
        PARTITION BY district_code, location_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)"""

FEATURE_DRIFT = (
    f"WITH training AS ({TRAINING_MATRIX}), scoring AS ({SCORING_MATRIX})"
    + expand_template(
        """
    SELECT '#' AS column_name,
        count(t.#) AS training_values, avg(t.#) AS training_mean, stddev_samp(t.#) AS training_stddev,
        count(s.#) AS scoring_values, avg(s.#) AS scoring_mean, stddev_samp(s.#) AS scoring_stddev
    FROM training AS t JOIN scoring AS s USING (student_id)""",
        ", ".join(f"{feature}_{year}" for feature, year in _NUMERIC_INPUTS),
        " UNION ALL ",
    )
)

POINT_IN_TIME_EXAMPLES = f"""
WITH panel AS ({CLEAN_PANEL}),
targets AS (
    SELECT student_id, school_year AS target_year, attendance_rate AS label FROM panel
    UNION ALL SELECT student_id, 2025, NULL FROM panel WHERE school_year = 2024)
SELECT student_id, target_year, label, count(*)::INTEGER AS years_before, avg(attendance_rate) AS mean_before,
    max(school_year) AS known_year,
    {expand_template("arg_max(#, school_year) AS #", "district_code, location_id, student_grade_level")},
    {expand_template("arg_max(#, school_year) AS #", "economic_code, special_ed_code")},
    max(attendance_rate) FILTER (school_year = target_year - 1) AS rate_prev1,
    max(attendance_rate) FILTER (school_year = target_year - 2) AS rate_prev2,
    rate_prev1 - rate_prev2 AS delta_prev
FROM targets JOIN panel USING (student_id)
WHERE school_year < target_year
GROUP BY student_id, target_year, label"""
