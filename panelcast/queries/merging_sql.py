"""DuckDB SQL equivalents of the merge queries."""

from panelcast.queries.cleaning_sql import (
    DAY_COUNTS,
    DESCRIPTIVE_COLUMNS,
    GRADE_NUMBER,
    RECORD_COLUMNS,
    clean_panel,
    expand_template,
)
from panelcast.queries.histories_sql import cohorts_sql

HARMONISED_EXTRACTS = f"""
SELECT extract_year, record_id, {DESCRIPTIVE_COLUMNS}, {expand_template("if(isnan(#), NULL, #) AS #", DAY_COUNTS)}
FROM (
    FROM extracts_old
    UNION ALL BY NAME
    SELECT * REPLACE (
        CASE ethnic_code WHEN 'Asian' THEN 'A' WHEN 'Black or African American' THEN 'B' WHEN 'Caucasian' THEN 'C'
            WHEN 'American Indian/Alaskan Native' THEN 'I' WHEN 'Native Hawaiian or Other Pacific Islander' THEN 'P'
            WHEN 'Hispanic' THEN 'H' WHEN 'Multi-Racial' THEN 'MR' ELSE ethnic_code END AS ethnic_code,
        CASE economic_code WHEN 0 THEN 'N' WHEN 1 THEN 'F' ELSE economic_code::VARCHAR END AS economic_code,
        CASE special_ed_code WHEN 0 THEN 'N' WHEN 1 THEN 'Y' ELSE special_ed_code::VARCHAR END AS special_ed_code,
        CASE hispanic_ind WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE hispanic_ind::VARCHAR END AS hispanic_ind,
        CASE student_gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE student_gender END AS student_gender,
        CASE student_grade_level WHEN 'PK' THEN '-1' WHEN 'KF' THEN '0' ELSE student_grade_level END
            AS student_grade_level)
    FROM extracts_new)"""

UNKNOWN_CODES = f"""
SELECT extract_year, column_name, code_value, count(*) AS records, min(record_id) AS first_record_id
FROM (
    UNPIVOT ({HARMONISED_EXTRACTS})
    ON student_gender, ethnic_code, hispanic_ind, economic_code, special_ed_code, eng_prof_code, student_grade_level
    INTO NAME column_name VALUE code_value)
WHERE NOT CASE column_name
    WHEN 'student_gender' THEN code_value IN ('Male', 'Female')
    WHEN 'ethnic_code' THEN code_value IN ('A', 'B', 'C', 'I', 'P', 'H', 'MR')
    WHEN 'hispanic_ind' THEN code_value IN ('Yes', 'No')
    WHEN 'economic_code' THEN code_value IN ('F', 'R', 'N')
    WHEN 'special_ed_code' THEN code_value IN ('Y', 'N')
    WHEN 'eng_prof_code' THEN code_value = 'NT' OR regexp_full_match(code_value, '[0-9]+')
    ELSE code_value IN ('OS', 'PK', 'KF') OR list_contains(range(-2, 13)::VARCHAR[], code_value) END
GROUP BY extract_year, column_name, code_value"""

EXTRACT_PROFILE = f"WITH harmonised AS ({HARMONISED_EXTRACTS})" + expand_template(
    """
    SELECT extract_year, '#' AS column_name, count(*) AS records, count(#) AS non_null,
        count(DISTINCT #) AS distinct_values
    FROM harmonised GROUP BY extract_year""",
    RECORD_COLUMNS,
    " UNION ALL ",
)


def flagged_duplicates_sql(
    current_extract: str, previous_extract: str, fallback_always: bool = True
) -> str:
    """Return SQL that annotates every record in an extract with its deduplication criteria and outcome."""
    return f"""
    SELECT *, CASE
        WHEN bucket IS NULL THEN 0
        WHEN bucket = 'other' AND record_id = min(record_id) OVER student THEN 1
        WHEN bucket = 'school' AND record_id = max(record_id) OVER (PARTITION BY student_id, school_name) THEN 2
        WHEN bucket = 'grade' AND follows THEN 3
        WHEN bucket = 'grade' AND grade IS NOT NULL AND ({fallback_always} OR NOT bool_or(follows) OVER student)
            AND row_number() OVER (PARTITION BY student_id, follows ORDER BY grade DESC NULLS LAST, record_id) = 1
            THEN 4
        WHEN bucket = 'both' AND record_id = max(record_id) OVER student THEN 5 END AS branch
    FROM (
        SELECT *, coalesce(grade = prior_grade + 1 OR (prior_grade IS NULL AND grade = -1), false) AS follows,
            CASE WHEN student_id IS NULL OR records = 1 THEN NULL
                 WHEN grades > 1 AND schools = 1 THEN 'grade' WHEN schools > 1 AND grades = 1 THEN 'school'
                 WHEN grades > 1 AND schools > 1 THEN 'both' ELSE 'other' END AS bucket
        FROM (
            SELECT *, count(*) OVER student AS records, count(DISTINCT grade) OVER student AS grades,
                count(DISTINCT school_name) OVER student AS schools
            FROM (SELECT *, {GRADE_NUMBER} AS grade FROM {current_extract})
            WINDOW student AS (PARTITION BY student_id))
        LEFT JOIN (
            SELECT student_id, first({GRADE_NUMBER} ORDER BY record_id) AS prior_grade
            FROM {previous_extract} GROUP BY student_id
        ) USING (student_id))
    WINDOW student AS (PARTITION BY student_id)"""


FLAGGED_DUPLICATES = flagged_duplicates_sql(
    f"(FROM ({HARMONISED_EXTRACTS}) WHERE extract_year = 2024)",
    "(FROM extracts_old WHERE extract_year = 2023)",
)

DUPLICATE_CLASSES = f"""
SELECT DISTINCT student_id, records, grades, schools, bucket FROM ({FLAGGED_DUPLICATES}) WHERE bucket IS NOT NULL"""

GRADE_PROGRESSION = f"""
SELECT record_id, student_id, grade, prior_grade, prior_grade + 1 AS expected_grade, follows FROM ({FLAGGED_DUPLICATES})"""

RESOLVED_RECORDS = f"SELECT record_id, branch, {RECORD_COLUMNS} FROM ({FLAGGED_DUPLICATES}) WHERE branch IS NOT NULL"


def _resolved_year_cte(year: int) -> str:
    flagged_sql = flagged_duplicates_sql(
        f"(FROM harmonised WHERE extract_year = {year})",
        f"kept_{year - 1}",
        fallback_always=False,
    )
    return (
        f"kept_{year} AS MATERIALIZED (FROM ({flagged_sql}) WHERE branch IS NOT NULL)"
    )


# Unrolled into one CTE per extract year, hard-coded to 2019 through 2025.
RESOLVED_YEAR_BY_YEAR = f"""
WITH harmonised AS ({HARMONISED_EXTRACTS}),
kept_2018 AS (FROM harmonised WHERE false),
{", ".join(_resolved_year_cte(year) for year in range(2019, 2026))}
SELECT extract_year, record_id, student_id, grade, branch
FROM ({" UNION ALL ".join(f"FROM kept_{year}" for year in range(2019, 2026))})"""

REPAIRED_RECORDS = f"""
WITH looked_up AS (
    SELECT *, (
        SELECT arg_min(p.student_gender, p.record_id) FROM extracts_old AS p
        WHERE p.extract_year = 2023 AND p.student_id = r.student_id AND p.school_name = r.school_name) AS prior_gender
    FROM ({RESOLVED_RECORDS}) AS r),
commonest AS (
    SELECT coalesce(student_gender, prior_gender) AS gender FROM looked_up WHERE gender IS NOT NULL
    GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1)
SELECT * EXCLUDE (prior_gender) REPLACE (
        coalesce(student_gender, prior_gender, (FROM commonest)) AS student_gender,
        coalesce(ethnic_code, 'C') AS ethnic_code),
    CASE WHEN l.student_gender IS NOT NULL THEN 'own' WHEN prior_gender IS NOT NULL THEN 'prior' ELSE 'mode' END
        AS gender_source
FROM looked_up AS l"""

MERGED_EXTRACTS = f"""
SELECT extract_year, record_id, 0 AS branch, {RECORD_COLUMNS} FROM ({HARMONISED_EXTRACTS}) WHERE extract_year <> 2024
UNION ALL
SELECT 2024, record_id, branch, {RECORD_COLUMNS} FROM ({REPAIRED_RECORDS}) ANTI JOIN excluded_records USING (record_id)"""

MERGE_RECONCILIATION = f"""
SELECT h.extract_year, h.district_code, count(*) AS records_in,
    count(*) FILTER (h.extract_year = 2024 AND r.record_id IS NULL) AS duplicates_dropped,
    count(*) FILTER (r.record_id IS NOT NULL AND m.record_id IS NULL) AS hand_excluded,
    count(m.record_id) AS records_out,
    coalesce(sum(h.total_days_enrolled) FILTER (isfinite(h.total_days_enrolled)), 0) AS enrolled_in,
    coalesce(sum(m.total_days_enrolled) FILTER (isfinite(m.total_days_enrolled)), 0) AS enrolled_out
FROM ({HARMONISED_EXTRACTS}) AS h
LEFT JOIN (SELECT 2024 AS extract_year, record_id FROM ({RESOLVED_RECORDS})) AS r USING (extract_year, record_id)
LEFT JOIN ({MERGED_EXTRACTS}) AS m USING (extract_year, record_id)
GROUP BY h.extract_year, h.district_code"""

COHORTS_WITH_NEW_YEAR = f"""
WITH merged AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY extract_year, branch, record_id) AS record_id)
    FROM ({MERGED_EXTRACTS})),
panel_before AS ({clean_panel("(FROM merged WHERE extract_year <= 2024)")}),
panel_after AS ({clean_panel("merged", last_year=2025)})
SELECT student_id, b.years_seen AS years_before, b.cohort AS cohort_before,
    a.years_seen AS years_after, a.cohort AS cohort_after, a.late_entrant AS late_entrant_after
FROM ({cohorts_sql("panel_before")}) AS b FULL JOIN ({cohorts_sql("panel_after", 2025)}) AS a USING (student_id)"""
