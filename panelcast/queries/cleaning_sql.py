"""DuckDB SQL reference implementations of the cleaning queries."""

ATTRIBUTES = """district_code, district_name, location_id, school_name, student_gender, ethnic_code,
    hispanic_ind, economic_code, special_ed_code, eng_prof_code"""
DAY_COUNTS = "total_days_enrolled, total_days_present, total_days_unexcused_absent"
DESCRIPTIVE_COLUMNS = """student_id, school_year, district_code, district_name, location_id, school_name, student_grade_level,
    curr_grade_ord, student_gender, ethnic_code, hispanic_ind, economic_code, special_ed_code, eng_prof_code"""
RECORD_COLUMNS = f"{DESCRIPTIVE_COLUMNS}, {DAY_COUNTS}"
GRADE_AND_ATTRIBUTES = f"student_grade_level, {ATTRIBUTES}"
PARSED_COLUMNS = "school_year, student_grade_level, hispanic_ind, economic_code, special_ed_code, eng_prof_code"


def expand_template(template: str, columns: str, separator: str = ", ") -> str:
    """Repeat the template for each comma-separated column, replacing every ``#`` with the column name."""
    return separator.join(
        template.replace("#", name.strip()) for name in columns.split(",")
    )


def number(column: str, when_clauses: str) -> str:
    """Return SQL that parses a coded column as an integer, using ``when_clauses`` to map its letter codes."""
    return rf"""CASE {column} {when_clauses}
        ELSE TRY_CAST(regexp_extract({column}, '^(-?[0-9]{{1,9}})(\.0)?$', 1) AS INTEGER) END"""


GRADE_NUMBER = number(
    "student_grade_level", "WHEN 'OS' THEN -2 WHEN 'PK' THEN -1 WHEN 'KF' THEN 0"
)


def validated_records_sql(records: str, last_year: int = 2024) -> str:
    """Return SQL that adds parsed integer columns and, for invalid records, a rejection reason."""
    return f"""
    SELECT *,
        TRY_CAST(regexp_extract(school_year, '^([0-9]{{4}})(-|$)', 1) AS INTEGER) AS read_school_year,
        {GRADE_NUMBER} AS read_student_grade_level,
        {number("hispanic_ind", "WHEN 'Yes' THEN 1 WHEN 'No' THEN 0")} AS read_hispanic_ind,
        {number("economic_code", "WHEN 'F' THEN 1 WHEN 'R' THEN 1 WHEN 'N' THEN 0")} AS read_economic_code,
        {number("special_ed_code", "WHEN 'Y' THEN 1 WHEN 'N' THEN 0")} AS read_special_ed_code,
        {number("eng_prof_code", "WHEN 'NT' THEN -1")} AS read_eng_prof_code,
        CASE {expand_template("WHEN # IS NULL THEN '#'", DESCRIPTIVE_COLUMNS, " ")}
             {expand_template("WHEN # IS NULL OR NOT isfinite(#) THEN '#'", DAY_COUNTS, " ")} END AS first_missing,
        CASE {expand_template("WHEN read_# IS NULL THEN '#'", PARSED_COLUMNS, " ")} END AS first_unreadable,
        CASE WHEN first_missing IS NOT NULL THEN 'missing_value'
             WHEN first_unreadable IS NOT NULL THEN 'unreadable'
             WHEN read_school_year NOT BETWEEN 2019 AND {last_year} THEN 'year_out_of_range' END AS reason
    FROM {records}"""


def encoded_records_sql(records: str, last_year: int = 2024) -> str:
    return f"""
    SELECT record_id, student_id, school_year, student_grade_level, {ATTRIBUTES}, {DAY_COUNTS}
    FROM (SELECT * REPLACE ({expand_template("read_# AS #", PARSED_COLUMNS)}) FROM ({validated_records_sql(records, last_year)}))
    WHERE reason IS NULL"""


def student_years_sql(records: str, last_year: int = 2024) -> str:
    return f"""
    SELECT student_id, school_year, {expand_template("arg_max(#, record_id) AS #", GRADE_AND_ATTRIBUTES)},
        {expand_template("sum(#) AS #", DAY_COUNTS)}, count(*) AS records
    FROM ({encoded_records_sql(records, last_year)})
    GROUP BY student_id, school_year"""


def flagged_years_sql(records: str, exclusions: str, last_year: int = 2024) -> str:
    return f"""
    SELECT *, NOT (ever_grade_12 OR bad_sum OR over_300 OR demoted OR hand_listed) AS kept
    FROM (
        SELECT *,
            bool_or(student_grade_level = 12) OVER (PARTITION BY student_id) AS ever_grade_12,
            total_days_present + total_days_unexcused_absent > total_days_enrolled AS bad_sum,
            total_days_enrolled > 300 AS over_300,
            coalesce(
                student_grade_level < lag(student_grade_level) OVER (PARTITION BY student_id ORDER BY school_year),
                false
            ) AS demoted,
            EXISTS (
                FROM {exclusions} AS listed
                WHERE listed.student_id = y.student_id AND listed.school_year = y.school_year
            ) AS hand_listed
        FROM ({student_years_sql(records, last_year)}) AS y)"""


def clean_panel(
    records: str, exclusions: str | None = None, last_year: int = 2024
) -> str:
    exclusions = (
        exclusions
        or "(SELECT NULL::BIGINT AS student_id, NULL::INTEGER AS school_year)"
    )
    return f"""
    SELECT * REPLACE (arg_max(student_gender, school_year) OVER (PARTITION BY student_id) AS student_gender)
    FROM (
        SELECT student_id, school_year, student_grade_level, {ATTRIBUTES}, {DAY_COUNTS},
            total_days_present / nullif(total_days_enrolled, 0) AS attendance_rate
        FROM ({flagged_years_sql(records, exclusions, last_year)})
        WHERE kept)"""


ENCODED_RECORDS = encoded_records_sql("enrolments")
STUDENT_YEARS = student_years_sql("enrolments")
FLAGGED_YEARS = flagged_years_sql("enrolments", "excluded_years")
CLEAN_PANEL = clean_panel("enrolments", "excluded_years")

REJECTED_RECORDS = f"""
SELECT record_id, extract_year, student_id, district_code, reason,
    coalesce(first_missing, first_unreadable, 'school_year') AS column_name
FROM ({validated_records_sql("enrolments")})
WHERE reason IS NOT NULL"""

RESENT_RECORDS = f"""
SELECT min(record_id) AS first_record_id, max(record_id) AS last_record_id, student_id, school_year, count(*) AS copies,
    CASE WHEN isfinite(total_days_enrolled) THEN total_days_enrolled * (count(*) - 1) END AS surplus_days
FROM enrolments
GROUP BY {RECORD_COLUMNS}
HAVING count(*) > 1"""

OVERLAPPING_ENROLMENTS = f"""
SELECT student_id, school_year, count(*) AS records, count(DISTINCT (district_code, location_id)) AS schools,
    count(DISTINCT district_code) > 1 AS across_districts, sum(total_days_enrolled) FILTER (place = 1) AS days_on_rolls
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY student_id, school_year, district_code, location_id ORDER BY total_days_enrolled DESC) AS place
    FROM ({ENCODED_RECORDS}))
GROUP BY student_id, school_year
HAVING schools > 1 AND days_on_rolls > 300"""

OUTLIER_FLAGS = f"""
SELECT student_id, school_year, district_code, ever_grade_12, bad_sum, over_300, demoted, hand_listed, kept
FROM ({FLAGGED_YEARS})"""

GENDER_CONFLICTS = f"""
SELECT student_id, count(DISTINCT student_gender)::INTEGER AS genders, final_gender, max(school_year) AS final_year,
    count(*) FILTER (student_gender <> final_gender)::INTEGER AS years_changed
FROM (
    SELECT *, arg_max(student_gender, school_year) OVER (PARTITION BY student_id) AS final_gender
    FROM ({FLAGGED_YEARS})
    WHERE kept)
GROUP BY student_id, final_gender
HAVING genders > 1"""

CLEANING_LOSSES = f"""
SELECT school_year, district_code, count(*) AS student_years,
    {expand_template("count(*) FILTER (y.#) AS #", "ever_grade_12, bad_sum, over_300, demoted, hand_listed")},
    count(*) FILTER ({expand_template("y.#::INTEGER", "ever_grade_12, bad_sum, over_300, demoted, hand_listed", " + ")} > 1)
        AS several_rules,
    count(*) FILTER (y.kept) AS kept, avg(y.kept::INTEGER) AS kept_share
FROM ({FLAGGED_YEARS}) AS y
GROUP BY school_year, district_code"""

STUDENT_SNAPSHOT = f"""
SELECT student_id, count(*) AS records,
    {expand_template("first(e.# ORDER BY extract_year, record_id) AS first_#", "extract_year, district_code, location_id")},
    max(extract_year) AS last_extract_year,
    {expand_template("last(e.# ORDER BY extract_year, record_id) FILTER (e.# IS NOT NULL) AS #", GRADE_AND_ATTRIBUTES)}
FROM enrolments AS e
WHERE student_id IS NOT NULL
GROUP BY student_id"""

SCHOOL_DIRECTORY = """
SELECT district_code, location_id,
    first(e.school_name ORDER BY extract_year DESC, uses DESC, e.school_name) FILTER (e.school_name IS NOT NULL)
        AS school_name,
    count(DISTINCT e.school_name) AS spellings, min(extract_year) AS first_extract_year,
    max(extract_year) AS last_extract_year, count(DISTINCT student_id) AS students
FROM (
    SELECT *, count(*) OVER (PARTITION BY district_code, location_id, extract_year, school_name) AS uses
    FROM enrolments
    WHERE district_code IS NOT NULL AND location_id IS NOT NULL) AS e
GROUP BY district_code, location_id"""
