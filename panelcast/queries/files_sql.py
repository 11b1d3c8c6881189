"""DuckDB SQL reference implementations of the file queries that do not open a workbook."""

from panelcast.queries.cleaning_sql import (
    DAY_COUNTS,
    RECORD_COLUMNS,
    clean_panel,
    expand_template,
)
from panelcast.queries.histories_sql import long_table_sql, short_history_sql

YEARS_BY_FOLDER = r"""
WITH named AS (
    SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
        split_part(file_path, '/', -1) AS file_name,
        TRY_CAST(regexp_extract(file_name, '^([0-9]{4})_attendance_data\.xlsx$', 1) AS INTEGER) AS year
    FROM workbooks),
folders AS (
    SELECT folder, min(year) AS first_year, max(year) AS last_year, count(year) AS workbook_files,
        count(*) - count(year) AS stray_files, list(year) AS years
    FROM named GROUP BY folder)
SELECT * EXCLUDE (years), coalesce(
    array_to_string([year FOR year IN range(first_year, last_year) IF NOT list_contains(years, year)], ','), ''
) AS missing_years
FROM folders"""

_ID_COLUMNS = "student_id, district_code, location_id"
_EXTRACT_INTEGER = r"regexp_extract(#, '^(-?[0-9]+)(\.0)?$', 1)"

PARSED_LINES = rf"""
WITH split AS (
    SELECT line_id, line_text, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM csv_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'STUDENT_ID,')),
unquoted AS (
    SELECT line_id, len(raw) = 17 AND array_to_string(raw, ',') = line_text AS has_shape,
        [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '') FOR field IN raw] AS fields
    FROM split),
named AS (
    SELECT line_id, has_shape,
        {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(RECORD_COLUMNS.split(","), start=1))}
    FROM unquoted),
typed AS (
    SELECT * REPLACE (
        {expand_template(f"TRY_CAST({_EXTRACT_INTEGER} AS BIGINT) AS #", _ID_COLUMNS)},
        {expand_template(f"TRY_CAST({_EXTRACT_INTEGER} AS INTEGER) AS #", "curr_grade_ord")},
        {expand_template(r"TRY_CAST(regexp_extract(#, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS #", DAY_COUNTS)})
    FROM named),
judged AS (
    SELECT t.*, CASE WHEN NOT t.has_shape THEN 'bad_shape'
        WHEN {expand_template("(n.# IS NOT NULL AND t.# IS NULL)", f"{_ID_COLUMNS}, curr_grade_ord, {DAY_COUNTS}", " OR ")}
        THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM typed AS t JOIN named AS n USING (line_id))
SELECT line_id, status, {expand_template("if(status = 'ok', #, NULL) AS #", RECORD_COLUMNS)} FROM judged"""

TRAINING_TABLES = f"""
WITH from_csv AS ({clean_panel(f"(SELECT line_id AS record_id, * FROM ({PARSED_LINES}) WHERE status = 'ok')")})
SELECT 'long' AS table_name, * FROM ({long_table_sql("from_csv")})
UNION ALL BY NAME
SELECT 'short' AS table_name, * FROM ({short_history_sql("from_csv")})"""
