"""Expected final results of the streaming queries, written as DuckDB batch SQL over the full tables."""

from panelcast.queries.cleaning_sql import (
    DAY_COUNTS,
    STUDENT_YEARS,
    validated_records_sql,
    encoded_records_sql,
)
from panelcast.queries.corrections_sql import CORRECTED_RECORDS
from panelcast.queries.merging_sql import FLAGGED_DUPLICATES

STUDENT_YEAR_TOTALS = f"""
SELECT student_id, school_year, records, district_code, location_id, student_grade_level, {DAY_COUNTS},
    total_days_present / nullif(total_days_enrolled, 0) AS attendance_rate
FROM ({STUDENT_YEARS})"""

DISTRICT_INTAKE = f"""
SELECT extract_year, district_code, count(*) AS records, count(reason) AS unusable,
    count(*) FILTER (reason IS NULL AND read_school_year < extract_year) AS late_records,
    coalesce(sum(total_days_enrolled) FILTER (reason IS NULL), 0) AS days_enrolled,
    coalesce(sum(total_days_present) FILTER (reason IS NULL), 0) AS days_present,
    days_present / nullif(days_enrolled, 0) AS pooled_rate
FROM ({validated_records_sql("enrolments")})
GROUP BY extract_year, district_code"""

DUPLICATE_DECISIONS = f"""
SELECT record_id, student_id, bucket, branch IS NOT NULL AS kept, branch FROM ({FLAGGED_DUPLICATES})"""

CORRECTED_SCHOOL_TOTALS = f"""
SELECT school_year, district_code, location_id, count(*) AS records, sum(total_days_enrolled) AS days_enrolled,
    sum(total_days_present) AS days_present, days_present / nullif(days_enrolled, 0) AS pooled_rate
FROM ({encoded_records_sql(f"({CORRECTED_RECORDS})")})
GROUP BY school_year, district_code, location_id"""

RESUBMISSION_ACTIVITY = """
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, district_code, count(DISTINCT change_id) AS changes,
    count(DISTINCT change_id) FILTER (is_withdrawal) AS withdrawals
FROM resubmissions
GROUP BY sent_day, district_code"""
