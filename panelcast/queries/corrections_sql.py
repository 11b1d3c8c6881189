"""DuckDB SQL reference implementations of the correction queries."""

from panelcast.queries.cleaning_sql import (
    CLEAN_PANEL,
    DAY_COUNTS,
    DESCRIPTIVE_COLUMNS,
    clean_panel,
    expand_template,
)

CORRECTED_RECORDS = f"""
WITH winners AS (
    FROM resubmissions QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sent_at DESC, change_id DESC) = 1)
SELECT record_id, change_id, extract_year, {DESCRIPTIVE_COLUMNS}, {expand_template("if(isnan(#), NULL, #) AS #", DAY_COUNTS)}
FROM (FROM winners WHERE NOT is_withdrawal UNION ALL BY NAME FROM enrolments ANTI JOIN winners USING (record_id))"""

CORRECTED_PANEL = clean_panel(f"({CORRECTED_RECORDS})", "excluded_years")

PANEL_CHANGES = f"""
WITH old_panel AS ({CLEAN_PANEL}), new_panel AS ({CORRECTED_PANEL})
SELECT 'added' AS change_kind, * FROM new_panel ANTI JOIN old_panel USING (student_id, school_year)
UNION ALL
SELECT 'removed', * FROM old_panel ANTI JOIN new_panel USING (student_id, school_year)
UNION ALL
SELECT 'changed', * FROM (FROM new_panel EXCEPT FROM old_panel) SEMI JOIN old_panel USING (student_id, school_year)"""
