"""Test every query with an exact result against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from panelcast.queries import (
    baselines,
    baselines_sql,
    cleaning,
    cleaning_sql,
    corrections,
    corrections_sql,
    features,
    features_sql,
    files,
    files_sql,
    histories,
    histories_sql,
    merging,
    merging_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support.compare import assert_same_rows, run_sql
from tests.support.records import write_tables
from tests.support.settings import LARGE_SCALE_SETTINGS

REFERENCE_SQL_BY_QUERY = {
    files.discover_year_range: files_sql.YEARS_BY_FOLDER,
    files.read_merged_csv: files_sql.PARSED_LINES,
    files.prepare_training_tables: files_sql.TRAINING_TABLES,
    merging.harmonise_extracts: merging_sql.HARMONISED_EXTRACTS,
    merging.unknown_codes: merging_sql.UNKNOWN_CODES,
    merging.profile_extracts: merging_sql.EXTRACT_PROFILE,
    merging.classify_duplicates: merging_sql.DUPLICATE_CLASSES,
    merging.check_grade_progression: merging_sql.GRADE_PROGRESSION,
    merging.resolve_duplicates: merging_sql.RESOLVED_RECORDS,
    merging.resolve_duplicates_chained: merging_sql.RESOLVED_YEAR_BY_YEAR,
    merging.repair_demographics: merging_sql.REPAIRED_RECORDS,
    merging.reconcile_merge: merging_sql.MERGE_RECONCILIATION,
    merging.merge_extracts: merging_sql.MERGED_EXTRACTS,
    merging.append_new_year: merging_sql.COHORTS_WITH_NEW_YEAR,
    cleaning.encode_records: cleaning_sql.ENCODED_RECORDS,
    cleaning.rejected_records: cleaning_sql.REJECTED_RECORDS,
    cleaning.resent_records: cleaning_sql.RESENT_RECORDS,
    cleaning.overlapping_enrolments: cleaning_sql.OVERLAPPING_ENROLMENTS,
    cleaning.collapse_student_years: cleaning_sql.STUDENT_YEARS,
    cleaning.flag_outliers: cleaning_sql.OUTLIER_FLAGS,
    cleaning.clean_panel: cleaning_sql.CLEAN_PANEL,
    cleaning.gender_conflicts: cleaning_sql.GENDER_CONFLICTS,
    cleaning.cleaning_losses: cleaning_sql.CLEANING_LOSSES,
    cleaning.student_snapshot: cleaning_sql.STUDENT_SNAPSHOT,
    cleaning.school_directory: cleaning_sql.SCHOOL_DIRECTORY,
    histories.assign_cohorts: histories_sql.COHORTS,
    histories.training_long: histories_sql.LONG_TABLE,
    histories.training_wide: histories_sql.WIDE_TABLE,
    histories.short_history: histories_sql.SHORT_HISTORY,
    histories.export_sorted_histories: histories_sql.SORTED_HISTORIES,
    histories.history_gaps: histories_sql.HISTORY_GAPS,
    histories.impute_grades_by_distance: histories_sql.GRADE_FILLS,
    histories.imputation_error: histories_sql.IMPUTATION_ERROR,
    histories.profile_training_wide: histories_sql.WIDE_PROFILE,
    histories.forecast_coverage: histories_sql.FORECAST_COVERAGE,
    features.build_features: features_sql.FEATURES,
    features.training_matrix: features_sql.TRAINING_MATRIX,
    features.scoring_matrix: features_sql.SCORING_MATRIX,
    features.category_dictionary: features_sql.CATEGORY_DICTIONARY,
    features.school_mean_encoding: features_sql.SCHOOL_MEAN_ENCODING,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.point_in_time_examples: features_sql.POINT_IN_TIME_EXAMPLES,
    baselines.peer_group_means: baselines_sql.PEER_GROUP_MEANS,
    baselines.blended_forecast: baselines_sql.BLENDED_FORECAST,
    baselines.district_outlook: baselines_sql.DISTRICT_OUTLOOK,
    baselines.baseline_forecast: baselines_sql.BASELINE_FORECAST,
    baselines.baseline_predictions: baselines_sql.BASELINE_PREDICTIONS,
    baselines.baseline_alerts: baselines_sql.BASELINE_ALERTS,
    baselines.lowest_forecasts_per_school: baselines_sql.LOWEST_FORECASTS,
    baselines.absence_watchlist: baselines_sql.ABSENCE_WATCHLIST,
    baselines.baseline_backtest: baselines_sql.BASELINE_BACKTEST,
    reports.attendance_rollup: reports_sql.ATTENDANCE_ROLLUP,
    reports.subgroup_attendance: reports_sql.SUBGROUP_ATTENDANCE,
    reports.school_trends: reports_sql.SCHOOL_TRENDS,
    reports.school_feeder_groups: reports_sql.FEEDER_GROUPS,
    reports.school_adjusted_rates: reports_sql.ADJUSTED_RATES,
    corrections.apply_resubmissions: corrections_sql.CORRECTED_RECORDS,
    corrections.refresh_panel: corrections_sql.PANEL_CHANGES,
    streams.stream_student_years: streams_sql.STUDENT_YEAR_TOTALS,
    streams.stream_district_intake: streams_sql.DISTRICT_INTAKE,
    streams.stream_resolve_duplicates: streams_sql.DUPLICATE_DECISIONS,
    streams.stream_corrected_attendance: streams_sql.CORRECTED_SCHOOL_TOTALS,
    streams.stream_resubmission_activity: streams_sql.RESUBMISSION_ACTIVITY,
}


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(tables, small_dir, awkward_dir, tmp_path_factory):
    return {"supplied": small_dir, "awkward": awkward_dir}.get(tables) or write_tables(
        tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="module")
def results(request, spark, tables, data_dir):
    """Run the selected queries concurrently and yield their futures. Edge-case tables use large-scale code paths."""
    session = spark.newSession()
    for name, value in LARGE_SCALE_SETTINGS.items() if tables == "awkward" else ():
        session.conf.set(name, value)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    queries = [case["query"] for case in cases if case["tables"] == tables]
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(session, data_dir).toArrow(), query
            )
            for query in queries
        }


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(results, tables, data_dir, query):
    row_count = assert_same_rows(
        results[query].result(), run_sql(REFERENCE_SQL_BY_QUERY[query], data_dir)
    )
    assert row_count > 0 or tables == "empty"
