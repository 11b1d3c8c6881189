"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from panelcast.plans import cleaning, duplicates, features, histories, predictions
from panelcast.queries import baselines, inputs, merging
from panelcast.queries.inputs import YEARS
from panelcast.sources.tables import read_table
from tests.support.compare import assert_same_rows

# The JVM interprets longer methods instead of JIT-compiling them, which makes a stage several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_feature_pipeline_uses_one_shuffle_and_no_python_udfs(
    spark, small_dir, plan_of
):
    cleaned = cleaning.clean_histories(
        read_table(spark, small_dir, "enrolments"), YEARS
    )
    plan = plan_of(
        features.build_features(histories.build_wide_table(cleaned, YEARS), YEARS)
    )
    after_shuffle, before_shuffle = plan.split("Exchange ")
    assert "partial_" in before_shuffle and after_shuffle.count("Sort [") == 1
    assert not re.search("Python|Join|Window", plan)


@pytest.mark.parametrize("table", [inputs.long_table, inputs.feature_table])
def test_outlier_detection_and_gap_filling_run_once_per_student(
    spark, small_dir, plan_of, table
):
    plan = plan_of(table(spark, small_dir))
    assert (plan.count(" 300.0"), plan.count("flatten(")) == (1, 1)


def test_exclusions_above_broadcast_threshold_do_not_reshuffle_panel(
    spark, small_dir, plan_of, as_if_huge
):
    assert plan_of(inputs.feature_table(spark, small_dir)).count("Exchange ") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    (scan,) = re.findall(
        "FileScan.*", plan_of(merging.classify_duplicates(spark, small_dir))
    )
    assert "EqualTo(extract_year,2024)" in scan
    scanned_cols = set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))
    assert scanned_cols == {
        "extract_year",
        "student_id",
        "school_name",
        "student_grade_level",
    }


def test_deduplication_avoids_windows_collect_aggregates_and_cross_joins(
    spark, small_dir, plan_of
):
    plan = plan_of(merging.resolve_duplicates(spark, small_dir))
    assert not re.search("Window|collect_list|collect_set|Cartesian|NestedLoop", plan)


def test_deduplication_evaluates_only_duplicated_students_and_salts_placeholder_ids(
    spark, small_dir, plan_of, as_if_huge, monkeypatch
):
    plans = []
    real_materialise = duplicates.materialise
    monkeypatch.setattr(
        duplicates,
        "materialise",
        lambda df: plans.append(plan_of(df)) or real_materialise(df),
    )
    plans.append(plan_of(merging.resolve_duplicates(spark, small_dir)))
    assert [len(re.findall("FileScan.*extracts_new", plan)) for plan in plans] == [2, 1]
    assert all(
        re.search(
            r"Exchange hashpartitioning\(student_id#\d+L, (school#\d+, )?slice#", plan
        )
        for plan in plans
    )


def test_predictions_and_alerts_share_one_shuffle_without_joins(
    spark, small_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(predictions, "checkpoint", lambda df: df)
    baseline = baselines.baseline_predictions(spark, small_dir)
    _, alerts = predictions.build_predictions_and_alerts(baseline, YEARS)
    plan = plan_of(alerts)
    assert (plan.count("Exchange "), plan.count("FileScan"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert assert_same_rows(alerts, predictions.build_alerts_table(baseline, YEARS)) > 0


def test_lowest_forecasts_apply_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    before_shuffle = plan_of(
        baselines.lowest_forecasts_per_school(spark, small_dir)
    ).rpartition("Exchange ")[2]
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "step", [cleaning.encode_records, cleaning.reject_records, cleaning.clean_panel]
)
def test_generated_methods_stay_within_jit_size_limit(spark, small_dir, plan_of, step):
    code = plan_of(step(read_table(spark, small_dir, "enrolments"), YEARS), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        <= JIT_METHOD_SIZE_LIMIT
    )
