"""Check that shuffle partition counts scale with input size and that sorting does not recompute its input."""

from collections.abc import Callable
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, udf
from panelcast.models import scoring
from panelcast.operators import ordering
from panelcast.plans import predictions
from panelcast.queries import cleaning, forecasts, histories, inputs
from panelcast.queries.inputs import YEARS
from panelcast.schema import LONG_COLUMNS, STUDENT, STUDENT_YEAR_KEY
from panelcast.sources import tasks
from panelcast.sources.releases import Release
from panelcast.sources.tables import read_table, stream_table
from panelcast.streaming.corrections import track_school_totals
from tests.support.compare import collect_sorted_rows
from tests.support.records import make_change, record, write_tables

NUM_STUDENTS = 5
NUM_PARTITIONS = 16


@pytest.fixture
def data_dir(tmp_path, configure, monkeypatch) -> str:
    """Write input whose size requires ``NUM_PARTITIONS`` shuffle partitions, in a session configured with two."""
    records = [
        record(student_id, year) for year in YEARS for student_id in range(NUM_STUDENTS)
    ]
    input_dir = write_tables(
        tmp_path / "input tables",
        enrolments=records,
        resubmissions=[make_change(1, 0, 1, None)],
    )
    size_bytes = Path(input_dir, "enrolments.parquet").stat().st_size
    monkeypatch.setattr(
        tasks, "FILE_BYTES_PER_PARTITION", size_bytes / (NUM_PARTITIONS - 1)
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return input_dir


def get_max_stage_tasks_for_group(spark, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def measure_max_stage_tasks(spark, action: Callable[[], object]) -> int:
    job_group = uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return get_max_stage_tasks_for_group(spark, job_group)


def test_student_year_aggregation_scales_partitions_with_input_size(spark, data_dir):
    assert (
        measure_max_stage_tasks(
            spark, lambda: cleaning.collapse_student_years(spark, data_dir).collect()
        )
        == NUM_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_student_snapshot_scales_partitions_with_input_size(spark, data_dir):
    assert (
        measure_max_stage_tasks(
            spark, lambda: cleaning.student_snapshot(spark, data_dir).collect()
        )
        == NUM_PARTITIONS
    )


def test_school_totals_stream_scales_partitions_with_store_size(
    spark, data_dir, tmp_path
):
    changes_df = stream_table(spark, data_dir, "resubmissions")
    records_df = read_table(spark, data_dir, "enrolments")
    query = track_school_totals(changes_df, records_df, YEARS, f"{tmp_path}/out")
    query.awaitTermination()
    assert get_max_stage_tasks_for_group(spark, str(query.runId)) >= NUM_PARTITIONS
    totals_df = Release(spark, f"{tmp_path}/out").read("school_totals")
    assert collect_sorted_rows(totals_df, "school_year", "records") == [
        (year, NUM_STUDENTS - (year == YEARS.first)) for year in YEARS
    ]


def test_history_export_scales_partitions_with_input_size(spark, data_dir):
    assert (
        measure_max_stage_tasks(
            spark, lambda: histories.export_sorted_histories(spark, data_dir)
        )
        >= NUM_PARTITIONS
    )


@pytest.mark.parametrize("guide_key", ["id", "id + 90", "7L", "bigint(NULL)"])
def test_sort_reference_does_not_affect_rows_or_order(spark, monkeypatch, guide_key):
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 10)
    monkeypatch.setattr(ordering, "MAX_RANGE_ROWS", 20)
    keys = [None, -(2**63), *range(50), 50, *range(50, 100), 2**63 - 2, 2**63 - 1]
    df = spark.createDataFrame([(key,) for key in reversed(keys)], "id bigint")
    sorted_df = ordering.sort_by_reference(
        df, "id", spark.range(100).selectExpr(f"{guide_key} AS id")
    )
    assert [key for (key,) in sorted_df.collect()] == keys


def test_wide_table_scales_partitions_with_input_size(spark, data_dir):
    assert (
        measure_max_stage_tasks(spark, lambda: inputs.write_wide_table(spark, data_dir))
        >= NUM_PARTITIONS
    )


def test_sorting_does_not_recompute_predictions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 10)
    monkeypatch.setattr(ordering, "MAX_RANGE_ROWS", 20)
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda student_id: call_count.add(1) or student_id, "bigint"
    ).asNondeterministic()
    student_years_df = spark.range(100).selectExpr(
        "id * 7 % 50 AS student_id", "2025 - id DIV 50 AS school_year"
    )
    placeholder_columns = {
        name: col(STUDENT)
        for name in (*LONG_COLUMNS[2:], *predictions.FORECAST_COLUMNS)
    }
    input_df = student_years_df.withColumns(
        {**placeholder_columns, STUDENT: counting_udf(STUDENT)}
    )
    for output_df, years in zip(
        predictions.build_predictions_and_alerts(input_df, YEARS, student_years_df),
        ([2024, 2025], [2024]),
    ):
        actual = [
            tuple(row)
            for row in output_df.select(*STUDENT_YEAR_KEY, "predictions").collect()
        ]
        assert actual == [
            (student_id, year, student_id) for student_id in range(50) for year in years
        ]
    assert call_count.value == 100


def test_final_forecast_year_does_not_persist_features_for_next_year(spark, data_dir):
    def with_prediction(df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", lit(0.5))

    model = SimpleNamespace(predict=with_prediction)
    forecast_df = scoring.forecast_years_ahead(
        model, inputs.feature_table(spark, data_dir), YEARS, horizon=1
    )
    assert collect_sorted_rows(
        forecast_df, STUDENT, "expected_grade", "prediction"
    ) == [(student_id, 4, 0.5) for student_id in range(NUM_STUDENTS)]
    assert len(spark.read.parquet(*forecast_df.inputFiles()).columns) == 3


def test_backtest_cleaning_scales_partitions_with_input_size(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(forecasts.tuning, "backtest", lambda features, *_: features)
    assert (
        measure_max_stage_tasks(
            spark, lambda: forecasts.backtest_forecaster(spark, data_dir)
        )
        >= NUM_PARTITIONS
    )
