"""Test that more data produces more tasks, not larger ones, even if the session config would use a single task."""

from collections.abc import Callable
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array

from panelcast.models.forecaster import fit_trees
from panelcast.models.settings import Settings
from panelcast.plans import audits
from panelcast.queries import cleaning, corrections, inputs
from panelcast.sources.releases import Release
from panelcast.sources.tables import read_table, stream_table
from panelcast.streaming.corrections import track_school_totals
from tests.support.records import to_arrow_table, make_change, record

NUM_FILES = 12


@pytest.fixture
def data_dir(tmp_path, configure) -> str:
    """Write several single-record files and set the file open cost so that each counts as 16 MB."""
    (tmp_path / "enrolments.parquet").mkdir()
    for i in range(NUM_FILES):
        arrow_table = to_arrow_table([record(i, record_id=i)])
        pq.write_table(arrow_table, tmp_path / "enrolments.parquet" / f"{i}.parquet")
    pq.write_table(
        to_arrow_table([make_change(1, 0, 0, None)], "resubmissions"),
        tmp_path / "resubmissions.parquet",
    )
    scan_conf = {
        "openCostInBytes": "16m",
        "maxPartitionBytes": "1g",
        "minPartitionNum": "1",
    }
    configure({f"spark.sql.files.{name}": value for name, value in scan_conf.items()})
    return str(tmp_path)


def count_tasks_by_stage(spark, action: Callable[[], object]) -> list[int]:
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info]


def test_read_table_preserves_session_config_and_respects_lower_partition_size(
    spark, data_dir, configure
):
    records = read_table(spark, data_dir, "enrolments")
    assert records.sparkSession is spark and records.rdd.getNumPartitions() == NUM_FILES
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    configure({"spark.sql.files.maxPartitionBytes": "2KB"})
    assert read_table(spark, data_dir, "enrolments").rdd.getNumPartitions() > NUM_FILES


def test_records_are_stored_and_read_back_in_small_tasks(spark, data_dir):
    corrected = corrections.apply_resubmissions(spark, data_dir)
    assert (
        corrected.count() == NUM_FILES - 1
        and corrected.rdd.getNumPartitions() >= NUM_FILES
    )


def test_student_years_are_aggregated_in_small_tasks(spark, data_dir):
    assert NUM_FILES in count_tasks_by_stage(
        spark, cleaning.collapse_student_years(spark, data_dir).collect
    )


def test_corrections_stream_sorts_initial_records_in_small_tasks(spark, data_dir):
    changes = stream_table(spark, data_dir, "resubmissions")
    records = read_table(spark, data_dir, "enrolments")
    track_school_totals(
        changes, records, inputs.YEARS, f"{data_dir}/out"
    ).awaitTermination()
    record_paths = Release(spark, f"{data_dir}/out").locations("records")
    assert len(spark.read.parquet(*record_paths).inputFiles()) == NUM_FILES


def test_overlapping_enrolments_audit_is_not_coalesced_into_one_task(spark, configure):
    coalesce_conf = {
        "advisoryPartitionSizeInBytes": "1g",
        "coalescePartitions.parallelismFirst": "false",
    }
    configure(
        {f"spark.sql.adaptive.{name}": value for name, value in coalesce_conf.items()}
    )
    keys = (
        f"xxhash64(id, '{name}') AS {name}"
        for name in ("student_id", "district_code", "location_id")
    )
    df = spark.range(900_000, numPartitions=2).selectExpr(
        *keys, "2024 AS school_year", "9D AS total_days_enrolled"
    )
    assert (
        max(
            count_tasks_by_stage(
                spark, lambda: audits.find_overlapping_enrolments(df).collect()
            )
        )
        > 2
    )


def test_exported_files_are_read_back_in_small_tasks(spark, data_dir):
    exported = inputs.publish_and_read_back(
        "numbers", spark.range(NUM_FILES, numPartitions=NUM_FILES), "csv"
    )
    assert exported.rdd.getNumPartitions() == NUM_FILES


def test_published_table_is_read_back_in_small_tasks(spark, data_dir):
    assert (
        inputs.publish_and_read_back(
            "numbers", spark.range(NUM_FILES, numPartitions=NUM_FILES)
        ).rdd.getNumPartitions()
        == NUM_FILES
    )


def test_snapshots_are_built_in_small_tasks(spark, data_dir):
    assert NUM_FILES in count_tasks_by_stage(
        spark, cleaning.student_snapshot(spark, data_dir).collect
    )


def test_fit_trees_aggregates_histograms_in_one_task_per_core_regardless_of_partition_count(
    spark,
):
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.range(500, numPartitions=2 * num_cores + 1).selectExpr(
        "double(id) AS label"
    )
    train_df = df.withColumn("features", array_to_vector(array("label")))
    assert num_cores in count_tasks_by_stage(
        spark, lambda: fit_trees(train_df, Settings(trees=1, max_leaves=2))
    )
    assert not spark.sparkContext.getConf().contains("spark.default.parallelism")
