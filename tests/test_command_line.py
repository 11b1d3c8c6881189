"""Tests for CLI commands and options. The end-to-end tests cover running the four main jobs in sequence."""

import json

import pytest

from panelcast import cli
from panelcast.sources.releases import Release
from tests.support.compare import collect_sorted_rows
from tests.support.records import make_change, record, write_tables
from tests.support.workbooks import build_workbook_from_records, write_tree


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        cli.main(list(map(str, args)))
        return json.loads(capsys.readouterr().out)

    return run_cli


@pytest.fixture
def read(spark):
    """Read a published table directly from the paths in the CLI output, as an external tool would."""
    return lambda output, table_name, *columns: collect_sorted_rows(
        spark.read.parquet(*output["tables"][table_name]), *columns
    )


@pytest.fixture
def raw_dir(tmp_path):
    """Write raw extracts. Student 1 has conflicting grades in 2022 and no 2019 record; student 2 tests exclusions."""
    extracts = {
        2019: [(3, 1)],
        2020: [(1, 2)],
        2021: [(1, 3)],
        2022: [(1, 4), (1, 9), (2, 1)],
    }
    files = {
        f"{year}_attendance_data.xlsx": build_workbook_from_records(
            record(student_id, year, grade) for student_id, grade in enrolments
        )
        for year, enrolments in extracts.items()
    }
    return write_tree(tmp_path / "raw", files)


def test_merge_and_prepare_apply_cli_options(spark, command, read, raw_dir, tmp_path):
    exclusions_dir = tmp_path / "listed"
    merged_dir = tmp_path / "merged"
    spark.sql(
        "SELECT '2022_attendance_data.xlsx' AS file_path, 4 AS sheet_row"
    ).write.parquet(str(exclusions_dir))
    merge_options = (
        "--repair-year",
        2022,
        "--fallback",
        "unresolved",
        "--exclude",
        exclusions_dir,
    )
    output = command(
        "merge", raw_dir, merged_dir, "--format", "parquet", *merge_options
    )
    assert read(output, "merged", "extract_year", "student_id", "student_grade_level")[
        3:
    ] == [(2022, 1, "4")]

    output = command(
        "prepare",
        merged_dir,
        tmp_path / "tables",
        "--format",
        "parquet",
        "--grade-fill",
        "distance",
    )
    assert read(output, "long", "student_grade_level", "is_imputed") == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert read(output, "wide", "student_id", "student_grade_level_2019") == [(1, 1)]


def test_land_is_idempotent_and_matches_ingest_partition_count(
    command, read, raw_dir, tmp_path
):
    command("land", raw_dir, tmp_path / "landed")
    land_output = command("land", raw_dir, tmp_path / "landed")
    ingest_output = command("ingest", raw_dir, tmp_path / "ingested")
    assert (
        len(read(land_output, "ledger", "file_path"))
        == len(land_output["tables"]["records"])
        == 4
    )
    assert len(ingest_output["tables"]["records"]) == 4


def test_corrected_panel_is_readable_by_external_tools_after_compaction(
    command, read, tmp_path
):
    changes = [
        make_change(1, 0, 1, None),
        make_change(2, 0, 2, record(2, days=(100, 50, 0))),
    ]
    data_dir = write_tables(
        tmp_path / "data", enrolments=[record(1), record(2)], resubmissions=changes
    )
    command(
        "store",
        f"{data_dir}/enrolments.parquet",
        tmp_path / "store",
        "--years",
        "2019-2024",
    )
    correction_output = command(
        "correct", f"{data_dir}/resubmissions.parquet", tmp_path / "store"
    )
    assert read(correction_output, "panel_changes", "student_id", "change_kind") == [
        (1, "removed"),
        (2, "changed"),
    ]
    assert correction_output["to_compact"] == ["panel", "records"]

    compaction_output = command("compact", tmp_path / "store")
    assert compaction_output["to_compact"] == []
    assert read(compaction_output, "panel", "student_id", "attendance_rate") == [
        (2, 0.5)
    ]


def test_query_results_accumulate_in_output_directory(command, read, tmp_path):
    data_dir = write_tables(tmp_path / "data", enrolments=[record(1), record(1)])
    command(
        "query", "resent_records", data_dir, tmp_path / "reports", "--format", "parquet"
    )
    output = command("query", "school_directory", data_dir, tmp_path / "reports")
    assert sorted(output["tables"]) == ["resent_records", "school_directory"]
    assert read(output, "resent_records", "student_id", "copies") == [(1, 2)]


def test_query_applies_years_option_or_rejects_it_if_unsupported(
    command, read, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", enrolments=[record(1, 2019), record(1, 2025)]
    )
    output = command(
        "query",
        "clean_panel",
        data_dir,
        tmp_path,
        "--format",
        "parquet",
        "--years",
        "2020-2025",
    )
    assert read(output, "clean_panel", "school_year") == [(2025,)]
    with pytest.raises(SystemExit, match="takes no --years"):
        command("query", "school_directory", data_dir, tmp_path, "--years", "2020-2025")


def test_learning_curve_length_matches_configured_tree_count(
    spark, command, small_dir, tmp_path
):
    (tmp_path / "settings.json").write_text(
        '{"trees": 25, "learning_rate": 0.3, "max_leaves": 2}'
    )
    command(
        "query",
        "learning_curve",
        small_dir,
        tmp_path,
        "--settings",
        tmp_path / "settings.json",
    )
    curve = collect_sorted_rows(
        Release(spark, str(tmp_path)).read("learning_curve"), "trees", "train_rmse"
    )
    assert [num_trees for num_trees, _ in curve] == list(range(1, 26)) and curve[-1][
        1
    ] < curve[11][1]
