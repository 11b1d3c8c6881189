"""Test that preparing the training tables avoids recomputation and unnecessary per-record work."""

import re

import pytest

from panelcast.jobs import prepare
from panelcast.plans import cleaning, histories
from panelcast.queries.inputs import YEARS
from panelcast.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.records import record, table, write_tables


@pytest.mark.parametrize("grade_fill", ["step", "distance"])
def test_long_and_wide_tables_share_one_gap_filled_checkpoint(
    spark, tmp_path, monkeypatch, grade_fill
):
    complete = [record(1, year) for year in YEARS]
    with_gaps = [
        record(2, year, days=(180, year - 1870.5, 2))
        for year in (2019, 2020, 2022, 2023)
    ]
    late_entrant = [
        record(3, year, grade)
        for year, grade in zip(range(2021, 2025), ("PK", "KF", 1, 2))
    ]
    short_history = [record(4, year) for year in (2022, 2024)]
    records = table(spark, complete + with_gaps + late_entrant + short_history)
    checkpoints = []
    real_checkpoint = prepare.checkpoint_in_small_tasks
    monkeypatch.setattr(
        prepare,
        "checkpoint_in_small_tasks",
        lambda df: checkpoints.append(real_checkpoint(df)) or checkpoints[-1],
    )

    release = prepare.prepare_records(
        records, YEARS, str(tmp_path), file_format="parquet", grade_fill=grade_fill
    )

    (checkpoint,) = checkpoints
    assert [
        len(history)
        for _, history in collect_sorted_rows(checkpoint, "student_id", "history")
    ] == [6, 6, 6, 2]
    cleaned = cleaning.clean_histories(records, YEARS)
    assert (
        assert_same_rows(
            release.read("long"), histories.build_long_table(cleaned, YEARS, grade_fill)
        )
        == 18
    )
    assert (
        assert_same_rows(
            release.read("wide"), histories.build_wide_table(cleaned, YEARS, grade_fill)
        )
        == 3
    )
    assert (
        assert_same_rows(
            release.read("short"), histories.build_short_history(cleaned, YEARS)
        )
        == 2
    )


def test_rejection_reason_is_computed_only_for_invalid_records(spark, tmp_path, capsys):
    records = [
        record(1),
        record(2, school_year=None),
        record(3, school_year="soon"),
        record(4, 1999),
    ]
    data_dir = write_tables(tmp_path, enrolments=records)
    rejected = cleaning.reject_records(read_table(spark, data_dir, "enrolments"), YEARS)
    expected = [(2, "missing_value"), (3, "unreadable"), (4, "year_out_of_range")]
    assert collect_sorted_rows(rejected, "student_id", "reason") == expected
    rejected.explain()
    assert re.findall("(Generate|Filter|FileScan) ", capsys.readouterr().out) == [
        "Generate",
        "Filter",
        "FileScan",
    ]
