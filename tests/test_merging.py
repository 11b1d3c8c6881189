import pytest

from panelcast.jobs import merge
from panelcast.plans import duplicates, merging
from panelcast.sources.tables import read_with_schema
from tests.support.compare import collect_sorted_rows
from tests.support.records import record, table


@pytest.fixture(scope="module")
def extract(spark):
    """Build records 1-17: three grade conflicts, a transfer, a grade-and-school conflict, a duplicate, and three non-duplicates."""
    enrolments = [
        (1, 4, "A"),
        (1, 6, "A"),
        (1, 5, "A"),
        (2, -1, "A"),
        (2, 0, "A"),
        (3, 5, "A"),
        (3, 7, "A"),
    ]
    enrolments += [
        (4, 2, "A"),
        (4, 2, "B"),
        (4, 2, "A"),
        (5, 2, "A"),
        (5, 3, "B"),
        (6, 2, "A"),
        (6, "02", "A"),
    ]
    enrolments += [(7, 2, "A"), (None, 2, "A"), (None, 2, "A")]
    return table(
        spark,
        [
            record(student_id, 2024, grade, school_name=school)
            for student_id, grade, school in enrolments
        ],
    )


@pytest.fixture(scope="module")
def priors(spark):
    return duplicates.get_prior_grades(
        table(spark, [record(1, 2023, 3), record(3, 2023, 1), record(3, 2023, 4)])
    )


def test_classifies_duplicates_by_conflicting_columns(extract):
    expected = [
        (1, "grade"),
        (2, "grade"),
        (3, "grade"),
        (4, "school"),
        (5, "both"),
        (6, "other"),
    ]
    assert (
        collect_sorted_rows(
            duplicates.classify_duplicates(extract), "student_id", "bucket"
        )
        == expected
    )


def test_resolves_duplicates_by_conflict_type(extract, priors):
    branch_by_record_id = dict(
        collect_sorted_rows(
            duplicates.resolve_duplicates(extract, priors), "record_id", "branch"
        )
    )
    assert branch_by_record_id == {
        1: 3,
        2: 4,
        4: 3,
        5: 4,
        7: 4,
        9: 2,
        10: 2,
        12: 5,
        13: 1,
        15: 0,
        16: 0,
        17: 0,
    }


def test_fallback_can_be_limited_to_unresolved_students(extract, priors):
    resolved_df = duplicates.resolve_duplicates(
        extract, priors, fallback="unresolved"
    ).where("student_id <= 3")
    assert collect_sorted_rows(resolved_df, "record_id", "branch") == [
        (1, 3),
        (4, 3),
        (7, 4),
    ]


def test_deduplicates_each_year_using_resolved_prior_year_records(spark):
    grades_by_year = {2019: [1, 2], 2020: [2, 3, 9], 2021: [3, 4, 4], 2023: [5, 6]}
    records_df = table(
        spark,
        [
            record(1, year, grade)
            for year in grades_by_year
            for grade in grades_by_year[year]
        ],
    )
    resolved_rows = collect_sorted_rows(
        duplicates.resolve_duplicates_by_year(records_df),
        "extract_year",
        "grade",
        "branch",
    )
    assert resolved_rows == [
        (2019, 2, 4),
        (2020, 3, 3),
        (2021, 4, 3),
        (2021, 4, 3),
        (2023, 6, 4),
    ]


def test_imputes_gender_from_prior_year_at_same_school_then_from_mode(spark):
    genders = {1: "Male", 2: None, 3: None}
    resolved_df = table(
        spark,
        [
            record(student_id, student_gender=gender, ethnic_code=None)
            for student_id, gender in genders.items()
        ],
    )
    prior_records = [
        record(2, 2023, student_gender=gender) for gender in (None, "Female", "Male")
    ]
    prior_records.append(record(3, 2023, student_gender="Male", school_name="B"))
    repaired_df = merging.repair_demographics(resolved_df, table(spark, prior_records))
    # The genders are tied after the prior-year fill, so the mode is the value that sorts first.
    expected = [
        (1, "Male", "own", "C"),
        (2, "Female", "prior", "C"),
        (3, "Female", "mode", "C"),
    ]
    assert (
        collect_sorted_rows(
            repaired_df, "student_id", "student_gender", "gender_source", "ethnic_code"
        )
        == expected
    )


def test_gender_stays_null_when_all_values_are_null(spark):
    repaired_df = merging.repair_demographics(
        table(spark, [record(1, student_gender=None)]), table(spark, [])
    )
    assert collect_sorted_rows(repaired_df, "student_gender", "gender_source") == [
        (None, "mode")
    ]


def test_exclusions_apply_after_deduplication_and_only_to_repair_year(spark):
    records_df = table(
        spark, [record(1, 2024), record(1, 2024), record(1, 2025), record(1, 2025)]
    )
    exclusions_df = spark.createDataFrame(
        [(1,), (1,), (3,), (None,)], "record_id bigint"
    )
    assert collect_sorted_rows(
        merging.merge(records_df, exclusions_df), "record_id"
    ) == [(3,), (4,)]


def test_rejects_extract_missing_required_column(spark, tmp_path):
    valid_df = table(spark, [record(1, 2023)])
    with pytest.raises(ValueError, match="new layout lacks the columns ethnic_code"):
        merge.merge_extracts(
            valid_df, valid_df.drop("ethnic_code"), str(tmp_path / "merged")
        )
    valid_df.drop("ethnic_code").write.parquet(str(tmp_path / "old"))
    with pytest.raises(ValueError, match="lacks the columns ethnic_code"):
        read_with_schema(spark, str(tmp_path / "old"), "extracts_old")


def test_add_extracts_overwrites_only_target_year_partition(spark, tmp_path):
    old_df = table(spark, [record(1, 2023)])
    initial_release = merge.merge_extracts(
        old_df, table(spark, [record(1, 2024)]), str(tmp_path)
    )
    merge.add_extracts(
        old_df,
        table(spark, [record(1, 2025), record(2, 2025)]),
        2025,
        initial_release.folder,
    )
    updated_release = merge.add_extracts(
        old_df, table(spark, [record(3, 2025)]), 2025, initial_release.folder
    )
    assert collect_sorted_rows(
        updated_release.read("merged"), "extract_year", "student_id"
    ) == [(2023, 1), (2024, 1), (2025, 3)]
    assert updated_release.locations("merged")[:2] == initial_release.locations(
        "merged"
    )
