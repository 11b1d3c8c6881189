"""Tests for workbook ingestion. Corrupt files are intentional test inputs."""

import re
from collections import defaultdict
from html import unescape
from io import BytesIO
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from panelcast.jobs import merge
from panelcast.queries import files, streams
from panelcast.queries.merging_sql import MERGED_EXTRACTS
from panelcast.schema import RECORD_COLUMNS, RECORD_TYPES
from panelcast.sources.tables import read_table
from panelcast.sources.workbooks import Workbooks
from tests.support.awkward import EDGE_CASE_STRINGS
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.records import to_arrow_table, record, table, write_tables
from tests.support.workbooks import (
    HIDDEN_AND_EMPTY_FILES,
    to_workbook_rows,
    read_workbook_files,
    build_workbook,
    build_workbook_from_records,
    build_workbook_from_xml,
    write_tree,
)

WORKBOOK_FILE_NAME = "2021_attendance_data.xlsx"


def decode(spark, contents: dict[str, bytes]) -> Workbooks:
    return Workbooks(table(spark, to_workbook_rows(contents), "workbooks"))


@pytest.mark.parametrize("inline", [False, True], ids=["shared text", "inline text"])
def test_records_round_trip_regardless_of_column_order(spark, inline):
    records = [
        record(2**62 + i, 2021, days=(180, 170.5, None), school_name=text)
        for i, text in enumerate(EDGE_CASE_STRINGS[1:])
    ]
    content = build_workbook_from_records(records, RECORD_COLUMNS[::-1], inline)
    actual_df = (
        decode(spark, {WORKBOOK_FILE_NAME: content})
        .records()
        .orderBy("sheet_row")
        .drop("file_path", "sheet_row")
    )
    assert [row.asDict() for row in actual_df.collect()] == records


def test_header_matching_is_case_insensitive_and_uses_leftmost_duplicate(spark):
    rows = [
        ["NOTE", "Student_Id", "STUDENT_ID", " school_name", "ſchool_name"],
        [None, 1, 2, "ignored", "ignored"],
        [],
        ["", ""],
        ["Total: 1 record"],
    ]
    records_df = decode(spark, {WORKBOOK_FILE_NAME: build_workbook(rows)}).records()
    assert collect_sorted_rows(
        records_df, "sheet_row", "student_id", "school_name"
    ) == [(2, 1, None), (5, None, None)]


def test_header_audit_counts_each_readable_workbook_once_per_spelling(spark):
    headers = {
        "a": ["STUDENT_ID", "", "STUDENT_ID"],
        "b": [7, "Student_Id", *[None] * 25, "ſtudent_id"],
        "c": [],
    }
    contents = {
        f"{folder}/{WORKBOOK_FILE_NAME}": build_workbook([header, [1]])
        for folder, header in headers.items()
    }
    audit_df = decode(
        spark,
        {
            **contents,
            f"broken/{WORKBOOK_FILE_NAME}": b"PK",
            "stray.xlsx": build_workbook([["NOTE"]]),
        },
    ).header_audit()
    assert collect_sorted_rows(audit_df, *audit_df.columns[1:]) == [
        ("7", None, 1, 2, 1, 1),
        ("STUDENT_ID", "student_id", 1, 2, 1, 3),
        ("Student_Id", "student_id", 1, 2, 2, 2),
        ("ſtudent_id", None, 1, 2, 28, 28),
    ]


def test_cells_are_cast_to_column_type(spark):
    cells = [3.0, 3.5, 1e-7, 1e20, 2**31, "275", "275.0", "n/a", "NaN", "３"]
    header = [
        "student_grade_level",
        "curr_grade_ord",
        "district_code",
        "total_days_present",
    ]
    records_df = decode(
        spark,
        {WORKBOOK_FILE_NAME: build_workbook([header, *([cell] * 4 for cell in cells)])},
    ).records()
    assert [
        row[1:] for row in collect_sorted_rows(records_df, "sheet_row", *header)
    ] == [
        ("3", 3, 3, 3.0),
        ("3.5", None, None, 3.5),
        ("0.0000001", None, None, 1e-7),
        ("100000000000000000000", None, None, 1e20),
        ("2147483648", None, 2**31, 2.0**31),
        ("275", 275, 275, 275.0),
        ("275.0", 275, 275, 275.0),
        ("n/a", None, None, None),
        ("NaN", None, None, None),
        ("３", None, None, None),
    ]


def test_reads_rich_text_and_cells_without_references(spark):
    shared_strings_xml = "<si><t>SCHOOL_NAME</t></si><si><r><t>Elm </t></r><r><t>Park</t></r><rPh><t>hint</t></rPh></si>"
    content = build_workbook_from_xml(
        '<row><c/><c t="s"><v>0</v></c></row><row><c/><c t="s"><v>1</v></c></row>',
        shared_strings_xml,
    )
    assert collect_sorted_rows(
        decode(spark, {WORKBOOK_FILE_NAME: content}).records(),
        "sheet_row",
        "school_name",
    ) == [(2, "Elm Park")]


def test_truncated_sheet_yields_no_partial_records(spark):
    rows_xml = "".join(
        f'<row r="{row_number}"><c><v>1</v></c></row>'
        for row_number in range(1, 25_000)
    )
    workbooks = decode(
        spark,
        {
            f"whole/{WORKBOOK_FILE_NAME}": build_workbook_from_xml(rows_xml),
            f"cut/{WORKBOOK_FILE_NAME}": build_workbook_from_xml(rows_xml + "<row"),
        },
    )
    ledger_rows = collect_sorted_rows(
        workbooks.ledger(), "file_path", "status", "records"
    )
    assert ledger_rows == [
        (f"cut/{WORKBOOK_FILE_NAME}", "unreadable", 0),
        (f"whole/{WORKBOOK_FILE_NAME}", "landed", 24_998),
    ]


@pytest.fixture
def raw_dir(tmp_path):
    valid_workbook = build_workbook_from_records([record(1)])
    contents = {
        "north 100%/2019_attendance_data.xlsx": valid_workbook,
        "north 100%/2021_attendance_data.xlsx": valid_workbook,
        "north 100%/2030_attendance_data.xlsx.tmp": valid_workbook,
        "south/old/2020_attendance_data.xlsx": valid_workbook[:200],
        "south/old/2021_attendance_data.xlsx": valid_workbook,
    }
    return write_tree(tmp_path / "raw files", contents)


def test_ingest_quarantines_unreadable_workbooks(spark, raw_dir, tmp_path):
    result = merge.ingest_workbooks(spark, raw_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(result.read("records"), "extract_year", "file_path") == [
        (2019, "north 100%/2019_attendance_data.xlsx"),
        (2021, "north 100%/2021_attendance_data.xlsx"),
        (2021, "south/old/2021_attendance_data.xlsx"),
    ]
    ((path, reason),) = collect_sorted_rows(
        result.read("unreadable_workbooks"), "file_path", "reason"
    )
    assert path == "south/old/2020_attendance_data.xlsx" and "zip" in reason


def test_merge_discovers_years_and_reports_missing_years(spark, raw_dir, tmp_path):
    result = merge.merge_workbooks(spark, raw_dir, str(tmp_path / "out"))
    assert result.notes["years"] == [2019, 2021]
    assert result.read("merged").count() == 3
    missing_years = collect_sorted_rows(
        result.read("missing_years"), "folder", "extract_year"
    )
    assert missing_years == [
        ("north 100%", 2020),
        ("south/old", 2019),
        ("south/old", 2020),
    ]


@pytest.mark.parametrize(
    "job, name",
    [(merge.ingest_workbooks, "records"), (merge.merge_workbooks, "merged")],
)
def test_reads_hidden_folders_and_quarantines_empty_files(spark, tmp_path, job, name):
    result = job(
        spark,
        write_tree(tmp_path / "raw", HIDDEN_AND_EMPTY_FILES),
        str(tmp_path / "out"),
    )
    expected = [
        (".x/_y/2021_attendance_data.xlsx", 2),
        ("_north/2023_attendance_data.xlsx", 1),
    ]
    assert collect_sorted_rows(result.read(name), "file_path", "student_id") == expected
    assert collect_sorted_rows(result.read("unreadable_workbooks"), "file_path") == [
        ("failed/2022_attendance_data.xlsx",)
    ]


def test_merge_raises_when_no_workbooks_are_found(spark, tmp_path):
    with pytest.raises(ValueError, match="no file is named"):
        merge.merge_workbooks(
            spark,
            write_tree(tmp_path / "raw", {"notes.txt": b"x"}),
            str(tmp_path / "out"),
        )


def parse_sheet_with_regex(content: bytes) -> dict[int, dict[str, str]]:
    """Return cell text by row number and column letter, as a naive reference parser for the supplied workbooks."""
    with ZipFile(BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[
        1
    ]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*Target="([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        r"<si><t[^>]*>([^<]*)</t></si>", parts.get("xl/sharedStrings.xml", "")
    )
    rows = defaultdict(dict)
    for column_letter, row_number, attributes, inner_xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    ):
        value = re.sub("<[^>]*>", "", inner_xml)
        if text := unescape(
            shared_strings[int(value)] if attributes == ' t="s"' else value
        ):
            rows[int(row_number)][column_letter] = text
    return rows


@pytest.fixture(scope="module")
def supplied_sheets(medium_dir):
    sheets = {}
    for path, content in read_workbook_files(medium_dir).items():
        if re.search(r"/\d{4}_attendance_data\.xlsx$", path):
            try:
                sheets[path] = parse_sheet_with_regex(content)
            except BadZipFile:
                sheets[path] = None
    return sheets


def read_sorted_records(spark, data_dir: str) -> pa.Table:
    return (
        Workbooks(read_table(spark, data_dir, "workbooks"))
        .records()
        .orderBy("file_path", "sheet_row")
        .toArrow()
    )


@pytest.fixture(scope="module")
def supplied_records(spark, medium_dir):
    return read_sorted_records(spark, medium_dir)


def parse_year_from_path(path: str) -> int:
    return int(path.rpartition("/")[2][:4])


def test_supplied_records_match_reference_parser(supplied_sheets, supplied_records):
    def cast_cell(text, data_type):
        if text is None or data_type == "string":
            return text
        if data_type == "double":
            return float(text) if re.fullmatch(r"-?[0-9.]+", text) else None
        return int(text) if re.fullmatch(r"-?[0-9]+", text) else None

    expected = []
    for path, rows in sorted(supplied_sheets.items()):
        for row_number in sorted((rows or {}).keys() - {1}):
            cells = {
                header.lower(): rows[row_number].get(column_letter)
                for column_letter, header in rows[1].items()
            }
            values = {
                name: cast_cell(cells.get(name), data_type)
                for name, data_type in RECORD_TYPES.items()
            }
            expected.append(
                {
                    "file_path": path,
                    "sheet_row": row_number,
                    "extract_year": parse_year_from_path(path),
                    **values,
                }
            )
    assert supplied_records.to_pylist() == expected


def test_header_audit_matches_reference_parser(spark, medium_dir, supplied_sheets):
    readable_sheets = {
        path: rows for path, rows in supplied_sheets.items() if rows is not None
    }
    header_positions = defaultdict(list)
    for path, rows in readable_sheets.items():
        for column_letter, header in rows[1].items():
            header_positions[parse_year_from_path(path), header].append(
                ord(column_letter) - ord("A") + 1
            )
    expected = []
    for (year, header), positions in sorted(header_positions.items()):
        column = header.lower() if header.lower() in RECORD_COLUMNS else None
        missing_count = sum(
            parse_year_from_path(path) == year for path in readable_sheets
        ) - len(positions)
        expected.append(
            (
                year,
                header,
                column,
                len(positions),
                missing_count,
                min(positions),
                max(positions),
            )
        )
    audit_df = files.audit_workbook_headers(spark, medium_dir)
    assert collect_sorted_rows(audit_df, *audit_df.columns) == expected


def test_landing_ledger_includes_every_supplied_file(
    spark, medium_dir, supplied_sheets, supplied_records
):
    expected = []
    for path in sorted(read_workbook_files(medium_dir)):
        student_ids = supplied_records.filter(pc.field("file_path") == path)[
            "student_id"
        ].to_pylist()
        if path in supplied_sheets:
            status = "unreadable" if supplied_sheets[path] is None else "landed"
            expected.append(
                (
                    path,
                    status,
                    parse_year_from_path(path),
                    len(student_ids),
                    len(set(student_ids) - {None}),
                )
            )
        else:
            expected.append((path, "stray", None, 0, 0))
    ledger_df = streams.stream_land_workbooks(spark, medium_dir)
    assert collect_sorted_rows(ledger_df, *ledger_df.columns) == expected


@pytest.fixture
def awkward_workbooks_dir(awkward_dir, tmp_path):
    """Write the edge-case extracts as workbooks, splitting each year's records across three office folders."""
    records_by_path = defaultdict(list)
    for table_name in ("extracts_old", "extracts_new"):
        for row in run_sql(f"FROM {table_name}", awkward_dir).to_pylist():
            records_by_path[
                f"office {row['record_id'] % 3}/{row['extract_year']}_attendance_data.xlsx"
            ].append(row)
    return write_tables(
        tmp_path,
        workbooks=to_workbook_rows(
            {
                path: build_workbook_from_records(rows)
                for path, rows in records_by_path.items()
            }
        ),
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_workbooks_dir"])
def test_merged_workbooks_match_merged_extracts_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = read_sorted_records(spark, data_dir)
    ingested = records.append_column("record_id", pa.array(range(records.num_rows)))
    expected = run_sql(
        f"""
        WITH extracts_old AS (FROM ingested WHERE extract_year <= 2023),
            extracts_new AS (FROM ingested WHERE extract_year >= 2024)
        SELECT file_path, sheet_row, merged.* EXCLUDE (record_id)
        FROM ({MERGED_EXTRACTS}) AS merged JOIN ingested USING (record_id)""",
        ingested=ingested,
        excluded_records=to_arrow_table([], "excluded_records"),
    )
    assert (
        0
        < assert_same_rows(files.merge_workbooks(spark, data_dir), expected)
        < ingested.num_rows
    )
