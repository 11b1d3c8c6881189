"""Small input tables with frequent edge cases. All data is synthetic and deliberately corrupted."""

import csv
from collections.abc import Iterator
from io import StringIO
from pathlib import Path
from random import Random

from panelcast.schema import DAY_COUNTS, RECORD_COLUMNS
from tests.support.records import make_change, assign_record_ids, record, write_tables
from tests.support.workbooks import to_workbook_rows

PLACEHOLDER_STUDENT = 999_999_999
EDGE_CASE_STRINGS = [
    "",
    " ",
    " lead",
    "trail ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rreturn",
    "back\\slash",
]
EDGE_CASE_STRINGS += [
    "#hash",
    "null",
    "NaN",
    "é",
    "é",
    "～",
    "\U0001f3eb",
    "long " * 200,
]

_EDGE_CASE_VALUES = {
    "school_year": [
        "2021",
        "2021-22",
        "SY21/22",
        "2091-2092",
        "2018-2019",
        " 2022-2023",
        "2020–2021",
        "",
        "2020\n",
    ],
    "student_grade_level": [
        "3.0",
        "03",
        " 3",
        "3\n",
        "pk",
        "OS",
        "KF",
        "PK",
        "３",
        "-0",
        "3.5",
        "1234567890",
        "12",
        "",
    ],
    "student_gender": ["Male", "Female", "Male ", "X", ""],
    "ethnic_code": ["c", "MR ", "", "Asian"],
    "hispanic_ind": ["yes", "1", "7.0"],
    "economic_code": ["f", "0", "R", "2"],
    "special_ed_code": ["?", "1", "-1"],
    "eng_prof_code": ["nt", "3.0", "6", "٣"],
    "district_name": EDGE_CASE_STRINGS,
    "school_name": EDGE_CASE_STRINGS,
    "district_code": [-5, 0, 2**40],
    **dict.fromkeys(
        DAY_COUNTS, [float("nan"), float("inf"), -0.0, 0.0, -1.0, 0.25, 300.0, 301.0]
    ),
}
_NEW_CODES = {
    "student_gender": {"Male": "M", "Female": "F"},
    "ethnic_code": {
        "A": "Asian",
        "B": "Black or African American",
        "MR": "Multi-Racial",
    },
    "student_grade_level": {"-1": "PK", "0": "KF"},
}
_FLAG_ENCODINGS = {None: None, "Yes": 1, "F": 1, "Y": 1, "No": 0, "N": 0}


def _generate_history(
    rng: Random, student_id: int, last_year: int, repeats: float
) -> Iterator[dict]:
    initial_grade = rng.randint(-4, 8)
    school = rng.randrange(12)
    demographics = {
        "student_gender": rng.choice(["Male", "Female"]),
        "ethnic_code": rng.choice(["A", "B", "MR"]),
        "economic_code": rng.choice("FRN"),
    }
    never_enrolled = rng.random() < 0.04
    for year in range(rng.choice([2019, 2019, 2019, 2021, 2023]), last_year + 1):
        grade = initial_grade + year - 2019
        if grade < -1 or rng.random() < 0.08:
            continue
        n_enrolments = rng.choice([2, 2, 3, 4]) if rng.random() < repeats else 1
        for _ in range(n_enrolments):
            school = rng.randrange(12) if rng.random() < 0.2 else school
            days_enrolled = (
                0
                if never_enrolled or rng.random() < 0.03
                else rng.randint(168, 185) // n_enrolments
            )
            days_absent = min(days_enrolled, rng.randint(0, 40) / 2)
            yield record(
                student_id,
                year,
                grade + (rng.choice([0, 0, -1, 1, 2]) if n_enrolments > 1 else 0),
                (days_enrolled, days_enrolled - days_absent, days_absent // 2),
                extract_year=min(year + (rng.random() < 0.05), last_year),
                district_code=school % 3,
                location_id=school % 4,
                school_name=f"School {school}",
                **demographics,
            )


def _generate_records(
    rng: Random, n_students: int, last_year: int, repeats: float = 0.15
) -> list[dict]:
    """Generate histories with random edge cases and nulls. A third of the records belong to the placeholder student."""
    records = [
        row
        for student_id in range(-3, n_students)
        for row in _generate_history(rng, student_id, last_year, repeats)
    ]
    records += [
        {**row, "student_id": PLACEHOLDER_STUDENT}
        for row in rng.sample(records, len(records) // 2)
    ]
    for row in records:
        if rng.random() < 0.3:
            column = rng.choice(
                [
                    *_EDGE_CASE_VALUES,
                    "school_name",
                    "school_name",
                    "student_grade_level",
                ]
            )
            row[column] = rng.choice(_EDGE_CASE_VALUES[column])
        if rng.random() < 0.1:
            row[
                rng.choice(
                    [
                        *RECORD_COLUMNS,
                        *["student_gender", "school_name", "student_grade_level"] * 3,
                    ]
                )
            ] = None
    records += rng.choices(records, k=len(records) // 25)
    rng.shuffle(records)
    return assign_record_ids(records)


def _to_new_layout(row: dict) -> dict:
    flags = {
        name: _FLAG_ENCODINGS.get(row[name], 9)
        for name in ("hispanic_ind", "economic_code", "special_ed_code")
    }
    return {
        **row,
        **flags,
        **{name: codes.get(row[name], row[name]) for name, codes in _NEW_CODES.items()},
    }


def _generate_changes(rng: Random, records: list[dict]) -> list[dict]:
    """Generate corrections with tied timestamps, duplicates and unknown record IDs. A third target a single record."""
    changes = []
    for change_id in range(300):
        original = records[0] if change_id % 3 == 0 else rng.choice(records[:250])
        record_id = (
            original["record_id"] if rng.random() < 0.9 else 10**6 + rng.randrange(8)
        )
        reassigned = {**original, "student_id": rng.choice(records)["student_id"]}
        updates = [
            {**original, "total_days_present": 20.5},
            {**original, "student_grade_level": "12"},
        ]
        new_record = rng.choice([None, original, reassigned, *updates])
        changes.append(
            make_change(change_id, rng.randrange(0, 96, 7), record_id, new_record)
        )
    changes += rng.choices(changes, k=30)
    rng.shuffle(changes)
    return changes


def _generate_csv_lines(rng: Random) -> Iterator[dict]:
    header = ",".join(RECORD_COLUMNS).upper()
    for row in _generate_records(rng, 120, 2024):
        buffer = StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            row[name] for name in RECORD_COLUMNS
        )
        line = buffer.getvalue().replace("\r", "").replace("\n", "")
        malformed = [
            header,
            "",
            " ",
            line[:25],
            line + ",",
            line + '"',
            '"' + line,
            " " + line,
            "9" * 19 + line,
        ]
        malformed += [
            line.replace(",1,", ",1.0,"),
            line.replace(",1,", ",n/a,"),
            line.replace(",1,", ",2147483648,"),
        ]
        yield {
            "line_id": 7 * row["record_id"],
            "line_text": rng.choice(malformed) if rng.random() < 0.1 else line,
        }


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    enrolments = _generate_records(rng, 220, 2024)
    extracts = _generate_records(rng, 220, 2025, repeats=0.45)
    excluded_years = [
        {"student_id": rng.randrange(220), "school_year": rng.randint(2018, 2025)}
        for _ in range(30)
    ]
    excluded_records = [
        {"record_id": row["record_id"]} for row in rng.choices(extracts, k=150)
    ]
    paths = [
        "2020_attendance_data.xlsx",
        "/2024_attendance_data.xlsx",
        "a/",
        "a\nb/0999_attendance_data.xlsx",
    ]
    paths += [
        "a\nb/1002_attendance_data.xlsx",
        "c/2021_Attendance_Data.xlsx",
        "c/2021_attendance_data.xlsx\n",
    ]
    return write_tables(
        folder,
        enrolments=enrolments,
        extracts_old=[row for row in extracts if row["extract_year"] <= 2023],
        extracts_new=[
            _to_new_layout(row) for row in extracts if row["extract_year"] >= 2024
        ],
        resubmissions=_generate_changes(rng, enrolments),
        excluded_years=[
            *excluded_years,
            *excluded_years[:5],
            {"student_id": 4},
            {"school_year": 2021},
        ],
        excluded_records=[*excluded_records, {"record_id": None}, {"record_id": -1}],
        csv_lines=_generate_csv_lines(rng),
        workbooks=to_workbook_rows(dict.fromkeys(paths, b"")),
    )
