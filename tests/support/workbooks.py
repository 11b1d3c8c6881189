"""Helpers for building small XLSX workbooks in tests."""

from collections.abc import Iterable, Mapping, Sequence
from io import BytesIO
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow.parquet as pq

from panelcast.schema import RECORD_COLUMNS
from tests.support.records import record

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_NOTES_SHEET_ROW = '<row r="2"><c><v>1</v></c></row>'
_COLUMN_LETTERS = [first + second for first in ("", "A") for second in ascii_uppercase]


def _build_relationships_xml(*relationships: tuple[str, str, str]) -> str:
    entries = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"


def build_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook with ``rows_xml`` in its first listed sheet. A notes sheet precedes it in the archive."""
    parts = {
        "_rels/.rels": _build_relationships_xml(
            ("book", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
        '<sheet name="Export" sheetId="2" r:id="data"/><sheet name="About" sheetId="1" r:id="remark"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("remark", "worksheet", "worksheets/sheet1.xml"),
            ("data", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("texts", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{_NOTES_SHEET_ROW}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(rows: Iterable[Sequence], inline: bool = False) -> bytes:
    """Build a workbook from rows of numbers and strings, omitting cells whose value is None."""
    shared_strings = []

    def build_cell_xml(cell_ref: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = ""
    for row_number, row in enumerate(rows, start=1):
        cells = (
            build_cell_xml(f"{letter}{row_number}", value)
            for letter, value in zip(_COLUMN_LETTERS, row)
        )
        rows_xml += f'<row r="{row_number}">{"".join(cells)}</row>'
    return build_workbook_from_xml(rows_xml, "".join(shared_strings))


def build_workbook_from_records(
    records: Iterable[Mapping], columns: Sequence[str] = RECORD_COLUMNS, inline=False
) -> bytes:
    header = [name.upper() for name in columns]
    return build_workbook(
        [header, *([row[name] for name in columns] for row in records)], inline
    )


def to_workbook_rows(files: Mapping[str, bytes]) -> list[dict]:
    """Convert a mapping of file paths to contents into rows of the ``workbooks`` table."""
    return [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]


def read_workbook_files(data_dir: str) -> dict[str, bytes]:
    return {
        row["file_path"]: row["file_bytes"]
        for row in pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    }


def write_tree(root_dir: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(content)
    return str(root_dir)


# Spark's built-in file listing skips these files.
HIDDEN_AND_EMPTY_FILES = {
    "_north/2023_attendance_data.xlsx": build_workbook_from_records([record(1, 2023)]),
    ".x/_y/2021_attendance_data.xlsx": build_workbook_from_records([record(2, 2021)]),
    "failed/2022_attendance_data.xlsx": b"",
    "failed/.upload.gz": b"not compressed",
}
