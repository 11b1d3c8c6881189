"""XLSX parsing that runs in Python workers, since Spark has no built-in XLSX data source.

Yields the cells of a workbook's first sheet as strings. Styles, dates and formulas are not interpreted.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from functools import lru_cache
from io import BytesIO
from itertools import batched
from string import digits
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

import pyarrow as pa

ROWS_PER_BATCH = 10_000
NUMBER_CACHE_SIZE = 4096

Cells = dict[int, str]


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the elements matching ``tag`` from an XML part, to avoid loading a large sheet's full tree into memory."""
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _read_relationships(archive: ZipFile, part: str, kind: str) -> dict[str, str]:
    """Return the target paths of ``part``'s relationships of type ``kind``, keyed by relationship id."""
    directory, filename = posixpath.split(part)
    relationships = fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{filename}.rels"))
    )
    return {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        for rel in relationships
        if rel.attrib["Type"].endswith(f"/{kind}")
    }


def _extract_text(item: Element, namespace: str) -> str:
    """Return the item's plain text or its concatenated rich text runs, excluding phonetic hints."""
    text_tag = f"{namespace}t"
    return item.findtext(text_tag) or "".join(
        run.findtext(text_tag, "") for run in item.findall(f"{namespace}r")
    )


def _normalise_decimal(number: str) -> str:
    """Convert to plain decimal notation (``3.0`` to ``3``, ``1E-3`` to ``0.001``). Long integer ids keep full precision."""
    if number.removeprefix("-").isdecimal():
        return str(int(number))
    float_repr = repr(float(number) + 0.0)
    return (
        format(Decimal(float_repr), "f")
        if "e" in float_repr
        else float_repr.removesuffix(".0")
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _make_row_reader(
    namespace: str, shared_strings: Sequence[str]
) -> Callable[[Element], Cells]:
    """Build a function that returns a row's non-empty cells, caching parsed column references and numbers."""
    cell_tag, value_tag, inline_tag = (namespace + name for name in ("c", "v", "is"))
    column_number = lru_cache(_column_number)
    normalise_decimal = lru_cache(NUMBER_CACHE_SIZE)(_normalise_decimal)

    def read_row(row: Element) -> Cells:
        cells, column = {}, 0
        for cell in row.findall(cell_tag):
            cell_ref = cell.get("r")
            cell_type = cell.get("t", "n")
            text = cell.findtext(value_tag)
            column = column_number(cell_ref.rstrip(digits)) if cell_ref else column + 1
            if text and cell_type == "s":
                text = shared_strings[int(text)]
            elif text and cell_type == "n":
                text = normalise_decimal(text)
            elif (
                cell_type == "inlineStr" and (item := cell.find(inline_tag)) is not None
            ):
                text = _extract_text(item, namespace)
            if text:
                cells[column] = text
        return cells

    return read_row


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, Cells]]:
    """Yield ``(row_number, cells)`` from the first listed sheet, skipping empty rows and cells.

    Cells are keyed by column number.
    """
    with ZipFile(BytesIO(content)) as archive:
        (workbook_part,) = _read_relationships(archive, "", "officeDocument").values()
        workbook = fromstring(archive.read(workbook_part))
        namespace = workbook.tag.removesuffix("workbook")
        (rel_id,) = (
            value
            for name, value in workbook.find("{*}sheets/{*}sheet").items()
            if name.endswith("}id")
        )
        shared_strings = [
            _extract_text(item, namespace)
            for part in _read_relationships(
                archive, workbook_part, "sharedStrings"
            ).values()
            for item in _iter_elements(archive, part, f"{namespace}si")
        ]
        row_number, read_row = 0, _make_row_reader(namespace, shared_strings)
        for row in _iter_elements(
            archive,
            _read_relationships(archive, workbook_part, "worksheet")[rel_id],
            f"{namespace}row",
        ):
            row_number = int(row.get("r", row_number + 1))
            if cells := read_row(row):
                yield row_number, cells


def _read_sheet(
    path: str, content: bytes, columns: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    headers: Cells = {}
    for rows in batched(iter_first_sheet_rows(content), ROWS_PER_BATCH):
        if rows[0][0] == 1:
            (_, headers), *rows = rows
        index_by_header = {
            text.lower(): index
            for index, text in sorted(headers.items(), reverse=True)
            if text.isascii()
        }
        column_indices = [index_by_header.get(name) for name in columns]
        records = [
            {
                "file_path": path,
                "sheet_row": row_number,
                "cells": [cells.get(index) for index in column_indices],
            }
            for row_number, cells in rows
        ]
        yield pa.RecordBatch.from_pylist(records, schema)
    yield pa.RecordBatch.from_pylist(
        [{"file_path": path, "headers": list(headers.items())}], schema
    )


def decode_batches(
    files: Iterable[pa.RecordBatch], columns: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode each ``(file_path, file_bytes)`` into one ``cells`` row per record, followed by a file metadata row.

    Each workbook is fully parsed before any rows are yielded, so a corrupt or truncated file produces no records.
    Memory use is bounded by the XLSX limit of about a million rows per sheet.
    """
    for batch in files:
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            try:
                decoded = list(_read_sheet(path, content.as_py(), columns, schema))
            except MemoryError:
                raise
            except Exception as exc:
                # Corrupt files raise many different exception types, and one bad file must not fail the others.
                error_message = f"{type(exc).__name__}: {exc}"
                decoded = [
                    pa.RecordBatch.from_pylist(
                        [{"file_path": path, "problem": error_message}], schema
                    )
                ]
            yield from decoded
