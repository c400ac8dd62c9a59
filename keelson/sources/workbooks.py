"""Workbook ingest: a folder of .xlsx files decoded into sheet cells in parallel.

Each workbook is one binary file; Spark lists and distributes the files and
every task decodes the workbooks it was given into cell rows (workbook,
sheet, row, column, text, kind), the layout the sheet import reads.  An
.xlsx file is a zip of XML parts: the workbook part names the sheets, a
relationship part points each sheet at its XML, and text cells refer to a
shared string table.  Sheet XML is parsed as a stream and emitted in
batches, so a task holds one batch of cells, not a whole sheet.

A file cannot be split, so one very large workbook is one task; workbooks
are spread over tasks by the file scan.
"""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from keelson.schemas import SHEET_CELLS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Cells emitted per batch by one task.
CELL_BATCH = 50_000

CELL_COLUMNS = [f.name for f in SHEET_CELLS.fields]


def cell_position(ref: str) -> tuple[int, int]:
    """(row, column) of an A1-style reference, both 1-based: 'AB12' is (12, 28)."""
    col = 0
    i = 0
    while i < len(ref) and ref[i].isalpha():
        col = col * 26 + (ord(ref[i].upper()) - ord("A") + 1)
        i += 1
    return int(ref[i:]), col


def _text(el: ElementTree.Element) -> str:
    """All text under ``el``: rich text keeps its runs' text, phonetic guides are left out."""
    return "".join(t.text or "" for part in el if part.tag != f"{_MAIN}rPh" for t in part.iter(f"{_MAIN}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall(f"{_MAIN}si")]


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) of every sheet, in workbook order."""
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    parts = []
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_DOC_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        parts.append((sheet.get("name"), path))
    return parts


def _cell(el: ElementTree.Element, shared: list[str]) -> tuple[str | None, str | None]:
    """(text, kind) of one cell: kind 's' text, 'n' number, 'b', 'e', 'd' as stored."""
    kind = el.get("t", "n")
    v = el.find(f"{_MAIN}v")
    if kind == "inlineStr":
        is_ = el.find(f"{_MAIN}is")
        return (None, None) if is_ is None else (_text(is_), "s")
    if v is None or v.text is None:
        return None, None
    if kind == "s":
        return shared[int(v.text)], "s"
    if kind == "str":
        return v.text, "s"
    return v.text, kind


def decode_workbook(name: str, data: bytes) -> Iterator[list[tuple]]:
    """Cell rows of one .xlsx file, in batches of at most ``CELL_BATCH``.

    A cell that is stored without a value (a styled empty cell) gives a row
    with null text and kind; cells that are not stored give no row.
    """
    batch: list[tuple] = []
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = _shared_strings(z)
        for sheet, path in _sheet_parts(z):
            row_no, col_no = 0, 0
            with z.open(path) as part:
                for event, el in ElementTree.iterparse(part, events=("start", "end")):
                    if event == "start":
                        if el.tag == f"{_MAIN}row":
                            row_no = int(el.get("r", row_no + 1))
                            col_no = 0
                        continue
                    if el.tag == f"{_MAIN}c":
                        ref = el.get("r")
                        if ref:
                            row_no, col_no = cell_position(ref)
                        else:
                            col_no += 1
                        value, kind = _cell(el, shared)
                        batch.append((name, sheet, row_no, col_no, value, kind))
                        el.clear()
                        if len(batch) >= CELL_BATCH:
                            yield batch
                            batch = []
                    elif el.tag == f"{_MAIN}row":
                        el.clear()
    if batch:
        yield batch


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            name = os.path.basename(path.rstrip("/"))
            try:
                for cells in decode_workbook(name, bytes(content)):
                    yield pd.DataFrame(cells, columns=CELL_COLUMNS)
            except (zipfile.BadZipFile, KeyError, IndexError, ValueError,
                    ElementTree.ParseError) as err:
                raise ValueError(f"{path} is not a readable .xlsx workbook: {err}") from err


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Cells of every workbook under ``path`` (searched recursively), one row per cell.

    The workbook is named by its file name.  Files are read as binary by
    Spark and decoded by the tasks; a task holds the files of one scan
    partition (at most ``spark.sql.files.maxPartitionBytes`` of workbook
    bytes, or one larger file) and one batch of decoded cells.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(_decode_files, SHEET_CELLS)
