"""Workbook decoding: hand-built .xlsx files and an exact round trip of stored cells."""

from __future__ import annotations

import os
import zipfile
from collections import defaultdict
from xml.sax.saxutils import escape

from keelson.sources.tables import read_table
from keelson.sources.workbooks import cell_position, read_workbooks
from oracle import spark_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _column_letters(n: int) -> str:
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(ord("A") + r) + out
    return out


def write_xlsx(path: str, sheets: dict[str, list[tuple[int, int, str | None, str | None]]],
               inline_every: int = 0) -> None:
    """A minimal .xlsx: sheets of (row, column, text, kind) cells.

    Text cells go to the shared string table (every ``inline_every``-th one
    inline instead), numbers are stored as values, and a cell with neither
    text nor kind is stored styled and empty.
    """
    shared: list[str] = []
    index: dict[str, int] = {}
    parts = {}
    for n, (name, cells) in enumerate(sheets.items(), start=1):
        rows = defaultdict(list)
        for r, c, text, kind in sorted(cells, key=lambda x: (x[0], x[1])):
            rows[r].append((c, text, kind))
        xml_rows = []
        k = 0
        for r in sorted(rows):
            xml_cells = []
            for c, text, kind in rows[r]:
                ref = f"{_column_letters(c)}{r}"
                if kind is None and text is None:
                    xml_cells.append(f'<c r="{ref}" s="1"/>')
                elif kind == "n":
                    xml_cells.append(f'<c r="{ref}"><v>{escape(text)}</v></c>')
                else:
                    k += 1
                    if inline_every and k % inline_every == 0:
                        xml_cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
                                         f'{escape(text)}</t></is></c>')
                    else:
                        if text not in index:
                            index[text] = len(shared)
                            shared.append(text)
                        xml_cells.append(f'<c r="{ref}" t="s"><v>{index[text]}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(xml_cells)}</row>')
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}">'
            f'<sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    sheet_list = "".join(f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{n}" r:id="rId{n}"/>'
                         for n, name in enumerate(sheets, start=1))
    parts["xl/workbook.xml"] = (f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN}" '
                                f'xmlns:r="{REL}"><sheets>{sheet_list}</sheets></workbook>')
    rels = "".join(f'<Relationship Id="rId{n}" Type="{REL}/worksheet" Target="worksheets/sheet{n}.xml"/>'
                   for n in range(1, len(sheets) + 1))
    parts["xl/_rels/workbook.xml.rels"] = (f'<?xml version="1.0" encoding="UTF-8"?>'
                                           f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
    strings = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    parts["xl/sharedStrings.xml"] = (f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{MAIN}">'
                                     f'{strings}</sst>')
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for name, body in parts.items():
            z.writestr(name, body.encode("utf-8"))


def test_cell_position():
    assert cell_position("A1") == (1, 1)
    assert cell_position("Z9") == (9, 26)
    assert cell_position("AB12") == (12, 28)
    assert _column_letters(28) == "AB"


def test_decodes_text_numbers_empty_cells_and_sheets(spark, scratch):
    # A made-up workbook: shared and inline text with edge spaces, a number,
    # a styled empty cell, a gap in the columns and a second sheet.
    folder = os.path.join(scratch, "books", "team")
    os.makedirs(folder)
    write_xlsx(os.path.join(folder, "one.xlsx"), {
        "Fleet detail 2025-07": [(1, 1, "Ship Name", "s"), (1, 3, "GT", "s"),
                                 (2, 1, "  Alpha ", "s"), (2, 3, "37084", "n"),
                                 (3, 2, None, None)],
        "Notes": [(1, 1, 'say "hi" & <bye>', "s")],
    }, inline_every=2)
    got = sorted(tuple(r) for r in read_workbooks(spark, os.path.join(scratch, "books")).collect())
    assert got == sorted([
        ("one.xlsx", "Fleet detail 2025-07", 1, 1, "Ship Name", "s"),
        ("one.xlsx", "Fleet detail 2025-07", 1, 3, "GT", "s"),
        ("one.xlsx", "Fleet detail 2025-07", 2, 1, "  Alpha ", "s"),
        ("one.xlsx", "Fleet detail 2025-07", 2, 3, "37084", "n"),
        ("one.xlsx", "Fleet detail 2025-07", 3, 2, None, None),
        ("one.xlsx", "Notes", 1, 1, 'say "hi" & <bye>', "s"),
    ])


def test_stored_cells_round_trip_through_xlsx(spark, scratch, sf_small):
    cells = read_table(spark, sf_small, "sheet_cells")
    books = defaultdict(lambda: defaultdict(list))
    for r in cells.collect():
        books[r["workbook"]][r["sheet"]].append((r["row_no"], r["col_no"], r["value"], r["kind"]))
    folder = os.path.join(scratch, "landed")
    os.makedirs(folder)
    for name, sheets in books.items():
        ordered = dict(sorted(sheets.items(), key=lambda kv: kv[0] != "Fleet detail 2025-07"))
        write_xlsx(os.path.join(folder, name), ordered, inline_every=3)
    assert spark_rows(read_workbooks(spark, folder)) == spark_rows(cells)


def test_unreadable_workbook_names_the_file(spark, scratch):
    import pytest

    folder = os.path.join(scratch, "bad")
    os.makedirs(folder)
    # Made-up corrupt file: not a zip archive at all.
    with open(os.path.join(folder, "broken.xlsx"), "wb") as f:
        f.write(b"not a workbook")
    with pytest.raises(Exception, match="broken.xlsx is not a readable .xlsx workbook"):
        read_workbooks(spark, folder).collect()


def test_empty_landing_imports_nothing(spark, scratch):
    from keelson.plans.sheets import sheet_import_job

    folder = os.path.join(scratch, "no_books")
    os.makedirs(folder)
    cells = read_workbooks(spark, folder)
    assert cells.count() == 0
    target = os.path.join(scratch, "target")
    assert sheet_import_job(spark, cells, target) == 0
    assert not os.path.exists(target)
