"""Helpers for building test workbooks as XLSX bytes or archived cell records.

A sheet is a list of rows. A row is a list of values or a dict keyed by column index. None is an empty cell.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

from plumbline.vocabulary import CURVE_HEADERS

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
DATE_STYLES = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'


def build_raw_workbook(
    sheets: dict[str, str],
    strings: str = "",
    styles: str = DATE_STYLES,
    settings: str = "",
) -> bytes:
    """Build an XLSX file from each sheet's raw row XML. Worksheet parts are numbered in reverse order."""
    parts = {
        f"worksheets/sheet{len(sheets) - n}.xml": rows
        for n, rows in enumerate(sheets.values())
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )

    def render_relationships(*targets: tuple[str, str]) -> str:
        relationships_xml = "".join(
            f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{relationships_xml}</Relationships>"

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", render_relationships(("officeDocument", "xl/workbook.xml"))
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        )
        shared_parts = (
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            render_relationships(
                *(("worksheet", part) for part in parts), *shared_parts
            ),
        )
        archive.writestr(
            "xl/styles.xml", f"<styleSheet {MAIN_XMLNS}>{styles}</styleSheet>"
        )
        archive.writestr("xl/sharedStrings.xml", f"<sst {MAIN_XMLNS}>{strings}</sst>")
        for part, rows in parts.items():
            archive.writestr(
                f"xl/{part}",
                f"<worksheet {MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def workbook(sheets: dict[str, list]) -> bytes:
    """Serialize ``sheets`` to XLSX bytes."""

    def render_cell(row_no: int, col_no: int, value: object) -> str:
        letters = (chr(64 + col_no // 26) if col_no >= 26 else "") + chr(
            65 + col_no % 26
        )
        ref_attr = f'r="{letters}{row_no + 1}"'
        if isinstance(value, str):
            return f'<c {ref_attr} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return f'<c {ref_attr} s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
        return f"<c {ref_attr}><v>{value}</v></c>"

    def render_rows(sheet: list) -> str:
        return "".join(
            f'<row r="{row_no + 1}">{"".join(render_cell(row_no, *cell) for cell in _iter_non_empty_cells(row))}</row>'
            for row_no, row in enumerate(sheet)
        )

    return build_raw_workbook(
        {name: render_rows(sheet) for name, sheet in sheets.items()}
    )


def build_sheet_cells(
    project: str, book_kind: str, file_name: str, sheets: dict[str, list]
) -> list[dict]:
    """Build the ``sheet_cells`` rows for one workbook."""
    return [
        {
            "file_path": f"arquivo/{book_kind}/{project}/{file_name}",
            "project": project,
            "book_kind": book_kind,
            "sheet_no": sheet_no,
            "sheet": sheet,
            "row_no": row_no,
            "col_no": col_no,
            "cell_value": str(value),
            "cell_type": {str: "text", date: "date"}.get(type(value), "number"),
        }
        for sheet_no, (sheet, rows) in enumerate(sheets.items())
        for row_no, row in enumerate(rows)
        for col_no, value in _iter_non_empty_cells(row)
    ]


def build_report_sheets(documents: int, days: int = 2) -> dict[str, list]:
    """Build a complete report with one discipline, ``days`` curve rows and two distinct sprint tasks."""
    headers = ["Id", "Nome do Resumo da Tarefa", "Nome da Tarefa"]
    task = [7, "DE-X-0001-MB-M-00001", "emissão inicial"]
    return {
        "Resumo": [
            ["Número de documentos listados", documents],
            ["Aderência do modelo (%)", 0.5],
            ["Disciplina"],
            ["Civil", 4, 2, 0.5, 1, 1, 1, 0.25],
        ],
        "Curva S": [
            list(CURVE_HEADERS.values()),
            *(
                [date(2026, 6, day), day, 1, 0, 0, 0.5, 0.25, 0, 0]
                for day in range(1, days + 1)
            ),
        ],
        "Sprint Atual": [headers, task, task, [8, "Civil", "DE-X-0001-MB-M-00001"]],
        "Próximo Sprint": [headers, task],
    }


def build_grid_sheets(
    *rows: tuple, labels: tuple = ("Sem 1", "Sem 2", "Sem 3")
) -> dict[str, list]:
    """Build a resource grid from ``rows`` of (resource name, kind, *weekly hours)."""
    week_cols = range(116, 147, 2)
    data_rows = [
        {1: name, 2: kind, **dict(zip(week_cols, hours))} for name, kind, *hours in rows
    ]
    return {"Horas": [*[[]] * 5, dict(zip(week_cols, labels)), *data_rows]}


def write_share(root: Path, files: dict[str, bytes]) -> str:
    """Write ``files`` under ``root``, creating directories as needed, and return the root path."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def _iter_non_empty_cells(row: list | dict) -> Iterator[tuple[int, object]]:
    cells = sorted(row.items()) if isinstance(row, dict) else enumerate(row)
    return ((col_no, value) for col_no, value in cells if value is not None)
