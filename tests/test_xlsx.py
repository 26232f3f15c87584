"""Tests for XLSX cell parsing. The corrupt files used here are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from plumbline.sources.xlsx import read_cells
from tests.books import build_raw_workbook, build_report_sheets, workbook


def parse_cell_value(cell_xml: str, **workbook_parts: str) -> tuple | None:
    cells, error = read_cells(
        build_raw_workbook({"S": f"<row>{cell_xml}</row>"}, **workbook_parts)
    )
    assert error is None
    return cells[0][4:] if cells else None


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        (
            '<c t="inlineStr"><is><r><t> a</t></r><r><rPr/><t>b </t></r></is></c>',
            ("text", " ab "),
        ),
        (
            '<c t="str"><f>A1</f><v>a_x000D_b_x005F_x000D_</v></c>',
            ("text", "a\rb_x000D_"),
        ),
        ("<c><f>1+1</f><v>2</v></c>", ("number", "2")),
        ('<c t="b"><v>1</v></c>', ("number", "1")),
        ('<c t="b"><v>0</v></c>', ("number", "0")),
        ('<c s="1"><v>46183.99</v></c>', ("date", "2026-06-10")),
        ('<c s="1"><v>1</v></c>', ("date", "1900-01-01")),
        ('<c s="1"><v>1e30</v></c>', ("number", "1e30")),
        ('<c t="d"><v>2026-06-10T08:00:00</v></c>', ("date", "2026-06-10")),
        ('<c t="e"><v>#REF!</v></c>', None),
        ('<c t="inlineStr"><is><t/></is></c>', None),
        ("<c><f>1+1</f></c>", None),
        ('<c s="1"/>', None),
    ],
)
def test_cell_values(cell, expected):
    assert parse_cell_value(cell) == expected


def test_shared_strings_concatenate_runs_and_skip_phonetic_hints():
    strings = (
        "<si><t>a</t></si><si><r><t>b</t></r><r><t>c</t></r><rPh><t>hint</t></rPh></si>"
    )
    assert parse_cell_value('<c t="s"><v>1</v></c>', strings=strings) == ("text", "bc")


@pytest.mark.parametrize(
    ("code", "cell_type"),
    [
        ("dd/mm/yyyy", "date"),
        ("[$-416]mmm", "date"),
        ("0.0%", "number"),
        ("0 &quot;dias&quot;", "number"),
        ("[Red]0\\d", "number"),
        ("[h]:mm", "number"),
    ],
)
def test_infers_date_type_only_for_date_formats(code, cell_type):
    styles = f'<numFmts><numFmt numFmtId="164" formatCode="{code}"/></numFmts>'
    styles += '<cellXfs><xf numFmtId="164"/></cellXfs>'
    assert parse_cell_value("<c><v>46183</v></c>", styles=styles)[0] == cell_type


def test_supports_1904_date_system():
    cell = parse_cell_value(
        '<c s="1"><v>44721</v></c>', settings='<workbookPr date1904="1"/>'
    )
    assert cell == ("date", "2026-06-10")


def test_preserves_cell_positions_and_sheet_order():
    first_sheet_xml = '<row r="3"><c r="AA3"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    cells, _ = read_cells(
        build_raw_workbook(
            {"Primeira": first_sheet_xml, "Segunda": "<row><c><v>4</v></c></row>"}
        )
    )
    expected_positions = [
        (0, "Primeira", 2, 26),
        (0, "Primeira", 2, 27),
        (0, "Primeira", 3, 0),
        (1, "Segunda", 0, 0),
    ]
    assert [cell[:4] for cell in cells] == expected_positions


def test_reads_large_sheet_without_truncation():
    cells, _ = read_cells(
        workbook({"S": [[row_index, "x" * 100] for row_index in range(30_000)]})
    )
    assert len(cells) == 60_000 and cells[-2] == (0, "S", 29_999, 0, "number", "29999")


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"<html>",
        workbook(build_report_sheets(1))[:-40],
        build_raw_workbook({"Boa": "<row><c><v>1</v></c></row>", "Ruim": "<row>"}),
        build_raw_workbook({"S": '<row><c t="s"><v>9</v></c></row>'}),
    ],
    ids=["empty", "web page", "truncated", "second sheet malformed", "missing string"],
)
def test_corrupt_file_returns_error_and_no_cells(content):
    cells, error = read_cells(content)
    assert cells == [] and error.startswith("not a readable workbook")


def test_single_byte_corruption_never_raises_or_returns_partial_data():
    rng = Random(7)
    content = workbook(build_report_sheets(1))
    expected_cells, _ = read_cells(content)
    for _ in range(2_000):
        corrupted = bytearray(content)
        corrupted[rng.randrange(len(content))] = rng.randrange(256)
        cells, error = read_cells(bytes(corrupted))
        assert cells == ([] if error else expected_cells)
