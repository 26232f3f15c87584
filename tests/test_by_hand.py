"""Test queries against hand-computed results for one small project with three snapshots."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from plumbline.cli import discover_queries
from tests.books import build_sheet_cells, build_grid_sheets
from tests.results import assert_rows_equal
from tests.tables import lines, write_inputs

X, Y, Z = (f"DE-X-0001-MB-M-0000{number}" for number in (1, 2, 3))
ISSUE = "Emissão inicial"
APPROVAL = "Aprovação"
NOON = datetime(2026, 6, 1, 12, tzinfo=timezone.utc)


def june_date(day: int) -> date:
    return date(2026, 6, day)


def tasks(*rows: tuple, **overrides: object) -> list[dict]:
    """Build task rows from (document, task, progress, start, finish, original finish). Dates are days in June."""
    formatted_rows = [
        (*row[:3], *(f"{day}/6/26" if day else "ND" for day in row[3:])) for row in rows
    ]
    columns = "doc_name task pct_text start_text finish_text r0_finish_text"
    return lines(
        columns,
        *formatted_rows,
        **{"discipline": "Civil", "resource_names": "Ana[50%]; Bia;Ana", **overrides},
    )


def grid(project: str, *daily_hours: tuple) -> list[dict]:
    sheets = build_grid_sheets(("Ana", "Prev.", None, 40), (None, "Real", 30))
    for row, values in zip(
        sheets["Horas"][5:], [(june_date(1), "feriado"), *daily_hours]
    ):
        row.update(enumerate(values, start=6))
    return build_sheet_cells(project, "grid", "g.xlsx", sheets)


# The snapshot dates are Monday 1, Wednesday 3 and Tuesday 9 June. The reference date is Wednesday 10 June.
TABLES = {
    "baseline_tasks": tasks(
        (X, ISSUE, "0", 1, 2, 2), (X, APPROVAL, "0", 2, 3, 3), (Z, ISSUE, "0", 1, 4, 4)
    ),
    "schedule_tasks": [
        *tasks(
            (X, ISSUE, "50%", 1, 2, 2),
            (Y, ISSUE, "0", 2, 3, 3),
            (Z, ISSUE, "0", 7, 4, 0),
            snapshot_date=june_date(1),
        ),
        *tasks(
            (X, ISSUE, "1", 1, 2, 2),
            (Y, ISSUE, "99%", 2, 3, 3),
            (Y, ISSUE, "?", 31, 3, 3),
            snapshot_date=june_date(3),
        ),
        *tasks(
            (None, X, "1", 1, 3, 4),
            (X, ISSUE, "100%", 1, 2, 2),
            (X, APPROVAL, "1", 2, 4, 3),
            (None, Y, "0", 2, 5, 5),
            (Y, ISSUE, "80%", 2, 5, 3),
            (Y, APPROVAL, "1", 3, 5, 5),
            snapshot_date=june_date(9),
            critical="Sim",
        ),
    ],
    "doc_register": lines(
        "doc_name weight", (X, 0.25), (f" {X}", 0.125), (Y, 0.5), (Z, 0.125)
    ),
    "master_tasks": lines(
        "task_id start_text finish_text predecessors",
        (1, "1/6/26", "5/6/26", "99"),
        (2, "6/6/26", "7/6/26", "1;1TI+3 dias"),
        (3, "2/6/26", "4/6/26", "1II;1TT"),
    ),
    "action_log": lines(
        "action_id project doc_name stage status",
        (1, "P", X, "Emissao", "Emitido"),
        (2, "P", Y, "Emissao", "Emitido"),
        (3, "P", Y, "Emissao", "Emitido"),
        (4, "P", X, "Comentario", "Atendido"),
        (5, "Q", X, "Emissao", "Emitido"),
        (6, "P", Z, "Emissao", "?"),
        acted_at=NOON,
    ),
    "resource_kpis": [
        {"kpi_id": 2, "project": "P", "discipline": "Civil", "hour_deviation": 0.5},
        {"kpi_id": 1, "project": "P", "discipline": "Civil", "scope_growth": 2.0},
        {"kpi_id": 3, "discipline": "Civil"},
    ],
    "workbook_files": [
        {"file_path": f"saida/{project}/Relatório 10-06-2026{suffix}.xlsx"}
        for project, suffixes in {
            "P": ["", "_R2", "_R01"],
            "Q": ["_R1"],
            "Consolidado_Sprint": [""],
        }.items()
        for suffix in suffixes
    ],
    "sheet_cells": [*grid("P", (6, 8), (7,)), *grid("Q", (4,))],
}
PANEL = {
    "Resumo": [
        *[["Documentos", 2], [], []],
        [
            " Disciplina",
            "Avanço real da EI na LB",
            "Disciplina",
            "Avanço da AP previsto na LB",
        ],
        *[["Civil", 0.255, "outra", 1.2], [None, "x"]],
    ]
}

EXPECTED = {
    "adherence_history": [
        ("P", june_date(1), 3, 0, 0, 0, 0.0, None),
        ("P", june_date(3), 3, 2, 3, 2, 2 / 3, 0.0),
        ("P", june_date(9), 2, 1, 2, 1, 0.5, 2 / 3),
    ],
    # The least-squares fit of (0, 0), (2, 2) and (8, 1) has slope 3/52.
    "completion_forecast": [("P", 3, 3 / 52, 1, 52 / 3)],
    "schedule_quality_audit": [
        ("P", june_date(1), 3, 0, 0, 1, 0, 1, 0, 0),
        ("P", june_date(3), 3, 1, 1, 0, 0, 0, 1, 1),
        ("P", june_date(9), 6, 0, 0, 0, 0, 0, 0, 0),
    ],
    "slip_quantiles": [
        ("issue", "Civil", 7, 0, 2, 2),
        ("approval", "Civil", 2, 0, 1, 1),
    ],
    "weekly_achievements": [
        ("P", june_date(3), X, "issue", june_date(1), "finished", "Civil"),
        ("P", june_date(3), Y, "issue", june_date(1), "finished", "Civil"),
        ("P", june_date(9), Y, "issue", june_date(3), "reopened", "Civil"),
        ("P", june_date(9), X, "approval", june_date(3), "finished", "Civil"),
        ("P", june_date(9), Y, "approval", june_date(3), "finished", "Civil"),
    ],
    "sprint_delivery": [
        ("P", june_date(1), june_date(3), june_date(7), 3, 1, 1, 1, 1 / 3),
        ("P", june_date(3), june_date(9), june_date(7), 1, 0, 1, 0, 0.0),
    ],
    "document_status": [
        ("P", X, 2, 2, "closed", None, None, None, False),
        ("P", Y, 2, 1, "issue", "Ana[50%]; Bia;Ana", june_date(5), 5, True),
    ],
    "milestone_history": [
        ("P", X, "issue", june_date(1), june_date(3), 1, 0.5, june_date(2)),
        ("P", X, "issue", june_date(3), None, 2, 1.0, june_date(2)),
        ("P", Y, "issue", june_date(1), june_date(3), 1, 0.0, june_date(3)),
        ("P", Y, "issue", june_date(3), june_date(9), 2, 0.99, june_date(3)),
        ("P", Y, "issue", june_date(9), None, 3, 0.8, june_date(5)),
        ("P", Z, "issue", june_date(1), june_date(3), 1, 0.0, june_date(4)),
        ("P", X, "approval", june_date(9), None, 1, 1.0, june_date(4)),
        ("P", Y, "approval", june_date(9), None, 1, 1.0, june_date(5)),
    ],
    "baseline_variance": [
        (
            "P",
            X,
            "issue",
            "same",
            june_date(1),
            june_date(2),
            june_date(1),
            june_date(2),
            0,
        ),
        (
            "P",
            X,
            "approval",
            "moved",
            june_date(2),
            june_date(3),
            june_date(2),
            june_date(4),
            1,
        ),
        ("P", Y, "issue", "added", None, None, june_date(2), june_date(5), None),
        ("P", Y, "approval", "added", None, None, june_date(3), june_date(5), None),
        ("P", Z, "issue", "removed", june_date(1), june_date(4), None, None, None),
    ],
    "portfolio_s_curve": [
        (june_date(1), 0, 0, 0, 0, 1, 0),
        (june_date(2), 1, 1, 0, 0, 1, 0),
        (june_date(3), 2, 1, 1, 0, 1, 1),
        (june_date(4), 2, 1, 1, 1, 1, 1),
        (june_date(5), 2, 1, 2, 2, 1, 1),
    ],
    # One of the two issue milestones is complete, and the second was planned for 3 June.
    "earned_schedule": [("P", 1, 2, june_date(3), 7)],
    "expected_by_discipline": [("P", ["Civil"], [2], [1], [2], [2])],
    "sprint_workload": [
        ("Ana", "Sprint Atual", 1, 1, 1, 1),
        ("Bia", "Sprint Atual", 1, 1, 1, 1),
    ],
    "financial_progress": [("P", 2, 37.5)],
    "financial_s_curve": [
        ("P", june_date(3), 0.0, 0.375, 0.0, 0.375),
        ("P", june_date(4), 0.375, 0.0, 0.375, 0.375),
        ("P", june_date(5), 0.5, 0.0, 0.875, 0.375),
    ],
    "link_date_conflicts": [
        ("P", 2, 1, 2, 1, "TI+3 dias", 2.0),
        ("P", 3, 1, 3, 1, "TT", 1.0),
    ],
    "action_schedule_gaps": [
        ("P", Y, "issue", "not_done", 2, 2, NOON, 0.8),
        ("P", X, "comment", "unknown_milestone", 1, 1, NOON, None),
        ("Q", X, "issue", "no_schedule", 1, 1, NOON, None),
    ],
    "next_report_revision": [
        ("P", 1, "saida/P/Relatório 10-06-2026_R1.xlsx"),
        ("Q", 0, "saida/Q/Relatório 10-06-2026.xlsx"),
    ],
    "resource_kpi_panel": [
        (
            "P",
            [
                {"discipline": "Civil", "hour_deviation": 0.0, "scope_growth": 2.0},
                {"discipline": "Civil", "hour_deviation": 0.5, "scope_growth": 0.0},
            ],
        )
    ],
    "resource_axes": [
        (
            project,
            ["Sem 2", "Sem 1"],
            days,
            [
                {"ordinal": 1, "kind": kind, "resource_name": "Ana"}
                for kind in ("Prev", "Real")
            ],
        )
        for project, days in (("P", ["2026-06-01", "feriado"]), ("Q", ["2026-06-01"]))
    ],
    "resource_demand": [("Ana", june_date(1), 10.0, 7.0, 2, True)],
}
EXPECTED_PANEL_RESULTS = {
    "panel_percent_series": [("P", "Resumo", 4, "Civil", 0.0, 25.5, 1.2, 0.0)],
    "sheet_records": [
        (
            *("arquivo/panel/P/p.xlsx", 0, 4, 3),
            {
                "Disciplina": "Civil",
                "Avanço real da EI na LB": "0.255",
                "Avanço da AP previsto na LB": "1.2",
            },
        ),
        ("arquivo/panel/P/p.xlsx", 0, 5, 3, {"Avanço real da EI na LB": "x"}),
    ],
}


@pytest.fixture(scope="module")
def project(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("project"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_project_query_returns_expected_rows(spark, project, name):
    assert_rows_equal(discover_queries()[name](spark, project), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_PANEL_RESULTS)
def test_panel_query_returns_expected_rows(spark, tmp_path, name):
    folder = write_inputs(
        tmp_path, sheet_cells=build_sheet_cells("P", "panel", "p.xlsx", PANEL)
    )
    assert_rows_equal(
        discover_queries()[name](spark, folder), EXPECTED_PANEL_RESULTS[name]
    )
