"""Tests for the outputs that dashboard jobs publish in addition to their query results."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date

import pytest

from plumbline.operators.documents import DocumentSection, build_json_documents
from plumbline.plans import dashboards
from plumbline.queries import REF_DATE, actions_sql, dashboards_sql, resources_sql
from plumbline.queries.dashboards import dashboard_document
from tests.books import build_sheet_cells
from tests.results import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.tables import to_dataframe

DATASETS = {
    "funnels": dashboards_sql.APPROVAL_FUNNEL,
    "worklists": dashboards_sql.STAGE_WORKLISTS,
    "acted_documents": actions_sql.ACTED_DOCUMENTS,
    "discipline_series": dashboards_sql.EXPECTED_BY_DISCIPLINE,
    "curve_series": dashboards_sql.CURVE_CHART_SERIES,
    "resource_matrices": resources_sql.RESOURCE_MATRIX,
    "resource_axes": resources_sql.RESOURCE_AXES,
    "timeline": dashboards_sql.INTEGRATED_TIMELINE,
}


@pytest.fixture(scope="module")
def published(spark, awkward_data, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dashboard"))
    return dashboards.project_dashboard(spark, awkward_data, folder, REF_DATE)


@pytest.mark.parametrize("name", DATASETS)
def test_published_datasets_match_sql(published, awkward_data, name):
    assert_matches_sql(published.read(name), DATASETS[name], awkward_data)


def parse_json_fragments(fragments) -> dict[tuple, dict]:
    json_by_key = defaultdict(str)
    for scope, project, _, fragment in sorted(collect_rows(fragments)):
        json_by_key[scope, project] += fragment
    return {key: json.loads(text) for key, text in json_by_key.items()}


def test_documents_include_every_dataset(spark, published, awkward_data):
    documents = parse_json_fragments(dashboard_document(spark, awkward_data))
    portfolio = documents.pop(("portfolio", "INTEGRADO"))
    cards = run_sql(dashboards_sql.PROJECT_DASHBOARD, awkward_data).to_pylist()
    assert len(documents) == len(cards)
    for card in cards:
        document = documents["project", card.pop("project")]
        assert document["cards"] == {
            **card,
            "last_update": card["last_update"].isoformat(),
        }

    for name in published.tables():
        row_counts = dict(collect_rows(published.read(name).groupBy("project").count()))
        for document in documents.values():
            section = document[name]
            item_count = (
                len(section) if isinstance(section, list) else int(section is not None)
            )
            assert item_count == row_counts.get(document["project"], 0), name

    assert [entry["member"] for entry in portfolio["menu"]] == [
        "INTEGRADO",
        *sorted(p for _, p in documents),
    ]
    timeline_count = published.read("timeline").count()
    assert [row["line_no"] for row in portfolio["timeline"]] == list(
        range(1, timeline_count + 1)
    )


def test_builds_one_document_per_project_with_bounded_fragment_size(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    items_df = spark.range(50_002).selectExpr(
        """if(id < 50000, '{"big"}', 'small') AS project""", "id"
    )
    projects_df = items_df.select("project").union(spark.sql("SELECT 'bare'"))
    sections = {
        "items": DocumentSection(items_df, ("id",)),
        "card": DocumentSection(items_df.groupBy("project").count()),
    }
    fragments = build_json_documents("s", projects_df, sections).toArrow()

    def build_expected_document(project: str, ids: range) -> dict:
        card = {"count": len(ids)} if ids else None
        return {
            "scope": "s",
            "project": project,
            "items": [{"id": n} for n in ids],
            "card": card,
        }

    ids_by_project = {
        '{"big"}': range(50_000),
        "small": range(50_000, 50_002),
        "bare": range(0),
    }
    assert parse_json_fragments(fragments) == {
        ("s", project): build_expected_document(project, ids)
        for project, ids in ids_by_project.items()
    }
    assert max(map(len, fragments["fragment"].to_pylist())) < 30_000


def test_dashboard_supports_project_filter_and_date_override(
    spark, published, awkward_data, tmp_path
):
    card = max(collect_rows(published.read("cards")), key=lambda row: row[3])
    project_dates = {card[0]: REF_DATE}
    output = dashboards.project_dashboard(
        spark,
        awkward_data,
        str(tmp_path),
        date(1970, 1, 1),
        projects=list(project_dates),
        project_dates=project_dates,
    )
    assert card[3] > 0
    assert_rows_equal(output.read("cards"), [card])


def test_portfolio_accepts_member_list(spark, awkward_data, tmp_path):
    output = dashboards.portfolio_dashboard(
        spark, awkward_data, str(tmp_path), REF_DATE, ["new", "new"]
    )
    assert_rows_equal(
        output.read("members"), [("new", None, 0.0, 0, 0, 0, 0, 0, "0 / 0")]
    )
    assert_rows_equal(
        output.read("menu").filter("menu_no = 1"), [("INTEGRADO", False, 1)]
    )
    assert_matches_sql(
        output.read("timeline"), dashboards_sql.INTEGRATED_TIMELINE, awkward_data
    )


def test_workbook_dashboard_lists_first_and_last_tasks(spark, tmp_path):
    base_rows = [
        ["Id", " Nome da Tarefa"],
        *([n, f"doc {n}"] for n in range(1, 7)),
        [],
        [7],
    ]
    cells_df = to_dataframe(
        spark,
        "sheet_cells",
        build_sheet_cells("P", "panel", "p.xlsx", {"Base": base_rows}),
    )
    output = dashboards.workbook_dashboard(cells_df, str(tmp_path), REF_DATE)

    def build_expected_row(list_name: str, n: int) -> tuple:
        return (
            "P",
            list_name,
            n,
            {"Id": str(n), "Nome da Tarefa": f"doc {n}" if n < 7 else "-"},
        )

    expected = [
        *(build_expected_row("first", n) for n in range(1, 6)),
        *(build_expected_row("last", n) for n in range(3, 8)),
    ]
    assert_rows_equal(output.read("head_tail"), expected)
    assert_rows_equal(output.read("cards"), [("P", 0, 0.0, 0.0, 0.0)])
