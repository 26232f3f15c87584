"""Tests for warehouse constraints and the jobs that load the warehouse."""

from __future__ import annotations

import re
import shutil
from datetime import date, timedelta

import pytest

from plumbline import cli
from plumbline.config import GridLayout
from plumbline.operators import resources
from plumbline.plans import comparison, dashboards, history, loading, published, refresh
from plumbline.queries import REF_DATE, comparison_sql, dashboards_sql, warehouse_sql
from plumbline.queries.warehouse import load_published_comparison, refresh_projects
from plumbline.sources.reports import report_revision
from plumbline.sources.store import ConflictError, TableStore
from plumbline.sources.warehouse import REPORT_TABLES, TABLES, Warehouse
from tests.awkward import generate_edge_case_tables
from tests.books import build_sheet_cells, build_grid_sheets
from tests.results import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.tables import to_dataframe, lines, write_inputs

PREVIOUS_REF_DATE = date(2026, 6, 3)


@pytest.fixture(scope="module")
def two_weeks(spark, tmp_path_factory):
    """Write two weekly snapshots of projects A and B, each with one issue task due on 9 June.

    The task is open last week and complete this week, when B also has a duplicated open approval
    and an open grouping row.
    """
    doc_name = "DE-X-0001-MB-M-00001"

    def build_issue_tasks(progress: str, **overrides: date) -> list[dict]:
        row = (
            doc_name,
            "Emissão inicial",
            progress,
            "01/06/26",
            "09/06/26",
            "09/06/26",
        )
        columns = "doc_name task pct_text start_text finish_text r0_finish_text"
        return [
            task
            for project in "AB"
            for task in lines(columns, row, project=project, **overrides)
        ]

    snapshots = build_issue_tasks(
        "0", snapshot_date=PREVIOUS_REF_DATE
    ) + build_issue_tasks("1", snapshot_date=REF_DATE)
    extra_rows = [
        (2, doc_name, "Aprovação"),
        (3, doc_name, "Aprovação"),
        (4, "Civil", doc_name),
    ]
    shared_fields = {
        "project": "B",
        "snapshot_date": REF_DATE,
        "start_text": "01/06/26",
    }
    snapshots += lines("row_no doc_name task", *extra_rows, **shared_fields)
    folder = tmp_path_factory.mktemp("weeks")
    return write_inputs(
        folder, schedule_tasks=snapshots, baseline_tasks=build_issue_tasks("0")
    )


def test_creates_empty_tables_with_declared_schemas(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.create() == list(TABLES)
    assert warehouse.create() == []
    for name, table in TABLES.items():
        assert warehouse.read(name).schema == table.schema()
        assert warehouse.read(name).isEmpty()


def test_rows_are_conformed_to_schema_or_rejected(spark, tmp_path, caplog):
    rows = [("P", "doc", "7"), ("P", "doc", "7"), ("P", None, "8"), (None, None, "9")]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(
        {
            "sprint_tasks": spark.createDataFrame(
                rows, ["project", "doc_name", "task_id"]
            )
        }
    )

    stored_df = warehouse.read("sprint_tasks").selectExpr(
        "task_id", "issued", "imported_at IS NOT NULL"
    )
    assert_rows_equal(stored_df, [(7, False, True)])
    assert_rows_equal(
        warehouse.refused("sprint_tasks").select("task_id", "refusal"),
        [(8, "must not be null: doc_name"), (9, "must not be null: project, doc_name")],
    )
    assert "sprint_tasks refused rows" in caplog.text


def test_grid_import_overwrites_only_imported_projects(spark, tmp_path):
    def import_grids(**grids: dict) -> Warehouse:
        cells = [
            cell
            for name, grid in grids.items()
            for cell in build_sheet_cells(name, "grid", "g.xlsx", grid)
        ]
        return loading.import_resource_grids(
            to_dataframe(spark, "sheet_cells", cells), str(tmp_path)
        )

    grid = build_grid_sheets(
        (None, "Real", 1),
        ("R1", "Prev.", 40, 40),
        (None, "Real", 44, 40, 8),
        ("R2", "Prev.", 20, "férias"),
        (None, "Real", 10),
    )
    import_grids(A=grid, B=grid)
    for _ in range(2):
        warehouse = import_grids(
            B=build_grid_sheets(), C=build_grid_sheets(("R1", "Prev", 0))
        )
        assert_rows_equal(warehouse.audit().drop("table_name"), [("A", 7), ("C", 1)])

    assert_rows_equal(
        warehouse.read("rejected_hours").select("project", "cell_value", "reason"),
        [
            ("A", "1", "no resource at or above this row"),
            ("A", "férias", "not a number"),
        ],
    )
    health_df = resources.resource_health(
        warehouse.audit(), warehouse.read("resource_load")
    )
    assert_rows_equal(health_df, [("A", 3, 1, 66.7), ("C", 0, 0, None)])


def test_unpivots_grid_with_custom_layout(spark):
    layout = GridLayout(
        0, range(1, 3), 0, 1, day_columns=range(2, 3), week_columns=range(3, 4)
    )
    sheet = [
        [None, None, "dia", "semana", "total"],
        ["Ana", "Prev", 8, 40, 48],
        [],
        ["Bia", "Prev", 8],
    ]
    cells_df = to_dataframe(
        spark, "sheet_cells", build_sheet_cells("P", "grid", "g.xlsx", {"Horas": sheet})
    )
    hours_df = resources.unpivot_grid_hours(cells_df, layout).select(
        "resource_name", "grain", "period_label", "hours"
    )
    assert_rows_equal(
        hours_df, [("Ana", "DIARIO", "dia", 8.0), ("Ana", "SEMANAL", "semana", 40.0)]
    )


def test_interrupted_refresh_resumes_from_failed_step(
    spark, tiny_data, tmp_path, monkeypatch
):
    def raise_timeout(*_):
        raise TimeoutError

    folder = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(dashboards, "project_datasets", raise_timeout)
        refresh.weekly_refresh(spark, tiny_data, folder, REF_DATE, run_id="week 24")

    resumed_df = refresh.weekly_refresh(
        spark, tiny_data, folder, REF_DATE, run_id="week 24"
    )
    assert_matches_sql(resumed_df, warehouse_sql.WEEKLY_REFRESH, tiny_data)
    assert len(list(tmp_path.glob("curve/*"))) == 1

    rerun_df = refresh.weekly_refresh(spark, tiny_data, folder, REF_DATE)
    assert_matches_sql(rerun_df, warehouse_sql.WEEKLY_REFRESH, tiny_data)
    assert len(list(tmp_path.glob("actions/*"))) == 1
    dashboard_store = TableStore(spark, f"{folder}/dashboards")
    assert_matches_sql(
        dashboard_store.read("cards"), dashboards_sql.PROJECT_DASHBOARD, tiny_data
    )
    assert_matches_sql(
        dashboard_store.read("members"), dashboards_sql.PORTFOLIO_DASHBOARD, tiny_data
    )


def test_project_refresh_leaves_other_projects_unchanged(spark, two_weeks, tmp_path):
    folder = str(tmp_path)
    refresh.weekly_refresh(
        spark, two_weeks, folder, PREVIOUS_REF_DATE, snapshots_until=PREVIOUS_REF_DATE
    )
    warehouse = Warehouse(spark, folder)
    dashboard_store = dashboards.warehouse_dashboards(spark, folder, None, True)
    rows_before = [collect_rows(warehouse.read(name, ["B"])) for name in REPORT_TABLES]

    outcomes_df = refresh.refresh_projects(spark, two_weeks, folder, ["A", "unknown"])

    assert_rows_equal(outcomes_df, [("A", "compared"), ("unknown", "no_baseline")])
    for name, rows in zip(REPORT_TABLES, rows_before):
        assert_rows_equal(warehouse.read(name, ["B"]), rows)
    summary_df = loading.summarize_stored_reports(warehouse).select(
        "project", "ref_date", "adherence", "task_rows"
    )
    assert_rows_equal(
        summary_df, [("A", REF_DATE, 1.0, 0), ("B", PREVIOUS_REF_DATE, 0.0, 1)]
    )
    assert_rows_equal(dashboard_store.read("worklists").select("project"), [("B",)])
    assert_rows_equal(
        dashboard_store.read("members").select("project", "progress_pct"),
        [("A", 100.0), ("B", 0.0)],
    )
    adherence_expr = "get_json_object(fragment, '$.cards.adherence_pct')"
    documents_df = dashboard_store.read("documents").selectExpr(
        "project", adherence_expr
    )
    assert_rows_equal(documents_df, [("A", "100.0"), ("B", "0.0"), ("INTEGRADO", None)])


def test_republish_replaces_documents_and_old_load_is_listed_as_unused(
    spark, tmp_path, capsys
):
    Warehouse(spark, str(tmp_path)).create()
    dashboard_store = dashboards.open_dashboard_store(spark, str(tmp_path))
    dashboard_store.replace({"documents": spark.sql("SELECT 'gone' AS project")})
    [old_load] = tmp_path.glob("dashboards/documents/*")

    dashboards.warehouse_dashboards(spark, str(tmp_path))

    assert_rows_equal(
        dashboard_store.read("documents").select("project"), [("INTEGRADO",)]
    )
    cli.main(["unused-loads", "--warehouse-folder", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == [str(old_load)]


def test_stale_publish_raises_conflict_and_keeps_newer_data(
    spark, tmp_path, monkeypatch
):
    Warehouse(spark, str(tmp_path)).create()
    dashboard_store = dashboards.open_dashboard_store(spark, str(tmp_path))

    def simulate_concurrent_publish(*_):
        dashboard_store.replace({"cards": spark.sql("SELECT 'newer' AS project")})
        return {"cards": spark.sql("SELECT 'older' AS project")}

    monkeypatch.setattr(dashboards, "project_datasets", simulate_concurrent_publish)
    with pytest.raises(ConflictError):
        dashboards.warehouse_dashboards(spark, str(tmp_path))
    assert_rows_equal(dashboard_store.read("cards"), [("newer",)])


def test_loads_latest_readable_comparison_per_project(spark, two_weeks, tmp_path):
    reports_dir = tmp_path / "reports"
    warehouse_dir = str(tmp_path / "warehouse")
    comparison.compare_schedules(
        spark, two_weeks, str(reports_dir), PREVIOUS_REF_DATE, REF_DATE
    )
    comparison.compare_schedules(
        spark, two_weeks, str(reports_dir), REF_DATE, REF_DATE, projects=["A"]
    )
    # Simulate a leftover draft, an empty report and a corrupt report.
    shutil.copytree(reports_dir / "2026-06-10", reports_dir / "_draft-stopped")
    (reports_dir / "2026-06-11").mkdir()
    for path in shutil.copytree(
        reports_dir / "2026-06-10", reports_dir / "2026-06-12"
    ).glob("curve/*/*.parquet"):
        path.write_bytes(b"damaged")

    stored_df = published.load_published_comparison(
        spark, str(reports_dir), warehouse_dir
    )

    revision = report_revision("file_path")
    summary_df = stored_df.select(
        "project", revision, "ref_date", "adherence", "curve_rows", "task_rows"
    )
    assert_rows_equal(
        summary_df,
        [("A", 1, REF_DATE, 1.0, 9, 0), ("B", 0, PREVIOUS_REF_DATE, 0.0, 9, 1)],
    )
    assert list(
        Warehouse(spark, warehouse_dir).mark(published.UNREADABLE_MARKER_KEY)
    ) == ["2026-06-11", "2026-06-12"]


def test_merge_handles_late_duplicate_and_partial_snapshots(spark, tmp_path):
    def build_snapshot(day: int, *rows: tuple) -> list[dict]:
        return lines(
            "task pct_text", *rows, doc_name="doc", snapshot_date=date(2026, 6, day)
        )

    newer_rows = build_snapshot(10, ("Aprovação", None), ("Aprovação", "10%"))
    older_rows = build_snapshot(3, ("Aprovação", "50%"))
    non_milestone_rows = build_snapshot(17, ("Reunião", "0%"))
    store = TableStore(spark, str(tmp_path))
    for rows in (
        newer_rows[1:],
        older_rows,
        newer_rows[:1],
        non_milestone_rows,
        newer_rows[1:],
    ):
        history.merge_snapshots(store, to_dataframe(spark, "schedule_tasks", rows))
    state_df = store.read("milestones").select(
        "first_seen", "last_seen", "progress", "is_active"
    )
    assert_rows_equal(state_df, [(date(2026, 6, 3), date(2026, 6, 10), None, False)])


def query_project_metrics_as_of(folder: str, ref_date: date) -> dict[str, dict]:
    """Compute each project's KPIs, row counts and pending comments in SQL as of `ref_date`."""

    def build_subquery(
        select_expr: str, source_sql: str, condition: str = "true"
    ) -> str:
        return f"(SELECT {select_expr} FROM ({source_sql}) AS part WHERE part.project = kpis.project AND {condition})"

    tasks_sql = comparison_sql.SPRINT_TASKS
    curve_sql = comparison_sql.S_CURVE
    sql = f"""
        SELECT *, DATE '{REF_DATE}' AS ref_date,
            {build_subquery("count(*)", comparison_sql.DISCIPLINE_SUMMARY)} AS discipline_rows,
            {build_subquery("count(*)", curve_sql)} AS curve_rows,
            {build_subquery("coalesce(max(issue_actual_cum), 0)", curve_sql)} AS issued,
            {build_subquery("count(*)", tasks_sql)} AS task_rows,
            {build_subquery("count(*)", tasks_sql, "sprint = 'Sprint Atual'")} AS current_tasks,
            {build_subquery("count(*)", tasks_sql, "sprint = 'Próximo Sprint'")} AS next_tasks,
            {build_subquery("pending", dashboards_sql.PENDING_COMMENTS)} AS pending
        FROM ({comparison_sql.SCHEDULE_KPIS}) AS kpis"""
    next_sunday = ref_date + timedelta(7 - ref_date.isoweekday() % 7)
    date_replacements = {
        "10": ref_date,
        "14": next_sunday,
        "21": next_sunday + timedelta(7),
    }
    sql = re.sub(
        r"2026-06-(10|14|21)", lambda match: str(date_replacements[match[1]]), sql
    )
    return {row["project"]: row for row in run_sql(sql, folder).to_pylist()}


def test_refreshed_projects_use_snapshot_date_and_others_keep_previous_ref_date(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    folder = write_inputs(tmp_path / "now", **tables)
    older_rows = [
        row
        for row in tables["schedule_tasks"]
        if row["snapshot_date"] <= PREVIOUS_REF_DATE
    ]
    previous_metrics = query_project_metrics_as_of(
        write_inputs(tmp_path / "before", **{**tables, "schedule_tasks": older_rows}),
        PREVIOUS_REF_DATE,
    )
    expected = {
        project: {**row, "refreshed": False}
        for project, row in previous_metrics.items()
    }
    for day in {row["snapshot_date"] for row in tables["schedule_tasks"]}:
        if day > date(2026, 6, 8):
            refreshed_rows = (
                row
                for row in query_project_metrics_as_of(folder, day).values()
                if row["snapshot_date"] == day
            )
            expected |= {
                row["project"]: {**row, "refreshed": True} for row in refreshed_rows
            }
    assert {row["refreshed"] for row in expected.values()} == {False, True}
    actual_df = refresh_projects(spark, folder)
    assert_rows_equal(
        actual_df, [tuple(map(row.get, actual_df.columns)) for row in expected.values()]
    )


def test_loaded_comparisons_match_metrics_as_of_their_ref_dates(spark, awkward_data):
    revisions = [
        query_project_metrics_as_of(awkward_data, day)
        for day in (PREVIOUS_REF_DATE, REF_DATE)
    ]
    latest_revisions = {
        project: int(row["snapshot_date"] > PREVIOUS_REF_DATE)
        for project, row in revisions[0].items()
    }
    expected = [
        {**revisions[revision][project], "revision": revision}
        for project, revision in latest_revisions.items()
    ]
    assert set(latest_revisions.values()) == {0, 1}
    actual_df = load_published_comparison(spark, awkward_data)
    assert_rows_equal(
        actual_df, [tuple(map(row.get, actual_df.columns)) for row in expected]
    )
