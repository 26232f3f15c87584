"""Tests for ingesting workbooks from a file share into tables. The malformed files are synthetic."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plumbline.plans import dashboards, ingestion, loading
from plumbline.plans.comparison import compare_share
from plumbline.queries import (
    comparison,
    reconciliation,
    resources,
    streams,
    workbooks,
    workbooks_sql,
)
from plumbline.queries.history import adherence_history
from plumbline.queries.resources_sql import IMPORT_RESOURCE_GRIDS
from plumbline.sources.inputs import read_input, stream_input
from plumbline.sources.share import open_share, read_workbooks, stream_share
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming.schedules import follow_reports
from plumbline.vocabulary import PLAN_HEADERS, TIMELINE_HEADERS
from tests.books import (
    build_sheet_cells,
    build_grid_sheets,
    build_report_sheets,
    workbook,
    write_share,
)
from tests.results import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.tables import to_dataframe, write_inputs

DOCUMENT = "MC-X-0001-MB-M-00001"
JUNE_10 = date(2026, 6, 10)


def build_schedule_export(*tasks: list) -> bytes:
    return workbook(
        {
            "Tarefas": [["Término", "Id", "Nome da Tarefa", "% concluída"], *tasks],
            "Notas": [[1]],
        }
    )


@pytest.fixture(scope="module")
def share(tmp_path_factory):
    plan_headers = list(PLAN_HEADERS.values())
    register_headers = ["FASE", " DOC NAME", "DOCUMENT TYPE", "TITLE"]
    files = {
        "base/P/AC_P_Base.xlsx": build_schedule_export(
            ["Ter 09/06/26", 1, "Emissão inicial", 0]
        ),
        "processado/P/AC_P_30-05-2026.xlsx": build_schedule_export(["ND", 1, "antiga"]),
        "processado/P/AC_P_10-06-2026.xlsx": build_schedule_export(
            [JUNE_10, 1.9, " Emissão inicial ", 0.5],
            [],
            ["2026-06-10", "x", None, "99%"],
        ),
        "processado/P/AC_P_11-06-2026 (cópia).xlsx": build_schedule_export(
            ["ND", 1, "cópia"]
        ),
        "base/Q 100%/AC_Q 100%_Base.xlsx": workbook(
            {"Tarefas": [["Tarefa"], ["sem cabeçalho"]]}
        ),
        "processado/Q 100%/AC_Q_03-06-2026.xlsx": build_schedule_export(
            ["ND", 1, "antiga"]
        ),
        "processado/Q 100%/AC_Q_10-06-2026.xlsx": b"",
        "processado/P/A_30-05-2026.xlsx": build_schedule_export(
            ["ND", 1, "mesma data"]
        ),
        "processado/P/AC_P_03-06-2026.xlsx": build_schedule_export(
            ["ND", 1, "Emissão inicial", 1]
        ),
        "entrada/R/Histograma/a.xlsx": b"broken",
        "entrada/R/Histograma/b.xlsx": workbook(build_grid_sheets(("Bia", "Prev.", 8))),
        "entrada/P/LD-2.xlsx": workbook(
            {"LD": [["Lista"], register_headers, [2, "outro", "MC - Memória"]]}
        ),
        "entrada/P/LD-3.xlsx": workbook({"LD": []}),
        "entrada/P/leia-me.txt": b"texto",
        "entrada/P/Histograma/Equipe.XLSX": workbook(
            build_grid_sheets(("Ana", "Prev.", 40))
        ),
        "entrada/P/LD-1.xlsx": workbook(
            {"LD": [["Lista"], register_headers, [1, DOCUMENT, "MC - Memória"]]}
        ),
        "painel/P/Pesos.xlsx": workbook(
            {"LD PROJETO": [["Nome", "Peso"], [f"{DOCUMENT} ", 0.25]]}
        ),
        "entrada/P/Mestre.xlsx": workbook(
            {"Tabela_Tarefas": [plan_headers, [1, DOCUMENT, 1], [2, "Emissão", 2]]}
        ),
        "entrada/P/Fornecedor.xlsx": workbook(
            {
                "Tabela_Tarefas": [
                    plan_headers,
                    [1, "Mecânica", 2],
                    [2, "MC/LE", 3, "5 dias", "1/6/26"],
                    ["?"],
                ],
                "Tabela_Atribuição": [
                    ["Nome do recurso", "Nome da tarefa"],
                    ["Ana", "MC/LE"],
                ],
            }
        ),
        "entrada/Cronograma Integrado.xlsx": workbook(
            {
                "Linha": [
                    list(TIMELINE_HEADERS.values()),
                    [None, "Montagem", "Ana", JUNE_10],
                ]
            }
        ),
    }
    return write_share(
        tmp_path_factory.mktemp("share") / "rede de planejamento ç", files
    )


@pytest.fixture(scope="module")
def ingested(spark, share, tmp_path_factory):
    return ingestion.ingest_share(spark, share, str(tmp_path_factory.mktemp("inputs")))


@pytest.fixture(scope="module")
def newest(spark, share, tmp_path_factory):
    return ingestion.ingest_schedule_workbooks(
        spark, share, str(tmp_path_factory.mktemp("schedules"))
    )


def test_reads_only_latest_export(newest):
    columns = (
        "project",
        "snapshot_date",
        "row_no",
        "task_id",
        "task",
        "progress",
        "finish_date",
    )
    assert_rows_equal(
        newest.read("schedule_tasks").select(*columns),
        [
            ("P", JUNE_10, 1, 1, "Emissão inicial", 0.5, JUNE_10),
            ("P", JUNE_10, 3, None, None, 0.99, None),
        ],
    )
    assert_rows_equal(
        newest.read("baseline_tasks").select("project", "finish_date"),
        [("P", date(2026, 6, 9))],
    )


def test_invalid_exports_are_rejected_with_reason(newest):
    reasons_df = newest.read("rejected_schedules").selectExpr(
        "file_path", "substring_index(reason, ':', 1)"
    )
    assert_rows_equal(
        reasons_df,
        [
            ("processado/P/AC_P_11-06-2026 (cópia).xlsx", "misnamed"),
            ("base/Q 100%/AC_Q 100%_Base.xlsx", "missing headers"),
            ("processado/Q 100%/AC_Q_10-06-2026.xlsx", "not a readable workbook"),
        ],
    )


def test_ingestion_keeps_every_snapshot(spark, ingested):
    snapshots_df = adherence_history(spark, ingested.root).filter("project = 'P'")
    expected = [(date(2026, 5, 30), 0, 0), (date(2026, 6, 3), 1, 1), (JUNE_10, 1, 0)]
    assert_rows_equal(
        snapshots_df.select("snapshot_date", "documents", "issued"), expected
    )


def test_ingestion_records_skipped_and_rejected_inputs(ingested):
    files_df = ingested.read("source_files")
    assert files_df.filter("(outcome = 'loaded') != (reason IS NULL)").isEmpty()
    assert_rows_equal(
        files_df.filter("outcome != 'loaded'").select("file_path", "outcome"),
        [
            ("processado/P/AC_P_11-06-2026 (cópia).xlsx", "misnamed"),
            ("processado/P/AC_P_30-05-2026.xlsx", "skipped"),
            ("base/Q 100%/AC_Q 100%_Base.xlsx", "missing_header"),
            ("processado/Q 100%/AC_Q_10-06-2026.xlsx", "unreadable"),
            ("entrada/R/Histograma/a.xlsx", "unreadable"),
            ("entrada/R/Histograma/b.xlsx", "skipped"),
            ("entrada/P/LD-3.xlsx", "missing_header"),
        ],
    )
    rejected_df = ingested.read("rejected_plan_lines").select("file_path", "row_no")
    assert_rows_equal(rejected_df, [("entrada/P/Fornecedor.xlsx", 3)])


def test_unreadable_first_grid_has_no_fallback(spark, share, tmp_path):
    output = ingestion.ingest_grids(spark, share, str(tmp_path))
    assert_rows_equal(
        output.read("resource_hours").select("project", "hours"), [("P", 40.0)]
    )
    unreadable_df = (
        output.read("source_files").filter("outcome = 'unreadable'").select("file_path")
    )
    assert_rows_equal(unreadable_df, [("entrada/R/Histograma/a.xlsx",)])


def test_ingested_table_cannot_be_streamed(spark, ingested):
    with pytest.raises(FileNotFoundError, match="ingested table cannot be followed"):
        stream_input(spark, ingested.root, "schedule_tasks")


def test_streams_reports_from_directory_tree(spark, tmp_path):
    root = write_share(
        tmp_path / "rede ç",
        {"saida/A 1/r 02-06-2026.xlsx": workbook(build_report_sheets(9))},
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    follow_reports(stream_share(spark, root), warehouse).awaitTermination()
    assert_rows_equal(
        warehouse.read("kpis").select("file_path", "documents"),
        [("saida/A 1/r 02-06-2026.xlsx", 9)],
    )


def test_compare_share_defaults_reference_date_to_day_before_export_mtime(
    spark, tmp_path
):
    export = build_schedule_export([JUNE_10, 1, "Emissão inicial", 0])
    exports_by_project = {
        "A": (export, export),
        "B": (export, export),
        "C": (build_schedule_export(), build_schedule_export()),
        "D": (export, b""),
        "E": (export, export),
    }
    files = {
        "processado/F/AC_03-06-2026.xlsx": b"",
        "processado/D/AC_01-06-2026.xlsx": export,
    }
    for project, (baseline, snapshot) in exports_by_project.items():
        files[f"base/{project}/AC_{project}_Base.xlsx"] = baseline
        files[f"processado/{project}/AC_03-06-2026.xlsx"] = snapshot
    root = write_share(tmp_path / "share", files)
    mtime = datetime(2026, 6, 11, tzinfo=timezone.utc).timestamp()
    for path in files:
        os.utime(f"{root}/{path}", (mtime, mtime))

    options = {"projects": list("ABCDFG"), "project_dates": {"B": date(2026, 6, 9)}}
    outcomes_df = compare_share(
        spark, root, str(tmp_path / "reports"), JUNE_10, **options
    ).outcomes
    assert_rows_equal(
        outcomes_df.selectExpr(
            "project", "outcome", "ref_date", "overdue", "reason IS NOT NULL"
        ),
        [
            ("A", "compared", JUNE_10, 1, False),
            ("B", "compared", date(2026, 6, 9), 0, False),
            ("C", "compared", JUNE_10, 0, False),
            ("D", "bad_file", None, None, True),
            ("F", "no_baseline", None, None, True),
            ("G", "no_baseline", None, None, False),
        ],
    )


def test_ingestion_output_is_valid_query_input(spark, ingested):
    folder = ingested.root
    assert_rows_equal(
        comparison.overdue_tasks(spark, folder).select("finish_date"), [(JUNE_10,)]
    )
    mapped_df = reconciliation.mapping_report(spark, folder).select(
        "task_id", "new_start", "resource_names"
    )
    assert_rows_equal(mapped_df, [(2, "1/6/26", "Ana")])
    assert_rows_equal(
        resources.resource_matrix(spark, folder),
        [("P", "SEMANAL", "Ana", "Prev", {"Sem 1": 40.0})],
    )
    register_df = read_input(spark, folder, "doc_register").select("row_no", "weight")
    assert_rows_equal(register_df, [(2, 0.25), (10**10 + 2, None)])
    activities_df = read_input(spark, folder, "integrated_activities").select(
        "project", "baseline_start"
    )
    assert_rows_equal(
        activities_df, [(None, datetime(2026, 6, 10, tzinfo=timezone.utc))]
    )


def test_workbook_round_trip_preserves_cells(spark, tmp_path):
    sheets = {
        "Um": [["a", None, 1.5], [], {30: JUNE_10}],
        "Dois & <três>": [[" b\n", -2]],
    }
    files = [
        {"file_path": "x/P/a.XLSX", "file_bytes": workbook(sheets)},
        {"file_path": "b.xlsx"},
    ]
    assert_rows_equal(
        workbooks.read_workbook_cells(
            spark, write_inputs(tmp_path, workbook_files=files)
        ).drop("file_path"),
        [
            (0, 0, 0, "Um", "text", "a", None, None),
            (0, 0, 2, "Um", "number", None, 1.5, None),
            (0, 2, 30, "Um", "date", None, None, JUNE_10),
            (1, 0, 0, "Dois & <três>", "text", " b\n", None, None),
            (1, 0, 1, "Dois & <três>", "number", None, -2.0, None),
        ],
    )


def test_unselected_files_are_not_opened(spark, tmp_path):
    share_df = open_share(
        spark,
        write_share(
            tmp_path,
            {
                "a/P/1.xlsx": build_schedule_export(),
                "a/P/2.xlsx": build_schedule_export(),
            },
        ),
    )
    (tmp_path / "a/P/2.xlsx").unlink()
    assert (
        read_workbooks(share_df, share_df.filter("file_path = 'a/P/1.xlsx'")).count()
        == 5
    )


def test_registers_missing_required_headers_are_rejected(spark, tmp_path):
    cells = build_sheet_cells(
        "P", "register", "ld.xlsx", {"LD": [["NAME", "TITLE"], ["a", "b"]]}
    )
    output = ingestion.extract_registers(
        to_dataframe(spark, "sheet_cells", cells), str(tmp_path)
    )
    assert output.read("register_rows").isEmpty()
    reasons_df = output.read("rejected_registers").select("reason")
    assert_rows_equal(reasons_df, [("missing headers: DOCUMENT TYPE, FASE",)])


def test_invalid_reports_are_skipped_without_blocking_valid_reports(spark, tmp_path):
    folder = str(tmp_path / "warehouse")
    valid_report = workbook(build_report_sheets(1))
    loading.load_warehouse(
        spark,
        write_share(tmp_path / "old", {"saida/gone/r.xlsx": valid_report}),
        folder,
    )

    files = {
        "saida/A/r 30-05-2026.xlsx": valid_report,
        "saida/A/r 02-06-2026_R2.xlsx": valid_report,
        "saida/A/r 02-06-2026_R10.xlsx": workbook(build_report_sheets(9, days=3)),
        "saida/A/Sprint_09-06-2026.xlsx": valid_report,
        "saida/A/notas.xlsx": valid_report,
        "saida/B/r 01-06-2026.xlsx": valid_report,
        "saida/B/r 02-06-2026.xlsx": b"",
        "saida/C/r.xlsx": workbook({**build_report_sheets(1), "Curva S": [["Data"]]}),
        "saida/D/r.xlsx": workbook({"Resumo": []}),
        "saida/Consolidado_Sprint/r.xlsx": valid_report,
    }
    assert_rows_equal(
        loading.load_warehouse(
            spark, write_share(tmp_path / "new", files), folder
        ).drop("file_path"),
        [
            ("A", date(2026, 6, 2), "loaded", 9, 0.5, 1, 3, 2),
            ("B", date(2026, 6, 2), "unreadable", None, None, 0, 0, 0),
            ("C", None, "incomplete", None, None, 0, 0, 0),
            ("D", None, "incomplete", None, None, 0, 0, 0),
        ],
    )
    assert_rows_equal(
        Warehouse(spark, folder).audit().select("project").distinct(), [("A",)]
    )

    published = dashboards.warehouse_dashboards(spark, folder, with_documents=True)
    assert_rows_equal(
        published.read("cards"),
        [("A", date(2026, 6, 2), 9, 50.0, 25.0, 0, 50.0, 0.0, None)],
    )
    assert_rows_equal(
        published.read("documents").select("project"), [("A",), ("INTEGRADO",)]
    )


@pytest.fixture(scope="module")
def sample_cells(spark, small_data, tmp_path_factory) -> list[dict]:
    """Return the sample share's cells in the ``sheet_cells`` archive schema used by the reference SQL."""
    share_path = f"{small_data}/workbook_files.parquet"
    output = ingestion.extract_workbook_cells(
        spark, share_path, str(tmp_path_factory.mktemp("cells"))
    )
    return output.read("sheet_cells").toArrow().to_pylist()


def query_project_metrics(cells: list[dict], folder) -> list[tuple]:
    """Query ``cells`` with SQL for each project's KPIs and its curve and task row counts."""
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM ({query}) AS part WHERE part.project = kpis.project)"
        for query in (workbooks_sql.REPORT_CURVE, workbooks_sql.REPORT_SPRINT_TASKS)
    )
    sql = f"SELECT *, {count_subqueries} FROM ({workbooks_sql.REPORT_KPIS}) AS kpis"
    return collect_rows(run_sql(sql, write_inputs(folder, sheet_cells=cells)))


def test_sample_warehouse_load_matches_sql(spark, small_data, sample_cells, tmp_path):
    files = collect_rows(run_sql(workbooks_sql.DISCOVER_WORKBOOKS, small_data))
    latest_paths = {
        path
        for path, _, role, _, is_selected, _ in files
        if role == "report" and is_selected
    }
    expected = query_project_metrics(
        [cell for cell in sample_cells if cell["file_path"] in latest_paths], tmp_path
    )
    outcomes_df = workbooks.load_warehouse(spark, small_data)
    assert_rows_equal(outcomes_df.select("file_path"), zip(latest_paths))
    loaded_df = outcomes_df.filter("outcome = 'loaded'").drop(
        "file_path", "outcome", "discipline_rows"
    )
    assert_rows_equal(loaded_df, [row[:4] + row[6:] for row in expected])


def test_parsed_sample_schedules_match_sql(spark, small_data, sample_cells, tmp_path):
    files = pq.read_table(f"{small_data}/workbook_files.parquet").to_pylist()
    input_folder = write_inputs(
        tmp_path, sheet_cells=sample_cells, workbook_files=files
    )
    tasks_df = workbooks.ingest_schedule_workbooks(spark, small_data)
    assert_matches_sql(tasks_df, workbooks_sql.UNPACKED_SCHEDULE_TASKS, input_folder)


def test_sample_ingestion_reports_row_counts_per_file(spark, small_data, sample_cells):
    files = workbooks.ingest_share(spark, small_data).toArrow().to_pylist()
    non_empty_rows = {
        (cell["file_path"], cell["row_no"])
        for cell in sample_cells
        if cell["sheet_no"] == 0
    }
    row_counts = Counter(path for path, _ in non_empty_rows)
    assert len({file["file_path"] for file in files}) == len(files)
    for file in files:
        is_loaded = file["outcome"] == "loaded"
        assert (file["documents"] is not None) == (
            file["role"] == "snapshot" and file["stored_rows"] > 0
        )
        if file["role"] in ("baseline", "snapshot") or not is_loaded:
            assert (
                file["stored_rows"] == (row_counts[file["file_path"]] - 1) * is_loaded
            )


def test_stream_keeps_latest_valid_report_per_project(
    spark, small_data, sample_cells, tmp_path
):
    report_cells = [cell for cell in sample_cells if cell["book_kind"] == "report"]
    cells_keyed_by_file = [
        {**cell, "project": cell["file_path"]} for cell in report_cells
    ]
    valid_paths = {
        row[0] for row in query_project_metrics(cells_keyed_by_file, tmp_path / "apart")
    }
    expected = query_project_metrics(
        [cell for cell in report_cells if cell["file_path"] in valid_paths],
        tmp_path / "sound",
    )
    assert_rows_equal(
        streams.stream_warehouse_load(spark, small_data).drop("file_path"), expected
    )


def test_share_grids_and_registers_match_archive(
    spark, small_data, sample_cells, tmp_path
):
    archive_folder = write_inputs(tmp_path, sheet_cells=sample_cells)
    assert_matches_sql(
        resources.share_resource_hours(spark, small_data),
        IMPORT_RESOURCE_GRIDS,
        archive_folder,
    )
    first_phase_df = (
        workbooks.share_registers(spark, small_data)
        .filter(F.col("phase") == 1)
        .drop("phase")
    )
    assert_matches_sql(
        first_phase_df, workbooks_sql.REGISTER_FROM_SHEETS, archive_folder
    )


def test_directory_tree_and_parquet_share_yield_same_cells(
    spark, small_data, sample_cells, tmp_path
):
    files = pq.read_table(f"{small_data}/workbook_files.parquet").to_pylist()
    root = write_share(
        tmp_path / "share", {file["file_path"]: file["file_bytes"] for file in files}
    )
    output = ingestion.extract_workbook_cells(spark, root, str(tmp_path / "cells"))
    assert_rows_equal(
        output.read("sheet_cells"), (tuple(cell.values()) for cell in sample_cells)
    )
