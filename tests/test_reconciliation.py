"""Test reconciliation of one small project against hand-computed results."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from plumbline.config import MatchingRules
from plumbline.operators import packages, reconcile, spelling
from plumbline.plans.reconciliation import Plans, reconcile_schedules, reconcile_sheets
from plumbline.queries import reconciliation
from plumbline.vocabulary import PLAN_HEADERS, PLAN_SHEET
from tests.books import build_sheet_cells
from tests.results import assert_rows_equal, collect_rows
from tests.tables import to_dataframe, lines, write_inputs

A = "ML-X-0001-MB-M-00001"
B = "ML-X-0001-MB-M-00002"
C = "MC-X-0001-MB-M-00003"
D = "FO-X-0001-MB-C-00004"
E = "LD-X-0001-MB-G-00005"
DOCUMENT_REGISTER = lines(
    "doc_name doc_type title phase",
    (A, "ML - Modelo", "Silo 1", 1),
    (B, "ML - Modelo", "Silo dust filter", 1),
    (C, "MC - Memória", "Correia", 1),
    (D, "FO - Formas", "Base", 1),
    (E, "LD - Lista", "Geral", 1),
    ("MC-X-0001-MB-M-00006", "MC - Memória", "Futuro", 2),
)
PLAN_COLUMNS = "task_id outline_level task_name predecessors finish_text"
SUPPLIER_PLAN = lines(
    PLAN_COLUMNS,
    (1, 1, "Projeto"),
    (2, 2, "Mecânica"),
    (3, 3, "ML - silo", None, "20/06/26"),
    (4, 3, "MC/LE", "3TI+2 dias;7"),
    (5, 2, "Civil"),
    (6, 3, "DE/FO", "7"),
    (7, 3, "RT"),
)
MASTER_PLAN = lines(
    PLAN_COLUMNS,
    (10, 2, A),
    (11, 3, "Emissão inicial", None, "25/06/26"),
    (12, 2, B),
    (13, 3, "Emissão inicial", "11", "10/06/26"),
    (14, 2, D),
    (15, 3, "Aprovação"),
    (16, 2, C),
    (17, 3, "Emissão inicial", "15", "01/07/26"),
)
ASSIGNMENTS = lines(
    "task_name resource_name",
    ("ML - silo", "R1"),
    ("ML - silo", "R2"),
    ("MC/LE", "R1"),
    ("RT", "R3"),
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("reconciliation"),
        doc_register=DOCUMENT_REGISTER,
        supplier_tasks=SUPPLIER_PLAN,
        master_tasks=MASTER_PLAN,
        supplier_assignments=ASSIGNMENTS,
    )


def test_packages_after_a_skipped_package_have_no_resources(spark, data):
    resources_df = reconciliation.supplier_packages(spark, data).select(
        "package_id", "resource_names"
    )
    assert_rows_equal(resources_df, [(3, ["R1", "R2"]), (4, ["R1"]), (6, []), (7, [])])


def test_document_trace_reports_match_status_per_document(spark, data):
    trace_df = reconciliation.document_trace(spark, data)
    assert_rows_equal(
        trace_df.select("doc_name", "match_status", "package_id", "task_id"),
        [
            (A, "mapped", 3, 11),
            (B, "mapped", 3, 13),
            (C, "mapped", 4, 17),
            (D, "without_issue", 6, None),
            (E, "orphan", None, None),
        ],
    )


def test_job_publishes_three_outputs_and_rerun_overwrites_them(spark, data, tmp_path):
    inputs = Plans.read(spark, data)
    empty_rules = MatchingRules(discipline_codes={}, package_rules=())
    assert (
        reconcile_schedules(inputs, str(tmp_path), empty_rules)
        .read("inconsistencies")
        .count()
        == 5
    )

    output = reconcile_schedules(inputs, str(tmp_path))
    master_df = output.read("master")
    assert master_df.count() == len(MASTER_PLAN)
    assert_rows_equal(
        master_df.filter("package_id IS NOT NULL").select(
            "task_id", "finish_text", "predecessors"
        ),
        [
            (11, "20/06/26", None),
            (13, "20/06/26", "11"),
            (17, "01/07/26", "11TI+2 dias;13TI+2 dias"),
        ],
    )
    report_df = output.read("mapping_report").select("task_id", "resource_names")
    assert_rows_equal(report_df, [(11, "R1, R2"), (13, "R1, R2"), (17, "R1")])
    assert_rows_equal(
        output.read("inconsistencies").select("token_no", "description"),
        [
            (-1, f"O documento {E} não encontrou pacote técnico no Fornecedor."),
            (1, "O ID Macro 4 depende do ID Macro 7, que não foi mapeado no Mestre."),
        ],
    )


def test_coverage_matches_hand_computed_values(spark, data):
    assert_rows_equal(
        reconciliation.reconciliation_coverage(spark, data),
        [("P", 5, 1, 0, 1, 3, 1, 1, 2.5)],
    )


def test_master_sheet_is_preserved_except_for_four_updated_columns(spark, tmp_path):
    def build_sheet(rows: list[dict]) -> list[list]:
        columns = list(reversed(PLAN_HEADERS))
        body = [[*map(row.get, columns), f"nota {row['row_no']}"] for row in rows]
        return [
            [*map(PLAN_HEADERS.get, columns), "Notas"],
            *body,
            {5: "sem id", 9: "sem cabeçalho"},
        ]

    master_cells = build_sheet_cells(
        "P", "master", "m.xlsx", {"Capa": [["x"]], PLAN_SHEET: build_sheet(MASTER_PLAN)}
    )
    incomplete_cells = build_sheet_cells(
        "Q", "master", "m.xlsx", {PLAN_SHEET: [["Id"], [1]]}
    )
    supplier_cells = build_sheet_cells(
        "P", "supplier", "s.xlsx", {PLAN_SHEET: build_sheet(SUPPLIER_PLAN)}
    )
    cell_dfs = (
        to_dataframe(spark, "sheet_cells", cells)
        for cells in (master_cells + incomplete_cells, supplier_cells)
    )
    output = reconcile_sheets(
        to_dataframe(spark, "doc_register", DOCUMENT_REGISTER), *cell_dfs, str(tmp_path)
    )

    expected = {
        (c["project"], c["row_no"], c["col_no"]): c["cell_value"]
        for c in master_cells[1:] + incomplete_cells
    }
    expected |= {
        ("P", 2, 1): "20/06/26",
        ("P", 4, 1): "20/06/26",
        ("P", 8, 0): "11TI+2 dias;13TI+2 dias",
    }
    stored_df = output.read("master_cells").select(
        "project", "row_no", "col_no", "cell_value"
    )
    assert_rows_equal(
        stored_df, [(*cell_key, value) for cell_key, value in expected.items()]
    )
    rejected_df = output.read("rejected_books").selectExpr(
        "project", "substring_index(reason, ' ', -1)"
    )
    assert_rows_equal(
        rejected_df, [("P", "Tabela_Atribuição)"), ("Q", "Tabela_Tarefas)")]
    )


def test_master_sheet_is_shuffled_as_rows_and_written_sorted(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    header = [*PLAN_HEADERS.values(), "Notas"]
    sheet = [
        header,
        *([task_id, "tarefa", 1, *["x"] * (len(header) - 3)] for task_id in range(200)),
    ]
    master_df = to_dataframe(
        spark,
        "sheet_cells",
        build_sheet_cells("P", "master", "m.xlsx", {PLAN_SHEET: sheet})[::-1],
    )
    reconcile_sheets(
        to_dataframe(spark, "doc_register", DOCUMENT_REGISTER),
        master_df,
        master_df.limit(0),
        str(tmp_path),
    )

    [plan] = [plan for path, plan in plans.items() if "/master_cells/" in path]
    post_shuffle_plan, _, upstream_plan = plan.partition("Exchange")
    assert "Generate explode" in post_shuffle_plan and not re.search(
        r"Exchange.*col_no", upstream_plan
    )
    files = sorted(tmp_path.glob("master_cells/**/*.parquet"))
    positions = [
        position
        for file in files
        for position in collect_rows(pq.read_table(file, columns=["row_no", "col_no"]))
    ]
    assert positions == [
        (row_no, col_no)
        for row_no in range(len(sheet))
        for col_no in range(len(header))
    ]


def test_delay_propagates_through_new_dependencies(spark, data):
    assert_rows_equal(
        reconciliation.reconciliation_impact(spark, data),
        [("P", 13, 0, 13), ("P", 17, 1, 13)],
    )


def test_null_outline_level_does_not_end_subtree(spark):
    master_rows = lines(
        "task_id outline_level task_name",
        *(
            (1, 3, "a"),
            (2, None, "b"),
            (3, 5, "c"),
            (4, 4, "d"),
            (5, 4, "Emissão"),
            (6, 1, "e"),
        ),
    )
    register_rows = lines("doc_name", *((name,) for name in "abcde"))
    issue_tasks_df = reconcile.locate_issue_tasks(
        to_dataframe(spark, "doc_register", register_rows),
        to_dataframe(spark, "master_tasks", master_rows),
    )
    expected = [("a", 5), ("b", 5), ("c", None), ("d", None), ("e", None)]
    assert_rows_equal(issue_tasks_df.select("doc_name", "task_id"), expected)


def test_discipline_codes_and_package_rules_are_configurable(spark):
    rule = {
        "discipline": "Geral",
        "prefixes": ["LD"],
        "package": "Listas",
        "title_words": ["geral"],
    }
    rules = MatchingRules.from_json(
        json.dumps({"discipline_codes": {"G": "Geral"}, "package_rules": [rule]})
    )
    classified_df = packages.classify_documents(
        to_dataframe(spark, "doc_register", DOCUMENT_REGISTER), rules
    )
    assert_rows_equal(
        classified_df.dropna().select("doc_name", "rule_target"), [(E, "Listas")]
    )


def test_fuzzy_matching_does_not_truncate_long_names(spark):
    prefix = "x" * 20_000
    register_rows = lines("doc_name", (f"{prefix}ab",), (f"{prefix}zzzz",), (" Curto",))
    master_rows = lines(
        "task_name",
        (f"{prefix}ba",),
        (f"{prefix}b",),
        ("curta",),
        ("CURTO",),
        task_id=1,
    )
    matches_df = spelling.near_name_matches(
        to_dataframe(spark, "doc_register", register_rows),
        to_dataframe(spark, "master_tasks", master_rows),
    )
    expected = [(f"{prefix}ab", 2, 1), (f"{prefix}zzzz", None, None), (" Curto", 4, 0)]
    assert_rows_equal(matches_df.select("doc_name", "master_row", "edits"), expected)
