"""Tests for the web page JSON and planner CSV exports, verified with standard library parsers."""

from __future__ import annotations

import csv
import json
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plumbline import cli
from plumbline.plans import dashboards, handover
from plumbline.runtime import get_target_parallelism
from plumbline.sources.exports import get_current_export
from plumbline.sources.folders import Folder
from plumbline.sources.store import TableStore
from plumbline.sources.warehouse import Warehouse
from tests.results import assert_rows_equal

CELLS_SCHEMA = (
    "project string, row_no bigint, col_no int, is_header boolean, cell_value string"
)
EDGE_CASE_VALUES = [
    "a,b;c",
    'say "sim"',
    '"',
    "one\ntwo\r\nthree\r",
    " até\t",
    "back\\",
    '\\"',
    "#",
    "",
    "null",
]
SHEETS = {
    "P1": [
        ["Id", "Nome", None, "Notas"],
        ["1", "Emissão", None, None],
        *[[None, None, "x", None]] * 2,
    ],
    "_a/b ç": [["Id", "Nome, completo"], *([text, text] for text in EDGE_CASE_VALUES)],
    "only a header": [["Id"]],
}


def cells_of(spark, sheets: dict[str, list[list]]):
    cells = [
        (project, 10 * row_index - 5, col_no, row_index == 0, value)
        for project, rows in sheets.items()
        for row_index, row in enumerate(rows)
        for col_no, value in enumerate(row)
        if value is not None
    ]
    return spark.createDataFrame(cells[::-1], CELLS_SCHEMA)


def get_export_path(folder: str, project: str) -> Path:
    [path] = Path(folder).glob(f"[!.]*{sha1(project.encode()).hexdigest()[:16]}.*")
    return path


def read_csv_records(folder: str, project: str) -> list[list[str]]:
    with get_export_path(folder, project).open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file, strict=True))


def test_master_export_round_trip_preserves_rows_and_columns(spark, tmp_path):
    cells_df = cells_of(spark, SHEETS)
    folder = handover.export_updated_master(cells_df, str(tmp_path))

    expected = {
        project: [[value or "" for value in row] for row in rows]
        for project, rows in SHEETS.items()
    }
    assert {
        project: read_csv_records(folder, project) for project in SHEETS
    } == expected
    assert (
        get_export_path(folder, "P1").read_bytes().decode()
        == "Id,Nome,,Notas\r\n1,Emissão,,\r\n,,x,\r\n,,x,\r\n"
    )
    assert len(list(Path(folder).glob("[!.]*"))) == len(SHEETS)
    records = [
        (project, *record)
        for project, rows in expected.items()
        for record in enumerate(rows)
    ]
    assert_rows_equal(handover.read_master_files(cells_df, folder), records)


def test_master_export_merges_partitions_into_one_sorted_file(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxRecordsPerFile", 1_000)
    unordered_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id * 7919 % 60000 AS row_no"
    )
    cells_df = unordered_df.selectExpr(
        "'P' AS project",
        "row_no",
        "0 AS col_no",
        "row_no = 0 AS is_header",
        "string(row_no) AS cell_value",
    )
    folder = handover.export_updated_master(cells_df, str(tmp_path))
    assert read_csv_records(folder, "P") == [[str(i)] for i in range(60_000)]


def test_master_export_avoids_driver_renames_and_limits_task_count(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(
        Folder, "rename", lambda *_: pytest.fail("Spark's driver renamed a file")
    )
    sheets = {f"P{i}": [["Id"], [str(i)], ["fim"]] for i in range(400)}
    cells_df = cells_of(spark, sheets)
    folder = handover.export_updated_master(cells_df, str(tmp_path / "saída 100%"))

    assert len(list(Path(folder).iterdir())) == len(sheets)
    actual_df = handover.read_master_files(cells_df, folder)
    assert_rows_equal(
        actual_df,
        [
            (project, *record)
            for project, rows in sheets.items()
            for record in enumerate(rows)
        ],
    )
    assert len(actual_df.inputFiles()) <= 2 * get_target_parallelism(
        spark
    ), "a file per task, of records and of widths"


def test_master_export_supports_hadoop_filesystems(spark, tmp_path, configure):
    configure("fs.viewfs.mounttable.masters.link./out", tmp_path.as_uri())
    handover.export_updated_master(
        cells_of(spark, {"P": [["Id"], ["a,b"]]}), "viewfs://masters/out"
    )
    assert read_csv_records(str(tmp_path / "00000001"), "P") == [["Id"], ["a,b"]]


def test_only_successful_rerun_replaces_current_export(spark, tmp_path, capsys):
    output_folder = str(tmp_path / "masters")
    reconciled_folder = str(tmp_path / "reconciled")
    empty_df = cells_of(spark, {})
    assert get_current_export(spark, output_folder) is None
    assert_rows_equal(
        handover.read_master_files(
            empty_df, handover.export_updated_master(empty_df, output_folder)
        ),
        [],
    )

    cells_df = cells_of(spark, {"P": [["Id"], ["2"]]})
    with pytest.raises(PySparkException):
        handover.export_updated_master(
            cells_df.withColumn("cell_value", F.raise_error("cell_value")),
            output_folder,
        )
    assert get_current_export(spark, output_folder) == "00000001"

    TableStore(spark, reconciled_folder).replace({"master_cells": cells_df})
    cli.main(
        [
            "export-master",
            "--reconciled-folder",
            reconciled_folder,
            "--output-folder",
            output_folder,
        ]
    )
    folder = capsys.readouterr().out.strip()
    assert (
        folder
        == f"{output_folder}/{get_current_export(spark, output_folder)}"
        == f"{output_folder}/00000002"
    )
    assert read_csv_records(folder, "P") == [["Id"], ["2"]]


def test_page_is_single_json_object_with_complete_sorted_lists(spark, tmp_path):
    warehouse_folder = str(tmp_path / "warehouse")
    output_folder = str(tmp_path / "pages")
    doc_names = [f'doc "{i:05}"\n' for i in range(5_000)]
    tasks = [
        ("A/1", name, "Sprint Atual", "emissão inicial") for name in reversed(doc_names)
    ]
    tables = {
        "kpis": spark.createDataFrame(
            [("A/1", 7), ("B", 0), ("INTEGRADO", 1)], ["project", "documents"]
        ),
        "sprint_tasks": spark.createDataFrame(
            tasks, ["project", "doc_name", "sprint", "task"]
        ),
        "financial_progress": spark.sql(
            "SELECT 'A/1' AS project, 12.5D AS financial_pct"
        ),
    }
    Warehouse(spark, warehouse_folder).create()
    Warehouse(spark, warehouse_folder).replace(tables)
    with pytest.raises(LookupError, match="no published dashboards"):
        handover.export_dashboard_pages(spark, warehouse_folder, output_folder)
    dashboards.warehouse_dashboards(spark, warehouse_folder)

    export = handover.export_dashboard_pages(spark, warehouse_folder, output_folder)

    pages = {
        path.name: json.loads(path.read_bytes())
        for path in Path(export.folder).glob("[!.]*")
    }
    portfolio = pages[get_export_path(export.folder, "INTEGRADO").name]
    assert len(pages) == 3 and portfolio.keys() == {
        "scope",
        "project",
        "menu",
        "members",
        "timeline",
    }
    pages_by_member = {
        entry["member"]: pages[entry["file"]] for entry in portfolio["menu"]
    }
    assert all(page["project"] == project for project, page in pages_by_member.items())
    assert pages_by_member["B"].keys() == {
        "scope",
        "project",
        "kpis",
        *dashboards.PROJECT_SECTIONS,
    }
    assert [
        item["doc_name"] for item in pages_by_member["A/1"]["worklists"]
    ] == doc_names
    assert (
        pages_by_member["A/1"]["kpis"].items()
        >= {"avanco_ei_real": 0, "avanco_financeiro": 12.5}.items()
    )
    assert_rows_equal(
        export.rows.select(
            "page", "documents", "curve_planned", "to_issue", "menu_entries"
        ),
        [
            ("A/1", 7, [], doc_names, None),
            ("B", 0, [], [], None),
            ("INTEGRADO", None, None, None, 4),
        ],
    )


def test_page_export_avoids_driver_renames_and_limits_task_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Folder, "rename", lambda *_: pytest.fail("Spark's driver renamed a file")
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.create()
    warehouse.replace(
        {
            "kpis": spark.range(400).selectExpr(
                "string(id) AS project", "id AS documents"
            )
        }
    )
    dashboards.warehouse_dashboards(spark, warehouse.root)

    pages_df = handover.export_dashboard_pages(
        spark, warehouse.root, str(tmp_path / "pages")
    ).rows

    expected = [(str(i), i) for i in range(400)]
    assert_rows_equal(
        pages_df.select("page", "documents"), [*expected, ("INTEGRADO", None)]
    )
    assert pages_df.select(
        F.spark_partition_id()
    ).distinct().count() <= get_target_parallelism(spark)
