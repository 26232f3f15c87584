"""Test loading published comparisons with corrupt or missing files. All corruption is synthetic."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plumbline.plans import comparison
from plumbline.plans.published import UnreadableReportsError, load_published_comparison
from plumbline.queries import REF_DATE
from plumbline.sources import reports as report_source
from plumbline.sources.warehouse import Warehouse
from tests.results import assert_rows_equal, collect_rows
from tests.tables import lines, write_inputs

PROJECTS = [f"P{number}" for number in range(12)]
FIRST_REF_DATE = REF_DATE.isoformat()


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory) -> Path:
    """Build a report of twelve projects in three buckets, each with a row in every report table."""
    columns = "doc_name task pct_text discipline start_text finish_text r0_finish_text"
    row = (
        "DE-X-0001-MB-M-00001",
        "Emissão inicial",
        "0",
        "Civil",
        "01/06/26",
        "09/06/26",
        "09/06/26",
    )
    tasks = [
        task
        for code in PROJECTS
        for task in lines(columns, row, project=code, snapshot_date=REF_DATE)
    ]
    input_dir = write_inputs(
        tmp_path_factory.mktemp("inputs"), schedule_tasks=tasks, baseline_tasks=tasks
    )
    output_dir = str(tmp_path_factory.mktemp("reports"))
    return Path(
        comparison.compare_schedules(
            spark, input_dir, output_dir, REF_DATE, REF_DATE
        ).folder
    )


@pytest.fixture
def publish(report, tmp_path):
    return lambda name=FIRST_REF_DATE: shutil.copytree(
        report, tmp_path / "all reports" / name
    )


@pytest.fixture
def load(spark, tmp_path):
    def load_reports() -> dict[str, str]:
        stored_df = load_published_comparison(
            spark, str(tmp_path / "all reports"), str(tmp_path / "warehouse")
        )
        rows = collect_rows(
            stored_df.select(
                "project", "file_path", "discipline_rows", "curve_rows", "task_rows"
            )
        )
        assert all(row[2:] == (1, 9, 1) for row in rows)
        return {project: report_name for project, report_name, *_ in rows}

    return load_reports


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_bucket_file_and_projects(
    report: Path, table: str, bucket: int
) -> tuple[Path, set[str]]:
    [path] = report.glob(f"{table}/project_bucket={bucket}/*.parquet")
    return path, set(pq.ParquetFile(path).read()["project"].to_pylist())


def corrupt_first_page(path: Path) -> None:
    """Corrupt the first page, keeping the footer intact, and delete the local-filesystem-only checksum file."""
    content = path.read_bytes()
    path.write_bytes(content[:4] + bytes(40) + content[44:])
    path.with_name(f".{path.name}.crc").unlink()


def test_corrupt_file_without_fallback_rejects_only_its_projects(
    publish, load, warehouse
):
    report_dir = publish()
    path, affected_projects = get_bucket_file_and_projects(report_dir, "curve", 1)
    corrupt_first_page(path)

    assert 0 < len(affected_projects) < len(PROJECTS)
    assert load() == dict.fromkeys(set(PROJECTS) - affected_projects, FIRST_REF_DATE)
    rejection = (
        FIRST_REF_DATE,
        str(path.relative_to(report_dir.parent)),
        "a file of its curve cannot be read",
        None,
    )
    assert_rows_equal(
        warehouse.read("rejected_comparisons"),
        [(project, *rejection) for project in affected_projects],
    )


def test_each_bucket_falls_back_to_latest_valid_report(publish, load, warehouse):
    oldest = publish("2026-06-09")
    previous = publish()
    latest = publish(f"{FIRST_REF_DATE}_R1")
    (kpis_file, bucket0_projects), (lists_file, bucket1_projects) = (
        get_bucket_file_and_projects(latest, "kpis", 0),
        get_bucket_file_and_projects(latest, "sprint_lists", 1),
    )
    kpis_file.write_bytes(b"")
    lists_file.unlink()
    truncated_file, _ = get_bucket_file_and_projects(previous, "discipline_summary", 1)
    truncated_file.write_bytes(truncated_file.read_bytes()[:-20])
    (latest.parent / "2026-06-11").mkdir()

    expected_fallbacks = dict.fromkeys(bucket0_projects, previous.name) | dict.fromkeys(
        bucket1_projects, oldest.name
    )
    assert load() == dict.fromkeys(PROJECTS, latest.name) | expected_fallbacks
    unreadable_summary = "a file of its discipline_summary cannot be read"
    assert_rows_equal(
        warehouse.read("rejected_comparisons").drop("file_path"),
        [
            *(
                (code, latest.name, "a file of its kpis cannot be read", previous.name)
                for code in bucket0_projects
            ),
            *(
                (code, latest.name, "a file of its sprint_lists is lost", oldest.name)
                for code in bucket1_projects
            ),
            *(
                (code, previous.name, unreadable_summary, oldest.name)
                for code in bucket1_projects
            ),
            (None, "2026-06-11", "it has no kpis", None),
        ],
    )


def test_warehouse_is_unchanged_when_all_reports_are_unreadable(
    spark, publish, load, warehouse
):
    warehouse.replace({"kpis": spark.sql("SELECT 'earlier' AS project")})
    for path in publish().glob("curve/*/*.parquet"):
        path.write_bytes(b"damaged")
    with pytest.raises(UnreadableReportsError):
        load()
    assert warehouse.tables() == ["kpis"]
    assert_rows_equal(warehouse.read("kpis").select("project"), [("earlier",)])


def test_only_selected_buckets_are_scanned_across_many_revisions(
    publish, load, monkeypatch
):
    for revision in range(1, 50):
        publish(f"{FIRST_REF_DATE}_R{revision}")
    # The latest report covers only one bucket's projects and has no file inventory.
    partial_report = publish(date(2026, 6, 11).isoformat())
    for path in [
        *partial_report.glob("*/project_bucket=[01]/*.parquet"),
        partial_report / report_source.INVENTORY,
    ]:
        path.unlink()
    scanned_files = set()
    original_materialize = report_source.materialize

    def materialize_spy(df):
        scanned_files.update(df.inputFiles())
        return original_materialize(df)

    monkeypatch.setattr(report_source, "materialize", materialize_spy)
    updated_projects = dict.fromkeys(
        get_bucket_file_and_projects(partial_report, "kpis", 2)[1], partial_report.name
    )
    assert load() == dict.fromkeys(PROJECTS, f"{FIRST_REF_DATE}_R49") | updated_projects
    detail_partitions = {
        Path(file).parts[-4:-1:2] for file in scanned_files if "/kpis/" not in file
    }
    selected_reports = [
        f"{FIRST_REF_DATE}_R49",
        f"{FIRST_REF_DATE}_R49",
        partial_report.name,
    ]
    assert detail_partitions == {
        (name, f"project_bucket={bucket}")
        for bucket, name in enumerate(selected_reports)
    }
