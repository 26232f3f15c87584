"""Tests for the schedule comparison on a small project with hand-calculated expected values."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from plumbline.config import ScheduleRules
from plumbline.operators import curves, schedule
from plumbline.operators.sprints import stage_worklists
from plumbline.plans import comparison as job
from plumbline.queries import comparison
from tests.results import assert_rows_equal, collect_rows
from tests.tables import to_dataframe, lines, write_inputs

WEDNESDAY = date(2026, 6, 10)
ONE, TWO, THREE, FOUR = (f"DE-X-0001-MB-M-0000{n}" for n in range(1, 5))


def format_june_dates(*days: int | None) -> list[str]:
    return [f"Seg {day:02}/06/26" if day else "ND" for day in days]


TASKS = lines(
    "doc_name task discipline status pct_text start_text finish_text r0_start_text r0_finish_text",
    (
        ONE,
        "Emissão inicial",
        "Mecânica",
        "Concluída",
        "100%",
        *format_june_dates(1, 3, 1, 2),
    ),
    (
        ONE,
        "Avaliação do cliente",
        "Mecânica",
        "Concluída",
        "1",
        *format_june_dates(4, 5, 3, 5),
    ),
    (
        ONE,
        "Atendimento de comentários",
        "Mecânica",
        "Atrasada",
        "0,5",
        *format_june_dates(8, 9, 6, 8),
    ),
    (ONE, "Aprovação", "Mecânica", "No Prazo", "0%", *format_june_dates(15, 16, 9, 10)),
    (
        TWO,
        "Emissão inicial",
        "Mecânica",
        "No Prazo",
        "99%",
        *format_june_dates(8, 12, 8, 9),
    ),
    (
        THREE,
        "Emissão inicial",
        "Elétrica",
        "Atrasada",
        None,
        *format_june_dates(5, 10, 4, 5),
    ),
    (
        FOUR,
        "Emissão inicial",
        None,
        "No Prazo",
        "0%",
        *format_june_dates(21, 22, None, None),
    ),
    (
        "Geral",
        "Reunião",
        None,
        "No Prazo",
        "0%",
        *format_june_dates(14, 14, None, None),
    ),
    ("Geral", "Visita", None, "No Prazo", "0%", *format_june_dates(2, 2, 2, 2)),
)
BASELINE = TASKS[:7] + TASKS[8:]
CURRENT = [{**row, "snapshot_date": WEDNESDAY} for row in TASKS[:8]]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    previous_snapshot = [
        {**row, "snapshot_date": date(2026, 6, 3), "pct_text": "0"} for row in TASKS
    ]
    return write_inputs(
        tmp_path_factory.mktemp("comparison"),
        schedule_tasks=[
            *CURRENT,
            *previous_snapshot,
            {**CURRENT[0], "project": "unplanned"},
        ],
        baseline_tasks=[*BASELINE, {**BASELINE[0], "project": "untracked"}],
    )


def test_diff_tags_added_and_removed_tasks(spark, data):
    diff_df = comparison.schedule_diff(spark, data)
    assert diff_df.count() == 9
    tagged_df = diff_df.filter("change_tag != ''").select(
        "line_no", "task", "change_tag"
    )
    assert_rows_equal(
        tagged_df, [(8, "Reunião", "Tarefa Incluída"), (9, "Visita", "Tarefa Excluída")]
    )


def test_kpis_and_discipline_summary(spark, data):
    assert_rows_equal(
        comparison.schedule_kpis(spark, data),
        [("P", WEDNESDAY, 4, 3, 2, 2 / 3, 2 / 3, 0.0)],
    )
    assert_rows_equal(
        comparison.discipline_summary(spark, data),
        [
            ("P", "Elétrica", 1, 0, 0, 0, 0, 0.0, 0.0, 1, 0, 0, 0),
            ("P", "Mecânica", 2, 2, 1, 0, 0, 1.0, 0.0, 0, 0, 1, 0),
        ],
    )


def test_sprint_completed_and_overdue_task_lists(spark, data):
    def collect_row_numbers(df) -> list[int]:
        return sorted(row_no for (row_no,) in collect_rows(df.select("row_no")))

    sprints_df = comparison.sprint_lists(spark, data)
    assert collect_row_numbers(sprints_df.filter("sprint = 'Sprint Atual'")) == [
        3,
        5,
        6,
        8,
        9,
    ]
    assert collect_row_numbers(sprints_df.filter("sprint = 'Próximo Sprint'")) == [4, 7]
    assert collect_row_numbers(comparison.completed_tasks(spark, data)) == [1, 2]
    assert collect_row_numbers(comparison.overdue_tasks(spark, data)) == [3, 6, 9]


def test_cumulative_actuals_stop_at_reference_date(spark, data):
    columns = (
        "curve_date",
        "issue_planned_cum",
        "issue_actual",
        "issue_actual_cum",
        "issue_trend",
    )
    metrics_by_day = {
        row[0].day: row[1:]
        for row in collect_rows(comparison.s_curve(spark, data).select(*columns))
    }
    assert sorted(metrics_by_day) == list(range(1, 23))
    assert (metrics_by_day[3], metrics_by_day[10], metrics_by_day[12]) == (
        (1, 1, 1, 0),
        (3, 0, 1, -1),
        (3, 1, 1, -1),
    )


def test_cutoff_before_curve_start_falls_back_to_last_day(spark, data):
    curve_df = curves.s_curve(job.Schedules.read(spark, data).compared(), WEDNESDAY)
    as_of_df = curves.get_curve_as_of(curve_df, date(2026, 5, 1)).select(
        "curve_date", "is_fallback"
    )
    assert_rows_equal(as_of_df, [(date(2026, 6, 22), True)])


def test_comparison_key_and_removed_row_handling_are_configurable(spark):
    snapshots_df = to_dataframe(spark, "schedule_tasks", CURRENT[:5])
    baseline_df = to_dataframe(spark, "baseline_tasks", BASELINE)
    by_document_df = schedule.build_comparison_rows(
        snapshots_df, baseline_df, ScheduleRules(compare_by=("doc_name", "task"))
    )
    assert_rows_equal(
        by_document_df.filter("is_removed").select("row_no"), [(6,), (7,), (9,)]
    )
    assert (
        schedule.build_comparison_rows(
            snapshots_df, baseline_df, ScheduleRules(count_removed=False)
        ).count()
        == 5
    )


def test_review_stage_aliases_are_configurable(spark):
    rules = ScheduleRules.from_json('{"review_aliases": ["Reunião"], "done_from": 1}')
    meetings = [
        {**CURRENT[7], "doc_name": ONE, "task": name}
        for name in ("REUNIÃO", "2ª reuniao")
    ]
    tasks_df = schedule.parse_tasks(
        to_dataframe(spark, "schedule_tasks", [CURRENT[4], *meetings]), rules
    )
    assert_rows_equal(
        tasks_df.select("stage", "is_done"),
        [("issue", False), ("review", False), (None, False)],
    )
    worklists_df = stage_worklists(
        tasks_df.selectExpr("*", "'Sprint Atual' AS sprint"), rules
    )
    assert_rows_equal(
        worklists_df.select("stage", "item_no"),
        [("issue", 1), ("review", 1), ("review", 2)],
    )


def test_report_is_published_atomically_without_overwriting(
    spark, data, tmp_path, monkeypatch
):
    original_write = job.write_by_project

    def failing_write(df, folder):
        if folder.endswith("curve"):
            raise OSError("the disk is full")
        original_write(df.limit(0), folder)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(job, "write_by_project", failing_write)
        job.compare_schedules(spark, data, str(tmp_path), WEDNESDAY, WEDNESDAY)
    assert not list(tmp_path.glob("2026*"))

    for existing_folder in ("2026-06-10", "2026-06-10_R2"):
        (tmp_path / existing_folder).mkdir()
    report = job.compare_schedules(spark, data, str(tmp_path), WEDNESDAY, WEDNESDAY)
    assert Path(report.folder).name == "2026-06-10_R1"
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in Path(report.folder).iterdir()
    }
    assert row_counts == {
        "base": 9,
        "kpis": 1,
        "discipline_summary": 2,
        "curve": 22,
        "completed": 2,
        "overdue": 3,
        "sprint_lists": 7,
        "outcomes": 3,
    }
    assert_rows_equal(
        report.outcomes,
        [
            ("P", "compared", WEDNESDAY, WEDNESDAY, 9, 1, 1, 4, 2, 3, 5, 2, 2 / 3),
            ("unplanned", "no_baseline", *[None] * 11),
            ("untracked", "no_snapshot", *[None] * 11),
        ],
    )
