"""DuckDB reference SQL for the ``comparison`` queries."""

from plumbline.queries.terms_sql import (
    ALL_ROWS,
    BASELINE_ROWS,
    COMPARED_PROJECTS,
    COMPARED_ROWS,
    CURRENT_ROWS,
    REF_DATE,
    STAGES,
    milestones,
    trim_whitespace,
)

_IS_DUE = f"stage = 'issue' AND r0_finish <= {REF_DATE}"


def _format_for_stages(template: str, stages: tuple[str, ...] = STAGES) -> str:
    return ", ".join(template.format(stage) for stage in stages)


COMPARE_SCHEDULES = f"""
    SELECT project,
        CASE WHEN project NOT IN (SELECT project FROM baseline_tasks) THEN 'no_baseline'
            WHEN project NOT IN (SELECT project FROM schedule_tasks) THEN 'no_snapshot'
            ELSE 'compared' END AS outcome,
        figures.* EXCLUDE (project)
    FROM (SELECT project FROM schedule_tasks UNION SELECT project FROM baseline_tasks)
    LEFT JOIN (
        SELECT project, snapshot_date, count(*) AS base_rows,
            count(*) FILTER (change_tag = 'Tarefa Incluída') AS added,
            count(*) FILTER (is_removed) AS removed,
            count(*) FILTER (stage = 'issue') AS documents,
            count(*) FILTER (progress = 1) AS completed,
            count(*) FILTER (is_open AND finish_date <= {REF_DATE}) AS overdue,
            count(*) FILTER (is_open AND start_date <= '2026-06-14') AS current_sprint,
            count(*) FILTER (is_open AND start_date BETWEEN '2026-06-15' AND '2026-06-21')
                AS next_sprint,
            coalesce(avg(is_done::INT) FILTER ({_IS_DUE}), 0) AS adherence
        FROM ({COMPARED_ROWS}) GROUP BY ALL) AS figures USING (project)
"""

CLEAN_SCHEDULE = f"""
    SELECT project, snapshot_date, row_no, task, task_key, stage, status, progress,
        coalesce(progress, 0) AS progress_or_zero, start_date, finish_date, r0_start, r0_finish,
        baseline_finish, actual_finish
    FROM ({ALL_ROWS})
"""

SCHEDULE_DIFF = f"""
    SELECT project, is_removed, row_no, line_no, task_id, doc_name, task, change_tag
    FROM ({COMPARED_ROWS})
"""

SCHEDULE_HEAD_TAIL = f"""
    SELECT project, list_name, line_no, coalesce(doc_name, '-') AS doc_name,
        coalesce(task_key, '-') AS task, coalesce(status, '-') AS status,
        coalesce(pct_text, '-') AS pct_text, coalesce(discipline, '-') AS discipline
    FROM (
        SELECT *, unnest(['first', 'last']) AS list_name
        FROM (SELECT *, count(*) OVER (PARTITION BY project) AS lines FROM ({COMPARED_ROWS})))
    WHERE if(list_name = 'first', line_no <= 5, line_no > lines - 5)
"""

_DONE_AND_LATE_TEMPLATE = """if(stage = '{0}' AND is_done, 1, 0) AS {0}_done,
    if(stage = '{0}' AND is_late, 1, 0) AS {0}_late"""
STAGE_FLAGS = f"""
    SELECT project, is_removed, row_no, if(stage = 'issue', 1, 0) AS issue_total,
        {_format_for_stages(_DONE_AND_LATE_TEMPLATE, STAGES[:3])},
        if(stage = 'approval', 1, 0) AS approval_total, {_format_for_stages(_DONE_AND_LATE_TEMPLATE, STAGES[3:])},
        if({_IS_DUE}, 1, 0) AS due, if({_IS_DUE} AND is_done, 1, 0) AS adherent
    FROM ({COMPARED_ROWS})
"""

_OVERALL_RATIO_TEMPLATE = """coalesce(count(discipline) FILTER (stage = '{0}' AND is_done)
    / nullif(count(discipline) FILTER (stage = 'issue'), 0), 0) AS {0}_ratio"""
SCHEDULE_KPIS = f"""
    SELECT project, snapshot_date, count(*) FILTER (stage = 'issue') AS documents,
        count(*) FILTER ({_IS_DUE}) AS due, count(*) FILTER ({_IS_DUE} AND is_done) AS adherent,
        coalesce(adherent / nullif(due, 0), 0) AS adherence,
        {_format_for_stages(_OVERALL_RATIO_TEMPLATE, ("issue", "approval"))}
    FROM ({COMPARED_ROWS}) GROUP BY project, snapshot_date
"""

DISCIPLINE_SUMMARY = f"""
    SELECT project, discipline, count(*) FILTER (stage = 'issue') AS issue_total,
        {_format_for_stages("count(*) FILTER (stage = '{0}' AND is_done) AS {0}_done")},
        {_format_for_stages(_OVERALL_RATIO_TEMPLATE, ("issue", "approval"))},
        {_format_for_stages("count(*) FILTER (stage = '{0}' AND is_late) AS {0}_late")}
    FROM ({COMPARED_ROWS}) WHERE discipline IS NOT NULL GROUP BY project, discipline
"""

COMPLETED_TASKS = f"""
    SELECT project, is_removed, row_no, doc_name, task_key AS task, discipline, finish_date,
        r0_finish, actual_finish
    FROM ({COMPARED_ROWS}) WHERE progress = 1
"""

OVERDUE_TASKS = f"""
    SELECT project, is_removed, row_no, doc_name, task_key AS task, status, discipline,
        resource_names, coalesce(progress, 0) AS progress, finish_date
    FROM ({COMPARED_ROWS}) WHERE is_open AND finish_date <= {REF_DATE}
"""

SPRINT_LISTS = f"""
    SELECT project, is_removed, row_no,
        if(start_date <= '2026-06-14', 'Sprint Atual', 'Próximo Sprint') AS sprint, sprint_label,
        task_id, wbs, doc_name, task_key AS task, status, pct_text, resource_names, discipline,
        critical
    FROM ({COMPARED_ROWS}) WHERE is_open AND start_date <= '2026-06-21'
"""

SPRINT_TASKS = f"""
    SELECT project, doc_name, sprint, task, task_id, wbs, resource_names, discipline, critical,
        false AS issued, snapshot_date
    FROM (SELECT * REPLACE ({trim_whitespace("doc_name")} AS doc_name) FROM ({SPRINT_LISTS}))
    JOIN ({COMPARED_PROJECTS}) USING (project)
    WHERE length(doc_name) - length(replace(doc_name, '-', '')) >= 5
    QUALIFY row_number() OVER (
        PARTITION BY project, doc_name, sprint, task ORDER BY is_removed, row_no) = 1
"""

_DAILY_COUNTS_TEMPLATE = """count(*) FILTER (stage = '{0}' AND side = 'planned') AS {0}_planned,
    count(*) FILTER (stage = '{0}' AND side = 'actual') AS {0}_actual"""
_RUNNING_TOTALS_TEMPLATE = f"""(sum({{0}}_planned) OVER so_far)::BIGINT AS {{0}}_planned_cum,
    (sum(if(curve_date <= {REF_DATE}, {{0}}_actual, 0)) OVER so_far)::BIGINT AS {{0}}_actual_cum,
    greatest(sum({{0}}_planned) OVER (PARTITION BY project), 1)::BIGINT AS {{0}}_scope"""
_MEASURES_TEMPLATE = """{0}_planned, {0}_actual, {0}_planned_cum, {0}_actual_cum,
    {0}_planned_cum / {0}_scope AS {0}_planned_ratio,
    {0}_actual_cum / {0}_scope AS {0}_actual_ratio,
    sign({0}_actual_cum - {0}_planned_cum)::INT AS {0}_trend"""
S_CURVE = f"""
    WITH tasks AS MATERIALIZED ({COMPARED_ROWS}),
    calendar AS (
        SELECT project, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS curve_date
        FROM (
            SELECT project, coalesce(min(r0_start), min(start_date)) AS first_day,
                greatest(max(r0_finish), max(finish_date), max(baseline_finish)) AS last_day
            FROM tasks GROUP BY project)),
    dated AS (
        SELECT project, r0_finish AS curve_date, stage, 'planned' AS side FROM tasks
        UNION ALL SELECT project, finish_date, stage, 'actual' FROM tasks WHERE is_done),
    daily AS (
        SELECT project, curve_date, {_format_for_stages(_DAILY_COUNTS_TEMPLATE, ("issue", "approval"))}
        FROM calendar LEFT JOIN dated USING (project, curve_date) GROUP BY ALL)
    SELECT project, curve_date, {_format_for_stages(_MEASURES_TEMPLATE, ("issue", "approval"))}
    FROM (
        SELECT *, {_format_for_stages(_RUNNING_TOTALS_TEMPLATE, ("issue", "approval"))} FROM daily
        WINDOW so_far AS (PARTITION BY project ORDER BY curve_date))
"""

_SUMMED_TOTALS_TEMPLATE = """sum({0}_planned_cum)::BIGINT AS {0}_planned_cum,
    sum({0}_actual_cum)::BIGINT AS {0}_actual_cum"""
PORTFOLIO_S_CURVE = f"""
    WITH curves AS MATERIALIZED ({S_CURVE}),
    spans AS (
        SELECT project, min(curve_date) AS first_day, max(curve_date) AS last_day,
            max(max(curve_date)) OVER () AS portfolio_end
        FROM curves GROUP BY project),
    held AS (
        SELECT project, last_day,
            unnest(generate_series(first_day, portfolio_end, INTERVAL 1 DAY))::DATE AS day
        FROM spans)
    SELECT day AS curve_date, {_format_for_stages(_SUMMED_TOTALS_TEMPLATE, ("issue", "approval"))},
        count(*) FILTER (day <= last_day) AS projects_running,
        count(*) FILTER (day <= last_day AND issue_actual_cum < issue_planned_cum)
            AS projects_behind
    FROM held JOIN curves ON curves.project = held.project AND curve_date = least(day, last_day)
    GROUP BY day
"""

EARNED_SCHEDULE = f"""
    SELECT project, issued, max(issue_planned_cum) AS planned,
        min(curve_date) FILTER (issue_planned_cum > issued) AS next_due,
        ({REF_DATE} - next_due)::INT AS days_behind
    FROM (SELECT *, max(issue_actual_cum) OVER (PARTITION BY project) AS issued FROM ({S_CURVE}))
    GROUP BY project, issued
"""

BASELINE_VARIANCE = f"""
    SELECT project, doc_name, stage,
        CASE WHEN was.row_no IS NULL THEN 'added' WHEN now.row_no IS NULL THEN 'removed'
            WHEN was.start_date IS DISTINCT FROM now.start_date
                OR was.finish_date IS DISTINCT FROM now.finish_date THEN 'moved'
            ELSE 'same' END AS change_kind,
        was.start_date AS old_start, was.finish_date AS old_finish,
        now.start_date AS new_start, now.finish_date AS new_finish,
        (now.finish_date - was.finish_date)::INT AS shift_days
    FROM ({milestones(BASELINE_ROWS)}) AS was
    FULL JOIN ({milestones(CURRENT_ROWS)}) AS now USING (project, doc_name, stage)
    WHERE project IN (SELECT project FROM ({COMPARED_PROJECTS}))
"""
