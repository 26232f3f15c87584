"""DuckDB reference SQL for the ``warehouse`` queries."""

from plumbline.queries.comparison_sql import (
    DISCIPLINE_SUMMARY,
    S_CURVE,
    SCHEDULE_KPIS,
    SPRINT_TASKS,
)
from plumbline.queries.resources_sql import IMPORT_RESOURCE_GRIDS
from plumbline.queries.terms_sql import REF_DATE, number, utc_date

CREATE_WAREHOUSE = """
    SELECT 'actions' AS table_name, count(*) AS stored_rows, count(DISTINCT project) AS projects
    FROM action_log
    UNION ALL SELECT 'resource_kpis', count(*), count(DISTINCT project) FROM resource_kpis
    UNION ALL SELECT unnest(['sprint_tasks', 'kpis', 'curve', 'discipline_summary', 'resource_load',
        'integrated_schedule']), 0, 0
"""

IMPORT_INTEGRATED_SCHEDULE = f"""
    SELECT row_no, coalesce(project, '[A DEFINIR]') AS project, activity, owner_name,
        {utc_date("baseline_start")} AS baseline_start,
        {utc_date("baseline_finish")} AS baseline_finish,
        {utc_date("actual_start")} AS actual_start,
        {utc_date("actual_finish")} AS actual_finish,
        {number("completion_text")} AS completion
    FROM integrated_activities
"""

WEEKLY_REFRESH = " UNION ALL ".join(
    f"SELECT '{table_name}' AS table_name, project, count(*) AS stored_rows FROM ({query}) GROUP BY project"
    for table_name, query in {
        "kpis": SCHEDULE_KPIS,
        "discipline_summary": DISCIPLINE_SUMMARY,
        "curve": S_CURVE,
        "sprint_tasks": SPRINT_TASKS,
        "resource_load": IMPORT_RESOURCE_GRIDS,
        "integrated_schedule": IMPORT_INTEGRATED_SCHEDULE,
    }.items()
)

PORTFOLIO_SLICE = f"""
    SELECT project, curve_date, documents, issue_actual_cum, issue_actual_ratio
    FROM ({S_CURVE}) JOIN ({SCHEDULE_KPIS}) USING (project)
    WHERE project IN (
        SELECT project FROM integrated_activities
        WHERE {REF_DATE} BETWEEN {utc_date("baseline_start")} AND {utc_date("baseline_finish")})
"""
