"""DuckDB SQL equivalents of the ``dashboards`` queries."""

from plumbline.queries.actions_sql import ACTED_DOCUMENTS
from plumbline.queries.comparison_sql import (
    DISCIPLINE_SUMMARY,
    S_CURVE,
    SCHEDULE_KPIS,
    SPRINT_TASKS,
)
from plumbline.queries.resources_sql import RESOURCE_HEALTH
from plumbline.queries.terms_sql import (
    COMPARED_PROJECTS,
    COMPARED_ROWS,
    IS_ANSWER,
    number,
    round_one_decimal,
    trim_whitespace,
)
from plumbline.queries.warehouse_sql import IMPORT_INTEGRATED_SCHEDULE

STAGE_WORKLISTS = f"""
    SELECT project, sprint, stage, doc_name, task, coalesce(discipline, '') AS discipline,
        row_number() OVER (PARTITION BY project, sprint, stage ORDER BY doc_name, task) AS item_no
    FROM (SELECT *, unnest(['issue', 'review', 'comment', 'approval']) AS stage FROM ({SPRINT_TASKS}))
    WHERE CASE stage
        WHEN 'issue' THEN if(sprint = 'Sprint Atual', task = 'emissão inicial',
            regexp_matches(task, 'emissão inicial|emissao inicial'))
        WHEN 'review' THEN regexp_matches(task,
            'avaliação do cliente|avaliacao do cliente|análise contratante|analise contratante')
        WHEN 'comment' THEN regexp_matches(task, 'atendimento de comentário|atendimento de comentario')
        ELSE regexp_matches(task, 'aprovação|aprovacao') END
"""

SPRINT_WORKLOAD = f"""
    SELECT resource_name, sprint, count(*) AS tasks, count(*) FILTER (critical = 'Sim') AS critical_tasks,
        count(DISTINCT (project, doc_name)) AS documents, count(DISTINCT project) AS projects
    FROM (
        SELECT DISTINCT * EXCLUDE (token), {trim_whitespace("string_split(token, '[')[1]")} AS resource_name
        FROM (SELECT *, unnest(string_split(resource_names, ';')) AS token FROM ({SPRINT_TASKS})))
    WHERE resource_name != '' GROUP BY ALL
"""

PENDING_COMMENTS = f"""
    SELECT project, coalesce(items, 0) AS listed, coalesce(answers, 0) AS answered,
        greatest(listed - answered, 0) AS pending
    FROM ({COMPARED_PROJECTS})
    LEFT JOIN (
        SELECT project, count(*) AS items FROM ({STAGE_WORKLISTS})
        WHERE sprint = 'Sprint Atual' AND stage = 'comment' GROUP BY project) USING (project)
    LEFT JOIN (SELECT project, count(*) AS answers FROM action_log WHERE {IS_ANSWER} GROUP BY project)
        USING (project)
"""

CURVE_AS_OF = f"""
    SELECT project, snapshot_date AS cutoff_date, curve_date, curve_date > snapshot_date AS is_fallback,
        issue_planned_cum, issue_actual_cum, issue_planned_ratio, issue_actual_ratio,
        approval_planned_ratio, approval_actual_ratio
    FROM ({S_CURVE}) JOIN ({COMPARED_PROJECTS}) USING (project)
    QUALIFY 1 = row_number() OVER (PARTITION BY project ORDER BY is_fallback, curve_date DESC)
"""

CURVE_CHART_SERIES = f"""
    SELECT project, snapshot_date AS last_update,
        list(strftime(curve_date, '%d/%m') ORDER BY curve_date) AS labels,
        list(issue_planned_cum ORDER BY curve_date) AS planned,
        list(issue_actual_cum ORDER BY curve_date) AS actual
    FROM ({S_CURVE}) JOIN ({COMPARED_PROJECTS}) USING (project) GROUP BY ALL
"""

_BAR_SERIES_TEMPLATE = """
    list(round_even(issue_total * coalesce({0}_planned_ratio, 0), 0)::BIGINT ORDER BY discipline)
        AS {0}s_expected,
    list({0}_done ORDER BY discipline) AS {0}s_actual"""
EXPECTED_BY_DISCIPLINE = f"""
    SELECT project, list(discipline ORDER BY discipline) AS labels,
        {_BAR_SERIES_TEMPLATE.format("issue")}, {_BAR_SERIES_TEMPLATE.format("approval")}
    FROM ({DISCIPLINE_SUMMARY}) LEFT JOIN ({CURVE_AS_OF}) USING (project) GROUP BY project
"""

_FUNNEL_AGGREGATES = """coalesce(sum(issue_done), 0)::BIGINT AS issued,
    coalesce(sum(review_done), 0)::BIGINT AS reviewed,
    coalesce(sum(comment_done), 0)::BIGINT AS commented,
    coalesce(sum(approval_done), 0)::BIGINT AS approved"""
APPROVAL_FUNNEL = f"""
    SELECT *, {round_one_decimal("coalesce(100 * approved / nullif(issued, 0), 0)")} AS approval_pct
    FROM (
        SELECT project, {_FUNNEL_AGGREGATES}
        FROM ({COMPARED_PROJECTS}) LEFT JOIN ({DISCIPLINE_SUMMARY}) USING (project) GROUP BY project)
"""

FINANCIAL_PROGRESS = f"""
    SELECT project, coalesce(earned, 0) AS earned_rows,
        {round_one_decimal("coalesce(share, 0)")} AS financial_pct
    FROM ({COMPARED_PROJECTS}) LEFT JOIN (
        SELECT project, count(*) AS earned, round(100 * sum(weight), 10) AS share
        FROM (SELECT *, {trim_whitespace("doc_name")} AS task FROM doc_register)
        SEMI JOIN (SELECT project, task FROM ({COMPARED_ROWS}) WHERE {number("pct_text")} = 1)
            USING (project, task)
        GROUP BY project) USING (project)
"""

INTEGRATED_TIMELINE = f"""
    SELECT row_no, row_number() OVER (ORDER BY baseline_start NULLS FIRST, project, row_no) AS line_no,
        * EXCLUDE (row_no)
        REPLACE (coalesce(activity, '') AS activity, coalesce(owner_name, '') AS owner_name)
    FROM ({IMPORT_INTEGRATED_SCHEDULE})
"""

PROJECT_DASHBOARD = f"""
    SELECT project, snapshot_date AS last_update, documents,
        {round_one_decimal("100 * adherence")} AS adherence_pct,
        {round_one_decimal("100 * coalesce(issue_actual_ratio, 0)")} AS issue_actual_pct,
        pending, approval_pct, financial_pct, health_pct
    FROM ({SCHEDULE_KPIS})
    JOIN ({PENDING_COMMENTS}) USING (project)
    JOIN ({APPROVAL_FUNNEL}) USING (project)
    JOIN ({FINANCIAL_PROGRESS}) USING (project)
    LEFT JOIN ({CURVE_AS_OF}) USING (project)
    LEFT JOIN ({RESOURCE_HEALTH}) USING (project)
"""

PROJECT_MENU = f"""
    SELECT 'INTEGRADO' AS project, false AS is_project, 1 AS menu_no
    UNION ALL SELECT project, true, 1 + row_number() OVER (ORDER BY project) FROM ({COMPARED_PROJECTS})
"""

PORTFOLIO_DASHBOARD = f"""
    WITH menu AS (SELECT project, menu_no FROM ({PROJECT_MENU}) WHERE is_project),
    members AS (
        SELECT project FROM menu
        UNION SELECT project FROM integrated_activities WHERE project IS NOT NULL)
    SELECT project, menu_no, {round_one_decimal("100 * coalesce(final_ratio, 0)")} AS progress_pct,
        planned, issued, reviewed, commented, approved, issued || ' / ' || planned AS documents_label
    FROM (
        SELECT project, coalesce(sum(issue_total), 0)::BIGINT AS planned, {_FUNNEL_AGGREGATES}
        FROM members LEFT JOIN ({DISCIPLINE_SUMMARY}) USING (project) GROUP BY project)
    LEFT JOIN menu USING (project)
    LEFT JOIN (
        SELECT project, arg_max(issue_actual_ratio, curve_date) AS final_ratio
        FROM ({S_CURVE}) GROUP BY project) USING (project)
"""

EXPORT_DASHBOARD_PAGES = f"""
    SELECT project AS page, cards.* EXCLUDE (project, last_update),
        coalesce(planned, []) AS curve_planned, coalesce(actual, []) AS curve_actual,
        coalesce(issues, []) AS to_issue,
        coalesce(items, 0) AS worklist_entries, coalesce(acts, 0) AS acted_entries
    FROM ({PROJECT_DASHBOARD}) AS cards
    LEFT JOIN ({CURVE_CHART_SERIES}) USING (project)
    LEFT JOIN (
        SELECT project, count(*) AS items,
            list(doc_name ORDER BY item_no) FILTER (sprint = 'Sprint Atual' AND stage = 'issue') AS issues
        FROM ({STAGE_WORKLISTS}) GROUP BY project) USING (project)
    LEFT JOIN (SELECT project, count(*) AS acts FROM ({ACTED_DOCUMENTS}) GROUP BY project) USING (project)
    WHERE project != 'INTEGRADO'
    UNION ALL BY NAME
    SELECT 'INTEGRADO' AS page, (SELECT count(*) FROM ({PROJECT_MENU})) AS menu_entries,
        (SELECT count(*) FROM integrated_activities) AS timeline_entries
"""
