"""DuckDB reference SQL for the ``actions`` queries."""

from plumbline.queries.terms_sql import (
    CURRENT_ROWS,
    IS_ANSWER,
    IS_ISSUE,
    milestones,
    trim_whitespace,
)

REQUESTED_ACTIONS = """
    SELECT DISTINCT request_id AS action_id, project, doc_name,
        if(route = '/emitir', sprint, NULL) AS sprint,
        if(route = '/emitir', 'Emissao', 'Comentario') AS stage,
        if(route = '/emitir', 'Emitido', 'Atendido') AS status, user_name, sent_at AS acted_at
    FROM action_requests AS request
    WHERE project IS NOT NULL AND doc_name IS NOT NULL
        AND (route = '/emitir' AND request.sprint IS NOT NULL OR route = '/atender_comentario')
"""

ACTED_DOCUMENTS = f"""
    SELECT action_id, project, 'issued' AS list_name, doc_name FROM action_log WHERE {IS_ISSUE}
    UNION ALL SELECT action_id, project, 'answered', doc_name FROM action_log WHERE {IS_ANSWER}
"""

ACTION_SCHEDULE_GAPS = f"""
    SELECT project, doc_name, stage,
        CASE WHEN project NOT IN (SELECT project FROM schedule_tasks) THEN 'no_schedule'
            WHEN row_no IS NULL THEN 'unknown_milestone' ELSE 'not_done' END AS gap_kind,
        actions, unexported, first_acted_at, progress
    FROM (
        SELECT project, {trim_whitespace("doc_name")} AS doc_name,
            if(status = 'Emitido', 'issue', 'comment') AS stage, count(*) AS actions,
            count(*) - count(exported_at) AS unexported, min(acted_at) AS first_acted_at
        FROM (FROM action_log WHERE {IS_ISSUE} OR {IS_ANSWER}) GROUP BY 1, 2, 3)
    LEFT JOIN ({milestones(CURRENT_ROWS)}) USING (project, doc_name, stage)
    WHERE NOT coalesce(is_done, false)
"""

RECORD_ACTIONS = f"""
    SELECT *, false AS is_new FROM action_log
    UNION ALL
    SELECT *, NULL, true FROM ({REQUESTED_ACTIONS}) ANTI JOIN action_log USING (action_id)
"""

EXPORT_ACTIONS = """
    SELECT action_id, project, doc_name, sprint, stage, status, acted_at, exported_at AS previous_export,
        coalesce(exported_at, TIMESTAMPTZ '2026-06-10 18:00:00+00') AS exported_at
    FROM action_log
"""

CLEAR_ACTIONS = f"""
    SELECT project, count(*) FILTER (is_logged) AS rows_before, 0::BIGINT AS rows_emptied,
        count(*) FILTER (NOT is_logged) AS rows_after
    FROM (
        SELECT project, true AS is_logged FROM action_log
        UNION ALL SELECT project, false FROM ({REQUESTED_ACTIONS}))
    GROUP BY project
"""
