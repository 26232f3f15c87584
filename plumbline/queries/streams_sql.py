"""DuckDB reference SQL for the ``streams`` output tables after all input has been processed."""

from plumbline.queries.actions_sql import REQUESTED_ACTIONS
from plumbline.queries.dashboards_sql import PENDING_COMMENTS
from plumbline.queries.terms_sql import CURRENT_ROWS, IS_ANSWER, IS_ISSUE, utc_date

STREAM_RECORD_ACTIONS = REQUESTED_ACTIONS

STREAM_PENDING_COMMENTS = f"""
    SELECT * FROM ({PENDING_COMMENTS}) LEFT JOIN (
        SELECT project, max(acted_at) AS last_answer_at FROM action_log WHERE {IS_ANSWER}
        GROUP BY project) USING (project)
"""

STREAM_SPRINT_ACTIVITY = f"""
    SELECT project, date_trunc('week', {utc_date("acted_at")})::DATE + 6 AS week_end,
        count(*) AS actions, count(*) FILTER ({IS_ISSUE}) AS issues,
        count(*) FILTER ({IS_ANSWER}) AS answers,
        count(*) FILTER ({IS_ISSUE} AND sprint = 'Próximo Sprint') AS early_issues
    FROM action_log GROUP BY ALL
"""

STREAM_DOCUMENT_STATE = f"""
    SELECT project, doc_name, count(*) FILTER ({IS_ISSUE}) AS issues,
        count(*) FILTER ({IS_ANSWER}) AS answers, first_issued_at,
        min(acted_at) FILTER ({IS_ANSWER} AND acted_at >= first_issued_at) AS first_answer_at,
        (epoch_us(first_answer_at) - epoch_us(first_issued_at)) // 1000000 AS turnaround_seconds,
        last(status ORDER BY acted_at, action_id) AS last_status
    FROM (
        SELECT *, min(acted_at) FILTER ({IS_ISSUE}) OVER (PARTITION BY project, doc_name)
            AS first_issued_at
        FROM action_log WHERE {IS_ISSUE} OR {IS_ANSWER})
    GROUP BY project, doc_name, first_issued_at
"""

STREAM_SCHEDULE_KPIS = f"""
    SELECT project, snapshot_date, count(*) FILTER (stage = 'issue') AS documents,
        count(*) FILTER (stage = 'issue' AND is_done) AS issued,
        count(*) FILTER (stage = 'issue' AND is_late) AS late_issues,
        coalesce(avg(is_done::INT) FILTER (stage = 'issue' AND r0_finish <= snapshot_date), 0)
            AS adherence
    FROM ({CURRENT_ROWS}) GROUP BY ALL
"""
