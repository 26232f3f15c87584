"""DuckDB SQL for the examples, splits and labels of the ``models`` queries, excluding predictions."""

from plumbline.queries.reconciliation_sql import DISCIPLINE
from plumbline.queries.terms_sql import CURRENT_ROWS, milestones

LATE_ISSUE_EXAMPLES = f"""
    SELECT project, doc_name,
        CASE WHEN r0_finish >= snapshot_date THEN 'score'
            WHEN r0_finish < '2026-05-15' THEN 'train' ELSE 'test' END AS split,
        if(split = 'score', NULL, NOT coalesce(is_done AND finish_date <= r0_finish, false)) AS missed
    FROM ({milestones(CURRENT_ROWS)}) WHERE stage = 'issue' AND r0_finish IS NOT NULL
"""

DURATION_EXAMPLES = f"""
    SELECT project, doc_name, stage,
        if(is_done AND start_date <= finish_date, if(finish_date < '2026-05-15', 'train', 'test'), 'score')
            AS split,
        if(split = 'score', NULL, finish_date - start_date)::INT AS actual_days
    FROM ({milestones(CURRENT_ROWS)})
"""

DISCIPLINE_EXAMPLES = f"""
    SELECT project, row_no,
        CASE WHEN discipline IS NULL THEN 'score' WHEN row_no % 5 = 0 THEN 'test' ELSE 'train' END AS split,
        discipline
    FROM (SELECT *, {DISCIPLINE} AS discipline FROM doc_register)
"""
