"""DuckDB SQL equivalents of the ``history`` queries."""

from plumbline.queries.terms_sql import (
    ALL_ROWS,
    CURRENT_ROWS,
    REF_DATE,
    STAGES,
    milestones,
    trim_whitespace,
)

_SNAPSHOT_CALENDAR = """
    SELECT project, snapshot_date, row_number() OVER by_date AS snapshot_no,
        lag(snapshot_date) OVER by_date AS previous_date,
        lead(snapshot_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT project, snapshot_date FROM schedule_tasks)
    WINDOW by_date AS (PARTITION BY project ORDER BY snapshot_date)
"""
_MILESTONE_OBSERVATIONS = f"""
    SELECT * FROM ({milestones(ALL_ROWS)}) JOIN ({_SNAPSHOT_CALENDAR}) USING (project, snapshot_date)
"""

ADHERENCE_HISTORY = f"""
    SELECT *, lag(adherence) OVER (PARTITION BY project ORDER BY snapshot_date) AS previous_adherence
    FROM (
        SELECT project, snapshot_date, count(*) FILTER (stage = 'issue') AS documents,
            count(*) FILTER (stage = 'issue' AND is_done) AS issued,
            count(*) FILTER (stage = 'issue' AND r0_finish <= snapshot_date) AS due,
            count(*) FILTER (stage = 'issue' AND r0_finish <= snapshot_date AND is_done) AS adherent,
            coalesce(adherent / nullif(due, 0), 0) AS adherence
        FROM ({ALL_ROWS}) GROUP BY project, snapshot_date)
"""

COMPLETION_FORECAST = f"""
    SELECT project, snapshots,
        CASE WHEN snapshots = 1 THEN NULL WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END
            AS issues_per_day,
        remaining,
        CASE WHEN remaining = 0 THEN 0 WHEN issues_per_day > 0 THEN remaining / issues_per_day END
            AS days_left
    FROM (
        SELECT project, count(*) AS snapshots,
            regr_slope(issued, snapshot_date - {REF_DATE}) AS slope,
            arg_max(documents - issued, snapshot_date) AS remaining
        FROM ({ADHERENCE_HISTORY}) GROUP BY project)
"""

_HAS_INVALID_DATE = " OR ".join(
    f"({date_col} IS NULL AND {trim_whitespace(date_col.removesuffix('_date') + '_text')} NOT IN ('', 'ND'))"
    for date_col in (
        "start_date",
        "finish_date",
        "r0_start",
        "r0_finish",
        "baseline_finish",
        "actual_finish",
    )
)
SCHEDULE_QUALITY_AUDIT = f"""
    SELECT project, snapshot_date, count(*) AS task_rows,
        count(*) FILTER ({_HAS_INVALID_DATE}) AS bad_dates,
        count(*) FILTER (progress IS NULL OR progress NOT BETWEEN 0 AND 1) AS bad_progress,
        count(*) FILTER (finish_date < start_date) AS reversed_dates,
        count(stage) FILTER (discipline IS NULL) AS no_discipline,
        count(*) FILTER (stage = 'issue' AND r0_finish IS NULL) AS unplanned_issues,
        count(*) FILTER (is_done AND is_open) AS done_but_open,
        count(stage) FILTER (doc_name IS NOT NULL AND copy_no > 1) AS repeated_milestones
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY project, snapshot_date, {trim_whitespace("doc_name")}, stage) AS copy_no
        FROM ({ALL_ROWS}))
    GROUP BY ALL
"""

SLIP_QUANTILES = f"""
    SELECT stage, discipline, task_rows, slips[(50 * task_rows + 99) // 100] AS p50,
        slips[(90 * task_rows + 99) // 100] AS p90, slips[(99 * task_rows + 99) // 100] AS p99
    FROM (
        SELECT stage, discipline, count(*) AS task_rows,
            list_sort(list((finish_date - r0_finish)::INT)) AS slips
        FROM ({ALL_ROWS})
        WHERE stage IS NOT NULL AND finish_date IS NOT NULL AND r0_finish IS NOT NULL GROUP BY ALL)
"""

# Exact distinct counts; ``active_document_counts`` only approximates them.
EXACT_ACTIVE_DOCUMENT_COUNTS = f"""
    SELECT coalesce(month, 'all') AS month_label, coalesce(step, 'all') AS stage,
        count(*) AS task_rows, count(DISTINCT (project, {trim_whitespace("doc_name")})) AS documents
    FROM (SELECT *, strftime(snapshot_date, '%Y-%m') AS month, stage AS step FROM ({ALL_ROWS}))
    WHERE step IS NOT NULL AND doc_name IS NOT NULL AND is_open AND start_date <= snapshot_date
    GROUP BY CUBE (month, step) HAVING count(*) > 0
"""

WEEKLY_ACHIEVEMENTS = f"""
    WITH seen AS MATERIALIZED ({_MILESTONE_OBSERVATIONS})
    SELECT now.project, now.snapshot_date, now.doc_name, now.stage, now.previous_date,
        if(now.is_done, 'finished', 'reopened') AS change_kind, now.discipline
    FROM seen AS now LEFT JOIN seen AS was
        ON was.project = now.project AND was.doc_name = now.doc_name AND was.stage = now.stage
        AND was.snapshot_date = now.previous_date
    WHERE now.snapshot_no > 1 AND now.is_done != coalesce(was.is_done, false)
"""

SPRINT_DELIVERY = f"""
    WITH seen AS MATERIALIZED ({_MILESTONE_OBSERVATIONS}),
    sprints AS (
        SELECT *, snapshot_date + (7 - dayofweek(snapshot_date))::INT AS sprint_end
        FROM ({_SNAPSHOT_CALENDAR}) WHERE next_date IS NOT NULL)
    SELECT sprints.project, sprints.snapshot_date, sprints.next_date, sprint_end,
        count(now.row_no) AS promised, count(*) FILTER (NOT later.is_open) AS delivered,
        count(*) FILTER (later.is_open) AS carried,
        count(now.row_no) FILTER (later.row_no IS NULL) AS dropped,
        delivered / nullif(promised, 0) AS delivery_ratio
    FROM sprints
    LEFT JOIN seen AS now ON now.project = sprints.project
        AND now.snapshot_date = sprints.snapshot_date AND now.is_open AND now.start_date <= sprint_end
    LEFT JOIN seen AS later ON later.project = now.project AND later.doc_name = now.doc_name
        AND later.stage = now.stage AND later.snapshot_date = sprints.next_date
    GROUP BY 1, 2, 3, 4
"""

DOCUMENT_STATUS = f"""
    WITH steps AS (
        SELECT *, list_position({list(STAGES)}, stage) AS step FROM ({milestones(CURRENT_ROWS)}))
    SELECT project, doc_name, stages, stages_done, coalesce(stage, 'closed') AS waiting_stage,
        resource_names, finish_date,
        if(finish_date > {REF_DATE}, 0, {REF_DATE} - finish_date)::INT AS days_overdue,
        coalesce(last_done > step, false) AS out_of_order
    FROM (
        SELECT project, doc_name, count(*)::INT AS stages,
            (count(*) FILTER (is_done))::INT AS stages_done,
            max(step) FILTER (is_done) AS last_done, min(step) FILTER (NOT is_done) AS step
        FROM steps GROUP BY ALL)
    LEFT JOIN steps USING (project, doc_name, step)
"""

FINANCIAL_S_CURVE = f"""
    WITH weighted AS (
        SELECT tasks.*, weight FROM doc_register AS register JOIN ({CURRENT_ROWS}) AS tasks
            ON tasks.project = register.project AND task = {trim_whitespace("register.doc_name")}
        WHERE weight IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY register.project, register.row_no ORDER BY tasks.row_no) = 1)
    SELECT project, curve_date, sum(plan) AS planned, sum(gain) AS earned,
        sum(sum(plan)) OVER so_far AS planned_cum, sum(sum(gain)) OVER so_far AS earned_cum
    FROM (
        SELECT project, r0_finish AS curve_date, weight AS plan, 0 AS gain FROM weighted
        WHERE r0_finish IS NOT NULL
        UNION ALL
        SELECT project, finish_date, 0, weight FROM weighted
        WHERE is_done AND finish_date <= {REF_DATE})
    GROUP BY project, curve_date WINDOW so_far AS (PARTITION BY project ORDER BY curve_date)
"""

MILESTONE_HISTORY = f"""
    SELECT project, doc_name, stage, min(snapshot_date) AS valid_from,
        arg_max_null(next_date, snapshot_date) AS valid_to,
        (row_number() OVER (PARTITION BY project, doc_name, stage ORDER BY min(snapshot_date)))::INT
            AS version_no,
        progress, finish_date
    FROM (
        SELECT *, snapshot_no - row_number() OVER (
            PARTITION BY project, doc_name, stage, progress, finish_date ORDER BY snapshot_no) AS run
        FROM ({_MILESTONE_OBSERVATIONS}))
    GROUP BY project, doc_name, stage, progress, finish_date, run
"""

UPSERT_MILESTONES = f"""
    SELECT project, doc_name, stage, min(snapshot_date) OVER milestone AS first_seen,
        snapshot_date AS last_seen, progress, finish_date, discipline, next_date IS NULL AS is_active
    FROM ({_MILESTONE_OBSERVATIONS}) WINDOW milestone AS (PARTITION BY project, doc_name, stage)
    QUALIFY snapshot_date = max(snapshot_date) OVER milestone
"""
