"""DuckDB SQL equivalents of the ``networks`` queries, except the critical path."""

from plumbline.queries.terms_sql import date_text, links

_ALL_PLAN_TASKS = """
    SELECT 'master' AS plan_name, * FROM master_tasks UNION ALL SELECT 'supplier', * FROM supplier_tasks
"""

PREDECESSOR_EDGES = f"""
    SELECT plan_name, project, row_no, token_no, task_id, predecessor_id, suffix
    FROM ({links(_ALL_PLAN_TASKS)})
"""

LINK_DATE_CONFLICTS = f"""
    WITH dated AS (
        SELECT *, {date_text("start_text")} AS start_date, {date_text("finish_text")} AS finish_date
        FROM master_tasks)
    SELECT link.project, link.row_no, token_no, link.task_id, predecessor_id, suffix,
        coalesce(try_cast(replace(regexp_extract(suffix, '[+-][0-9]+(,[0-9]+)?'), ',', '.') AS DOUBLE), 0)
            + CASE left(suffix, 2) WHEN 'II' THEN earlier.start_date - link.start_date
                WHEN 'TT' THEN earlier.finish_date - link.finish_date
                WHEN 'IT' THEN earlier.start_date - link.finish_date
                ELSE earlier.finish_date - link.start_date END AS days_early
    FROM ({links("FROM dated")}) AS link
    JOIN (FROM dated QUALIFY row_no = min(row_no) OVER (PARTITION BY project, task_id)) AS earlier
        ON earlier.project = link.project AND earlier.task_id = predecessor_id
    WHERE days_early > 0
"""

_TRANSITIVE_CLOSURE = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT DISTINCT plan_name, project, predecessor_id AS earlier, task_id AS later
        FROM ({PREDECESSOR_EDGES})),
    routes AS (
        SELECT * FROM edges
        UNION
        SELECT routes.plan_name, routes.project, routes.earlier, edges.later
        FROM routes JOIN edges ON edges.plan_name = routes.plan_name
            AND edges.project = routes.project AND edges.earlier = routes.later)
    SELECT * FROM routes
"""

DEPENDENCY_CYCLES = f"""
    WITH reach AS MATERIALIZED ({_TRANSITIVE_CLOSURE})
    SELECT plan_name, project, earlier AS task_id, min(later) AS cycle_id, count(*) AS cycle_size
    FROM (FROM reach INTERSECT SELECT plan_name, project, later, earlier FROM reach) GROUP BY ALL
"""

BLOCKING_TASKS = f"""
    SELECT project, task_id, coalesce(direct, 0) AS direct_successors,
        coalesce(waiting, 0) AS all_successors
    FROM (SELECT DISTINCT project, task_id FROM master_tasks)
    LEFT JOIN (
        SELECT project, predecessor_id AS task_id, count(DISTINCT link.task_id) AS direct
        FROM ({PREDECESSOR_EDGES}) AS link WHERE plan_name = 'master' AND link.task_id != predecessor_id
        GROUP BY project, predecessor_id) USING (project, task_id)
    LEFT JOIN (
        SELECT project, earlier AS task_id, count(*) AS waiting FROM ({_TRANSITIVE_CLOSURE})
        WHERE plan_name = 'master' AND earlier != later GROUP BY ALL) USING (project, task_id)
"""

OUTLINE_ROLLUP = f"""
    WITH lines AS MATERIALIZED (
        SELECT *, {date_text("start_text")} AS start_date, {date_text("finish_text")} AS finish_date,
            coalesce(lead(outline_level) OVER (PARTITION BY project ORDER BY row_no) <= outline_level, true)
                AS is_leaf
        FROM master_tasks WHERE outline_level IS NOT NULL),
    spans AS (
        SELECT line.project, line.row_no AS top_row, min(later.row_no) AS end_row
        FROM lines AS line LEFT JOIN lines AS later ON later.project = line.project
            AND later.row_no > line.row_no AND later.outline_level <= line.outline_level
        GROUP BY ALL),
    subtrees AS MATERIALIZED (
        SELECT * FROM spans JOIN lines USING (project)
        WHERE row_no >= top_row AND coalesce(row_no < end_row, true))
    SELECT project, row_no, ancestors[-1] AS parent_row, ancestors, leaves, first_start, last_finish
    FROM (
        SELECT project, row_no,
            coalesce(list(top_row ORDER BY top_row) FILTER (top_row < row_no), []) AS ancestors
        FROM subtrees GROUP BY ALL)
    JOIN (
        SELECT project, top_row AS row_no, count(*) AS leaves, min(start_date) AS first_start,
            max(finish_date) AS last_finish
        FROM subtrees WHERE is_leaf GROUP BY project, top_row) USING (project, row_no)
"""
