"""DuckDB reference SQL for the ``resources`` queries."""

from plumbline.queries.terms_sql import number, round_one_decimal


def _grid_hours_sql(path_agg: str) -> str:
    """Build SQL for the valid hour cells of each project's grid, chosen by ``min`` or ``max`` file path."""
    return f"""
    WITH grid AS MATERIALIZED (
        SELECT * FROM sheet_cells WHERE book_kind = 'grid'
        QUALIFY file_path = {path_agg}(file_path) OVER (PARTITION BY project) AND sheet_no = 0),
    lines AS (
        SELECT kinds.project, kinds.row_no, replace(kinds.cell_value, '.', '') AS kind,
            arg_max(names.cell_value, names.row_no) AS resource_name, count(*) AS ordinal
        FROM grid AS kinds JOIN grid AS names
            ON names.project = kinds.project AND names.row_no BETWEEN 6 AND kinds.row_no
        WHERE kinds.col_no = 2 AND names.col_no = 1 AND kinds.row_no <= 33 GROUP BY ALL)
    SELECT project, row_no, col_no, resource_name, ordinal, kind,
        if(col_no <= 113, 'DIARIO', 'SEMANAL') AS grain, period_label, {number("cell_value")} AS hours
    FROM grid JOIN lines USING (project, row_no)
    LEFT JOIN (SELECT project, col_no, cell_value AS period_label FROM grid WHERE row_no = 5)
        USING (project, col_no)
    WHERE kind IN ('Prev', 'Real') AND hours IS NOT NULL
        AND (col_no BETWEEN 6 AND 113 OR col_no BETWEEN 116 AND 146 AND col_no % 2 = 0)
    """


IMPORT_RESOURCE_GRIDS = _grid_hours_sql("min")

REPLACE_PROJECT_LOADS = f"""
    SELECT project, file_path, reloaded, count(hours) AS stored_rows,
        coalesce(sum(hours) FILTER (grain = 'DIARIO'), 0) AS daily_hours,
        coalesce(sum(hours) FILTER (grain = 'SEMANAL'), 0) AS weekly_hours
    FROM (
        SELECT project, count(DISTINCT file_path) > 1 AS reloaded, max(file_path) AS file_path
        FROM sheet_cells WHERE book_kind = 'grid' GROUP BY project)
    LEFT JOIN ({_grid_hours_sql("max")}) USING (project) GROUP BY ALL
"""

RESOURCE_OVERRUNS = f"""
    WITH weekly AS MATERIALIZED (SELECT * FROM ({IMPORT_RESOURCE_GRIDS}) WHERE grain = 'SEMANAL')
    SELECT actual.project, actual.row_no, actual.col_no, actual.resource_name, actual.period_label,
        planned.hours AS planned_hours, actual.hours AS actual_hours,
        actual.hours > planned.hours AS is_overrun
    FROM weekly AS actual JOIN weekly AS planned ON planned.project = actual.project
        AND planned.resource_name = actual.resource_name
        AND planned.period_label IS NOT DISTINCT FROM actual.period_label
    WHERE actual.kind = 'Real' AND planned.kind = 'Prev'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY actual.project, actual.row_no, actual.col_no ORDER BY planned.row_no, planned.col_no)
"""

RESOURCE_HEALTH = f"""
    SELECT *, {round_one_decimal("100 * (pairs - overruns) / nullif(pairs, 0)")} AS health_pct
    FROM (
        SELECT project, count(is_overrun) AS pairs, count(*) FILTER (is_overrun) AS overruns
        FROM (SELECT DISTINCT project FROM sheet_cells WHERE book_kind = 'grid')
        LEFT JOIN ({RESOURCE_OVERRUNS}) USING (project) GROUP BY project)
"""

RESOURCE_MATRIX = f"""
    SELECT project, grain, resource_name, kind, map_from_entries(list((label, hours))) AS hours_by_period
    FROM (
        SELECT *, coalesce(period_label, '') AS label FROM ({IMPORT_RESOURCE_GRIDS})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY project, grain, resource_name, kind, label ORDER BY row_no DESC, col_no DESC))
    GROUP BY ALL
"""

RESOURCE_AXES = f"""
    SELECT project,
        coalesce(list(label ORDER BY row_no, col_no) FILTER (grain = 'SEMANAL' AND opens_period), [])
            AS weekly_periods,
        coalesce(list(label ORDER BY row_no, col_no) FILTER (grain = 'DIARIO' AND opens_period), [])
            AS daily_periods,
        coalesce(list(struct_pack(ordinal, kind, resource_name) ORDER BY ordinal, kind)
            FILTER (grain = 'SEMANAL' AND opens_line), []) AS row_headers
    FROM (
        SELECT *, coalesce(period_label, '') AS label,
            1 = row_number() OVER (PARTITION BY project, grain, label ORDER BY row_no, col_no)
                AS opens_period,
            1 = row_number() OVER (PARTITION BY project, grain, ordinal, kind) AS opens_line
        FROM ({IMPORT_RESOURCE_GRIDS}))
    GROUP BY project
"""

RESOURCE_DEMAND = f"""
    SELECT resource_name, try_cast(period_label AS DATE) AS work_date,
        sum(if(kind = 'Prev', hours, 0)) AS planned_hours,
        sum(if(kind = 'Real', hours, 0)) AS actual_hours,
        count(DISTINCT project) FILTER (kind = 'Prev' AND hours > 0) AS projects,
        round(planned_hours, 10) > 8 AS is_overbooked
    FROM ({IMPORT_RESOURCE_GRIDS})
    WHERE grain = 'DIARIO' AND length(period_label) = 10 AND work_date::VARCHAR = period_label
    GROUP BY resource_name, work_date
"""

RESOURCE_KPI_PANEL = """
    SELECT project, list({
        'discipline': discipline,
        'hour_deviation': coalesce(hour_deviation, 0),
        'scope_growth': coalesce(scope_growth, 0)} ORDER BY kpi_id) AS entries
    FROM resource_kpis WHERE project IS NOT NULL GROUP BY project
"""
