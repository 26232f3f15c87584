"""Shared expressions and subqueries for the DuckDB reference SQL.

The reference queries favor readability, using whole-project windows, pairwise joins and recursion.
They are meant for validating the Spark jobs on small datasets, and use the default dates.
"""

REF_DATE = "DATE '2026-06-10'"
STAGES = ("issue", "review", "comment", "approval")
IS_ISSUE = "(stage = 'Emissao' AND status = 'Emitido')"
IS_ANSWER = "(stage = 'Comentario' AND status = 'Atendido')"


def trim_whitespace(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    whitespace_pattern = r"[\pZ\x09-\x0d\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def number(expr: str) -> str:
    """Build SQL that parses a trimmed string as a double, or null if it is invalid or not finite."""
    number_pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    parsed = f"try_cast(regexp_extract({trim_whitespace(expr)}, '{number_pattern}') AS DOUBLE)"
    return f"if(isfinite({parsed}), {parsed}, NULL)"


def whole(expr: str) -> str:
    """Build SQL that truncates a number to an integer."""
    return f"try_cast(trunc({expr}) AS BIGINT)"


def date_text(expr: str) -> str:
    """Build SQL that parses the last space-separated token as a dd/mm/yy date, or null if it is invalid."""
    date_token = (
        f"regexp_extract({expr}, '(?:^| )([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}})$', 1)"
    )
    return f"try_strptime({date_token}, '%d/%m/%y')::DATE"


def utc_date(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def round_one_decimal(expr: str) -> str:
    """Build SQL that rounds a number's decimal representation to one place, using half-even rounding."""
    tenths = f"(try_cast(({expr})::VARCHAR AS DECIMAL(36, 22)) * 10)"
    rounded = f"if(abs({tenths} % 2) = 0.5, trunc({tenths}), round({tenths}))"
    return f"coalesce({rounded}::DOUBLE / 10, {expr})"


def typed_schedule_sql(rows_sql: str) -> str:
    """Build SQL that trims task and status, and derives stage, progress, status flags and dates."""
    return f"""
    SELECT * EXCLUDE (percent),
        coalesce(progress >= 0.99, false) AS is_done,
        coalesce(progress < 1, true) AS is_open,
        coalesce(status = 'Atrasada', false) AS is_late
    FROM (
        SELECT *, if(percent > 1, percent / 100, percent) AS progress, lower(task) AS task_key,
            CASE WHEN lower(task) = 'emissão inicial' THEN 'issue'
                WHEN lower(task) IN ('avaliação do cliente', 'análise contratante') THEN 'review'
                WHEN lower(task) IN ('atendimento de comentário', 'atendimento de comentários')
                    THEN 'comment'
                WHEN lower(task) = 'aprovação' THEN 'approval' END AS stage
        FROM (
            SELECT * REPLACE ({trim_whitespace("task")} AS task, {trim_whitespace("status")} AS status),
                {number("replace(replace(pct_text, '%', ''), ',', '.')")} AS percent,
                {date_text("start_text")} AS start_date,
                {date_text("finish_text")} AS finish_date,
                {date_text("r0_start_text")} AS r0_start,
                {date_text("r0_finish_text")} AS r0_finish,
                {date_text("baseline_finish_text")} AS baseline_finish,
                {date_text("actual_finish_text")} AS actual_finish
            FROM ({rows_sql})))
    """


def milestones(typed_rows_sql: str) -> str:
    """Build SQL that deduplicates milestones, keeping the first row per project, snapshot, document and stage."""
    return f"""
    SELECT * FROM (SELECT * REPLACE ({trim_whitespace("doc_name")} AS doc_name) FROM ({typed_rows_sql}))
    WHERE doc_name IS NOT NULL AND stage IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY project, snapshot_date, doc_name, stage)
    """


def links(rows_sql: str) -> str:
    """Build SQL that explodes ``predecessors`` into one row per dependency link."""
    return f"""
    SELECT * FROM (
        SELECT *, try_cast(regexp_extract(token, '^[0-9]+') AS BIGINT) AS predecessor_id,
            regexp_replace(token, '^[0-9]+', '') AS suffix
        FROM (
            SELECT *, {trim_whitespace("unnest(string_split(predecessors, ';'))")} AS token,
                (generate_subscripts(string_split(predecessors, ';'), 1) - 1)::INT AS token_no
            FROM ({rows_sql})))
    WHERE predecessor_id IS NOT NULL
    """


_LATEST_SNAPSHOT_ROWS = """
    SELECT * FROM schedule_tasks
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY project)
"""
ALL_ROWS = typed_schedule_sql("SELECT * FROM schedule_tasks")
CURRENT_ROWS = typed_schedule_sql(_LATEST_SNAPSHOT_ROWS)
BASELINE_ROWS = typed_schedule_sql(
    "SELECT *, NULL::DATE AS snapshot_date FROM baseline_tasks"
)

COMPARED_PROJECTS = """
    SELECT project, max(snapshot_date) AS snapshot_date FROM schedule_tasks
    WHERE project IN (SELECT project FROM baseline_tasks) GROUP BY project
"""

COMPARED_ROWS = f"""
    WITH now AS MATERIALIZED ({CURRENT_ROWS}), base AS MATERIALIZED ({BASELINE_ROWS}),
    projects AS ({COMPARED_PROJECTS})
    SELECT *, row_number() OVER (PARTITION BY project ORDER BY is_removed, row_no) AS line_no
    FROM (
        SELECT now.*, false AS is_removed,
            if(EXISTS (FROM base WHERE base.project = now.project
                AND base.task IS NOT DISTINCT FROM now.task), '', 'Tarefa Incluída') AS change_tag
        FROM now SEMI JOIN projects USING (project)
        UNION ALL BY NAME
        SELECT base.* REPLACE (projects.snapshot_date AS snapshot_date), true AS is_removed,
            'Tarefa Excluída' AS change_tag
        FROM base JOIN projects ON projects.project = base.project
        WHERE NOT EXISTS (
            FROM now WHERE base.project = now.project AND base.task IS NOT DISTINCT FROM now.task))
"""
