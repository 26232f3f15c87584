"""DuckDB reference SQL for the ``workbooks`` queries that do not need to unpack workbook files."""

from plumbline.queries.terms_sql import (
    date_text,
    number,
    round_one_decimal,
    trim_whitespace,
    utc_date,
    whole,
)

_DATE_PATTERN = "[0-9]{2}-[0-9]{2}-[0-9]{4}"
_FILE_NAME = "string_split(file_path, '/')[-1]"
_REVISION = r"coalesce(try_cast(regexp_extract(file_path, '_R([0-9]+)\.xlsx$', 1) AS HUGEINT), 0)"
_COUNT_HEADERS = {
    "issue_planned": "Emissão prevista na LB acumulada",
    "issue_actual": "Emissão realizada acumulada",
    "approval_planned": "Aprovação prevista na LB acumulada",
    "approval_actual": "Aprovação realizada acumulada",
}
_RATIO_HEADERS = {
    "issue_planned": "Avanço da EI previsto na LB",
    "issue_actual": "Avanço real da EI na LB",
    "approval_planned": "Avanço da AP previsto na LB",
    "approval_actual": "Avanço da AP real na LB",
}


def _parse_date_sql(expr: str) -> str:
    return f"if({expr} LIKE '%0000', NULL, try_strptime({expr}, '%d-%m-%Y')::DATE)"


def _sheet_records_sql(
    cells_sql: str, header_row_expr: str, header_expr: str = "cell_value"
) -> str:
    """Build SQL for the rows below the header, with ``fields`` and ``types`` maps keyed by column header."""
    return f"""
    WITH located AS MATERIALIZED (SELECT *, {header_row_expr} AS header_row FROM ({cells_sql})),
    headers AS (
        SELECT file_path, sheet_no, {header_expr} AS header, min(col_no) AS col_no FROM located
        WHERE row_no = header_row GROUP BY ALL)
    SELECT file_path, sheet_no, row_no, header_row, project, sheet,
        coalesce(map_from_entries(list((header, cell_value)) FILTER (header IS NOT NULL)), MAP {{}})
            AS fields,
        map_from_entries(list((header, cell_type)) FILTER (header IS NOT NULL)) AS types
    FROM located LEFT JOIN headers USING (file_path, sheet_no, col_no)
    WHERE row_no > header_row GROUP BY ALL
    """


def _first_workbook_cells_sql(book_kind: str) -> str:
    return f"""
    SELECT * FROM sheet_cells WHERE book_kind = '{book_kind}'
    QUALIFY file_path = min(file_path) OVER (PARTITION BY project)
    """


def _normalize_percent_sql(expr: str) -> str:
    return round_one_decimal(f"coalesce(if({expr} <= 1, {expr} * 100, {expr}), 0)")


def _numeric_field_sql(header: str) -> str:
    return number(f"fields['{header}']")


_FILE_DATE = _parse_date_sql(f"regexp_extract({_FILE_NAME}, '{_DATE_PATTERN}')")
_FILE_SUFFIX_DATE = _parse_date_sql(
    rf"regexp_extract(file_path, '_({_DATE_PATTERN})\.xlsx$', 1)"
)

DISCOVER_WORKBOOKS = f"""
    WITH parts AS (SELECT file_path, modified_at, string_split(file_path, '/') AS part FROM workbook_files),
    roles AS (
        SELECT file_path, modified_at, part[2] AS project,
            CASE WHEN file_path = 'base/' || part[2] || '/AC_' || part[2] || '_Base.xlsx' THEN 'baseline'
                WHEN len(part) = 3 AND part[1] = 'processado' AND {_FILE_SUFFIX_DATE} IS NOT NULL
                    THEN 'snapshot'
                WHEN len(part) = 3 AND part[1] = 'saida' AND suffix(file_path, '.xlsx')
                    AND NOT contains(part[3], 'Sprint_') AND part[2] != 'Consolidado_Sprint'
                    THEN 'report'
                WHEN len(part) = 4 AND part[1] = 'entrada' AND part[3] = 'Histograma'
                    AND suffix(lower(file_path), '.xlsx') THEN 'grid'
                ELSE 'other' END AS role,
            CASE role WHEN 'snapshot' THEN {_FILE_SUFFIX_DATE} WHEN 'report' THEN {_FILE_DATE} END
                AS file_date
        FROM parts)
    SELECT file_path, project, role, file_date,
        role != 'other' AND 1 = row_number() OVER (PARTITION BY project, role ORDER BY
            file_date DESC NULLS LAST, if(role = 'report', {_REVISION}, 0) DESC,
            if(role = 'grid', file_path, ''), file_path DESC) AS is_selected,
        {utc_date("modified_at")} - 1 AS suggested_ref_date
    FROM roles
"""

NEXT_REPORT_REVISION = """
    WITH candidates AS (
        SELECT project, unnest(range(files + 1))::INT AS revision
        FROM (
            SELECT string_split(file_path, '/')[2] AS project, count(*) AS files FROM workbook_files
            WHERE len(string_split(file_path, '/')) >= 3 GROUP BY ALL)
        WHERE project != 'Consolidado_Sprint')
    SELECT project, min(revision) AS revision, arg_min(path, revision) AS next_path
    FROM (
        SELECT *, 'saida/' || project || '/Relatório 10-06-2026'
            || if(revision = 0, '', '_R' || revision) || '.xlsx' AS path
        FROM candidates)
    WHERE path NOT IN (SELECT file_path FROM workbook_files) GROUP BY project
"""

_SCHEDULE_DATES = ", ".join(
    f"if(types['{header}'] = 'date', fields['{header}']::DATE, {date_text(f"fields['{header}']")}) AS {name}"
    for name, header in {
        "start_date": "Início",
        "finish_date": "Término",
        "r0_start": "Início_LB_R0",
        "r0_finish": "Término_LB_R0",
        "baseline_finish": "Término da linha de base",
        "actual_finish": "Término real",
    }.items()
)
_PERCENT = number("replace(replace(fields['% concluída'], '%', ''), ',', '.')")
# Expected output of ``ingest_schedule_workbooks``, assuming ``sheet_cells`` was extracted from the same share.
UNPACKED_SCHEDULE_TASKS = f"""
    SELECT project, if(role = 'baseline', 'baseline', 'current') AS side, row_no,
        file_date AS snapshot_date, {whole(_numeric_field_sql("Id"))} AS task_id,
        fields['Nome do Resumo da Tarefa'] AS doc_name, {trim_whitespace("fields['Nome da Tarefa']")} AS task,
        fields['Status'] AS status, fields['Disciplina'] AS discipline,
        if({_PERCENT} > 1, {_PERCENT} / 100, {_PERCENT}) AS progress, {_SCHEDULE_DATES}
    FROM ({_sheet_records_sql("SELECT * FROM sheet_cells WHERE sheet_no = 0", "0")})
    JOIN ({DISCOVER_WORKBOOKS}) USING (project, file_path)
    WHERE role IN ('baseline', 'snapshot') AND is_selected AND file_path IN (
        SELECT file_path FROM sheet_cells
        WHERE sheet_no = 0 AND row_no = 0 AND cell_value = 'Nome da Tarefa')
"""

_WITH_WIDEST_ROW = """
    SELECT *, first(row_no) OVER (PARTITION BY file_path, sheet_no ORDER BY width DESC, row_no) AS widest
    FROM (SELECT *, count(*) OVER (PARTITION BY file_path, sheet_no, row_no) AS width FROM sheet_cells)
"""
_ALL_RECORDS = _sheet_records_sql(
    _WITH_WIDEST_ROW, "widest", trim_whitespace("cell_value")
)

SHEET_RECORDS = (
    f"SELECT file_path, sheet_no, row_no, header_row, fields FROM ({_ALL_RECORDS})"
)

REGISTER_FROM_SHEETS = f"""
    SELECT file_path, row_no, project, header_row, fields[name_header] AS doc_name,
        fields['DOCUMENT TYPE'] AS doc_type, fields['TITLE'] AS title
    FROM ({_ALL_RECORDS}) JOIN (
        SELECT file_path, sheet_no, arg_min(header, col_no) FILTER (contains(header, 'NAME')) AS name_header
        FROM (SELECT *, {trim_whitespace("cell_value")} AS header FROM ({_WITH_WIDEST_ROW}))
        WHERE book_kind = 'register' AND sheet_no = 0 AND row_no = widest
        GROUP BY ALL HAVING list_has_all(list(header), ['DOCUMENT TYPE', 'TITLE', 'FASE'])
    ) USING (file_path, sheet_no)
    WHERE name_header IS NOT NULL AND types['FASE'] = 'number' AND {_numeric_field_sql("FASE")} = 1
"""

_CURVE_HEADERS = ("Data", *_COUNT_HEADERS.values(), *_RATIO_HEADERS.values())
_LATEST_REPORTS = f"""
    SELECT file_path, snapshot_date FROM (
        SELECT project, file_path, {_FILE_DATE} AS snapshot_date,
            count(DISTINCT sheet) FILTER (
                sheet IN ('Resumo', 'Curva S', 'Sprint Atual', 'Próximo Sprint')) AS sheets,
            count(DISTINCT cell_value) FILTER (
                sheet = 'Curva S' AND row_no = 0 AND cell_value IN {_CURVE_HEADERS}) AS headers
        FROM sheet_cells
        WHERE book_kind = 'report' AND project != 'Consolidado_Sprint'
            AND NOT contains({_FILE_NAME}, 'Sprint_')
        GROUP BY project, file_path
        QUALIFY 1 = row_number() OVER (PARTITION BY project
            ORDER BY {_FILE_DATE} DESC NULLS LAST, {_REVISION} DESC, file_path DESC))
    WHERE sheets = 4 AND headers = 9
"""
_REPORT_RECORDS = f"""
    SELECT * FROM ({_sheet_records_sql("SELECT * FROM sheet_cells", "0")}) JOIN ({_LATEST_REPORTS}) USING (file_path)
"""
_MEASURES = ", ".join(
    f"coalesce(max({number('cell_value')}) FILTER (col_no = {n}), 0) AS column_{n}"
    for n in range(1, 8)
)
_SUMMARY_ROWS = f"""
    SELECT project, row_no, snapshot_date, max({trim_whitespace("cell_value")}) FILTER (col_no = 0) AS label,
        {_MEASURES}
    FROM sheet_cells JOIN ({_LATEST_REPORTS}) USING (file_path) WHERE sheet = 'Resumo' GROUP BY ALL
"""

REPORT_DISCIPLINES = f"""
    SELECT project, row_no, snapshot_date, label AS discipline,
        coalesce({whole("column_1")}, 0) AS issue_total,
        coalesce({whole("column_2")}, 0) AS issue_done, column_3 AS issue_ratio,
        coalesce({whole("column_4")}, 0) AS review_done,
        coalesce({whole("column_5")}, 0) AS comment_done,
        coalesce({whole("column_6")}, 0) AS approval_done, column_7 AS approval_ratio
    FROM ({_SUMMARY_ROWS}) WHERE row_no >= 3
    QUALIFY lower(label) NOT IN ('', 'nan') AND 0 = count(*)
        FILTER (upper(label) IN ('TOTAL', 'DISCIPLINA')) OVER (PARTITION BY project ORDER BY row_no)
"""

REPORT_KPIS = f"""
    SELECT project, snapshot_date, {whole("listed")} AS documents, adherence,
        coalesce(stated_issues, issued / nullif(total, 0), 0) AS issue_ratio,
        coalesce(stated_approvals, approved / nullif(total, 0), 0) AS approval_ratio
    FROM (
        SELECT project, snapshot_date,
            arg_max(column_1, row_no) FILTER (label = 'Número de documentos listados') AS listed,
            arg_max(column_1, row_no) FILTER (label = 'Aderência do modelo (%)') AS adherence,
            arg_min(column_3, row_no) FILTER (upper(label) = 'TOTAL') AS stated_issues,
            arg_min(column_7, row_no) FILTER (upper(label) = 'TOTAL') AS stated_approvals
        FROM ({_SUMMARY_ROWS}) GROUP BY ALL)
    LEFT JOIN (
        SELECT project, sum(issue_total) AS total, sum(issue_done) AS issued,
            sum(approval_done) AS approved
        FROM ({REPORT_DISCIPLINES}) GROUP BY project) USING (project)
"""

_CURVE_VALUES = ", ".join(
    [
        *(
            f"try_cast(round_even({_numeric_field_sql(header)}, 0) AS BIGINT) AS {name}_cum"
            for name, header in _COUNT_HEADERS.items()
        ),
        *(
            f"{_numeric_field_sql(header)} AS {name}_ratio"
            for name, header in _RATIO_HEADERS.items()
        ),
    ]
)
REPORT_CURVE = f"""
    SELECT project, row_no, snapshot_date, try_cast(fields['Data'] AS DATE) AS curve_date, {_CURVE_VALUES}
    FROM ({_REPORT_RECORDS}) WHERE sheet = 'Curva S' AND types['Data'] = 'date'
"""

REPORT_SPRINT_TASKS = f"""
    SELECT project, {trim_whitespace("fields['Nome do Resumo da Tarefa']")} AS doc_name, sheet AS sprint,
        fields['Nome da Tarefa'] AS task, {whole(_numeric_field_sql("Id"))} AS task_id,
        fields['EDT'] AS wbs, fields['Nomes dos recursos'] AS resource_names,
        fields['Disciplina'] AS discipline, fields['Crítica'] AS critical, false AS issued,
        snapshot_date
    FROM ({_REPORT_RECORDS})
    WHERE sheet IN ('Sprint Atual', 'Próximo Sprint') AND len(string_split(doc_name, '-')) > 5
    QUALIFY row_no = min(row_no) OVER (PARTITION BY project, doc_name, sprint, task)
"""

_PANEL_RECORDS = _sheet_records_sql(
    _first_workbook_cells_sql("panel"),
    "if(sheet = 'Resumo', 3, 0)",
    trim_whitespace("cell_value"),
)
_PANEL_VALUES = ", ".join(
    f"{_numeric_field_sql(header)} AS {name}" for name, header in _RATIO_HEADERS.items()
)

PANEL_PERCENT_SERIES = f"""
    SELECT project, sheet, row_no, fields[if(sheet = 'Resumo', 'Disciplina', 'Data')] AS label,
        {", ".join(f"{_normalize_percent_sql(name)} AS {name}_pct" for name in _RATIO_HEADERS)}
    FROM (SELECT *, {_PANEL_VALUES} FROM ({_PANEL_RECORDS}))
    WHERE sheet IN ('Resumo', 'Curva S') AND label IS NOT NULL
"""

WORKBOOK_DASHBOARD = f"""
    WITH records AS MATERIALIZED ({_PANEL_RECORDS}),
    headlines AS (
        SELECT project,
            max({number("cell_value")}) FILTER (sheet = 'Resumo' AND row_no = 0 AND col_no = 1) AS listed,
            max({number("cell_value")}) FILTER (sheet = 'Resumo' AND row_no = 1 AND col_no = 1) AS adherence,
            bool_or(sheet = 'Curva S' AND row_no = 0 AND {trim_whitespace("cell_value")} = 'Data') AS has_days
        FROM ({_first_workbook_cells_sql("panel")}) GROUP BY project),
    reached AS (
        SELECT project, {_numeric_field_sql(_RATIO_HEADERS["issue_actual"])} AS actual
        FROM records WHERE sheet = 'Curva S'
        QUALIFY 1 = row_number() OVER (PARTITION BY project
            ORDER BY if(fields['Data'] = '2026-06-10', row_no, NULL) NULLS LAST, row_no DESC)),
    weight_cells AS (
        SELECT *,
            min(col_no) FILTER (row_no = 0 AND {trim_whitespace("cell_value")} = 'NAME') OVER book AS names,
            min(col_no) FILTER (row_no = 0 AND {trim_whitespace("cell_value")} = '%') OVER book AS shares
        FROM ({_first_workbook_cells_sql("weights")}) WHERE sheet = 'LD PROJETO' WINDOW book AS (PARTITION BY project)),
    weights AS (
        SELECT project, max({trim_whitespace("cell_value")}) FILTER (col_no = coalesce(names, 0)) AS name,
            max({number("cell_value")}) FILTER (col_no = coalesce(shares, 1)) AS weight
        FROM weight_cells WHERE row_no > 0 GROUP BY project, row_no),
    earned AS (
        SELECT project, round(100 * sum(weight), 10) AS financial FROM weights SEMI JOIN (
            SELECT project, {trim_whitespace("fields['Nome da Tarefa']")} AS name FROM records
            WHERE sheet = 'Base' AND types['% concluída'] = 'number'
                AND {_numeric_field_sql("% concluída")} = 1) USING (project, name)
        GROUP BY project)
    SELECT project, coalesce({whole("listed")}, 0) AS documents,
        {_normalize_percent_sql("adherence")} AS adherence_pct,
        {round_one_decimal("if(has_days, coalesce(actual, 0) * 100, 0)")} AS issue_actual_pct,
        {round_one_decimal("coalesce(financial, 0)")} AS financial_pct
    FROM headlines LEFT JOIN reached USING (project) LEFT JOIN earned USING (project)
"""
