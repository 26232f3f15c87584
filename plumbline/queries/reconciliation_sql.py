"""DuckDB SQL equivalents of the ``reconciliation`` queries."""

from plumbline.queries.terms_sql import date_text, links, trim_whitespace

DISCIPLINE = """
    CASE string_split(doc_name, '-')[5] WHEN 'P' THEN 'Processo' WHEN 'M' THEN 'Mecânica'
        WHEN 'U' THEN 'Tubulação' WHEN 'T' THEN 'Tubulação' WHEN 'S' THEN 'Estrutura'
        WHEN 'E' THEN 'Elétrica' WHEN 'J' THEN 'Automação' WHEN 'J00001' THEN 'Automação'
        WHEN 'C' THEN 'Civil' END
"""

CLASSIFY_DOCUMENTS = f"""
    SELECT project, row_no AS register_row, doc_name, discipline, prefix,
        CASE WHEN discipline = 'Mecânica' AND prefix IN ('ML', 'AG')
                THEN prefix || [' - silo', ' - Despoeiramento', ' - Equipamentos'][area]
            WHEN discipline = 'Mecânica' AND prefix IN ('MC', 'LE') THEN 'MC/LE'
            WHEN discipline = 'Estrutura' AND prefix IN ('ML', 'MC', 'AG', 'PL')
                THEN if(prefix IN ('ML', 'MC'), 'ML e MC', 'AG e PL')
                    || [' - silos', ' - Despoeiramento', ' Equipamentos'][area]
            WHEN discipline = 'Elétrica' AND prefix IN ('MC', 'DU', 'FD', 'LC') THEN 'MC/DU/FD/LC'
            WHEN discipline = 'Elétrica' AND prefix IN ('LM', 'PQ') THEN 'LM/PQ'
            WHEN discipline = 'Automação' AND prefix IN ('LI', 'LE', 'DI', 'RE') THEN 'LI/LE/DI/RE'
        END AS rule_target
    FROM (
        SELECT *, {DISCIPLINE} AS discipline,
            {trim_whitespace("string_split(doc_type, ' - ')[1]")} AS prefix,
            CASE WHEN contains(lower(title), 'silo') THEN 1
                WHEN regexp_matches(lower(title), 'dust|despoeiramento|baghouse') THEN 2
                ELSE 3 END AS area
        FROM doc_register WHERE phase = 1)
"""

SUPPLIER_PACKAGES = """
    WITH packages AS (
        SELECT package.*, heading.task_name AS discipline,
            row_number() OVER (PARTITION BY package.project ORDER BY package.row_no) AS place
        FROM (FROM supplier_tasks WHERE outline_level = 3) AS package
        ASOF LEFT JOIN (FROM supplier_tasks WHERE outline_level = 2) AS heading
            ON heading.project = package.project AND heading.row_no < package.row_no),
    starts AS (
        SELECT *, if(task_name = lag(task_name) OVER (PARTITION BY project ORDER BY row_no), 0, 1)
            AS opens_run
        FROM supplier_assignments),
    runs AS (
        SELECT project, place, task_name, list(resource_name ORDER BY row_no) AS resource_names
        FROM (SELECT *, sum(opens_run) OVER (PARTITION BY project ORDER BY row_no) AS place FROM starts)
        GROUP BY ALL)
    SELECT project, row_no, task_id AS package_id, task_name AS package_name, discipline,
        coalesce(resource_names, []) AS resource_names
    FROM packages LEFT JOIN runs USING (project, place, task_name)
"""

MATCH_PACKAGES = f"""
    WITH offered AS MATERIALIZED ({SUPPLIER_PACKAGES}),
    found AS (
        SELECT project, register_row, doc_name, rule_target,
            min(row_no) FILTER (package_name = rule_target) AS by_rule,
            list(row_no) FILTER (package_name = prefix) AS named,
            list(row_no) FILTER (contains(package_name, prefix)) AS containing
        FROM ({CLASSIFY_DOCUMENTS}) LEFT JOIN offered USING (project, discipline) GROUP BY ALL),
    chosen AS (
        SELECT *,
            CASE WHEN rule_target IS NOT NULL THEN if(by_rule IS NULL, 'orphan', 'rule')
                WHEN len(named) = 1 THEN 'exact' WHEN len(containing) = 1 THEN 'substring'
                ELSE 'orphan' END AS matched_by,
            CASE matched_by WHEN 'rule' THEN by_rule WHEN 'exact' THEN named[1]
                WHEN 'substring' THEN containing[1] END AS row_no
        FROM found)
    SELECT project, register_row, doc_name, matched_by, row_no AS package_row, package_id, package_name
    FROM chosen LEFT JOIN offered USING (project, row_no)
"""

LOCATE_ISSUE_TASKS = """
    WITH documents AS (
        SELECT project, task_name AS doc_name, row_no AS doc_row, outline_level AS doc_level
        FROM master_tasks
        SEMI JOIN (SELECT project, doc_name AS task_name FROM doc_register) USING (project, task_name)
        QUALIFY row_no = min(row_no) OVER (PARTITION BY project, task_name)),
    searched AS (
        SELECT documents.project, doc_name, doc_row,
            min(row_no) FILTER (outline_level <= doc_level) AS stop_row,
            min(row_no) FILTER (contains(task_name, 'Emissão')) AS issue_row
        FROM documents LEFT JOIN master_tasks AS later
            ON later.project = documents.project AND later.row_no > doc_row
        GROUP BY ALL)
    SELECT project, doc_name, doc_row, row_no AS task_row, task_id, task_name
    FROM (SELECT *, if(stop_row <= issue_row, NULL, issue_row) AS row_no FROM searched)
    LEFT JOIN master_tasks USING (project, row_no)
"""

_TRACED_DOCUMENTS = f"""
    SELECT matched.*, doc_row, task_row, task.task_id, task.task_name,
        task.start_text AS old_start, package.start_text AS new_start,
        task.finish_text AS old_finish, package.finish_text AS new_finish,
        package.duration_text AS new_duration, package.predecessors,
        CASE WHEN matched_by = 'orphan' THEN 'orphan' WHEN doc_row IS NULL THEN 'not_in_master'
            WHEN task_row IS NULL THEN 'without_issue' ELSE 'mapped' END AS match_status
    FROM ({MATCH_PACKAGES}) AS matched
    LEFT JOIN ({LOCATE_ISSUE_TASKS}) AS located
        ON located.project = matched.project AND located.doc_name = matched.doc_name
    LEFT JOIN master_tasks AS task ON task.project = matched.project AND task.row_no = task_row
    LEFT JOIN supplier_tasks AS package
        ON package.project = matched.project AND package.row_no = package_row
"""
_MAPPINGS = f"SELECT * FROM ({_TRACED_DOCUMENTS}) WHERE match_status = 'mapped'"

DOCUMENT_TRACE = f"""
    SELECT project, register_row, doc_name, match_status, package_id, doc_row, task_id FROM ({_TRACED_DOCUMENTS})
"""

MAPPING_REPORT = f"""
    SELECT project, register_row, doc_name, task_id, task_name, package_id, package_name,
        old_start, new_start, old_finish, new_finish,
        coalesce(list_aggregate(resources, 'string_agg', ', '), '') AS resource_names
    FROM ({_MAPPINGS})
    JOIN (SELECT project, row_no AS package_row, resource_names AS resources FROM ({SUPPLIER_PACKAGES}))
        USING (project, package_row)
"""

RECONCILIATION_COVERAGE = f"""
    SELECT project, count(*) AS documents, count(*) FILTER (match_status = 'orphan') AS orphans,
        count(*) FILTER (match_status = 'not_in_master') AS not_in_master,
        count(*) FILTER (match_status = 'without_issue') AS without_issue,
        count(*) FILTER (match_status = 'mapped') AS mapped,
        count(*) FILTER (shift > 0) AS moved_later, count(*) FILTER (shift < 0) AS moved_earlier,
        avg(shift) AS mean_shift_days
    FROM (SELECT *, {date_text("new_finish")} - {date_text("old_finish")} AS shift FROM ({_TRACED_DOCUMENTS}))
    GROUP BY project
"""

TRANSLATE_PREDECESSORS = f"""
    WITH mappings AS MATERIALIZED ({_MAPPINGS})
    SELECT project, register_row, task_id, package_id, coalesce(entries, 0) AS entries,
        translated AS predecessors
    FROM mappings LEFT JOIN (
        SELECT link.project, link.register_row, count(*) AS entries,
            string_agg(target.task_id || suffix, ';' ORDER BY token_no, target.register_row) AS translated
        FROM ({links("FROM mappings")}) AS link
        JOIN mappings AS target ON target.project = link.project AND target.package_id = predecessor_id
        GROUP BY ALL) USING (project, register_row)
"""

INCONSISTENCY_REPORT = f"""
    WITH mappings AS MATERIALIZED ({_MAPPINGS})
    SELECT project, register_row, -1 AS token_no, 'Documento Órfão (LD)' AS kind,
        concat('O documento ', doc_name, ' não encontrou pacote técnico no Fornecedor.') AS description
    FROM ({MATCH_PACKAGES}) WHERE matched_by = 'orphan'
    UNION ALL
    SELECT project, register_row, token_no, 'Vínculo Quebrado', concat('O ID Macro ', package_id,
        ' depende do ID Macro ', predecessor_id, ', que não foi mapeado no Mestre.')
    FROM ({links("FROM mappings")})
    ANTI JOIN (SELECT project, package_id AS predecessor_id FROM mappings) USING (project, predecessor_id)
"""

RECONCILE_SCHEDULES = f"""
    SELECT project, row_no, task_id, task_name, outline_level,
        coalesce(new_duration, duration_text) AS duration_text,
        coalesce(new_start, start_text) AS start_text,
        coalesce(new_finish, finish_text) AS finish_text,
        coalesce(new_list, predecessors) AS predecessors, package_id
    FROM master_tasks LEFT JOIN (
        SELECT project, task_row AS row_no, mapping.package_id, new_duration, new_start, new_finish,
            arg_max(translated.predecessors, register_row) OVER task AS new_list
        FROM ({_MAPPINGS}) AS mapping
        JOIN ({TRANSLATE_PREDECESSORS}) AS translated USING (project, register_row)
        WINDOW task AS (PARTITION BY project, task_row)
        QUALIFY register_row = max(register_row) OVER task) USING (project, row_no)
"""

RECONCILIATION_IMPACT = f"""
    WITH RECURSIVE updated AS MATERIALIZED ({RECONCILE_SCHEDULES}),
    edges AS MATERIALIZED (SELECT DISTINCT project, predecessor_id, task_id FROM ({links("FROM updated")})),
    reached (project, task_id, hops, source_id) USING KEY (project, task_id) AS (
        SELECT DISTINCT project, updated.task_id, 0, updated.task_id
        FROM updated JOIN master_tasks AS original USING (project, row_no)
        WHERE {date_text("updated.finish_text")} > {date_text("original.finish_text")}
        UNION ALL
        SELECT edges.project, edges.task_id, min(hops) + 1, min(source_id)
        FROM reached JOIN edges ON edges.project = reached.project AND predecessor_id = reached.task_id
        WHERE NOT EXISTS (FROM recurring.reached AS known
            WHERE known.project = edges.project AND known.task_id = edges.task_id)
        GROUP BY ALL)
    SELECT * FROM reached
"""

# DuckDB's built-in edit distance counts bytes, so check explicitly for at most one code point edit.
NEAR_NAME_MATCHES = f"""
    WITH wanted AS (
        SELECT DISTINCT project, doc_name, lower({trim_whitespace("doc_name")}) AS a FROM doc_register
        ANTI JOIN (SELECT project, task_name AS doc_name FROM master_tasks) USING (project, doc_name)
        WHERE doc_name IS NOT NULL),
    candidates AS (
        SELECT project, row_no, task_name, lower({trim_whitespace("task_name")}) AS b FROM master_tasks
        ANTI JOIN (SELECT project, doc_name AS task_name FROM doc_register) USING (project, task_name)),
    near AS (
        SELECT project, doc_name, row_no AS master_row, task_name AS master_name, (a != b)::INT AS edits
        FROM wanted JOIN candidates USING (project)
        WHERE CASE WHEN abs(length(a) - length(b)) <= 1 THEN list_bool_or([
            left(a, same) = left(b, same) AND (substr(a, same + 2) = substr(b, same + 2)
                OR substr(a, same + 2) = substr(b, same + 1) OR substr(a, same + 1) = substr(b, same + 2))
            FOR same IN range(length(a) + 1)]) END
        QUALIFY 1 = row_number() OVER (PARTITION BY project, doc_name ORDER BY edits, row_no))
    SELECT project, doc_name, master_row, master_name, edits
    FROM wanted LEFT JOIN near USING (project, doc_name)
"""
