"""Portuguese string constants used in the planners' schedules, workbooks and dashboards.

Every value must match the planners' spelling exactly.
"""

# Document stages in workflow order, mapped to their lowercase task names.
STAGE_NAMES = {
    "issue": ("emissão inicial",),
    "review": ("avaliação do cliente",),
    "comment": ("atendimento de comentário", "atendimento de comentários"),
    "approval": ("aprovação",),
}
STAGES = tuple(STAGE_NAMES)
# Common alias for the review stage. Sites often use their own company name here.
REVIEW_ALIASES = ("análise contratante",)

# A task is on a stage's worklist if its lowercase name contains one of these substrings.
WORKLIST_KEYWORDS = {
    "issue": ("emissão inicial", "emissao inicial"),
    "review": ("avaliação do cliente", "avaliacao do cliente"),
    "comment": ("atendimento de comentário", "atendimento de comentario"),
    "approval": ("aprovação", "aprovacao"),
}

# Values found in schedule exports.
LATE_STATUS = "Atrasada"
CRITICAL_YES = "Sim"
NO_DATE = "ND"
ISSUE_TASK_KEYWORD = "Emissão"

# Labels written to reports and dashboards.
CURRENT_SPRINT = "Sprint Atual"
NEXT_SPRINT = "Próximo Sprint"
ADDED_TAG = "Tarefa Incluída"
REMOVED_TAG = "Tarefa Excluída"
PORTFOLIO = "INTEGRADO"
UNASSIGNED_PROJECT = "[A DEFINIR]"

# Inconsistency types reported by reconciliation, and their message templates.
ORPHAN_KIND = "Documento Órfão (LD)"
ORPHAN_MESSAGE = "O documento %s não encontrou pacote técnico no Fornecedor."
BROKEN_LINK_KIND = "Vínculo Quebrado"
BROKEN_LINK_MESSAGE = (
    "O ID Macro %s depende do ID Macro %s, que não foi mapeado no Mestre."
)

# Request route and logged stage and status for each of the two dashboard buttons.
ISSUE_ROUTE = "/emitir"
ISSUE_STAGE = "Emissao"
ISSUE_STATUS = "Emitido"
ANSWER_ROUTE = "/atender_comentario"
ANSWER_STAGE = "Comentario"
ANSWER_STATUS = "Atendido"

# Hour types and time grains in a resource grid.
PLANNED_HOURS = "Prev"
ACTUAL_HOURS = "Real"
DAILY = "DIARIO"
WEEKLY = "SEMANAL"

# Dependency types other than finish-to-start: I = start, T = finish, predecessor first.
START_TO_START = "II"
FINISH_TO_FINISH = "TT"
START_TO_FINISH = "IT"

# Folders and file names on the planning share.
BASELINE_FOLDER = "base"
BASELINE_NAME = "AC_%s_Base.xlsx"
SNAPSHOT_FOLDER = "processado"
REPORT_FOLDER = "saida"
INPUT_FOLDER = "entrada"
GRID_FOLDER = "Histograma"
REPORT_TITLE = "Relatório"
SPRINT_DIGEST_FOLDER = "Consolidado_Sprint"
SPRINT_DIGEST_MARKER = "Sprint_"

# Sheet names.
SUMMARY_SHEET = "Resumo"
CURVE_SHEET = "Curva S"
BASE_SHEET = "Base"
WEIGHTS_SHEET = "LD PROJETO"
PLAN_SHEET = "Tabela_Tarefas"
ASSIGNMENT_SHEET = "Tabela_Atribuição"

# Labels in the first column of a report's summary sheet.
DOCUMENTS_LABEL = "Número de documentos listados"
ADHERENCE_LABEL = "Aderência do modelo (%)"
DISCIPLINE_LABEL = "Disciplina"
TOTAL_LABEL = "TOTAL"

# Source sheet headers, keyed by target column name.
SCHEDULE_HEADERS = {
    "task_id": "Id",
    "wbs": "EDT",
    "sprint_label": "Sprint",
    "doc_name": "Nome do Resumo da Tarefa",
    "task": "Nome da Tarefa",
    "status": "Status",
    "pct_text": "% concluída",
    "resource_names": "Nomes dos recursos",
    "discipline": "Disciplina",
    "critical": "Crítica",
    "start_text": "Início",
    "finish_text": "Término",
    "r0_start_text": "Início_LB_R0",
    "r0_finish_text": "Término_LB_R0",
    "baseline_finish_text": "Término da linha de base",
    "actual_finish_text": "Término real",
}
CURVE_HEADERS = {
    "curve_date": "Data",
    "issue_planned_cum": "Emissão prevista na LB acumulada",
    "issue_actual_cum": "Emissão realizada acumulada",
    "approval_planned_cum": "Aprovação prevista na LB acumulada",
    "approval_actual_cum": "Aprovação realizada acumulada",
    "issue_planned_ratio": "Avanço da EI previsto na LB",
    "issue_actual_ratio": "Avanço real da EI na LB",
    "approval_planned_ratio": "Avanço da AP previsto na LB",
    "approval_actual_ratio": "Avanço da AP real na LB",
}
REGISTER_HEADERS = {
    "doc_name": "NAME",
    "doc_type": "DOCUMENT TYPE",
    "title": "TITLE",
    "phase": "FASE",
}
WEIGHT_HEADERS = {"doc_name": "NAME", "weight": "%"}
PLAN_HEADERS = {
    "task_id": "Id",
    "task_name": "Nome",
    "outline_level": "Nível da estrutura de tópicos",
    "duration_text": "Duração",
    "start_text": "Início",
    "finish_text": "Término",
    "predecessors": "Predecessoras",
}
ASSIGNMENT_HEADERS = {"task_name": "Nome da tarefa", "resource_name": "Nome do recurso"}
TIMELINE_HEADERS = {
    "project": "PROJETO",
    "activity": "ATIVIDADE",
    "owner_name": "RESPONSÁVEL",
    "baseline_start": "INÍCIO LB",
    "baseline_finish": "TÉRMINO LB",
    "actual_start": "INÍCIO REAL",
    "actual_finish": "TÉRMINO REAL",
    "completion_text": "CONCL. %",
}

# Field names that the web page expects for a card's KPIs.
PAGE_KPIS = {
    "documents": "total_documentos",
    "adherence_pct": "aderencia",
    "issue_actual_pct": "avanco_ei_real",
    "pending": "comentarios_pendentes",
    "approval_pct": "taxa_aprovacao",
    "financial_pct": "avanco_financeiro",
    "health_pct": "saude_recursos",
}
