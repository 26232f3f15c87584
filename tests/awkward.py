"""Generate small input tables made up mostly of edge cases.

All names, codes and malformed strings are synthetic. Values are sampled from short lists so that
duplicates, ties, nulls and near matches occur together far more often than in real data.
"""

from __future__ import annotations

import unicodedata
from datetime import date, datetime, timedelta, timezone
from random import Random

from plumbline.vocabulary import CURVE_HEADERS, SCHEDULE_HEADERS
from tests.books import build_sheet_cells

PROJECTS = [
    "A",
    "a",
    "A ",
    "",
    "Ünï/co=de%",
    "\U0001f600",
    "\uff5e",
    "INTEGRADO",
    "P" * 300,
]
DOCUMENTS = [
    f"DE-X-1-MB-{code}-{n}"
    for n, code in enumerate([*"MMMMMCCCCSEG", "J00001"], start=1)
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Geral",
    "a-b-c-d-e",
    "-----",
    "DE-X-1-MB-M-1\u00a0",
    "de-x-1-mb-m-2",
]
TASKS = [
    *[
        "Emissão inicial",
        "Aprovação",
        "Avaliação do cliente",
        "Atendimento de comentários",
    ]
    * 3,
    "\tEMISSÃO INICIAL\u2003",
    "Emissao inicial",
    "Emissão inicial (rev. B)",
    unicodedata.normalize("NFD", "Aprovação"),
    "Análise Contratante",
    "Atendimento de comentario e aprovacao",
    "\u200bAprovação",
    None,
]
PERCENTS = [
    *["100%", "1", "0", "0%"] * 3,
    *[
        "1.0",
        "1,0",
        "1%",
        " 1 ",
        "1e0",
        "+1",
        "1.",
        "99%",
        ",99",
        "0.989",
        "150%",
        "-5%",
        " 50 % ",
    ],
    *["nan", "Infinity", "1e999", "1d", "0x1", "\uff11", "1_0", "", None],
]
BAD_DATES = [
    "ND",
    " ND ",
    "",
    None,
    "31/02/26",
    "29/02/25",
    "10/06/2026",
    "10/06/26 ",
    "10/06/26\n",
]
BAD_DATES += [
    "10/06/26 08:00",
    "001/06/26",
    "0/6/26",
    "10/13/26",
    "Qua\u00a010/06/26",
    "2026-06-10",
]
DISCIPLINES = [
    "Mecânica",
    "Mecânica",
    "Civil",
    "Civil ",
    "civil",
    "",
    "\U0001f600",
    "\uff5e",
    None,
]
PEOPLE = ["Ana", "Ana[50%];Ana", "Bia ; Ana", "[10%]", ";;", "ana", "", None]
PACKAGES = [
    "ML - silo",
    "ML - Equipamentos",
    "MC/LE",
    "ML e MC Equipamentos",
    "LM/PQ",
    "DE",
    "DE/FO",
]
PACKAGES += ["RT RT", "de", "DE ", "\U0001f600X", "", None]
TYPES = [
    "ML - Modelo",
    "MC - Memória",
    "LM - Lista",
    "DE - Desenho",
    "FO - Formas - B",
    " RT  - Relatório",
]
TYPES += [" - Sem tipo", "DE-Desenho", "\U0001f600", "X", "", None]
SUFFIXES = [
    "",
    "",
    "",
    "TI+2 dias",
    "II",
    "TT-1,5 dias",
    "IT+3",
    " II",
    "ii+1",
    "II+50%",
]
NUMBERS = [
    0,
    1,
    1,
    2.5,
    3.5,
    0.4567,
    12,
    -2.7,
    1.2,
    "7",
    " 8 ",
    "7,5",
    "nan",
    "85%",
    None,
    None,
]
TODAY = date(2026, 6, 10)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Workbook files have meaningful paths but no content."""
    generator = _RandomDataGenerator(seed)
    requests = [generator.request(request_id) for request_id in range(280, 400)]
    return {
        "schedule_tasks": [
            {**row, "snapshot_date": TODAY + timedelta(offset)}
            for project in generator.projects()
            for offset in generator.sample(
                [-400, -30, -21, -14, -7, -3, 0, 4], generator.randint(1, 5)
            )
            for row in generator.numbered(
                project, generator.task, generator.choice([2, 7, 90, 90])
            )
        ],
        "baseline_tasks": generator.table(generator.task, [1, 40]),
        "doc_register": generator.table(generator.document, [3, 60, 60, 60, 60]),
        "master_tasks": generator.table(generator.master_line, [2, 60, 60]),
        "supplier_tasks": generator.table(generator.supplier_line, [60, 60]),
        "supplier_assignments": generator.table(generator.assignment, [1, 70, 70]),
        "workbook_files": [
            {"file_path": path, "modified_at": generator.moment(), "file_bytes": b""}
            for path in sorted({generator.path() for _ in range(400)})
        ],
        "sheet_cells": [
            cell
            for name in [*PROJECTS, "Consolidado_Sprint"]
            for cell in generator.books(name)
        ],
        "integrated_activities": [
            generator.activity(row_no) for row_no in range(-3, 150, 3)
        ],
        "resource_kpis": [generator.resource_kpi(kpi_id) for kpi_id in range(30)],
        "action_log": [generator.action(action_id) for action_id in range(300)],
        "action_requests": requests + generator.choices(requests, k=40),
    }


class _RandomDataGenerator(Random):
    def projects(self) -> list[str]:
        return self.sample(PROJECTS, len(PROJECTS) - 1)

    def numbered(self, project: str, make_row, size: int) -> list[dict]:
        row_numbers = sorted(self.sample(range(-5, 3 * size), size))
        row_numbers[-1] += self.choice([0, 2**40])
        return [
            {"project": project, "row_no": row_no, **make_row()}
            for row_no in row_numbers
        ]

    def table(self, make_row, sizes: list[int]) -> list[dict]:
        return [
            row
            for name in self.projects()
            for row in self.numbered(name, make_row, self.choice(sizes))
        ]

    def rarely(
        self, rare_values: list, default: object, probability: float = 0.2
    ) -> object:
        return self.choice(rare_values) if self.random() < probability else default

    def name(self) -> str | None:
        return self.rarely(EDGE_CASE_NAMES, self.choice(DOCUMENTS))

    def date_text(self) -> str | None:
        day = TODAY + timedelta(self.choice([-35, -20, -3, -1, 0, 0, 1, 4, 5, 11, 12]))
        text = self.choice(
            [
                f"Qua {day:%d/%m/%y}",
                f"{day.day}/{day.month}/{day:%y}",
                f"a/b {day:%d/%m/%y}",
            ]
        )
        return self.rarely(
            ["1/1/69", "31/12/68", "29/02/00"], self.rarely(BAD_DATES, text), 0.001
        )

    def moment(self) -> datetime:
        offset = timedelta(
            self.randint(-9, 2),
            microseconds=self.choice([-1, 0, 0, 1_500_000, 3 * 10**9]),
        )
        return datetime(2026, 6, 8, tzinfo=timezone.utc) + offset

    def task(self) -> dict:
        dates = {
            name: self.date_text()
            for name in SCHEDULE_HEADERS
            if name.endswith("_text")
        }
        return {
            **dates,
            "task_id": self.choice([None, 1, 2, 3]),
            "wbs": self.choice([None, "1.1", "1.2"]),
            "sprint_label": self.choice([None, "Sprint Atual"]),
            "doc_name": self.name(),
            "task": self.rarely(
                [self.name(), f"Reunião {self.randint(1, 9)}"], self.choice(TASKS), 0.3
            ),
            "status": self.choice(
                ["Atrasada", "\u00a0Atrasada\n", "ATRASADA", "No Prazo", None]
            ),
            "pct_text": self.choice(PERCENTS),
            "resource_names": self.choice(PEOPLE),
            "discipline": self.choice(DISCIPLINES),
            "critical": self.choice(["Sim", "sim", "Não", None]),
        }

    def document(self) -> dict:
        name = self.rarely([self.mistyped()], self.name(), 0.1)
        has_rule = "-M-" in (name or "") and self.random() < 0.8
        return {
            "doc_name": name,
            "doc_type": self.choice(TYPES[:2] if has_rule else TYPES),
            "title": self.choice(
                ["SILO com dust", "Baghouse", "Correia", "Correia", None]
            ),
            "phase": self.rarely([2.0, 1.5, None], 1.0),
            "weight": self.choice([0.0125, 0.1, 0.0005, 0.0, -0.2, None]),
        }

    def mistyped(self) -> str:
        name = self.choice(DOCUMENTS)
        pos = self.choice([0, 5, 12, 13])
        return (
            name[:pos]
            + self.choice(["", "é", "\U0001f600", "1"])
            + name[pos + self.randint(0, 1) :]
        )

    def plan_line(self, max_task_id: int, max_predecessors: int) -> dict:
        tokens = [
            self.rarely(
                ["", "ver nota", "-3", "9" * 20, "007"],
                f" {self.randint(0, max_task_id)}",
            )
            + self.choice(SUFFIXES)
            for _ in range(self.randint(0, max_predecessors))
        ]
        return {
            "task_id": self.randint(-1, max_task_id),
            "duration_text": self.choice(
                ["5 dias", "2,5 dias", "3 dias?", "0", "-1", " 4", "1.5", None]
            ),
            "start_text": self.date_text(),
            "finish_text": self.date_text(),
            "predecessors": ";".join(tokens) or None,
        }

    def master_line(self) -> dict:
        if self.random() < 0.4:
            name = self.rarely([self.mistyped()], self.name())
            level = self.choice([2, 3])
        else:
            name = self.rarely(["Reemissão", "2ª Emissão"], "Emissão inicial")
            level = self.choice([4, 7])
        level = self.rarely([1, 3, -1, None], level)
        return {**self.plan_line(70, 3), "task_name": name, "outline_level": level}

    def supplier_line(self) -> dict:
        level = self.rarely([1, 2, 2, 2, 4, None], 3, 0.3)
        heading = self.rarely(
            ["Estrutura", "Elétrica", None], self.choice(["Mecânica", "Civil"])
        )
        name = (
            heading
            if level == 2
            else self.rarely(PACKAGES[:3], self.choice(PACKAGES), 0.3)
        )
        return {**self.plan_line(9, 4), "task_name": name, "outline_level": level}

    def assignment(self) -> dict:
        name = self.rarely(["DE"], self.choice(PACKAGES), 0.4)
        return {"task_name": name, "resource_name": self.choice(["R1", "R2", "", None])}

    def report_name(self) -> str:
        day = self.choice(
            [
                "10-06-2026",
                "10-06-2026",
                "03-06-2026",
                "31-02-2026",
                "01-01-0000",
                "sem data",
            ]
        )
        suffix = self.choice(
            [
                "",
                "",
                "_R1",
                "_R2",
                "_R10",
                "_R01",
                "_R0",
                "_R" + "9" * 25,
                " 11-06-2026",
            ]
        )
        return (
            self.rarely(["Sprint_", "~$Relatório "], "Relatório ")
            + f"{day}{suffix}.xlsx"
        )

    def path(self) -> str:
        project = self.choice(["A", "a", "", "B 100%", "Consolidado_Sprint"])
        day = self.choice(["10-06-2026", "09-07-2025", "31-06-2026"])
        path = self.choice(
            [
                *[f"saida/{project}/{self.report_name()}"] * 6,
                f"saida/{project}/antigos/{self.report_name()}",
                f"base/{project}/AC_{self.choice([project, 'A'])}_Base.xlsx",
                f"processado/{project}/{self.choice(['AC_', 'ZZ 01-01-2030_', 'AC '])}{day}.xlsx",
                f"entrada/{project}/{self.choice(['Histograma', 'histograma'])}/{self.randint(8, 11)}.xlsx",
                self.choice(["solto.xlsx", "pasta/solto.xlsx"]),
            ]
        )
        return self.rarely([path.replace(".xlsx", ".XLSX"), f"{path}\n"], path)

    def books(self, project: str) -> list[dict]:
        factories = {
            "report": self.report,
            "grid": self.grid,
            "register": self.register,
            "panel": self.panel,
            "weights": self.weights,
        }
        return [
            cell
            for kind, make_sheets in factories.items()
            for name in sorted(
                {self.report_name() for _ in range(self.choice([0, 1, 2, 2, 3, 3]))}
            )
            for cell in build_sheet_cells(project, kind, name, make_sheets())
        ]

    def sheet(
        self, columns: dict[str, list], size: int, corruption_rate: float = 0.06
    ) -> list[list]:
        """Generate a sheet with shuffled columns, one duplicated, and randomly padded or missing headers."""
        names = self.sample([*columns, self.choice(list(columns))], len(columns) + 1)
        headers = [
            self.rarely([f"{name}\u00a0", None], name, corruption_rate)
            for name in names
        ]
        return [
            headers,
            *([self.choice(columns[name]) for name in names] for _ in range(size)),
        ]

    def without_some(self, sheets: dict[str, list]) -> dict[str, list]:
        sampled_sheets = [item for item in sheets.items() if self.random() > 0.04]
        return dict(self.sample(sampled_sheets, len(sampled_sheets)))

    def curve(self, corruption_rate: float) -> list[list]:
        dates = [
            TODAY,
            TODAY - timedelta(1),
            date(2026, 1, 1),
            date(2026, 1, 2),
            "2026-06-10",
            46000,
            None,
        ]
        return self.sheet(
            {**dict.fromkeys(CURVE_HEADERS.values(), NUMBERS), "Data": dates},
            6,
            corruption_rate,
        )

    def report(self) -> dict[str, list]:
        labels = [
            "Número de documentos listados",
            " Aderência do modelo (%)",
            "Civil",
            "NaN",
            " ",
            None,
        ]
        summary = [
            [
                self.rarely([" total ", "DISCIPLINA"], self.choice(labels), 0.15),
                *self.choices(NUMBERS, k=9),
            ]
            for _ in range(12)
        ]
        task_columns = {
            **dict.fromkeys(
                ["Id", "EDT", "Sprint", "Crítica", "Nomes dos recursos"], NUMBERS
            ),
            "Nome do Resumo da Tarefa": [*DOCUMENTS[:2], *EDGE_CASE_NAMES],
            "Nome da Tarefa": ["aprovação", "aprovação ", None],
        }
        sprints = {
            name: self.sheet(task_columns, 15)
            for name in ("Sprint Atual", "Próximo Sprint")
        }
        return self.without_some(
            {"Resumo": summary, "Curva S": self.curve(0.01), **sprints}
        )

    def grid(self) -> dict[str, list]:
        columns = [5, 6, 7, 8, 113, 114, 116, 117, 118, 120, 146, 148]
        labels = [
            TODAY,
            TODAY,
            date(2026, 6, 9),
            "2026-6-9",
            "2026-02-30",
            "Sem 1",
            "Sem 1",
            "",
            None,
        ]
        rows = [
            {
                1: self.choice(["Ana", "Ana ", "Bia", None, None, None]),
                2: self.choice(
                    ["Prev.", "Prev", "P.rev", "Real", "Real", "real", "Real ", None]
                ),
                **{
                    column: self.choice(labels if row_no == 5 else NUMBERS)
                    for column in columns
                },
            }
            for row_no in range(self.choice([6, 12, 37, 37]))
        ]
        return self.rarely(
            [{"Capa": [], "Horas": rows}], {"Horas": rows, "Antigo": rows}, 0.1
        )

    def register(self) -> dict[str, list]:
        columns = {
            "DOC NAME": DOCUMENTS,
            self.choice(["FILE NAME", "Name"]): EDGE_CASE_NAMES,
            "DOCUMENT TYPE": TYPES,
            "TITLE": ["Silo", None],
            "FASE": [1, 1.0, "1", 2, None],
        }
        return {
            "Lista": [["Lista"], *[[]] * self.randint(0, 3), *self.sheet(columns, 8)],
            "Notas": [["x"]],
        }

    def panel(self) -> dict[str, list]:
        ratios = dict.fromkeys(list(CURVE_HEADERS.values())[5:], NUMBERS)
        table = self.sheet({"Disciplina": DISCIPLINES, **ratios}, 4, 0.3)
        kpi_rows = [
            ["Documentos", self.choice(NUMBERS)],
            ["Aderência", self.choice(NUMBERS)],
            [],
        ]
        names = [*DOCUMENTS[:3], *EDGE_CASE_NAMES]
        base = self.sheet(
            {"Nome da Tarefa": names, "% concluída": [1, 1.0, "1", 0]}, 12
        )
        return self.without_some(
            {"Resumo": kpi_rows + table, "Curva S": self.curve(0.3), "Base": base}
        )

    def weights(self) -> dict[str, list]:
        columns = {
            "NAME": [*DOCUMENTS[:3], *EDGE_CASE_NAMES],
            "%": [0.0125, 0.1, "0.2", "x", None],
        }
        return {"LD PROJETO": self.sheet(columns, 10, 0.5)}

    def activity(self, row_no: int) -> dict:
        date_cols = (
            "baseline_start",
            "baseline_finish",
            "actual_start",
            "actual_finish",
        )
        return {
            "row_no": row_no,
            "project": self.choice([*PROJECTS, "Z", "[A DEFINIR]", None]),
            "activity": self.choice(["Montagem", "", None]),
            "owner_name": self.choice(["Ana", None]),
            **{
                name: self.rarely(
                    [None], self.moment() + timedelta(self.choice([0, 7]))
                )
                for name in date_cols
            },
            "completion_text": self.choice(PERCENTS),
        }

    def resource_kpi(self, kpi_id: int) -> dict:
        return {
            "kpi_id": kpi_id,
            "project": self.choice([*PROJECTS, None]),
            "discipline": self.choice(DISCIPLINES),
            "hour_deviation": self.choice([1.5, -0.25, None]),
            "scope_growth": self.choice([0.1, None]),
        }

    def action(self, action_id: int) -> dict:
        stage, status = self.choice(
            [("Emissao", "Emitido"), ("Comentario", "Atendido")]
        )
        return {
            "action_id": action_id,
            "project": self.choice(PROJECTS),
            "doc_name": self.choice(
                [*DOCUMENTS[:2], f" {DOCUMENTS[0]}", 'a,"b"\n', ""]
            ),
            "sprint": self.choice(["Sprint Atual", "Próximo Sprint", None]),
            "stage": self.rarely(["Emissão", "Comentario"], stage, 0.1),
            "status": self.rarely(["emitido", "Emitido"], status, 0.1),
            "user_name": self.choice(["ana", None]),
            "acted_at": self.moment(),
            "exported_at": self.choice([self.moment(), None]),
        }

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "route": self.choice(
                [*["/emitir", "/atender_comentario"] * 6, "/emitir/", "/EMITIR", ""]
            ),
            "project": self.choice([*PROJECTS, "Z", None]),
            "doc_name": self.name(),
            "sprint": self.choice(["Sprint Atual", "", None]),
            "user_name": self.choice(["ana", None]),
            "sent_at": self.moment(),
        }
