"""Site-specific business rules and their defaults."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field

from plumbline.vocabulary import REVIEW_ALIASES, STAGE_NAMES, WORKLIST_KEYWORDS


@dataclass(frozen=True)
class ScheduleRules:
    """Rules for parsing and comparing schedule exports.

    A task is done once its progress reaches ``done_from``. ``progress_scale`` is the value that
    represents 100%; if None, it is inferred per value. Schedules are compared on the trimmed
    ``compare_by`` columns. If ``count_removed`` is set, removed tasks still count against the plan.
    """

    review_aliases: tuple[str, ...] = REVIEW_ALIASES
    done_from: float = 0.99
    progress_scale: float | None = None
    compare_by: tuple[str, ...] = ("task",)
    count_removed: bool = True

    @classmethod
    def from_json(cls, text: str) -> ScheduleRules:
        """Parse rules from a JSON object keyed by field name. Missing fields use their defaults."""
        return cls(**json.loads(text, object_hook=_lists_to_tuples))

    def stage_names(self) -> dict[str, tuple[str, ...]]:
        """Return the lowercase task names that identify each stage."""
        return {
            **STAGE_NAMES,
            "review": (*STAGE_NAMES["review"], *map(str.lower, self.review_aliases)),
        }

    def worklist_words(self) -> dict[str, tuple[str, ...]]:
        """Return the keywords that assign a task to each stage's worklist, with and without accents."""
        aliases = [alias.lower() for alias in self.review_aliases]
        return {
            **WORKLIST_KEYWORDS,
            "review": (
                *WORKLIST_KEYWORDS["review"],
                *aliases,
                *map(_strip_accents, aliases),
            ),
        }


SCHEDULE_RULES = ScheduleRules()

# Discipline codes, as found in the fifth segment of a document's name.
DISCIPLINE_CODES = {
    "P": "Processo",
    "M": "Mecânica",
    "U": "Tubulação",
    "T": "Tubulação",
    "S": "Estrutura",
    "E": "Elétrica",
    "J": "Automação",
    "J00001": "Automação",
    "C": "Civil",
}


@dataclass(frozen=True)
class PackageRule:
    """Rule that maps documents to a supplier ``package`` by discipline and document type prefix.

    If ``title_words`` is set, the lowercase title must also contain one of them.
    """

    discipline: str
    prefixes: tuple[str, ...]
    package: str
    title_words: tuple[str, ...] = ()


# Title keywords that identify plant areas, and rules for the supplier's standard packages.
# The first matching rule applies. Package names are spelt as in the supplier's schedules.
SILO_KEYWORDS = ("silo",)
DUST_KEYWORDS = ("dust", "despoeiramento", "baghouse")
PACKAGE_RULES = (
    PackageRule("Mecânica", ("ML",), "ML - silo", SILO_KEYWORDS),
    PackageRule("Mecânica", ("ML",), "ML - Despoeiramento", DUST_KEYWORDS),
    PackageRule("Mecânica", ("ML",), "ML - Equipamentos"),
    PackageRule("Mecânica", ("AG",), "AG - silo", SILO_KEYWORDS),
    PackageRule("Mecânica", ("AG",), "AG - Despoeiramento", DUST_KEYWORDS),
    PackageRule("Mecânica", ("AG",), "AG - Equipamentos"),
    PackageRule("Mecânica", ("MC", "LE"), "MC/LE"),
    PackageRule("Estrutura", ("ML", "MC"), "ML e MC - silos", SILO_KEYWORDS),
    PackageRule("Estrutura", ("ML", "MC"), "ML e MC - Despoeiramento", DUST_KEYWORDS),
    PackageRule("Estrutura", ("ML", "MC"), "ML e MC Equipamentos"),
    PackageRule("Estrutura", ("AG", "PL"), "AG e PL - silos", SILO_KEYWORDS),
    PackageRule("Estrutura", ("AG", "PL"), "AG e PL - Despoeiramento", DUST_KEYWORDS),
    PackageRule("Estrutura", ("AG", "PL"), "AG e PL Equipamentos"),
    PackageRule("Elétrica", ("MC", "DU", "FD", "LC"), "MC/DU/FD/LC"),
    PackageRule("Elétrica", ("LM", "PQ"), "LM/PQ"),
    PackageRule("Automação", ("LI", "LE", "DI", "RE"), "LI/LE/DI/RE"),
)


@dataclass(frozen=True)
class MatchingRules:
    """Rules for selecting the register documents to reconcile and matching them to packages."""

    discipline_codes: Mapping[str, str] = field(default_factory=DISCIPLINE_CODES.copy)
    package_rules: tuple[PackageRule, ...] = PACKAGE_RULES
    phase: float = 1

    @classmethod
    def from_json(cls, text: str) -> MatchingRules:
        """Parse rules from a JSON object keyed by field name. Missing fields use their defaults."""
        settings = json.loads(text, object_hook=_lists_to_tuples)
        if "package_rules" in settings:
            settings["package_rules"] = tuple(
                PackageRule(**rule) for rule in settings["package_rules"]
            )
        return cls(**settings)


MATCHING_RULES = MatchingRules()


@dataclass(frozen=True)
class GridLayout:
    """Zero-based row and column positions in the resource hours sheet."""

    label_row: int = 5
    rows: range = range(6, 34)
    resource_column: int = 1
    kind_column: int = 2
    day_columns: range = range(6, 114)
    week_columns: range = range(116, 147, 2)


GRID_LAYOUT = GridLayout()

# Path regexes for the manually maintained workbooks on the planning share.
WORKBOOK_PATH_PATTERNS = {
    "register": r"^entrada/[^/]+/LD-[^/]*$",
    "master": r"^entrada/[^/]+/Mestre[^/]*$",
    "supplier": r"^entrada/[^/]+/Fornecedor[^/]*$",
    "timeline": r"^entrada/[^/]*Integrado[^/]*$",
    "panel": r"^painel/[^/]+/Painel[^/]*$",
    "weights": r"^painel/[^/]+/Pesos[^/]*$",
}


def _lists_to_tuples(settings: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in settings.items()
    }


def _strip_accents(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if not unicodedata.combining(char)
    )
