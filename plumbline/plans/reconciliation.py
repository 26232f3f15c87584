"""Three-way reconciliation of the document register, supplier plan and master schedule."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.config import MATCHING_RULES, MatchingRules
from plumbline.operators import extracts, master_sheet, packages, reconcile
from plumbline.operators.relational import lookup_join, union_by_name
from plumbline.runtime import (
    run_concurrently,
    drops_intermediates,
    materialize,
    materialize_all,
)
from plumbline.sources.inputs import read_input, read_optional_input
from plumbline.sources.store import Load, TableStore


@dataclass(frozen=True)
class Plans:
    """The four input tables of a reconciliation."""

    register: DataFrame
    supplier: DataFrame
    master: DataFrame
    assignments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_folder: str) -> Plans:
        """Read the four tables from an input folder. The assignments table is optional."""
        tables = ("doc_register", "supplier_tasks", "master_tasks")
        return cls(
            *(read_input(spark, input_folder, name) for name in tables),
            read_optional_input(spark, input_folder, "supplier_assignments"),
        )

    def staffed_packages(self) -> DataFrame:
        """Return the supplier's packages with their assigned resources."""
        return packages.add_package_resources(
            packages.extract_plan_packages(self.supplier), self.assignments
        )

    def traced(self, rules: MatchingRules = MATCHING_RULES) -> DataFrame:
        """Match each register document in the configured phase to the supplier plan and master schedule."""
        documents = packages.classify_documents(self.register, rules)
        package_matches, issue_tasks = run_concurrently(
            self.master.sparkSession,
            [
                lambda: packages.match_packages(
                    documents, packages.extract_plan_packages(self.supplier)
                ),
                lambda: reconcile.locate_issue_tasks(self.register, self.master),
            ],
        )
        return reconcile.trace_documents(package_matches, issue_tasks, self.supplier)


@drops_intermediates()
def reconcile_schedules(
    plans: Plans, output_folder: str, rules: MatchingRules = MATCHING_RULES
) -> TableStore:
    """Atomically overwrite ``master``, ``mapping_report`` and ``inconsistencies`` in the output folder.

    ``rules`` defines the discipline codes and the package matching rules.
    """

    def build_master_loads(
        updates: DataFrame, link_lists: DataFrame
    ) -> dict[str, Load]:
        updated = reconcile.apply_master_updates(plans.master, updates)
        return {
            "master": Load.whole(
                updated,
                ["row_no"],
                partial(reconcile.with_link_lists, lists=link_lists),
            )
        }

    return _publish(plans, rules, build_master_loads, output_folder)


@drops_intermediates()
def reconcile_sheets(
    register: DataFrame,
    master_cells: DataFrame,
    supplier_cells: DataFrame,
    output_folder: str,
    rules: MatchingRules = MATCHING_RULES,
) -> TableStore:
    """Reconcile schedules from the planners' workbook cells and write out each master sheet in full.

    The ``master_cells`` output has four columns updated and all other rows and columns preserved. It is
    written with the two reports from ``reconcile_schedules``. Rows without an ID are kept but never matched.
    ``rejected_books`` lists workbooks with a missing sheet or header, and all but each project's first workbook.
    """
    spark = register.sparkSession
    master_books, supplier_books = materialize_all(
        _list_workbooks(master_cells), _list_workbooks(supplier_cells)
    )
    master_cells, supplier_cells = (
        lookup_join(
            cells,
            books.filter("reason IS NULL").select("file_path"),
            ["file_path"],
            "left_semi",
        )
        for cells, books in (
            (master_cells, master_books),
            (supplier_cells, supplier_books),
        )
    )
    master, supplier, assignments = run_concurrently(
        spark,
        [
            lambda: extracts.extract_plan_sheets(master_cells),
            lambda: extracts.extract_plan_sheets(supplier_cells),
            lambda: extracts.extract_assignment_sheets(supplier_cells),
        ],
    )
    tasks = (
        extracts.extract_plan_tasks(sheets.lines()) for sheets in (supplier, master)
    )
    plans = Plans(register, *materialize_all(*tasks, assignments.lines()))
    checks = (
        (master, master_books),
        (supplier, supplier_books),
        (assignments, supplier_books),
    )
    validation_errors = [
        sheets.problems(books.filter("reason IS NULL")) for sheets, books in checks
    ]
    rejected = union_by_name(
        [
            *validation_errors,
            master_books.union(supplier_books).filter("reason IS NOT NULL"),
        ]
    )

    def build_sheet_loads(updates: DataFrame, link_lists: DataFrame) -> dict[str, Load]:
        updated_cells = master_sheet.build_updated_cells(master.rows, updates)
        add_link_cells = partial(
            master_sheet.with_link_cells,
            lists=link_lists,
            headers=master.packed_headers(),
        )
        return {
            "master_cells": Load.whole(
                updated_cells, master_sheet.CELL_KEY, add_link_cells
            ),
            "rejected_books": Load.whole(rejected),
        }

    return _publish(plans, rules, build_sheet_loads, output_folder)


def _list_workbooks(cells: DataFrame) -> DataFrame:
    """List the workbooks in ``cells``, with a skip ``reason`` for all but each project's first by file path."""
    books = cells.select("project", "file_path").distinct()
    with_first_path = books.join(
        books.groupBy("project").agg(F.min("file_path").alias("first")), "project"
    )
    reason = "if(file_path = first, NULL, 'skipped: in favour of ' || first) AS reason"
    return with_first_path.selectExpr("project", "file_path", reason)


def _publish(
    plans: Plans,
    rules: MatchingRules,
    build_loads: Callable[[DataFrame, DataFrame], dict[str, Load]],
    output_folder: str,
) -> TableStore:
    """Commit both reports and the tables ``build_loads`` derives from the task updates and predecessor lists."""
    spark = plans.master.sparkSession
    traced, staffed = run_concurrently(
        spark, [lambda: materialize(plans.traced(rules)), plans.staffed_packages]
    )
    mapped = reconcile.filter_mapped_documents(traced)
    links = reconcile.build_package_links(mapped, plans.supplier)
    link_lists = materialize(reconcile.translate_predecessor_lists(mapped, links))
    reports = {
        "mapping_report": Load.whole(reconcile.mapping_report(mapped, staffed)),
        "inconsistencies": Load.whole(
            reconcile.build_inconsistency_report(traced, links)
        ),
    }
    store = TableStore(spark, output_folder)
    store.commit(
        {
            **build_loads(reconcile.build_task_updates(mapped, links), link_lists),
            **reports,
        }
    )
    return store
