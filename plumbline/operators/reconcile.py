"""Merge the supplier's durations, dates and dependencies into the master schedule.

The document register links the two schedules: a *mapping* is a register row whose document has both
a supplier package and an issue task in the master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.aggregates import counts, collect_ordered_list
from plumbline.functions.dates import schedule_date
from plumbline.functions.text import null_to_empty
from plumbline.operators.dependencies import parse_predecessor_links
from plumbline.operators.ordering import (
    assign_blocks,
    running_min,
    with_running_aggregates,
)
from plumbline.operators.relational import get_first_row_per_key, lookup_join
from plumbline.vocabulary import (
    BROKEN_LINK_KIND,
    BROKEN_LINK_MESSAGE,
    ISSUE_TASK_KEYWORD,
    ORPHAN_KIND,
    ORPHAN_MESSAGE,
)

PACKAGE_KEY = ("project", "package_row")
_ROW_NO_SENTINEL = 2**63 - 1


def locate_issue_tasks(
    register: DataFrame, master: DataFrame, keyword: str = ISSUE_TASK_KEYWORD
) -> DataFrame:
    """Find each registered document's first master row and the first issue task in its subtree.

    Instead of traversing subtrees, two backward passes give each row the next task whose name
    contains ``keyword`` and the minimum outline level up to and including that task. The task is a
    descendant only if that minimum is greater than the row's own level. The task columns are null
    if the subtree has no issue task.
    """
    task_struct = F.struct(
        "row_no", "outline_level", "task_id", "task_name", "start_text", "finish_text"
    )
    next_issue_df = with_running_aggregates(
        assign_blocks(master.drop("duration_text", "predecessors"), ["project"]),
        ["project"],
        backwards=True,
        issue=running_min(
            F.when(F.col("task_name").contains(keyword), task_struct), own_row=False
        ),
    )
    min_level_df = with_running_aggregates(
        next_issue_df.withColumn(
            "issue_row", F.coalesce("issue.row_no", F.lit(_ROW_NO_SENTINEL))
        ),
        ["project", "issue_row"],
        backwards=True,
        shallowest=running_min(F.col("outline_level"), own_row=False),
    )
    candidates = min_level_df.selectExpr(
        "project",
        "task_name AS doc_name",
        "row_no AS doc_row",
        "if(least(shallowest, issue.outline_level) <= outline_level, NULL, issue) AS issue",
    )
    doc_keys = ["project", "doc_name"]
    documents = lookup_join(
        candidates, register.select(*doc_keys).dropna().distinct(), doc_keys
    )
    return get_first_row_per_key(documents, doc_keys, ["doc_row"]).selectExpr(
        *doc_keys,
        "doc_row",
        "issue.row_no AS task_row",
        "issue.task_id",
        "issue.task_name",
        "issue.start_text AS old_start",
        "issue.finish_text AS old_finish",
    )


def trace_documents(
    matched_docs: DataFrame, issue_tasks: DataFrame, supplier_tasks: DataFrame
) -> DataFrame:
    """Join each matched document to its package's values and its issue task, and add ``match_status``.

    The status is the first that applies of 'orphan', 'not_in_master', 'without_issue' and 'mapped'.
    """
    supplier_values = supplier_tasks.selectExpr(
        "project",
        "row_no AS package_row",
        "duration_text AS new_duration",
        "start_text AS new_start",
        "finish_text AS new_finish",
    )
    docs_with_tasks = lookup_join(
        matched_docs, issue_tasks, ["project", "doc_name"], "left"
    )
    return lookup_join(
        docs_with_tasks, supplier_values, PACKAGE_KEY, "left"
    ).selectExpr(
        "*",
        """CASE WHEN package_row IS NULL THEN 'orphan'
                WHEN doc_row IS NULL THEN 'not_in_master'
                WHEN task_row IS NULL THEN 'without_issue' ELSE 'mapped' END AS match_status""",
    )


def filter_mapped_documents(traced_docs: DataFrame) -> DataFrame:
    """Return the traced documents that have both a package and an issue task."""
    return traced_docs.filter("package_row IS NOT NULL AND task_row IS NOT NULL")


def mapping_report(
    mappings: DataFrame, packages_with_resources: DataFrame
) -> DataFrame:
    """Build a report of each mapping's task, package, old and new dates, and resources."""
    resources = packages_with_resources.select(
        *PACKAGE_KEY, F.array_join("resource_names", ", ").alias("resource_names")
    )
    return lookup_join(mappings, resources, PACKAGE_KEY).select(
        "project",
        "register_row",
        "doc_name",
        "task_id",
        "task_name",
        "package_id",
        "package_name",
        "old_start",
        "new_start",
        "old_finish",
        "new_finish",
        "resource_names",
    )


def build_package_links(mappings: DataFrame, supplier_tasks: DataFrame) -> DataFrame:
    """Return the predecessor links of mapped packages, setting ``is_mapped`` if the predecessor is also mapped."""
    supplier_predecessors = supplier_tasks.selectExpr(
        "project", "row_no AS package_row", "predecessors"
    )
    mapped_packages = supplier_predecessors.join(
        mappings.select(*PACKAGE_KEY).distinct(), list(PACKAGE_KEY)
    )
    mapped_ids = mappings.selectExpr(
        "project", "package_id AS predecessor_id", "true AS is_mapped"
    )
    links = lookup_join(
        parse_predecessor_links(mapped_packages),
        mapped_ids.distinct(),
        ["project", "predecessor_id"],
        "left",
    )
    return links.fillna({"is_mapped": False})


def collect_package_task_ids(mappings: DataFrame) -> DataFrame:
    """Collect the master task ids mapped to each package id, in register order, keeping duplicates."""
    task_ids = collect_ordered_list(F.col("task_id"), ["register_row"]).alias(
        "task_ids"
    )
    return mappings.groupBy("project", "package_id").agg(task_ids)


def translate_predecessor_lists(mappings: DataFrame, links: DataFrame) -> DataFrame:
    """Rewrite each package's ``predecessors`` as master task ids, preserving link type and lag.

    Lists are built once per package rather than per document, and task ids are collected only for
    referenced packages. Packages with no mapped predecessors are omitted.
    """
    mapped_links = links.filter("is_mapped").withColumnRenamed(
        "predecessor_id", "package_id"
    )
    join_keys = ["project", "package_id"]
    task_ids_df = collect_package_task_ids(
        lookup_join(mappings, mapped_links.select(*join_keys).distinct(), join_keys)
    )
    entries = F.expr(
        "concat(array_join(CAST(task_ids AS array<string>), suffix || ';'), suffix)"
    )
    return (
        lookup_join(mapped_links, task_ids_df, join_keys)
        .groupBy(*PACKAGE_KEY)
        .agg(
            F.sum(F.size("task_ids")).alias("entries"),
            F.array_join(collect_ordered_list(entries, ["token_no"]), ";").alias(
                "predecessors"
            ),
        )
    )


def translate_predecessors(mappings: DataFrame, links: DataFrame) -> DataFrame:
    """Join each mapping to its package's translated predecessor list, which is null if it has no entries."""
    translated_df = lookup_join(
        mappings, translate_predecessor_lists(mappings, links), PACKAGE_KEY, "left"
    )
    return translated_df.fillna({"entries": 0}).select(
        "project", "register_row", "task_id", "package_id", "entries", "predecessors"
    )


def build_task_updates(mappings: DataFrame, links: DataFrame) -> DataFrame:
    """Build one update record per mapped master row.

    The package and its values come from the last mapping in register order. ``package_row`` identifies
    the package that supplies the task's links, taken from the last mapping with a mapped predecessor.
    """
    linked_packages = (
        links.filter("is_mapped").select(*PACKAGE_KEY, "is_mapped").distinct()
    )
    value_cols = (
        "task_id",
        "package_id",
        "old_finish",
        "new_duration",
        "new_start",
        "new_finish",
    )
    return (
        lookup_join(mappings, linked_packages, PACKAGE_KEY, "left")
        .groupBy("project", F.col("task_row").alias("row_no"))
        .agg(
            *(F.max_by(name, "register_row").alias(name) for name in value_cols),
            F.expr(
                "max_by(package_row, if(is_mapped, register_row, NULL)) AS package_row"
            ),
        )
    )


def apply_master_updates(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the output of ``build_task_updates`` to the master, keeping existing values where an update is null.

    Predecessors are left unchanged to keep rows narrow. ``with_link_lists`` joins them in later on ``package_row``.
    """
    return master.join(
        updates.drop("task_id"), ["project", "row_no"], "left"
    ).selectExpr(
        "project",
        "row_no",
        "task_id",
        "task_name",
        "outline_level",
        "coalesce(new_duration, duration_text) AS duration_text",
        "coalesce(new_start, start_text) AS start_text",
        "coalesce(new_finish, finish_text) AS finish_text",
        "predecessors",
        "package_id",
        "package_row",
    )


def with_link_lists(changed: DataFrame, lists: DataFrame) -> DataFrame:
    """Merge the lists from ``translate_predecessor_lists`` into the output of ``apply_master_updates``.

    Call this last, because the join duplicates each list for every document in its package.
    """
    joined_df = lookup_join(
        changed,
        lists.selectExpr(*PACKAGE_KEY, "predecessors AS translated"),
        PACKAGE_KEY,
        "left",
    )
    predecessors = F.coalesce("translated", "predecessors")
    return joined_df.withColumn("predecessors", predecessors).drop(
        "translated", "package_row"
    )


def build_inconsistency_report(traced_docs: DataFrame, links: DataFrame) -> DataFrame:
    """Report documents without a package and, for each mapping, links that resolve to no master task."""
    orphans = traced_docs.filter("package_row IS NULL").select(
        "project",
        "register_row",
        F.lit(-1).alias("token_no"),
        F.lit(ORPHAN_KIND).alias("kind"),
        F.format_string(ORPHAN_MESSAGE, null_to_empty("doc_name")).alias("description"),
    )
    broken_links = lookup_join(
        filter_mapped_documents(traced_docs), links.filter("NOT is_mapped"), PACKAGE_KEY
    ).select(
        "project",
        "register_row",
        "token_no",
        F.lit(BROKEN_LINK_KIND).alias("kind"),
        F.format_string(BROKEN_LINK_MESSAGE, "package_id", "predecessor_id").alias(
            "description"
        ),
    )
    return orphans.unionByName(broken_links)


def compute_reconciliation_coverage(traced_docs: DataFrame) -> DataFrame:
    """Count documents by match status and summarize the supplier's finish date shifts per project."""
    shift_days = F.datediff(schedule_date("new_finish"), schedule_date("old_finish"))
    return (
        traced_docs.withColumn("shift", shift_days)
        .groupBy("project")
        .agg(
            *counts(
                documents="true",
                orphans="match_status = 'orphan'",
                not_in_master="match_status = 'not_in_master'",
                without_issue="match_status = 'without_issue'",
                mapped="match_status = 'mapped'",
                moved_later="shift > 0",
                moved_earlier="shift < 0",
            ),
            F.avg("shift").alias("mean_shift_days"),
        )
    )
