"""End-to-end and per-step queries that reconcile the document register, supplier plan and master schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.config import MATCHING_RULES, MatchingRules
from plumbline.operators import impact, packages, reconcile, spelling
from plumbline.plans import reconciliation
from plumbline.plans.reconciliation import Plans
from plumbline.runtime import materialize, new_scratch_path
from plumbline.sources.inputs import read_input


def reconcile_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reconciliation and return the master schedule updated with the supplier's values."""
    output_dir = new_scratch_path(spark, "reconciliation")
    return reconciliation.reconcile_schedules(
        Plans.read(spark, data_dir), output_dir
    ).read("master")


def classify_documents(
    spark: SparkSession, data_dir: str, rules: MatchingRules = MATCHING_RULES
) -> DataFrame:
    """Derive each phase-1 document's discipline, type prefix and rule-based target package."""
    return packages.classify_documents(
        read_input(spark, data_dir, "doc_register"), rules
    )


def supplier_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier's packages with their disciplines and resources."""
    staffed_packages_df = packages.add_package_resources(
        packages.extract_plan_packages(read_input(spark, data_dir, "supplier_tasks")),
        read_input(spark, data_dir, "supplier_assignments"),
    )
    return staffed_packages_df.selectExpr(
        "project",
        "package_row AS row_no",
        "package_id",
        "package_name",
        "discipline",
        "resource_names",
    )


def match_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each phase-1 document to a package by rule, exact name or unique substring match."""
    packages_df = packages.extract_plan_packages(
        read_input(spark, data_dir, "supplier_tasks")
    )
    return packages.match_packages(classify_documents(spark, data_dir), packages_df)


def locate_issue_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each registered document's master schedule row and the first issue task nested under it."""
    issue_tasks_df = reconcile.locate_issue_tasks(
        read_input(spark, data_dir, "doc_register"),
        read_input(spark, data_dir, "master_tasks"),
    )
    return issue_tasks_df.drop("old_start", "old_finish")


def near_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match registered documents with no exact name match to likely misspelled master rows."""
    return spelling.near_name_matches(
        read_input(spark, data_dir, "doc_register"),
        read_input(spark, data_dir, "master_tasks"),
    )


def mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each mapped document's master task, supplier package, old and new dates, and resources."""
    inputs = Plans.read(spark, data_dir)
    return reconcile.mapping_report(
        reconcile.filter_mapped_documents(inputs.traced()), inputs.staffed_packages()
    )


def reconciliation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's documents by match status and summarize finish date shifts for mapped ones."""
    return reconcile.compute_reconciliation_coverage(
        Plans.read(spark, data_dir).traced()
    )


def document_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match status of every phase-1 document, so that none is silently dropped."""
    traced_df = Plans.read(spark, data_dir).traced()
    return traced_df.select(
        "project",
        "register_row",
        "doc_name",
        "match_status",
        "package_id",
        "doc_row",
        "task_id",
    )


def translate_predecessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate links between supplier packages into links between master tasks."""
    traced_df, links_df = _trace_documents_with_links(Plans.read(spark, data_dir))
    return reconcile.translate_predecessors(
        reconcile.filter_mapped_documents(traced_df), links_df
    )


def inconsistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents with no package, and package links whose predecessor is not mapped to a master task."""
    return reconcile.build_inconsistency_report(
        *_trace_documents_with_links(Plans.read(spark, data_dir))
    )


def reconciliation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the master tasks directly or transitively affected when the supplier delays an issue task."""
    inputs = Plans.read(spark, data_dir)
    traced_df, links_df = _trace_documents_with_links(inputs)
    return impact.compute_reconciliation_impact(
        inputs.master, reconcile.filter_mapped_documents(traced_df), links_df
    )


def _trace_documents_with_links(inputs: Plans) -> tuple[DataFrame, DataFrame]:
    traced_df = materialize(inputs.traced())
    return traced_df, reconcile.build_package_links(
        reconcile.filter_mapped_documents(traced_df), inputs.supplier
    )
