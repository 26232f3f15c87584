"""Match document register entries to packages in the supplier schedule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.config import (
    DISCIPLINE_CODES,
    MATCHING_RULES,
    MatchingRules,
    PackageRule,
)
from plumbline.functions.aggregates import counts, collect_ordered_list
from plumbline.functions.text import (
    contains_any,
    decoded,
    case_when,
    split_part,
    trimmed,
)
from plumbline.operators.ordering import (
    BLOCK_COL,
    assign_blocks,
    running_count,
    running_max,
    with_running_aggregates,
)
from plumbline.operators.relational import lookup_join

DISCIPLINE_LEVEL = 2
PACKAGE_LEVEL = 3
# Zero-based index of the discipline code in a hyphen-delimited document name.
CODE_SEGMENT_INDEX = 4


def parse_document_discipline(codes: Mapping[str, str] = DISCIPLINE_CODES) -> Column:
    """Return the discipline for the code in ``doc_name``, or null if there is no match."""
    return decoded(split_part("doc_name", "-", CODE_SEGMENT_INDEX), codes)


def classify_documents(
    register: DataFrame, rules: MatchingRules = MATCHING_RULES
) -> DataFrame:
    """Filter the register to the configured phase and derive discipline, type prefix and ``rule_target``."""
    discipline = F.col("discipline")
    prefix = F.col("prefix")
    title = F.lower("title")

    def matches_rule(rule: PackageRule) -> Column:
        matches_type = (discipline == rule.discipline) & prefix.isin(*rule.prefixes)
        return (
            matches_type & contains_any(title, rule.title_words)
            if rule.title_words
            else matches_type
        )

    rule_target = case_when(
        (matches_rule(rule), rule.package) for rule in rules.package_rules
    )
    documents = register.filter(F.col("phase") == rules.phase).withColumns(
        {
            "register_row": F.col("row_no"),
            "discipline": parse_document_discipline(rules.discipline_codes),
            "prefix": trimmed(F.substring_index("doc_type", " - ", 1)),
        }
    )
    return documents.select(
        "project",
        "register_row",
        "doc_name",
        "discipline",
        "prefix",
        rule_target.alias("rule_target"),
    )


def extract_plan_packages(supplier_tasks: DataFrame) -> DataFrame:
    """Extract supplier packages with their ``package_no`` and preceding discipline heading."""
    level = F.col("outline_level")
    heading = F.when(level == DISCIPLINE_LEVEL, F.struct("row_no", "task_name"))
    outline = with_running_aggregates(
        supplier_tasks.filter(level.isin(DISCIPLINE_LEVEL, PACKAGE_LEVEL)),
        ["project"],
        heading=running_max(heading),
        package_no=running_count(level == PACKAGE_LEVEL),
    )
    return outline.filter(level == PACKAGE_LEVEL).selectExpr(
        "project",
        "row_no AS package_row",
        "package_no",
        "task_id AS package_id",
        "task_name AS package_name",
        "heading.task_name AS discipline",
    )


def number_assignment_runs(assignments: DataFrame) -> DataFrame:
    """Add ``run_no``, a sequence number for each run of consecutive assignments with the same task name.

    Each assignment with a null task name forms its own run.
    """
    previous_row = running_max(F.struct("row_no", "task_name"), own_row=False)
    lagged_df = with_running_aggregates(
        assign_blocks(assignments, ["project"]), ["project"], above=previous_row
    )
    is_run_start = F.expr("coalesce(task_name != above.task_name, true)")
    return with_running_aggregates(
        lagged_df, ["project"], run_no=running_count(is_run_start)
    ).drop("above", BLOCK_COL)


def add_package_resources(packages: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``resource_names`` from the assignment run that matches each package's position and name.

    Assignments have no task id and names are not unique, so the join relies on position. If a package
    has no assignments, later packages get no resources rather than incorrect ones.
    Only runs that match a package are collected into arrays.
    """
    join_keys = ["project", "package_no", "package_name"]
    runs = number_assignment_runs(assignments).withColumnsRenamed(
        {"run_no": "package_no", "task_name": "package_name"}
    )
    matched_runs = lookup_join(
        runs, packages.select(*join_keys).dropna(), join_keys, "left_semi"
    )
    names_df = matched_runs.groupBy(*join_keys).agg(
        collect_ordered_list(F.col("resource_name"), ["row_no"]).alias("names")
    )
    joined_df = packages.join(names_df, join_keys, "left")
    return joined_df.withColumn("resource_names", F.coalesce("names", F.array())).drop(
        "names"
    )


def match_packages(documents: DataFrame, packages: DataFrame) -> DataFrame:
    """Match each classified document to a package in its discipline, recording the method in ``matched_by``.

    Documents with a rule target match only that target, with no fallback. Otherwise the prefix must
    equal exactly one package name ('exact') or be contained in exactly one ('substring').
    Unmatched documents are labeled 'orphan'.
    """
    document_terms = documents.selectExpr(
        "*",
        "rule_target IS NOT NULL AS by_rule",
        "coalesce(rule_target, prefix) AS term",
    )
    join_keys = ["project", "discipline", "by_rule", "term"]
    best_match = F.min_by(
        F.struct("package_row", "package_id", "package_name"),
        F.expr("struct(package_name != term, package_row)"),
    )
    package_lookup = (
        _explode_package_search_terms(packages, document_terms)
        .groupBy(*join_keys)
        .agg(
            best_match.alias("package"),
            *counts(named="package_name = term", containing="true"),
        )
        .selectExpr(
            *join_keys,
            "package",
            """CASE WHEN by_rule THEN 'rule' WHEN named = 1 THEN 'exact'
                    WHEN containing = 1 THEN 'substring' END AS matched_by""",
        )
        .filter("matched_by IS NOT NULL")
    )
    return lookup_join(document_terms, package_lookup, join_keys, "left").selectExpr(
        "project",
        "register_row",
        "doc_name",
        "coalesce(matched_by, 'orphan') AS matched_by",
        "package.*",
    )


def _explode_package_search_terms(
    packages: DataFrame, document_terms: DataFrame
) -> DataFrame:
    """Explode each package into one row per search term so that matching can use an equi-join.

    The terms are the full name, for rule matches, and its distinct substrings of each prefix length
    found in the discipline. This avoids a cross join between prefixes and packages.
    """
    discipline_keys = ["project", "discipline"]
    prefix_lengths = (
        document_terms.selectExpr(
            *discipline_keys, "if(by_rule, NULL, length(term)) AS length"
        )
        .distinct()
        .groupBy(*discipline_keys)
        .agg(F.collect_list("length").alias("lengths"))
    )
    valid_packages = packages.filter(
        "discipline IS NOT NULL AND package_name IS NOT NULL"
    )
    full_name_sentinel = -1
    sizes_sql = f"""array_prepend(
        filter(coalesce(lengths, array()), size -> size <= length(package_name)), {full_name_sentinel})"""
    terms_sql = f"""if(size = {full_name_sentinel}, array(package_name), array_distinct(transform(
        sequence(1, length(package_name) - size + 1), start -> substr(package_name, start, size))))"""
    return (
        lookup_join(valid_packages, prefix_lengths, discipline_keys, "left")
        .selectExpr("*", f"explode({sizes_sql}) AS size")
        .selectExpr(
            "*",
            f"size = {full_name_sentinel} AS by_rule",
            f"explode({terms_sql}) AS term",
        )
    )
