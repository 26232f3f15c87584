"""Dashboard user activity: request validation, the action log and metrics derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.aggregates import counts
from plumbline.functions.dates import utc_date, week_end
from plumbline.functions.text import build_error_message, trimmed
from plumbline.operators.milestones import MILESTONE_KEY, milestones
from plumbline.operators.relational import lookup_join
from plumbline.operators.sprints import build_worklist_items
from plumbline.vocabulary import (
    ANSWER_ROUTE,
    ANSWER_STAGE,
    ANSWER_STATUS,
    CURRENT_SPRINT,
    ISSUE_ROUTE,
    ISSUE_STAGE,
    ISSUE_STATUS,
    NEXT_SPRINT,
    WORKLIST_KEYWORDS,
)

DOCUMENT = ("project", "doc_name")
IS_ISSUE = f"(stage = '{ISSUE_STAGE}' AND status = '{ISSUE_STATUS}')"
IS_ANSWER = f"(stage = '{ANSWER_STAGE}' AND status = '{ANSWER_STATUS}')"


def request_rejection_reason() -> Column:
    """Return why a request is invalid, or null if it is valid. Empty strings do not count as missing."""
    route = F.col("route")
    error_conditions = {
        "unknown route": F.isnull(route) | ~route.isin(ISSUE_ROUTE, ANSWER_ROUTE),
        "no project": F.isnull("project"),
        "no document": F.isnull("doc_name"),
        "no sprint": (route == ISSUE_ROUTE) & F.isnull("sprint"),
    }
    return build_error_message("invalid request", error_conditions)


def build_actions_from_requests(requests: DataFrame) -> DataFrame:
    """Convert valid requests to actions, deduplicating repeated deliveries."""
    valid_requests = requests.filter(request_rejection_reason().isNull()).distinct()
    is_issue_route = f"route = '{ISSUE_ROUTE}'"
    return valid_requests.selectExpr(
        "request_id AS action_id",
        "project",
        "doc_name",
        f"if({is_issue_route}, sprint, NULL) AS sprint",
        f"if({is_issue_route}, '{ISSUE_STAGE}', '{ANSWER_STAGE}') AS stage",
        f"if({is_issue_route}, '{ISSUE_STATUS}', '{ANSWER_STATUS}') AS status",
        "user_name",
        "sent_at AS acted_at",
    )


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct invalid requests, each with its rejection ``reason``."""
    return (
        requests.withColumn("reason", request_rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def acted_documents(actions: DataFrame) -> DataFrame:
    """Return issue and answer actions, labelled 'issued' or 'answered'. Duplicates are kept."""
    return actions.filter(f"{IS_ISSUE} OR {IS_ANSWER}").selectExpr(
        "action_id",
        "project",
        f"if({IS_ISSUE}, 'issued', 'answered') AS list_name",
        "doc_name",
    )


def count_listed_comments(projects: DataFrame, sprint_tasks: DataFrame) -> DataFrame:
    """Count the comments to answer on the current sprint's worklist for each of ``projects``."""
    current_tasks = sprint_tasks.filter(F.col("sprint") == CURRENT_SPRINT)
    items = build_worklist_items(
        current_tasks, {"comment": WORKLIST_KEYWORDS["comment"]}
    )
    comment_counts = items.groupBy("project").agg(F.count("*").alias("listed"))
    return projects.select("project").join(comment_counts, "project", "left").fillna(0)


def answer_counts(actions: DataFrame) -> DataFrame:
    """Return the answer count and latest answer time per project. Supports streaming input."""
    return (
        actions.filter(IS_ANSWER)
        .groupBy("project")
        .agg(F.count("*").alias("answered"), F.max("acted_at").alias("last_answer_at"))
    )


def pending_comments(listed_counts: DataFrame, answered_counts: DataFrame) -> DataFrame:
    """Compute pending comments as listed comments minus logged answers, floored at 0.

    This is a difference of counts, matching the planners' dashboard: every answer lowers it,
    including duplicates and answers for documents that are not on the list.
    """
    return listed_counts.join(answered_counts, "project", "left").selectExpr(
        "project",
        "listed",
        "coalesce(answered, 0) AS answered",
        "greatest(listed - coalesce(answered, 0), 0) AS pending",
        "last_answer_at",
    )


def sprint_activity(actions: DataFrame) -> DataFrame:
    """Count actions per project and UTC week ending on Sunday (``week_end``). Supports streaming input."""
    return actions.groupBy(
        "project", week_end(utc_date("acted_at")).alias("week_end")
    ).agg(
        *counts(
            actions="true",
            issues=IS_ISSUE,
            answers=IS_ANSWER,
            early_issues=f"{IS_ISSUE} AND sprint = '{NEXT_SPRINT}'",
        )
    )


def build_action_counts(actions: DataFrame) -> DataFrame:
    """Convert each issue or answer action to a partial aggregate for ``merge_action_counts``."""
    return actions.filter(f"{IS_ISSUE} OR {IS_ANSWER}").selectExpr(
        *DOCUMENT,
        f"bigint({IS_ISSUE}) AS issues",
        f"bigint({IS_ANSWER}) AS answers",
        f"if({IS_ISSUE}, acted_at, NULL) AS first_issued_at",
        "struct(acted_at, action_id, status) AS last_action",
    )


def merge_action_counts(action_counts: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per document. The merge is associative and commutative."""
    return action_counts.groupBy(*DOCUMENT).agg(
        F.sum("issues").alias("issues"),
        F.sum("answers").alias("answers"),
        F.min("first_issued_at").alias("first_issued_at"),
        F.max("last_action").alias("last_action"),
    )


def answer_times(actions: DataFrame) -> DataFrame:
    """Return the distinct times at which each document's comments were answered."""
    return actions.filter(IS_ANSWER).select(*DOCUMENT, "acted_at").distinct()


def document_states(action_counts: DataFrame, answers: DataFrame) -> DataFrame:
    """Add the first answer at or after the first issue, and its turnaround time, to merged counts."""
    first_issues = action_counts.select(*DOCUMENT, "first_issued_at")
    first_answers = (
        lookup_join(answers, first_issues, DOCUMENT)
        .filter("acted_at >= first_issued_at")
        .groupBy(*DOCUMENT)
        .agg(F.min("acted_at").alias("first_answer_at"))
    )
    return action_counts.join(first_answers, list(DOCUMENT), "left").selectExpr(
        *DOCUMENT,
        "issues",
        "answers",
        "first_issued_at",
        "first_answer_at",
        "(unix_micros(first_answer_at) - unix_micros(first_issued_at)) div 1000000"
        " AS turnaround_seconds",
        "last_action.status AS last_status",
        "last_action",
    )


def action_schedule_gaps(
    actions: DataFrame, scheduled_projects: DataFrame, current_tasks: DataFrame
) -> DataFrame:
    """Find work that users marked as done but that the typed ``current_tasks`` do not show as done.

    ``scheduled_projects`` lists the projects that have a schedule.
    """
    reported_done = (
        actions.filter(f"{IS_ISSUE} OR {IS_ANSWER}")
        .groupBy(
            "project",
            trimmed("doc_name").alias("doc_name"),
            F.expr(f"if({IS_ISSUE}, 'issue', 'comment')").alias("stage"),
        )
        .agg(
            *counts(actions="true", unexported="exported_at IS NULL"),
            F.min("acted_at").alias("first_acted_at"),
        )
    )
    milestone_states = milestones(
        current_tasks.drop("snapshot_date"), "is_done", "progress"
    )
    gaps = reported_done.join(milestone_states, list(MILESTONE_KEY), "left").filter(
        "is_done IS NOT TRUE"
    )
    schedule_flags = scheduled_projects.selectExpr("project", "true AS has_schedule")
    return lookup_join(gaps, schedule_flags, ["project"], "left").selectExpr(
        *MILESTONE_KEY,
        """CASE WHEN has_schedule IS NULL THEN 'no_schedule'
                WHEN is_done IS NULL THEN 'unknown_milestone' ELSE 'not_done' END AS gap_kind""",
        "actions",
        "unexported",
        "first_acted_at",
        "progress",
    )
