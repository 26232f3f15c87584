"""Build the portfolio-wide activity timeline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.dates import utc_date
from plumbline.functions.numbers import number
from plumbline.operators.extracts import TIMELINE_DATE_COLUMNS
from plumbline.operators.ordering import with_rank
from plumbline.vocabulary import UNASSIGNED_PROJECT

_DETAIL_COLUMNS = (
    "project",
    "activity",
    "owner_name",
    *TIMELINE_DATE_COLUMNS,
    "completion",
)


def parse_activities(activities: DataFrame) -> DataFrame:
    """Parse UTC dates and numeric completion, and fill null projects with a placeholder."""
    parsed_dates = {name: utc_date(name) for name in TIMELINE_DATE_COLUMNS}
    return (
        activities.withColumns(
            {**parsed_dates, "completion": number("completion_text")}
        )
        .fillna({"project": UNASSIGNED_PROJECT})
        .select("row_no", *_DETAIL_COLUMNS)
    )


def integrated_timeline(parsed_activities: DataFrame) -> DataFrame:
    """Add a ``line_no`` to all parsed activities, ordered by planned start with nulls first."""
    display_rows = parsed_activities.select("row_no", *_DETAIL_COLUMNS).fillna(
        "", ["activity", "owner_name"]
    )
    numbered = with_rank(
        display_rows, [], ["baseline_start", "project", "row_no"], "line_no"
    )
    return numbered.select("row_no", "line_no", *_DETAIL_COLUMNS)


def list_timeline_projects(
    activities: DataFrame, active_on: date | None = None
) -> DataFrame:
    """Return the timeline's distinct projects, optionally only those with work planned on ``active_on``."""
    if active_on is not None:
        is_active = F.lit(active_on).between(
            utc_date("baseline_start"), utc_date("baseline_finish")
        )
        activities = activities.filter(is_active)
    return activities.select("project").dropna().distinct()
