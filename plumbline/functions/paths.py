"""Expressions that extract projects, dates and revisions from paths on the planning share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.dates import parse_day_first_date
from plumbline.functions.numbers import null_to_zero
from plumbline.functions.text import split_part


def file_name(path: Column | str) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


def extract_project(path: Column | str) -> Column:
    """Extract the project from the second path segment."""
    return split_part(path, "/", 1)


def is_workbook(path: Column | str) -> Column:
    """Return whether the file extension is ``.xlsx`` (case-insensitive)."""
    return F.lower(path).endswith(".xlsx")


def file_date(path: Column | str) -> Column:
    """Parse the first dd-mm-yyyy date in the file name, or return null if missing or invalid."""
    return parse_day_first_date(
        F.regexp_extract(file_name(path), r"\d{2}-\d{2}-\d{4}", 0)
    )


def parse_closing_date(path: Column | str) -> Column:
    """Parse the date in a ``_dd-mm-yyyy.xlsx`` suffix, or return null if missing or invalid."""
    return parse_day_first_date(
        F.regexp_extract(path, r"_(\d{2}-\d{2}-\d{4})\.xlsx\z", 1)
    )


def revision(path: Column | str) -> Column:
    """Parse the revision number n in a ``_Rn.xlsx`` suffix, defaulting to 0."""
    return null_to_zero(
        F.regexp_extract(path, r"_R(\d+)\.xlsx\z", 1).try_cast("decimal(38,0)")
    )
