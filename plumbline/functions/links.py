"""Expressions for parsing schedule durations and dependency links, such as ``3TI+2 dias``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.numbers import parse_comma_decimal, null_to_zero
from plumbline.vocabulary import FINISH_TO_FINISH, START_TO_FINISH, START_TO_START


def parse_predecessor_id(token: Column | str) -> Column:
    """Extract the leading task id of a link, or return null if the token is not a link."""
    return F.regexp_extract(token, r"^\d+", 0).try_cast("bigint")


def parse_link_suffix(token: Column | str) -> Column:
    """Return the unparsed link type and lag that follow the task id."""
    return F.regexp_replace(token, r"^\d+", "")


def duration(text: Column | str) -> Column:
    """Parse the leading number of a duration such as ``2,5 dias``, defaulting to 0."""
    return null_to_zero(
        parse_comma_decimal(F.regexp_extract(text, r"^\d+(?:,\d+)?", 0))
    )


def parse_lag(suffix: Column | str) -> Column:
    """Parse the first signed number in a link suffix, defaulting to 0."""
    return null_to_zero(
        parse_comma_decimal(F.regexp_extract(suffix, r"[+-]\d+(?:,\d+)?", 0))
    )


def is_from_start(suffix: Column) -> Column:
    """Return whether a link depends on the predecessor's start rather than its finish."""
    return suffix.startswith(START_TO_START) | suffix.startswith(START_TO_FINISH)


def is_to_finish(suffix: Column) -> Column:
    """Return whether a link constrains the successor's finish rather than its start."""
    return suffix.startswith(FINISH_TO_FINISH) | suffix.startswith(START_TO_FINISH)


def min_start_offset(
    suffix: Column, predecessor_duration: Column, successor_duration: Column
) -> Column:
    """Return the minimum offset a link requires from the predecessor's start to the successor's start."""
    predecessor_offset = F.when(is_from_start(suffix), 0.0).otherwise(
        predecessor_duration
    )
    successor_offset = F.when(is_to_finish(suffix), successor_duration).otherwise(0.0)
    return predecessor_offset + parse_lag(suffix) - successor_offset
