"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years resolve to the 100-year window starting on this date.
_MIN_DATE_SQL = "DATE '1969-01-01'"
_DAYS_PER_CENTURY = 36_525
_MICROS_PER_DAY = 86_400_000_000


def schedule_date(text: Column | str) -> Column:
    """Parse a date such as ``Qua 10/06/26`` or ``10/6/26``, or return null if invalid.

    Only the token after the last space is parsed, as day/month/two-digit year (1969 to 2068).
    """
    date_token = F.substring_index(text, " ", -1)
    day = F.substring_index(date_token, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", -2), "/", 1)
    year = F.substring_index(text, "/", -1)
    dash = F.lit("-")
    # Casting the reordered parts is faster than parsing with a format pattern.
    candidate_date = F.concat(F.lit("20"), year, dash, month, dash, day).try_cast(
        "date"
    )
    parsed = F.when(date_token.rlike(r"^\d\d?/\d\d?/\d\d\z"), candidate_date)
    min_date = F.expr(_MIN_DATE_SQL)
    return F.date_add(min_date, F.pmod(F.datediff(parsed, min_date), _DAYS_PER_CENTURY))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-mm-dd date, or return null if invalid."""
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a strict dd-mm-yyyy date, or return null if invalid."""
    iso_text = F.array_join(F.reverse(F.split(text, "-")), "-")
    return parse_iso_date(iso_text)


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(moment)
    midnight_micros = micros - F.pmod(micros, _MICROS_PER_DAY)
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def to_utc(moment: datetime | None = None) -> datetime:
    """Convert ``moment`` (default: now) to UTC. Naive datetimes are assumed to be UTC."""
    if moment is None:
        return datetime.now(timezone.utc)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def sprint_end(day: date | Column) -> Column:
    """Return the end date of the sprint planned on ``day``: the first Sunday strictly after it."""
    return F.next_day(F.lit(day), "SUN")


def week_end(day: Column) -> Column:
    """Return the week-ending date: the first Sunday on or after ``day``."""
    return sprint_end(F.date_sub(day, 1))


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``start`` is after ``end``."""
    return F.when(start <= end, F.sequence(start, end))
