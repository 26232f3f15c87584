"""String expressions for names and other free text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    stripped = F.btrim(text, F.lit(WHITE_SPACE))
    if not isinstance(text, str):
        return stripped
    # Fast path: most values start and end with visible ASCII, which is ten times cheaper to check than
    # to trim. Only used for column names, because the check would re-evaluate an expression.
    value = F.col(text)
    last_byte = f"substr(binary(`{text}`), -1)"
    is_trimmed = F.expr(
        f"`{text}` >= '!' AND `{text}` < '~' AND {last_byte} BETWEEN X'21' AND X'7E'"
    )
    return F.when(is_trimmed, value).otherwise(stripped)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase ``text``, preserving accents."""
    return F.lower(trimmed(text))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether ``text`` contains any of the literal ``substrings``."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), F.lit(False)
    )


def split_part(text: Column | str, separator: str, index: int) -> Column:
    """Split ``text`` and return the part at zero-based ``index``, or null if out of range."""
    return F.get(F.split(text, re.escape(separator)), index)


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. It evaluates to null if none match."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(None).cast("string") if case_expr is None else case_expr


def decoded(code: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``code`` in ``mapping``, or return null if not found."""
    codes, values = (
        F.lit(list(items)).cast("array<string>")
        for items in (mapping, mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(codes, values), code)


def build_error_message(prefix: str, error_conditions: Mapping[str, Column]) -> Column:
    """Return ``prefix`` followed by the names of the error conditions that are true, or null if none are."""
    error_names = F.concat_ws(
        ", ", *(F.when(condition, name) for name, condition in error_conditions.items())
    )
    return F.when(error_names != "", F.concat(F.lit(f"{prefix}: "), error_names))


def resource_list(resource_names: Column | str) -> Column:
    """Parse a list such as ``Ana;Equipe[50%]`` into distinct names, dropping allocation percentages."""
    names = F.transform(
        F.split(resource_names, ";"),
        lambda token: trimmed(F.substring_index(token, "[", 1)),
    )
    return F.array_distinct(F.array_remove(names, ""))
