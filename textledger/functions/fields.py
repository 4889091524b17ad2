"""Column expressions for positional, comma-separated records.

Fields are the pieces between commas. Quotes mean nothing, an empty line has
one (empty) field, and trailing empty fields count. A whole number is an
optional ``+`` or ``-`` followed by ASCII digits only and must fit in 64 bits;
anything else (spaces, ``812.0``, full-width digits, an empty field) is not a
number. Spark's own cast would trim spaces and accept more, so the text is
checked against the strict pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = ","
INTEGER_PATTERN = "\\A[+-]?[0-9]+\\z"


def split_fields(line: Column, sep: str = FIELD_SEPARATOR) -> Column:
    """All fields of a line, empty ones included."""
    return F.split(line, _quote(sep), -1)


def field(fields: Column, index: int) -> Column:
    """0-based field, or null when the record is too short."""
    return F.get(fields, index)


def strict_long(text: Column) -> Column:
    """The 64-bit value of strict integer text, else null (bad form or overflow)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def integer_part(text: Column) -> Column:
    """Text before the first '.', or all of it when there is none (``1.5E3`` gives ``1``)."""
    return F.substring_index(text, ".", 1)


def _quote(sep: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)


def truncating_div(total: Column, count: Column) -> Column:
    """Exact 64-bit integer division rounded toward zero (``-7 div 2`` is ``-3``)."""
    return F.call_function("div", total, count)


def select_measure(fields: Column, index: int) -> Column:
    """A whole-number field as a 64-bit value, null when missing or not a strict integer."""
    return strict_long(field(fields, index))


def truncate_measure(text: Column) -> Column:
    """Decimal text cut to the integer before its first dot, null when that is not a strict integer."""
    return strict_long(integer_part(text))


def composite_key(cols: list[str], sep: str = FIELD_SEPARATOR) -> Column:
    """Several key columns joined into one text key, e.g. ``AL,1``."""
    return F.concat_ws(sep, *[F.col(c) for c in cols])
