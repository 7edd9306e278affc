"""Typing of the feed's text fields, as JVM-side column expressions.

Dates are written day.month.year with one- or two-digit day and month and a
four-digit year; the plan duration is the integer before the first blank
('1 Month' and '1 Year' both give 1: the unit is not kept).  Text that does
not parse fails the job through ``raise_error``, so the whole load stops
instead of silently writing NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a dotted date: 1-2 digit day, 1-2 digit month, 4-digit year.
DOTTED_DATE_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}$"
# Leading integer of a duration: digits up to the first blank or the end.
DURATION_SHAPE = r"^[+-]?[0-9]+( |$)"


def try_dotted_date(text: Column) -> Column:
    """The date written in ``text``, NULL when it is not a real dotted date."""
    # Written year first, Spark casts it to a date several times faster than it parses text by a pattern.
    day, month_year = F.substring_index(text, ".", 1), F.substring_index(text, ".", -2)
    year_first = F.concat_ws("-", F.substring_index(text, ".", -1), F.substring_index(month_year, ".", 1), day)
    return F.when(text.rlike(DOTTED_DATE_SHAPE), year_first.try_cast("date"))


def parse_dotted_date(text: Column, what: str = "date") -> Column:
    """Parse a dotted date; non-NULL text that is not a real date fails the job."""
    parsed = try_dotted_date(text)
    return _or_fail(parsed, text, what, "date")


def _or_fail(parsed: Column, text: Column, what: str, kind: str) -> Column:
    """``parsed``, evaluated once; where it is NULL and ``text`` is not, the job fails."""
    failure = F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), text, F.lit("'")))
    return F.coalesce(parsed, F.when(text.isNotNull(), failure.cast(kind)))


def try_plan_duration(text: Column) -> Column:
    """The integer before the first blank of ``text``; NULL when there is none."""
    head = F.substring_index(text, " ", 1)
    return F.when(text.rlike(DURATION_SHAPE), head.try_cast("int"))


def parse_plan_duration(text: Column) -> Column:
    """Parse a plan duration; non-NULL text without a leading integer fails the job."""
    parsed = try_plan_duration(text)
    return _or_fail(parsed, text, "plan_duration", "int")


def business_date(file_name: Column) -> Column:
    """The business date in a delivery path ``incoming/yyyy-MM-dd/...``."""
    found = F.regexp_extract(file_name, r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 2)
    return F.try_to_date(found, "yyyy-MM-dd")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def length_after_rtrim(text: Column) -> Column:
    """Length in characters with trailing blanks removed; leading blanks count."""
    return F.char_length(F.rtrim(text))
