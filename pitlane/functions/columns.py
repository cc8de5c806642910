"""Column expressions used across the pipelines.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# How a delivered start time is read together with its date.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; NULL when either part is NULL. Parts are not trimmed."""
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def parse_timestamp(date: Column | str, time: Column | str) -> Column:
    """Date and clock text read as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    A missing, ``\\N`` or malformed time gives NULL instead of an error, and the
    instant does not depend on the session time zone.
    """
    text = F.concat(_col(date).cast("string"), F.lit(" "), _col(time), F.lit("Z"))
    return F.try_to_timestamp(text, F.lit(TIMESTAMP_PATTERN + "X"))


def timestamp_or_midnight(date: Column | str, time: Column | str) -> Column:
    """:func:`parse_timestamp`, falling back to midnight UTC of the date."""
    midnight = F.try_to_timestamp(F.concat(_col(date).cast("string"), F.lit(" 00:00:00Z")),
                                  F.lit(TIMESTAMP_PATTERN + "X"))
    return F.coalesce(parse_timestamp(date, time), midnight)


def split_part(text: Column | str, pattern: str, index: int) -> Column:
    """Item ``index`` (from 0) of ``text`` split at a regular expression; NULL when missing."""
    return F.get(F.split(_col(text), pattern), index)


def format_day_month_year(date: Column | str) -> Column:
    """A date as ``dd-MM-yyyy`` text."""
    return F.date_format(_col(date), "dd-MM-yyyy")


def position_points(position: Column | str, base: int = 11) -> Column:
    """The score of a finishing position: ``base - position``."""
    return (F.lit(base) - _col(position)).cast("int")


def rescored_points(position: Column | str, points: Column | str, base: int = 11, top: int = 10) -> Column:
    """``base - position`` as FLOAT for positions up to ``top``; other rows, NULL positions included, keep points."""
    return F.when(_col(position) <= top, (F.lit(base) - _col(position)).cast("float")).otherwise(_col(points))


def when_true(condition: Column, value: Column) -> Column:
    """The value where the condition holds, else NULL."""
    return F.when(condition, value)


def parse_json(text: Column | str, schema: StructType | str) -> Column:
    """JSON text to a struct with a declared schema; invalid text gives NULL fields."""
    return F.from_json(_col(text), schema)


def instant(now: dt.datetime | None) -> Column:
    """A load time: the given instant, or the query's current timestamp (one value for all rows)."""
    if now is None:
        return F.current_timestamp()
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.lit(now).cast("timestamp")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
