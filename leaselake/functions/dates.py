"""Date validation and date arithmetic on text and date columns.

A date text is valid when, trimmed, it is ``yyyy-MM-dd`` naming a real
calendar day, optionally followed by one space and a time of day
(``HH:mm``, ``HH:mm:ss`` or ``HH:mm:ss.fraction``). It converts to that day.
Anything else -- ``dd/MM/yyyy``, ``2023-02-30``, an empty string -- is
invalid and converts to NULL, so a bad date never drops its row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Full-match pattern of an ISO day with an optional time of day.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """The day named by a valid date text, else NULL (see module docstring)."""
    t = F.trim(_col(c))
    # The pattern has fixed the format, and a cast is faster than a parser for any format.
    day = F.substring(t, 1, 10).try_cast("date")
    return F.when(t.rlike(DATE_TEXT_PATTERN), day)


def validate_date_text(c: str | Column) -> Column:
    """The original, unformatted text when it is a valid date, else NULL."""
    c = _col(c)
    return F.when(parse_date_text(c).isNotNull(), c)


def months_to(d: str | Column, as_of: dt.date) -> Column:
    """Signed fractional months from ``as_of`` to ``d``.

    ``12 * year difference + month difference + day difference / 31``, a
    whole number when both days are equal or both end their month; this is
    Spark's ``months_between`` without rounding, on dates.
    """
    return F.months_between(_col(d).cast("date"), F.lit(as_of), roundOff=False)


def run_timestamp(run_ts: dt.datetime) -> Column:
    """A timestamp literal for a naive UTC ``datetime``, independent of the
    session time zone."""
    return F.make_timestamp(
        F.lit(run_ts.year),
        F.lit(run_ts.month),
        F.lit(run_ts.day),
        F.lit(run_ts.hour),
        F.lit(run_ts.minute),
        F.lit(run_ts.second + run_ts.microsecond / 1e6).cast("decimal(16,6)"),
        F.lit("UTC"),
    )


def utc_timestamp(wall_clock: str | Column) -> Column:
    """A zone-less timestamp (``timestamp_ntz``) read as UTC wall-clock time,
    whatever the session time zone."""
    c = _col(wall_clock)
    return F.make_timestamp(
        F.year(c),
        F.month(c),
        F.dayofmonth(c),
        F.hour(c),
        F.minute(c),
        F.date_part(F.lit("SECOND"), c),
        F.lit("UTC"),
    )
