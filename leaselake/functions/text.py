"""Text cleaning expressions.

All are built-in regular-expression and string functions, so they run inside
whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters kept by the accent-keeping cleaner: Unicode letters, combining
#: marks and numbers, underscore, space, tab, newline, vertical tab, form
#: feed, carriage return and hyphen. Everything else is deleted.
UNICODE_TEXT_DELETE = r"[^\p{L}\p{M}\p{N}_ \t\n\x0B\f\r-]"

#: Characters kept by the ASCII cleaner: A-Z, a-z, 0-9, underscore, the same
#: white space and hyphen. Accented letters and combining marks are deleted.
ASCII_TEXT_DELETE = r"[^A-Za-z0-9_ \t\n\x0B\f\r-]"

NON_DIGITS = r"[^0-9]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column, ascii_only: bool = False) -> Column:
    """Trim spaces, then delete every character outside the kept set.

    Trimming happens first, so spaces exposed by a deletion stay
    (``' Ana ã!'`` becomes ``'Ana '`` with ``ascii_only``). NULL stays NULL.
    """
    pattern = ASCII_TEXT_DELETE if ascii_only else UNICODE_TEXT_DELETE
    return F.regexp_replace(F.trim(_col(c)), pattern, "")


def digits_only(c: str | Column) -> Column:
    """Keep only the characters 0-9; leading zeros stay, NULL stays NULL."""
    return F.regexp_replace(_col(c), NON_DIGITS, "")


def normalize_name(c: str | Column) -> Column:
    """Unicode upper case, then trim leading and trailing spaces."""
    return F.trim(F.upper(_col(c)))
