"""ISO-8601 instants: validation, parsing and formatting.

An event's ``timestamp`` must be an instant: ``yyyy-MM-dd``, ``T``,
``HH:mm:ss``, an optional fraction of 1 to 9 digits, then ``Z`` or an offset
``+HH:MM`` / ``-HH:MM``; ``T`` and ``Z`` may be lower case and nothing may
surround it. The date must exist, hours run 00-23 and seconds 00-59.
Spark's own cast is more lenient (bare dates, zoneless times), so the shape
is checked with a regular expression first and the calendar with
``try_cast``. Fractions beyond microseconds are truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSTANT_SHAPE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
                 r"(\.[0-9]{1,9})?([Zz]|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))\z")
# Window bounds and other instants are printed like 2026-03-02T14:03:00Z.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def is_instant(text: Column) -> Column:
    """True when ``text`` is a valid instant, False otherwise (also for null)."""
    return F.coalesce(text.rlike(INSTANT_SHAPE) & parse_instant(text).isNotNull(), F.lit(False))


def parse_instant(text: Column) -> Column:
    """Parse an instant to a timestamp; null when the text is not one.

    The fraction is cut to at most six digits before the cast, which
    truncates rather than rounds anything finer than a microsecond.
    """
    upper = F.upper(text)
    cut = F.regexp_replace(upper, r"(\.[0-9]{6})[0-9]+", "$1")
    parsed = cut.try_cast("timestamp")
    return F.when(text.rlike(INSTANT_SHAPE), parsed)


def format_instant(ts: Column, fraction: str = "") -> Column:
    """Format a timestamp as a UTC instant (session zone UTC), with no fraction unless its pattern is given."""
    return F.date_format(ts, INSTANT_FORMAT.replace("ss", f"ss.{fraction}") if fraction else INSTANT_FORMAT)
