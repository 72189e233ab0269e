"""Strict, zone-independent parsing of the play time and sign-up date.

Spark's ANSI mode throws on malformed dates, and pattern parsing is lenient in
ways the exports need to reject (surrounding spaces, ISO text). Both parsers
therefore match the whole text against a regular expression first and build the
value from its parts with ``try_make_timestamp_ntz`` / ``try_to_date``, which
return null for impossible calendar values instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Play time as exported: month/day/two-digit-year hour:minute, for example
# "1/6/24 9:05". Month, day and hour have one or two digits, minutes two.
PLAYED_AT_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})\z"

# Sign-up date as exported: two-digit month and day, four-digit year, "03/07/2019".
SIGN_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_played_at(text: Column | str) -> Column:
    """``M/d/yy H:mm`` text to ``timestamp_ntz`` in year 20yy, else null."""
    t = _col(text)
    # A text that matches has exactly month, day, year, hour and minute between
    # '/', ' ' and ':'. The test guards the split, not its result: Spark computes
    # a split that all parts share once per row, but not inside a branch.
    parts = F.split(F.when(t.rlike(PLAYED_AT_PATTERN), t), "[/ :]")

    def part(i: int) -> Column:
        return F.element_at(parts, i).cast("int")

    return F.try_make_timestamp_ntz(
        F.lit(2000) + part(3), part(1), part(2), part(4), part(5), F.lit(0)
    )


def parse_sign_date(text: Column | str) -> Column:
    """Strict ``MM/dd/yyyy`` text to a date, else null."""
    t = _col(text)
    return F.when(t.rlike(SIGN_DATE_PATTERN), F.try_to_date(t, "MM/dd/yyyy"))


def day_of_week(ts: Column | str) -> Column:
    """1 for Sunday through 7 for Saturday; null for a null time."""
    return F.dayofweek(_col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """0 to 23 as written (no zone shift); null for a null time."""
    return F.hour(_col(ts))


def is_weekend(ts: Column | str) -> Column:
    """1 on Sundays and Saturdays, else 0, including 0 for a null time."""
    return F.when(F.dayofweek(_col(ts)).isin(1, 7), 1).otherwise(0)


def days_between(start: Column | str, as_of: str) -> Column:
    """Calendar days from the date of ``start`` to ``as_of`` (yyyy-MM-dd)."""
    return F.datediff(F.lit(as_of).cast("date"), F.to_date(_col(start)))
