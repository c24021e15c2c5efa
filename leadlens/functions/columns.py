"""Column expressions shared by the jobs: keyed hashes, score extraction, tiers, time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.spec import DECISION_THRESHOLD, PRIORITY_THRESHOLD


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_prefix(salt: str, key: str | Column) -> Column:
    """First 8 lower-case hex digits of md5(salt || ':' || key); null when key is null."""
    return F.substring(F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string"))), 1, 8)


def hash_unit(salt: str, key: str | Column) -> Column:
    """The 8-digit hash prefix read as an unsigned 32-bit integer (a long)."""
    return F.conv(hash_prefix(salt, key), 16, 10).cast("long")


def p_contact(probability: str | Column = "probability") -> Column:
    """Probability of contact: the second element of a [P(no contact), P(contact)] array."""
    return F.element_at(_col(probability), 2)


def priority(score: str | Column, threshold: float = PRIORITY_THRESHOLD) -> Column:
    """'high' above the threshold, 'regular' at or below it, null for a null score."""
    s = _col(score)
    return F.when(s > threshold, "high").when(s <= threshold, "regular")


def decision(score: str | Column, threshold: float = DECISION_THRESHOLD) -> Column:
    s = _col(score)
    return F.when(s > threshold, 1.0).when(s <= threshold, 0.0)


# Days and hours are counted from 1970-01-01 00:00 UTC, so the session's time zone plays no part.
_DAY_US, _HOUR_US = 86_400_000_000, 3_600_000_000


def _utc_days(ts: str | Column) -> Column:
    return F.floor(F.unix_micros(_col(ts)) / _DAY_US).cast("int")


def week_start(ts: str | Column) -> Column:
    """Monday of the UTC week holding ``ts``, as a date."""
    days = _utc_days(ts)
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))  # day 0 was a Thursday


def utc_day(ts: str | Column) -> Column:
    return F.date_from_unix_date(_utc_days(ts))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros((F.floor(F.unix_micros(_col(ts)) / _HOUR_US) * _HOUR_US).cast("long"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / 1e6
