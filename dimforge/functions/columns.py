"""Scalar column helpers: time parsing, classification, flags and JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: 'yyyy-MM-dd HH:mm:ss' with an optional fraction of
# up to six digits (wall time in UTC), or ISO 'yyyy-MM-ddTHH:mm:ssZ'.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2}Z)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_ts_from_text(text: str | Column) -> Column:
    """UTC instant of an event-time string, NULL when it is not a valid time.

    One regular-expression test checks the form; the text then gets an
    explicit ``Z`` (when it has none) before the cast, so the result does not
    depend on the session time zone.  Impossible calendar values (month 13,
    February 30) cast to NULL.
    """
    s = _col(text)
    zoned = F.when(s.rlike(EVENT_TIME_PATTERN),
                   F.when(s.endswith("Z"), s).otherwise(F.concat(s, F.lit("Z"))))
    return zoned.try_cast("timestamp")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def event_date_from_text(text: str | Column) -> Column:
    """UTC calendar date of a valid event-time string, else NULL."""
    return utc_date(event_ts_from_text(text))


def epoch_millis_to_ts(epoch: str | Column) -> Column:
    return F.timestamp_millis(_col(epoch))


def epoch_millis_to_date(epoch: str | Column) -> Column:
    """UTC date of a millisecond epoch, without going through the session zone."""
    return F.date_from_unix_date(F.floor(_col(epoch) / F.lit(86_400_000)).cast("int"))


def hour_start_millis(epoch: str | Column) -> Column:
    """Start of the UTC hour holding a millisecond epoch, as a millisecond epoch."""
    e = _col(epoch)
    return e - F.pmod(e, F.lit(3_600_000))


def bucketize(measure: str | Column, thresholds: Sequence[tuple[float, str]],
              default: str) -> Column:
    """Class label from a measure: the first threshold strictly exceeded wins.

    ``thresholds`` is ordered from the highest bar down.  A NULL measure falls
    through every comparison and gets ``default``.
    """
    m = _col(measure)
    expr = None
    for bar, label in thresholds:
        cond = m > F.lit(bar)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def contains_flag(text: str | Column, code: str) -> Column:
    """Case-sensitive substring flag; NULL text gives false."""
    return F.coalesce(_col(text).contains(code), F.lit(False))


def mmss_to_minutes(text: str | Column) -> Column:
    """Minutes played from 'm:s' or a bare whole number of minutes.

    Both parts of 'm:s' must be whole numbers.  Anything else (NULL, empty,
    '--', '12:3O') gives NULL.
    """
    s = _col(text)
    minutes = F.split_part(s, F.lit(":"), F.lit(1)).try_cast("double")
    seconds = F.split_part(s, F.lit(":"), F.lit(2)).try_cast("double")
    return (F.when(s.rlike(r"^\d+:\d+$"), minutes + seconds / F.lit(60.0))
            .when(s.rlike(r"^\d+$"), s.try_cast("double")))


def null_safe_changed(current: Column, previous: Column) -> Column:
    """True when two values differ, treating NULL as an ordinary value."""
    return ~current.eqNullSafe(previous)


def props_json(**fields: Column) -> Column:
    """A JSON object of named columns that keeps NULL fields as ``null``."""
    return F.to_json(F.struct(*[_col(v).alias(k) for k, v in fields.items()]),
                     {"ignoreNullFields": "false"})
