"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from agoralog.schemas import AUTH_EVENTS

# A well-formed UUID: 32 hexadecimal digits in groups 8-4-4-4-12, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# How long after its event time a row may plausibly reach the store; rows
# outside [log_time, log_time + this] carry a clock error.
PLAUSIBLE_DELAY_DAYS = 14

EPOCH = dt.datetime(1970, 1, 1)


def day_of(col: str | Column = "log_time") -> Column:
    """Calendar date of a zone-less timestamp (pushes down as a range)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def is_auth(event_type: str | Column = "event_type") -> Column:
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    return c.isin(*AUTH_EVENTS)


def is_anonymous(username: str | Column = "username") -> Column:
    """Anonymous means no users row or a NULL name; an empty name is registered."""
    c = F.col(username) if isinstance(username, str) else username
    return c.isNull()


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; NULL for a zero denominator."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def fraction(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds as a decimal, so that sums over any number of rows fit."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("decimal(20,0)")


def seconds_between(start: Column, end: Column) -> Column:
    """Difference in seconds with microsecond precision."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def truncated_mean_seconds(sum_micros: Column, count: Column) -> Column:
    """Mean duration in whole seconds, truncated toward zero; NULL when count is 0."""
    total, unit = sum_micros.cast("decimal(38,0)"), (count * F.lit(1_000_000)).cast("decimal(28,0)")
    return F.when(count > 0, ((total - total % unit) / unit).cast("long"))


def plausible_arrival(log_time: str = "log_time", loaded_at: str = "loaded_at") -> Column:
    """True when the row reached the store between its event time and 14 days after."""
    lt, la = F.col(log_time), F.col(loaded_at)
    return (la >= lt) & (la <= lt + F.expr(f"INTERVAL {PLAUSIBLE_DELAY_DAYS} DAYS"))


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def day_spine(start: dt.date, end: dt.date) -> Column:
    """One element per day from start to end inclusive (start <= end)."""
    return F.explode(F.sequence(date_lit(start), date_lit(end)))


def ts_lit(value: dt.datetime | dt.date) -> Column:
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")
