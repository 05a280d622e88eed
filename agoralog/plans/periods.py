"""Choosing the reporting period of a job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def observed_period(logs: DataFrame, users: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last event day of the log, ignoring rows with clock errors.

    A row counts if it is not dated after its own arrival nor before the first
    account was made, so a handful of timestamps from 1970 or decades ahead do
    not stretch the period, and a log loaded late in bulk keeps its whole
    period. Two small aggregates run; no rows reach the driver.
    """
    opened = users.agg(F.min("created_at")).first()[0]
    since = F.lit(True) if opened is None else F.col("log_time") >= F.lit(opened).cast("timestamp_ntz")
    row = (
        logs.filter((F.col("log_time") <= F.col("loaded_at")) & since)
        .agg(F.min(F.to_date("log_time")).alias("lo"), F.max(F.to_date("log_time")).alias("hi"))
        .first()
    )
    if row is None or row["lo"] is None:
        raise ValueError("the log holds no event with a plausible time")
    return row["lo"], row["hi"]


def yesterday(run_time: dt.datetime) -> tuple[dt.date, dt.date]:
    """The default period of a scheduled run: the day before the run date."""
    day = run_time.date() - dt.timedelta(days=1)
    return day, day
