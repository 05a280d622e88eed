"""Log months past their retention, moved from the live store into an archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agoralog.sources.files import move_files, path_exists, subfolders
from agoralog.sources.store import read_store

PARTITION = "log_month="


def first_live_month(run_day: dt.date, keep_months: int) -> str:
    """``yyyy-MM`` of the earliest month that stays live: ``keep_months`` before the month of ``run_day``."""
    months = run_day.year * 12 + run_day.month - 1 - keep_months
    return f"{months // 12:04d}-{months % 12 + 1:02d}"


def archive_log_months(spark: SparkSession, store: str, archive: str, run_day: dt.date, keep_months: int = 2) -> DataFrame:
    """Move every month before the live ones from ``store`` to ``archive``; return where each month lies.

    Both hold a folder for each month. A month's files are moved one by one by
    renaming. Each file thus lies in one of the two places at any time, and no
    row is read, written anew or deleted. After a stop, the next run moves the
    rest. Events that arrive late for an archived month follow it in the next
    run. A run with nothing to move changes nothing.
    """
    limit = PARTITION + first_live_month(run_day, keep_months)
    for month in sorted(subfolders(spark, store)):
        if month.startswith(PARTITION) and month < limit:
            move_files(spark, f"{store}/{month}", f"{archive}/{month}")
    return stored_months(spark, store, archive)


def stored_months(spark: SparkSession, store: str, archive: str) -> DataFrame:
    """``(log_month, location, events, first_time, last_time)`` of every month with rows."""
    places = {"live": store, "archive": archive}
    rows = [read_store(spark, root).withColumn("location", F.lit(name)) for name, root in places.items() if path_exists(spark, root)]
    both = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
    return both.groupBy("log_month", "location").agg(
        F.count(F.lit(1)).alias("events"), F.min("log_time").alias("first_time"), F.max("log_time").alias("last_time")
    )


# Months of the log by where they lie on 2026-09-01 with two earlier months kept.
ARCHIVE_LOG_MONTHS_SQL = """
SELECT strftime(log_time, '%Y-%m') AS log_month, CASE WHEN log_time < TIMESTAMP '2026-07-01' THEN 'archive' ELSE 'live' END AS location,
  count(*) AS events, min(log_time) AS first_time, max(log_time) AS last_time
FROM logs WHERE log_time IS NOT NULL GROUP BY 1, 2"""
