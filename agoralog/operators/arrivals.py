"""When the events of each day reached the store."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agoralog.operators.validation_sql import validated_sql


def report_ready_times(events: DataFrame, share: float = 0.99) -> DataFrame:
    """``(day, events, ready_at, complete_at)``: by when ``share`` of each day's events, and when all had arrived.

    Takes validated events. The wanted arrival is found by exact rank. Arrivals
    are first counted for each minute. The running counts of a day's minutes
    tell in which one the wanted arrival lies, and only that minute is ordered.
    Events without an arrival time count as arriving last.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    moments = events.groupBy(F.col("_day").alias("day"), "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    moments = moments.withColumn("minute", F.date_trunc("minute", "loaded_at").cast("timestamp_ntz"))
    by_day = Window.partitionBy("day")
    so_far = by_day.orderBy(F.asc_nulls_last("minute")).rowsBetween(Window.unboundedPreceding, 0)
    minutes = (
        moments.groupBy("day", "minute")
        .agg(F.sum("n").alias("n"), F.max("loaded_at").alias("last"))
        .withColumn("events", F.sum("n").over(by_day))
        .withColumn("complete_at", F.max("last").over(by_day))
        .withColumn("earlier", F.sum("n").over(so_far) - F.col("n"))
    )
    wanted = F.ceil(F.lit(Decimal(str(share))) * F.col("events").cast("decimal(20,0)")).cast("long")
    days = minutes.withColumn("place", wanted - F.col("earlier")).filter(F.col("place").between(1, F.col("n")))
    days = days.select("day", "minute", "events", "complete_at", "place")
    in_minute = Window.partitionBy("day", "minute").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    reached = (
        moments.join(days.select("day", "minute", "place"), ["day", "minute"])
        .withColumn("arrived", F.sum("n").over(in_minute))
        .filter(F.col("arrived") >= F.col("place"))
        .groupBy("day")
        .agg(F.min("loaded_at").alias("ready_at"))
    )
    return days.join(reached, "day", "left").select("day", "events", "ready_at", "complete_at")


# Days of the whole log with the arrival of 99 of every 100 events.
REPORT_READY_TIMES_SQL = (
    "WITH "
    + validated_sql(period=False, lookback_days=1)
    + """
SELECT CAST(log_time AS DATE) AS day, count(*) AS events,
  list_sort(list(loaded_at))[(count(*) * 99 + 99) // 100] AS ready_at, max(loaded_at) AS complete_at
FROM v GROUP BY 1"""
)
