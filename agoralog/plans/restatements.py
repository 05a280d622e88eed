"""Correction of the published daily report with the events that arrived after its runs.

A day's report was made from the rows that had arrived by its own run, so every
day has a log of its own. They are all rebuilt in one pass. Each row feeds the
report of its day and that of the next, and goes to those whose run it was
early enough for. An account is followed apart for every report, so the choice
between rows of one key and the previous login are those of that time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agoralog.functions.columns import percent, truncated_mean_seconds
from agoralog.operators.metrics import (
    DAILY_METRIC_COLUMNS,
    account_day_counts,
    day_facts,
    metrics_on_days,
    validated_user_days,
    with_accounts,
    with_previous_day,
)
from agoralog.operators.quality import keyed_previous_auth
from agoralog.plans.requests import scheduled_runs
from agoralog.schemas import LOG_COLUMNS

DAY_CHARS = 10  # length of a date as text


@dataclass
class Restatement:
    """The figures that changed, and the whole report with every published day's current figures."""

    changes: DataFrame
    report: DataFrame


def facts_as_published(logs: DataFrame, users: DataFrame, runs: DataFrame) -> DataFrame:
    """Each published day's facts, its own and those of the day before, from the rows loaded by its run."""
    day = F.to_date("log_time")
    fed = logs.select(*LOG_COLUMNS, F.explode(F.array(day, F.date_add(day, 1))).alias("day"))
    known = fed.join(runs, "day").filter(F.col("loaded_at") <= F.col("run_at"))
    apart = known.withColumn("user_id", F.concat(F.date_format("day", "yyyy-MM-dd"), F.col("user_id"))).select(*LOG_COLUMNS)
    counts = account_day_counts(keyed_previous_auth(apart, lookback_days=1)).withColumns(
        {"report": F.left("user_id", F.lit(DAY_CHARS)).cast("date"), "user_id": F.substr("user_id", F.lit(DAY_CHARS + 1))}
    )
    facts = with_previous_day(day_facts(with_accounts(counts, users, by=("report",)), by=("report",)), by=("report",))
    return facts.filter(F.col("day") == F.col("report")).drop("report")


def _figures() -> list[tuple[str, Column, Column, Column]]:
    """Each metric's name, value, and the exact fraction that two values are compared by."""

    def n(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("decimal(19,0)")

    one = F.lit(1).cast("decimal(19,0)")
    growth = (n("topics_created") - n("prev_topics")).cast("decimal(19,0)")
    seconds = truncated_mean_seconds(F.col("session_micros"), n("sessions").cast("long"))
    return [
        ("new_accounts", n("registrations").cast("double"), n("registrations"), one),
        ("total_messages", n("messages").cast("double"), n("messages"), one),
        ("anon_messages_pct", percent(n("anon_messages"), n("messages")), n("anon_messages"), n("messages")),
        ("topics_growth_pct", percent(growth, n("prev_topics")), growth, n("prev_topics")),
        ("d1_retention_pct", percent(n("retained"), n("prev_registrants")), n("retained"), n("prev_registrants")),
        ("avg_session_duration_sec", seconds.cast("double"), F.coalesce(seconds, F.lit(0)).cast("decimal(19,0)"), F.when(seconds.isNotNull(), one).otherwise(one - one)),
    ]


def _by_metric(facts: DataFrame, days: DataFrame, value: str) -> DataFrame:
    """``(day, metric, value, top, bottom)`` for every day of ``days``, also without facts."""
    rows = [
        F.struct(F.lit(name).alias("metric"), figure.alias(value), top.cast("decimal(19,0)").alias(f"{value}_top"), bottom.cast("decimal(19,0)").alias(f"{value}_bottom"))
        for name, figure, top, bottom in _figures()
    ]
    return days.join(facts, "day", "left").select(*days.columns, F.inline(F.array(*rows)))


def publish_restatements(requests: DataFrame, logs: DataFrame, users: DataFrame, out: str) -> Restatement:
    """Recompute every published day and list each figure that is no longer the published one.

    A day is published if a scheduled run was asked for exactly that day; the
    earliest such run counts. ``changes`` has ``(day, metric, run_at,
    reported_value, current_value)``. Shares are compared as fractions, so
    rounding never makes a change, and a missing value differs from any number.
    Both tables are written below ``out`` and read back. The log is read twice:
    for the current figures and for those of each run.
    """
    spark = logs.sparkSession
    scheduled_runs(requests).write.mode("overwrite").parquet(f"{out}/runs")
    runs = spark.read.parquet(f"{out}/runs")
    span = runs.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    current = day_facts(validated_user_days(logs, users, span["first"], span["last"], lookback_days=1))
    current.write.mode("overwrite").parquet(f"{out}/facts")
    current = spark.read.parquet(f"{out}/facts")
    metrics_on_days(current, runs).select(*DAILY_METRIC_COLUMNS).write.mode("overwrite").parquet(f"{out}/report")

    before = _by_metric(facts_as_published(logs, users, runs), runs, "reported_value")
    now = _by_metric(with_previous_day(current), runs.select("day"), "current_value")
    top, bottom, new_top, new_bottom = (F.col(f"{v}_{part}") for v in ("reported_value", "current_value") for part in ("top", "bottom"))
    same = F.when((bottom == 0) | (new_bottom == 0), bottom == new_bottom).otherwise(top * new_bottom == new_top * bottom)
    changes = before.join(now, ["day", "metric"]).filter(~same)
    changes.select("day", "metric", "run_at", "reported_value", "current_value").write.mode("overwrite").parquet(f"{out}/changes")
    return Restatement(changes=spark.read.parquet(f"{out}/changes"), report=spark.read.parquet(f"{out}/report"))
