"""Serving requested report runs, and finding reported days that late events made stale.

Every requested run is resolved to a period, rejected when malformed, and
answered with the daily metrics of its days. Runs are computed together: the
day metrics are built once for the union of the pending days (a day's
metrics depend only on that day and the day before), then joined to the
runs' day lists. Reports are written into ``run_id`` partitions with
dynamic overwrite and committed afterwards, so a run interrupted by a stop is
recomputed whole and a finished run is never repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from agoralog.operators.metrics import DAILY_METRIC_COLUMNS, day_facts, metrics_on_days, validated_user_days
from agoralog.sources.files import path_exists

COMPLETED = StructType([StructField("run_id", LongType()), StructField("completed_at", TimestampNTZType())])


# One row per request and day, with the daily metrics.
REPORTS = (
    "run_id long, day date, new_accounts long, anon_messages_pct double, total_messages long, "
    "topics_growth_pct double, avg_session_duration_sec long, d1_retention_pct double"
)


def resolve_requests(requests: DataFrame) -> DataFrame:
    """``run_id, start_day, end_day, reason``: the period of each request, or why it is rejected.

    Both days NULL means the day before the request date. Only one NULL, or
    a start after the end, is rejected.
    """
    both_null = F.col("start_day").isNull() & F.col("end_day").isNull()
    default_day = F.date_sub(F.to_date("requested_at"), 1)
    start = F.when(both_null, default_day).otherwise(F.col("start_day"))
    end = F.when(both_null, default_day).otherwise(F.col("end_day"))
    reason = (
        F.when(both_null, F.lit(None))
        .when(F.col("start_day").isNull() | F.col("end_day").isNull(), F.lit("one period bound is missing"))
        .when(F.col("start_day") > F.col("end_day"), F.lit("start_day is after end_day"))
    )
    return requests.select("run_id", "requested_at", "trigger", start.alias("start_day"), end.alias("end_day"), reason.alias("reason"))


def metrics_for_days(logs: DataFrame, users: DataFrame, days: DataFrame) -> DataFrame:
    """Daily metrics for each distinct ``day`` of ``days``, with empty days handled as in the report.

    Validation reads only the window from the first requested day minus one
    to the last requested day, found by one small aggregate.
    """
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return days.select("day").limit(0)
    user_days = validated_user_days(logs, users, bounds["lo"], bounds["hi"], lookback_days=1)
    return metrics_on_days(day_facts(user_days), days.select("day").distinct())


def serve_report_requests(
    requests: DataFrame, logs: DataFrame, users: DataFrame, root: str, now: dt.datetime | None = None
) -> DataFrame:
    """Answer every request not yet completed; return all reports written so far.

    Writes ``rejected/`` (requests with their reason), ``reports/run_id=*``
    and the commit log ``_completed/``.
    """
    spark = requests.sparkSession
    resolved = resolve_requests(requests)
    resolved.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/rejected")
    done_path = f"{root}/_completed"
    if path_exists(spark, done_path):
        done = spark.read.schema(COMPLETED).parquet(done_path).select("run_id")
        pending = resolved.filter(F.col("reason").isNull()).join(done, "run_id", "left_anti")
    else:
        pending = resolved.filter(F.col("reason").isNull())
    run_days = pending.select("run_id", F.explode(F.sequence("start_day", "end_day")).alias("day"))
    if not pending.isEmpty():
        per_day = metrics_for_days(logs, users, run_days)
        reports = run_days.join(per_day, "day", "left").select("run_id", *DAILY_METRIC_COLUMNS)
        (
            reports.repartition("run_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(f"{root}/reports")
        )
        stamp = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        pending.select("run_id", F.lit(stamp).cast("timestamp_ntz").alias("completed_at")).coalesce(1).write.mode(
            "append"
        ).parquet(done_path)
    return read_reports(spark, root)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports of completed runs only."""
    if not path_exists(spark, f"{root}/_completed"):
        return spark.createDataFrame([], REPORTS)
    done = spark.read.schema(COMPLETED).parquet(f"{root}/_completed").select("run_id")
    reports = spark.read.parquet(f"{root}/reports")
    return reports.join(done, "run_id", "left_semi").select("run_id", *DAILY_METRIC_COLUMNS)


def scheduled_runs(requests: DataFrame) -> DataFrame:
    """``(day, run_at)``: the earliest scheduled run for exactly that day; one row per calendar day."""
    return (
        requests.filter((F.col("trigger") == "schedule") & (F.col("start_day") == F.col("end_day")))
        .groupBy(F.col("start_day").alias("day"))
        .agg(F.min("requested_at").alias("run_at"))
    )


def restate_late_days(logs: DataFrame, requests: DataFrame) -> DataFrame:
    """Reported days whose inputs (the day and the day before) gained rows after the scheduled run.

    ``run_at`` is the earliest scheduled run for exactly that day. Each log
    row feeds its own day and the next. The scheduled-run table has one row
    per calendar day, so Spark will normally find it small enough to broadcast.
    """
    runs = scheduled_runs(requests)
    fed = logs.filter(F.col("log_time").isNotNull()).select(
        F.explode(F.array(F.to_date("log_time"), F.date_add(F.to_date("log_time"), 1))).alias("day"), "loaded_at"
    )
    late = fed.join(runs, "day", "inner").filter(F.col("loaded_at") > F.col("run_at"))
    return late.groupBy("day", "run_at").agg(F.count(F.lit(1)).alias("late_rows")).filter(F.col("late_rows") > 0)


def _run_report_requests_sql() -> str:
    from agoralog.operators.validation_sql import validated_sql

    return (
        "WITH "
        + validated_sql(period=False, lookback_days=1)
        + """,
runs AS (
  SELECT run_id,
    CASE WHEN start_day IS NULL AND end_day IS NULL THEN CAST(requested_at AS DATE) - 1 ELSE start_day END AS s,
    CASE WHEN start_day IS NULL AND end_day IS NULL THEN CAST(requested_at AS DATE) - 1 ELSE end_day END AS e
  FROM report_requests
  WHERE (start_day IS NULL AND end_day IS NULL) OR (start_day IS NOT NULL AND end_day IS NOT NULL AND start_day <= end_day)
),
rd AS (SELECT run_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM runs),
f AS (
  SELECT CAST(log_time AS DATE) AS day,
    count(*) FILTER (WHERE event_type = 'registration') AS reg,
    count(*) FILTER (WHERE event_type = 'write_message') AS msg,
    count(*) FILTER (WHERE event_type = 'write_message' AND username IS NULL) AS anon,
    count(*) FILTER (WHERE event_type = 'create_topic') AS topics,
    count(*) FILTER (WHERE event_type = 'logout' AND prev_type = 'login') AS sess,
    sum(CASE WHEN event_type = 'logout' AND prev_type = 'login'
             THEN date_diff('microsecond', prev_time, log_time) END) AS sess_us
  FROM v GROUP BY 1
),
regs AS (SELECT DISTINCT user_id, CAST(log_time AS DATE) AS day FROM v WHERE event_type = 'registration'),
act AS (SELECT DISTINCT user_id, CAST(log_time AS DATE) AS day FROM v),
ret AS (
  SELECT a.day, count(*) AS retained FROM act a JOIN regs r ON a.user_id = r.user_id AND r.day = a.day - 1
  GROUP BY 1
),
coh AS (SELECT day, count(*) AS n FROM regs GROUP BY 1)
SELECT d.run_id, d.day,
  CAST(coalesce(f.reg, 0) AS BIGINT) AS new_accounts,
  CASE WHEN coalesce(f.msg, 0) > 0 THEN CAST(f.anon AS DOUBLE) * 100 / f.msg END AS anon_messages_pct,
  CAST(coalesce(f.msg, 0) AS BIGINT) AS total_messages,
  CASE WHEN coalesce(fp.topics, 0) > 0
       THEN CAST(coalesce(f.topics, 0) - fp.topics AS DOUBLE) * 100 / fp.topics END AS topics_growth_pct,
  CASE WHEN coalesce(f.sess, 0) > 0 THEN CAST(f.sess_us // (f.sess * 1000000) AS BIGINT) END
    AS avg_session_duration_sec,
  CASE WHEN coalesce(c.n, 0) > 0 THEN CAST(coalesce(r.retained, 0) AS DOUBLE) * 100 / c.n END
    AS d1_retention_pct
FROM rd d
LEFT JOIN f ON f.day = d.day
LEFT JOIN f fp ON fp.day = d.day - 1
LEFT JOIN ret r ON r.day = d.day
LEFT JOIN coh c ON c.day = d.day - 1"""
    )


# Daily metrics of every valid requested run.
RUN_REPORT_REQUESTS_SQL = _run_report_requests_sql()

# Scheduled days whose inputs gained rows after the run.
RESTATE_LATE_DAYS_SQL = """
WITH runs AS (
  SELECT start_day AS day, min(requested_at) AS run_at FROM report_requests
  WHERE trigger = 'schedule' AND start_day IS NOT NULL AND start_day = end_day GROUP BY 1
)
SELECT r.day, r.run_at, count(*) AS late_rows
FROM runs r JOIN logs l
  ON CAST(l.log_time AS DATE) IN (r.day, r.day - 1) AND l.loaded_at > r.run_at
GROUP BY 1, 2"""
