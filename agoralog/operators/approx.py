"""Approximate reports with bounded memory per task, for dashboards over long periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agoralog.operators.activity import topic_views, whole_log_events
from agoralog.operators.quality import keyed_previous_auth
from agoralog.operators.sequence import sessions_from_context


def approx_daily_active_users(logs: DataFrame, users: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimate of distinct active users, and the exact event count.

    Each task keeps one fixed-size sketch per day, whatever the number of
    users; ``rsd`` is the relative standard deviation of the estimate.
    """
    ctx = whole_log_events(logs, users)
    return ctx.groupBy(F.col("_day").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_active_users"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_session_percentiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per logout day: session count and approximate 50th, 90th and 99th percentile length.

    Greenwald-Khanna summaries bounded by ``accuracy`` (rank error about
    1/accuracy) replace a sort of every session.
    """
    s = sessions_from_context(keyed_previous_auth(logs, lookback_days=1))
    q = F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy)
    out = s.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return out.select(
        "day",
        "sessions",
        F.col("q")[0].cast("double").alias("p50_sec"),
        F.col("q")[1].cast("double").alias("p90_sec"),
        F.col("q")[2].cast("double").alias("p99_sec"),
    )


def approx_top_topics(logs: DataFrame, users: DataFrame, share: float = 0.01) -> DataFrame:
    """Topics with more than ``share`` of all successful views.

    Counts are exact: a partial aggregate per task folds each topic's views
    before the shuffle, so memory grows with distinct topics per task, not
    with views. The total is a scalar subquery over the per-topic counts, so
    no row reaches the driver and nothing is cross-joined.
    """
    counts = topic_views(whole_log_events(logs, users)).groupBy("topic_id").agg(F.count(F.lit(1)).alias("approx_views"))
    threshold = counts.select(F.sum("approx_views").cast("double") * F.lit(float(share))).scalar()
    return counts.filter(F.col("approx_views").cast("double") > threshold)
