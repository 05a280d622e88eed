"""Accounts over time: visits, the effect of registering, and weekly growth.

All functions take validated events (:func:`agoralog.operators.activity.whole_log_events`)
with their account-hour buckets. Events are reduced within these buckets first,
so no task holds the history of a busy account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agoralog.functions.columns import is_anonymous, micros_between, seconds_between
from agoralog.operators.sequence import BUCKET
from agoralog.operators.validation_sql import validated_sql


def _starts(previous_end: str, start: str, idle_minutes: float):
    """1 where more than ``idle_minutes`` passed since the previous event, or there is none."""
    gap = micros_between(F.col(previous_end), F.col(start))
    return F.when(gap <= F.lit(int(idle_minutes * 60_000_000)), 0).otherwise(1)


def _in_stretches(events: DataFrame, idle_minutes: float) -> DataFrame:
    """Events with the number of their stretch without a pause within the hour (``_stretch``)."""
    in_hour = Window.partitionBy("_bucket", *BUCKET).orderBy("log_time")
    return events.withColumn("_last", F.lag("log_time").over(in_hour)).withColumn(
        "_stretch", F.sum(_starts("_last", "log_time", idle_minutes)).over(in_hour)
    )


def visits(events: DataFrame, idle_minutes: float = 30) -> DataFrame:
    """Each account's events grouped into visits that more than ``idle_minutes`` without an event separate.

    An hour's events are cut into stretches first. The stretches, at most
    two for every hour at half an hour's idle time, are then joined across hours
    and days.
    """
    stretches = (
        _in_stretches(events, idle_minutes)
        .groupBy("_bucket", *BUCKET, "_stretch")
        .agg(
            F.min("log_time").alias("start"),
            F.max("log_time").alias("end"),
            F.count(F.lit(1)).alias("events"),
            F.min_by("event_type", "log_time").alias("entry"),
            F.max_by("event_type", "log_time").alias("exit"),
            F.max(~is_anonymous()).alias("is_registered"),
        )
    )
    by_user = Window.partitionBy("user_id").orderBy("start")
    return (
        stretches.withColumn("_last", F.lag("end").over(by_user))
        .withColumn("_visit", F.sum(_starts("_last", "start", idle_minutes)).over(by_user))
        .groupBy("user_id", "_visit")
        .agg(
            F.min("start").alias("visit_start"),
            F.max("end").alias("visit_end"),
            F.sum("events").alias("events"),
            F.min_by("entry", "start").alias("entry_event"),
            F.max_by("exit", "start").alias("exit_event"),
            F.max("is_registered").alias("is_registered"),
        )
        .select(
            "user_id",
            "visit_start",
            "visit_end",
            seconds_between(F.col("visit_start"), F.col("visit_end")).alias("duration_sec"),
            "events",
            "entry_event",
            "exit_event",
            "is_registered",
        )
    )


def next_topics(events: DataFrame, topics: DataFrame, k: int = 5, idle_minutes: float = 30) -> DataFrame:
    """``(topic_id, rank, next_topic_id, readers)``: the ``k`` topics most accounts open next in the same visit.

    Other events may lie between the two views. Topics marked as deleted are left
    out, and topic ids match in any letter case. Steps within an hour come from
    its events. Steps across hours come from the first and last view of each
    stretch of events, so no task orders a busy account's whole history.
    """
    hour = ["_bucket", *BUCKET, "_stretch"]
    earlier = Window.partitionBy(*hour).orderBy("log_time").rowsBetween(Window.unboundedPreceding, -1)
    viewed = (F.col("event_type") == "view_topic") & (F.col("server_response") == "success")
    marked = (
        _in_stretches(events.withColumn("_view", F.when(viewed, F.lower("object_id"))), idle_minutes)
        .withColumn("topic_id", F.last("_view", ignorenulls=True).over(earlier))
        .withColumnRenamed("_view", "next_topic_id")
    )
    view_time = F.when(F.col("next_topic_id").isNotNull(), F.col("log_time"))
    stretches = marked.groupBy(*hour).agg(
        F.min("log_time").alias("start"),
        F.max("log_time").alias("end"),
        F.min_by("next_topic_id", view_time).alias("next_topic_id"),
        F.max_by("next_topic_id", view_time).alias("_final"),
    )
    by_user = Window.partitionBy("user_id").orderBy("start")
    in_visit = Window.partitionBy("user_id", "_visit").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    across = (
        stretches.withColumn("_last", F.lag("end").over(by_user))
        .withColumn("_visit", F.sum(_starts("_last", "start", idle_minutes)).over(by_user))
        .withColumn("topic_id", F.last("_final", ignorenulls=True).over(in_visit))
    )
    step = ["user_id", "topic_id", "next_topic_id"]
    steps = marked.select(*step).unionByName(across.select(*step)).filter(F.col("topic_id") != F.col("next_topic_id"))
    readers = steps.distinct().groupBy("topic_id", "next_topic_id").agg(F.count(F.lit(1)).alias("readers"))
    deleted = topics.filter("is_deleted").select(F.lower("id").alias("topic_id")).distinct()
    open_ = readers.join(deleted, "topic_id", "left_anti").join(
        deleted.withColumnRenamed("topic_id", "next_topic_id"), "next_topic_id", "left_anti"
    )
    ranked = Window.partitionBy("topic_id").orderBy(F.desc("readers"), "next_topic_id")
    ranks = open_.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
    return ranks.select("topic_id", F.col("rank").cast("long"), "next_topic_id", "readers")


def registration_effect(events: DataFrame) -> DataFrame:
    """Per account with a successful registration: its events and messages before and after the first one.

    The log is read once. Every hour counts its events up to its own first
    registration, and the account's first registration then tells which hours
    lie before it.
    """
    in_hour = Window.partitionBy("_bucket", *BUCKET).orderBy("log_time")
    message = (F.col("event_type") == "write_message").cast("long")
    registered = (F.col("event_type") == "registration") & (F.col("server_response") == "success")
    here = F.struct(F.col("log_time").alias("at"), F.col("_events").alias("events"), F.col("_messages").alias("messages"))
    hours = (
        events.withColumn("_events", F.row_number().over(in_hour) - 1)
        .withColumn("_messages", F.sum(message).over(in_hour))
        .groupBy("_bucket", *BUCKET)
        .agg(
            F.min("log_time").alias("first"),
            F.max("log_time").alias("last"),
            F.count(F.lit(1)).alias("events"),
            F.sum(message).alias("messages"),
            F.min(F.when(registered, here)).alias("here"),
        )
    )
    whole = Window.partitionBy("user_id")
    marked = hours.withColumn("registered", F.min("here").over(whole)).filter(F.col("registered").isNotNull())
    earlier = F.col("last") < F.col("registered.at")
    counts = marked.groupBy("user_id", "registered").agg(
        F.min("first").alias("first"),
        *[F.sum(c).alias(c) for c in ("events", "messages")],
        *[F.sum(F.when(earlier, F.col(c)).otherwise(0)).alias(f"{c}_earlier") for c in ("events", "messages")],
    )
    before = {c: F.col(f"{c}_earlier") + F.col(f"registered.{c}") for c in ("events", "messages")}
    return counts.select(
        "user_id",
        F.col("registered.at").alias("registered_at"),
        before["events"].alias("events_before"),
        (F.col("events") - before["events"] - 1).alias("events_after"),
        before["messages"].alias("messages_before"),
        (F.col("messages") - before["messages"]).alias("messages_after"),
        seconds_between(F.col("first"), F.col("registered.at")).alias("sec_to_register"),
    )


def growth_accounting(events: DataFrame) -> DataFrame:
    """Per week, named by its Monday: active accounts by where they came from, and those lost since the week before."""
    weeks = events.select("user_id", F.trunc("_day", "week").alias("week")).distinct()
    before = F.lag("week").over(Window.partitionBy("user_id").orderBy("week"))
    last_week = F.date_sub("week", 7)
    states = weeks.withColumn("before", before).groupBy("week").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(F.coalesce(F.col("before") == last_week, F.lit(False))).alias("retained_users"),
    )
    # One row for each week of the calendar.
    calendar = Window.partitionBy(F.lit(0)).orderBy("week")
    active_before = F.when(F.lag("week").over(calendar) == last_week, F.lag("active_users").over(calendar)).otherwise(0)
    return states.select(
        "week",
        "active_users",
        "new_users",
        "retained_users",
        (F.col("active_users") - F.col("new_users") - F.col("retained_users")).alias("returned_users"),
        (active_before - F.col("retained_users")).alias("lost_users"),
    )


_EVENTS = "WITH " + validated_sql(period=False, lookback_days=1)

_NUMBERED_VISITS = (
    _EVENTS
    + """,
g AS (SELECT *, coalesce(log_time - lag(log_time) OVER w > INTERVAL 30 MINUTE, TRUE) AS opens FROM v
      WINDOW w AS (PARTITION BY user_id ORDER BY log_time)),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY log_time) AS visit FROM g)"""
)

# Visits of the whole log, split after more than half an hour without an event.
VISITS_SQL = (
    _NUMBERED_VISITS
    + """
SELECT user_id, min(log_time) AS visit_start, max(log_time) AS visit_end,
  date_diff('microsecond', min(log_time), max(log_time)) / 1000000.0 AS duration_sec, count(*) AS events,
  arg_min(event_type, log_time) AS entry_event, arg_max(event_type, log_time) AS exit_event,
  bool_or(username IS NOT NULL) AS is_registered
FROM n GROUP BY user_id, visit"""
)

# The five topics most accounts open next in the same visit.
NEXT_TOPICS_SQL = (
    _NUMBERED_VISITS
    + """,
d AS (SELECT lower(id) AS id FROM topics WHERE is_deleted AND id IS NOT NULL),
s AS (SELECT user_id, lower(object_id) AS topic_id,
        lead(lower(object_id)) OVER (PARTITION BY user_id, visit ORDER BY log_time) AS next_topic_id
      FROM n WHERE event_type = 'view_topic' AND server_response = 'success' AND object_id IS NOT NULL),
c AS (SELECT topic_id, next_topic_id, count(DISTINCT user_id) AS readers FROM s
      WHERE topic_id <> next_topic_id AND topic_id NOT IN (FROM d) AND next_topic_id NOT IN (FROM d) GROUP BY ALL)
SELECT topic_id, row_number() OVER (PARTITION BY topic_id ORDER BY readers DESC, next_topic_id) AS rank, next_topic_id, readers
FROM c QUALIFY rank <= 5"""
)

# Events before and after each account's first successful registration.
REGISTRATION_EFFECT_SQL = (
    _EVENTS
    + """,
r AS (SELECT user_id, min(log_time) AS registered_at FROM v
      WHERE event_type = 'registration' AND server_response = 'success' GROUP BY 1)
SELECT user_id, registered_at, count(*) FILTER (log_time < registered_at) AS events_before,
  count(*) FILTER (log_time > registered_at) AS events_after,
  count(*) FILTER (log_time < registered_at AND event_type = 'write_message') AS messages_before,
  count(*) FILTER (log_time > registered_at AND event_type = 'write_message') AS messages_after,
  date_diff('microsecond', min(log_time), registered_at) / 1000000.0 AS sec_to_register
FROM v JOIN r USING (user_id) GROUP BY user_id, registered_at"""
)

# Weekly active accounts by their state in earlier weeks.
GROWTH_ACCOUNTING_SQL = (
    _EVENTS
    + """,
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', log_time) AS DATE) AS week FROM v),
s AS (SELECT a.*, EXISTS (FROM a b WHERE b.user_id = a.user_id AND b.week < a.week) AS known,
        EXISTS (FROM a b WHERE b.user_id = a.user_id AND b.week = a.week - 7) AS kept FROM a)
SELECT week, count(*) AS active_users, count(*) FILTER (NOT known) AS new_users, count(*) FILTER (kept) AS retained_users,
  count(*) FILTER (known AND NOT kept) AS returned_users,
  (SELECT count(*) FROM a b WHERE b.week = s.week - 7
     AND NOT EXISTS (FROM a c WHERE c.user_id = b.user_id AND c.week = s.week)) AS lost_users
FROM s GROUP BY week"""
)
