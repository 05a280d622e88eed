"""Usage reports over validated events: active users, profiles, topics, cohorts, funnels, load.

Unless a function takes a period, its events are the rows validation keeps
over the whole table with a one-day lookback. Per-account figures are first
reduced to ``(user_id, day)`` rows, so a very active account is split by day
before any per-account aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agoralog.functions.columns import (
    day_spine,
    fraction,
    is_anonymous,
    micros_between,
    percent,
    seconds_between,
    truncated_mean_seconds,
)
from agoralog.operators.integrity import is_json
from agoralog.operators.metrics import day_facts, validated_user_days
from agoralog.operators.quality import keyed_previous_auth, validated_context
from agoralog.operators.sequence import session_flag, sessions_from_context
from agoralog.operators.validation_sql import validated_sql


def whole_log_events(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Validated rows of the whole table, one-day lookback, with context columns."""
    return validated_context(logs, users, lookback_days=1)


def daily_active_users(logs: DataFrame, users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct active users per day, split into registered and anonymous; empty days are 0."""
    facts = day_facts(validated_user_days(logs, users, start, end, lookback_days=1))
    spine = logs.sparkSession.range(1).select(day_spine(start, end).alias("day"))
    m = spine.join(facts.select("day", "active_users", "registered_users"), "day", "left")
    active = F.coalesce(F.col("active_users"), F.lit(0)).cast("long")
    registered = F.coalesce(F.col("registered_users"), F.lit(0)).cast("long")
    return m.select(
        "day",
        active.alias("active_users"),
        registered.alias("registered_users"),
        (active - registered).alias("anonymous_users"),
    ).orderBy("day")


def user_activity_summary(logs: DataFrame, users: DataFrame) -> DataFrame:
    """One profile row per account with events: span, volume, messages, topics and sessions."""
    ctx = whole_log_events(logs, users)
    et = F.col("event_type")
    session = session_flag()
    per_day = ctx.groupBy("user_id", "_day").agg(
        F.min("log_time").alias("first_seen"),
        F.max("log_time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(et == "write_message", F.lit(False))).alias("messages"),
        F.count_if(F.coalesce((et == "create_topic") & (F.col("server_response") == "success"), F.lit(False))).alias(
            "topics_created"
        ),
        F.count_if(session).alias("sessions"),
        F.sum(F.when(session, micros_between(F.col("prev_auth_time"), F.col("log_time")))).alias("session_micros"),
        F.max(~is_anonymous()).alias("is_registered"),
    )
    per_user = per_day.groupBy("user_id").agg(
        F.max("is_registered").alias("is_registered"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("messages").alias("messages"),
        F.sum("topics_created").alias("topics_created"),
        F.sum("sessions").alias("sessions"),
        F.sum("session_micros").alias("session_micros"),
    )
    return per_user.select(
        "user_id",
        "is_registered",
        "first_seen",
        "last_seen",
        F.col("events").cast("long"),
        F.col("active_days").cast("long"),
        F.col("messages").cast("long"),
        F.col("topics_created").cast("long"),
        F.col("sessions").cast("long"),
        F.try_divide(F.col("session_micros").cast("double"), F.col("sessions") * F.lit(1_000_000.0)).alias(
            "avg_session_sec"
        ),
    )


def topic_views(ctx: DataFrame) -> DataFrame:
    """Successful topic views with a lower-cased ``topic_id``."""
    return ctx.filter(
        (F.col("event_type") == "view_topic") & (F.col("server_response") == "success") & F.col("object_id").isNotNull()
    ).withColumn("topic_id", F.lower("object_id"))


def topic_activity(topics: DataFrame, logs: DataFrame, users: DataFrame, messages: DataFrame) -> DataFrame:
    """Per topic: views, messages, distinct authors and latest message time (ids match ignoring case)."""
    views = topic_views(whole_log_events(logs, users)).groupBy("topic_id").agg(F.count(F.lit(1)).alias("views"))
    msgs = (
        messages.filter(F.col("topic_id").isNotNull())
        .groupBy(F.lower("topic_id").alias("topic_id"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("user_id").alias("authors"),
            F.max("created_at").alias("last_message_at"),
        )
    )
    t = topics.select("id", "title", "is_deleted", F.lower("id").alias("topic_id"))
    out = t.join(views, "topic_id", "left").join(msgs, "topic_id", "left")
    return out.select(
        "id", "title", "is_deleted", _zero("views"), _zero("messages"), _zero("authors"), "last_message_at"
    )


def _zero(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def top_topics_daily(logs: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed topics of each day, ranked by views then id."""
    views = topic_views(whole_log_events(logs, users))
    per_day = views.groupBy(F.col("_day").alias("day"), "topic_id").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("topic_id").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("long"), "topic_id", F.col("views").cast("long"))


def retention_curve(logs: DataFrame, users: DataFrame, offsets=(1, 7, 30)) -> DataFrame:
    """Share of each registration cohort active 1, 7 and 30 days after registering.

    Cohort members are expanded to one row per offset and semi-joined to the
    ``(user_id, day)`` activity table on both columns, so no join key is hot.
    An offset past the input's latest event day gives NULL.
    """
    ctx = whole_log_events(logs, users)
    active = ctx.select("user_id", F.col("_day").alias("day")).distinct()
    cohort = ctx.filter(F.col("event_type") == "registration").select("user_id", F.col("_day").alias("cohort_day")).distinct()
    sizes = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    targets = cohort.select(
        "user_id", "cohort_day", F.explode(F.array(*[F.lit(k) for k in offsets])).alias("k")
    ).withColumn("day", F.date_add("cohort_day", F.col("k")))
    hits = (
        targets.join(active, ["user_id", "day"], "left_semi")
        .groupBy("cohort_day")
        .pivot("k", list(offsets))
        .agg(F.count(F.lit(1)))
    )
    last_day = active.select(F.max("day")).scalar()
    out = sizes.join(hits, "cohort_day", "left")
    cols = ["cohort_day", F.col("cohort_size").cast("long")]
    for k in offsets:
        known = F.date_add("cohort_day", k) <= last_day
        retained = F.when(known, F.coalesce(F.col(str(k)), F.lit(0)).cast("long"))
        cols += [retained.alias(f"retained_d{k}"), F.when(known, percent(retained, F.col("cohort_size"))).alias(f"d{k}_pct")]
    return out.select(*cols)


def registration_funnel(logs: DataFrame, users: DataFrame, within_days: int = 7) -> DataFrame:
    """Per first-visit day: new visitors and how many registered successfully within a week."""
    ctx = whole_log_events(logs, users)
    reg_ok = (F.col("event_type") == "registration") & (F.col("server_response") == "success")
    per_day = ctx.groupBy("user_id", "_day").agg(F.max(F.coalesce(reg_ok, F.lit(False))).alias("reg"))
    per_user = per_day.groupBy("user_id").agg(
        F.min("_day").alias("first_day"), F.min(F.when(F.col("reg"), F.col("_day"))).alias("reg_day")
    )
    converted = F.coalesce(F.col("reg_day") <= F.date_add("first_day", within_days), F.lit(False))
    out = per_user.groupBy("first_day").agg(
        F.count(F.lit(1)).alias("new_visitors"), F.count_if(converted).alias("registered_7d")
    )
    return out.select(
        "first_day",
        F.col("new_visitors").cast("long"),
        F.col("registered_7d").cast("long"),
        percent(F.col("registered_7d"), F.col("new_visitors")).alias("conversion_pct"),
    )


def hour_of(col: str = "log_time"):
    """Timestamp truncated to the hour, kept zone-less."""
    return F.date_trunc("hour", F.col(col)).cast("timestamp_ntz")


def hourly_event_counts(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Events and distinct users per hour and event type."""
    ctx = whole_log_events(logs, users)
    return ctx.groupBy(hour_of().alias("hour"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def error_rate_by_type(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Daily error share per event type."""
    ctx = whole_log_events(logs, users)
    out = ctx.groupBy(F.col("_day").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("server_response") == "error").alias("errors"),
    )
    return out.select("day", "event_type", "events", "errors", fraction(F.col("errors"), F.col("events")).alias("error_rate"))


def error_reasons(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Failed events per day, event type, and the code and reason in their response details.

    Both are read from the details as JSON, numbers as their digits. They are
    NULL where the details are not a JSON object or lack the field. Users are
    counted from one row for each account and group.
    """
    errors = whole_log_events(logs, users).filter(F.col("server_response") == "error")
    details = F.when(is_json("response_details"), F.try_parse_json("response_details"))
    by = ["day", "event_type", "code", "reason"]
    named = errors.withColumn("_details", details).select(
        "user_id",
        F.col("_day").alias("day"),
        "event_type",
        *[F.try_variant_get("_details", f"$.{field}", "string").alias(field) for field in ("code", "reason")],
    )
    per_user = named.groupBy(*by, "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy(*by).agg(F.sum("n").alias("errors"), F.count(F.lit(1)).alias("users"))


def deleted_topic_activity(logs: DataFrame, users: DataFrame, messages: DataFrame) -> DataFrame:
    """Topics that received messages after their first successful deletion."""
    ctx = whole_log_events(logs, users)
    deleted = (
        ctx.filter(
            (F.col("event_type") == "delete_topic")
            & (F.col("server_response") == "success")
            & F.col("object_id").isNotNull()
        )
        .groupBy(F.lower("object_id").alias("topic_id"))
        .agg(F.min("log_time").alias("deleted_at"))
    )
    msgs = messages.filter(F.col("topic_id").isNotNull()).select(F.lower("topic_id").alias("topic_id"), "created_at")
    after = msgs.join(deleted, "topic_id", "inner").filter(F.col("created_at") > F.col("deleted_at"))
    return after.groupBy("topic_id", "deleted_at").agg(F.count(F.lit(1)).alias("messages_after"))


def peak_concurrent_sessions(logs: DataFrame, lookback_days: int = 1) -> DataFrame:
    """Largest number of sessions open at one instant of each day, and when it first occurred.

    A session is open on ``[login_time, logout_time)``. It becomes a step up at
    its login, a step down at its logout, and an empty step at each midnight in
    between, so that every day it touches is looked at. Steps are summed per
    instant before they move on. The running sum has two levels: within each
    minute, and over the minutes' totals, whose number the calendar bounds.
    """
    ctx = keyed_previous_auth(logs, lookback_days=lookback_days)
    sessions = sessions_from_context(ctx).select("login_time", "logout_time")

    def step(time: Column, change: int) -> Column:
        return F.struct(time.alias("t"), F.lit(change).alias("change"))

    login, logout = F.col("login_time"), F.col("logout_time")
    days = F.sequence(F.to_date(login), F.to_date(logout))
    midnights = F.filter(F.transform(days, lambda d: d.cast("timestamp_ntz")), lambda m: (m > login) & (m < logout))
    steps = F.concat(F.array(step(login, 1), step(logout, -1)), F.transform(midnights, lambda m: step(m, 0)))
    instants = sessions.select(F.inline(steps)).groupBy("t").agg(F.sum("change").alias("change"))
    instants = instants.withColumn("minute", F.date_trunc("minute", F.col("t")))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy("minute").agg(F.sum("change").alias("total"))
    minutes = minutes.select("minute", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("minute").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.withColumn("within", F.sum("change").over(within)).join(minutes, "minute")
    running = running.select(F.to_date("t").alias("day"), "t", (F.col("carried") + F.col("within")).alias("open"))
    earliest = -F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("t"))
    best = running.groupBy("day").agg(F.max(F.struct("open", earliest.alias("earliest"), "t")).alias("best"))
    return best.filter("best.open > 0").select(
        "day", F.col("best.open").cast("long").alias("peak_sessions"), F.col("best.t").alias("peak_at")
    )


def _period_rollup(logs: DataFrame, users: DataFrame, period: Column, name: str) -> DataFrame:
    """Active users, new accounts, messages, anonymous share and session length per ``period``."""
    ctx = whole_log_events(logs, users).withColumn(name, period)
    et = F.col("event_type")
    session = session_flag()
    per_user = ctx.groupBy(name, "user_id").agg(
        F.count_if(et == "registration").alias("registrations"),
        F.count_if(et == "write_message").alias("messages"),
        F.count_if((et == "write_message") & is_anonymous()).alias("anon_messages"),
        F.count_if(session).alias("sessions"),
        F.sum(F.when(session, micros_between(F.col("prev_auth_time"), F.col("log_time")))).alias("session_micros"),
    )
    m = per_user.groupBy(name).agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("registrations").alias("new_accounts"),
        F.sum("messages").alias("total_messages"),
        F.sum("anon_messages").alias("anon_messages"),
        F.sum("sessions").alias("sessions"),
        F.sum("session_micros").alias("session_micros"),
    )
    return m.select(
        name,
        F.col("active_users").cast("long"),
        F.col("new_accounts").cast("long"),
        F.col("total_messages").cast("long"),
        percent(F.col("anon_messages"), F.col("total_messages")).alias("anon_messages_pct"),
        truncated_mean_seconds(F.col("session_micros"), F.col("sessions")).alias("avg_session_duration_sec"),
    )


def monthly_metrics_rollup(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Per calendar month: active users, new accounts, messages, anonymous share, session length."""
    return _period_rollup(logs, users, F.date_format("log_time", "yyyy-MM"), "month")


def weekly_metrics_rollup(logs: DataFrame, users: DataFrame) -> DataFrame:
    """The monthly summary per ISO week, named by its Monday, for trend views between days and months."""
    day = F.to_date("log_time")
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    return _period_rollup(logs, users, monday, "week")


# Session-length bands: (upper bound in seconds, label); the last band is open.
SESSION_BANDS = (
    (60, "under_1m"),
    (300, "1m_to_5m"),
    (1800, "5m_to_30m"),
    (7200, "30m_to_2h"),
    (None, "2h_and_over"),
)


def session_length_bands(logs: DataFrame, users: DataFrame, bands=SESSION_BANDS) -> DataFrame:
    """Sessions ending on each day, counted per length band, with each band's share of the day.

    Sessions are those of the daily report (validated rows, one-day
    lookback), so the bands break down the mean session length it
    publishes. The share is taken over a per-day table of at most one row
    per band, so the window is bounded by the calendar.
    """
    ctx = whole_log_events(logs, users)
    micros = micros_between(F.col("prev_auth_time"), F.col("log_time"))
    band = None
    for upper, label in bands:
        if upper is None:
            band = F.lit(label) if band is None else band.otherwise(F.lit(label))
        else:
            cond = micros < F.lit(upper * 1_000_000)
            band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    counts = (
        ctx.filter(session_flag())
        .groupBy(F.col("_day").alias("day"), band.alias("band"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    per_day = Window.partitionBy("day")
    return counts.select(
        "day",
        "band",
        F.col("sessions").cast("long"),
        percent(F.col("sessions"), F.sum("sessions").over(per_day)).alias("share_pct"),
    )


def topic_lifecycle(topics: DataFrame, logs: DataFrame, users: DataFrame, messages: DataFrame) -> DataFrame:
    """Per topic: creation, first and last message, first successful deletion, and the gaps between.

    Messages and deletions are each reduced to one row per topic before
    joining the topic table, so a topic with a great many messages is
    combined map-side and every join is one-to-one. Ids match ignoring case.
    """
    deleted = (
        whole_log_events(logs, users)
        .filter(
            (F.col("event_type") == "delete_topic")
            & (F.col("server_response") == "success")
            & F.col("object_id").isNotNull()
        )
        .groupBy(F.lower("object_id").alias("topic_id"))
        .agg(F.min("log_time").alias("deleted_at"))
    )
    msgs = (
        messages.filter(F.col("topic_id").isNotNull())
        .groupBy(F.lower("topic_id").alias("topic_id"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("created_at").alias("first_message_at"),
            F.max("created_at").alias("last_message_at"),
        )
    )
    t = topics.select("id", "created_at", F.lower("id").alias("topic_id"))
    out = t.join(msgs, "topic_id", "left").join(deleted, "topic_id", "left")
    return out.select(
        "id",
        "created_at",
        _zero("messages"),
        "first_message_at",
        "last_message_at",
        "deleted_at",
        seconds_between(F.col("created_at"), F.col("first_message_at")).alias("seconds_to_first_message"),
        seconds_between(F.col("first_message_at"), F.col("last_message_at")).alias("message_span_sec"),
    )


def _whole_l1() -> str:
    return "WITH " + validated_sql(period=False, lookback_days=1)


# Active users per day of the observed period, registered and anonymous.
DAILY_ACTIVE_USERS_SQL = (
    "WITH "
    + validated_sql(True, 1)
    + """,
days AS (
  SELECT CAST(unnest(generate_series(start_day, end_day, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
),
a AS (SELECT DISTINCT CAST(log_time AS DATE) AS day, user_id, username IS NOT NULL AS reg FROM v)
SELECT d.day, count(a.user_id) AS active_users, count(a.user_id) FILTER (WHERE a.reg) AS registered_users,
       count(a.user_id) FILTER (WHERE NOT a.reg) AS anonymous_users
FROM days d LEFT JOIN a ON a.day = d.day GROUP BY d.day"""
)

# One profile row per account with validated events.
USER_ACTIVITY_SUMMARY_SQL = (
    _whole_l1()
    + """
SELECT user_id, bool_or(username IS NOT NULL) AS is_registered, min(log_time) AS first_seen,
  max(log_time) AS last_seen, count(*) AS events, count(DISTINCT CAST(log_time AS DATE)) AS active_days,
  count(*) FILTER (WHERE event_type = 'write_message') AS messages,
  count(*) FILTER (WHERE event_type = 'create_topic' AND server_response = 'success') AS topics_created,
  count(*) FILTER (WHERE event_type = 'logout' AND prev_type = 'login') AS sessions,
  avg(CASE WHEN event_type = 'logout' AND prev_type = 'login'
           THEN date_diff('microsecond', prev_time, log_time) / 1000000.0 END) AS avg_session_sec
FROM v GROUP BY user_id"""
)

# Views, messages, authors and latest message per topic.
TOPIC_ACTIVITY_SQL = (
    _whole_l1()
    + """,
vw AS (
  SELECT lower(object_id) AS topic_id, count(*) AS views FROM v
  WHERE event_type = 'view_topic' AND server_response = 'success' AND object_id IS NOT NULL GROUP BY 1
),
m AS (
  SELECT lower(topic_id) AS topic_id, count(*) AS messages, count(DISTINCT user_id) AS authors,
         max(created_at) AS last_message_at
  FROM messages WHERE topic_id IS NOT NULL GROUP BY 1
)
SELECT t.id, t.title, t.is_deleted, coalesce(vw.views, 0) AS views, coalesce(m.messages, 0) AS messages,
       coalesce(m.authors, 0) AS authors, m.last_message_at
FROM topics t LEFT JOIN vw ON vw.topic_id = lower(t.id) LEFT JOIN m ON m.topic_id = lower(t.id)"""
)

# The ten most viewed topics of each day.
TOP_TOPICS_DAILY_SQL = (
    _whole_l1()
    + """,
c AS (
  SELECT CAST(log_time AS DATE) AS day, lower(object_id) AS topic_id, count(*) AS views FROM v
  WHERE event_type = 'view_topic' AND server_response = 'success' AND object_id IS NOT NULL GROUP BY 1, 2
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY views DESC, topic_id) AS rank, topic_id, views
FROM c QUALIFY rank <= 10"""
)

# Day-1, day-7 and day-30 retention of each registration cohort.
RETENTION_CURVE_SQL = (
    _whole_l1()
    + """,
a AS (SELECT DISTINCT user_id, CAST(log_time AS DATE) AS day FROM v),
c AS (SELECT DISTINCT user_id, CAST(log_time AS DATE) AS cohort_day FROM v WHERE event_type = 'registration'),
last AS (SELECT max(day) AS last_day FROM a),
r AS (
  SELECT c.cohort_day, count(*) AS cohort_size,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a WHERE a.user_id = c.user_id AND a.day = c.cohort_day + 1)) AS r1,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a WHERE a.user_id = c.user_id AND a.day = c.cohort_day + 7)) AS r7,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a WHERE a.user_id = c.user_id AND a.day = c.cohort_day + 30)) AS r30
  FROM c GROUP BY c.cohort_day
)
SELECT r.cohort_day, r.cohort_size,
  CASE WHEN r.cohort_day + 1 <= l.last_day THEN r.r1 END AS retained_d1,
  CASE WHEN r.cohort_day + 1 <= l.last_day THEN CAST(r.r1 AS DOUBLE) * 100 / r.cohort_size END AS d1_pct,
  CASE WHEN r.cohort_day + 7 <= l.last_day THEN r.r7 END AS retained_d7,
  CASE WHEN r.cohort_day + 7 <= l.last_day THEN CAST(r.r7 AS DOUBLE) * 100 / r.cohort_size END AS d7_pct,
  CASE WHEN r.cohort_day + 30 <= l.last_day THEN r.r30 END AS retained_d30,
  CASE WHEN r.cohort_day + 30 <= l.last_day THEN CAST(r.r30 AS DOUBLE) * 100 / r.cohort_size END AS d30_pct
FROM r, last l"""
)

# New visitors per first day and how many registered within a week.
REGISTRATION_FUNNEL_SQL = (
    _whole_l1()
    + """,
f AS (SELECT user_id, min(CAST(log_time AS DATE)) AS first_day FROM v GROUP BY 1),
g AS (
  SELECT f.first_day, f.user_id,
    EXISTS (SELECT 1 FROM v WHERE v.user_id = f.user_id AND v.event_type = 'registration'
            AND v.server_response = 'success'
            AND CAST(v.log_time AS DATE) BETWEEN f.first_day AND f.first_day + 7) AS converted
  FROM f
)
SELECT first_day, count(*) AS new_visitors, count(*) FILTER (WHERE converted) AS registered_7d,
       CAST(count(*) FILTER (WHERE converted) AS DOUBLE) * 100 / count(*) AS conversion_pct
FROM g GROUP BY first_day"""
)

# Events and distinct users per hour and event type.
HOURLY_EVENT_COUNTS_SQL = (
    _whole_l1()
    + """
SELECT date_trunc('hour', log_time) AS hour, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM v GROUP BY 1, 2"""
)

# Daily error share per event type.
ERROR_RATE_BY_TYPE_SQL = (
    _whole_l1()
    + """
SELECT CAST(log_time AS DATE) AS day, event_type, count(*) AS events,
  count(*) FILTER (WHERE server_response = 'error') AS errors,
  CAST(count(*) FILTER (WHERE server_response = 'error') AS DOUBLE) / count(*) AS error_rate
FROM v GROUP BY 1, 2"""
)

# Topics with messages written after their first successful deletion.
DELETED_TOPIC_ACTIVITY_SQL = (
    _whole_l1()
    + """,
d AS (
  SELECT lower(object_id) AS topic_id, min(log_time) AS deleted_at FROM v
  WHERE event_type = 'delete_topic' AND server_response = 'success' AND object_id IS NOT NULL GROUP BY 1
)
SELECT d.topic_id, d.deleted_at, count(*) AS messages_after
FROM d JOIN messages m ON lower(m.topic_id) = d.topic_id AND m.created_at > d.deleted_at
GROUP BY 1, 2"""
)

# Peak number of simultaneously open sessions per day, by brute force over candidate instants.
PEAK_CONCURRENT_SESSIONS_SQL = (
    "WITH "
    + validated_sql(False, 1)
    + """,
s AS (SELECT prev_time AS login_time, log_time AS logout_time FROM pk
      WHERE event_type = 'logout' AND prev_type = 'login'),
cand AS (
  SELECT DISTINCT login_time AS t FROM s
  UNION
  SELECT DISTINCT CAST(CAST(logout_time AS DATE) AS TIMESTAMP) FROM s
  WHERE CAST(logout_time AS DATE) > CAST(login_time AS DATE)
    AND logout_time > CAST(CAST(logout_time AS DATE) AS TIMESTAMP)
),
o AS (
  SELECT CAST(c.t AS DATE) AS day, c.t, count(*) AS open
  FROM cand c JOIN s ON s.login_time <= c.t AND c.t < s.logout_time GROUP BY 1, 2
)
SELECT day, max(open) AS peak_sessions, arg_min(t, struct_pack(neg := -open, t := t)) AS peak_at
FROM o GROUP BY day"""
)

# Monthly summary of the validated log.
MONTHLY_METRICS_ROLLUP_SQL = (
    _whole_l1()
    + """
SELECT strftime(log_time, '%Y-%m') AS month, count(DISTINCT user_id) AS active_users,
  count(*) FILTER (WHERE event_type = 'registration') AS new_accounts,
  count(*) FILTER (WHERE event_type = 'write_message') AS total_messages,
  CASE WHEN count(*) FILTER (WHERE event_type = 'write_message') > 0
       THEN CAST(count(*) FILTER (WHERE event_type = 'write_message' AND username IS NULL) AS DOUBLE) * 100
            / count(*) FILTER (WHERE event_type = 'write_message') END AS anon_messages_pct,
  CAST(sum(CASE WHEN event_type = 'logout' AND prev_type = 'login'
                THEN date_diff('microsecond', prev_time, log_time) END)
       // (count(*) FILTER (WHERE event_type = 'logout' AND prev_type = 'login') * 1000000) AS BIGINT)
    AS avg_session_duration_sec
FROM v GROUP BY 1"""
)

# Weekly summary of the validated log, weeks named by their Monday.
WEEKLY_METRICS_ROLLUP_SQL = (
    _whole_l1()
    + """
SELECT CAST(date_trunc('week', log_time) AS DATE) AS week, count(DISTINCT user_id) AS active_users,
  count(*) FILTER (WHERE event_type = 'registration') AS new_accounts,
  count(*) FILTER (WHERE event_type = 'write_message') AS total_messages,
  CASE WHEN count(*) FILTER (WHERE event_type = 'write_message') > 0
       THEN CAST(count(*) FILTER (WHERE event_type = 'write_message' AND username IS NULL) AS DOUBLE) * 100
            / count(*) FILTER (WHERE event_type = 'write_message') END AS anon_messages_pct,
  CAST(sum(CASE WHEN event_type = 'logout' AND prev_type = 'login'
                THEN date_diff('microsecond', prev_time, log_time) END)
       // (count(*) FILTER (WHERE event_type = 'logout' AND prev_type = 'login') * 1000000) AS BIGINT)
    AS avg_session_duration_sec
FROM v GROUP BY 1"""
)

_BAND_CASES = "\n".join(
    f"    WHEN us < {upper * 1_000_000} THEN '{label}'" for upper, label in SESSION_BANDS if upper is not None
)

# Sessions per day and length band, with the band's share of the day's sessions.
SESSION_LENGTH_BANDS_SQL = (
    _whole_l1()
    + f""",
s AS (
  SELECT CAST(log_time AS DATE) AS day, date_diff('microsecond', prev_time, log_time) AS us
  FROM v WHERE event_type = 'logout' AND prev_type = 'login'
),
b AS (
  SELECT day, CASE
{_BAND_CASES}
    ELSE '{SESSION_BANDS[-1][1]}' END AS band
  FROM s
)
SELECT day, band, count(*) AS sessions,
  CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER (PARTITION BY day) AS share_pct
FROM b GROUP BY day, band"""
)

# Creation, first and last message, first successful deletion and the gaps, per topic.
TOPIC_LIFECYCLE_SQL = (
    _whole_l1()
    + """,
d AS (
  SELECT lower(object_id) AS topic_id, min(log_time) AS deleted_at FROM v
  WHERE event_type = 'delete_topic' AND server_response = 'success' AND object_id IS NOT NULL GROUP BY 1
),
m AS (
  SELECT lower(topic_id) AS topic_id, count(*) AS messages, min(created_at) AS first_message_at,
         max(created_at) AS last_message_at
  FROM messages WHERE topic_id IS NOT NULL GROUP BY 1
)
SELECT t.id, t.created_at, coalesce(m.messages, 0) AS messages, m.first_message_at, m.last_message_at,
  d.deleted_at,
  date_diff('microsecond', t.created_at, m.first_message_at) / 1000000.0 AS seconds_to_first_message,
  date_diff('microsecond', m.first_message_at, m.last_message_at) / 1000000.0 AS message_span_sec
FROM topics t LEFT JOIN m ON m.topic_id = lower(t.id) LEFT JOIN d ON d.topic_id = lower(t.id)"""
)

# Failed events by the code and reason in their details.
ERROR_REASONS_SQL = (
    "WITH "
    + validated_sql(period=False, lookback_days=1)
    + """,
d AS (SELECT *, CASE WHEN json_valid(response_details) THEN response_details END AS details FROM v WHERE server_response = 'error')
SELECT CAST(log_time AS DATE) AS day, event_type, json_extract_string(details, '$.code') AS code,
  json_extract_string(details, '$.reason') AS reason, count(*) AS errors, count(DISTINCT user_id) AS users
FROM d GROUP BY ALL"""
)
