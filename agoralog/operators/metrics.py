"""Daily health metrics of the forum and the figures derived from them.

Plan shape: validated rows (one shuffle by account bucket) are reduced to one
row per ``(user_id, day)`` with all per-day counts (a partial aggregate, so
only one row per account-day and task crosses the network), then to one row
per day. The day table is tiny, so assembling a day spine and the previous
day's values on it costs nothing at any scale.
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
    truncated_mean_seconds,
)
from agoralog.operators.quality import keyed_previous_auth, repeated_logout, validated_context
from agoralog.operators.validation_sql import validated_sql
from agoralog.operators.sequence import auth_gap_micros, session_flag

DAILY_METRIC_COLUMNS = (
    "day",
    "new_accounts",
    "anon_messages_pct",
    "total_messages",
    "topics_growth_pct",
    "avg_session_duration_sec",
    "d1_retention_pct",
)


def _zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def user_day_facts(ctx: DataFrame) -> DataFrame:
    """One row per ``(user_id, day)`` of validated rows with every per-day count."""
    et = F.col("event_type")
    session = session_flag()
    return ctx.groupBy("user_id", F.col("_day").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("server_response") == "error").alias("errors"),
        _count_if(et == "registration").alias("registrations"),
        _count_if(et == "write_message").alias("messages"),
        _count_if((et == "write_message") & is_anonymous()).alias("anon_messages"),
        _count_if(et == "create_topic").alias("topics_created"),
        _count_if(session).alias("sessions"),
        F.sum(F.when(session, micros_between(F.col("prev_auth_time"), F.col("log_time")))).alias("session_micros"),
        F.max(F.when(is_anonymous(), F.lit(False)).otherwise(F.lit(True))).alias("is_registered"),
    )


def validated_user_days(
    logs: DataFrame, users: DataFrame, start: dt.date, end: dt.date, lookback_days: int | None = 1
) -> DataFrame:
    """:func:`user_day_facts` of the validated rows, with the account lookup after the aggregate.

    Anonymity belongs to the account, so the rows are reduced to one per
    ``(user_id, day)`` first, with topic creations counted apart, and only
    that table meets ``users``. The rule dropping anonymous topic creations
    becomes arithmetic on the counts, and a user-day left with no rows is
    dropped, as when the rows are filtered one by one. The log is shuffled
    once (by account bucket); the join moves account-days, not events.
    """
    return with_accounts(account_day_counts(keyed_previous_auth(logs, start, end, lookback_days)), users)


def account_day_counts(keyed: DataFrame) -> DataFrame:
    """One row per ``(user_id, day)`` of keyed rows with ``prev_auth_*``, without repeated logouts.

    Whether a topic creation counts depends on the account, so creations are
    counted apart until :func:`with_accounts` decides.
    """
    rows = keyed.filter(~repeated_logout())
    et = F.col("event_type")
    error = F.col("server_response") == "error"
    creates = et == "create_topic"
    session = session_flag()
    return rows.groupBy("user_id", F.col("_day").alias("day")).agg(
        F.count(F.lit(1)).alias("_rows"),
        _count_if(error).alias("_errors"),
        _count_if(et == "registration").alias("registrations"),
        _count_if(et == "write_message").alias("messages"),
        _count_if(creates).alias("_creates"),
        _count_if(creates & error).alias("_create_errors"),
        _count_if(session).alias("sessions"),
        F.sum(F.when(session, micros_between(F.col("prev_auth_time"), F.col("log_time")))).alias("session_micros"),
    )


def with_accounts(counts: DataFrame, users: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The counts of :func:`account_day_counts` as the facts of :func:`user_day_facts`; columns ``by`` are kept."""
    anonymous = is_anonymous()
    none = F.lit(0).cast("long")
    facts = counts.join(users.select("user_id", "username"), "user_id", "left").select(
        *by,
        "user_id",
        "day",
        (F.col("_rows") - F.when(anonymous, F.col("_creates")).otherwise(none)).alias("events"),
        (F.col("_errors") - F.when(anonymous, F.col("_create_errors")).otherwise(none)).alias("errors"),
        "registrations",
        "messages",
        F.when(anonymous, F.col("messages")).otherwise(none).alias("anon_messages"),
        F.when(anonymous, none).otherwise(F.col("_creates")).alias("topics_created"),
        "sessions",
        "session_micros",
        (~anonymous).alias("is_registered"),
    )
    return facts.filter(F.col("events") > 0)


def day_facts(user_days: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per day: summed counts, registrants, and users retained from the day before.

    With columns ``by``, one row per day for each of their values.

    A user is retained on D when they registered on D-1 and have any event on
    D. That is read off the user's previous active day with ``lag`` over
    their user-day rows. The window holds one row per day an account was
    active, so even the busiest account is bounded by the calendar. The
    user-day table is consumed once: no self-join that would recompute it.
    """
    by_user = Window.partitionBy(*by, "user_id").orderBy("day")
    prev_day = F.lag("day").over(by_user)
    prev_registrations = F.lag("registrations").over(by_user)
    retained = (prev_day == F.date_sub("day", 1)) & (prev_registrations > 0)
    return user_days.withColumn("_retained", F.coalesce(retained, F.lit(False))).groupBy(*by, "day").agg(
        F.sum("events").alias("events"),
        F.sum("errors").alias("errors"),
        F.sum("registrations").alias("registrations"),
        F.sum("messages").alias("messages"),
        F.sum("anon_messages").alias("anon_messages"),
        F.sum("topics_created").alias("topics_created"),
        F.sum("sessions").alias("sessions"),
        F.sum("session_micros").alias("session_micros"),
        F.count_if(F.col("registrations") > 0).alias("registrants"),
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("is_registered")).alias("registered_users"),
        F.count_if("_retained").alias("retained"),
    )


# Day-fact columns read for the day itself, and those read from the day before.
_CURRENT = ("registrations", "messages", "anon_messages", "topics_created", "sessions", "session_micros", "retained")
_PREVIOUS = (("topics_created", "prev_topics"), ("registrants", "prev_registrants"))


def with_previous_day(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each day's current facts next to the previous day's, from one pass over ``facts``.

    Every fact row is emitted twice, as the current values of its day and as
    the previous-day values of the next day, then folded per day. The facts
    table is read once, so its whole lineage runs once.
    """
    none = F.lit(None).cast("long")
    as_current = F.struct(
        F.col("day").alias("day"),
        *[F.col(c).cast("long").alias(c) for c in _CURRENT],
        *[none.alias(alias) for _, alias in _PREVIOUS],
    )
    as_previous = F.struct(
        F.date_add("day", 1).alias("day"),
        *[none.alias(c) for c in _CURRENT],
        *[F.col(c).cast("long").alias(alias) for c, alias in _PREVIOUS],
    )
    names = [*_CURRENT, *[alias for _, alias in _PREVIOUS]]
    return (
        facts.select(*by, F.explode(F.array(as_current, as_previous)).alias("f"))
        .select(*by, "f.*")
        .groupBy(*by, "day")
        .agg(*[F.max(n).alias(n) for n in names])
    )


def metrics_on_days(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Daily metrics for each row of ``days`` (a ``day`` column) from a day-facts table.

    Days without facts get zero counts; the previous day's topic count and
    registrants give growth and retention, NULL on a zero denominator.
    """
    m = days.select("day").join(with_previous_day(facts), "day", "left")
    z = _zero_if_null
    return m.select(
        "day",
        z("registrations").alias("new_accounts"),
        percent(z("anon_messages"), z("messages")).alias("anon_messages_pct"),
        z("messages").alias("total_messages"),
        percent(z("topics_created") - z("prev_topics"), z("prev_topics")).alias("topics_growth_pct"),
        truncated_mean_seconds(F.col("session_micros"), z("sessions")).alias("avg_session_duration_sec"),
        percent(z("retained"), z("prev_registrants")).alias("d1_retention_pct"),
    )


def assemble_daily_metrics(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily metrics for every day of ``[start, end]`` from a day-facts table."""
    spine = facts.sparkSession.range(1).select(day_spine(start, end).alias("day"))
    return metrics_on_days(facts, spine)


def daily_metrics(logs: DataFrame, users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The daily health report for every day from ``start`` to ``end``.

    Events are those kept by validation over ``[start - 1 day, end]`` with a
    one-day lookback, whatever their server response. Counts are 0 on empty
    days; a zero denominator gives NULL.
    """
    facts = day_facts(validated_user_days(logs, users, start, end, lookback_days=1))
    return assemble_daily_metrics(facts, start, end).orderBy("day")


def error_rate(logs: DataFrame, users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily share of validated events answered with an error, empty days included."""
    per_day = (
        validated_user_days(logs, users, start, end, lookback_days=1)
        .groupBy("day")
        .agg(F.sum("events").alias("events"), F.sum("errors").alias("errors"))
    )
    spine = logs.sparkSession.range(1).select(day_spine(start, end).alias("day"))
    m = spine.join(per_day, "day", "left")
    events = F.coalesce(F.col("events"), F.lit(0)).cast("long")
    errors = F.coalesce(F.col("errors"), F.lit(0)).cast("long")
    return m.select("day", events.alias("events"), errors.alias("errors"), fraction(errors, events).alias("error_rate")).orderBy("day")


def avg_auth_gap_sec(logs: DataFrame, users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Mean gap between consecutive logins/logouts of a user within D-1 and D, per day D.

    Each consecutive pair of validated auth events counts for the day of the
    later one when the earlier is dated that day or the day before, and
    also for the next day when both fall on the same day.
    """
    ctx = validated_context(logs, users, start, end, lookback_days=1)
    gaps = auth_gap_micros(ctx.select("user_id", "event_type", "log_time", "_day", "_hour"))
    later, earlier = F.to_date("log_time"), F.to_date("prev_time")
    days = F.when(earlier == later, F.array(later, F.date_add(later, 1))).when(
        earlier == F.date_sub(later, 1), F.array(later)
    )
    per_day = (
        gaps.select(F.explode(days).alias("day"), "gap_micros")
        .groupBy("day")
        .agg(F.sum("gap_micros").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    spine = logs.sparkSession.range(1).select(day_spine(start, end).alias("day"))
    return (
        spine.join(per_day, "day", "left")
        .select("day", truncated_mean_seconds(F.col("s"), F.coalesce(F.col("n"), F.lit(0))).alias("avg_auth_gap_sec"))
        .orderBy("day")
    )


def prior_day_registrants(logs: DataFrame, users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per day D: distinct users with a registration on D and any event on D-1."""
    ctx = validated_context(logs, users, start, end, lookback_days=1)
    user_days = ctx.groupBy("user_id", F.col("_day").alias("day")).agg(
        F.max(F.col("event_type") == "registration").alias("registered")
    )
    active_before = user_days.select("user_id", F.date_add("day", 1).alias("day"))
    counts = (
        user_days.filter("registered")
        .select("user_id", "day")
        .join(active_before, ["user_id", "day"], "left_semi")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spine = logs.sparkSession.range(1).select(day_spine(start, end).alias("day"))
    return (
        spine.join(counts, "day", "left")
        .select("day", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("prior_day_registrants"))
        .orderBy("day")
    )


def registration_cohort(logs: DataFrame, users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct ``(day, user_id)`` with a registration, for days ``start - 1`` to ``end``."""
    ctx = validated_context(logs, users, start, end, lookback_days=1)
    return (
        ctx.filter((F.col("event_type") == "registration") & (F.col("_day") <= F.lit(end)))
        .select(F.col("_day").alias("day"), "user_id")
        .distinct()
    )


def detect_anomalies(
    logs: DataFrame,
    users: DataFrame,
    start: dt.date,
    end: dt.date,
    max_anon_share: float = 0.8,
    max_error_rate: float = 0.5,
) -> DataFrame:
    """``(day, rule, value, threshold)`` for each day and rule strictly above its threshold."""
    # The days are joined, not filtered: a filter would move below one of the two branches that
    # share the log's shuffle, and the log would be read and shuffled twice.
    spine = logs.sparkSession.range(1).select(day_spine(start, end).alias("day"))
    per_day = spine.join(
        validated_user_days(logs, users, start, end, lookback_days=1)
        .groupBy("day")
        .agg(
            F.sum("events").alias("events"),
            F.sum("errors").alias("errors"),
            F.sum("messages").alias("messages"),
            F.sum("anon_messages").alias("anon_messages"),
        ),
        "day",
    )
    return anomalies_from_counts(per_day, max_anon_share, max_error_rate)


def anomalies_from_counts(per_day: DataFrame, max_anon_share: float, max_error_rate: float) -> DataFrame:
    """Rules over a day table with ``events, errors, messages, anon_messages``."""
    values = per_day.select(
        "day",
        F.array(
            F.struct(
                F.lit("anon_share").alias("rule"),
                fraction(F.col("anon_messages"), F.col("messages")).alias("value"),
                F.lit(float(max_anon_share)).alias("threshold"),
            ),
            F.struct(
                F.lit("error_rate").alias("rule"),
                fraction(F.col("errors"), F.col("events")).alias("value"),
                F.lit(float(max_error_rate)).alias("threshold"),
            ),
        ).alias("checks"),
    )
    out = values.select("day", F.inline("checks"))
    return out.filter(F.col("value") > F.col("threshold")).orderBy("day", "rule")


# Admissible ranges of the published metrics: (metric, lower, upper); None is open.
METRIC_RANGES = (
    ("new_accounts", 0.0, None),
    ("total_messages", 0.0, None),
    ("avg_session_duration_sec", 0.0, None),
    ("anon_messages_pct", 0.0, 100.0),
    ("d1_retention_pct", 0.0, 100.0),
    ("topics_growth_pct", -100.0, None),
)


def check_metric_ranges(metrics: DataFrame, ranges=METRIC_RANGES) -> DataFrame:
    """``(day, metric, value)`` for each metric value outside its range; NULL passes."""
    stacked = metrics.select(
        "day",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value")) for name, _, _ in ranges])
        ).alias("m"),
    ).select("day", "m.metric", "m.value")
    bad = None
    for name, lo, hi in ranges:
        out = F.lit(False)
        if lo is not None:
            out = out | (F.col("value") < F.lit(lo))
        if hi is not None:
            out = out | (F.col("value") > F.lit(hi))
        cond = (F.col("metric") == name) & F.coalesce(out, F.lit(False))
        bad = cond if bad is None else (bad | cond)
    return stacked.filter(bad)


def data_availability(logs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(day, has_data, events)`` for each day; any row, valid or not, counts."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    lo = dt.datetime.combine(start, dt.time())
    rows = logs.filter((F.col("log_time") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("log_time") < F.lit(hi).cast("timestamp_ntz")))
    per_day = rows.groupBy(F.to_date("log_time").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    spine = logs.sparkSession.range(1).select(day_spine(start, end).alias("day"))
    events = F.coalesce(F.col("events"), F.lit(0)).cast("long")
    return spine.join(per_day, "day", "left").select("day", (events > 0).alias("has_data"), events.alias("events")).orderBy("day")


class NoDataError(RuntimeError):
    """The requested period holds no events."""


def require_data(logs: DataFrame, start: dt.date, end: dt.date) -> None:
    """Fail with :class:`NoDataError` when no row has ``log_time`` in the period.

    Runs as a limit-1 probe, so it stops at the first matching row.
    """
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    probe = logs.filter((F.col("log_time") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("log_time") < F.lit(hi).cast("timestamp_ntz")))
    if probe.isEmpty():
        raise NoDataError(f"no events between {start} and {end}")


# Daily metrics over the observed period, as plain DuckDB SQL.
DAILY_METRICS_SQL = (
    "WITH "
    + validated_sql(period=True, lookback_days=1)
    + """,
days AS (
  SELECT CAST(unnest(generate_series(start_day, end_day, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
),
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
SELECT d.day,
  CAST(coalesce(f.reg, 0) AS BIGINT) AS new_accounts,
  CASE WHEN coalesce(f.msg, 0) > 0 THEN CAST(f.anon AS DOUBLE) * 100 / f.msg END AS anon_messages_pct,
  CAST(coalesce(f.msg, 0) AS BIGINT) AS total_messages,
  CASE WHEN coalesce(fp.topics, 0) > 0
       THEN CAST(coalesce(f.topics, 0) - fp.topics AS DOUBLE) * 100 / fp.topics END AS topics_growth_pct,
  CASE WHEN coalesce(f.sess, 0) > 0 THEN CAST(f.sess_us // (f.sess * 1000000) AS BIGINT) END
    AS avg_session_duration_sec,
  CASE WHEN coalesce(c.n, 0) > 0 THEN CAST(coalesce(r.retained, 0) AS DOUBLE) * 100 / c.n END
    AS d1_retention_pct
FROM days d
LEFT JOIN f ON f.day = d.day
LEFT JOIN f fp ON fp.day = d.day - 1
LEFT JOIN ret r ON r.day = d.day
LEFT JOIN coh c ON c.day = d.day - 1
ORDER BY d.day"""
)


_DAYS_SQL = """
days AS (
  SELECT CAST(unnest(generate_series(start_day, end_day, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
)"""

# Daily error share of validated events over the observed period.
ERROR_RATE_SQL = (
    "WITH "
    + validated_sql(period=True, lookback_days=1)
    + ","
    + _DAYS_SQL
    + """
SELECT d.day, count(v.user_id) AS events,
  count(v.user_id) FILTER (WHERE v.server_response = 'error') AS errors,
  CASE WHEN count(v.user_id) > 0
       THEN CAST(count(v.user_id) FILTER (WHERE v.server_response = 'error') AS DOUBLE) / count(v.user_id) END
    AS error_rate
FROM days d LEFT JOIN v ON CAST(v.log_time AS DATE) = d.day
GROUP BY d.day"""
)

# Mean gap between consecutive validated logins/logouts within D-1 and D, per day D.
AVG_AUTH_GAP_SEC_SQL = (
    "WITH "
    + validated_sql(period=True, lookback_days=1)
    + ","
    + _DAYS_SQL
    + """,
a AS (SELECT user_id, log_time, event_type FROM v WHERE event_type IN ('login', 'logout')),
g AS (
  SELECT d.day, a.user_id,
    date_diff('microsecond', lag(a.log_time) OVER (PARTITION BY d.day, a.user_id ORDER BY a.log_time, a.event_type),
              a.log_time) AS gap
  FROM days d JOIN a ON CAST(a.log_time AS DATE) BETWEEN d.day - 1 AND d.day
)
SELECT d.day, CAST(sum(g.gap) // count(g.gap) // 1000000 AS BIGINT) AS avg_auth_gap_sec
FROM days d LEFT JOIN g ON g.day = d.day
GROUP BY d.day"""
)

# Users registering on D who were active on D-1.
PRIOR_DAY_REGISTRANTS_SQL = (
    "WITH "
    + validated_sql(period=True, lookback_days=1)
    + ","
    + _DAYS_SQL
    + """,
r AS (SELECT DISTINCT user_id, CAST(log_time AS DATE) AS day FROM v WHERE event_type = 'registration'),
a AS (SELECT DISTINCT user_id, CAST(log_time AS DATE) AS day FROM v),
pr AS (SELECT r.day, r.user_id FROM r JOIN a ON a.user_id = r.user_id AND a.day = r.day - 1)
SELECT d.day, count(pr.user_id) AS prior_day_registrants
FROM days d LEFT JOIN pr ON pr.day = d.day GROUP BY d.day"""
)

# Distinct (day, user) registrations from the day before the period to its end.
REGISTRATION_COHORT_SQL = (
    "WITH "
    + validated_sql(period=True, lookback_days=1)
    + """
SELECT DISTINCT CAST(v.log_time AS DATE) AS day, v.user_id
FROM v, bounds b
WHERE v.event_type = 'registration' AND CAST(v.log_time AS DATE) <= b.end_day"""
)

# Days whose anonymous message share or error rate exceeds the default thresholds.
DETECT_ANOMALIES_SQL = (
    "WITH "
    + validated_sql(period=True, lookback_days=1)
    + """,
c AS (
  SELECT CAST(v.log_time AS DATE) AS day,
    count(*) AS events,
    count(*) FILTER (WHERE server_response = 'error') AS errors,
    count(*) FILTER (WHERE event_type = 'write_message') AS msgs,
    count(*) FILTER (WHERE event_type = 'write_message' AND username IS NULL) AS anon
  FROM v, bounds b WHERE CAST(v.log_time AS DATE) BETWEEN b.start_day AND b.end_day GROUP BY 1
),
s AS (
  SELECT day, 'anon_share' AS rule, CASE WHEN msgs > 0 THEN CAST(anon AS DOUBLE) / msgs END AS value,
         0.8 AS threshold FROM c
  UNION ALL
  SELECT day, 'error_rate', CASE WHEN events > 0 THEN CAST(errors AS DOUBLE) / events END, 0.5 FROM c
)
SELECT day, rule, value, CAST(threshold AS DOUBLE) AS threshold FROM s WHERE value > threshold"""
)

# Daily metric values outside their admissible ranges.
CHECK_METRIC_RANGES_SQL = f"""
WITH dm AS ({DAILY_METRICS_SQL}),
s AS (
  SELECT day, 'new_accounts' AS metric, CAST(new_accounts AS DOUBLE) AS value FROM dm
  UNION ALL SELECT day, 'total_messages', CAST(total_messages AS DOUBLE) FROM dm
  UNION ALL SELECT day, 'avg_session_duration_sec', CAST(avg_session_duration_sec AS DOUBLE) FROM dm
  UNION ALL SELECT day, 'anon_messages_pct', anon_messages_pct FROM dm
  UNION ALL SELECT day, 'd1_retention_pct', d1_retention_pct FROM dm
  UNION ALL SELECT day, 'topics_growth_pct', topics_growth_pct FROM dm
)
SELECT day, metric, value FROM s
WHERE (metric IN ('new_accounts', 'total_messages', 'avg_session_duration_sec') AND value < 0)
   OR (metric IN ('anon_messages_pct', 'd1_retention_pct') AND (value < 0 OR value > 100))
   OR (metric = 'topics_growth_pct' AND value < -100)"""

# Whether each day of the observed period has any row.
DATA_AVAILABILITY_SQL = (
    "WITH "
    + validated_sql(period=True, lookback_days=1)
    + ","
    + _DAYS_SQL
    + """
SELECT d.day, count(l.loaded_at) > 0 AS has_data, count(l.loaded_at) AS events
FROM days d LEFT JOIN logs l ON CAST(l.log_time AS DATE) = d.day
GROUP BY d.day"""
)
