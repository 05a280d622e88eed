"""Event-log validation: column and domain rules, key choice and sequence rules.

Every row-level rule is a non-NULL boolean column, so any set of them is
evaluated in one pass and a rejected row lists every rule it breaks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from agoralog.functions.columns import ts_lit
from agoralog.operators.sequence import keep_first_per_key, ranked_previous_auth
from agoralog.operators.validation_sql import validated_sql
from agoralog.sources.files import path_exists
from agoralog.schemas import EVENT_TYPES, LOG_COLUMNS, LOGS, OBJECT_TYPES, SERVER_RESPONSES


def _outside(col: str, domain: tuple[str, ...]) -> Column:
    c = F.col(col)
    return c.isNotNull() & ~c.isin(*domain)


def column_rules() -> list[tuple[str, Column]]:
    """The column and domain rules, in alphabetical order of their names.

    Comparisons are exact: case and surrounding spaces count.
    """
    return [
        ("bad_event_type", _outside("event_type", EVENT_TYPES)),
        ("bad_object_type", _outside("object_type", OBJECT_TYPES)),
        ("bad_server_response", _outside("server_response", SERVER_RESPONSES)),
        ("null_event_type", F.col("event_type").isNull()),
        ("null_log_time", F.col("log_time").isNull()),
        ("null_response_details", F.col("response_details").isNull()),
        ("null_server_response", F.col("server_response").isNull()),
        ("null_user_id", F.col("user_id").isNull()),
    ]


# Names of the column and domain rules, alphabetical.
RULE_NAMES = (
    "bad_event_type",
    "bad_object_type",
    "bad_server_response",
    "null_event_type",
    "null_log_time",
    "null_response_details",
    "null_server_response",
    "null_user_id",
)


def violations(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Names of all broken rules, in the order given (alphabetical by default)."""
    rules = column_rules() if rules is None else rules
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]))


def passes_column_rules() -> Column:
    broken = None
    for _, pred in column_rules():
        broken = pred if broken is None else (broken | pred)
    return ~broken


@dataclass
class Quarantine:
    """Result of splitting rows by rules: passing rows and rejected rows."""

    valid: DataFrame
    rejected: DataFrame

    def rule_counts(self) -> DataFrame:
        return rule_counts(self.rejected)


def rule_counts(rejected: DataFrame) -> DataFrame:
    """``(rule, rows)``: how many rejected rows break each rule."""
    return rejected.select(F.explode("violations").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))


def quarantine(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> Quarantine:
    """Split rows into those breaking no rule and those breaking at least one."""
    flagged = df.withColumn("violations", violations(rules))
    return Quarantine(
        valid=flagged.filter(F.size("violations") == 0).drop("violations"),
        rejected=flagged.filter(F.size("violations") > 0),
    )


def quarantine_logs(logs: DataFrame) -> Quarantine:
    """Apply the event-log column and domain rules to every row."""
    return quarantine(logs.select(*LOG_COLUMNS))


def write_quarantine(logs: DataFrame, out: str) -> dict[str, str]:
    """Write valid and rejected rows in one pass, partitioned by their status.

    Returns the folders of the valid rows, the rejected rows (with
    ``violations``) and the per-rule counts.
    """
    flagged = logs.select(*LOG_COLUMNS).withColumn("violations", violations())
    status = F.when(F.size("violations") == 0, F.lit("valid")).otherwise(F.lit("rejected"))
    (flagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{out}/rows"))
    spark = logs.sparkSession
    if path_exists(spark, f"{out}/rows/status=rejected"):
        rejected = spark.read.parquet(f"{out}/rows/status=rejected")
    else:
        rejected = flagged.limit(0)
    rule_counts(rejected).coalesce(1).write.mode("overwrite").parquet(f"{out}/rule_counts")
    return {
        "valid": f"{out}/rows/status=valid",
        "rejected": f"{out}/rows/status=rejected",
        "rule_counts": f"{out}/rule_counts",
    }


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Rejected rows with the rules they break; without any, an empty table of the same columns."""
    schema = StructType([*LOGS.fields, StructField("violations", ArrayType(StringType()))])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def period_rows(logs: DataFrame, start: dt.date | None, end: dt.date | None, lookback_days: int = 1) -> DataFrame:
    """Rows with ``log_time`` in ``[start - lookback_days, end + 1 day)``; all rows without a period.

    A raw range on ``log_time`` reaches the Parquet scan as pushed filters.
    """
    if start is None and end is None:
        return logs
    if start is None or end is None:
        raise ValueError("give both start and end, or neither")
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    lo = ts_lit(start - dt.timedelta(days=lookback_days))
    hi = ts_lit(end + dt.timedelta(days=1))
    return logs.filter((F.col("log_time") >= lo) & (F.col("log_time") < hi))


def keyed_events(logs: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Stage 1: rows passing the column rules, one per ``(user_id, log_time)``."""
    rows = period_rows(logs.select(*LOG_COLUMNS), start, end).filter(passes_column_rules())
    return keep_first_per_key(rows)


def keyed_previous_auth(
    logs: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    lookback_days: int | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Stage-1 rows (as :func:`keyed_events`) with ``prev_auth_type`` and ``prev_auth_time``.

    The key choice and the sequence scan share one shuffle and one sort.
    With ``users``, rows also get ``username`` without a shuffle of the log
    by account (see :func:`ranked_previous_auth`).
    """
    rows = period_rows(logs.select(*LOG_COLUMNS), start, end).filter(passes_column_rules())
    # Never NULL here. Said before the plan forks, it cannot be derived for one branch alone, which
    # would then read and shuffle the log on its own.
    rows = rows.withColumn("_day", F.to_date("log_time")).filter(F.col("_day").isNotNull())
    ctx = ranked_previous_auth(rows, lookback_days, users=users)
    return ctx.filter(F.col("_rank") == 1).drop("_rank")


def stage_one(logs: DataFrame) -> DataFrame:
    """Stage-1 rows with the logs columns only."""
    return keyed_events(logs).select(*LOG_COLUMNS)


def repeated_logout() -> Column:
    return (F.col("event_type") == "logout") & F.coalesce(F.col("prev_auth_type") == "logout", F.lit(False))


def anonymous_topic(successful_only: bool = False) -> Column:
    flag = (F.col("event_type") == "create_topic") & F.col("username").isNull()
    if successful_only:
        flag = flag & (F.col("server_response") == "success")
    return flag


def login_required() -> Column:
    """A logout or topic creation whose previous auth event is not a login."""
    return F.col("event_type").isin("logout", "create_topic") & ~F.col("prev_auth_type").eqNullSafe(F.lit("login"))


def with_usernames(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Left join adding ``username``; unknown accounts get NULL and count as anonymous.

    ``users`` is unique on ``user_id``. The join strategy is left to adaptive
    execution: a broadcast when the users table measures small, otherwise a
    sort-merge join whose hot accounts are split by skew-join handling.
    """
    return rows.join(users.select("user_id", "username"), "user_id", "left")


def validated_context(
    logs: DataFrame,
    users: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    lookback_days: int | None = None,
    successful_only: bool = False,
) -> DataFrame:
    """Validated rows with their bucket and previous-auth columns kept for reuse."""
    ctx = keyed_previous_auth(logs, start, end, lookback_days, users=users)
    rejected = repeated_logout() | anonymous_topic(successful_only)
    return ctx.filter(~rejected)


def classify_rows(
    logs: DataFrame,
    users: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    lookback_days: int | None = None,
    successful_only: bool = False,
) -> DataFrame:
    """Every row of the window with ``violations``: all rules it breaks (empty when kept).

    Column and domain rules apply to every row; a surviving row that loses the
    one-row-per-key choice breaks ``duplicate_key``; a kept row can break
    ``repeated_logout`` or ``anonymous_topic``. Kept rows carry the context
    columns the metrics use (``_day``, ``_hour``, ``prev_auth_*``, ``username``).
    One pass; valid plus rejected rows give back the input window.
    """
    rows = period_rows(logs.select(*LOG_COLUMNS), start, end).withColumn("violations", violations())
    valid = F.size(F.col("violations")) == 0
    # One scan and one shuffle for all rows: rows breaking a column rule lose
    # every key choice and contribute no auth events, so the key choice and
    # the sequence scan see the valid rows only.
    kept = valid & (F.col("_rank") == 1)
    ctx = ranked_previous_auth(rows, lookback_days, valid=valid, users=users)
    sequence_rules = F.array_compact(
        F.array(
            F.when(anonymous_topic(successful_only), F.lit("anonymous_topic")),
            F.when(repeated_logout(), F.lit("repeated_logout")),
        )
    )
    status = (
        F.when(~valid, F.col("violations"))
        .when(F.col("_rank") > 1, F.array(F.lit("duplicate_key")))
        .otherwise(sequence_rules)
    )
    context = ("username", "prev_auth_type", "prev_auth_time")
    return ctx.select(
        *[c for c in ctx.columns if c not in ("violations", "_rank", *context)],
        *[F.when(kept, F.col(c)).alias(c) for c in context],
        status.alias("violations"),
    )


def validate_logs(
    logs: DataFrame,
    users: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    lookback_days: int | None = None,
    successful_only: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Rows passing the column, domain, key and sequence rules, with ``username``.

    Stage 1 rejects NULL required columns and values outside the domains and
    keeps one row per ``(user_id, log_time)``. Stage 2 rejects a logout whose
    previous auth event is a logout and a topic creation by an anonymous
    visitor (``successful_only`` spares attempts the server refused). With
    ``strict`` it also rejects logouts and topic creations without a login before.
    With a period, rows in ``[start - 1 day, end + 1 day)`` are read.
    """
    ctx = validated_context(logs, users, start, end, lookback_days, successful_only)
    if strict:
        ctx = ctx.filter(~login_required())
    return ctx.select(*LOG_COLUMNS, "username")


def check_repeated_logout(logs: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """Stage-1 logouts that follow another logout with no login in between."""
    ctx = keyed_previous_auth(logs, lookback_days=lookback_days)
    return ctx.filter(repeated_logout()).select(*LOG_COLUMNS)


def check_anonymous_topic(logs: DataFrame, users: DataFrame, successful_only: bool = False) -> DataFrame:
    """Stage-1 topic creations by visitors without a users row or with a NULL name."""
    rows = with_usernames(keyed_events(logs), users)
    return rows.filter(anonymous_topic(successful_only)).select(*LOG_COLUMNS, "username")


def check_login_required(logs: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """Stage-1 logouts and topic creations whose previous auth event is not a login."""
    ctx = keyed_previous_auth(logs, lookback_days=lookback_days)
    return ctx.filter(login_required()).select(*LOG_COLUMNS)


# The validated rows of the whole table, unbounded lookback.
VALIDATE_LOGS_SQL = (
    "WITH "
    + validated_sql(period=False, lookback_days=None)
    + """
SELECT user_id, event_type, object_type, object_id, server_response, response_details,
       log_time, loaded_at, username
FROM v"""
)


# Per-day data requirements: at least this many events of every type, at
# least this many refused anonymous topic creations, and an anonymous share
# of messages within this range (percent).
MIN_EVENTS_PER_TYPE = 5
MIN_REFUSED_ANON_TOPICS = 2
MESSAGE_SPLIT_PCT = (35.0, 65.0)


def check_quotas(logs: DataFrame, users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(day, check_name, observed)`` for every day of the period and requirement it misses.

    Events are stage-1 rows (one per key) dated in the period. A day without
    events misses every requirement.
    """
    from agoralog.functions.columns import day_spine, percent

    rows = with_usernames(keyed_events(logs, start, end), users).filter(
        (F.col("_day") >= F.lit(start)) & (F.col("_day") <= F.lit(end))
    )
    et = F.col("event_type")
    aggs = [F.count_if(et == name).alias(f"min_{name}") for name in EVENT_TYPES]
    aggs += [
        F.count_if((et == "create_topic") & (F.col("server_response") == "error") & F.col("username").isNull()).alias(
            "min_refused_anon_topics"
        ),
        F.count_if(et == "write_message").alias("_messages"),
        F.count_if((et == "write_message") & F.col("username").isNull()).alias("_anon"),
    ]
    per_day = rows.groupBy(F.col("_day").alias("day")).agg(*aggs)
    spine = logs.sparkSession.range(1).select(day_spine(start, end).alias("day"))
    m = spine.join(per_day, "day", "left")
    checks = []
    for name in EVENT_TYPES:
        observed = F.coalesce(F.col(f"min_{name}"), F.lit(0)).cast("double")
        checks.append((f"min_{name}", observed, observed < MIN_EVENTS_PER_TYPE))
    refused = F.coalesce(F.col("min_refused_anon_topics"), F.lit(0)).cast("double")
    checks.append(("min_refused_anon_topics", refused, refused < MIN_REFUSED_ANON_TOPICS))
    share = percent(F.coalesce(F.col("_anon"), F.lit(0)), F.coalesce(F.col("_messages"), F.lit(0)))
    lo, hi = MESSAGE_SPLIT_PCT
    checks.append(("message_split", share, share.isNull() | (share < lo) | (share > hi)))
    stacked = m.select(
        "day",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check_name"), v.alias("observed"), F.coalesce(f, F.lit(True)).alias("failed"))
                    for n, v, f in checks
                ]
            )
        ).alias("c"),
    )
    return stacked.filter("c.failed").select("day", "c.check_name", "c.observed")


_LOG_COLS_SQL = "user_id, event_type, object_type, object_id, server_response, response_details, log_time, loaded_at"

# Every stage-1 row with its previous login or logout, unbounded lookback.
PREVIOUS_AUTH_EVENT_SQL = (
    "WITH "
    + validated_sql(period=False, lookback_days=None)
    + f"\nSELECT {_LOG_COLS_SQL}, prev_type AS prev_auth_type, prev_time AS prev_auth_time FROM pk"
)

# Logouts whose previous auth event is a logout, unbounded lookback.
CHECK_REPEATED_LOGOUT_SQL = (
    "WITH "
    + validated_sql(period=False, lookback_days=None)
    + f"\nSELECT {_LOG_COLS_SQL} FROM pk WHERE event_type = 'logout' AND prev_type = 'logout'"
)

# Topic creations by accounts without a users row or with a NULL name.
CHECK_ANONYMOUS_TOPIC_SQL = (
    "WITH "
    + validated_sql(period=False, lookback_days=None)
    + """
SELECT k.user_id, k.event_type, k.object_type, k.object_id, k.server_response, k.response_details,
       k.log_time, k.loaded_at, u.username
FROM k LEFT JOIN users u ON u.user_id = k.user_id
WHERE k.event_type = 'create_topic' AND u.username IS NULL"""
)

# Logouts and topic creations not preceded by a login, unbounded lookback.
CHECK_LOGIN_REQUIRED_SQL = (
    "WITH "
    + validated_sql(period=False, lookback_days=None)
    + f"""
SELECT {_LOG_COLS_SQL} FROM pk
WHERE event_type IN ('logout', 'create_topic') AND prev_type IS DISTINCT FROM 'login'"""
)

# Rows breaking a column or domain rule, with all broken rule names.
QUARANTINE_LOGS_SQL = f"""
SELECT * FROM (
  SELECT {_LOG_COLS_SQL},
    list_filter([
      CASE WHEN event_type IS NOT NULL AND event_type NOT IN ('first_visit', 'registration', 'login', 'logout',
        'create_topic', 'view_topic', 'delete_topic', 'write_message') THEN 'bad_event_type' END,
      CASE WHEN object_type IS NOT NULL AND object_type NOT IN ('topic', 'message') THEN 'bad_object_type' END,
      CASE WHEN server_response IS NOT NULL AND server_response NOT IN ('success', 'error')
           THEN 'bad_server_response' END,
      CASE WHEN event_type IS NULL THEN 'null_event_type' END,
      CASE WHEN log_time IS NULL THEN 'null_log_time' END,
      CASE WHEN response_details IS NULL THEN 'null_response_details' END,
      CASE WHEN server_response IS NULL THEN 'null_server_response' END,
      CASE WHEN user_id IS NULL THEN 'null_user_id' END], lambda x: x IS NOT NULL) AS violations
  FROM logs)
WHERE len(violations) > 0"""

# Days of the observed period missing a data requirement.
CHECK_QUOTAS_SQL = (
    "WITH "
    + validated_sql(period=True, lookback_days=None)
    + """,
days AS (
  SELECT CAST(unnest(generate_series(start_day, end_day, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
),
e AS (
  SELECT k.*, u.username, CAST(k.log_time AS DATE) AS day
  FROM k LEFT JOIN users u ON u.user_id = k.user_id, bounds b
  WHERE CAST(k.log_time AS DATE) BETWEEN b.start_day AND b.end_day
),
c AS (
  SELECT d.day,
    count(e.event_type) FILTER (WHERE e.event_type = 'first_visit') AS min_first_visit,
    count(e.event_type) FILTER (WHERE e.event_type = 'registration') AS min_registration,
    count(e.event_type) FILTER (WHERE e.event_type = 'login') AS min_login,
    count(e.event_type) FILTER (WHERE e.event_type = 'logout') AS min_logout,
    count(e.event_type) FILTER (WHERE e.event_type = 'create_topic') AS min_create_topic,
    count(e.event_type) FILTER (WHERE e.event_type = 'view_topic') AS min_view_topic,
    count(e.event_type) FILTER (WHERE e.event_type = 'delete_topic') AS min_delete_topic,
    count(e.event_type) FILTER (WHERE e.event_type = 'write_message') AS min_write_message,
    count(e.event_type) FILTER (WHERE e.event_type = 'create_topic' AND e.server_response = 'error'
                                AND e.username IS NULL) AS min_refused_anon_topics,
    count(e.event_type) FILTER (WHERE e.event_type = 'write_message') AS msgs,
    count(e.event_type) FILTER (WHERE e.event_type = 'write_message' AND e.username IS NULL) AS anon
  FROM days d LEFT JOIN e ON e.day = d.day GROUP BY d.day
),
s AS (
  SELECT day, unnest([
    {'check_name': 'min_first_visit', 'observed': CAST(min_first_visit AS DOUBLE)},
    {'check_name': 'min_registration', 'observed': CAST(min_registration AS DOUBLE)},
    {'check_name': 'min_login', 'observed': CAST(min_login AS DOUBLE)},
    {'check_name': 'min_logout', 'observed': CAST(min_logout AS DOUBLE)},
    {'check_name': 'min_create_topic', 'observed': CAST(min_create_topic AS DOUBLE)},
    {'check_name': 'min_view_topic', 'observed': CAST(min_view_topic AS DOUBLE)},
    {'check_name': 'min_delete_topic', 'observed': CAST(min_delete_topic AS DOUBLE)},
    {'check_name': 'min_write_message', 'observed': CAST(min_write_message AS DOUBLE)},
    {'check_name': 'min_refused_anon_topics', 'observed': CAST(min_refused_anon_topics AS DOUBLE)}
  ], recursive := true) FROM c
  UNION ALL
  SELECT day, 'message_split', CASE WHEN msgs > 0 THEN CAST(anon AS DOUBLE) * 100 / msgs END FROM c
)
SELECT day, check_name, observed FROM s
WHERE (check_name = 'min_refused_anon_topics' AND observed < 2)
   OR (check_name LIKE 'min_%' AND check_name <> 'min_refused_anon_topics' AND observed < 5)
   OR (check_name = 'message_split' AND (observed IS NULL OR observed < 35 OR observed > 65))"""
)
