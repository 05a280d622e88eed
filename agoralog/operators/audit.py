"""Support and audit lookups: timelines, error listings, object histories, latest events.

Per-account and per-object numbering uses :func:`number_within`, which
numbers rows in hour buckets and adds each bucket's offset from a small
count table, so a hot account or a pinned topic never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agoralog.functions.columns import ts_lit
from agoralog.schemas import LOG_COLUMNS


def number_within(rows: DataFrame, keys: list[str], order: list[Column], name: str = "seq") -> DataFrame:
    """Number rows from 1 within ``keys`` in ``order``, whose first element must be ``log_time`` ascending.

    Rows are shuffled once into ``(keys, hour)`` buckets and numbered there by
    a window; each bucket's size is read off the numbered rows, and a window
    over the small per-bucket table gives the number of rows of the same
    keys in earlier hours, which shifts the bucket's numbers. The bucket
    table reads no column that the rows lack, so both share the one shuffle
    of the input.
    """
    hour = F.date_trunc("hour", F.col("log_time"))
    # One exact, non-NULL key per bucket (a NULL part has its own code).
    parts = [F.coalesce(F.concat(F.lit("v"), c.cast("string")), F.lit("n")) for c in [*map(F.col, keys), hour]]
    b = rows.withColumn("_nkey", F.concat_ws("|", *parts)).repartition("_nkey")
    numbered = b.withColumn("_within", F.row_number().over(Window.partitionBy("_nkey").orderBy(*order)))
    counts = numbered.groupBy("_nkey", *keys).agg(F.max("_within").alias("_n"), F.min("log_time").alias("_from"))
    earlier = Window.partitionBy(*keys).orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_nkey", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    out = numbered.join(offsets, "_nkey", "inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_within")).cast("long")).drop("_nkey", "_within", "_offset")


def user_timeline(logs: DataFrame, user_ids=None) -> DataFrame:
    """Each user's rows in time order with a position ``seq`` from 1."""
    rows = logs.select(*LOG_COLUMNS).filter(F.col("user_id").isNotNull() & F.col("log_time").isNotNull())
    if user_ids is not None:
        if isinstance(user_ids, DataFrame):
            rows = rows.join(user_ids.select("user_id"), "user_id", "left_semi")
        else:
            rows = rows.filter(F.col("user_id").isin(*list(user_ids)))
    order = [
        F.col("log_time").asc(),
        F.col("event_type").asc_nulls_first(),
        F.col("loaded_at").asc_nulls_first(),
        F.col("object_type").asc_nulls_first(),
        F.col("object_id").asc_nulls_first(),
        F.col("server_response").asc_nulls_first(),
        F.col("response_details").asc_nulls_first(),
    ]
    out = number_within(rows, ["user_id"], order)
    return out.select(
        "user_id", "seq", "event_type", "object_type", "object_id", "server_response", "response_details", "log_time", "loaded_at"
    )


def error_events(logs: DataFrame, start: dt.date, end: dt.date, user_id: str | None = None) -> DataFrame:
    """Rows answered exactly ``error`` in ``[start, end + 1 day)``, by time then user."""
    cond = (
        (F.col("server_response") == "error")
        & (F.col("log_time") >= ts_lit(start))
        & (F.col("log_time") < ts_lit(end + dt.timedelta(days=1)))
    )
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    return logs.select(*LOG_COLUMNS).filter(cond).orderBy(F.col("log_time").asc(), F.col("user_id").asc_nulls_last())


def object_history(logs: DataFrame, object_type: str, object_id: str | None = None) -> DataFrame:
    """Every event that touched a topic or message, numbered per object in time order.

    Object ids compare ignoring case and are reported in lower case.
    """
    rows = logs.filter(
        (F.col("object_type") == F.lit(object_type)) & F.col("object_id").isNotNull() & F.col("log_time").isNotNull()
    ).withColumn("object_id", F.lower("object_id"))
    if object_id is not None:
        rows = rows.filter(F.col("object_id") == F.lower(F.lit(object_id)))
    order = [
        F.col("log_time").asc(),
        F.col("user_id").asc_nulls_first(),
        F.col("event_type").asc_nulls_first(),
        F.col("loaded_at").asc_nulls_first(),
        F.col("server_response").asc_nulls_first(),
    ]
    out = number_within(rows, ["object_type", "object_id"], order)
    return out.select("object_type", "object_id", "seq", "user_id", "event_type", "server_response", "log_time", "loaded_at")


def _latest_order(*tie_breakers: str) -> list[Column]:
    """Newest first, then user id (NULL last), then arrival; extra columns only break exact ties."""
    order = [F.col("log_time").desc(), F.col("user_id").asc_nulls_last(), F.col("loaded_at").asc()]
    return order + [F.col(c).asc_nulls_first() for c in tie_breakers]


def latest_first_visits(logs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest first visits, ranked from 1 (a top-k: the limit is the feature).

    Plans as a single take-ordered step, so only ``n`` rows per task move.
    """
    top = (
        logs.filter((F.col("event_type") == "first_visit") & F.col("log_time").isNotNull())
        .orderBy(*_latest_order("server_response", "response_details"))
        .limit(n)
    )
    rank_order = Window.orderBy(*_latest_order("server_response", "response_details"))
    ranked = top.withColumn("rank", F.row_number().over(rank_order).cast("long"))
    return ranked.select("rank", "user_id", "log_time", "server_response", "response_details", "loaded_at")


def latest_events_by_type(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest rows of each stored event type, ranked from 1.

    A rank filter over a window lets Spark apply a per-task group limit before
    the shuffle, so a large event type sends only ``n`` rows per task.
    """
    w = Window.partitionBy("event_type").orderBy(*_latest_order("object_id", "server_response"))
    rows = logs.filter(F.col("event_type").isNotNull() & F.col("log_time").isNotNull())
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(
        "event_type", F.col("rank").cast("long").alias("rank"), "user_id", "object_id", "server_response", "log_time", "loaded_at"
    )


# Each user's rows numbered in time order.
USER_TIMELINE_SQL = """
SELECT user_id,
  row_number() OVER (PARTITION BY user_id ORDER BY log_time, event_type NULLS FIRST, loaded_at NULLS FIRST,
    object_type NULLS FIRST, object_id NULLS FIRST, server_response NULLS FIRST, response_details NULLS FIRST) AS seq,
  event_type, object_type, object_id, server_response, response_details, log_time, loaded_at
FROM logs WHERE user_id IS NOT NULL AND log_time IS NOT NULL"""

# Error rows of the observed period.
ERROR_EVENTS_SQL = """
WITH bounds AS (
  SELECT min(CAST(log_time AS DATE)) AS start_day, max(CAST(log_time AS DATE)) AS end_day
  FROM logs WHERE loaded_at >= log_time AND loaded_at <= log_time + INTERVAL 14 DAY
)
SELECT user_id, event_type, object_type, object_id, server_response, response_details, log_time, loaded_at
FROM logs, bounds b
WHERE server_response = 'error' AND log_time >= b.start_day AND log_time < b.end_day + INTERVAL 1 DAY
ORDER BY log_time, user_id NULLS LAST"""

# Topic histories numbered per lower-cased topic id.
OBJECT_HISTORY_SQL = """
SELECT object_type, lower(object_id) AS object_id,
  row_number() OVER (PARTITION BY object_type, lower(object_id)
    ORDER BY log_time, user_id NULLS FIRST, event_type NULLS FIRST, loaded_at NULLS FIRST,
             server_response NULLS FIRST) AS seq,
  user_id, event_type, server_response, log_time, loaded_at
FROM logs WHERE object_type = 'topic' AND object_id IS NOT NULL AND log_time IS NOT NULL"""

# The 100 newest first visits.
LATEST_FIRST_VISITS_SQL = """
SELECT row_number() OVER (ORDER BY log_time DESC, user_id NULLS LAST, loaded_at, server_response NULLS FIRST,
                                   response_details NULLS FIRST) AS rank,
  user_id, log_time, server_response, response_details, loaded_at
FROM logs WHERE event_type = 'first_visit' AND log_time IS NOT NULL
QUALIFY rank <= 100"""

# The 10 newest rows of each stored event type.
LATEST_EVENTS_BY_TYPE_SQL = """
SELECT event_type,
  row_number() OVER (PARTITION BY event_type ORDER BY log_time DESC, user_id NULLS LAST, loaded_at,
                     object_id NULLS FIRST, server_response NULLS FIRST) AS rank,
  user_id, object_id, server_response, log_time, loaded_at
FROM logs WHERE event_type IS NOT NULL AND log_time IS NOT NULL
QUALIFY rank <= 10"""
