"""Reconciliation of the event log with the topic and message tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agoralog.functions.columns import ts_lit

# First day of the log: older content may lack its events.
LOG_START = dt.date(2026, 5, 1)

_CREATIONS = {"create_topic": "topic", "write_message": "message"}


def _any(condition: Column) -> Column:
    return F.max(F.coalesce(condition, F.lit(False)))


def reconcile_content(logs: DataFrame, topics: DataFrame, messages: DataFrame, log_start: dt.date = LOG_START) -> DataFrame:
    """``(object_type, object_id, issue)``: where the log and the tables tell different stories of a topic or message.

    Issues are ``missing_row`` (created in the log only), ``missing_event``
    (stored since ``log_start`` without a creation), ``author_differs`` (both
    sides name authors, none in common), ``not_marked_deleted`` (deleted in the
    log only) and ``deleted_without_event``. Only successful events count. Ids
    match in any letter case, and events and rows of one id are one object.

    Both sides are stacked and reduced to one row for each object and author,
    then to one for each object. No list of authors is built, and no join runs.
    """
    kind = F.when(F.col("event_type") == "write_message", F.lit("message")).otherwise(F.lit("topic"))
    no, recent = F.lit(False), F.col("created_at") >= ts_lit(log_start)
    events = logs.filter(
        (F.col("server_response") == "success")
        & F.col("object_id").isNotNull()
        & F.col("event_type").isin(*_CREATIONS, "delete_topic")
    ).select(
        kind.alias("object_type"),
        F.lower("object_id").alias("object_id"),
        # Who deletes a topic need not be its author.
        F.when(F.col("event_type") != "delete_topic", F.col("user_id")).alias("user_id"),
        (F.col("event_type") != "delete_topic").alias("created"),
        (F.col("event_type") == "delete_topic").alias("deleted"),
        *[no.alias(c) for c in ("stored", "recent", "marked", "recent_marked")],
    )

    def stored(table: DataFrame, name: str, marked: Column) -> DataFrame:
        return table.filter(F.col("id").isNotNull()).select(
            F.lit(name).alias("object_type"),
            F.lower("id").alias("object_id"),
            "user_id",
            no.alias("created"),
            no.alias("deleted"),
            F.lit(True).alias("stored"),
            recent.alias("recent"),
            marked.alias("marked"),
            (recent & marked).alias("recent_marked"),
        )

    flags = ("created", "deleted", "stored", "recent", "marked", "recent_marked")
    both = events.unionByName(stored(topics, "topic", F.col("is_deleted"))).unionByName(stored(messages, "message", no))
    authors = both.groupBy("object_type", "object_id", "user_id").agg(*[_any(F.col(c)).alias(c) for c in flags])
    named = F.col("user_id").isNotNull()
    objects = authors.groupBy("object_type", "object_id").agg(
        *[_any(F.col(c)).alias(c) for c in flags],
        _any(named & F.col("created")).alias("event_author"),
        _any(named & F.col("stored")).alias("row_author"),
        _any(named & F.col("created") & F.col("stored")).alias("common_author"),
    )
    issues = {
        "missing_row": F.col("created") & ~F.col("stored"),
        "missing_event": F.col("recent") & ~F.col("created"),
        "author_differs": F.col("event_author") & F.col("row_author") & ~F.col("common_author"),
        "not_marked_deleted": F.col("deleted") & F.col("stored") & ~F.col("marked"),
        "deleted_without_event": F.col("recent_marked") & ~F.col("deleted"),
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in issues.items()]))
    return objects.select("object_type", "object_id", F.explode(found).alias("issue"))


# Disagreements between log and tables, one branch for each issue.
RECONCILE_CONTENT_SQL = """
WITH e AS (
  SELECT CASE event_type WHEN 'write_message' THEN 'message' ELSE 'topic' END AS object_type, lower(object_id) AS object_id,
         user_id, event_type = 'delete_topic' AS gone
  FROM logs WHERE server_response = 'success' AND object_id IS NOT NULL
    AND event_type IN ('create_topic', 'write_message', 'delete_topic')
),
t AS (
  SELECT 'topic' AS object_type, lower(id) AS object_id, user_id, is_deleted, created_at FROM topics WHERE id IS NOT NULL
  UNION ALL SELECT 'message', lower(id), user_id, FALSE, created_at FROM messages WHERE id IS NOT NULL
),
made AS (SELECT object_type, object_id, list(DISTINCT user_id) FILTER (user_id IS NOT NULL) AS who FROM e WHERE NOT gone GROUP BY ALL),
kept AS (SELECT object_type, object_id, list(DISTINCT user_id) FILTER (user_id IS NOT NULL) AS who,
           coalesce(bool_or(is_deleted), FALSE) AS marked FROM t GROUP BY ALL)
SELECT object_type, object_id, 'missing_row' AS issue FROM made ANTI JOIN kept USING (object_type, object_id)
UNION ALL SELECT DISTINCT object_type, object_id, 'missing_event' FROM t ANTI JOIN made USING (object_type, object_id)
  WHERE created_at >= TIMESTAMP '2026-05-01'
UNION ALL SELECT object_type, object_id, 'author_differs' FROM made JOIN kept USING (object_type, object_id)
  WHERE len(made.who) > 0 AND len(kept.who) > 0 AND NOT list_has_any(made.who, kept.who)
UNION ALL SELECT object_type, object_id, 'not_marked_deleted' FROM kept SEMI JOIN (FROM e WHERE gone) USING (object_type, object_id)
  WHERE NOT marked
UNION ALL SELECT DISTINCT object_type, object_id, 'deleted_without_event' FROM t ANTI JOIN (FROM e WHERE gone) USING (object_type, object_id)
  WHERE is_deleted AND created_at >= TIMESTAMP '2026-05-01'"""
