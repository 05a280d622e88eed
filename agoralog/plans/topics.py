"""Upkeep of the topic table from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agoralog.schemas import TOPICS


def topic_facts(logs: DataFrame, users: DataFrame) -> DataFrame:
    """``(topic, deleted, first_created, creator)`` of every topic that the log says was created or deleted.

    Only successful events count, and topic ids match in any letter case. The
    creator is the account of the earliest creation by a known account.
    Events are reduced to one row for each topic and account before accounts
    are looked up, so neither a busy topic nor a busy account is one task's work.
    """
    created = F.col("event_type") == "create_topic"
    events = logs.filter(
        (F.col("server_response") == "success")
        & F.col("object_id").isNotNull()
        & F.col("event_type").isin("create_topic", "delete_topic")
    )
    by_account = events.groupBy(F.lower("object_id").alias("topic"), "user_id").agg(
        F.max(~created).alias("deleted"),
        F.max(created).alias("created"),
        F.min(F.when(created, F.col("log_time"))).alias("at"),
    )
    known = users.select("user_id").distinct().withColumn("known", F.lit(True))
    # Creations without a time come last.
    candidate = F.struct(F.col("at").isNull().alias("untimed"), "at", "user_id")
    return (
        by_account.join(known, "user_id", "left")
        .groupBy("topic")
        .agg(
            F.max("deleted").alias("deleted"),
            F.min("at").alias("first_created"),
            F.min(F.when(F.col("created") & F.col("known"), candidate)).getField("user_id").alias("creator"),
        )
    )


def sync_topics(topics: DataFrame, logs: DataFrame, users: DataFrame, target: str) -> DataFrame:
    """Write the topic table brought up to date with the log to ``target``; return it read back.

    Topics that were deleted are marked, and missing creation times and
    creators filled in. Values already there are never replaced, and no topic is
    added, so a second run changes nothing. ``target`` must not be the folder
    ``topics`` is read from.
    """
    facts = topic_facts(logs, users)
    updated = topics.join(facts, F.lower(topics["id"]) == facts["topic"], "left").select(
        "id",
        F.coalesce("user_id", "creator").alias("user_id"),
        "title",
        F.when(F.col("deleted"), True).otherwise(F.col("is_deleted")).alias("is_deleted"),
        F.coalesce("created_at", "first_created").alias("created_at"),
    )
    updated.write.mode("overwrite").parquet(target)
    return topics.sparkSession.read.schema(TOPICS).parquet(target)


# The topic table with deletions marked, and missing creators and creation times filled in.
SYNC_TOPICS_SQL = """
WITH e AS (SELECT lower(object_id) AS topic, user_id, event_type, log_time FROM logs
           WHERE server_response = 'success' AND object_id IS NOT NULL)
SELECT id,
  coalesce(user_id, (SELECT first(e.user_id ORDER BY e.log_time NULLS LAST, e.user_id) FROM e
    WHERE e.topic = lower(t.id) AND event_type = 'create_topic' AND e.user_id IN (SELECT user_id FROM users))) AS user_id,
  title,
  CASE WHEN lower(id) IN (SELECT topic FROM e WHERE event_type = 'delete_topic') THEN TRUE ELSE is_deleted END AS is_deleted,
  coalesce(created_at, (SELECT min(log_time) FROM e WHERE e.topic = lower(t.id) AND event_type = 'create_topic')) AS created_at
FROM topics t"""
