"""Repair of quarantined events, and their way back into the store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agoralog.operators.prepare import derived_object_type
from agoralog.operators.quality import violations
from agoralog.schemas import LOG_COLUMNS, OBJECT_TYPES
from agoralog.sources.files import path_exists
from agoralog.sources.store import read_store, write_logs_partitioned

MISSPELT = {"registarion": "registration"}
AROUND = " \t\r\n"
KEY = ["user_id", "log_time"]


@dataclass
class Repairs:
    """Events repaired and stored, with the columns changed, and those still in quarantine, with their rules."""

    repaired: DataFrame
    quarantined: DataFrame


def repair_events(rejected: DataFrame) -> DataFrame:
    """Rejected rows with slips in their values put right, and ``repairs``: the changed columns, in alphabetical order.

    Event types, object types and responses lose blanks around them and become
    lower case, and a known misspelling is replaced. Missing details become an
    empty object, and an unknown object type becomes the one the event implies.
    Nothing else is guessed.
    """
    old = F.struct(*LOG_COLUMNS)
    tidy = {c: F.lower(F.btrim(F.col(c), F.lit(AROUND))) for c in ("event_type", "object_type", "server_response")}
    rows = rejected.select(old.alias("_old"), *[tidy.get(c, F.col(c)).alias(c) for c in LOG_COLUMNS])
    rows = rows.replace(MISSPELT, subset=["event_type"]).fillna("{}", ["response_details"])
    unknown = F.col("object_type").isNotNull() & ~F.col("object_type").isin(*OBJECT_TYPES)
    rows = rows.withColumn("object_type", F.when(unknown, derived_object_type()).otherwise(F.col("object_type")))
    changed = [F.when(~F.col(c).eqNullSafe(F.col("_old")[c]), F.lit(c)) for c in sorted(LOG_COLUMNS)]
    return rows.withColumn("repairs", F.array_compact(F.array(*changed))).withColumn("violations", violations())


def repair_quarantined_logs(rejected: DataFrame, store: str, out: str) -> Repairs:
    """Add the rejected events that can be repaired to the store of valid ones; keep the others in quarantine.

    No stored ``(user_id, log_time)`` gets a second row. Of repaired rows that
    share one, the earliest arrival stays, then the least event type. Rows that
    lose their key stay in quarantine as ``duplicate_key``, the rest with the
    rules they still break.

    What is to be done is written below ``out`` before the store is touched.
    After a stop, a run with the same ``out`` goes on from there and adds only
    rows whose key the store still lacks, so none is lost or stored twice.
    """
    spark = rejected.sparkSession
    if not path_exists(spark, f"{out}/events/_SUCCESS"):
        rows = repair_events(rejected)
        fit = F.size("violations") == 0
        order = ["loaded_at", "event_type", *[c for c in LOG_COLUMNS if c not in (*KEY, "loaded_at", "event_type")]]
        place = F.row_number().over(Window.partitionBy(*KEY, fit).orderBy(*order))
        # The few keys in question go to the store's rows, not the other way round.
        keys = rows.filter(fit).select(*KEY).distinct()
        taken = read_store(spark, store).select(*KEY).join(keys, KEY, "left_semi").distinct().withColumn("_taken", F.lit(True))
        rows = rows.withColumn("_place", place).join(taken, KEY, "left")
        beaten = fit & (F.col("_taken").isNotNull() | (F.col("_place") > 1))
        rules = F.when(beaten, F.array(F.lit("duplicate_key"))).otherwise(F.col("violations"))
        # A row that stays in quarantine keeps its values as they came.
        stays = F.size("violations") > 0
        kept = [F.when(stays, F.col("_old")[c]).otherwise(F.col(c)).alias(c) for c in LOG_COLUMNS]
        split = rows.withColumn("violations", rules).select(*kept, "repairs", "violations")
        split.write.mode("overwrite").parquet(f"{out}/events")
    events = spark.read.parquet(f"{out}/events")
    repaired = events.filter(F.size("violations") == 0).drop("violations")
    stored = read_store(spark, store).select(*KEY).join(repaired.select(*KEY), KEY, "left_semi")
    write_logs_partitioned(repaired.join(stored, KEY, "left_anti"), store, mode="append")
    return Repairs(repaired=repaired, quarantined=events.filter(F.size("violations") > 0).drop("repairs"))


# Repaired events that take a free key.
REPAIR_QUARANTINED_LOGS_SQL = r"""
WITH flagged AS (
  SELECT *, coalesce(user_id IS NOT NULL AND log_time IS NOT NULL AND response_details IS NOT NULL
    AND event_type IN ('first_visit', 'registration', 'login', 'logout', 'create_topic', 'view_topic', 'delete_topic', 'write_message')
    AND server_response IN ('success', 'error') AND (object_type IS NULL OR object_type IN ('topic', 'message')), FALSE) AS fine
  FROM logs
),
a AS (
  SELECT user_id, object_id, log_time, loaded_at, event_type AS e0, object_type AS o0, server_response AS s0, response_details AS d0,
    replace(lower(trim(event_type, E' \t\r\n')), 'registarion', 'registration') AS event_type,
    lower(trim(object_type, E' \t\r\n')) AS o1, lower(trim(server_response, E' \t\r\n')) AS server_response,
    coalesce(response_details, '{}') AS response_details
  FROM flagged WHERE NOT fine
),
b AS (
  SELECT *, CASE WHEN o1 IS NULL OR o1 IN ('topic', 'message') THEN o1
                 WHEN contains(event_type, 'topic') THEN 'topic' WHEN contains(event_type, 'message') THEN 'message' END AS object_type
  FROM a
),
c AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, log_time ORDER BY loaded_at, event_type) AS place FROM b
  WHERE user_id IS NOT NULL AND log_time IS NOT NULL AND server_response IN ('success', 'error')
    AND event_type IN ('first_visit', 'registration', 'login', 'logout', 'create_topic', 'view_topic', 'delete_topic', 'write_message')
)
SELECT user_id, event_type, object_type, object_id, server_response, response_details, log_time, loaded_at,
  list_filter([CASE WHEN event_type IS DISTINCT FROM e0 THEN 'event_type' END, CASE WHEN object_type IS DISTINCT FROM o0 THEN 'object_type' END,
    CASE WHEN d0 IS NULL THEN 'response_details' END, CASE WHEN server_response IS DISTINCT FROM s0 THEN 'server_response' END],
    lambda x: x IS NOT NULL) AS repairs
FROM c ANTI JOIN (FROM flagged WHERE fine) USING (user_id, log_time) WHERE place = 1"""
