"""The acceptance check of a whole dataset, with clean and rejected rows written apart."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agoralog.operators.quality import RULE_NAMES, anonymous_topic, column_rules, login_required, violations
from agoralog.operators.sequence import ranked_previous_auth
from agoralog.operators.validation_sql import validated_sql
from agoralog.schemas import LOG_COLUMNS, TABLE_SCHEMAS

RULES = {
    "users": ("null_user_id",),
    "topics": ("null_id", "null_title", "unknown_user_id"),
    "messages": ("null_id", "null_content", "unknown_user_id", "unknown_topic_id"),
    "logs": (*RULE_NAMES, "unknown_user_id", "duplicate_key", "login_required", "anonymous_topic"),
}


@dataclass
class Acceptance:
    """``(table_name, rule, checked, failed)`` for every rule, and each table's clean and rejected rows as written."""

    rules: DataFrame
    clean: dict[str, DataFrame]
    rejected: dict[str, DataFrame]


def _missing(*columns: str) -> list[tuple[str, Column]]:
    return [(f"null_{c}", F.col(c).isNull()) for c in columns]


def _with_known(rows: DataFrame, column: str, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether ``column`` names a row of ``parent``."""
    known = parent.select(F.col(key).alias(column)).distinct().withColumn(flag, F.lit(True))
    return rows.join(known, column, "left")


def _unknown(column: str, flag: str) -> tuple[str, Column]:
    return f"unknown_{column}", F.col(column).isNotNull() & F.col(flag).isNull()


def _checked_logs(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Every log row with all rules it breaks, from one shuffle of the log."""
    valid = F.size("violations") == 0
    # Wrapped in a struct, the missing name of a visitor differs from a missing account.
    accounts = users.select("user_id", F.struct("username").alias("username"))
    ranked = ranked_previous_auth(logs.select(*LOG_COLUMNS).withColumn("violations", violations()), valid=valid, users=accounts)
    ranked = ranked.withColumns({"_known": F.col("username"), "username": F.col("username.username")})
    kept = valid & (F.col("_rank") == 1)
    more = [
        _unknown("user_id", "_known"),
        ("duplicate_key", valid & (F.col("_rank") > 1)),
        ("login_required", kept & login_required()),
        ("anonymous_topic", kept & anonymous_topic()),
    ]
    return ranked.select(*LOG_COLUMNS, violations([*column_rules(), *more]).alias("violations"))


def validate_dataset(users: DataFrame, topics: DataFrame, messages: DataFrame, logs: DataFrame, out: str) -> Acceptance:
    """Check all four tables as given: required and allowed values, references, keys and the strict login rule.

    A row that breaks any rule is written to ``<out>/<table>/status=rejected`` with
    ``violations``, the names of all rules it breaks; every other row to
    ``status=clean``. The counts are those of the written rows. An account
    without a creation time is no fault.
    """
    spark = users.sparkSession
    topics_known = _with_known(topics, "user_id", users, "user_id", "_user")
    messages_known = _with_known(_with_known(messages, "user_id", users, "user_id", "_user"), "topic_id", topics, "id", "_topic")
    checked = {
        "users": users.withColumn("violations", violations(_missing("user_id"))),
        "topics": topics_known.withColumn("violations", violations([*_missing("id", "title"), _unknown("user_id", "_user")])),
        "messages": messages_known.withColumn(
            "violations", violations([*_missing("id", "content"), _unknown("user_id", "_user"), _unknown("topic_id", "_topic")])
        ),
        "logs": _checked_logs(logs, users),
    }
    written, counts = {}, []
    for name, rows in checked.items():
        status = F.when(F.size("violations") == 0, F.lit("clean")).otherwise(F.lit("rejected")).alias("status")
        rows = rows.select(*TABLE_SCHEMAS[name].names, "violations", status)
        rows.write.mode("overwrite").partitionBy("status").parquet(f"{out}/{name}")
        written[name] = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
        # Every row counts once for its table (the rule without a name) and once for each rule that it breaks.
        marks = F.explode(F.concat(F.array(F.lit("")), "violations")).alias("rule")
        counts.append(written[name].select(F.lit(name).alias("table_name"), marks).groupBy("table_name", "rule").count())
    found = reduce(DataFrame.unionByName, counts)
    every = spark.createDataFrame([(t, r) for t, rules in RULES.items() for r in rules], "table_name string, rule string")
    totals = found.filter("rule = ''").select("table_name", F.col("count").alias("checked"))
    rules = every.join(totals, "table_name", "left").join(found.withColumnRenamed("count", "failed"), ["table_name", "rule"], "left")
    rules = rules.fillna(0, ["checked", "failed"]).select("table_name", "rule", "checked", "failed")
    rules.coalesce(1).write.mode("overwrite").parquet(f"{out}/rules")
    return Acceptance(
        rules=spark.read.parquet(f"{out}/rules"),
        clean={name: rows.filter("status = 'clean'").drop("violations", "status") for name, rows in written.items()},
        rejected={name: rows.filter("status = 'rejected'").drop("status") for name, rows in written.items()},
    )


def _validate_dataset_sql() -> str:
    outside = {
        "bad_event_type": "event_type NOT IN ('first_visit', 'registration', 'login', 'logout', 'create_topic', 'view_topic', 'delete_topic', 'write_message')",
        "bad_object_type": "object_type NOT IN ('topic', 'message')",
        "bad_server_response": "server_response NOT IN ('success', 'error')",
    }
    rules = [(t, f"null_{c}", f"{t} WHERE {c} IS NULL") for t, c in [("users", "user_id"), ("topics", "id"), ("topics", "title"), ("messages", "id"), ("messages", "content")]]
    rules += [("logs", f"null_{c}", f"logs WHERE {c} IS NULL") for c in ("event_type", "log_time", "response_details", "server_response", "user_id")]
    rules += [("logs", name, f"logs WHERE {test}") for name, test in outside.items()]
    rules += [(t, "unknown_user_id", f"{t} WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)") for t in ("logs", "topics", "messages")]
    rules += [
        ("messages", "unknown_topic_id", "messages WHERE topic_id IS NOT NULL AND topic_id NOT IN (SELECT id FROM topics WHERE id IS NOT NULL)"),
        ("logs", "login_required", "pk WHERE event_type IN ('logout', 'create_topic') AND prev_type IS DISTINCT FROM 'login'"),
        ("logs", "anonymous_topic", "pk LEFT JOIN users USING (user_id) WHERE event_type = 'create_topic' AND username IS NULL"),
    ]
    parts = [f"SELECT '{t}' AS table_name, '{r}' AS rule, (SELECT count(*) FROM {t}) AS checked, count(*) AS failed FROM {where}" for t, r, where in rules]
    parts.append("SELECT 'logs', 'duplicate_key', (SELECT count(*) FROM logs), (SELECT count(*) FROM s1) - (SELECT count(*) FROM k)")
    return "WITH " + validated_sql(period=False, lookback_days=None) + "\n" + "\nUNION ALL ".join(parts)


# Rows checked and failed for each table and rule.
VALIDATE_DATASET_SQL = _validate_dataset_sql()
