"""Store constraints as Spark jobs: keys, references, formats, account deletion and upserts.

A relational store would enforce these as constraints; on Parquet files
they are checks. Each aggregates per value before any join, so a hot
account's rows are combined map-side and never meet in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agoralog.functions.columns import UUID_PATTERN
from agoralog.schemas import EMAIL_MAX_CHARS, REQUIRED_COLUMNS, USERNAME_MAX_CHARS


def check_required(rows: DataFrame, table: str) -> DataFrame:
    """The rows of a forum table with NULL in a required column; ``missing`` names those columns."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS[table]]))
    return rows.withColumn("missing", missing).filter(F.size("missing") > 0)


def rows_without_required(users: DataFrame, topics: DataFrame, messages: DataFrame) -> DataFrame:
    """``(table_name, row_id, missing)`` of every account, topic and message that lacks a required value.

    Empty text is a value. Anonymous visitors without a creation time are listed.
    """
    parts = [(users, "users", "user_id"), (topics, "topics", "id"), (messages, "messages", "id")]
    return reduce(
        DataFrame.unionByName,
        [check_required(t, name).select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "missing") for t, name, key in parts],
    )


def check_primary_key(logs: DataFrame, keys=("user_id", "log_time")) -> DataFrame:
    """Key groups used more than once or with a NULL part, with their row counts."""
    keys = list(keys)
    counts = logs.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return counts.filter((F.col("rows") > 1) | null_part)


def _orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    per_value = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    keys = parent.select(F.col(parent_key).alias("missing_value")).filter(F.col("missing_value").isNotNull())
    return per_value.join(keys, "missing_value", "left_anti").select(
        F.lit(relation).alias("relation"), "missing_value", "rows"
    )


def check_foreign_key(logs: DataFrame, users: DataFrame, topics: DataFrame, messages: DataFrame) -> DataFrame:
    """References to accounts and topics that do not exist; NULL references pass."""
    parts = [
        _orphans(logs, "user_id", users, "user_id", "logs.user_id"),
        _orphans(topics, "user_id", users, "user_id", "topics.user_id"),
        _orphans(messages, "user_id", users, "user_id", "messages.user_id"),
        _orphans(messages, "topic_id", topics, "id", "messages.topic_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _failing(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """``(table_name, column_name, value, rows)`` for the values failing their column's check.

    All checks of a table run in one scan: each row yields the (column,
    value) pairs it fails, and one aggregate counts them, combining
    repeats map-side.
    """
    failed = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(column).isNotNull() & bad,
                    F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value")),
                )
                for column, bad in checks
            ]
        )
    )
    return (
        df.select(F.explode(failed).alias("f"))
        .groupBy("f.column_name", "f.value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
    )


def _not_uuid(column: str) -> Column:
    return ~F.col(column).rlike(UUID_PATTERN)


def is_json(column: str) -> Column:
    """Whether a text is one well-formed JSON value; false for NULL.

    The parser stops after the first value, so the text must also parse as an
    array's only element and as an object's only field.
    """
    text = F.col(column)
    forms = (text, F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"v":'), text, F.lit("}")))
    return reduce(lambda a, b: a & b, [F.try_parse_json(form).isNotNull() for form in forms])


def check_formats(logs: DataFrame, users: DataFrame, topics: DataFrame, messages: DataFrame) -> DataFrame:
    """Malformed UUIDs, over-long names and e-mails, and response details that are not JSON."""
    parts = [
        _failing(
            logs,
            "logs",
            [
                ("user_id", _not_uuid("user_id")),
                ("object_id", _not_uuid("object_id")),
                ("response_details", ~is_json("response_details")),
            ],
        ),
        _failing(
            users,
            "users",
            [
                ("user_id", _not_uuid("user_id")),
                ("username", F.char_length("username") > USERNAME_MAX_CHARS),
                ("email", F.char_length("email") > EMAIL_MAX_CHARS),
            ],
        ),
        _failing(topics, "topics", [("id", _not_uuid("id")), ("user_id", _not_uuid("user_id"))]),
        _failing(
            messages,
            "messages",
            [("id", _not_uuid("id")), ("topic_id", _not_uuid("topic_id")), ("user_id", _not_uuid("user_id"))],
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def register_unknown_users(users: DataFrame, logs: DataFrame) -> DataFrame:
    """The users table plus a placeholder anonymous account per unknown log ``user_id``.

    The placeholder's ``created_at`` is the id's earliest non-NULL event time.
    Merging the result again adds nothing.
    """
    seen = logs.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("log_time").alias("created_at"))
    unknown = seen.join(users.select("user_id"), "user_id", "left_anti")
    placeholders = unknown.select(
        "user_id",
        F.lit(None).cast("string").alias("username"),
        F.lit(None).cast("string").alias("email"),
        "created_at",
    )
    return users.select("user_id", "username", "email", "created_at").unionByName(placeholders)


def deletion_outcomes(
    requests: DataFrame, users: DataFrame, logs: DataFrame, topics: DataFrame, messages: DataFrame
) -> DataFrame:
    """``(user_id, status, messages_detached)`` for every distinct requested account.

    ``unknown``: no users row. ``blocked``: still referenced by the log or a
    topic. ``deleted``: otherwise; its messages are detached.
    """
    ids = requests.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    known = users.select("user_id").join(ids, "user_id", "left_semi").withColumn("_known", F.lit(True))
    log_refs = logs.select("user_id").join(ids, "user_id", "left_semi").distinct()
    topic_refs = topics.select("user_id").join(ids, "user_id", "left_semi").distinct()
    refs = log_refs.unionByName(topic_refs).distinct().withColumn("_referenced", F.lit(True))
    msg_counts = (
        messages.select("user_id")
        .join(ids, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_messages"))
    )
    joined = ids.join(known, "user_id", "left").join(refs, "user_id", "left").join(msg_counts, "user_id", "left")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown"))
        .when(F.col("_referenced").isNotNull(), F.lit("blocked"))
        .otherwise(F.lit("deleted"))
    )
    out = joined.withColumn("status", status)
    detached = F.when(F.col("status") == "deleted", F.coalesce(F.col("_messages"), F.lit(0))).otherwise(F.lit(0))
    return out.select("user_id", "status", detached.cast("long").alias("messages_detached"))


def apply_deletions(outcomes: DataFrame, users: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users without deleted accounts, and messages with deleted authors set to NULL."""
    deleted = outcomes.filter(F.col("status") == "deleted").select("user_id")
    kept_users = users.join(deleted, "user_id", "left_anti").select(*users.columns)
    flagged = deleted.withColumn("_deleted", F.lit(True))
    detached = messages.join(flagged, "user_id", "left").select(
        *[
            (F.when(F.col("_deleted"), F.lit(None).cast("string")).otherwise(F.col("user_id")).alias("user_id"))
            if c == "user_id"
            else F.col(c)
            for c in messages.columns
        ]
    )
    return kept_users, detached


# Accounts, topics and messages without a required value.
CHECK_REQUIRED_SQL = """
SELECT 'users' AS table_name, user_id AS row_id,
  list_filter([CASE WHEN created_at IS NULL THEN 'created_at' END, CASE WHEN user_id IS NULL THEN 'user_id' END], lambda x: x IS NOT NULL) AS missing
FROM users WHERE user_id IS NULL OR created_at IS NULL
UNION ALL
SELECT 'topics', id, list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN title IS NULL THEN 'title' END], lambda x: x IS NOT NULL)
FROM topics WHERE id IS NULL OR title IS NULL
UNION ALL
SELECT 'messages', id, list_filter([CASE WHEN content IS NULL THEN 'content' END, CASE WHEN id IS NULL THEN 'id' END], lambda x: x IS NOT NULL)
FROM messages WHERE id IS NULL OR content IS NULL"""

# Duplicated or incomplete (user_id, log_time) keys.
CHECK_PRIMARY_KEY_SQL = """
SELECT user_id, log_time, count(*) AS rows FROM logs GROUP BY ALL
HAVING count(*) > 1 OR user_id IS NULL OR log_time IS NULL"""

# References to missing accounts and topics.
CHECK_FOREIGN_KEY_SQL = """
SELECT 'logs.user_id' AS relation, user_id AS missing_value, count(*) AS rows FROM logs
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) GROUP BY 2
UNION ALL
SELECT 'topics.user_id', user_id, count(*) FROM topics
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) GROUP BY 2
UNION ALL
SELECT 'messages.user_id', user_id, count(*) FROM messages
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) GROUP BY 2
UNION ALL
SELECT 'messages.topic_id', topic_id, count(*) FROM messages
WHERE topic_id IS NOT NULL AND topic_id NOT IN (SELECT id FROM topics WHERE id IS NOT NULL) GROUP BY 2"""

_UUID_SQL = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"

# Malformed identifiers, over-long names and e-mails, and details that are not JSON.
CHECK_FORMATS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t} "
        f"WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, {_UUID_SQL}) GROUP BY {c}"
        for t, c in [
            ("logs", "user_id"),
            ("logs", "object_id"),
            ("users", "user_id"),
            ("topics", "id"),
            ("topics", "user_id"),
            ("messages", "id"),
            ("messages", "topic_id"),
            ("messages", "user_id"),
        ]
    ]
    + [
        "SELECT 'users', 'username', username, count(*) FROM users WHERE length(username) > 50 GROUP BY username",
        "SELECT 'users', 'email', email, count(*) FROM users WHERE length(email) > 100 GROUP BY email",
        "SELECT 'logs', 'response_details', response_details, count(*) FROM logs "
        "WHERE response_details IS NOT NULL AND NOT json_valid(response_details) GROUP BY response_details",
    ]
)
