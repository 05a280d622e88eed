"""Account maintenance jobs that rewrite the users and messages tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from agoralog.operators.integrity import apply_deletions, deletion_outcomes, register_unknown_users
from agoralog.schemas import MESSAGES, USERS


def merge_unknown_users(users: DataFrame, logs: DataFrame, target: str) -> DataFrame:
    """Write the users table with a placeholder for every unknown log account; return it read back.

    The target must not be the folder ``users`` was read from: the merged
    table is written next to it, and merging the result again adds nothing.
    """
    register_unknown_users(users, logs).write.mode("overwrite").parquet(target)
    return users.sparkSession.read.schema(USERS).parquet(target)


@dataclass
class DeletionResult:
    outcomes: DataFrame
    users: DataFrame
    messages: DataFrame


def delete_users(
    requests: DataFrame, users: DataFrame, logs: DataFrame, topics: DataFrame, messages: DataFrame, target: str
) -> DeletionResult:
    """Carry out deletion requests into ``target``: ``outcomes/``, ``users/`` and ``messages/``.

    Deleted accounts leave the users table and their messages keep every
    column but ``user_id``, which becomes NULL; blocked and unknown accounts
    change nothing. The outcomes are written first and the rewritten tables
    are derived from the stored outcomes, so all three agree.
    """
    spark = users.sparkSession
    deletion_outcomes(requests, users, logs, topics, messages).write.mode("overwrite").parquet(f"{target}/outcomes")
    outcomes = spark.read.parquet(f"{target}/outcomes")
    kept_users, detached = apply_deletions(outcomes, users, messages)
    kept_users.write.mode("overwrite").parquet(f"{target}/users")
    detached.write.mode("overwrite").parquet(f"{target}/messages")
    return DeletionResult(
        outcomes=outcomes,
        users=spark.read.schema(USERS).parquet(f"{target}/users"),
        messages=spark.read.schema(MESSAGES).parquet(f"{target}/messages"),
    )


# Users plus one placeholder per unknown non-NULL log account.
REGISTER_UNKNOWN_USERS_SQL = """
SELECT user_id, username, email, created_at FROM users
UNION ALL
SELECT user_id, NULL, NULL, min(log_time) FROM logs
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
GROUP BY user_id"""

# Outcome of each distinct requested deletion.
DELETE_USERS_SQL = """
WITH ids AS (SELECT DISTINCT user_id FROM deletion_requests WHERE user_id IS NOT NULL)
SELECT i.user_id,
  CASE WHEN i.user_id NOT IN (SELECT user_id FROM users) THEN 'unknown'
       WHEN i.user_id IN (SELECT user_id FROM logs WHERE user_id IS NOT NULL)
         OR i.user_id IN (SELECT user_id FROM topics WHERE user_id IS NOT NULL) THEN 'blocked'
       ELSE 'deleted' END AS status,
  CASE WHEN i.user_id IN (SELECT user_id FROM users)
        AND i.user_id NOT IN (SELECT user_id FROM logs WHERE user_id IS NOT NULL)
        AND i.user_id NOT IN (SELECT user_id FROM topics WHERE user_id IS NOT NULL)
       THEN (SELECT count(*) FROM messages m WHERE m.user_id = i.user_id) ELSE 0 END AS messages_detached
FROM ids i"""
