"""Copies of the forum tables in which people can no longer be recognised."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agoralog.functions.pseudonyms import pseudonym
from agoralog.operators.integrity import deletion_outcomes
from agoralog.schemas import LOGS, TABLE_SCHEMAS, USERS


def _renamed(name: str) -> Column:
    """``name`` in place of every username; accounts without one stay anonymous."""
    return F.when(F.col("username").isNotNull(), F.lit(name))


@dataclass
class AnonymousCopy:
    users: DataFrame
    logs: DataFrame


def anonymize_dataset(users: DataFrame, logs: DataFrame, secret: str, target: str) -> AnonymousCopy:
    """Write copies of the accounts and the log that name nobody to ``target``; return them read back.

    Accounts and objects get new ids, usernames and e-mails go, and all else stays,
    so reports over the copies show the same figures. The same secret gives the
    same ids in every run. Account ids are told apart by letter case, object
    ids are not. Ids within ``response_details`` are not looked for.
    """
    account = pseudonym(F.col("user_id"), secret, "account")
    copied_users = users.withColumns({"user_id": account, "username": _renamed("member"), "email": F.lit(None).cast("string")})
    copied_logs = logs.withColumns({"user_id": account, "object_id": pseudonym(F.lower("object_id"), secret, "object")})
    copied_users.write.mode("overwrite").parquet(f"{target}/users")
    copied_logs.write.mode("overwrite").parquet(f"{target}/logs")
    read = users.sparkSession.read
    return AnonymousCopy(users=read.schema(USERS).parquet(f"{target}/users"), logs=read.schema(LOGS).parquet(f"{target}/logs"))


@dataclass
class Erasure:
    accounts: DataFrame
    tables: dict[str, DataFrame]


def erase_blocked_accounts(
    requests: DataFrame, users: DataFrame, logs: DataFrame, topics: DataFrame, messages: DataFrame, secret: str, target: str
) -> Erasure:
    """Give accounts that cannot be deleted a new id everywhere and drop their names; write all four tables to ``target``.

    These are the requested accounts that the log or a topic still refers to.
    ``accounts`` tells for each old id how many rows of each table changed.

    New ids come from ``secret``, which must be random and used for this one job.
    No list of old and new ids is ever stored. After a stop, run the job again
    with the same secret: every table gets the same new ids. Destroy the secret
    when the job is done; from then on nothing links the new ids to the old ones.
    """
    spark = users.sparkSession
    blocked = deletion_outcomes(requests, users, logs, topics, messages).filter(F.col("status") == "blocked").select("user_id")
    sources = {"log_events": logs, "topics": topics, "messages": messages}
    rows = None
    for name, table in sources.items():
        part = table.select("user_id", F.lit(name).alias("source"))
        rows = part if rows is None else rows.unionByName(part)
    counts = [F.count_if(F.col("source") == name).alias(name) for name in sources]
    # Every blocked account has a row in the log or in a topic.
    rows.join(blocked, "user_id", "left_semi").groupBy("user_id").agg(*counts).write.mode("overwrite").parquet(f"{target}/accounts")
    accounts = spark.read.parquet(f"{target}/accounts")

    erased = accounts.select("user_id", F.lit(True).alias("_erased"))
    new_id = F.when(F.col("_erased"), pseudonym(F.col("user_id"), secret, "erased")).otherwise(F.col("user_id"))
    tables = {}
    for name, table in {"users": users, "logs": logs, "topics": topics, "messages": messages}.items():
        marked = table.join(erased, "user_id", "left")
        if name == "users":
            marked = marked.withColumns(
                {
                    "username": F.when(F.col("_erased"), _renamed("deleted")).otherwise(F.col("username")),
                    "email": F.when(F.col("_erased").isNull(), F.col("email")),
                }
            )
        marked.withColumn("user_id", new_id).select(*table.columns).write.mode("overwrite").parquet(f"{target}/{name}")
        tables[name] = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{target}/{name}")
    return Erasure(accounts=accounts, tables=tables)


# Requested accounts that the log or a topic names, with their rows in each table.
ERASE_BLOCKED_ACCOUNTS_SQL = """
SELECT u.user_id, (SELECT count(*) FROM logs l WHERE l.user_id = u.user_id) AS log_events,
  (SELECT count(*) FROM topics t WHERE t.user_id = u.user_id) AS topics,
  (SELECT count(*) FROM messages m WHERE m.user_id = u.user_id) AS messages
FROM (SELECT DISTINCT user_id FROM users WHERE user_id IN (SELECT user_id FROM deletion_requests)) u
WHERE u.user_id IN (SELECT user_id FROM logs) OR u.user_id IN (SELECT user_id FROM topics)"""
