"""Declared schemas and vocabularies of the forum tables.

Parquet and JDBC readers drop ``NOT NULL`` constraints, so every constraint
the store declares (keys, domains, required columns) is enforced by the
operators in :mod:`agoralog.operators.quality`, not by these types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eight event names of the forum log, in their declared order.
EVENT_TYPES = (
    "first_visit",
    "registration",
    "login",
    "logout",
    "create_topic",
    "view_topic",
    "delete_topic",
    "write_message",
)
# Events a registered account may produce.
REGISTERED_EVENTS = ("login", "logout", "create_topic", "view_topic", "delete_topic", "write_message")
# Events an anonymous visitor may produce, and those it is refused.
ANONYMOUS_ALLOWED_EVENTS = ("first_visit", "registration", "view_topic", "write_message")
ANONYMOUS_DENIED_EVENTS = ("create_topic", "delete_topic")
# Events that open and close a login session.
AUTH_EVENTS = ("login", "logout")
# Values of the polymorphic object reference and of the server response.
OBJECT_TYPES = ("topic", "message")
SERVER_RESPONSES = ("success", "error")

# Declared column widths of the users table, in characters.
USERNAME_MAX_CHARS = 50
EMAIL_MAX_CHARS = 100

LOG_COLUMNS = (
    "user_id",
    "event_type",
    "object_type",
    "object_id",
    "server_response",
    "response_details",
    "log_time",
    "loaded_at",
)

LOGS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("event_type", StringType()),
        StructField("object_type", StringType()),
        StructField("object_id", StringType()),
        StructField("server_response", StringType()),
        StructField("response_details", StringType()),
        StructField("log_time", TimestampNTZType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

USERS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("username", StringType()),
        StructField("email", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

TOPICS = StructType(
    [
        StructField("id", StringType()),
        StructField("user_id", StringType()),
        StructField("title", StringType()),
        StructField("is_deleted", BooleanType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

MESSAGES = StructType(
    [
        StructField("id", StringType()),
        StructField("topic_id", StringType()),
        StructField("user_id", StringType()),
        StructField("content", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

DELETION_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", StringType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("source", StringType()),
        StructField("note", StringType()),
    ]
)

REPORT_REQUESTS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("start_day", DateType()),
        StructField("end_day", DateType()),
        StructField("trigger", StringType()),
        StructField("params", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "users": USERS,
    "logs": LOGS,
    "topics": TOPICS,
    "messages": MESSAGES,
    "deletion_requests": DELETION_REQUESTS,
    "report_requests": REPORT_REQUESTS,
}

# Columns the event-log validator requires to be present and non-NULL.
LOG_REQUIRED_COLUMNS = ("user_id", "event_type", "server_response", "response_details", "log_time")

# Columns that may not be NULL in a table, in alphabetical order for all but the log.
REQUIRED_COLUMNS = {
    "logs": LOG_REQUIRED_COLUMNS,
    "users": ("created_at", "user_id"),
    "topics": ("id", "title"),
    "messages": ("content", "id"),
}

# The declared event-log schema an incoming frame is conformed to.
DECLARED_LOG_COLUMNS = StructType([f for f in LOGS.fields if f.name != "loaded_at"])

# Type of the rule-name list carried by quarantined rows.
VIOLATIONS = ArrayType(StringType())
