"""Small hand-made forum tables for tests (all rows are made up for the tests)."""

import datetime as dt

from agoralog.schemas import LOGS, USERS


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def obj_type(event_type):
    if event_type is None:
        return None
    if "topic" in event_type:
        return "topic"
    if "message" in event_type:
        return "message"
    return None


def log_rows(spark, rows):
    """rows: (user, 'MM-DD HH:MM:SS' in 2026, event_type, response) tuples."""
    out = []
    for i, (user, when, event_type, response) in enumerate(rows):
        t = dt.datetime.strptime(f"2026-{when}", "%Y-%m-%d %H:%M:%S")
        ot = obj_type(event_type)
        out.append(
            (
                uid(user) if isinstance(user, int) else user,
                event_type,
                ot,
                None if ot is None else f"{i:08d}-0000-4000-8000-{i:012d}",
                response,
                "{}",
                t,
                t + dt.timedelta(seconds=30),
            )
        )
    return spark.createDataFrame(out, LOGS)


def user_rows(spark, registered, anonymous=()):
    out = [(uid(n), f"user{n}", f"user{n}@example.com", dt.datetime(2026, 1, 1)) for n in registered]
    out += [(uid(n), None, None, None) for n in anonymous]
    return spark.createDataFrame(out, USERS)


# A two-day log whose every metric can be checked by hand: u1, u2 and u4 are
# registered, u3 is an anonymous visitor.
GOLDEN = [
    (1, "06-10 08:00:00", "registration", "success"),
    (1, "06-10 08:01:00", "login", "success"),
    (1, "06-10 08:05:00", "create_topic", "success"),
    (1, "06-10 08:11:00", "logout", "success"),
    (2, "06-10 09:00:00", "registration", "success"),
    (3, "06-10 10:00:00", "first_visit", "success"),
    (3, "06-10 10:05:00", "write_message", "success"),
    (4, "06-10 12:00:00", "first_visit", "success"),
    (1, "06-10 23:50:00", "login", "success"),
    (1, "06-11 00:10:00", "logout", "success"),
    (1, "06-11 00:20:00", "logout", "success"),
    (1, "06-11 09:00:00", "login", "success"),
    (1, "06-11 09:01:00", "create_topic", "success"),
    (1, "06-11 09:02:00", "create_topic", "error"),
    (1, "06-11 09:03:00", "write_message", "success"),
    (1, "06-11 09:05:01", "logout", "success"),
    (3, "06-11 10:00:00", "create_topic", "error"),
    (3, "06-11 10:01:00", "write_message", "success"),
    (3, "06-11 10:02:00", "write_message", "error"),
    (4, "06-11 11:00:00", "registration", "success"),
    (4, "06-11 11:01:00", "write_message", "success"),
    (4, "06-11 11:02:00", "logout", "success"),
]
