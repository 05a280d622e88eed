"""Visits, growth, reconciliation, repairs, archiving and acceptance on small hand-made tables (all rows are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agoralog.operators import activity, lifecycle, reconcile
from agoralog.plans import acceptance, repairs
from agoralog.schemas import LOGS, MESSAGES, TOPICS
from forum_rows import log_rows, uid, user_rows

DAY = dt.datetime(2026, 6, 10)


def events(spark, rows, registered=()):
    users = user_rows(spark, registered, {r[0] for r in rows} - set(registered))
    return activity.whole_log_events(log_rows(spark, rows), users)


def test_a_visit_ends_after_more_than_the_idle_time(spark):
    rows = [
        (1, "06-10 23:20:00", "login", "success"),
        (1, "06-10 23:50:00", "view_topic", "success"),
        (1, "06-11 00:20:00", "logout", "success"),
        (1, "06-11 00:50:01", "view_topic", "success"),
        (1, "06-11 00:55:00", "write_message", "error"),
        (2, "06-10 08:00:00", "first_visit", "success"),
    ]
    found = lifecycle.visits(events(spark, rows, [1])).orderBy("user_id", "visit_start").collect()
    assert [(r.duration_sec, r.events, r.entry_event, r.exit_event, r.is_registered) for r in found] == [
        (3600.0, 3, "login", "logout", True),
        (299.0, 2, "view_topic", "write_message", True),
        (0.0, 1, "first_visit", "first_visit", False),
    ]
    assert lifecycle.visits(events(spark, rows), idle_minutes=1).count() == 6
    assert lifecycle.visits(events(spark, rows), idle_minutes=31).count() == 2


def test_events_around_a_registration(spark):
    rows = [
        (1, "06-09 08:00:00", "first_visit", "success"),
        (1, "06-10 08:10:00", "write_message", "success"),
        (1, "06-10 08:20:00", "registration", "error"),
        (1, "06-10 08:30:00", "registration", "success"),
        (1, "06-10 08:40:00", "write_message", "error"),
        (1, "06-12 08:00:00", "registration", "success"),
        (2, "06-10 08:00:00", "registration", "error"),
        (3, "06-10 08:00:00", "registration", "success"),
    ]
    found = {r.user_id: tuple(r)[2:] for r in lifecycle.registration_effect(events(spark, rows, [1, 2, 3])).collect()}
    assert found == {uid(1): (3, 2, 1, 1, 88200.0), uid(3): (0, 0, 0, 0, 0.0)}


def test_weekly_growth(spark):
    weeks = {1: "06-01 06-08 06-22", 2: "06-02 06-23", 3: "06-09", 4: "06-22 06-28"}
    rows = [(user, f"{day} 10:00:00", "view_topic", "success") for user, days in weeks.items() for day in days.split()]
    found = {r.week.day: tuple(r)[1:] for r in lifecycle.growth_accounting(events(spark, rows)).collect()}
    assert found == {1: (2, 2, 0, 0, 0), 8: (2, 1, 1, 0, 1), 22: (3, 1, 0, 2, 0)}


def test_reasons_come_from_whole_json_objects_only(spark):
    details = ['{"code": 404, "reason": "not \\u0066ound"}', '{"code": "404", "x": 1}', '{"code": null}', "{", '{"code": 1} x', '["code"]', '"code"', "12"]
    times = [DAY + dt.timedelta(minutes=i) for i in range(len(details))]
    logs = spark.createDataFrame([(uid(1), "view_topic", "topic", None, "error", d, t, t) for d, t in zip(details, times)], LOGS)
    found = activity.error_reasons(logs, user_rows(spark, [1])).collect()
    assert sorted((r.code or "", r.reason or "", r.errors, r.users) for r in found) == [
        ("", "", 6, 1),
        ("404", "", 1, 1),
        ("404", "not found", 1, 1),
    ]


def test_every_issue_between_log_and_tables(spark):
    def event(kind, object_id, user=1, response="success"):
        return (uid(user), kind, None, object_id, response, "{}", DAY, DAY)

    old = dt.datetime(2026, 4, 1)
    logs = [
        event("create_topic", "A1"), event("create_topic", "a1", 2), event("create_topic", "lost"), event("write_message", "lost"),
        event("create_topic", "b1"), event("delete_topic", "B1", 9), event("create_topic", "refused", response="error"), event("delete_topic", "gone"),
    ]
    topics = [("a1", uid(2), "t", None, DAY), ("b1", uid(9), "t", None, DAY), ("old", None, "t", True, old), ("new", None, "t", True, DAY)]
    messages = [("a1", None, uid(1), "", None), ("m1", None, uid(1), "", DAY)]
    found = reconcile.reconcile_content(spark.createDataFrame(logs, LOGS), spark.createDataFrame(topics, TOPICS), spark.createDataFrame(messages, MESSAGES))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("message", "lost", "missing_row"),
        ("message", "m1", "missing_event"),
        ("topic", "b1", "author_differs"),
        ("topic", "b1", "not_marked_deleted"),
        ("topic", "lost", "missing_row"),
        ("topic", "new", "deleted_without_event"),
        ("topic", "new", "missing_event"),
    ]


@pytest.mark.parametrize("rows", [True, False])
def test_acceptance_splits_every_table(spark, tmp_path, rows):
    logs = log_rows(
        spark,
        [
            (1, "06-10 08:00:00", "login", "success"),
            (1, "06-10 08:00:00", "login", "success"),
            (1, "06-10 08:01:00", "create_topic", "success"),
            (2, "06-10 08:00:00", "create_topic", "error"),
            (3, "06-10 08:00:00", "create_topic", "maybe"),
            (3, "06-10 08:02:00", "logout", "success"),
        ],
    )
    topics = spark.createDataFrame([("t", uid(1), "x", None, None), ("u", uid(3), "x", None, None), ("v", None, "x", None, None)], TOPICS)
    messages = spark.createDataFrame([("m", "t", uid(1), "", None), ("n", "none", uid(3), "", None)], MESSAGES)
    tables = [user_rows(spark, [1], [2]), topics, messages, logs]
    found = acceptance.validate_dataset(*[t if rows else t.limit(0) for t in tables], str(tmp_path / "out"))
    counts = {(r.table_name, r.rule): (r.checked, r.failed) for r in found.rules.collect()}
    assert len(counts) == sum(map(len, acceptance.RULES.values()))
    if not rows:
        assert set(counts.values()) == {(0, 0)}
        return
    assert {k: v for k, v in counts.items() if v[1]} == {
        ("topics", "unknown_user_id"): (3, 1),
        ("messages", "unknown_user_id"): (2, 1),
        ("messages", "unknown_topic_id"): (2, 1),
        ("logs", "bad_server_response"): (6, 1),
        ("logs", "duplicate_key"): (6, 1),
        ("logs", "unknown_user_id"): (6, 2),
        ("logs", "login_required"): (6, 2),
        ("logs", "anonymous_topic"): (6, 1),
    }
    assert found.clean["logs"].count() == 2
    worst = found.rejected["logs"].orderBy(F.size("violations").desc(), "user_id").first()
    assert sorted(worst.violations) == ["anonymous_topic", "login_required"]
    assert found.rejected["messages"].first().violations == ["unknown_user_id", "unknown_topic_id"]
