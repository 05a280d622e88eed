"""Anonymous copies, erased accounts, topic upkeep, arrival times and store compaction (all rows are made up for the tests)."""

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from agoralog import from_folder
from agoralog.functions.columns import UUID_PATTERN
from agoralog.functions.pseudonyms import pseudonym
from agoralog.operators import activity, arrivals, lifecycle, metrics
from agoralog.plans import privacy, topics
from agoralog.plans.periods import observed_period
from agoralog.schemas import LOGS, TOPICS
from agoralog.sources import compaction
from agoralog.sources.tables import forum_tables
from forum_rows import uid, user_rows
from helpers import assert_matches_sql, assert_same_rows, spark_rows

DAY = dt.datetime(2026, 6, 10)
CASES = {
    "next_topics": lifecycle.NEXT_TOPICS_SQL,
    "report_ready_times": arrivals.REPORT_READY_TIMES_SQL,
    "sync_topics": topics.SYNC_TOPICS_SQL,
    "erase_blocked_accounts": privacy.ERASE_BLOCKED_ACCOUNTS_SQL,
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(getattr(from_folder, name)(spark, folder), CASES[name], folder)


def test_pseudonyms_are_keyed_hashes(spark):
    values = [("a",), ("A",), ("",), ("é\n",), (None,)]
    found = spark.createDataFrame(values, "v string").select("v", pseudonym(F.col("v"), "made up", "account").alias("id")).collect()
    key = hashlib.sha256(b"made up").digest()
    for row in found:
        if row.v is None:
            assert row.id is None
            continue
        d = hmac.new(key, b"account:" + row.v.encode(), "sha256").hexdigest()
        assert row.id == f"{d[:8]}-{d[8:12]}-4{d[12:15]}-8{d[15:18]}-{d[18:30]}"
    with pytest.raises(ValueError):
        pseudonym(F.col("v"), "", "account")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_anonymous_copies_give_the_same_report(spark, request, tmp_path, which):
    t = forum_tables(spark, request.getfixturevalue(which))
    copy = privacy.anonymize_dataset(t.users, t.logs, "made up", str(tmp_path))
    period = observed_period(t.logs, t.users)
    want = metrics.daily_metrics(t.logs, t.users, *period)
    assert_same_rows(spark_rows(metrics.daily_metrics(copy.logs, copy.users, *period), want.columns), spark_rows(want, want.columns))
    assert copy.logs.count() == t.logs.count() and copy.users.count() == t.users.count()
    for old, new in ((t.logs, copy.logs), (t.users, copy.users)):
        assert old.agg(F.count_distinct("user_id")).first() == new.agg(F.count_distinct("user_id")).first()
        assert new.join(t.users, "user_id", "left_semi").isEmpty()
        assert new.filter(~F.col("user_id").rlike(UUID_PATTERN)).isEmpty()
    objects = [x.agg(F.count_distinct(F.lower("object_id"))).first() for x in (t.logs, copy.logs)]
    assert objects[0] == objects[1]
    assert {tuple(r) for r in copy.users.select("username", "email").distinct().collect()} <= {("member", None), (None, None)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_erased_accounts_leave_reports_unchanged(spark, request, tmp_path, which):
    t = forum_tables(spark, request.getfixturevalue(which))
    sources = {name: getattr(t, name) for name in ("users", "logs", "topics", "messages")}
    runs = [
        privacy.erase_blocked_accounts(t.deletion_requests, *sources.values(), "made up", str(tmp_path / f"run{n}")) for n in (1, 2)
    ]
    done = runs[0].tables
    for name, table in sources.items():
        assert done[name].count() == table.count()
        assert done[name].join(runs[0].accounts, "user_id", "left_semi").isEmpty()
        assert done[name].exceptAll(runs[1].tables[name]).isEmpty()
    period = observed_period(t.logs, t.users)
    want = metrics.daily_metrics(t.logs, t.users, *period)
    assert_same_rows(spark_rows(metrics.daily_metrics(done["logs"], done["users"], *period), want.columns), spark_rows(want, want.columns))
    again = privacy.erase_blocked_accounts(t.deletion_requests, *done.values(), "another", str(tmp_path / "again"))
    assert runs[0].accounts.count() > 0 and again.accounts.isEmpty()


def test_next_topic_follows_within_a_visit_only(spark):
    views = [
        (1, "08:50", "view_topic", "A"), (1, "09:05", "write_message", "m"), (1, "09:20", "view_topic", "b"), (1, "09:21", "view_topic", "B"),
        (1, "10:10", "view_topic", "c"), (1, "10:11", "view_topic", "gone"), (1, "10:12", "view_topic", "a"),
        (2, "23:59", "view_topic", "a"), (2, "23:59:30", "view_topic", "b"), (2, "23:59:40", "view_topic", "a"), (2, "23:59:50", "view_topic", "c"),
    ]
    rows = []
    for user, at, kind, target in views:
        t = DAY + dt.timedelta(**dict(zip(("hours", "minutes", "seconds"), map(int, at.split(":")))))
        rows.append((uid(user), kind, None, target, "success", "{}", t, t))
    table = spark.createDataFrame([("GONE", None, "t", True, None), ("a", None, "t", False, None)], TOPICS)
    events = activity.whole_log_events(spark.createDataFrame(rows, LOGS), user_rows(spark, [1, 2]))
    found = sorted(tuple(r) for r in lifecycle.next_topics(events, table).collect())
    assert found == [("a", 1, "b", 2), ("a", 2, "c", 1), ("b", 1, "a", 1)]
    assert lifecycle.next_topics(events, table, k=1).count() == 2


def test_ready_times_count_exactly(spark):
    rows = [(uid(1), "view_topic", None, None, "success", "{}", DAY + dt.timedelta(seconds=i), DAY + dt.timedelta(days=1, seconds=i)) for i in range(101)]
    users = user_rows(spark, [1])
    for n, place in ((100, 99), (101, 100)):
        events = activity.whole_log_events(spark.createDataFrame(rows[:n], LOGS), users)
        assert [tuple(r) for r in arrivals.report_ready_times(events).collect()] == [(DAY.date(), n, rows[place - 1][-1], rows[n - 1][-1])]
    assert arrivals.report_ready_times(events, share=1).first().ready_at == rows[100][-1]
    assert arrivals.report_ready_times(events.limit(0)).isEmpty()


def test_topics_are_synced_once(spark, sf001, tmp_path):
    t = forum_tables(spark, sf001)
    first = topics.sync_topics(t.topics, t.logs, t.users, str(tmp_path / "first"))
    second = topics.sync_topics(first, t.logs, t.users, str(tmp_path / "second"))
    assert first.exceptAll(second).isEmpty() and first.count() == second.count() == t.topics.count()
