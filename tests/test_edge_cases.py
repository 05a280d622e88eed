"""Edge cases with results written out by hand. All rows are made up for these tests."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from agoralog.functions.columns import truncated_mean_seconds
from agoralog.operators import audit, graph, metrics, quality
from agoralog.operators.integrity import check_formats, check_required
from agoralog.plans import requests
from agoralog.plans.periods import observed_period
from agoralog.schemas import LOGS, USERS
from agoralog.session import work_area
from agoralog.sources.tables import forum_tables

UUID = "0b7e6f4a-1c2d-4e3f-8a9b-0c1d2e3f4a5b"


def event(when, loaded=None, details="{}", user=UUID):
    return (user, "login", None, None, "success", details, when, loaded or when)


def test_a_log_loaded_in_bulk_keeps_its_whole_period(spark, sf001):
    t = forum_tables(spark, sf001)
    late = t.logs.withColumn("loaded_at", F.greatest("loaded_at", F.lit(dt.datetime(2026, 9, 20)).cast("timestamp_ntz")))
    assert observed_period(late, t.users) == observed_period(t.logs, t.users)


def test_formats(spark, sf001):
    t = forum_tables(spark, sf001)
    details = ["{}{}", '{"a":1}}', '{"a":1} x', '{"a":1,"a":2}', "[1]", "{"]
    rows = [event(dt.datetime(2026, 6, 1, i), details=d) for i, d in enumerate(details)]
    logs = spark.createDataFrame([*rows, event(dt.datetime(2026, 6, 2), user=UUID + "\n")], LOGS)
    bad = check_formats(logs, t.users.limit(0), t.topics.limit(0), t.messages.limit(0)).collect()
    found = {str(value) for row in bad for value in row}
    assert found & set(details) == {"{}{}", '{"a":1}}', '{"a":1} x', "{"} and UUID + "\n" in found


def test_empty_results_keep_their_columns(spark):
    good = spark.createDataFrame([event(dt.datetime(2026, 6, 1))], LOGS)
    rejected = quality.read_rejected(spark, quality.write_quarantine(good, work_area(spark, "test"))["rejected"])
    assert (rejected.count(), len(rejected.columns)) == (0, 9)
    assert requests.read_reports(spark, work_area(spark, "test")).columns == ["run_id", *metrics.DAILY_METRIC_COLUMNS]


def test_no_data_is_a_named_error(spark):
    with pytest.raises(metrics.NoDataError):
        metrics.require_data(spark.createDataFrame([], LOGS), dt.date(2026, 6, 1), dt.date(2026, 6, 2))


def test_means_of_very_long_durations(spark):
    row = spark.range(3).select(F.lit(9_000_000_000_000_000_000).cast("decimal(20,0)").alias("d"))
    mean = row.agg(truncated_mean_seconds(F.sum("d"), F.count("d")).alias("m"), truncated_mean_seconds(F.lit(2_999_999), F.lit(1)).alias("n"))
    assert tuple(mean.first()) == (9_000_000_000_000, 2)


def test_long_chains_are_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.component for r in graph.connected_components(edges).collect()} == {0}


def test_missing_required_columns_are_named(spark):
    topics = spark.createDataFrame([("a", "t"), ("b", None), (None, None)], "id string, title string")
    assert {(r.id, tuple(r.missing)) for r in check_required(topics, "topics").collect()} == {
        ("b", ("title",)),
        (None, ("id", "title")),
    }


def test_strict_validation_rejects_actions_without_a_login(spark):
    day = dt.datetime(2026, 6, 1)
    types = ["create_topic", "login", "create_topic", "logout"]
    rows = [(UUID, t, None, None, "success", "{}", day + dt.timedelta(hours=h), day) for h, t in enumerate(types)]
    logs = spark.createDataFrame(rows, LOGS)
    users = spark.createDataFrame([(UUID, *["Ann"] + [None] * (len(USERS) - 2))], USERS)
    assert quality.validate_logs(logs, users).count() == 4
    kept = quality.validate_logs(logs, users, strict=True).orderBy("log_time").collect()
    # The previous login or logout of an action at 2 and at 3 o'clock is the login at 1.
    assert [r.event_type for r in kept if r.event_type != "login"] == ["create_topic", "logout"]


def test_timeline_numbers_run_on_across_hours(spark):
    day = dt.datetime(2026, 6, 1)
    times = [day + dt.timedelta(minutes=m) for m in (0, 10, 59, 60, 61, 60 * 30)]
    timeline = audit.user_timeline(spark.createDataFrame([event(t) for t in reversed(times)], LOGS))
    assert [(r.seq, r.log_time) for r in timeline.orderBy("seq").collect()] == list(enumerate(times, 1))
