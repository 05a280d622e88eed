"""Laws the jobs obey over the shared tables."""

import datetime as dt

import pytest

from agoralog import from_folder
from agoralog.operators import metrics, quality
from agoralog.plans.periods import observed_period
from agoralog.sources.tables import forum_tables
from helpers import assert_same_rows, spark_rows


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = forum_tables(spark, sf001)
    start, end = observed_period(t.logs, t.users)
    base = metrics.daily_metrics(t.logs, t.users, start, end)
    cols = base.columns
    for n in (1, 13):
        again = metrics.daily_metrics(t.logs.repartition(n), t.users.repartition(n), start, end)
        assert_same_rows(spark_rows(again, cols), spark_rows(base, cols))


def test_range_run_equals_single_day_runs(spark, sf001):
    t = forum_tables(spark, sf001)
    start = dt.date(2026, 6, 1)
    end = dt.date(2026, 6, 5)
    ranged = spark_rows(metrics.daily_metrics(t.logs, t.users, start, end), ["day", "new_accounts", "anon_messages_pct",
                        "total_messages", "topics_growth_pct", "avg_session_duration_sec", "d1_retention_pct"])
    single = []
    for i in range(5):
        d = start + dt.timedelta(days=i)
        single += spark_rows(metrics.daily_metrics(t.logs, t.users, d, d), ["day", "new_accounts", "anon_messages_pct",
                             "total_messages", "topics_growth_pct", "avg_session_duration_sec", "d1_retention_pct"])
    assert_same_rows(ranged, single)


def test_valid_plus_rejected_gives_input(spark, odd):
    logs = forum_tables(spark, odd).logs
    q = quality.quarantine_logs(logs)
    assert q.valid.count() + q.rejected.count() == logs.count()
    back = q.valid.unionByName(q.rejected.drop("violations"))
    assert back.exceptAll(logs).count() == 0 and logs.exceptAll(back).count() == 0


def test_validation_is_idempotent_with_unbounded_lookback(spark, sf001):
    t = forum_tables(spark, sf001)
    once = quality.validate_logs(t.logs, t.users).drop("username")
    twice = quality.validate_logs(once, t.users).drop("username")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("name", ["daily_metrics", "error_rate", "detect_anomalies", "daily_active_users", "visits"])
def test_the_log_is_read_and_shuffled_once(spark, data_root, name):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = getattr(from_folder, name)(spark, f"{data_root}/sf0.001")
        result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert sum("FileScan" in line and "log_time" in line for line in plan.splitlines()) == 1
