"""The reporting figures on a small log whose answers were worked out by hand."""

import datetime as dt

import pytest

from agoralog.operators import metrics, quality
from forum_rows import GOLDEN, log_rows, uid, user_rows

D10, D11 = dt.date(2026, 6, 10), dt.date(2026, 6, 11)


@pytest.fixture(scope="module")
def golden(spark):
    return log_rows(spark, GOLDEN), user_rows(spark, [1, 2, 4], [3])


def test_daily_metrics(golden):
    logs, users = golden
    rows = [tuple(r) for r in metrics.daily_metrics(logs, users, D10, D11).collect()]
    assert rows == [
        (D10, 2, 100.0, 1, None, 600, None),
        (D11, 1, 50.0, 4, 100.0, 750, 50.0),
    ]


def test_validation_drops_repeated_logout_and_anonymous_topic(golden):
    logs, users = golden
    kept = quality.validate_logs(logs, users, D10, D11, lookback_days=1)
    assert kept.count() == 20
    dropped = logs.select("user_id", "log_time").subtract(kept.select("user_id", "log_time")).collect()
    assert sorted(r.log_time for r in dropped) == [dt.datetime(2026, 6, 11, 0, 20), dt.datetime(2026, 6, 11, 10, 0)]


def test_successful_only_spares_refused_topic(golden):
    logs, users = golden
    kept = quality.validate_logs(logs, users, lookback_days=1, successful_only=True)
    assert kept.count() == 21


def test_error_rate_and_gap_and_prior_day(golden):
    logs, users = golden
    er = {r.day: r.error_rate for r in metrics.error_rate(logs, users, D10, D11).collect()}
    assert er[D11] == pytest.approx(2 / 11)
    gap = {r.day: r.avg_auth_gap_sec for r in metrics.avg_auth_gap_sec(logs, users, D10, D11).collect()}
    assert gap[D11] == 18048
    prior = {r.day: r.prior_day_registrants for r in metrics.prior_day_registrants(logs, users, D10, D11).collect()}
    assert prior == {D10: 0, D11: 1}


def test_login_required_flags(golden):
    logs, _ = golden
    flagged = sorted(r.log_time for r in quality.check_login_required(logs).collect())
    assert flagged == [
        dt.datetime(2026, 6, 11, 0, 20),
        dt.datetime(2026, 6, 11, 10, 0),
        dt.datetime(2026, 6, 11, 11, 2),
    ]


def test_anomalies_default_thresholds(golden):
    logs, users = golden
    rows = [tuple(r) for r in metrics.detect_anomalies(logs, users, D10, D11).collect()]
    assert rows == [(D10, "anon_share", 1.0, 0.8)]


def test_anonymous_topic_check(golden):
    logs, users = golden
    rows = quality.check_anonymous_topic(logs, users).collect()
    assert [(r.user_id, r.event_type) for r in rows] == [(uid(3), "create_topic")]
    assert quality.check_anonymous_topic(logs, users, successful_only=True).count() == 0
