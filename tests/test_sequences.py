"""Sequence rules and sessions on small made-up timelines."""

import datetime as dt

from agoralog.operators import metrics, quality, sequence
from forum_rows import log_rows, uid, user_rows


def _sessions(spark, rows, lookback=1):
    logs = log_rows(spark, rows)
    return sequence.sessions(quality.keyed_events(logs), lookback).collect()


def test_later_of_two_logins_opens_the_session(spark):
    s = _sessions(spark, [(1, "06-10 08:00:00", "login", "success"), (1, "06-10 09:00:00", "login", "success"),
                          (1, "06-10 09:30:00", "logout", "error")])
    assert [(r.login_time.hour, r.duration_sec) for r in s] == [(9, 1800.0)]


def test_unclosed_login_gives_no_session(spark):
    assert _sessions(spark, [(1, "06-10 08:00:00", "login", "success")]) == []


def test_login_two_days_back_is_outside_one_day_lookback(spark):
    rows = [(1, "06-08 23:00:00", "login", "success"), (1, "06-10 01:00:00", "logout", "success")]
    assert _sessions(spark, rows, 1) == []
    assert len(_sessions(spark, rows, None)) == 1


def test_three_logouts_reject_second_and_third(spark):
    logs = log_rows(spark, [(1, "06-10 08:00:00", "logout", "success"), (1, "06-10 08:01:00", "logout", "success"),
                            (1, "06-10 08:02:00", "logout", "success")])
    flagged = sorted(r.log_time.minute for r in quality.check_repeated_logout(logs).collect())
    assert flagged == [1, 2]


def test_repeated_key_keeps_earliest_arrival_then_least_type(spark):
    logs = log_rows(spark, [(1, "06-10 08:00:00", "view_topic", "success"), (1, "06-10 08:00:00", "login", "success")])
    kept = quality.keyed_events(logs).collect()
    assert [r.event_type for r in kept] == ["login"]


def test_midnight_event_belongs_to_its_day(spark):
    logs = log_rows(spark, [(1, "06-11 00:00:00", "write_message", "success"),
                            (1, "06-12 00:00:00", "write_message", "success")])
    users = user_rows(spark, [1])
    m = metrics.daily_metrics(logs, users, dt.date(2026, 6, 11), dt.date(2026, 6, 11)).collect()
    assert m[0].total_messages == 1


def test_empty_day_inside_range(spark):
    logs = log_rows(spark, [(1, "06-10 08:00:00", "registration", "success"),
                            (1, "06-10 08:05:00", "create_topic", "success"),
                            (1, "06-12 08:05:00", "view_topic", "success")])
    users = user_rows(spark, [1])
    m = {r.day: r for r in metrics.daily_metrics(logs, users, dt.date(2026, 6, 10), dt.date(2026, 6, 12)).collect()}
    empty = m[dt.date(2026, 6, 11)]
    assert (empty.new_accounts, empty.total_messages, empty.anon_messages_pct) == (0, 0, None)
    assert (empty.topics_growth_pct, empty.d1_retention_pct, empty.avg_session_duration_sec) == (-100.0, 0.0, None)


def test_unknown_user_counts_as_anonymous(spark):
    logs = log_rows(spark, [(9, "06-10 08:00:00", "write_message", "success")])
    users = user_rows(spark, [1])
    m = metrics.daily_metrics(logs, users, dt.date(2026, 6, 10), dt.date(2026, 6, 10)).collect()
    assert m[0].anon_messages_pct == 100.0


def test_threshold_equality_does_not_fire(spark):
    rows = [(3, f"06-10 08:0{i}:00", "write_message", "success") for i in range(4)]
    rows += [(1, "06-10 09:00:00", "write_message", "success")]
    logs = log_rows(spark, rows)
    users = user_rows(spark, [1], [3])
    out = metrics.detect_anomalies(logs, users, dt.date(2026, 6, 10), dt.date(2026, 6, 10))
    assert out.count() == 0


def test_no_data_raises(spark):
    logs = log_rows(spark, [(1, "06-10 08:00:00", "login", "success")])
    avail = metrics.data_availability(logs, dt.date(2026, 7, 1), dt.date(2026, 7, 2)).collect()
    assert [r.has_data for r in avail] == [False, False]
    try:
        metrics.require_data(logs, dt.date(2026, 7, 1), dt.date(2026, 7, 2))
    except metrics.NoDataError:
        pass
    else:
        raise AssertionError("expected NoDataError")


def test_previous_auth_crosses_hour_and_day_buckets(spark):
    logs = log_rows(spark, [(1, "06-10 08:00:00", "login", "success"), (1, "06-10 13:00:00", "view_topic", "success"),
                            (1, "06-11 07:00:00", "logout", "success"), (1, "06-13 07:00:00", "view_topic", "success")])
    out = {r.log_time: r for r in sequence.previous_auth_event(quality.keyed_events(logs), None).collect()}
    assert out[dt.datetime(2026, 6, 10, 13)].prev_auth_type == "login"
    assert out[dt.datetime(2026, 6, 11, 7)].prev_auth_time == dt.datetime(2026, 6, 10, 8)
    assert out[dt.datetime(2026, 6, 13, 7)].prev_auth_type == "logout"
    bounded = {r.log_time: r for r in sequence.previous_auth_event(quality.keyed_events(logs), 1).collect()}
    assert bounded[dt.datetime(2026, 6, 13, 7)].prev_auth_type is None
    assert uid(1) == out[dt.datetime(2026, 6, 13, 7)].user_id


def _rows_with_arrivals(spark, rows):
    """rows: (event_type, 'HH:MM:SS' on 2026-06-10, arrival 'HH:MM:SS') for one made-up account."""
    from agoralog.schemas import LOGS

    day = "2026-06-10"
    out = []
    for event_type, when, arrival in rows:
        t = dt.datetime.fromisoformat(f"{day} {when}")
        a = dt.datetime.fromisoformat(f"{day} {arrival}")
        out.append((uid(1), event_type, None, None, "success", "{}", t, a))
    return spark.createDataFrame(out, LOGS)


def _prev_of_last_logout(ctx):
    row = ctx.filter("event_type = 'logout'").orderBy(ctx.log_time.desc()).first()
    return row.prev_auth_type, row.prev_auth_time


def _both_paths(logs):
    fast = quality.keyed_previous_auth(logs)
    plain = sequence.with_previous_auth(quality.keyed_events(logs))
    return _prev_of_last_logout(fast), _prev_of_last_logout(plain)


def test_a_logout_losing_its_key_is_not_carried_into_later_hours(spark):
    # At 09:30 a view arrives before a logout with the same key, so the view is
    # kept; the logout in the next hour must see the 08:00 login, not that logout.
    logs = _rows_with_arrivals(spark, [("login", "08:00:00", "08:00:30"), ("logout", "09:30:00", "09:31:00"),
                                       ("view_topic", "09:30:00", "09:30:10"), ("logout", "10:15:00", "10:15:30")])
    fast, plain = _both_paths(logs)
    assert fast == plain == ("login", dt.datetime(2026, 6, 10, 8, 0))


def test_same_arrival_keeps_the_least_type_across_hours(spark):
    # Equal arrival: "logout" sorts before "view_topic", so the logout is kept.
    logs = _rows_with_arrivals(spark, [("login", "08:00:00", "08:00:30"), ("logout", "09:30:00", "09:31:00"),
                                       ("view_topic", "09:30:00", "09:31:00"), ("logout", "10:15:00", "10:15:30")])
    fast, plain = _both_paths(logs)
    assert fast == plain == ("logout", dt.datetime(2026, 6, 10, 9, 30))


def test_rows_breaking_a_rule_never_win_a_key(spark):
    # A made-up malformed type ("LOGIN") arrives first at 09:30; the valid logout keeps the key.
    logs = _rows_with_arrivals(spark, [("login", "08:00:00", "08:00:30"), ("LOGIN", "09:30:00", "09:30:05"),
                                       ("logout", "09:30:00", "09:31:00"), ("logout", "10:15:00", "10:15:30")])
    users = user_rows(spark, [1])
    rows = quality.classify_rows(logs, users).collect()
    by_key = {(r.event_type, r.log_time.strftime("%H:%M")): list(r.violations) for r in rows}
    assert by_key[("LOGIN", "09:30")] == ["bad_event_type"]
    assert by_key[("logout", "09:30")] == []
    assert by_key[("logout", "10:15")] == ["repeated_logout"]
