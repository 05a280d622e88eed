"""Learned and approximate reports, checked against held-out data, brute force and error bounds."""

import math

import pandas as pd
import pytest

from agoralog.operators import approx, graph, metrics, models, quality, sequence
from agoralog.operators.activity import topic_views, whole_log_events
from agoralog.plans.periods import observed_period
from agoralog.sources.tables import forum_tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return forum_tables(spark, sf001)


def test_return_model_beats_chance_on_held_out_accounts(tables):
    m = models.d1_return_model(tables.logs, tables.users)
    assert m.holdout_auc is not None and m.holdout_auc > 0.55
    registrations = (
        whole_log_events(tables.logs, tables.users)
        .filter("event_type = 'registration'")
        .select("user_id", "_day")
        .distinct()
        .count()
    )
    scores = m.scores
    assert scores.count() == registrations
    assert scores.filter("p_return < 0 OR p_return > 1").count() == 0


def test_metric_band_matches_brute_force(tables):
    start, end = observed_period(tables.logs, tables.users)
    flags = models.metric_anomaly_model(tables.logs, tables.users, start, end).toPandas()
    daily = metrics.daily_metrics(tables.logs, tables.users, start, end).toPandas()
    daily["day"] = pd.to_datetime(daily["day"])
    for metric in ["total_messages", "anon_messages_pct", "avg_session_duration_sec"]:
        series = daily.set_index("day")[metric].astype(float)
        got = flags[flags.metric == metric].copy()
        got["day"] = pd.to_datetime(got["day"])
        got = got.set_index("day")
        for day, row in got.iterrows():
            hist = series[(series.index < day) & (series.index >= day - pd.Timedelta(days=14))].dropna()
            if len(hist) >= 7:
                assert math.isclose(row["expected"], hist.mean(), rel_tol=1e-9, abs_tol=1e-9)
                lo = hist.mean() - 3 * (hist.std(ddof=1) if len(hist) > 1 else 0.0)
                assert math.isclose(row["lower"], lo, rel_tol=1e-9, abs_tol=1e-6)
            else:
                assert pd.isna(row["expected"])


def test_approx_active_users_within_five_percent(tables):
    est = {r.day: (r.approx_active_users, r.events) for r in approx.approx_daily_active_users(tables.logs, tables.users).collect()}
    ctx = whole_log_events(tables.logs, tables.users).select("_day", "user_id").toPandas()
    truth = ctx.groupby("_day").agg(users=("user_id", "nunique"), events=("user_id", "size"))
    assert len(est) == len(truth)
    for day, row in truth.iterrows():
        a, e = est[day]
        assert e == row["events"]
        assert abs(a - row["users"]) <= 0.05 * row["users"]


def _nearest_rank(sorted_values, q):
    n = len(sorted_values)
    rank = min(max(math.ceil(q * n), 1), n)
    return sorted_values[rank - 1]


def test_session_percentiles_within_rank_bounds(tables):
    est = approx.approx_session_percentiles(tables.logs).toPandas()
    sess = sequence.sessions(quality.keyed_events(tables.logs), 1).select("day", "duration_sec").toPandas()
    for _, row in est.iterrows():
        values = sorted(sess[sess.day == row["day"]]["duration_sec"])
        assert row["sessions"] == len(values)
        for q, col in [(0.5, "p50_sec"), (0.9, "p90_sec"), (0.99, "p99_sec")]:
            assert _nearest_rank(values, max(q - 0.01, 0.0)) <= row[col] <= _nearest_rank(values, min(q + 0.01, 1.0))


def test_top_topics_respect_share_bounds(tables):
    views = topic_views(whole_log_events(tables.logs, tables.users)).select("topic_id").toPandas()
    n = len(views)
    counts = views.value_counts("topic_id")
    got = {r.topic_id: r.approx_views for r in approx.approx_top_topics(tables.logs, tables.users, 0.01).collect()}
    for topic, c in counts.items():
        if c > 0.01 * n:
            assert topic in got
        if c < 0.009 * n:
            assert topic not in got
    for topic, v in got.items():
        assert abs(v - counts[topic]) <= 0.001 * n


def test_components_match_union_find(spark, tables):
    got = {r.user_id: r.component_id for r in graph.co_participation_components(tables.messages).collect()}
    rows = tables.messages.filter("user_id IS NOT NULL AND topic_id IS NOT NULL").select("user_id", "topic_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_author = {}
    for r in rows:
        parent.setdefault(r.user_id, r.user_id)
        if r.topic_id in first_author:
            a, b = find(r.user_id), find(first_author[r.topic_id])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_author[r.topic_id] = r.user_id
    expected = {}
    for u in parent:
        expected.setdefault(find(u), []).append(u)
    want = {u: min(members) for members in expected.values() for u in members}
    assert got == want
