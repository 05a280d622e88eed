"""Restated daily figures against one plain recomputation for each published day."""

import datetime as dt

import duckdb
import pytest

from agoralog import from_folder
from agoralog.operators.metrics import DAILY_METRIC_COLUMNS
from agoralog.plans import restatements
from agoralog.plans.requests import RUN_REPORT_REQUESTS_SQL
from agoralog.schemas import REPORT_REQUESTS
from forum_rows import log_rows, user_rows


def recomputed(folder):
    """Every figure of every published day that differs between the rows loaded by its run and all rows."""
    con = duckdb.connect()
    for name in ("users", "logs", "report_requests"):
        con.execute(f"CREATE TABLE all_{name} AS FROM read_parquet('{folder}/{name}.parquet')")
    con.execute("CREATE VIEW users AS FROM all_users")
    runs = con.execute(
        "SELECT start_day, min(requested_at) FROM all_report_requests WHERE trigger = 'schedule' AND start_day = end_day GROUP BY 1 ORDER BY 1"
    ).fetchall()
    out = {}
    for day, run_at in runs:
        con.execute(
            f"CREATE OR REPLACE VIEW report_requests AS SELECT 1 AS run_id, DATE '{day}' AS start_day, DATE '{day}' AS end_day, TIMESTAMP '{run_at}' AS requested_at"
        )
        found = []
        for known in (f"loaded_at <= TIMESTAMP '{run_at}'", "TRUE"):
            con.execute(
                f"CREATE OR REPLACE VIEW logs AS FROM all_logs WHERE {known} AND log_time >= DATE '{day}' - 1 AND log_time < DATE '{day}' + 1"
            )
            found.append(con.execute(f"SELECT {', '.join(DAILY_METRIC_COLUMNS[1:])} FROM ({RUN_REPORT_REQUESTS_SQL})").fetchone())
        for metric, old, new in zip(DAILY_METRIC_COLUMNS[1:], *found):
            if old != new:
                out[day, metric] = (run_at, old, new)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_changes_match_one_recomputation_a_day(spark, request, which):
    folder = request.getfixturevalue(which)
    changes = from_folder.publish_restatements(spark, folder).collect()
    found = {(r.day, r.metric): (r.run_at, r.reported_value, r.current_value) for r in changes}
    want = recomputed(folder)
    assert len(changes) == len(found) and found.keys() == want.keys() and want
    for key, (run_at, old, new) in want.items():
        assert found[key] == (run_at, None if old is None else pytest.approx(old), None if new is None else pytest.approx(new))


def test_a_late_login_changes_the_session_and_nothing_else(spark, tmp_path):
    rows = [
        (1, "06-10 08:00:00", "login", "success"),
        (1, "06-10 09:00:00", "login", "success"),
        (1, "06-10 10:00:00", "logout", "success"),
        (2, "06-10 11:00:00", "write_message", "success"),
        (2, "06-10 12:00:00", "view_topic", "success"),
    ]
    logs = log_rows(spark, rows).toPandas()
    late = dt.datetime(2026, 6, 12)
    logs.loc[[1, 4], "loaded_at"] = late
    logs = spark.createDataFrame(logs, log_rows(spark, rows).schema)
    run = dt.datetime(2026, 6, 11, 6)
    day = dt.date(2026, 6, 10)
    asked = [(1, run, day, day, "schedule", "{}"), (2, late, day, day, "schedule", "{}"), (3, late, day, day, "manual", "{}")]
    found = restatements.publish_restatements(
        spark.createDataFrame(asked, REPORT_REQUESTS), logs, user_rows(spark, [1], [2]), str(tmp_path / "out")
    )
    assert [tuple(r) for r in found.changes.collect()] == [(day, "avg_session_duration_sec", run, 7200.0, 3600.0)]
    report = found.report.collect()
    assert [(r.day, r.total_messages, r.avg_session_duration_sec) for r in report] == [(day, 1, 3600)]
