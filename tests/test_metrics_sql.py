"""Daily metrics and validation agree with their plain-SQL definitions."""

from agoralog import from_folder
from agoralog.operators.metrics import DAILY_METRICS_SQL
from agoralog.operators.quality import VALIDATE_LOGS_SQL
from helpers import assert_matches_sql


def test_daily_metrics_matches_sql(spark, sf001):
    assert_matches_sql(from_folder.daily_metrics(spark, sf001), DAILY_METRICS_SQL, sf001)


def test_daily_metrics_matches_sql_on_odd_rows(spark, odd):
    assert_matches_sql(from_folder.daily_metrics(spark, odd), DAILY_METRICS_SQL, odd)


def test_validate_logs_matches_sql(spark, sf001):
    assert_matches_sql(from_folder.validate_logs(spark, sf001), VALIDATE_LOGS_SQL, sf001)
