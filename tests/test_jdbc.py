"""JDBC read and append against an in-process Derby database (no server is started)."""

import pytest

from agoralog.operators import quality
from agoralog.plans.periods import observed_period
from agoralog.schemas import LOG_COLUMNS
from agoralog.sources import jdbc
from agoralog.sources.tables import forum_tables
from helpers import assert_same_rows, spark_rows

# Spark's Derby dialect binds text, NULLs included, as CLOB, so the test table uses CLOB text columns.
DDL = """CREATE TABLE {table} (
  user_id CLOB, event_type CLOB, object_type CLOB, object_id CLOB,
  server_response CLOB, response_details CLOB, log_time TIMESTAMP, loaded_at TIMESTAMP)"""


def _execute(spark, url, sql):
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.createStatement().execute(sql)
    finally:
        conn.close()


@pytest.fixture(scope="module")
def derby(spark):
    url = "jdbc:derby:memory:agoralog_test;create=true"
    _execute(spark, url, DDL.format(table="event_log"))
    return url


def test_append_then_read_back_in_parallel(spark, sf001, derby):
    t = forum_tables(spark, sf001)
    rows = quality.validate_logs(t.logs, t.users).select(*LOG_COLUMNS)
    jdbc.write_database_logs(rows, derby, "event_log", batch_size=500)
    start, end = observed_period(t.logs, t.users)
    want = rows.filter(f"log_time >= '{start}' AND log_time < date_add('{end}', 1)")
    for parts in (1, 7):
        got = jdbc.read_database_logs(spark, derby, "event_log", start, end, num_partitions=parts)
        assert_same_rows(spark_rows(got, LOG_COLUMNS), spark_rows(want, LOG_COLUMNS))


def test_failed_append_names_the_table(spark, sf001, derby):
    t = forum_tables(spark, sf001)
    with pytest.raises(jdbc.DatabaseWriteError, match="no_such_table"):
        jdbc.write_database_logs(
            t.logs.limit(5), "jdbc:derby:memory:agoralog_missing;create=false", "no_such_table"
        )
