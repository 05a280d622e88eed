"""Every job of the library run over the tables of one folder.

Each function takes a session and a folder holding ``users.parquet``,
``logs.parquet`` and the other forum tables, and returns the job's result as
a DataFrame. Period jobs report over the log's observed period (its first to
last event day, clock errors aside); jobs that write keep their outputs in a
fresh folder under the session's checkpoint root and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agoralog.operators import (
    activity,
    approx,
    arrivals,
    audit,
    generate,
    graph,
    integrity,
    lifecycle,
    metrics,
    models,
    prepare,
    quality,
    reconcile,
    sequence,
)
from agoralog.plans import acceptance, accounts, aggregation, generation, privacy, repairs, requests, restatements, topics
from agoralog.plans.periods import observed_period
from agoralog.schemas import LOG_COLUMNS
from agoralog.session import work_area
from agoralog.sources import archive, batches, store
from agoralog.sources.tables import forum_tables


def validate_logs(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return quality.validate_logs(t.logs, t.users)


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return metrics.daily_metrics(t.logs, t.users, start, end)


def error_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return metrics.error_rate(t.logs, t.users, start, end)


def avg_auth_gap_sec(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return metrics.avg_auth_gap_sec(t.logs, t.users, start, end)


def prior_day_registrants(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return metrics.prior_day_registrants(t.logs, t.users, start, end)


def registration_cohort(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return metrics.registration_cohort(t.logs, t.users, start, end)


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return metrics.detect_anomalies(t.logs, t.users, start, end)


def check_metric_ranges(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return metrics.check_metric_ranges(metrics.daily_metrics(t.logs, t.users, start, end))


def data_availability(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    metrics.require_data(t.logs, start, end)
    return metrics.data_availability(t.logs, start, end)


def previous_auth_event(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    ctx = quality.keyed_previous_auth(t.logs)
    return ctx.select(*LOG_COLUMNS, "prev_auth_type", "prev_auth_time")


def auth_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return sequence.auth_gaps_from_context(quality.keyed_previous_auth(t.logs))


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return sequence.sessions_from_context(quality.keyed_previous_auth(t.logs, lookback_days=1))


def check_repeated_logout(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return quality.check_repeated_logout(t.logs)


def check_anonymous_topic(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return quality.check_anonymous_topic(t.logs, t.users)


def check_login_required(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return quality.check_login_required(t.logs)


def filter_events(spark: SparkSession, folder: str) -> DataFrame:
    """Successful topic creations, the selection the reporting job uses most."""
    t = forum_tables(spark, folder)
    return prepare.filter_events(t.logs, types=["create_topic"], response="success")


def normalize_users(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.normalize_users(forum_tables(spark, folder).users)


def derive_object_type(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.derive_object_type(forum_tables(spark, folder).logs)


def attach_users(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return prepare.attach_users(t.logs, t.users)


def busiest_registration_day(logs: DataFrame):
    """The day with the most registration events (earliest on ties), for cohort follow-up."""
    row = (
        logs.filter((F.col("event_type") == "registration") & F.col("log_time").isNotNull())
        .groupBy(F.to_date("log_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("day").asc())
        .first()
    )
    return None if row is None else row["day"]


def cohort_events(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    day = busiest_registration_day(t.logs)
    if day is None:
        return t.logs.select(*LOG_COLUMNS).limit(0)
    return prepare.cohort_events(t.logs, day)


def extract_logs(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return prepare.extract_logs(t.logs, t.users, start, end)


def dedupe_logs(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.dedupe_logs(forum_tables(spark, folder).logs)


def user_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return audit.user_timeline(forum_tables(spark, folder).logs)


def error_events(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return audit.error_events(t.logs, start, end)


def object_history(spark: SparkSession, folder: str) -> DataFrame:
    return audit.object_history(forum_tables(spark, folder).logs, "topic")


def latest_first_visits(spark: SparkSession, folder: str) -> DataFrame:
    return audit.latest_first_visits(forum_tables(spark, folder).logs, 100)


def latest_events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return audit.latest_events_by_type(forum_tables(spark, folder).logs, 10)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_primary_key(forum_tables(spark, folder).logs)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return integrity.check_foreign_key(t.logs, t.users, t.topics, t.messages)


def check_formats(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return integrity.check_formats(t.logs, t.users, t.topics, t.messages)


def check_quotas(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return quality.check_quotas(t.logs, t.users, start, end)


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return activity.daily_active_users(t.logs, t.users, start, end)


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.user_activity_summary(t.logs, t.users)


def topic_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.topic_activity(t.topics, t.logs, t.users, t.messages)


def top_topics_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.top_topics_daily(t.logs, t.users, 10)


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.retention_curve(t.logs, t.users)


def registration_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.registration_funnel(t.logs, t.users)


def hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.hourly_event_counts(t.logs, t.users)


def error_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.error_rate_by_type(t.logs, t.users)


def deleted_topic_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.deleted_topic_activity(t.logs, t.users, t.messages)


def session_length_bands(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.session_length_bands(t.logs, t.users)


def topic_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.topic_lifecycle(t.topics, t.logs, t.users, t.messages)


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return activity.peak_concurrent_sessions(forum_tables(spark, folder).logs)


def monthly_metrics_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.monthly_metrics_rollup(t.logs, t.users)


def weekly_metrics_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.weekly_metrics_rollup(t.logs, t.users)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return approx.approx_daily_active_users(t.logs, t.users)


def approx_session_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_session_percentiles(forum_tables(spark, folder).logs)


def approx_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return approx.approx_top_topics(t.logs, t.users)


def co_participation_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.co_participation_components(forum_tables(spark, folder).messages)


def _run_time_after(end):
    """A repeatable run time: midnight after the period's last day."""
    return dt.datetime.combine(end + dt.timedelta(days=1), dt.time())


def quarantine_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Split the log into valid and rejected rows in one pass; return the rejected rows read back."""
    t = forum_tables(spark, folder)
    paths = quality.write_quarantine(t.logs, work_area(spark, "quarantine"))
    return quality.read_rejected(spark, paths["rejected"])


def write_logs_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    root = work_area(spark, "store")
    store.write_logs_partitioned(t.logs, root, mode="append")
    return store.read_store(spark, root)


def append_log_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log's daily arrival batches to a fresh batch store; return the store."""
    t = forum_tables(spark, folder)
    root = work_area(spark, "batches")
    batches.append_log_batches(t.logs, root)
    return batches.read_batches(spark, root)


def ingest_raw_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the whole feed into a fresh store in one catch-up run; return the store."""
    t = forum_tables(spark, folder)
    root = work_area(spark, "ingest")
    batches.ingest_raw_logs(t.logs, root)
    return batches.read_ingested(spark, root)


def load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return generation.load_dataset(t.users, t.logs, work_area(spark, "load")).logs


def run_aggregation(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    result = aggregation.run_aggregation(
        t.logs, t.users, work_area(spark, "report"), start, end, run_time=_run_time_after(end)
    )
    return result.metrics


def register_unknown_users(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return accounts.merge_unknown_users(t.users, t.logs, work_area(spark, "users") + "/users")


def delete_users(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    result = accounts.delete_users(t.deletion_requests, t.users, t.logs, t.topics, t.messages, work_area(spark, "deletion"))
    return result.outcomes


def run_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return requests.serve_report_requests(t.report_requests, t.logs, t.users, work_area(spark, "requests"))


def restate_late_days(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return requests.restate_late_days(t.logs, t.report_requests)


def generate_users(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic accounts as the folder's users table holds."""
    n = forum_tables(spark, folder).users.count()
    return generate.generate_users(spark, n)


def generate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic visits of the folder's accounts over the log's observed period."""
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return generate.generate_events(t.users, end, (end - start).days + 1)


def top_up_quotas(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's log plus the events each day of its period lacks to meet the quotas."""
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return generate.top_up_quotas(t.logs, t.users, start, end)


def run_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Generate and load a dataset as large as the folder's (accounts and days); return the stored log."""
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    n = t.users.count()
    return generation.run_generation(spark, work_area(spark, "generated"), n, end, (end - start).days + 1).logs


def d1_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every registrant from a model fit on the folder's registrants."""
    t = forum_tables(spark, folder)
    return models.d1_return_model(t.logs, t.users).scores


def metric_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    start, end = observed_period(t.logs, t.users)
    return models.metric_anomaly_model(t.logs, t.users, start, end)


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return integrity.rows_without_required(t.users, t.topics, t.messages)


def reconcile_content(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return reconcile.reconcile_content(t.logs, t.topics, t.messages)


def error_reasons(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return activity.error_reasons(t.logs, t.users)


def visits(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return lifecycle.visits(activity.whole_log_events(t.logs, t.users))


def registration_effect(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return lifecycle.registration_effect(activity.whole_log_events(t.logs, t.users))


def growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return lifecycle.growth_accounting(activity.whole_log_events(t.logs, t.users))


def publish_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corrected daily report; return the figures that changed since each day's run."""
    t = forum_tables(spark, folder)
    return restatements.publish_restatements(t.report_requests, t.logs, t.users, work_area(spark, "restated")).changes


def validate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write each table's clean and rejected rows; return the count of every rule."""
    t = forum_tables(spark, folder)
    return acceptance.validate_dataset(t.users, t.topics, t.messages, t.logs, work_area(spark, "acceptance")).rules


def repair_quarantined_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Split the log into a store of valid events and a quarantine, then repair what can be; return the repaired events."""
    t = forum_tables(spark, folder)
    root = work_area(spark, "repairs")
    paths = quality.write_quarantine(t.logs, f"{root}/quarantine")
    store.write_logs_partitioned(spark.read.parquet(paths["valid"]), f"{root}/store")
    return repairs.repair_quarantined_logs(quality.read_rejected(spark, paths["rejected"]), f"{root}/store", f"{root}/repaired").repaired


def archive_log_months(spark: SparkSession, folder: str) -> DataFrame:
    """Store the log by month, then archive the months before July 2026; return where each month lies."""
    t = forum_tables(spark, folder)
    root = work_area(spark, "months")
    store.write_logs_partitioned(t.logs, f"{root}/live")
    return archive.archive_log_months(spark, f"{root}/live", f"{root}/archive", dt.date(2026, 9, 1), keep_months=2)


def next_topics(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return lifecycle.next_topics(activity.whole_log_events(t.logs, t.users), t.topics)


def report_ready_times(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return arrivals.report_ready_times(activity.whole_log_events(t.logs, t.users))


def sync_topics(spark: SparkSession, folder: str) -> DataFrame:
    t = forum_tables(spark, folder)
    return topics.sync_topics(t.topics, t.logs, t.users, work_area(spark, "topics"))


def anonymize_dataset(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write copies of users and logs that name nobody; return the copied log. Without a secret, a random one is used once."""
    t = forum_tables(spark, folder)
    return privacy.anonymize_dataset(t.users, t.logs, secret or secrets.token_hex(32), work_area(spark, "anonymous")).logs


def erase_blocked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables with new ids for accounts that cannot be deleted; return these accounts and their row counts."""
    t = forum_tables(spark, folder)
    sources = (t.deletion_requests, t.users, t.logs, t.topics, t.messages)
    return privacy.erase_blocked_accounts(*sources, secrets.token_hex(32), work_area(spark, "erased")).accounts
