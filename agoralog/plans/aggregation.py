"""The daily reporting job: gate, extract, validate, metrics, CSV report, anomaly report.

The validated rows are reduced once to a small per-day facts table, which is
written to the job's folder. That write is the lineage cut: the metrics, the
range check, the CSV and the anomaly rules all read the persisted facts, so
losing an executor late in the job never re-runs validation, and the event
log is scanned for facts exactly once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agoralog.operators.metrics import (
    DAILY_METRIC_COLUMNS,
    NoDataError,
    anomalies_from_counts,
    assemble_daily_metrics,
    check_metric_ranges,
    day_facts,
    require_data,
    user_day_facts,
)
from agoralog.operators.quality import classify_rows
from agoralog.plans.periods import yesterday
from agoralog.schemas import LOG_COLUMNS
from agoralog.sources.files import publish_single_file


class AnomalyError(RuntimeError):
    """An anomaly rule fired and the job was asked to fail on anomalies."""


@dataclass
class AggregationResult:
    metrics: DataFrame
    csv_path: str
    report_path: str | None
    anomalies: DataFrame
    out_of_range: DataFrame
    rejected: DataFrame


def run_stamp(run_time: dt.datetime) -> str:
    return run_time.strftime("%Y-%m-%d_%H-%M-%S")


def run_aggregation(
    logs: DataFrame,
    users: DataFrame,
    out: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    run_time: dt.datetime | None = None,
    max_anon_share: float = 0.8,
    max_error_rate: float = 0.5,
    fail_on_anomaly: bool = False,
) -> AggregationResult:
    """Run the reporting job for ``[start, end]`` (default: the day before ``run_time``).

    Writes into ``out``: ``facts/`` (per-day counts), ``quarantine/`` (rejected
    rows with their rules), ``out_of_range/`` (metrics outside their ranges),
    ``result_file_<stamp>.csv`` and, when a rule fires, ``report_<stamp>.txt``.
    The CSV is written before any alert. Raises :class:`NoDataError` (writing
    nothing) when the period has no events, and :class:`AnomalyError` after
    writing both files when ``fail_on_anomaly`` is set and a rule fired.
    """
    spark = logs.sparkSession
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if start is None and end is None:
        start, end = yesterday(run_time)
    if start is None or end is None:
        raise ValueError("give both start and end, or neither")
    require_data(logs, start, end)
    stamp = run_stamp(run_time)

    status = F.when(F.size("violations") == 0, F.lit("valid")).otherwise(F.lit("rejected"))
    classified = classify_rows(logs, users, start, end, lookback_days=1).withColumn("status", status)
    classified.write.mode("overwrite").partitionBy("status").parquet(f"{out}/classified")
    stored = spark.read.parquet(f"{out}/classified")
    rejected = stored.filter(F.col("status") == "rejected").select(*LOG_COLUMNS, "violations")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    day_facts(user_day_facts(stored.filter(F.col("status") == "valid"))).write.mode("overwrite").parquet(f"{out}/facts")
    facts = spark.read.parquet(f"{out}/facts")

    metrics = assemble_daily_metrics(facts, start, end).select(*DAILY_METRIC_COLUMNS)
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    out_of_range = check_metric_ranges(metrics)
    out_of_range.write.mode("overwrite").parquet(f"{out}/out_of_range")

    csv_dir = f"{out}/_csv_{stamp}"
    metrics.coalesce(1).sortWithinPartitions("day").write.mode("overwrite").option("header", True).csv(csv_dir)
    csv_path = publish_single_file(spark, csv_dir, f"{out}/result_file_{stamp}.csv", ".csv")

    period_facts = facts.filter((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
    anomalies = anomalies_from_counts(
        period_facts.select("day", "events", "errors", "messages", "anon_messages"), max_anon_share, max_error_rate
    )
    lines = anomalies.select(
        F.format_string("%s %s %.6f > %.6f", F.col("day").cast("string"), "rule", "value", "threshold").alias("value")
    )
    report_path = None
    if not anomalies.isEmpty():
        report_dir = f"{out}/_report_{stamp}"
        lines.coalesce(1).write.mode("overwrite").text(report_dir)
        report_path = publish_single_file(spark, report_dir, f"{out}/report_{stamp}.txt", "")
    result = AggregationResult(
        metrics=metrics,
        csv_path=csv_path,
        report_path=report_path,
        anomalies=anomalies,
        out_of_range=spark.read.parquet(f"{out}/out_of_range"),
        rejected=spark.read.parquet(f"{out}/quarantine"),
    )
    if fail_on_anomaly and report_path is not None:
        raise AnomalyError(f"anomaly rules fired; see {report_path}")
    return result


__all__ = ["AnomalyError", "NoDataError", "run_aggregation"]
