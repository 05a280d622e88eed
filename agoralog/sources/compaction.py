"""Merging the small files that daily appends leave in each month of the event store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agoralog.schemas import LOGS
from agoralog.sources.files import data_files, move_files, path_exists, subfolders
from agoralog.sources.store import STORE_SCHEMA, read_store

PARTITION = "log_month="
# Readers of the store skip folders that start with an underscore.
WORK = "_compaction"


def _mergeable(sizes: list[int], least: int) -> bool:
    """Whether two of the files are together smaller than ``least`` bytes."""
    return len(sizes) > 1 and sum(sorted(sizes)[:2]) < least


def _month_files(spark: SparkSession, store: str) -> dict[str, dict[str, int]]:
    return {m: data_files(spark, f"{store}/{m}") for m in sorted(subfolders(spark, store)) if m.startswith(PARTITION)}


def compact_log_store(spark: SparkSession, store: str, file_mb: float = 128) -> DataFrame:
    """Rewrite each month in which two files are together smaller than ``file_mb``; return all months' file counts.

    The rows of a rewritten month are in order of time again, within and across
    its files. Other months are not touched, so a second run rewrites nothing.

    New files are first written outside the months. A list of the files that
    they replace is the last thing written, and only then do the replaced files
    leave their month and the new ones enter it, by renaming. After a stop, the
    next run finishes what was listed, so no row is lost or doubled. Until then,
    readers may miss rows of that month. Files appended meanwhile stay.

    Replaced files are kept under ``_compaction/<run>/replaced`` in the store,
    where no reader looks. Delete them when no query still reads them.
    """
    finish_compactions(spark, store)
    before = _month_files(spark, store)
    least = int(file_mb * 2**20)
    run = f"{store}/{WORK}/{uuid.uuid4().hex}"
    chosen = {month: files for month, files in before.items() if _mergeable(list(files.values()), least)}
    small = {month: files for month, files in chosen.items() if sum(files.values()) < least}
    if small:
        _merge_small(spark, store, [f"{store}/{month}/{name}" for month, files in small.items() for name in files], run)
    for month, files in chosen.items():
        if month not in small:
            _rewrite(spark, [f"{store}/{month}/{name}" for name in files], f"{run}/new", month, sum(files.values()), least)
    replaced = [(month, name) for month, files in chosen.items() for name in files]
    if replaced:
        spark.createDataFrame(replaced, "month string, file string").coalesce(1).write.parquet(f"{run}/list")
        finish_compactions(spark, store)
    after = _month_files(spark, store)
    counts = [(m.removeprefix(PARTITION), len(before.get(m, {})), len(files)) for m, files in after.items()]
    files = spark.createDataFrame(counts, "log_month string, files_before long, files_after long")
    events = read_store(spark, store).groupBy("log_month").agg(F.count(F.lit(1)).alias("events"))
    return events.join(files, "log_month").select("log_month", "events", "files_before", "files_after")


def _merge_small(spark: SparkSession, store: str, paths: list[str], run: str) -> None:
    """Write the rows of some files to one file for each of their months, in order of time.

    All months share one pass: events with a wrong clock open hundreds of months that hold a few rows each.
    """
    rows = spark.read.schema(STORE_SCHEMA).option("basePath", store).parquet(*paths)
    ordered = rows.repartition("log_month").sortWithinPartitions("log_month", "log_time")
    ordered.write.partitionBy("log_month").parquet(f"{run}/merged")
    for month in subfolders(spark, f"{run}/merged"):
        move_files(spark, f"{run}/merged/{month}", f"{run}/new/{month}")


def _rewrite(spark: SparkSession, paths: list[str], target: str, month: str, size: int, least: int) -> None:
    """Write the rows of some files in order of time to as many files as their size asks for.

    Merged rows may compress better than expected. The files are then too small, and the next try makes fewer.
    """
    rows, count, tries = spark.read.schema(LOGS).parquet(*paths), max(1, size // least), 0
    while True:
        attempt = f"{target}-{month.removeprefix(PARTITION)}-{tries}"
        rows.repartitionByRange(count, "log_time").sortWithinPartitions("log_time").write.parquet(attempt)
        if not _mergeable(list(data_files(spark, attempt).values()), least):
            return move_files(spark, attempt, f"{target}/{month}")
        count, tries = max(1, count // 2), tries + 1


def finish_compactions(spark: SparkSession, store: str) -> None:
    """Put the new files of every listed compaction in place of the old ones; finished ones change nothing."""
    if not path_exists(spark, f"{store}/{WORK}"):
        return
    for name in subfolders(spark, f"{store}/{WORK}"):
        run = f"{store}/{WORK}/{name}"
        if not path_exists(spark, f"{run}/list/_SUCCESS"):
            continue
        waiting = [m for m in subfolders(spark, f"{run}/new") if data_files(spark, f"{run}/new/{m}")]
        if not waiting:
            continue
        old: dict[str, list[str]] = {}
        for row in spark.read.parquet(f"{run}/list").filter(F.col("month").isin(waiting)).collect():
            old.setdefault(row.month, []).append(row.file)
        for month in waiting:
            move_files(spark, f"{store}/{month}", f"{run}/replaced/{month}", old[month])
            move_files(spark, f"{run}/new/{month}", f"{store}/{month}")
