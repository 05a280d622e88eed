"""Reading and appending the event log through JDBC, in parallel, with the declared schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agoralog.schemas import LOG_COLUMNS, LOGS


class DatabaseWriteError(RuntimeError):
    """An append to a database table failed; the message names the table."""


def period_predicates(start: dt.date, end: dt.date, num_partitions: int) -> list[str]:
    """``num_partitions`` disjoint ``log_time`` ranges covering ``[start, end + 1 day)``.

    JDBC escape literals (``{ts '...'}``) keep the predicates portable across drivers.
    """
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    n = max(1, num_partitions)
    step = (hi - lo) / n
    bounds = [lo + step * i for i in range(n)] + [hi]
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    return [
        f"log_time >= {{ts '{a.strftime(fmt)}'}} AND log_time < {{ts '{b.strftime(fmt)}'}}"
        for a, b in zip(bounds[:-1], bounds[1:])
    ]


def read_database_logs(
    spark: SparkSession,
    url: str,
    table: str,
    start: dt.date,
    end: dt.date,
    num_partitions: int = 8,
    **options: str,
) -> DataFrame:
    """Rows of ``table`` with ``log_time`` in ``[start, end + 1 day)``.

    The period is split into ``num_partitions`` disjoint ranges of
    ``log_time``, each read by its own task with the range as its WHERE
    clause, so the database filters and the ranges never overlap; timestamps
    are read without a zone (wall clock unchanged). The result does not
    depend on ``num_partitions``.
    """
    props = {"preferTimestampNTZ": "true", **options}
    df = spark.read.jdbc(url, table, predicates=period_predicates(start, end, num_partitions), properties=props)
    return df.select(*[F.col(c.upper() if c.upper() in df.columns else c).cast(LOGS[c].dataType).alias(c) for c in LOG_COLUMNS])


def write_database_logs(df: DataFrame, url: str, table: str, batch_size: int = 10_000, **options: str) -> None:
    """Append rows to ``table`` by column name in batches; raise :class:`DatabaseWriteError` on failure.

    Each task writes its partition in batches of ``batch_size`` rows inside
    one transaction, so a failed task leaves nothing of its partition behind.
    """
    writer = (
        df.select(*LOG_COLUMNS)
        .write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    try:
        writer.save()
    except Exception as exc:
        raise DatabaseWriteError(f"append to table {table} failed: {exc}") from exc
