"""Reading the forum tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from agoralog.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of that table.

    Declaring the schema skips footer inference and keeps column pruning and
    filter pushdown working against the files.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class ForumTables:
    """Lazily read forum tables of one folder; each attribute is a DataFrame."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def users(self) -> DataFrame:
        return self._get("users")

    @property
    def logs(self) -> DataFrame:
        return self._get("logs")

    @property
    def topics(self) -> DataFrame:
        return self._get("topics")

    @property
    def messages(self) -> DataFrame:
        return self._get("messages")

    @property
    def deletion_requests(self) -> DataFrame:
        return self._get("deletion_requests")

    @property
    def report_requests(self) -> DataFrame:
        return self._get("report_requests")


def forum_tables(spark: SparkSession, folder: str) -> ForumTables:
    return ForumTables(spark, folder)
