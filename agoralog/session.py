"""Session settings and the shared work area for sinks and lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from agoralog.sources.files import make_folder

# Settings every job relies on: UTC wall-clock timestamps, adaptive
# execution (coalescing, skew-join splitting, runtime broadcast choice).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",  # repeated keys are well-formed JSON
}


def build_session(master: str | None = None, app_name: str = "agoralog", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their intermediate tables to.

    It is the folder named by ``spark.checkpoint.dir``. Where that is unset, a
    folder beside the session's tables (``spark.sql.warehouse.dir``) serves,
    which every executor can reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_area(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the checkpoint root for one job's outputs."""
    path = f"{checkpoint_root(spark)}/agoralog/{purpose}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    return path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that survive a lost executor, and the
    plan before this point runs once however often the result is used.
    """
    path = work_area(df.sparkSession, purpose) + "/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Whether a query's shuffle files go as soon as it ends; Spark otherwise waits for its driver to collect garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, each finished query frees its shuffle files, so a job of many steps holds those of one step only."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
