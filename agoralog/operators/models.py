"""Learned reports: next-day return of new accounts, and the normal range of each daily metric."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agoralog.functions.columns import micros_between
from agoralog.operators.activity import whole_log_events
from agoralog.operators.metrics import DAILY_METRIC_COLUMNS, METRIC_RANGES, daily_metrics
from agoralog.operators.sequence import session_flag

# Registration-day behaviour used to predict a return the next day.
RETURN_FEATURES = (
    "events",
    "views",
    "messages",
    "topics_created",
    "logins",
    "sessions",
    "session_minutes",
    "errors",
    "registration_hour",
    "is_registered",
)


def registrant_features(logs: DataFrame, users: DataFrame) -> DataFrame:
    """One row per registration ``(user_id, cohort_day)`` with its day's behaviour and the outcome.

    ``returned`` is whether the account has any event the next day; it is
    NULL when the next day lies after the input's last event day.
    """
    ctx = whole_log_events(logs, users)
    et = F.col("event_type")
    session = session_flag()
    per_day = ctx.groupBy("user_id", F.col("_day").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(et == "view_topic").alias("views"),
        F.count_if(et == "write_message").alias("messages"),
        F.count_if(et == "create_topic").alias("topics_created"),
        F.count_if(et == "login").alias("logins"),
        F.count_if(session).alias("sessions"),
        (F.coalesce(F.sum(F.when(session, micros_between(F.col("prev_auth_time"), F.col("log_time")))), F.lit(0)) / 60e6).alias(
            "session_minutes"
        ),
        F.count_if(F.col("server_response") == "error").alias("errors"),
        F.min(F.when(et == "registration", F.hour("log_time"))).alias("registration_hour"),
        F.max(F.col("username").isNotNull().cast("int")).alias("is_registered"),
    )
    cohort = per_day.filter(F.col("registration_hour").isNotNull()).withColumnRenamed("day", "cohort_day")
    next_day = per_day.select("user_id", F.date_sub("day", 1).alias("cohort_day"), F.lit(True).alias("_back"))
    last_day = per_day.select(F.max("day")).scalar()
    out = cohort.join(next_day, ["user_id", "cohort_day"], "left")
    known = F.date_add("cohort_day", 1) <= last_day
    return out.select(
        "user_id",
        "cohort_day",
        *[F.col(c).cast("double").alias(c) for c in RETURN_FEATURES],
        F.when(known, F.coalesce(F.col("_back"), F.lit(False))).alias("returned"),
    )


def _holdout(col: str = "user_id", percent: int = 20):
    """A repeatable split: an account is held out when its id hashes into the last ``percent`` buckets."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(100)) >= 100 - percent


@dataclass
class ReturnModel:
    model: PipelineModel
    holdout_auc: float | None
    holdout_accuracy: float | None
    baseline_accuracy: float | None
    scores: DataFrame


def d1_return_model(logs: DataFrame, users: DataFrame, holdout_percent: int = 20, seed: int = 7) -> ReturnModel:
    """Fit a logistic regression on registrants with a known outcome and score every registrant.

    Accounts are split by a hash of their id, so the held-out set is the same
    on every run; the held-out area under the ROC curve and accuracy are
    reported next to the accuracy of always predicting the majority outcome.
    """
    data = registrant_features(logs, users).withColumn("holdout", _holdout("user_id", holdout_percent)).cache()
    labelled = data.filter(F.col("returned").isNotNull()).withColumn("label", F.col("returned").cast("double"))
    train = labelled.filter(~F.col("holdout"))
    test = labelled.filter(F.col("holdout"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(RETURN_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored_test = model.transform(test).cache()
    stats = scored_test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("pos"),
    ).first()
    auc = None
    if stats["n"] and 0 < stats["pos"] < 1:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored_test)
    baseline = None if stats["pos"] is None else max(stats["pos"], 1 - stats["pos"])
    scores = model.transform(data).select(
        "user_id",
        "cohort_day",
        "returned",
        _positive_probability("probability").alias("p_return"),
        (F.col("prediction") == 1.0).alias("predicted_return"),
        "holdout",
    )
    scored_test.unpersist()
    return ReturnModel(model, auc, stats["acc"], baseline, scores)


def _positive_probability(col: str):
    return vector_to_array(F.col(col))[1]


def metric_anomaly_model(
    logs: DataFrame,
    users: DataFrame,
    start: dt.date,
    end: dt.date,
    history_days: int = 14,
    min_history: int = 7,
    z: float = 3.0,
) -> DataFrame:
    """Daily metrics with a learned normal band and whether each value falls outside it.

    For each metric and day the band is mean +/- ``z`` standard deviations of
    the metric over the previous ``history_days`` days (at least
    ``min_history`` non-NULL values, else no band). A value is anomalous when
    it is outside its band or outside the metric's fixed admissible range.
    The window runs over the per-day table (one row per metric and day), so
    its size is bounded by the calendar, not by the data.
    """
    metrics = daily_metrics(logs, users, start, end)
    names = [c for c in DAILY_METRIC_COLUMNS if c != "day"]
    long = metrics.select(
        "day",
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias("m"),
    ).select("day", "m.metric", "m.value")
    w = Window.partitionBy("metric").orderBy(F.col("day").cast("timestamp").cast("long")).rangeBetween(
        -history_days * 86400, -1
    )
    hist = long.select(
        "day",
        "metric",
        "value",
        F.avg("value").over(w).alias("expected"),
        F.stddev_samp("value").over(w).alias("sd"),
        F.count("value").over(w).alias("n"),
    )
    has_band = F.col("n") >= min_history
    lower = F.when(has_band, F.col("expected") - F.lit(z) * F.coalesce(F.col("sd"), F.lit(0.0)))
    upper = F.when(has_band, F.col("expected") + F.lit(z) * F.coalesce(F.col("sd"), F.lit(0.0)))
    fixed_bad = F.lit(False)
    for name, lo, hi in METRIC_RANGES:
        out = F.lit(False)
        if lo is not None:
            out = out | (F.col("value") < lo)
        if hi is not None:
            out = out | (F.col("value") > hi)
        fixed_bad = fixed_bad | ((F.col("metric") == name) & F.coalesce(out, F.lit(False)))
    outside = F.coalesce((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")), F.lit(False))
    return (
        hist.withColumn("lower", lower)
        .withColumn("upper", upper)
        .select(
            "day",
            "metric",
            "value",
            F.when(has_band, F.col("expected")).alias("expected"),
            "lower",
            "upper",
            (outside | fixed_bad).alias("is_anomaly"),
        )
    )
