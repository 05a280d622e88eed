"""From raw documents to sampled token sequences for training, stage by stage.

Each stage takes the documents that the one before kept and is written as
Parquet before the next one starts. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agoralog.llm import (
    labelled,
    leaked_questions,
    line_templates,
    segmentations,
    simhash,
    toxicity,
)
from agoralog.llm.arrow_text import row_key
from agoralog.session import staged

TOXIC_AT = 0.7


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below the threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    tagger = toxicity.fit_toxicity(labelled.learnable(docs, "doc_id"), labels)
    return toxicity.drop_toxic(docs, tagger, TOXIC_AT)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that recur across documents; every document stays, with its new length."""
    cut = line_templates.drop_recurring_lines(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast("long")).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole rows beside a key of their own, so that null and repeated ids are told apart."""
    return docs.select(F.struct("*").alias("row"), "text", row_key("doc_id", "text").alias("key"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, repeated rows included."""
    keyed = _keyed(docs)
    groups = simhash.simhash_groups(keyed, id_col="key", words=3, max_bits=3)
    first = groups.filter(F.col("id") == F.col("component_id")).select(F.col("id").alias("key"))
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark questions."""
    keyed = _keyed(docs)
    leaks = leaked_questions.find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="key")
    return keyed.join(leaks.select(F.col("id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of each document, decoded again as a check."""
    samples = segmentations.encode_samples(docs, segmentations.load_pieces(), k=2)
    return samples.withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_recurring_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of one folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs
