"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agoralog.llm import labelled, leaked_questions, line_quality, line_templates, repeated_windows, repeats, secret_scan, segmentations, simhash, source_audit, toxicity, url_templates, vector_graph, zone_clusters


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    groups = simhash.simhash_groups(table(spark, folder, "documents"), words=3, max_bits=3)
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size without the 400-byte strings that occur elsewhere as well."""
    kept = repeats.remove_repeats(table(spark, folder, "documents"), length=400)
    return kept.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts and a digest of the base kinds, and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return found.select(
        F.col("id").alias("doc_id"),
        *[secret_scan.count_of(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(secret_scan.joined(base), 256).alias("base_sha256"),
        secret_scan.joined(F.col("spans")).alias("spans"),
    )


URL_RULES = (
    url_templates.UrlRule("allow", "org", "/"),
    url_templates.UrlRule("block", "example.org", "/es/"),
    url_templates.UrlRule("block", "example.org", "/en/1"),
    url_templates.UrlRule("allow", "com", "/fr/"),
    url_templates.UrlRule("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address with the rule that decides it, or the verdict on its path template."""
    judged = url_templates.judge_urls(table(spark, folder, "pages"), URL_RULES)
    return judged.withColumnRenamed("id", "page_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = line_quality.fit_line_quality(labelled.learnable(docs, "doc_id"), table(spark, folder, "labels"))
    return _judged(line_quality.score_quality(docs, model), 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and toxic words, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    tagger = toxicity.fit_toxicity(labelled.learnable(docs, "doc_id"), table(spark, folder, "labels"))
    return _judged(toxicity.score_toxicity(docs, tagger), TOXIC_AT)


TOXIC_AT = 0.7


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    more = [c for c in scored.columns if c not in ("id", "score")]
    return scored.select(
        F.col("id").alias("doc_id"),
        labelled.is_held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *more,
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    found = vector_graph.nearest_by_product(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark questions, with the questions."""
    leaks = leaked_questions.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return leaks.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "share", "changed")


def texts_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, decoded again as a check."""
    samples = segmentations.encode_samples(table(spark, folder, "documents"), segmentations.load_pieces(), k=2)
    return samples.withColumnRenamed("id", "doc_id")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and source: how far its words differ from every other source's, and the words it overuses most."""
    return source_audit.audit_sources(table(spark, folder, "documents"), least_docs=30, top=50)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and distance, with the cluster's centroid as a digest and the sums of distances."""
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = zone_clusters.cluster_vectors(table(spark, folder, "embeddings"), k=40, rounds=5, first=start)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    # One row for each of the 40 centroids.
    clusters = found.centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"), digest.alias("centroid_sha256")
    )
    return found.vectors.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def texts_without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in words without the runs of 35 words that occur elsewhere as well."""
    kept = repeated_windows.remove_repeated_windows(table(spark, folder, "documents"), words=35)
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
