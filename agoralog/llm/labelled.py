"""Labelled texts to learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agoralog.llm.arrow_text import blocks


def sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label: str, most: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """At most ``most`` distinct texts with a label of 0 or 1, in runs: their bytes, offsets and labels.

    A hash of the text picks them, so the choice is the same at every run. If
    copies of a text disagree, the greater label holds.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    chosen = (
        texts.select("id", F.xxhash64("text").alias("hash"))
        .join(known, "id")
        .groupBy("hash")
        .agg(F.max("label").alias("label"), F.min("id").alias("id"))
        .orderBy("hash")
        .limit(most)
    )
    rows = texts.join(F.broadcast(chosen), "id").dropDuplicates(["hash"]).select("text", "label").collect()
    runs = blocks(pa.record_batch([[r.text for r in rows], [r.label for r in rows]], names=["text", "label"]), "text") if rows else ()
    return [(data, at, np.asarray(part.column("label"))) for part, data, at in runs]


def learnable(docs: DataFrame, id_col: str) -> DataFrame:
    """Rows that may teach a model: CRC-32 of the id as text, modulo 3, is not 1."""
    return docs.filter(~is_held_out(id_col))


def is_held_out(id_col: str) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))
