"""Removal of lines that recur across documents, with their variable fields.

Lines are sorted into a tree by their word count and their leading words; words
with digits count as one. Lines that take the same path and have the same words
are one variant. Most leaves hold a single variant. Where several meet, the
places at which many different words stand are variable fields, and variants
that agree in all other words share a template.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agoralog.llm.arrow_text import blocks, per_batch, row_key
from agoralog.llm.rolling import Rolling, mix
from agoralog.llm.words import DIGIT, FOLD, words_of
from agoralog.session import staged

FIELD = np.uint64(1)
LEADING = 3
# So many different words at a place make a variable field, and so many variants with fields a template.
MANY = 3
# Variants times fixed words of a template, at least: the fewer words are fixed, the more variants must share them.
EVIDENCE = 24
MOST_BITS = 30


def _parsed(data: np.ndarray, at: np.ndarray, least_words: int) -> dict[str, np.ndarray]:
    """Every line with enough words: its text and number, variant and leaf (0: none), and its words' places and hashes.

    Lines of one or two words have no leaf. If all their words have digits,
    they are compared as they are.
    """
    ends = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((at[:-1], ends + 1)), kind="stable")
    lines_at = np.concatenate(([0], np.cumsum(np.diff(np.searchsorted(ends, at)) + 1)))
    word, word_end, _ = words_of(data, at)
    first = np.searchsorted(word, starts)
    count = np.searchsorted(word, np.concatenate((starts[1:], [len(data)]))) - first
    digits = np.concatenate(([0], np.cumsum(DIGIT[data])))
    numbers = digits[word_end] > digits[word]
    line = np.repeat(np.arange(len(starts)), count)
    bare = (count < 3) & (np.bincount(line[numbers], minlength=len(starts)) == count)
    hashes = np.where(numbers & ~bare[line], FIELD, mix(Rolling(FOLD[data], 9).of(word, word_end)))
    place = np.arange(len(word)) - first[line]
    # A word's hash is tied to its place in the line, so sums identify sequences.
    hashes = mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes, dtype=np.uint64)))
    size = count.astype(np.uint64)
    variant = mix(sums[first + count] - sums[first] + size)
    leaf = mix(sums[first + np.minimum(LEADING, count // 3)] - sums[first] + size + np.uint64(1 << 32))
    keep = np.flatnonzero(count >= least_words)
    text = np.repeat(np.arange(len(at) - 1), np.diff(lines_at))[keep]
    return {
        "text": text,
        "line": keep - lines_at[text],
        "variant": variant[keep],
        "leaf": np.where(count > 2, leaf, np.uint64(0))[keep],
        "first": first[keep],
        "count": count[keep],
        "hashes": hashes,
    }


def _lines(source: DataFrame, least_words: int) -> DataFrame:
    """One narrow row for each line: its variant and leaf, and where it stands."""

    def run(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, "text"):
            found = _parsed(data, at, least_words)
            text = found["text"]
            yield pa.record_batch(
                {
                    "variant": pa.array(found["variant"].view(np.int64)),
                    "leaf": pa.array(found["leaf"].view(np.int64)),
                    "doc": pa.array(np.asarray(rows.column("doc"))[text]),
                    "key": pa.array(np.asarray(rows.column("key"))[text]),
                    "id": rows.column("id").take(pa.array(text)),
                    "line": pa.array(found["line"].astype(np.int32)),
                }
            )

    return per_batch(source, run, "variant long, leaf long, doc long, key long, id string, line int")


def _words(source: DataFrame, least_words: int, leaves: DataFrame) -> DataFrame:
    """``(leaf, variant, words)`` of the variants in ``leaves``, each once, with a hash for every word.

    Tasks know the leaves from a table of bits that grows with their number up
    to ``2**MOST_BITS``; the join afterwards is exact at any size.
    """
    bits = min(MOST_BITS, max(20, (16 * leaves.count()).bit_length()))
    slot = F.col("leaf").bitwiseAND(F.lit((1 << bits) - 1))
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    set_bits = leaves.groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(F.bit_or(mark).alias("bits")).toArrow()
    marks = np.zeros(1 << (bits - 6), np.uint64)
    marks[np.asarray(set_bits["at"])] = np.asarray(set_bits["bits"]).view(np.uint64)
    marks = source.sparkSession.sparkContext.broadcast(marks)

    def run(batch: pa.RecordBatch):
        for _, data, at in blocks(batch, "text"):
            found = _parsed(data, at, least_words)
            slot = found["leaf"] & np.uint64((1 << bits) - 1)
            marked = marks.value[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)
            rows = np.flatnonzero(marked.astype(bool) & (found["leaf"] != 0))
            _, once = np.unique(found["variant"][rows], return_index=True)
            rows = rows[once]
            count = found["count"][rows]
            ends = np.concatenate(([0], np.cumsum(count)))
            words = np.arange(ends[-1]) + np.repeat(found["first"][rows] - ends[:-1], count)
            yield pa.record_batch(
                {
                    "leaf": pa.array(found["leaf"][rows].view(np.int64)),
                    "variant": pa.array(found["variant"][rows].view(np.int64)),
                    "words": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found["hashes"][words].view(np.int64))),
                }
            )

    found = per_batch(source.select("text"), run, "leaf long, variant long, words array<long>")
    return found.join(leaves, "leaf", "left_semi").dropDuplicates(["leaf", "variant"])


def _templates(words: DataFrame) -> DataFrame:
    """``(variant, template)`` for the variants that share a template with fields.

    A place in a leaf is a field where at least ``MANY`` different words stand,
    except for words more than twice as common there as the average one. More
    than half of a template's words must be fixed.
    """
    spots = words.select("leaf", "variant", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    counts = spots.groupBy("leaf", "place", "word").agg(F.count(F.lit(1)).alias("n"))
    places = counts.groupBy("leaf", "place").agg(F.count(F.lit(1)).alias("different"), F.sum("n").alias("all"))
    fixed = counts.join(places, ["leaf", "place"]).filter((F.col("different") < MANY) | (F.col("n") * F.col("different") > 2 * F.col("all")))
    shown = (
        spots.join(fixed.select("leaf", "place", "word"), ["leaf", "place", "word"])
        .groupBy("leaf", "variant", "size")
        .agg(F.sort_array(F.collect_list("word")).alias("fixed"))
        .filter((2 * F.size("fixed") > F.col("size")) & (F.size("fixed") < F.col("size")))
        .select("variant", F.xxhash64("leaf", "fixed").alias("template"), F.size("fixed").alias("fixed"))
    )
    shown = staged(shown, "templates")
    sizes = shown.groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.max("fixed").alias("fixed"))
    common = sizes.filter((F.col("n") >= MANY) & (F.col("n") * F.col("fixed") >= EVIDENCE))
    return shown.select("variant", "template").join(common.select("template"), "template", "left_semi")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 1) -> DataFrame:
    """``docs`` with recurring lines cut from ``text_col``, and their number in ``n_dropped``.

    A template recurs if its lines stand in at least two documents with
    different texts. One with variable fields must also have several variants,
    the more the fewer of its words are fixed. Whole copies of a document count
    as one and are treated alike, so they stay as complete as the document. The
    first line of each template stays: the one in the document with the least
    id, as text. Lines of fewer than ``least_words`` words stay too. Lines end at
    a line feed. A null or empty text stays as it is. An existing ``n_dropped``
    column is replaced; all others are kept.
    """
    docs = docs.drop("n_dropped")
    source = docs.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).cast("string").alias("text")
    ).withColumns({"key": row_key("id", "text"), "doc": row_key("text")})
    lines = staged(_lines(source, least_words), "lines")
    ends = F.min("low").alias("low"), F.max("high").alias("high"), F.min("first").alias("first")
    place = F.struct("id", "doc", "line").alias("first")
    variants = staged(lines.select("variant", "leaf", F.col("doc").alias("low"), F.col("doc").alias("high"), place).groupBy("variant", "leaf").agg(*ends), "variants")
    leaves = variants.filter("leaf != 0").groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MANY).select("leaf")
    shared = _templates(_words(source, least_words, staged(leaves, "leaves")))
    variants = variants.join(shared, "variant", "left").withColumn("template", F.coalesce("template", "variant"))
    variants = staged(variants, "variants")
    recurring = variants.groupBy("template").agg(*ends).filter("low != high").select("template", F.col("first").alias("stays"))
    dropped = (
        lines.select("key", "doc", "line", "variant")
        .join(staged(variants.select("variant", "template").join(recurring, "template"), "recurring"), "variant")
        .filter((F.col("doc") != F.col("stays.doc")) | (F.col("line") != F.col("stays.line")))
        .groupBy("key")
        .agg(F.collect_set("line").alias("dropped"))
    )
    whole = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key"))
    joined = whole.join(dropped, "key", "left")
    gone = F.map_from_arrays("dropped", "dropped")
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.map_contains_key(gone, i))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns],
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )
