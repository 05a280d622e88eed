"""Removal of long byte strings that occur more than once anywhere in a corpus.

A suffix array would bring equal strings together by sorting every position.
This module builds only the part of it that long repeats need and refines its
buckets step by step. Every possible start of a ``length``-byte string belongs
to one anchor: the start of the q-gram with the least hash inside the string.
Equal strings thus have equal anchors at equal distances, and consecutive
starts mostly share one. Anchors fall into buckets by their q-gram. A bucket is
refined by the identifiers of the longer strings around its anchors, for ever
narrower ranges of starts, until every range is known to repeat or not. What is
alike goes on as one representative, so a bucket of copies costs one row.
Identifiers are 64-bit hashes, which makes sorting by them a plain shuffle.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agoralog.llm.arrow_text import blocks, per_batch, row_key
from agoralog.llm.rolling import Rolling, mix
from agoralog.session import staged

GRAM = 128
STEPS = (48, 1)
PIECE = "key long, anchor int, first int, last int, core long, full long"


def _anchors(data: np.ndarray, at: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """For each run of starts with one anchor: its text, anchor, first and last start, and identifiers."""
    span, starts = length - gram + 1, len(data) - length + 1
    hashes = Rolling(data, 1)
    grams = mix(hashes.of(slice(0, len(data) - gram + 1), slice(gram, None)))
    # The upper half ranks a q-gram, the lower half holds its place: the least value is the leftmost least q-gram.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    rows = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(ranked)] = ranked
    rows = rows.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(back[:starts], ahead[span - 1 : span - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = np.arange(starts) <= np.repeat(at[1:] - length, np.diff(at))[:starts]
    same = valid[:-1] & valid[1:] & (anchor[:-1] == anchor[1:])
    first = np.flatnonzero(valid & ~np.concatenate(([False], same)))
    last = np.flatnonzero(valid & ~np.concatenate((same, [False])))
    anchor = anchor[first]
    text = np.searchsorted(at, anchor, "right") - 1
    full = _clipped(hashes, anchor, anchor - span + 1, anchor + length, at[text], at[text + 1])
    return {"text": text, "anchor": anchor, "first": first, "last": last, "core": grams[anchor], "full": full}


def _clipped(hashes: Rolling, anchor, start, end, least, most) -> np.ndarray:
    """Identifiers of ``[start, end)`` cut at the text's ends; where it is cut is part of the identifier."""
    start, end = np.maximum(start, least), np.minimum(end, most)
    return mix(hashes.of(start, end) + ((anchor - start) * 1_000_003 + (end - anchor)).astype(np.uint64))


def _first_pieces(source: DataFrame, length: int, gram: int) -> DataFrame:
    def run(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, "text"):
            if len(data) < length:
                continue
            found = _anchors(data, at, length, gram)
            text = found["text"]
            keys = np.asarray(rows.column("key"))[text]
            places = [pa.array((found[c] - at[text]).astype(np.int32)) for c in ("anchor", "first", "last")]
            ids = [pa.array(found[c].view(np.int64)) for c in ("core", "full")]
            yield pa.record_batch([pa.array(keys), *places, *ids], names=["key", "anchor", "first", "last", "core", "full"])

    return per_batch(source.select("key", "text"), run, PIECE)


def _finer_pieces(slices: DataFrame, length: int, step: int) -> DataFrame:
    """Split each range of starts into ranges of ``step`` distances from the anchor.

    ``core`` names the bytes that all strings of a range share, ``full`` those
    that any of them covers.
    """

    def run(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, "slice"):
            hashes = Rolling(data, 1)
            key, anchor, first, last, left = (
                np.asarray(rows.column(c)).astype(np.int64) for c in ("key", "anchor", "first", "last", "left")
            )
            low, high = (anchor - last) // step, (anchor - first) // step
            row = np.repeat(np.arange(len(key)), high - low + 1)
            part = np.arange(len(row)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[row]
            near, far = part * step, part * step + step - 1
            here = at[row] + left[row]
            core = mix(hashes.of(here - near, here - far + length) + near.astype(np.uint64))
            full = _clipped(hashes, here, here - far, here - near + length, at[row], at[row + 1])
            starts = np.maximum(first[row], anchor[row] - far), np.minimum(last[row], anchor[row] - near)
            places = [pa.array(x.astype(np.int32)) for x in (anchor[row], *starts)]
            yield pa.record_batch(
                [pa.array(key[row]), *places, pa.array(core.view(np.int64)), pa.array(full.view(np.int64))],
                names=["key", "anchor", "first", "last", "core", "full"],
            )

    return per_batch(slices.withColumn("slice", F.col("slice").cast("binary")), run, PIECE)


def _refine(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges known to repeat, and one representative of each string whose core still leaves it open."""
    cores = (
        pieces.groupBy("core")
        .agg(F.count(F.lit(1)).alias("n"), F.min("full").alias("low"), F.max("full").alias("high"))
        .filter("n > 1")
        .select("core", (F.col("low") != F.col("high")).alias("open"))
    )
    # As a written table the cores are shuffled for the join alone, which can then split a crowded core.
    shared = staged(pieces.join(staged(cores, "cores"), "core"), "repeats")
    classes = (
        shared.filter("open")
        .groupBy("core", "full")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "anchor", "first", "last")).alias("one"))
    )
    classes = staged(classes, "repeats")
    alike = shared.filter("open").join(classes.filter("n > 1").select("core", "full"), ["core", "full"], "left_semi")
    ranges = shared.filter("not open").select("key", "first", "last").unionByName(alike.select("key", "first", "last"))
    return ranges, classes.select("one.*")


def _slices(source: DataFrame, anchors: DataFrame, length: int, gram: int) -> DataFrame:
    """The text around each anchor, as far as strings of its ranges reach."""
    wanted = anchors.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("anchors"))
    texts = source.select("key", "text").join(wanted, "key")

    def run(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, "text"):
            lists = rows.column("anchors")
            fields = lists.flatten().flatten()
            text = np.repeat(np.arange(len(rows)), np.diff(np.asarray(lists.offsets)))
            anchor, first, last = (np.asarray(f).astype(np.int64) for f in fields)
            here = anchor + at[text]
            start, end = np.maximum(here - (length - gram), at[text]), np.minimum(here + length, at[text + 1])
            cut = pa.array([data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())], pa.binary())
            yield pa.record_batch(
                [pa.array(np.asarray(rows.column("key"))[text]), *fields, pa.array((here - start).astype(np.int32)), cut],
                names=["key", "anchor", "first", "last", "left", "slice"],
            )

    return staged(per_batch(texts, run, "key long, anchor int, first int, last int, left int, slice binary"), "slices")


def repeated_starts(source: DataFrame, length: int, gram: int) -> DataFrame:
    """``(key, first, last)``: ranges of byte offsets at which a string starts that also starts elsewhere."""
    found, open_ = _refine(_first_pieces(source, length, gram))
    slices = _slices(source, open_, length, gram)
    for step in STEPS:
        ranges, open_ = _refine(_finer_pieces(slices, length, step))
        found = found.unionByName(ranges)
        slices = slices.drop("first", "last").join(open_, ["key", "anchor"])
    return found


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, gram: int = GRAM
) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` of every row.

    ``kept`` holds the text's UTF-8 bytes without those covered by a
    ``length``-byte string that starts more than once in the corpus, in the
    same text or another. Overlaps count, and all strings are judged on the
    texts as given. ``n_spans`` counts the maximal runs removed. A null text
    counts as empty. Repeated rows are copies of each other like any other
    texts. Null ids are kept. Other columns are ignored. ``gram`` is the size of
    the first buckets' q-grams and must be less than ``length``.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    source = source.withColumn("key", row_key("id", "text"))
    ranges = repeated_starts(source, length, gram)
    ranges = ranges.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    id_type = source.schema["id"].dataType.simpleString()

    def run(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, "text"):
            lists = rows.column("ranges").fill_null([]) if rows.column("ranges").null_count else rows.column("ranges")
            first, last = (np.asarray(f).astype(np.int64) for f in lists.flatten().flatten())
            text = np.repeat(np.arange(len(rows)), np.diff(np.asarray(lists.offsets)))
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, first + at[text], 1)
            np.add.at(edges, last + at[text] + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            removed = np.concatenate(([0], np.cumsum(gone)))
            begins = gone & ~np.concatenate(([False], gone[:-1]))
            begins[at[:-1][at[:-1] < len(data)]] = gone[at[:-1][at[:-1] < len(data)]]
            begun = np.concatenate(([0], np.cumsum(begins)))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            counts = [pa.array(x.astype(np.int64)) for x in (np.diff(at), np.diff(removed[at]), np.diff(begun[at]))]
            yield pa.record_batch(
                [rows.column("id"), *counts, pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = source.join(ranges, "key", "left").select("id", "text", "ranges")
    return per_batch(joined, run, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
