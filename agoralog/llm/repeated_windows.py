"""Removal of long word sequences that occur more than once anywhere in a corpus.

Nearly all windows of a corpus occur once, and grouping them all would move
several times the corpus. So a first pass counts them roughly. Every window is
counted by its anchor, the short sequence with the least hash inside it, which
neighbouring windows mostly share. Each partition counts anchors in a count-min
sketch, kept as its cells above zero, and the sketches are added up. Two windows
alike have anchors alike at places of their own, so the sketch never counts a
window too low. A second pass groups exactly the windows estimated to repeat.
Those that prove to occur once are few and known by their only place; all
others are removed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agoralog.llm.arrow_text import blocks, per_batch, row_key
from agoralog.llm.rolling import Rolling, mix
from agoralog.llm.words import NO_SPACE, words_of

RANGE = 1 << 20  # cells that are added up together
HELD = 1 << 22  # anchors that a partition counts before it hands on a sketch


class Windows(NamedTuple):
    """The windows of some texts: the words' places, each window's first word and the hash of its anchor."""

    start: np.ndarray
    end: np.ndarray
    words_at: np.ndarray
    first: np.ndarray
    anchor: np.ndarray
    begins: np.ndarray
    hashes: np.ndarray


def _windows(data: np.ndarray, at: np.ndarray, words: int) -> Windows:
    """``anchor`` has one hash for each run of windows that share an anchor; ``begins`` marks the runs' first windows."""
    start, end, words_at = words_of(data, at, NO_SPACE)
    hashes = mix(Rolling(data, 21).of(start, end))
    gram = -(-words // 3)
    text = np.repeat(np.arange(len(at) - 1), np.diff(words_at))
    first = np.flatnonzero(np.arange(len(start)) + words <= words_at[text + 1])
    if not len(first):
        return Windows(start, end, words_at, first, np.zeros(0, np.uint64), np.zeros(0, bool), hashes)
    place = np.arange(len(start) - gram + 1)
    grams = mix(Rolling(hashes, 22).of(place, place + gram))
    # The upper half ranks a gram, the lower half holds its place: the least value is the leftmost least gram.
    least, span, reach = (grams & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64), words - gram + 1, 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    anchor = (np.minimum(least[first], least[first + span - reach]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    return Windows(start, end, words_at, first, grams[anchor[begins]], begins, hashes)


def _cells(anchor: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """An anchor's cells in the sketch's two rows, which lie one after the other."""
    row = np.uint64(width // 2 - 1)
    return (anchor & row).astype(np.int64), (anchor >> np.uint64(32) & row).astype(np.int64) + width // 2


def _sketches(docs: DataFrame, words: int, width: int) -> DataFrame:
    """The partitions' sketches by ranges of cells: each cell above zero with a mark if it counts more than one."""

    def pieces(cells: list[np.ndarray]):
        cells, count = np.unique(np.concatenate(cells), return_counts=True)
        ranges, begins = np.unique(cells // RANGE, return_index=True)
        packed = (cells % RANGE * 2 + (count > 1)).astype(np.uint32)
        parts = [part.tobytes() for part in np.split(packed, begins[1:])]
        return pa.record_batch([pa.array(ranges.astype(np.int32)), pa.array(parts, pa.binary())], names=["range", "cells"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for _, data, at in blocks(batch, "text"):
                cells = _cells(_windows(data, at, words).anchor, width)
                held += cells
                size += len(cells[0])
                if size > HELD:
                    yield pieces(held)
                    held, size = [], 0
        if size:
            yield pieces(held)

    return docs.select("text").mapInArrow(run, "range int, cells binary")


def _merged(sketches: DataFrame) -> DataFrame:
    """One row for each range of cells, with a bit for every cell that counts more than one in all sketches together."""

    def run(batches):
        now, counts = None, None

        def done():
            return pa.record_batch([pa.array([now], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()])], names=["range", "bits"])

        for batch in batches:
            for at, cells in zip(batch.column("range").to_pylist(), batch.column("cells")):
                if at != now:
                    if now is not None:
                        yield done()
                    now, counts = at, np.zeros(RANGE, np.uint8)
                cells = np.frombuffer(cells.as_buffer(), np.uint32)
                counts[cells >> 1] = np.minimum(counts[cells >> 1] + 1 + (cells & 1), 2)
        if now is not None:
            yield done()

    return sketches.repartition("range").sortWithinPartitions("range").mapInArrow(run, "range int, bits binary")


def _width(source: DataFrame, most_bits: int) -> int:
    """Cells of the sketch, a power of two: some sixteen for each anchor, as far as ``most_bits`` allows."""
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << min(most_bits, max(20, (size // 5).bit_length()))


def remove_repeated_windows(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 35, most_bits: int = 30
) -> DataFrame:
    """``(id, n_words, n_removed, kept)`` of every row.

    ``kept`` holds the words, joined by one space, that no repeated window
    covers: a run of ``words`` words that starts more than once in the corpus,
    in the same text or another. Overlaps count, and all windows are judged on
    the texts as given. Words are what stands between blanks, tabs and line
    breaks, in upper and lower case as written. A null text has no words.
    Repeated rows are copies of each other like any other texts. Null ids are
    kept. Other columns are ignored.

    The sketch has at most ``2**most_bits`` cells, one bit each when it is sent
    to the tasks. A corpus with more anchors than that fills it up; then more
    windows are grouped exactly and the result is the same. Windows are
    compared by 128-bit hashes.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    source = source.withColumn("key", row_key("id", "text"))
    width = _width(source, most_bits)
    merged = _merged(_sketches(source, words, width)).toArrow()
    marks = np.zeros((max(1, width // RANGE), RANGE // 8), np.uint8)
    for at, bits in zip(merged["range"].to_pylist(), merged["bits"]):
        marks[at] = np.frombuffer(bits.as_buffer(), np.uint8)
    sketch = docs.sparkSession.sparkContext.broadcast(marks.ravel())

    def suspects(data: np.ndarray, at: np.ndarray) -> tuple[Windows, np.ndarray]:
        """The windows, and the first words of those estimated to repeat."""
        found = _windows(data, at, words)
        often = np.ones(len(found.anchor), bool)
        for cell in _cells(found.anchor, width):
            often &= (sketch.value[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
        return found, found.first[often[np.cumsum(found.begins) - 1]]

    def hashed(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, "text"):
            found, first = suspects(data, at)
            if not len(first):
                continue
            text = np.searchsorted(found.words_at, first, "right") - 1
            two = [mix(Rolling(h, seed).of(first, first + words)) for h, seed in ((found.hashes, 23), (mix(found.hashes), 24))]
            yield pa.record_batch(
                [
                    *[pa.array(h.view(np.int64)) for h in two],
                    pa.array(np.asarray(rows.column("key"))[text]),
                    pa.array((first - found.words_at[text]).astype(np.int32)),
                ],
                names=["a", "b", "key", "word"],
            )

    windows = per_batch(source.select("key", "text"), hashed, "a long, b long, key long, word int")
    counted = windows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"), F.min("word").alias("word"))
    single = counted.filter("n = 1").groupBy("key").agg(F.collect_list("word").alias("single"))

    def cut(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, "text"):
            found, first = suspects(data, at)
            lists = rows.column("single")
            sizes = np.asarray(lists.value_lengths().fill_null(0)).astype(np.int64)
            once = np.asarray(lists.flatten()).astype(np.int64) + np.repeat(found.words_at[:-1], sizes)
            repeats = np.zeros(len(found.start), np.int64)
            repeats[first] = 1
            repeats[once] = 0
            cover = np.cumsum(repeats)
            cover[words:] -= cover[:-words].copy()
            yield _kept(rows.column("id"), data, at, found, cover > 0)

    id_type = source.schema["id"].dataType.simpleString()
    return per_batch(source.join(single, "key", "left").select("id", "text", "single"), cut, f"id {id_type}, n_words long, n_removed long, kept string")


def _kept(ids: pa.Array, data: np.ndarray, at: np.ndarray, found: Windows, gone: np.ndarray) -> pa.RecordBatch:
    removed = np.concatenate(([0], np.cumsum(gone)))[found.words_at]
    kept = np.flatnonzero(~gone)
    text = np.searchsorted(found.words_at, kept, "right") - 1
    later = np.concatenate(([False], text[1:] == text[:-1]))[: len(kept)]
    # The byte before a word is a blank of some kind; for all but a text's first kept word it becomes the space.
    start = found.start[kept] - later
    data = data.copy()
    data[start[later]] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start] += 1
    edges[found.end[kept]] -= 1
    stays = np.cumsum(edges[:-1], dtype=np.int8) > 0
    offsets = np.concatenate(([0], np.cumsum(stays)))[at].astype(np.int32)
    texts = pa.Array.from_buffers(pa.string(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data[stays])])
    counts = [pa.array(np.diff(x).astype(np.int64)) for x in (found.words_at, removed)]
    return pa.record_batch([ids, *counts, texts], names=["id", "n_words", "n_removed", "kept"])
