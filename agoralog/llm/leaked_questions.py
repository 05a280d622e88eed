"""Benchmark questions in a corpus, also with other numbers, names or units."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agoralog.llm.arrow_text import blocks, per_batch, row_key, utf8
from agoralog.llm.rolling import Rolling, mix
from agoralog.llm.words import DIGIT, FOLD, UPPER, in_a_row, words_of

NUMBER, UNIT, NAME = (np.uint64(i) for i in (1, 2, 3))
# Words that count as a unit after a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles mg g kg lb lbs oz pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons s sec min h hr second seconds minute minutes hour hours day days week weeks "
    "month months year years percent dollar dollars cent cents euro euros usd eur meter meters metre metres gram grams"
).split()
SLOTS = 1 << 20
WINDOW = "key long, size int, place int, hash long, slots array<long>"


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(Rolling(FOLD[data], 7).of(starts, ends)) | np.uint64(8)


_UNIT_HASHES = np.sort(
    np.concatenate([_hashes(np.frombuffer(u.encode(), np.uint8), np.array([0]), np.array([len(u)])) for u in UNITS])
)


def _small_second(data: np.ndarray, starts: np.ndarray, folded: np.ndarray, folded_starts: np.ndarray) -> np.ndarray:
    """Whether the character after a word's first byte is the same in the folded text."""
    at, folded_at = starts + 1, folded_starts + 1
    lead = data[np.minimum(at, len(data) - 1)]
    length = 1 + (lead >= 0xC0).astype(int) + (lead >= 0xE0) + (lead >= 0xF0)
    small = np.ones(len(starts), bool)
    for i in range(4):
        same = data[np.minimum(at + i, len(data) - 1)] == folded[np.minimum(folded_at + i, len(folded) - 1)]
        small &= same | (i >= length)
    return small


def templates(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words_at: np.ndarray, plain: np.ndarray, small: np.ndarray) -> np.ndarray:
    """The words' hashes ``plain`` with placeholders for numbers, units and names.

    Words that start with a digit are numbers. A unit follows a number. A name
    is capitalised, goes on in lower case and does not start a sentence.
    """
    shown = plain.copy()
    number = DIGIT[data[starts]]
    unit = np.concatenate(([False], number[:-1])) & (
        _UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, plain), len(_UNIT_HASHES) - 1)] == plain
    )
    stops = np.concatenate(([0], np.cumsum(np.isin(data, list(b".!?:\n|")))))
    opening = np.concatenate(([True], stops[starts[1:]] > stops[starts[:-1]]))
    opening[words_at[:-1][words_at[:-1] < len(starts)]] = True
    second = np.minimum(starts + 1, len(data) - 1)
    name = UPPER[data[starts]] & (ends - starts > 1) & small & ~DIGIT[data[second]] & ~opening
    shown[name], shown[unit], shown[number] = NAME, UNIT, NUMBER
    return shown


def _tokens(plain: np.ndarray, shown: np.ndarray, words_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Placeholders and words with a run of equal placeholders as one, their values, and each text's offsets.

    So 12 and 1,200, or Boston and New York, take up the same room.
    """
    goes_on = np.concatenate(([False], (shown[1:] == shown[:-1]) & (shown[1:] < 8)))
    goes_on[words_at[:-1][words_at[:-1] < len(shown)]] = False
    heads = np.flatnonzero(~goes_on)
    place = np.arange(len(shown)) - heads[np.cumsum(~goes_on) - 1]
    values = np.add.reduceat(mix(plain + place.astype(np.uint64)), heads)
    return shown[heads], values, np.searchsorted(heads, words_at)


def _windows(texts: DataFrame, words: int, wanted: np.ndarray | None = None, sizes: tuple[int, ...] = ()) -> DataFrame:
    """Windows of ``words`` words, as templates with what fills their placeholders and as they are.

    Templates have ``size`` 0. Those that are placeholders for the most part
    say too little and are left out. Plain windows tell their size: a text of
    fewer words is one window. ``wanted`` keeps windows whose hash falls on a
    marked slot, and takes plain ones of all ``sizes`` from every text.
    """

    def run(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, "text"):
            starts, ends, words_at = words_of(data, at)
            if not len(starts):
                continue
            folded, folded_at = utf8(rows.column("folded"))
            folded, folded_at = folded[folded_at[0] : folded_at[-1]], folded_at - folded_at[0]
            folded_starts, folded_ends, _ = words_of(folded, folded_at)
            plain = _hashes(folded, folded_starts, folded_ends)
            count = np.diff(words_at)
            for size in range(1, words + 1) if wanted is None else sizes:
                hashes = mix(in_a_row(plain, size) + np.uint64(size))
                fits = _inside(words_at, size, len(hashes))
                if wanted is None:
                    fits &= np.repeat(np.minimum(count, words) == size, count)[: len(hashes)]
                yield windows(rows, words_at, size, hashes, fits)
            shown = templates(data, starts, ends, words_at, plain, _small_second(data, starts, folded, folded_starts))
            shown, values, tokens_at = _tokens(plain, shown, words_at)
            hashes = in_a_row(shown, words)
            if len(hashes):
                holes = np.concatenate(([0], np.cumsum(shown < 8)))
                fits = _inside(tokens_at, words, len(hashes)) & (2 * (holes[words:] - holes[:-words]) < words)
                yield windows(rows, tokens_at, 0, hashes, fits, shown, values)

    def windows(rows, words_at, size, hashes, fits, shown=None, values=None):
        if wanted is not None:
            fits = fits & wanted[(hashes % np.uint64(SLOTS)).astype(np.int64)]
        place = np.flatnonzero(fits)
        text = np.searchsorted(words_at, place, "right") - 1
        if shown is None:
            slots_at, slots = np.zeros(len(place) + 1, np.int32), np.zeros(0, np.int64)
        else:
            around = place[:, None] + np.arange(words)
            filled = shown[around] < 8
            slots_at, slots = np.concatenate(([0], np.cumsum(filled.sum(axis=1)))).astype(np.int32), values[around][filled].view(np.int64)
        return pa.record_batch(
            [
                pa.array(np.asarray(rows.column("key"))[text]),
                pa.array(np.full(len(place), size, np.int32)),
                pa.array((place - words_at[text]).astype(np.int32)),
                pa.array(hashes[place].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(slots_at), pa.array(slots)),
            ],
            names=["key", "size", "place", "hash", "slots"],
        )

    # Changing case never splits or joins words.
    return per_batch(texts.select("key", "text", F.lower("text").alias("folded")), run, WINDOW)


def _inside(words_at: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of the first ``count`` windows of ``size`` words end in the text that they start in."""
    return np.arange(count) + size <= np.repeat(words_at[1:], np.diff(words_at))[:count]


def _one_to_one(filled: Column) -> Column:
    values = F.size(filled)
    return (F.size(F.array_distinct(filled["a"])) == values) & (F.size(F.array_distinct(filled["b"])) == values)


def _joined(found: Column, part: Column) -> Column:
    """Both stretches as one if their values agree, else the first."""
    filled = F.array_union(found["filled"], part["filled"])
    places = F.array_union(found["places"], part["places"])
    return F.when(_one_to_one(filled), F.struct(F.size(places).alias("size"), places.alias("places"), filled.alias("filled"))).otherwise(found)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 5,
    share: float = 0.5,
) -> DataFrame:
    """``(id, item, share, changed)``: the benchmark items that each document holds.

    Numbers, units and names become typed placeholders on both sides, and
    windows of ``words`` words are joined by hash. An item counts as leaked if
    one stretch of the document matches at least ``share`` of its windows, also
    with words put in or left out between them (up to four, or a quarter of the
    item), and the placeholders are filled consistently: equal values in the item stand
    for equal values in the document, and different ones for different ones.
    It also counts if that share of its windows occurs word by word, which
    finds copies of lists and formulas that are placeholders for the most part.
    An item with fewer than ``words`` words counts wherever all of them stand in
    a row. ``changed`` tells that some value differs, or some window where only
    plain words match. Null or empty texts match nothing.
    Repeated documents and items count once. Rows with null ids are found like
    others. Other columns are ignored.

    Document windows are first held against a table of ``SLOTS`` bits, which
    has the same size for any benchmark, so few of them reach the join.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("key", row_key("id", "text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.withColumn("key", row_key("item", "text"))
    asked = _windows(items, words).distinct()
    used = asked.select("size", F.pmod(F.conv(F.hex("hash"), 16, 10).cast("decimal(20,0)"), F.lit(SLOTS)).cast("int").alias("slot")).distinct()
    wanted = np.zeros(SLOTS, bool)
    rows = used.collect()
    wanted[[row.slot for row in rows]] = True
    lengths = tuple(sorted({row.size for row in rows} - {0}))
    sizes = asked.groupBy("key", "size").agg(F.countDistinct("place").alias("n"))
    asked = asked.join(sizes, ["key", "size"]).select(F.col("key").alias("item_key"), "size", F.col("place").alias("item_place"), "hash", F.col("slots").alias("item_slots"), "n")
    pairs = F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b"))
    aligned = (
        _windows(source, words, wanted, lengths)
        .join(asked, ["hash", "size"])
        .groupBy("key", "item_key", "size", "n", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("filled"))
        .filter(_one_to_one(F.col("filled")))
    )
    # Each shift belongs to two bands that overlap by half, so neighbouring shifts always share one.
    band = F.floor(F.col("shift") / F.greatest(F.lit(4), F.ceil(F.col("n") / 4)))
    parts = F.sort_array(F.collect_list(F.struct(F.size("places").alias("size"), "places", "filled")), asc=False)
    stretches = (
        aligned.withColumn("band", F.explode(F.array(band, band - 1)))
        .groupBy("key", "item_key", "size", "n", "band")
        .agg(F.sum(F.size("places")).alias("most"), parts.alias("parts"))
        .filter(F.col("most") >= share * F.col("n"))
        .select("key", "item_key", "size", "n", F.aggregate(F.slice("parts", 2, F.size("parts")), F.col("parts")[0], _joined).alias("found"))
        .select("key", "item_key", "size", "n", F.size("found.places").alias("matched"), "found.filled")
        .filter(F.col("matched") >= share * F.col("n"))
    )
    leaks = (
        stretches.groupBy("key", "item_key")
        .agg(
            F.max(F.col("matched") / F.col("n")).alias("share"),
            F.coalesce(
                F.min(F.when(F.col("size") == 0, F.exists("filled", lambda p: p["a"] != p["b"]))), F.min(F.col("matched") < F.col("n"))
            ).alias("changed"),
        )
    )
    named = leaks.join(items.select(F.col("key").alias("item_key"), "item").distinct(), "item_key")
    return named.join(source.select("key", "id").distinct(), "key").select("id", "item", "share", "changed")
