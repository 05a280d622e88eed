"""Audit of how the sources of a corpus differ in their words.

Sources are compared within their language: every pair by the summed difference
of all words' shares, and each source with its whole language by the words that
it overuses most. The second list needs no ranking of the whole vocabulary. A
word with a higher count in the source and a lower one in the language is
overused more, whatever the totals are. So every partition keeps only a
skyband: the words that fewer than ``top`` others beat in both counts, with the
alphabet as the last tie-break. The skybands are merged to one for each source,
and only what is left is ranked exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agoralog.llm.arrow_text import blocks, per_batch
from agoralog.llm.words import FOLD, LETTER, words_of
from agoralog.session import staged

SMOOTHING = 5
CELLS = 1 << 20  # numbers of a word-by-source table that are worked on at once
BLOCK = 1 << 22


def _group_of(rows: pa.RecordBatch) -> tuple[np.ndarray, pa.Table]:
    """Each row's group number, and the groups' languages and sources."""
    langs, sources = (pc.dictionary_encode(rows.column(c)) for c in ("lang", "source"))
    both = np.asarray(langs.indices).astype(np.int64) * len(sources.dictionary) + np.asarray(sources.indices)
    groups, number = np.unique(both, return_inverse=True)
    lang, source = np.divmod(groups, max(1, len(sources.dictionary)))
    return number, pa.table({"lang": langs.dictionary.take(pa.array(lang)), "source": sources.dictionary.take(pa.array(source))})


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term and documents with it, from columns ``lang``, ``source`` and ``text``.

    Terms are runs of letters and of characters beyond ASCII, with A to Z in
    lower case. Counts are added up within blocks of documents first.
    """

    def run(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, "text", BLOCK):
            start, end, words_at = words_of(data, at, LETTER)
            if not len(start):
                continue
            letters = FOLD[data[LETTER[data]]]
            offsets = np.concatenate(([0], np.cumsum(end - start)))
            words = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
            words = pc.dictionary_encode(words)
            size = len(words.dictionary)
            text = np.repeat(np.arange(len(rows)), np.diff(words_at))
            within, count = np.unique(text * size + np.asarray(words.indices), return_counts=True)
            text, term = np.divmod(within, size)
            group, groups = _group_of(rows)
            found, which = np.unique(group[text] * size + term, return_inverse=True)
            group, term = np.divmod(found, size)
            sums = np.bincount(which, count).astype(np.int64), np.bincount(which).astype(np.int64)
            named = groups.take(pa.array(group)).combine_chunks()
            columns = [c.combine_chunks() for c in named.columns] + [words.dictionary.take(pa.array(term)).cast(pa.string())]
            yield pa.record_batch([*columns, *map(pa.array, sums)], names=["lang", "source", "term", "n", "docs"])

    counted = per_batch(docs.select("lang", "source", "text"), run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``floor(10**9 * count / total)``, exact for ``count <= total < 2.8 * 10**14``, in two steps that fit 64 bits."""
    whole, rest = np.divmod(count * 31_250, total)
    return whole * 32_000 + rest * 32_000 // total


def skyband(count: np.ndarray, total: np.ndarray, rank: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the points that fewer than ``k`` others dominate: by a count as high, a total as low and a lower rank."""
    order = np.lexsort((rank, total, -count))  # all that dominate a point come before it
    kept = order[:0]
    for at in range(0, len(order), 512):
        part = order[at : at + 512]
        before = np.concatenate((kept, part))
        beats = (total[before] <= total[part, None]) & (rank[before] < rank[part, None])
        beats[:, len(kept) :] &= np.tri(len(part), k=-1, dtype=bool)
        kept = np.concatenate((kept, part[beats.sum(axis=1) < k]))
    return kept


class _Bands:
    """The skybands of several groups, as far as their terms have been seen."""

    def __init__(self, k: int):
        self.k, self.held = k, {}

    def add(self, group: np.ndarray, term: pa.Array, count: np.ndarray, total: np.ndarray) -> None:
        order = np.argsort(group, kind="stable")
        groups, begins = np.unique(group[order], return_index=True)
        for number, rows in zip(groups.tolist(), np.split(order, begins[1:])):
            old = self.held.get(number, (term[:0], count[:0], total[:0]))
            terms = pa.concat_arrays([old[0], term.take(pa.array(rows))])
            counts, totals = np.concatenate((old[1], count[rows])), np.concatenate((old[2], total[rows]))
            kept = skyband(counts, totals, np.asarray(pc.rank(terms, tiebreaker="first")).astype(np.int64), self.k)
            self.held[number] = terms.take(pa.array(kept)), counts[kept], totals[kept]


def audit_sources(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", least_docs: int = 30, top: int = 50
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from the others of its language.

    A language's terms are those in at least ``least_docs`` of its documents. A
    term's share is its count plus 5, in billionths of all counts so
    increased, rounded down, plus 1. Rows of part ``pair`` have each other source
    as ``item`` and the summed difference of all shares as ``value``. Rows of
    part ``term`` have the ``top`` terms whose share in the source most exceeds
    the one in the language. Ranks start at 1 for the greatest value; ties go by
    the item's bytes. A null text, language or source counts as an empty one.
    Repeated rows count each time. Other columns are ignored.

    The sources, with one total each, are known to every task: the result has
    a row for every pair of them, so their list is small beside it.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    terms = staged(
        count_terms(texts)
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .filter(F.col("docs") >= least_docs)
        .select("lang", "term", "total", "sources"),
        "terms",
    )
    counts = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = texts.select("lang", "source").distinct().join(counts, ["lang", "source"], "left").fillna(0, ["n"])
    known = sorted(groups.collect(), key=lambda r: (r.lang.encode(), r.source.encode()))
    sizes = {r.lang: (r.n, r.terms) for r in terms.groupBy("lang").agg(F.sum("total").alias("n"), F.count(F.lit(1)).alias("terms")).collect()}
    langs = sorted({r.lang for r in known}, key=str.encode)
    numbers = {(r.lang, r.source): i for i, r in enumerate(known)}
    firsts = {lang: min(numbers[r.lang, r.source] for r in known if r.lang == lang) for lang in langs}
    added = np.array([SMOOTHING * sizes.get(r.lang, (0, 0))[1] for r in known], np.int64)
    totals = np.array([r.n for r in known], np.int64) + added
    lang_totals = np.array([sizes.get(r.lang, (0, 0))[0] for r in known], np.int64) + added

    def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, group and count of each term's sources."""
        lists = batch.column("sources")
        source, count = lists.flatten().flatten()
        row = np.repeat(np.arange(len(batch)), np.asarray(lists.value_lengths()))
        lang = batch.column("lang").to_pylist()
        return row, np.array([numbers[lang[r], s] for r, s in zip(row.tolist(), source.to_pylist())], np.int64), np.asarray(count)

    def differences(batch: pa.RecordBatch):
        row, group, count = entries(batch)
        for lang in pc.unique(batch.column("lang")).to_pylist():
            first = firsts[lang]
            width = sum(r.lang == lang for r in known)
            rows = np.flatnonzero(np.asarray(pc.equal(batch.column("lang"), lang).cast(pa.uint8())))
            sums = np.zeros((width, width), np.int64)
            for part in np.array_split(rows, -(-len(rows) * width // CELLS)):
                table = np.zeros((len(part), width), np.int64)
                mine = np.flatnonzero((row >= part[0]) & (row <= part[-1]) & (group >= first) & (group < first + width))
                table[np.searchsorted(part, row[mine]), group[mine] - first] = count[mine]
                shares = share(table + SMOOTHING, totals[first : first + width])
                for i in range(width):
                    sums[i] += np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
            one, other = np.nonzero(~np.eye(width, dtype=bool))
            columns = [pa.array((x + first).astype(np.int32)) for x in (one, other)]
            yield pa.record_batch([*columns, pa.array(sums[one, other])], names=["group", "other", "value"])

    names = texts.sparkSession.createDataFrame([(i, r.lang, r.source) for i, r in enumerate(known)], "group int, lang string, source string")
    others = names.select(F.col("group").alias("other"), "lang", F.col("source").alias("item"))
    summed = per_batch(terms, differences, "group int, other int, value long").groupBy("group", "other").agg(F.sum("value").alias("value"))
    pairs = names.join(others, "lang").filter(F.col("group") != F.col("other")).join(summed, ["group", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))

    def bands(batches):
        seen = _Bands(top)
        for batch in batches:
            row, group, count = entries(batch)
            seen.add(group, batch.column("term").take(pa.array(row)), count, np.asarray(batch.column("total"))[row])
        for number, (term, count, total) in seen.held.items():
            columns = [pa.array(np.full(len(term), number, np.int32)), term, pa.array(count), pa.array(total)]
            yield pa.record_batch(columns, names=["group", "term", "n", "total"])

    def merged(batches):
        seen = _Bands(top)
        for batch in batches:
            group, count, total = (np.asarray(batch.column(c)) for c in ("group", "n", "total"))
            seen.add(group, batch.column("term"), count, total)
        for number, (term, count, total) in seen.held.items():
            more = share(count + SMOOTHING, totals[number]) - share(total + SMOOTHING, lang_totals[number])
            over = np.flatnonzero(more > 0)
            columns = [pa.array(np.full(len(over), number, np.int32)), term.take(pa.array(over)), pa.array(more[over])]
            yield pa.record_batch(columns, names=["group", "item", "value"])

    kept = terms.mapInArrow(bands, "group int, term string, n long, total long").repartition("group")
    overused = kept.mapInArrow(merged, "group int, item string, value long").join(names, "group")
    overused = overused.select("lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(overused).withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))
