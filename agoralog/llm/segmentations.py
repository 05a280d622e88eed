"""Sampled segmentations of texts into the pieces of a SentencePiece model, and back."""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agoralog.llm.arrow_text import blocks, per_batch, row_key
from agoralog.llm.rolling import Rolling, mix, mix_one

SPACE = 32
MARK = "▁"
LEAST_LOG = -40.0
FALLBACK = -20.0  # log-probability of a byte that stands for itself


class Pieces(NamedTuple):
    """Sorted hashes of all pieces and their beginnings, with piece number and log-probability (number -1: no piece)."""

    known: np.ndarray
    number: np.ndarray
    score: np.ndarray
    longest: int
    byte_numbers: np.ndarray
    texts: pa.Array


def load_pieces(model_file: str | None = None, sharpness: float = 1.0) -> Pieces:
    """Read a model's pieces; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.

    A merge-based model ranks its pieces and has no probabilities, so a piece
    of rank r gets a weight in proportion to ``(r + 10) ** -sharpness``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts, byte_numbers, usable = [], np.full(256, -1, np.int64), []
    for i in range(model.vocab_size()):
        if model.is_byte(i):
            byte_numbers[int(model.id_to_piece(i)[3:-1], 16)] = i
            texts.append(bytes([int(model.id_to_piece(i)[3:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(model.id_to_piece(i).replace(MARK, " ").encode())
            usable.append(i)
    scores = -sharpness * np.log([10 - model.get_score(i) for i in usable])
    scores -= np.log(np.exp(scores).sum())
    beginnings = {text[:n]: -1 for text in (texts[i] for i in usable) for n in range(1, len(text))}
    beginnings |= {texts[i]: i for i in usable}
    log_of = dict(zip(usable, scores.tolist()))
    data = np.frombuffer(b"".join(beginnings), np.uint8)
    ends = np.cumsum([len(b) for b in beginnings])
    hashes = mix(Rolling(data, 11).of(np.concatenate(([0], ends[:-1])), ends))
    order = np.argsort(hashes)
    number = np.array(list(beginnings.values()))[order]
    score = np.array([log_of.get(i, 0.0) for i in number.tolist()])
    return Pieces(hashes[order], number, score, max(map(len, beginnings)), byte_numbers, pa.array(texts, pa.large_binary()))


class Lattice:
    """The pieces that may follow at each byte of some words, with their exact conditional probabilities.

    Summing from the words' ends gives each place the weight of everything
    that can follow it. With that as the search's estimate, a descent never has
    to turn back.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        n = len(data)
        self.stop = np.repeat(ends, ends - starts)
        hashes = Rolling(data, 11)
        begins = (data & 0xC0) != 0x80
        char = np.flatnonzero(begins)
        width = np.diff(np.concatenate((char, [n])))
        owner = np.cumsum(begins) - 1
        table = np.zeros(1 << 18, bool)
        table[(pieces.known >> np.uint64(46)).astype(np.int64)] = True
        alone = np.zeros(n, bool)
        found, alive = [], char
        for size in range(1, pieces.longest + 1):
            alive = alive[alive + size <= self.stop[alive]]
            value = mix(hashes.of(alive, alive + size))
            maybe = table[(value >> np.uint64(46)).astype(np.int64)]
            alive, value = alive[maybe], value[maybe]
            place = np.minimum(np.searchsorted(pieces.known, value), len(pieces.known) - 1)
            hit = pieces.known[place] == value
            alive, place = alive[hit], place[hit]
            if not len(alive):
                break
            full = pieces.number[place] >= 0
            found.append((alive[full], size, pieces.number[place[full]], pieces.score[place[full]]))
            alone[alive[full & (width[owner[alive]] == size)]] = True
        bare = np.flatnonzero(~alone[char][owner])
        found.append((bare, 1, pieces.byte_numbers[data[bare]], np.full(len(bare), FALLBACK)))
        count = np.zeros(n, np.int64)
        for node, *_ in found:
            count[node] += 1
        # Edges lie by their node's distance to the word's end, so that each distance is one stretch of them.
        left = self.stop - np.arange(n)
        by_left = np.argsort(left.astype(np.uint16) if n and left.max() < 1 << 16 else left, kind="stable")
        by_left = by_left[count[by_left] > 0]  # nothing leads to the middle of a character that has a piece
        opens = np.concatenate(([0], np.cumsum(count[by_left])))
        self.first = np.zeros(n, np.int64)
        self.first[by_left] = opens[:-1]
        self.node = np.repeat(by_left, count[by_left])
        size, self.number = np.zeros(opens[-1], np.int64), np.zeros(opens[-1], np.int32)
        value = np.zeros(opens[-1])
        free = self.first.copy()
        for node, length, number, score in reversed(found):  # the longest piece, mostly the likeliest, comes first
            edge = free[node]
            size[edge], self.number[edge], value[edge] = length, number, score
            free[node] += 1
        self.after = self.node + size
        self.ends = self.after == self.stop[self.node]
        ahead = np.zeros(n + 1)
        levels = np.searchsorted(left[by_left], np.arange(1, int(left.max(initial=0)) + 2))
        for a, b in zip(levels[:-1], levels[1:]):
            if a == b:
                continue
            edges, groups = slice(opens[a], opens[b]), opens[a:b] - opens[a]
            value[edges] += np.where(self.ends[edges], 0.0, ahead[self.after[edges]])
            top = np.maximum.reduceat(value[edges], groups)
            part = np.exp(value[edges] - np.repeat(top, count[by_left[a:b]]))
            ahead[by_left[a:b]] = np.log(np.add.reduceat(part, groups)) + top
        self.chance = np.minimum(value - ahead[self.node], 0.0)
        sums = np.concatenate(([0.0], np.cumsum(np.exp(self.chance))))
        self.up_to = (sums[1:] - sums[self.first[self.node]]).astype(np.float32)
        self.up_to[opens[1:] - 1] = 2
        self.last = self.first + np.maximum(count - 1, 0)

    def walk(self, node: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation from each node to its word's end: edges, and each walk's offsets in them."""
        live, steps = np.arange(len(node)), []
        while len(live):
            seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
            drawn = (seed >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)
            edge = self.first[node]
            beyond = np.flatnonzero(self.up_to[edge] <= drawn)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[self.up_to[edge[beyond]] <= drawn[beyond]]
            steps.append((live, edge))
            on = np.flatnonzero(~self.ends[edge])
            live, node, seed = live[on], self.after[edge[on]], seed[on]
        count = np.zeros(len(steps[0][0]) + 1 if steps else 1, np.int64)
        for which, _ in steps:
            count[which + 1] += 1
        offsets = np.cumsum(count)
        edges = np.empty(offsets[-1], np.int64)
        for i, (which, edge) in enumerate(steps):
            edges[offsets[which] + i] = edge
        return edges, offsets


def _uniform(seed: int, turn: int) -> float:
    return ((mix_one(seed + turn) >> 11) + 0.5) * 2.0**-53


def _distinct(lattice: Lattice, draws: list, k: int, seed: int) -> list[tuple[np.ndarray, float, float]]:
    """Up to ``k`` distinct segmentations of one text: edges, log-probability and inclusion score.

    ``draws`` holds ``k`` independent walks over the text: edges and each word's offsets in them.
    The segmentations not yet taken leave some taken one at some piece. These
    regions are the open nodes of the search. Their perturbed maxima follow one
    after another as Gumbel values, each below the last, so taking the next
    region in that order is the same as taking the ``k`` segmentations with the
    greatest perturbed log-probabilities. The value after the last one taken is
    the threshold from which the inclusion scores follow.
    """
    edges, words = draws[0]
    paths, logs, used, starts, regions = [], [], {}, [], []
    level, turn = -np.log(-np.log(_uniform(seed, 1))), 2
    first = 0
    while True:
        steps = lattice.chance[edges]
        before = np.concatenate(([0.0], np.cumsum(steps)))
        paths.append((edges, words))
        logs.append(float(before[-1]))
        # Beyond LEAST_LOG the pieces before a place are so unlikely that nothing measurable is left to take there.
        end = max(first, min(len(steps), int(np.searchsorted(-before, -LEAST_LOG))))
        regions.append(np.exp(before[first:end]) * -np.expm1(steps[first:end]))
        starts.append(first)
        weights = np.concatenate(regions)
        mass = float(weights.sum())
        if mass <= 1e-12:
            threshold = -np.inf
            break
        level = np.log(mass) - np.log(mass * np.exp(-level) - np.log(_uniform(seed, turn)))
        threshold = level
        if len(paths) == k:
            break
        pick = int(np.searchsorted(np.cumsum(weights), _uniform(seed, turn + 1) * mass, "right"))
        pick = min(pick, len(weights) - 1)
        turn += 3
        source = 0
        while pick >= len(regions[source]):
            pick -= len(regions[source])
            source += 1
        place = pick + starts[source]
        old, old_words = paths[source]
        node = lattice.node[old[place]]
        begin = int(lattice.first[node])
        taken = used.setdefault((source, place), [int(old[place]) - begin])
        free = np.exp(lattice.chance[begin : lattice.last[node] + 1])
        free[taken] = 0.0
        slot = int(np.searchsorted(np.cumsum(free), _uniform(seed, turn) * free.sum(), "right"))
        slot = min(slot, int(np.flatnonzero(free)[-1]))
        taken.append(slot)
        free[slot] = 0.0
        regions[source][pick] = free.sum() * np.exp(lattice.chance[old[:place]].sum())
        edge = begin + slot
        tail = np.zeros(0, np.int64)
        if not lattice.ends[edge]:
            tail, _ = lattice.walk(lattice.after[edge : edge + 1], np.array([(seed + turn) & (2**64 - 1)], np.uint64))
        fresh, fresh_words = draws[len(paths)]
        word = int(np.searchsorted(old_words, place, "right"))  # the first word after the changed one
        head = np.concatenate((old[:place], [edge], tail))
        edges = np.concatenate((head, fresh[fresh_words[word] :]))
        words = np.concatenate((old_words[:word], fresh_words[word:] - fresh_words[word] + len(head)))
        first = place + 1
    return [(e, log, float(-np.expm1(-np.exp(min(log - threshold, 50.0))))) for (e, _), log in zip(paths, logs)]


def _word_lattice(pieces: Pieces, data: np.ndarray, at: np.ndarray) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """A lattice over the distinct words of some texts, where in it each word begins, and the texts' offsets in words."""
    blank = data == SPACE
    opens = blank & ~np.concatenate(([False], blank[:-1]))
    opens[at[:-1][at[:-1] < len(data)]] = True
    word = np.flatnonzero(opens)
    end = np.concatenate((word[1:], [len(data)])).astype(np.int64)
    _, one, which = np.unique(Rolling(data, 13).of(word, end), return_index=True, return_inverse=True)
    size = (end - word)[one]
    starts = np.cumsum(size) - size
    texts = data[np.repeat(word[one] - starts, size) + np.arange(size.sum())]
    return Lattice(pieces, texts, starts, starts + size), starts[which], np.searchsorted(word, at)


def _spelled(texts: pa.Array, lists: pa.Array) -> pa.Array:
    """The bytes that each list of piece numbers stands for."""
    ends = np.concatenate(([0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))))
    # Taken together, the pieces' bytes lie one after the other as the texts.
    _, offsets, data = texts.take(lists.flatten()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[ends] if ends[-1] else ends
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets), data or pa.py_buffer(b"")])


def _sampled(pieces: Pieces, lattice: Lattice, begins: np.ndarray, words_at: np.ndarray, rows: pa.RecordBatch, k: int, seed: int) -> pa.RecordBatch:
    """Up to ``k`` distinct segmentations of each row's text, whose words begin at ``begins`` in the lattice."""
    seeds = mix(np.asarray(rows.column("key")).view(np.uint64) + np.uint64(seed))
    text = np.repeat(np.arange(len(rows)), np.diff(words_at))
    place = (np.arange(len(begins)) - words_at[text]).astype(np.uint64)
    walks = []
    for i in range(k):
        walks.append(lattice.walk(begins, mix(seeds[text] + place * np.uint64(k) + np.uint64(i))))
    out = {"row": [], "sample": [], "pieces": [], "log_prob": [], "inclusion": []}
    for row in range(len(rows)):
        if words_at[row] == words_at[row + 1]:
            found = [(np.zeros(0, np.int64), 0.0, 1.0)]
        else:
            parts = [(edges, offsets[words_at[row] : words_at[row + 1] + 1]) for edges, offsets in walks]
            draws = [(edges[words[0] : words[-1]], words - words[0]) for edges, words in parts]
            found = _distinct(lattice, draws, k, int(seeds[row]))
        for sample, (edges, log, inclusion) in enumerate(found, 1):
            out["row"].append(row)
            out["sample"].append(sample)
            out["pieces"].append(lattice.number[edges])
            out["log_prob"].append(log)
            out["inclusion"].append(inclusion)
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in out["pieces"]]))).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(out["pieces"]).astype(np.int32)))
    return pa.record_batch(
        [
            rows.column("id").take(pa.array(out["row"])),
            pa.array(out["sample"], pa.int32()),
            lists,
            pa.array(out["log_prob"], pa.float64()),
            pa.array(out["inclusion"], pa.float64()),
            pc.equal(_spelled(pieces.texts, lists), rows.column("text").take(pa.array(out["row"])).cast(pa.large_binary())),
        ],
        names=["id", "sample", "pieces", "log_prob", "inclusion", "exact"],
    )


def encode_samples(
    docs: DataFrame, pieces: Pieces, k: int = 2, id_col: str = "doc_id", text_col: str = "text", seed: int = 0
) -> DataFrame:
    """``(id, sample, pieces, log_prob, inclusion, exact)``: up to ``k`` distinct segmentations of every text.

    They are drawn without replacement in proportion to their probability;
    ``inclusion`` is the chance to be among those drawn, given the threshold.
    A text with fewer segmentations gives all of them. Each row's numbers come
    from ``seed`` and a key of its id and text, so results do not depend on how
    rows are dealt out, and repeated rows get the same. Every sample is decoded
    again; ``exact`` tells that its pieces spell the text. Pieces never span the
    end of a word. Characters without a piece are given byte by byte. A null or
    empty text has one segmentation without pieces. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    source = source.withColumn("key", row_key("id", "text")).withColumn(
        "text", F.when(F.col("text") == "", "").otherwise(F.concat(F.lit(" "), "text"))
    )

    def run(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, "text"):
            yield _sampled(pieces, *_word_lattice(pieces, data, at), rows, k, seed)

    id_type = source.schema["id"].dataType.simpleString()
    return per_batch(source, run, f"id {id_type}, sample int, pieces array<int>, log_prob double, inclusion double, exact boolean")


def decode_pieces(encoded: DataFrame, pieces: Pieces, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text that its piece numbers spell, without the space put before the first word."""

    def run(batch: pa.RecordBatch):
        spelled = [text[1:].decode("utf-8", "replace") for text in _spelled(pieces.texts, batch.column(pieces_col)).to_pylist()]
        yield pa.record_batch([*batch.columns, pa.array(spelled, pa.string())], names=[*batch.schema.names, text_col])

    kept = encoded.drop(text_col)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return per_batch(kept, run, f"{fields}, `{text_col}` string")
