"""Toxic words in texts, and documents scored by them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agoralog.llm import crf, labelled
from agoralog.llm.arrow_text import blocks, per_batch
from agoralog.llm.rolling import Rolling, mix
from agoralog.llm.words import FOLD, words_of

# Bytes of a word's beginning that serve as features beside the whole word.
BEGINNINGS = (4, 5)


class Tagger(NamedTuple):
    """``known`` holds the sorted hashes of telling words and beginnings; feature 0 is any place.

    ``document`` weighs a document's expected number of toxic words, its length and a constant.
    """

    known: np.ndarray
    chain: crf.Chain
    document: np.ndarray


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each word and its beginnings; 0 where the word is shorter."""
    rolling = Rolling(FOLD[data], 5)
    found = [mix(rolling.of(starts, ends))]
    for size in BEGINNINGS:
        cut = np.minimum(starts + size, ends)
        found.append(np.where(cut - starts == size, mix(rolling.of(starts, cut) + np.uint64(size)), np.uint64(0)))
    return np.stack(found, axis=1)


def _features(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Feature numbers: 1 and up for known hashes, 0 for others, and a last column of zeros for the place itself."""
    table = np.zeros(1 << 16, bool)
    table[(known >> np.uint64(48)).astype(np.int64)] = True
    out = np.zeros((len(hashes), hashes.shape[1]), np.int64)
    row, column = np.nonzero(table[(hashes >> np.uint64(48)).astype(np.int64)])
    value = hashes[row, column]
    place = np.minimum(np.searchsorted(known, value), max(len(known) - 1, 0))
    hit = known[place] == value if len(known) else np.zeros(0, bool)
    out[row[hit], column[hit]] = place[hit] + 1
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text", label="toxic", most: int = 2000, support: int = 5, lift: float = 30.0) -> Tagger:
    """Learn toxic words from at most ``most`` labelled documents.

    Labels mark documents, not words, so words are labelled first: a word or
    beginning tells toxic documents if it stands between at least ``support``
    different pairs of neighbours in them and is ``lift`` times as frequent
    there as in others. Counting neighbours rather than documents keeps copies
    of one text from teaching all its words. The chain then learns from the
    labelled words of the toxic documents and as many others.
    """
    runs = labelled.sample(docs, labels, id_col, text_col, label, most)
    nothing = Tagger(np.zeros(0, np.uint64), crf.Chain(np.array([-20.0]), np.zeros((2, 2)), 0.0), np.array([0.0, 0.0, -5.0]))
    if not runs:
        return nothing
    words = [words_of(data, at) for data, at, _ in runs]
    hashes = np.concatenate([_hashes(data, *part[:2]) for (data, _, _), part in zip(runs, words)])
    known = np.concatenate([known for _, _, known in runs])
    sizes = np.concatenate([np.diff(part[2]) for part in words])
    words_at = np.concatenate(([0], np.cumsum(sizes)))
    telling = _telling(hashes, np.repeat(known, sizes) == 1, support, lift)
    features = _features(telling, hashes)
    taught = np.flatnonzero(known == 1)
    taught = np.sort(np.concatenate((taught, np.flatnonzero(known == 0)[: len(taught) + 1])))
    rows = np.concatenate([np.arange(words_at[i], words_at[i + 1]) for i in taught])
    marked = (np.repeat(known[taught], sizes[taught]) == 1) & (features[rows] > 0).any(axis=1)
    if not marked.any():
        return nothing
    taught_at = np.concatenate(([0], np.cumsum(sizes[taught])))
    chain = crf.fit(features[rows], marked.astype(np.int64), taught_at, len(telling) + 1, rounds=40, decay=0.01)
    told = []
    for first in range(0, len(known), 200):
        part = words_at[first : first + 201]
        share, _ = crf.marginals(chain, chain.weights[features[part[0] : part[-1]]].sum(axis=1), part - part[0])
        told.append(_evidence(share, part - part[0]))
    return Tagger(telling, chain, _logistic(np.concatenate(told), known))


def _telling(hashes: np.ndarray, toxic: np.ndarray, support: int, lift: float) -> np.ndarray:
    """Sorted hashes of the words and beginnings that tell toxic documents."""
    whole = np.concatenate(([np.uint64(0)], hashes[:, 0], [np.uint64(0)]))
    around = mix(whole[:-2] * np.uint64(3) + whole[2:])
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    telling = []
    for value in hashes.T:
        pairs = np.unique(np.stack((value[toxic], around[toxic]), axis=1), axis=0)[:, 0]
        names, contexts = np.unique(pairs, return_counts=True)
        names, contexts = names[contexts >= support], contexts[contexts >= support]
        clean = np.sort(value[~toxic])
        others = np.searchsorted(clean, names, "right") - np.searchsorted(clean, names)
        telling.append(names[(contexts / n_toxic >= lift * (others + 0.5) / n_clean) & (names != 0)])
    return np.unique(np.concatenate(telling))


def _evidence(share: np.ndarray, words_at: np.ndarray) -> np.ndarray:
    """For each text: log of the expected number of toxic words, log of its words, 1."""
    sums = np.concatenate(([0.0], np.cumsum(share)))
    toxic = np.maximum(sums[words_at[1:]] - sums[words_at[:-1]], 0.0)
    return np.stack((np.log(toxic + 0.05), np.log(np.diff(words_at) + 10.0), np.ones(len(toxic))), axis=1)


def _logistic(evidence: np.ndarray, known: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps with a small penalty."""
    weights = np.zeros(evidence.shape[1])
    for _ in range(rounds):
        share = 1 / (1 + np.exp(-np.clip(evidence @ weights, -crf.STEEPEST, crf.STEEPEST)))
        bend = evidence.T @ (evidence * (share * (1 - share))[:, None]) + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, evidence.T @ (known - share) - 0.1 * weights)
    return weights


def _read(tagger: Tagger, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each text's score, and its words' chances to be toxic with their places."""
    starts, ends, words_at = words_of(data, at)
    features = _features(tagger.known, _hashes(data, starts, ends))
    share, _ = crf.marginals(tagger.chain, tagger.chain.weights[features].sum(axis=1), words_at)
    score = np.clip(_evidence(share, words_at) @ tagger.document, -crf.STEEPEST, crf.STEEPEST)
    return 1 / (1 + np.exp(-score)), share, starts, ends, words_at


def score_toxicity(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text", tag_at: float = 0.5) -> DataFrame:
    """``(id, score, spans)`` of every row.

    The chain gives each word its probability of being toxic, given all words
    of the text. ``score`` is the document's own probability, from the expected
    number of toxic words and the text's length. ``spans`` lists start and end of
    the words that reach ``tag_at``, as byte offsets in the UTF-8 text. A null
    text counts as empty. Null ids and repeated rows stay as they are. Other
    columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, "text"):
            score, share, starts, ends, words_at = _read(tagger, data, at)
            hit = np.flatnonzero(share >= tag_at)
            text = np.searchsorted(words_at, hit, "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array((x[hit] - at[text]).astype(np.int32)) for x in (starts, ends)], names=["start", "end"]
            )
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, words_at).astype(np.int32)), spans)
            yield pa.record_batch([rows.column("id"), pa.array(score), lists], names=["id", "score", "spans"])

    id_type = source.schema["id"].dataType.simpleString()
    return per_batch(source, run, f"id {id_type}, score double, spans array<struct<start:int,end:int>>")


def drop_toxic(docs: DataFrame, tagger: Tagger, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, with all their columns."""

    def run(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, text_col):
            yield rows.filter(pa.array(_read(tagger, data, at)[0] < threshold))

    return per_batch(docs, run, docs.schema)
