"""Document quality from labels of its lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agoralog.llm import crf, labelled
from agoralog.llm.arrow_text import blocks, per_batch
from agoralog.llm.rolling import Rolling

_BYTES = np.arange(256, dtype=np.uint8)
UPPER = (_BYTES >= 65) & (_BYTES <= 90)
DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
STOPS = np.isin(_BYTES, list(b".,;:'\"-()?"))
SIGNS = ~(UPPER | DIGIT | SPACE | STOPS | (_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES <= 122)))
# Upper ends of the bins of a share, of a line's words and of its mean word length.
SHARES = np.array([0.0, 0.01, 0.03, 0.08, 0.2, 0.5])
WORDS = np.array([0, 1, 4, 10, 30, 100])
LENGTHS = np.array([1.0, 3.0, 5.0, 7.0, 10.0, 15.0])
BINS, KINDS = 8, 7


def line_features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every line, each text's offsets in lines, and the lines' bytes.

    A line is described by its shares of capitals, digits, stops, other signs
    and repeated words, its word count and mean word length, each in bins, and
    by the same of the line before and after it.
    """
    ends = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((at[:-1], ends + 1)), kind="stable")
    # A line feed at a text's end opens an empty last line there, which sorts before the next text's first.
    lines_at = np.concatenate(([0], np.cumsum(np.diff(np.searchsorted(ends, at)) + 1)))
    stops = np.concatenate((starts[1:], [len(data)])).astype(np.int64)
    size = stops - starts
    blank = SPACE[data]
    opens = ~blank & np.concatenate(([True], blank[:-1]))
    opens[at[:-1][at[:-1] < len(data)]] = ~blank[at[:-1][at[:-1] < len(data)]]
    word = np.flatnonzero(opens)
    closes = ~blank & np.concatenate((blank[1:], [True]))
    inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data) + 1)]
    closes[inner - 1] = ~blank[inner - 1]
    word_end = np.flatnonzero(closes) + 1
    hashes = Rolling(data, 3).of(word, word_end)
    again = np.concatenate(([False], hashes[1:] == hashes[:-1])) if len(word) else np.zeros(0, bool)

    def total(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
        return sums[stops] - sums[starts]

    first = np.searchsorted(word, starts)
    words = np.searchsorted(word, stops) - first
    repeated = np.concatenate(([0], np.cumsum(again, dtype=np.int64)))
    repeated = repeated[first + words] - repeated[first]
    long = np.maximum(size, 1)
    own = np.stack(
        [np.searchsorted(SHARES, total(kind[data]) / long) for kind in (UPPER, DIGIT, STOPS, SIGNS)]
        + [
            np.searchsorted(SHARES, repeated / np.maximum(words, 1)),
            np.searchsorted(WORDS, words),
            np.searchsorted(LENGTHS, total(~blank) / np.maximum(words, 1)),
        ],
        axis=1,
    ) + np.arange(KINDS) * BINS
    none = np.full((1, KINDS), BINS - 1) + np.arange(KINDS) * BINS
    before, after = np.concatenate((none, own[:-1])), np.concatenate((own[1:], none))
    before[lines_at[:-1]] = none
    after[lines_at[1:] - 1] = none
    return np.concatenate((own, before + KINDS * BINS, after + 2 * KINDS * BINS), axis=1), lines_at, size


def fit_line_quality(docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text", label="quality", most: int = 2000) -> crf.Chain:
    """Learn good and bad lines from at most ``most`` labelled documents; a line has its document's label."""
    runs = labelled.sample(docs, labels, id_col, text_col, label, most)
    if not runs:
        return crf.Chain(np.zeros(3 * KINDS * BINS), np.zeros((2, 2)), 0.0)
    parts = [line_features(data, at) for data, at, _ in runs]
    lines = np.concatenate([np.diff(lines_at) for _, lines_at, _ in parts])
    known = np.repeat(np.concatenate([known for _, _, known in runs]), lines)
    return crf.fit(np.concatenate([f for f, _, _ in parts]), known, np.concatenate(([0], np.cumsum(lines))), 3 * KINDS * BINS)


def score_quality(docs: DataFrame, model: crf.Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` of every row: the chance that its bytes stand in good lines.

    A chain of line labels gives each line's probability of being good, given
    all lines of the text; the score is their mean weighted by line length. A
    null or empty text is one empty line. Null ids and repeated rows stay as
    they are. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batch: pa.RecordBatch):
        for rows, data, at in blocks(batch, "text"):
            features, lines_at, size = line_features(data, at)
            good, _ = crf.marginals(model, model.weights[features].sum(axis=1), lines_at)
            weight = size + 1.0
            score = np.add.reduceat(good * weight, lines_at[:-1]) / np.add.reduceat(weight, lines_at[:-1])
            yield pa.record_batch([rows.column("id"), pa.array(np.clip(score, 0.0, 1.0))], names=["id", "score"])

    return per_batch(source, run, f"id {source.schema['id'].dataType.simpleString()}, score double")
