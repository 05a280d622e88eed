"""Words of many texts at once, as places in their bytes."""

from __future__ import annotations

import numpy as np

_BYTES = np.arange(256, dtype=np.uint8)
UPPER = (_BYTES >= 65) & (_BYTES <= 90)
DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
FOLD = np.where(UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
LETTER = ((FOLD >= 97) & (FOLD <= 122)) | (_BYTES >= 128)
IN_WORD = LETTER | DIGIT
NO_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))


def words_of(data: np.ndarray, at: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and each text's offsets in words.

    Words are runs of the bytes that ``in_word`` marks: by default letters,
    digits and any characters beyond ASCII. They never cross from one text
    into the next.
    """
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    opens = inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1])))
    closes = inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, at)


def in_a_row(values: np.ndarray, count: int) -> np.ndarray:
    """A hash of each run of ``count`` consecutive 64-bit values."""
    out = np.zeros(max(0, len(values) - count + 1), np.uint64)
    for i in range(count):
        out = (out ^ values[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out
