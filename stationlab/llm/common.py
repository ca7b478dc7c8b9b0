"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20


def fold_of(key: str | Column, folds: int) -> Column:
    """The cross-validation fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string")) % folds


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def sample_rows(df: DataFrame, key: str, rows: int, seed: int = 17) -> DataFrame:
    """About ``rows`` rows chosen by the hash of ``key`` (all rows when there are no more).

    The choice depends on keys alone, so a recomputed task picks the same rows.
    """
    total = df.count()
    if total <= rows:
        return df
    grain = 1 << 30
    return df.filter(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(grain)) < int(grain * rows / total))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into blocks of whole texts for vectorised work.

    Yields ``(first row, UTF-8 bytes, offsets)``; text ``i`` of a block spans
    ``offsets[i]:offsets[i + 1]``. A null counts as an empty text. A block
    passes ``block_bytes`` only when a single text does.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def segment_reduce(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty) -> np.ndarray:
    """``ufunc`` over each segment ``offsets[i]:offsets[i + 1]``; ``empty`` for segments without values."""
    out = np.full(len(offsets) - 1, empty, values.dtype)
    filled = offsets[1:] > offsets[:-1]
    if filled.any():
        out[filled] = ufunc.reduceat(values, offsets[:-1][filled])
    return out


BLANK = np.array([b in (9, 10, 11, 12, 13, 32) for b in range(256)])
POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def mix(code: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every bit depends on every other."""
    code = (code ^ (code >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    code = (code ^ (code >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return code ^ (code >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of a block of texts, and the number of words before each text.

    Words stand between blanks, tabs and line ends.
    """
    inside = ~BLANK[data]
    if not inside.any():
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] |= inside[begins]
    starts = np.flatnonzero(first)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.r_[starts, len(data)]))
    letters = np.where(inside, data.astype(np.uint64) + np.uint64(1), np.uint64(0))[starts[0]:]
    words = np.add.reduceat(letters * POWERS[place & 255], starts - starts[0])
    return mix(words), np.searchsorted(starts, offsets)


def logistic_fit(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities (Platt scaling by Newton steps).

    Targets are smoothed, so separable margins keep finite coefficients. A
    single class gives a zero slope; without labels label 1 is the less likely.
    """
    positives, negatives = float(labels.sum()), float((1 - labels).sum())
    if not positives or not negatives:
        rate = (positives + 1) / (positives + negatives + 3)
        return 0.0, float(np.log(rate / (1 - rate)))
    target = np.where(labels > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.stack([margins, np.ones_like(margins)], 1).astype(float)
    theta = np.array([0.0, np.log((positives + 1) / (negatives + 1))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (target - p) - 1e-6 * theta)
        theta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-7:
            break
    return float(theta[0]), float(theta[1])
