"""Quality classifier: naive Bayes features for a linear hinge-loss model.

A text is the set of its hashed n-grams. Each n-gram's indicator is scaled by
the logarithm of the ratio in which the two classes contain it, and a linear
support-vector model is fitted on the scaled indicators. N-grams are taken from
characters, from the outline of the text (runs of capitals, small letters and
digits, with punctuation kept), and from words, including whether a word
repeats a recent one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .common import fold_of, logistic_fit, sample_rows, text_blocks, word_hashes
from .linear import fit_hinge

BUCKETS = 1 << 17
FIT_ROWS = 6000

# What a byte is in the outline: a capital, a small letter, a digit, a blank, or itself.
OUTLINE = np.array([65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b > 127 else 48 if 48 <= b <= 57
                    else 32 if b in (9, 11, 12, 13, 32) else b for b in range(256)], np.uint32)


def mixed(code: np.ndarray, kind: int) -> np.ndarray:
    """Spread codes of one kind of feature over the buckets."""
    code = (code ^ np.uint32(kind * 0x85EBCA6B & 0xFFFFFFFF)) * np.uint32(0x9E3779B1)
    code ^= code >> np.uint32(15)
    return (code * np.uint32(0xC2B2AE35) >> np.uint32(15)) & np.uint32(BUCKETS - 1)


def ngrams(symbols: np.ndarray, order: int) -> np.ndarray:
    if len(symbols) < order:
        return np.zeros(0, np.uint32)
    count = len(symbols) - order + 1
    code = np.zeros(count, np.uint32)
    for shift in range(order):
        code = code * np.uint32(0x01000193) ^ symbols[shift:shift + count]
    return code


def text_features(text: np.ndarray) -> np.ndarray:
    """The sorted distinct feature buckets of one text, given as UTF-8 bytes."""
    if not len(text):
        return np.zeros(0, np.int64)
    seen = np.zeros(BUCKETS, bool)
    for order in (1, 2, 3):
        seen[mixed(ngrams(text.astype(np.uint32), order), order)] = True
    outline = OUTLINE[text]
    outline = outline[np.r_[True, (outline[1:] != outline[:-1]) | (outline[1:] < 48) & (outline[1:] != 32)]]
    for order in (2, 4, 6):
        seen[mixed(ngrams(outline, order), 8 + order)] = True
    words = word_hashes(text, np.array([0, len(text)]))[0].astype(np.uint32)
    if len(words):
        seen[mixed(words, 20)] = True
        repeats = [np.r_[np.zeros(lag, bool), words[lag:] == words[:-lag]][:len(words)].astype(np.uint32)
                   for lag in (1, 2)]
        seen[mixed(ngrams(repeats[0] + 2 * repeats[1], 3), 21)] = True
        seen[mixed(np.array([len(words).bit_length()], np.uint32), 22)] = True
    return np.flatnonzero(seen)


def fit_quality(texts: DataFrame, label: str = "quality") -> np.ndarray:
    """Weights per bucket, then intercept, slope and offset of the probability.

    ``texts`` has ``text`` and a 0/1 ``label``; rows without label teach nothing.
    Their features are gathered on the driver, so give it a bounded sample. A
    fifth of the texts only calibrates the probability.
    """
    def featurize(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(0)):
                found = [text_features(data[a:b]).astype(np.int32).tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.binary()), batch.column(1).slice(first, len(found))], names=["at", "label"])

    known = texts.select("text", F.col(label).cast("int").alias("label")).filter(F.col("label").isNotNull())
    sample = known.mapInArrow(featurize, "at binary, label int")
    found = sample.toArrow()
    labels = found.column("label").to_numpy().astype(float)
    sets = [np.frombuffer(at, np.int32) for at in found.column("at").to_pylist()]
    if not 0 < labels.sum() < len(labels):
        return np.r_[np.zeros(BUCKETS + 1), logistic_fit(np.zeros(len(labels)), labels)]

    held = np.arange(len(labels)) % 5 == 0
    if len(labels) < 100:
        held[:] = False

    def in_class(value):
        counts = np.ones(BUCKETS)
        for at, y, out in zip(sets, labels, held):
            if y == value and not out:
                counts[at] += 1
        return np.log(counts / (2 + ((labels == value) & ~held).sum()))

    ratio = in_class(1) - in_class(0)

    def row(at):
        values = ratio[at]
        return np.r_[at, BUCKETS], np.r_[values / max(np.sqrt(values @ values), 1e-9), 1.0]

    rows_ = [row(at) for at in sets]
    fitted = [i for i in range(len(rows_)) if not held[i]]
    weights = fit_hinge([rows_[i] for i in fitted], labels[fitted], BUCKETS + 1)
    margins = np.array([weights[at] @ values for at, values in rows_])
    shown = held if held.any() and 0 < labels[held].sum() < held.sum() else ~held
    slope, offset = logistic_fit(margins[shown], labels[shown])
    return np.r_[weights[:-1] * ratio, ratio, weights[-1], slope, offset]


def score_quality(docs: DataFrame, model: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, and ``predicted``.

    Null and empty texts get the score of a text without n-grams. Columns of
    those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]

    def run(batches):
        value = shared.value
        if len(value) > 2 * BUCKETS:
            scaled, ratio = value[:BUCKETS], value[BUCKETS:2 * BUCKETS]
        else:
            scaled = ratio = np.zeros(BUCKETS)
        bias, slope, offset = value[-3:]
        squares = ratio ** 2
        for batch in batches:
            scores = []
            for _, data, offsets in text_blocks(batch.column(batch.num_columns - 1)):
                for a, b in zip(offsets, offsets[1:]):
                    at = text_features(data[a:b])
                    margin = scaled[at].sum() / max(np.sqrt(squares[at].sum()), 1e-9) + bias
                    scores.append(float(1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))))
            scores = np.array(scores, float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=[*kept, "score", "predicted"])

    schema = docs.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return docs.select(*kept, F.col(text).alias("__text")).mapInArrow(run, schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most about ``rows`` labelled documents.

    The labels are sampled first, so that only a table of bounded size meets the texts.
    """
    known = labels.filter(F.col(label).isNotNull()).select("doc_id", label)
    return docs.select("doc_id", "text").join(F.broadcast(sample_rows(known, "doc_id", rows)), "doc_id")


def document_quality(spark: SparkSession, root: str, held_out: Column | None = None) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels"))
    held_out = fold_of("doc_id", 3) == 1 if held_out is None else held_out
    model = fit_quality(labelled_texts(docs, labels.filter(~held_out), "quality", FIT_ROWS))
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
