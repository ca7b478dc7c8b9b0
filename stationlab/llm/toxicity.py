"""Toxicity by a subsequence string kernel that gaps and inserted characters do not fool.

Two words are alike when they share subsequences of three to five letters within
a span of five; each letter left out inside a subsequence halves its weight. A support-vector model
over this kernel is fitted with the Nystroem method: words are described by
their kernel values with a set of landmark words, whitened by the kernel among
the landmarks. A linear model on that description is one weight per
subsequence, so a text of any length is scored by table lookups.

Labels belong to documents, insults to words. Words of clean documents are clean
examples. A toxic document vouches only for its most suspect word; which one
that is follows from how much more often words occur in toxic documents at first,
and from the model itself in later passes. An insult or threat made of several
ordinary words is not recognised.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .common import fold_of, logistic_fit, segment_reduce, text_blocks
from .linear import fit_hinge
from .quality import labelled_texts

BUCKETS = 1 << 18
FIT_ROWS = 5000
LANDMARKS = 400
PASSES = 3
GAP = 0.5
# Offsets of the letters after the first, and the weight of such a subsequence.
PATTERNS = [(rest, GAP ** (rest[-1] - len(rest))) for size in (2, 3, 4) for rest in combinations(range(1, 5), size)]

# 0: between words; 1: letter, capitals made small; 2: left out of words.
KIND = np.array([0 if b in (9, 10, 11, 12, 13, 32) else 1 if b > 127 or 65 <= b & ~32 <= 90 else 2 for b in range(256)])
SMALL = np.array([b | 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)


def letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of a block of texts, the word each belongs to, and the number of words before each text.

    Punctuation and digits inside a word are dropped, and single letters set
    apart by blanks make up one word, so that ``i-d.i_o t`` tricks leave traces.
    """
    kind = KIND[data]
    between = kind == 0
    inner = offsets[1:-1]
    breaks = np.cumsum(between) + np.searchsorted(inner, np.arange(len(data)), "right")
    kept = np.flatnonzero(kind == 1)
    letters, group = SMALL[data[kept]], breaks[kept]
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(group)])
    text_of = np.searchsorted(inner, kept[starts], "right")
    single = np.diff(np.r_[starts, len(letters)]) == 1
    joined = np.r_[False, single[1:] & single[:-1] & (text_of[1:] == text_of[:-1])][:len(starts)]
    starts, text_of = starts[~joined], text_of[~joined]
    word = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(letters)]))
    return letters, word, np.searchsorted(text_of, np.arange(len(offsets)))


def subsequences(letters: np.ndarray, word: np.ndarray):
    """For each gap pattern: the buckets, the words they lie in, and the pattern's weight.

    The first letter of a word counts as another letter than the same one inside.
    """
    if not len(letters):
        return
    starts = np.r_[True, word[1:] != word[:-1]]
    letters = (letters + 256 * starts).astype(np.uint32)
    inside = {span: np.flatnonzero(word[span:] == word[:-span]) for span in (2, 3, 4)}
    for rest, weight in PATTERNS:
        at = inside[rest[-1]]
        code = letters[at]
        for shift in rest:
            code = code * np.uint32(0x01000193) ^ letters[at + shift]
        code = (code ^ np.uint32(len(rest))) * np.uint32(0x9E3779B1)
        yield (code >> np.uint32(12)) & np.uint32(BUCKETS - 1), word[at], weight


def word_scores(letters: np.ndarray, word: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The model's value for each word: its weighted subsequences over the kernel length of the word."""
    count = int(word[-1]) + 1 if len(word) else 0
    total, square = np.zeros(count), np.zeros(count)
    for bucket, where, weight in subsequences(letters, word):
        total += np.bincount(where, weights[bucket] * weight, count)
        square += np.bincount(where, minlength=count) * weight ** 2
    return total / np.sqrt(np.maximum(square, 1e-12))


def text_scores(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, nothing: float) -> np.ndarray:
    """The highest word score of each text of a block, at least ``nothing``."""
    letters, word, first = letter_words(data, offsets)
    return np.maximum(segment_reduce(np.maximum, word_scores(letters, word, weights), first, nothing), nothing)


def kernel_rows(words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The sparse subsequence vector of each word over its kernel length, which counts repeated subsequences singly."""
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.uint32)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    found = list(subsequences(data, word))
    where = np.concatenate([f[1] for f in found])
    order = np.argsort(where, kind="stable")
    bucket = np.concatenate([f[0] for f in found])[order]
    value = np.concatenate([np.full(len(f[0]), f[2]) for f in found])[order]
    ends = np.searchsorted(where[order], np.arange(len(words) + 1))
    return [(bucket[a:b], value[a:b] / max(np.sqrt((value[a:b] ** 2).sum()), 1e-9)) for a, b in zip(ends, ends[1:])]


def fit_words(documents: list[tuple[bytes, ...]], labels: np.ndarray, seed: int = 5) -> np.ndarray:
    """A weight per subsequence bucket and the intercept, from the words of labelled documents."""
    toxic, clean = Counter(), Counter()
    for words, label in zip(documents, labels):
        (toxic if label else clean).update(words)
    n_toxic, n_clean = labels.sum(), (1 - labels).sum()

    def suspicion(word):
        return np.log((toxic[word] + 0.1) / (n_toxic + 1)) - np.log((clean[word] + 0.5) / (n_clean + 1))

    suspects = [max(words, key=suspicion) for words, label in zip(documents, labels) if label and words]
    draw = np.random.default_rng(seed)
    plain = sorted(clean)
    plain = [plain[i] for i in draw.permutation(len(plain))[:12_000]]
    landmarks = [w for w, _ in Counter(suspects).most_common(LANDMARKS // 2)]
    landmarks += [w for w in plain if w not in toxic][:LANDMARKS - len(landmarks)]

    # Kernel values with the landmarks, through the subsequences that landmarks have.
    landmark_rows = kernel_rows(landmarks)
    used = np.unique(np.concatenate([at for at, _ in landmark_rows]))
    place = np.full(BUCKETS, len(used))
    place[used] = np.arange(len(used))
    table = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    for i, (at, values) in enumerate(landmark_rows):
        np.add.at(table[:, i], place[at], values)

    def described(words):
        return np.concatenate([
            np.stack([values.astype(np.float32) @ table[place[at]] for at, values in kernel_rows(words[i:i + 1024])])
            for i in range(0, len(words), 1024)])

    values, vectors = np.linalg.eigh(described(landmarks))
    whiten = (vectors / np.sqrt(np.maximum(values, 1e-3))).astype(np.float32)

    column = np.arange(len(landmarks) + 1)
    hard: set[bytes] = set()
    weights = np.zeros(BUCKETS + 1)
    for _ in range(PASSES):
        words = sorted(set(suspects)) + sorted(set(plain) | hard)
        y = np.r_[np.ones(len(set(suspects))), np.zeros(len(words) - len(set(suspects)))]
        x = np.c_[described(words) @ whiten, np.ones(len(words), np.float32)]
        model = fit_hinge([(column, row) for row in x], y, len(column), cost=4.0, epochs=8)
        weights[used] = table[:-1] @ (whiten @ model[:-1])
        weights[-1] = model[-1]
        suspects = []
        for document, label in zip(documents, labels):
            if document:
                word = np.repeat(np.arange(len(document)), [len(w) for w in document])
                scores = word_scores(np.frombuffer(b"".join(document), np.uint8).astype(np.uint32), word, weights)
                top = document[int(scores.argmax())]
                if label:
                    suspects.append(top)
                else:
                    hard.add(top)
    return weights


def fit_toxicity(texts: DataFrame, label: str = "toxic") -> np.ndarray:
    """Bucket weights, then the score of a text without words, slope and offset of the probability.

    ``texts`` has ``text`` and a 0/1 ``label`` and is gathered on the driver, so
    give it a bounded sample. Only distinct words are gathered. A fifth of the
    documents only calibrates the probability.
    """
    def distinct_words(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(0)):
                letters, word, ends = letter_words(data, offsets)
                starts = np.searchsorted(word, np.arange(len(word) and word[-1] + 2))
                raw = letters.astype(np.uint8).tobytes()
                found = [b" ".join(sorted({raw[starts[i]:starts[i + 1]] for i in range(a, b)
                                           if starts[i + 1] - starts[i] > 2})) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.binary()), batch.column(1).slice(first, len(found))], names=["words", "label"])

    gathered = texts.select("text", F.col(label).cast("int").alias("label")).filter(F.col("label").isNotNull()).mapInArrow(
        distinct_words, "words binary, label int").toArrow()
    labels = gathered.column("label").to_numpy().astype(float)
    # Documents share the words they have in common, which saves most of the driver's memory.
    known_words: dict[bytes, bytes] = {}
    documents = [tuple(known_words.setdefault(w, w) for w in words.as_py().split(b" ") if w)
                 for words in gathered.column("words")]
    del gathered, known_words
    held = np.arange(len(labels)) % 5 == 0
    known = [i for i in range(len(labels)) if not held[i]]
    if not any(labels[i] and documents[i] for i in known) or not any(not labels[i] and documents[i] for i in known):
        return np.r_[np.zeros(BUCKETS), 0.0, logistic_fit(np.zeros(len(labels)), labels)]
    weights = fit_words([documents[i] for i in known], labels[known])
    nothing = float(-abs(weights[-1]))
    margins = np.zeros(len(documents))
    for at in range(0, len(documents), 64):
        part = [b"\n".join(d) for d in documents[at:at + 64]]
        offsets = np.r_[0, np.cumsum([len(p) for p in part])]
        margins[at:at + 64] = text_scores(np.frombuffer(b"".join(part), np.uint8), offsets, weights[:-1], nothing)
    shown = held if 0 < labels[held].sum() < held.sum() else ~held
    slope, offset = logistic_fit(margins[shown], labels[shown])
    return np.r_[weights[:-1], nothing, slope, offset]


def score_toxicity(docs: DataFrame, model: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic, and ``predicted``.

    A text is as toxic as its most toxic word. Null texts and texts without
    letters get the score of nothing suspect. Columns of those two names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]

    def run(batches):
        weights, (nothing, slope, offset) = shared.value[:-3], shared.value[-3:]
        for batch in batches:
            margins = [np.zeros(0)] + [text_scores(data, offsets, weights, float(nothing))
                                       for _, data, offsets in text_blocks(batch.column(batch.num_columns - 1))]
            scores = 1 / (1 + np.exp(-np.clip(slope * np.concatenate(margins) + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=[*kept, "score", "predicted"])

    schema = docs.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return docs.select(*kept, F.col(text).alias("__text")).mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, root: str, held_out: Column | None = None) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels"))
    held_out = fold_of("doc_id", 5) == 0 if held_out is None else held_out
    model = fit_toxicity(labelled_texts(docs, labels.filter(~held_out), "toxic", FIT_ROWS))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
