"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams inside tasks and adds the counts up in Spark, so it
covers every training text. The model is a matrix of log probabilities, one row
per hash bucket and one column per language, small enough to send to every
task, where whole blocks of texts are scored as array lookups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .common import fold_of, segment_reduce, text_blocks

ORDERS = (2, 3, 4)
BUCKETS = 1 << 16
SMOOTHING = 0.5
UNKNOWN = "und"

# Bytes as n-grams see them: small ASCII letters and all parts of longer
# characters as they are, capitals made small, everything else a blank.
LETTERS = np.array([b | 32 if 65 <= b & ~32 <= 90 and b < 128 else b if b > 127 else 32 for b in range(256)], np.uint32)


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, order: int, buckets: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte, ``buckets`` where it would leave its text."""
    letters = LETTERS[data]
    code = np.zeros(len(data), np.uint32)
    for shift in range(order):
        code[:len(data) - shift or None] *= np.uint32(0x01000193)
        code[:max(len(data) - shift, 0)] ^= letters[shift:]
    code ^= np.uint32(order)
    code *= np.uint32(0x9E3779B1)
    bucket = (code >> np.uint32(15)) % np.uint32(buckets)
    for back in range(1, order):
        late = offsets[1:] - back
        bucket[late[late >= offsets[:-1]]] = buckets
    return bucket


def count_ngrams(docs: DataFrame, text: str, language: str, buckets: int = BUCKETS) -> DataFrame:
    """How often each bucket occurs in the texts of each language."""
    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist())
            for first, data, offsets in text_blocks(batch.column(0)):
                own = languages[first:first + len(offsets) - 1]
                found = [ngram_buckets(data, offsets, order, buckets) for order in ORDERS]
                for name in np.unique(own):
                    rows = np.repeat(own == name, np.diff(offsets))
                    total = counts.setdefault(str(name), np.zeros(buckets + 1, np.int64))
                    for bucket in found:
                        total += np.bincount(bucket[rows], minlength=buckets + 1)
        for name, total in counts.items():
            at = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at], pa.int64())],
                names=["language", "bucket", "n"])

    return (docs.select(text, language).filter(F.col(language).isNotNull())
            .mapInArrow(run, "language string, bucket int, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")))


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang",
                  buckets: int = BUCKETS) -> tuple[list[str], np.ndarray]:
    """Languages in order and their log probabilities, one row per bucket and a last row of zeros.

    Rows without language teach nothing. Languages weigh alike, however many
    texts they have. What reaches the driver is one number per language and
    bucket.
    """
    counted = count_ngrams(docs, text, language, buckets).toPandas()
    names = sorted(counted["language"].unique())
    counts = np.full((buckets + 1, len(names)), SMOOTHING)
    counts[counted["bucket"], counted["language"].map({n: i for i, n in enumerate(names)})] += counted["n"]
    logs = np.log(counts / counts[:-1].sum(0))
    logs[-1] = 0
    return names, logs.astype(np.float32)


def score_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the prediction's probability among the learned languages.

    A null text or one without a letter is ``und`` with score 0, as is every
    text when no language was learned. Columns of those two names are replaced.
    """
    names, logs = model
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(logs.T))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches):
        matrix = shared.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            predicted, scores = [], []
            for first, data, offsets in text_blocks(texts):
                sums = np.zeros((len(offsets) - 1, len(names)))
                for order in ORDERS:
                    bucket = ngram_buckets(data, offsets, order, matrix.shape[1] - 1)
                    for i in range(len(names)):
                        sums[:, i] += segment_reduce(np.add, matrix[i][bucket].astype(np.float64), offsets, 0.0)
                ascii_letters = segment_reduce(np.maximum, (LETTERS[data] > 96) & (data < 128), offsets, False)
                for i, row in enumerate(sums):
                    if not names or not (ascii_letters[i] or any(map(str.isalpha, texts[first + i].as_py() or ""))):
                        predicted.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    best = int(row.argmax())
                    predicted.append(names[best])
                    scores.append(float(1 / np.exp(row - row[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(predicted, pa.string()), pa.array(scores, pa.float64())],
                names=[*kept, "lang_pred", "score"])

    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(*kept, F.col(text).alias("__text")).mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str, held_out: Column | None = None) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang")
    held_out = fold_of("doc_id", 4) == 2 if held_out is None else held_out
    model = fit_languages(docs.filter(~held_out))
    return score_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
