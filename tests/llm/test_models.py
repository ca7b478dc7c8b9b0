"""The trained models against plain Python over small texts."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab.llm import language, linear, mixing, quality, toxicity


def subsequences(word):
    """Three to five letters within a span of five, with the weight; each letter left out halves it."""
    letters = [("first", word[0]), *word[1:]]
    return [(tuple(letters[i] for i in at), 0.5 ** (at[-1] - at[0] + 1 - len(at))) for size in (3, 4, 5)
            for at in combinations(range(len(word)), size) if at[-1] - at[0] < 5]


def test_string_kernel_equals_enumerated_subsequences():
    words = ["garblehead", "garxblehead", "gar", "headlong", "blehgar", "banana"]
    rows = toxicity.kernel_rows([w.encode() for w in words])
    for a, (at, values) in zip(words, rows):
        for b, (other_at, other_values) in zip(words, rows):
            x, y = np.zeros(toxicity.BUCKETS), np.zeros(toxicity.BUCKETS)
            np.add.at(x, at, values)
            np.add.at(y, other_at, other_values)
            p, q = subsequences(a), subsequences(b)
            shared = sum(n * m for u, n in p for v, m in q if u == v)
            assert x @ y == pytest.approx(shared / math.sqrt(sum(n * n for _, n in p) * sum(m * m for _, m in q)), abs=1e-9)


def test_language_scores_equal_counted_ngrams(spark):
    texts = {"aa": ["the cat sat", "a Cat, the end"], "bb": ["die katze", "das ende über"]}
    docs = spark.createDataFrame([(t, name) for name, own in texts.items() for t in own], "text string, lang string")
    model = language.fit_languages(docs)

    def ngrams(text):
        letters = "".join(c.lower() if c.isalpha() else " " for c in text).encode()
        return [letters[i:i + n] for n in language.ORDERS for i in range(len(letters) - n + 1)]

    counts = {name: Counter(g for t in own for g in ngrams(t)) for name, own in texts.items()}
    asked = ["cat", "das kat", "end über", "zzz"]
    got = {r.text: r for r in language.score_languages(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()}
    for text in asked:
        logs = {name: sum(math.log((own[g] + 0.5) / (own.total() + 0.5 * language.BUCKETS)) for g in ngrams(text))
                for name, own in counts.items()}
        best = max(sorted(logs), key=logs.get)
        assert got[text].lang_pred == best
        assert got[text].score == pytest.approx(1 / sum(math.exp(v - logs[best]) for v in logs.values()), abs=1e-4)


def test_quality_features_carry_their_log_count_ratio(spark):
    rows = [("one two three", 1), ("two three four", 1), ("|| one ||", 0), ("", 0), ("## ## four", 0)]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, quality int"))
    ratio = model[quality.BUCKETS:2 * quality.BUCKETS]
    sets = [(set(quality.text_features(np.frombuffer(t.encode(), np.uint8)).tolist()), y) for t, y in rows]
    for bucket in set().union(*(s for s, _ in sets)):
        good, bad = (sum(bucket in s for s, y in sets if y == label) for label in (1, 0))
        assert ratio[bucket] == pytest.approx(math.log((1 + good) / (2 + 2)) - math.log((1 + bad) / (2 + 3)))


def test_hinge_fit_has_the_least_loss():
    draw = np.random.default_rng(3)
    x, y = draw.normal(size=(60, 4)), draw.integers(0, 2, 60)
    x[:, 0] += y
    fitted = linear.fit_hinge([(np.arange(4), row) for row in x], y, 4, cost=0.5, epochs=3000)
    share = np.where(y > 0, y.mean(), 1 - y.mean())

    def loss(w):
        return w @ w / 2 + (0.25 / share * np.maximum(0, 1 - np.where(y > 0, 1, -1) * (x @ w))).sum()

    others = fitted + draw.normal(size=(3000, 4)) * 10.0 ** -draw.uniform(0, 3, (3000, 1))
    assert loss(fitted) <= min(map(loss, others)) + 1e-3


def test_raking_says_when_targets_stay_out_of_reach(spark, monkeypatch, caplog):
    monkeypatch.setattr(mixing, "MAX_PASSES", 1)
    docs = spark.range(60).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int") * 9 + 9).alias("text"),
        F.when(F.col("id") % 3 == 0, "de").otherwise("en").alias("lang"), F.concat(F.lit("s"), F.col("id") % 5 % 3).alias("source"))
    assert mixing.calibrated(docs).count() == 60
    assert "Raking ended after 1 passes" in caplog.text
