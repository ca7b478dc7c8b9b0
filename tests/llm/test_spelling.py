"""Spelling variants against a comparison of all pairs of words. The words are made up for the tests."""

import random

import pytest

from stationlab.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    """``word: (form, root, n, n_near, form_n)`` by comparing every word with every other one."""
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(near[a], key=lambda b: (-counts[b], b), default=None) for a in counts}
    form = {a: b if b and counts[b] >= 2 * counts[a] else None for a, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {a: (form[a], root(a), counts[a], len(near[a]), counts.get(form[a])) for a in counts}


@pytest.mark.parametrize("block_words", [3, 1000])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (block_words,))  # small blocks are cut into parts
    draw = random.Random(21)
    counts = {}
    while len(counts) < 500:
        word = "".join(draw.choices("abcé", k=draw.randrange(5, 8)))
        counts[word] = draw.choice([3, 3, 4, 6, 8, 16, 50])
    counts |= {"straße" * 900: 4, "straße" * 900 + "n": 9}
    words = [word for word, n in counts.items() for _ in range(n)] + ["abcd"] * 9 + ["zzzzz"] * 2
    draw.shuffle(words)
    texts = [draw.choice([" ", "7", "\n—", "中 "]).join(words[i::40]) for i in range(40)]
    texts[0] = texts[0].replace("a", "A").replace("b", "B")
    frame = spark.createDataFrame([(t, "mine") for t in [*texts, None, "", " 12 "]], "text string, word string").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in spelling.spelling_variants(frame).collect()}
    assert got == expected(counts)


def test_capitals_beyond_z_stay_apart(spark):
    texts = spark.createDataFrame([("ÉCOLE école Été×x",)] * 3, "text string")
    assert {r.word: r.n_near for r in spelling.spelling_variants(texts).collect()} == {"École": 1, "école": 1, "Été×x": 0}


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(empty).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
