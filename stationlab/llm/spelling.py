"""Group the spelling variants of a corpus's words.

Words that differ by one letter share either their first or their last half, so
words are dealt into blocks of adjacent lengths that share a half. In each block
one product of the letter-count matrix with itself gives the squared distances
of all its words: one edit changes at most two counts by one, so only pairs at a
distance of at most two are compared letter by letter. A word's form is its most
frequent such neighbour, if that is at least twice as frequent as the word.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# What becomes of each Latin-1 character: A to Z are lower-cased, all but letters turn into blanks.
LETTERS = bytes(c + 32 if c in range(65, 91) else c if c in range(97, 123) or c >= 192 else 32 for c in range(256))

# Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 200_000
# Larger blocks are cut into parts that meet in pairs, each pair in a row of its own.
BLOCK_WORDS = 2000


def latin_words(text: str | None) -> list[str]:
    """The runs of letters A to Z and À to ÿ in a text, with A to Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).decode("latin-1").split()


def word_counts(texts: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of the corpus's words that are long and frequent enough.

    ``texts`` has a column ``text``. Lengths count characters. A null text has no
    words.
    """
    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(latin_words(text.as_py()))
                if len(seen) > HELD_WORDS:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    def table(seen):
        kept = {word: n for word, n in seen.items() if len(word) >= min_length}
        return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())],
                                          names=["word", "n"])

    return (texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= min_count))


def one_edit_pairs(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(i, j)`` of the words one edit apart, the first of ``length`` letters and the second no shorter.

    ``words`` have ``length`` letters or one more. A pair of equal length comes once.
    """
    letters = np.array(words).view(np.uint32).reshape(len(words), -1)
    longer = np.array([len(word) > length for word in words])
    counts = np.zeros((len(words), 32), np.float32)
    rows, places = np.nonzero(letters)
    np.add.at(counts, (rows, letters[rows, places] & 31), 1)
    norms = (counts ** 2).sum(1)
    close = norms[~longer, None] + norms - 2 * counts[~longer] @ counts.T <= 2
    first, second = np.nonzero(close)
    first = np.flatnonzero(~longer)[first]
    ordered = longer[second] | (first < second)
    first, second = first[ordered], second[ordered]
    short, other = letters[first, :length], letters[second]
    same = short == other[:, :length]
    # After the first difference, the longer word's letters come one place later.
    lead = np.where(same.all(1), length, same.argmin(1))
    shifted = np.arange(length) < lead[:, None]
    if letters.shape[1] > length:
        shifted |= short == other[:, 1:length + 1]
    near = np.where(longer[second], shifted.all(1), (~same).sum(1) == 1)
    return first[near], second[near]


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For each of the distinct ``word``s with neighbours: ``n_near``, how many, and ``best``, the most frequent.

    ``best`` holds ``rank``, the neighbour's negated count, and ``near``, the
    neighbour; ties go to the first in code-point order.
    """
    size, half = F.char_length("word"), F.floor(F.col("length") / 2)
    block = ["length", "ends", "half"]
    dealt = (words.select("word", "n", F.explode(F.array(size - 1, size)).alias("length"))
             .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("ends"))
             .withColumn("half", F.when(F.col("ends"), F.substr("word", size - F.col("length") + half + 1))
                         .otherwise(F.substr("word", F.lit(1), half))))
    crowded = materialize(dealt.groupBy(*block).count().filter(F.col("count") > block_words)
                          .select(*block, F.ceil(F.col("count") / block_words).alias("parts")), "crowded-blocks")
    parts = F.coalesce("parts", F.lit(1))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: F.struct(
        F.least("part", other).alias("one"), F.greatest("part", other).alias("other")))
    groups = (dealt.join(crowded, block, "left").withColumn("part", F.pmod(F.xxhash64("word"), parts))
              .select("word", "n", "part", *block, F.explode(meetings).alias("meeting"))
              .groupBy(*block, "meeting").agg(F.collect_list(F.struct("word", "n", "part")).alias("words"),
                                              F.min(size).alias("shortest"))
              .filter((F.size("words") > 1) & (F.col("shortest") == F.col("length")))
              .select("length", "ends", (F.col("meeting.one") != F.col("meeting.other")).alias("parted"), "words"))

    def compare(batches):
        for batch in batches:
            found = {}
            for row in batch.to_pylist():
                length, members = row["length"], row["words"]
                words, half = [m["word"] for m in members], length // 2
                for i, j in zip(*map(np.ndarray.tolist, one_edit_pairs(words, length))):
                    # Pairs inside a part meet where it meets itself; pairs that share both halves, by the first.
                    if row["parted"] and members[i]["part"] == members[j]["part"] or (
                            row["ends"] and words[i][:half] == words[j][:half]):
                        continue
                    for a, b in ((i, j), (j, i)):
                        n, best = found.get(words[a], (0, (1, "")))
                        found[words[a]] = n + 1, min(best, (-members[b]["n"], words[b]))
            yield pa.RecordBatch.from_pylist(
                [{"word": word, "n_near": n, "rank": best[0], "near": best[1]} for word, (n, best) in found.items()],
                pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("rank", pa.int64()), ("near", pa.string())]))

    return (groups.mapInArrow(compare, "word string, n_near long, rank long, near string").groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "near")).alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from ``word`` by following ``form``s.

    Each step doubles the way that every word has gone. Forms must not lead in a circle.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = materialize(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not reached.agg(F.max("moved")).first()[0]:
            return reached.drop("moved")


def spelling_variants(texts: DataFrame, min_length: int = 5, min_count: int = 3, factor: int = 2) -> DataFrame:
    """Every word of a corpus with the form that it is a variant of.

    ``form`` is the most frequent word one inserted, deleted or replaced letter
    away, if it is at least ``factor`` times as frequent; ``form_n`` is its count.
    ``root`` follows forms to the last one. ``n`` is the word's own count and
    ``n_near`` the number of words one letter away. A word without a form has a
    null there and itself as root.

    Null and empty texts have no words, repeated texts count again, and a corpus
    without words gives no rows. Other columns are ignored.
    """
    words = materialize(word_counts(texts, min_length, min_count), "word-counts")
    frequent = -F.col("best.rank") >= F.col("n") * factor
    found = materialize(words.join(near_words(words), "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = last_forms(found.filter(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
