"""Find licence notices in documents by a positional index of their rarest words.

Document frequencies over the whole corpus tell which words of each notice are
rarest. Those words form the index, with their places in the notices. A document
looks up the indexed words that it holds: places in the text less places in the
notice agree where a notice stands. There its words are compared one by one, and
its key phrases must be complete.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

# Phrases that name a licence wherever they stand, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Standard notices: label, wording, and the phrases without which it is another licence.
NOTICES = [
    ("agpl", "under the terms of the gnu affero general public license", ["affero general public license"]),
    ("apache-2.0", "apache license version 2 0", ["apache license version 2"]),
    ("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is "
     "distributed on an as is basis", ["as is basis", "agreed to in writing"]),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the "
     "following disclaimer", ["redistributions of source code", "this list of conditions"]),
    ("cc-by-4.0", "creative commons attribution 4 0 international", ["attribution 4 0"]),
    ("cc-by-nc", "creative commons attribution noncommercial", ["attribution noncommercial"]),
    ("cc-by-nc", "cc by nc", ["cc by nc"]),
    ("cc-by-sa", "creative commons attribution sharealike", ["attribution sharealike"]),
    ("cc-by-sa", "cc by sa", ["cc by sa"]),
    ("cc0", "to the extent possible under law the person who associated cc0 with this work has waived all copyright and "
     "related or neighboring rights", ["waived all copyright"]),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license as published by the free software foundation", ["gnu general public license"]),
    ("gpl-2.0", "gnu general public license version 2", ["public license version 2"]),
    ("gpl-3.0", "gnu general public license version 3", ["public license version 3"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted", ["with or without fee"]),
    ("lgpl", "under the terms of the gnu lesser general public license", ["lesser general public license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction",
     ["free of charge", "deal in the software without restriction"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["unencumbered software"]),
]

INDEXED_WORDS = 4
# Share of a notice's words, weighted by rarity, that must stand in their places.
LEAST_MATCH = 0.8
PIECE_BYTES = 1 << 20

# What becomes of each byte of a text: A to Z are lower-cased, all but letters, digits and non-ASCII turn into blanks.
WORD_BYTES = bytes(c + 32 if c in range(65, 91) else c if c in range(48, 58) or c in range(97, 123) or c >= 128 else 32
                   for c in range(256))


def spaced(text: str | None) -> bytes:
    """The words of a text with one blank before, between and after them."""
    data = np.frombuffer(b" " + (text or "").encode().translate(WORD_BYTES) + b" ", np.uint8)
    inside = data != 32
    return data[np.r_[True, inside[1:] | inside[:-1]]].tobytes()


def distinct_words(words: bytes, among: set[bytes]) -> set[bytes]:
    """Those of ``among`` that a spaced text holds. Long texts are split piece by piece."""
    found, start = set(), 0
    while start < len(words):
        end = words.find(b" ", start + PIECE_BYTES) + 1 or len(words)
        found |= among.intersection(words[start:end].split())
        start = end
    return found


def places(words: bytes, phrase: bytes) -> list[int]:
    """Byte offsets at which ``phrase`` stands as whole words."""
    found, at = [], words.find(b" " + phrase + b" ")
    while at >= 0:
        found.append(at)
        at = words.find(b" " + phrase + b" ", at + 1)
    return found


def word_rarity(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, float]:
    """Inverse document frequency of the words of ``vocabulary`` that occur in ``docs``."""
    def count(batches):
        seen = Counter()
        for batch in batches:
            seen[b""] += len(batch)
            for text in batch.column(0):
                seen.update(distinct_words(spaced(text.as_py()), vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), pa.array(seen.values(), pa.int64())],
                                         names=["word", "n"])

    # No more rows than the notices have words.
    found = {bytes(word): n for word, n in docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word")
             .agg(F.sum("n")).collect()}
    total = found.pop(b"", 0)
    return {word: math.log((total + 1) / n) for word, n in found.items()}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each document names or quotes.

    ``n_base`` counts the places where one of the fixed phrases stands;
    ``first_word`` and ``last_word`` are the first and last of them, counted in
    words from 0 and null without any, and ``base_labels`` their labels.
    ``labels`` adds those of the notices found. Labels are distinct, sorted and
    joined by commas. ``score`` is 1 with a fixed phrase, else the best notice's
    weighted share of words in place, 0 without one. ``n_words`` counts all words.

    A null text counts as empty, repeated rows are scanned each, and an empty table
    gives no rows. Other columns than ``doc_id`` and ``text`` are ignored.
    """
    notices = [(label, text.encode().split(), [phrase.encode() for phrase in phrases]) for label, text, phrases in NOTICES]
    rarity = word_rarity(docs, {word for _, words, _ in notices for word in words})
    postings, looked_up = defaultdict(list), []
    for number, (_, words, _) in enumerate(notices):
        rarest = sorted(set(words) & rarity.keys(), key=lambda word: (-rarity[word], word))[:INDEXED_WORDS]
        looked_up.append(len(rarest))
        for place, word in enumerate(words):
            if word in rarest:
                postings[word].append((number, place))
    indexed = set(postings)
    weights = [[rarity.get(word, max(rarity.values(), default=1.0)) for word in words] for _, words, _ in notices]

    def notices_in(words, blanks):
        """Labels of the notices in a spaced text, each with its share of words in place."""
        agreeing = defaultdict(set)
        for word in distinct_words(words, indexed):
            for at in np.searchsorted(blanks, places(words, word)).tolist():
                for number, place in postings[word]:
                    agreeing[number, at - place].add(word)
        for (number, start), found in agreeing.items():
            label, notice, phrases = notices[number]
            if 2 * len(found) < looked_up[number] or start < 0 or start + len(notice) >= len(blanks):
                continue
            window = words[blanks[start]:blanks[start + len(notice)] + 1]
            match = sum(w for w, a, b in zip(weights[number], notice, window.split()) if a == b) / sum(weights[number])
            if match >= LEAST_MATCH and all(b" " + phrase + b" " in window for phrase in phrases):
                yield label, match

    def scan(text):
        words = spaced(text)
        blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
        base = {label: places(words, phrase.encode()) for phrase, label in PHRASES.items()}
        starts = np.searchsorted(blanks, sorted(at for found in base.values() for at in found)).tolist()
        named = {label for label, found in base.items() if found}
        quoted = dict(sorted(notices_in(words, blanks), key=lambda pair: pair[1]))
        return {"n_words": len(blanks) - 1, "n_base": len(starts), "first_word": starts[0] if starts else None,
                "last_word": starts[-1] if starts else None, "base_labels": ",".join(sorted(named)),
                "labels": ",".join(sorted(named | quoted.keys())),
                "score": 1.0 if named else max(quoted.values(), default=0.0)}

    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")),
                        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"doc_id": doc_id.as_py(), **scan(text.as_py())}
                                              for doc_id, text in zip(batch.column(0), batch.column(1))], schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
             "score double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences named or quoted in every document."""
    return scan_licenses(spark.read.parquet(table_path(root, "documents")))
