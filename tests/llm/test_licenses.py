"""Licence scans against plain word lists. The documents are made up for the tests."""

import random
import re

from stationlab.llm import licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def test_phrases_equal_a_plain_scan_and_notices_are_found(spark):
    draw = random.Random(31)
    filler = ["the", "software", "license", "public", "general", "Über", "x9", "cc", "by", "mit", "gnu", "ÀB", "中文"]

    def some(n):
        return "".join(draw.choice(filler) + draw.choice([" ", ", ", "-", "\n\n", "—"]) for _ in range(n))

    texts, quoted = [None, "", " .\n", "CC-BY", "MIT License" * 3, "cc by cc by"], {}
    for label, notice, _ in licenses.NOTICES * 3:
        quoted[len(texts)] = label
        texts.append(some(30) + " " + notice.upper().replace(" ", draw.choice([" ", "\n", ", "])) + " " + some(30))
    texts += [some(200) for _ in range(40)]
    texts.append(some(400_000) + " Apache (License)")
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs.repartition(5)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(lower(text))
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        row, starts = got[i], sorted(at for at, _ in places)
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert i not in quoted or quoted[i] in row.labels.split(",")


def test_notice_with_another_key_phrase_is_another_licence(spark):
    notice = dict((label, text) for label, text, _ in licenses.NOTICES)["mpl-2.0"]
    docs = spark.createDataFrame([(1, notice), (2, notice.replace("mozilla", "eclipse")), (3, notice.replace("form", "file"))],
                                 "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == {1: "mpl-2.0", 2: "", 3: "mpl-2.0"}


def test_no_documents(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
