"""Corpus operators against brute force, round trips and edge rows. All texts are made up for the tests."""

import itertools
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab.llm import (host_rules, html_text, language, line_chunks, mixing, near_duplicates, packing, quality,
                            toxicity, vector_search)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t", "en", "a", 3), (4, "word", "en", None, 4),
       (5, "ein Wort", "de", "b", 8), (5, "ein Wort", "de", "b", 8), (None, "no id at all", "en", "a", 12)]


def words(draw, n, vocabulary=400):
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


# packing

def test_packing_round_trip(spark, odd):
    from tokenizers import Tokenizer

    draw = random.Random(1)
    texts = ["  two  blanks\n\n next line \x1c. <|endoftext|> it's 12,5 über 你好 \U0001f600 ",
             "<|endoftext|>", "one<|endoftext|>'s  <|endoftext|>  two \n<|endoftext|><|endoftext|>\n\n <|endoftext| >",
             *(" ".join(words(draw, n)) for n in (1, 5, 40, 300, 301, 900, 5000))]
    docs = spark.createDataFrame(list(enumerate(texts, 10)), "doc_id long, text string").repartition(2).union(
        odd.filter("doc_id < 5").select("doc_id", "text"))
    rows = packing.pack_documents(docs, packing.default_ranks()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in docs.collect():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces)][:-1]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for _, window in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        window = list(window)
        total = sum(r.length for r in window)
        assert [r.offset for r in window] == [0, *itertools.accumulate(r.length for r in window)][:-1]
        assert total <= 1024 and total & (total - 1) == 0


def test_packing_of_nothing_and_repeats(empty, odd):
    assert packing.pack_documents(empty, packing.default_ranks()).count() == 0
    assert packing.pack_documents(odd.filter("doc_id = 5"), packing.default_ranks()).filter("start = 0").count() == 2


def test_long_white_space_is_encoded_as_by_the_tokenizer():
    from tokenizers import Tokenizer

    words = packing.WordIds(packing.read_ranks(packing.default_ranks()))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 2_000_000, "a" + " " * 2_000_000 + "b", *(f"x{blanks * 900}{end}" for blanks in (" \n", "\n\t ", "\u3000\xa0")
                                                            for end in ("", "word", "'s", "<|endoftext|> y", "\x1c"))]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_closest_fill_is_optimal():
    draw = random.Random(4)
    for _ in range(200):
        pieces, room = [draw.randrange(1, 30) for _ in range(draw.randrange(9))], draw.randrange(1, 60)
        counts = [pieces.count(n) for n in range(60)]
        taken = packing.closest_fill(counts, room)
        best = max(s for k in range(len(pieces) + 1) for c in itertools.combinations(pieces, k) if (s := sum(c)) <= room)
        assert sum(n * c for n, c in taken.items()) == best
        assert all(c <= counts[n] for n, c in taken.items())


# exact vector search

def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.1 * draw.normal(size=8)).tolist()) for i in range(900)]
    rows += [(i, rows[0][1]) for i in range(900, 1300)]  # ties
    rows += [(2000, None), (2001, [0.1, None] * 4), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (2004, [2.0])]
    table = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1024)
    got = vector_search.exact_top_k(table, table.filter("vec_id % 100 = 0"), 10).collect()
    known = {r.vec_id: np.r_[r.vector, [0] * (8 - len(r.vector))] for r in table.collect()}
    assert len(known) == 1301
    want = [(q, rank, v, s) for q in known if q % 100 == 0 for rank, (s, v) in enumerate(sorted(
        ((int(known[q] @ x), v) for v, x in known.items() if v != q), key=lambda t: (-t[0], t[1]))[:10], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_top_k_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, vector_search.exact_top_k(table, table, 10).collect())) == [(0, 1, 1, 11), (1, 1, 0, 11)]
    assert vector_search.exact_top_k(table.limit(0), table.limit(0), 10).count() == 0


# rules for documents and hosts

def repeated(tokens):
    windows = [tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)]
    return len({j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)})


def test_measures_and_base_rules(spark, odd, empty):
    draw = random.Random(5)
    texts = [" ".join(words(draw, n, 3)) for n in (4, 5, 6, 30, 80)] + ["a b c d e f\n" * 3 + " \nx#<|>\n\t", "  ü"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts, 100)], DOCS).unionByName(odd)
    got = {r.doc_id: r for r in host_rules.judge_documents(docs).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        tokens = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        tokens = [t for t in tokens if t]
        lines = [line for line in (text or "").split("\n") if line.strip(" \t")]
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(tokens), sum(map(len, tokens)), repeated(tokens), len(lines) - len(set(lines)))
        assert row.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert row.base_failed == (len(tokens) < 10 or 100 * row.n_repeat_words > 20 * len(tokens))
    assert host_rules.judge_documents(empty).count() == 0


def test_bad_host_takes_its_good_documents_along(spark):
    good, bad = " ".join(f"word{i}" for i in range(40)), "too short"
    rows = [(f"host{h}", good if i else bad) for h in range(20) for i in range(20)]
    rows += [("spam", bad)] * 99 + [("spam", good), ("new", bad), ("new", good), (None, good)]
    docs = spark.createDataFrame([(i, t, None, h, None) for i, (h, t) in enumerate(rows)], DOCS)
    got = host_rules.judge_documents(docs).collect()
    kept = {(r.source, r.n_words): r.kept for r in got}
    assert not kept["spam", 40] and kept["host3", 40] and kept[None, 40] and not kept["new", 2]
    assert kept["new", 40]  # two documents are too few to condemn a host


# main text of pages

ARTICLE = "<p>First   paragraph &amp; <b>more</b>.</p><p>Second one, rather long so that it counts as text.</p><p>End.</p>"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav><a href='/'>Home</a></nav><footer>&copy; us</footer>", ""), ("plain &lt;text&gt;", "plain <text>"),
    (f"<header>Site</header><nav><ul><li><a>x</a></ul></nav><article><h1>Title</h1>{ARTICLE}</article><footer>f</footer>",
     "Title First paragraph & more. Second one, rather long so that it counts as text. End."),
    (f"<script>var t='</p>';</script><div class='sidebar'>side</div><div id=main>{ARTICLE}</div>"
     "<div class='comments'><p>I disagree with all of this, it is a long comment.</p></div><form>Name <input></form>",
     "First paragraph & more. Second one, rather long so that it counts as text. End."),
    ("<article><p>One.</p><div class=\"ad\">Buy</div><p>Two.</p></article>", "One. Two."),
    (f"<div class='layout has-sidebar'><div><h1><a href='/t'>Title</a></h1>{ARTICLE}</div><div class='sidebar'>side</div></div>",
     "Title First paragraph & more. Second one, rather long so that it counts as text. End."),
    ("<div class='widget'><article><h1><a>Title</a></h1><p>Text.</p><div class=ad>Buy</div><p><a>Source</a></p></article></div>",
     "Title Text. Source"),
    (f"<form id=page><nav>Home</nav><div>{ARTICLE}</div></form>",
     "First paragraph & more. Second one, rather long so that it counts as text. End."),
    (f"<ul><li><a>Menu</a></li></ul><div>{ARTICLE}{'<p><a>Picture</a></p>' * 4}<p>Last.</p></div><div><p><a>Next</a></p></div>",
     "First paragraph & more. Second one, rather long so that it counts as text. End." + " Picture" * 4 + " Last."),
    ("<article><p>Text.</p></article><article class='comment'><p>I disagree with all of it, at length.</p></article>", "Text."),
    ("<main><p>Text.</p><div class='reader-comments'><p>I disagree.</p></div></main>", "Text."),
    ("<main><h1>Title</h1><article><p>The story itself.</p><article><p>A box.</p></article></article>"
     "<article><p>Other story</p></article></main>", "Title The story itself. A box."),
    ("<article><p class=\"a\"\">One.</p><p title=it's>Two.</p><p title='a>b'>Three.</p></article>", "One. Two. Three."),
    (f"<h1>Head</h1><p>By me</p>{'<p><a>Picture</a></p>' * 5}<div><p>{'Long text. ' * 50}</p></div>",
     "Head By me" + " Picture" * 5 + " Long text." * 50),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("tag", ["<a>", "<div>", "<p>", "<a ", "<div class='x", "<b></i>", "<article>", "<!"])
def test_time_grows_with_unclosed_tags_not_their_square(tag):
    start = time.process_time()
    html_text.main_text(f"{tag}text " * 20_000)
    assert time.process_time() - start < 5


def test_extraction_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>", "old"), (1, "u", None, "old")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, html_text.extract_text(pages).collect())) == [(1, "u", ""), (1, "u", "a")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


# classifiers

def held_out_accuracy(got, labels):
    own = [(r.predicted, labels[r.doc_id]) for r in got if r.held_out and r.doc_id in labels]
    assert len(own) > 50
    return np.mean([p == y for p, y in own])


def test_toxicity_on_held_out_documents_and_disguised_insults(spark):
    draw = random.Random(8)
    insults = ["stinkbug", "garblehead", "wormtongue"]  # invented, to stand for real ones
    rows, labels = [], {}
    for i in range(1500):
        text = words(draw, 40)
        text = ["".join(chr(97 + (int(w[1:]) * k) % 26) for k in (3, 5, 7, 11, 13, 17)) for w in text]
        labels[i] = int(i % 4 == 0)
        if labels[i]:
            text[draw.randrange(40)] = draw.choice(insults)
        rows.append((i, " ".join(text), labels[i]))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(texts.filter("doc_id < 1200"))
    scored = toxicity.score_toxicity(texts.withColumn("held_out", F.col("doc_id") >= 1200), model)
    assert held_out_accuracy(scored.collect(), labels) > 0.97
    tricks = ["you stink.bug", "s t i n k b u g", "such a GARBLEHEAD!!", "garbxlehead", "worm-tongue", None, "", "12 34", "hello"]
    got = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tricks)), "doc_id long, text string"), model)
    assert [r.predicted for r in got.orderBy("doc_id").collect()] == [1] * 5 + [0] * 4


def test_quality_on_held_out_documents(spark):
    draw = random.Random(9)
    rows, labels = [], {}
    for i in range(900):
        text, labels[i] = words(draw, 60), int(i % 3 > 0)
        rows.append((i, " ".join(text) if labels[i] else " | ".join(text), labels[i]))
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(texts.filter("doc_id < 700"))
    got = quality.score_quality(texts.withColumn("held_out", F.col("doc_id") >= 700), model)
    assert held_out_accuracy(got.collect(), labels) > 0.97


@pytest.mark.parametrize("fit, score", [(toxicity.fit_toxicity, toxicity.score_toxicity),
                                        (quality.fit_quality, quality.score_quality)])
def test_classifiers_without_labels(spark, odd, empty, fit, score):
    texts = odd.select("doc_id", "text", F.lit(None).cast("int").alias("toxic"), F.lit(None).cast("int").alias("quality"))
    model = fit(texts)
    got = score(odd.withColumn("score", F.lit("old")), model).collect()
    assert len(got) == len(ODD) and all(0 <= r.score < 0.5 and r.predicted == 0 for r in got)
    assert score(empty, model).count() == 0


def test_languages(spark, odd, empty):
    draw = random.Random(10)
    letters = {"xx": "abcdeh", "yy": "stuvwe", "zz": "äöünmr"}
    rows = [(i, " ".join("".join(draw.choices(letters[name], k=5)) for _ in range(20)), name, None, None)
            for i, name in enumerate(itertools.islice(itertools.cycle(letters), 300))]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit_languages(docs.filter("doc_id < 200").unionByName(docs.limit(1).withColumn("lang", F.lit(None))))
    got = language.score_languages(docs, model).filter("doc_id >= 200").collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
               for r in language.score_languages(odd, model).collect())
    nothing = language.fit_languages(empty)
    assert {r.lang_pred for r in language.score_languages(odd, nothing).collect()} == {"und"}


# repeated passages of lines

def test_repeated_lines_go_but_for_their_first_place(spark, odd, empty):
    draw = random.Random(11)
    passage = [" ".join(words(draw, 6, 10**6)) for _ in range(30)]
    long_line = " ".join(words(draw, 60, 10**6))
    own = {i: [" ".join(words(draw, 6, 10**6)) for _ in range(10)] for i in range(20, 26)}
    rows = [(i, "\n".join([*lines[:5], *(passage if i < 24 else [long_line]), *lines[5:]]), None, None, None)
            for i, lines in own.items()]
    docs = spark.createDataFrame(rows, DOCS).unionByName(odd).withColumn("gone", F.lit("mine"))
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(docs).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    for doc_id, row in got.items():
        assert row.gone == "mine"
        left = (row.text or "").split("\n")
        if doc_id in (21, 22, 23):
            assert row.removed_lines >= 20 and set(own[doc_id]) <= set(left)
            assert len(before[doc_id].split("\n")) == len(left) + row.removed_lines
        elif doc_id == 25:
            assert row.removed_lines == 1 and left == own[25]
        else:
            assert row.text == before[doc_id] and row.removed_lines == 0
    twice = spark.createDataFrame([(1, "\n".join([long_line, "x", long_line]), None, None, None)], DOCS)
    assert line_chunks.remove_repeated_chunks(twice).first().text == long_line + "\nx"
    assert line_chunks.remove_repeated_chunks(empty).count() == 0


def test_every_repeated_run_of_short_lines_goes(spark):
    draw = random.Random(14)

    def lines(n):
        return [" ".join(words(draw, 6, 10**6)) for _ in range(n)]

    rows, want = [], {}
    for i in range(0, 80, 2):
        shared, own = lines(2 + i % 8), lines(8)
        shared.insert(1, "")  # paragraphs may be set apart
        rows += [(i, "\n".join(own[:2] + shared + own[2:4])), (i + 1, "\n".join(own[4:6] + shared + own[6:]))]
        want |= {i: (rows[-2][1], 0), i + 1: ("\n".join(own[4:]), len(shared))}
    one, three = lines(2)
    rows += [(100, f"{one}\n\nx"), (101, f"{one}\n\ny"), (102, "\n".join([three] * 3))]
    want |= {i: (text, 0) for i, text in rows[-3:]}  # a single short line is no passage
    rows.append((103, "\n" + rows[0][1] + "\n"))
    want[103] = ("", len(rows[0][1].split("\n")))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.text, r.removed_lines) for r in line_chunks.remove_repeated_chunks(docs).collect()} == want


def test_long_passages_go_as_chunks_and_odd_repeats_keep_their_own_lines(spark):
    draw = random.Random(18)
    shared = [" ".join(words(draw, 6, 10**6)) for _ in range(60)]
    chunks = [[p for p in r.passages if p.whole] for r in spark.createDataFrame(
        [("\n".join(shared),), ("x\ny\n" + "\n".join(shared) + "\nz",)], "text string").select(
        line_chunks.line_passages(F.col("text")).alias("passages")).collect()]
    same = {p.code for p in chunks[0]} & {p.code for p in chunks[1]}
    assert sum(p.end - p.start + 1 for p in chunks[0] if p.code in same) > 25  # cuts do not depend on the place
    a, b, c, d = (" ".join(words(draw, 6, 10**6)) for _ in range(4))
    docs = spark.createDataFrame([(1, f"{a}\n{b}\n{c}"), (2, f"{a}\n \n{b}\n{d}"), (3, f"{c}\n{d}\n{a}\n{b}"), (3, f"{d}\n{c}"),
                                  (3, f"{d}\n{c}")], "doc_id long, text string")
    got = sorted(map(tuple, line_chunks.remove_repeated_chunks(docs).collect()))
    assert got == sorted([(1, f"{a}\n{b}\n{c}", 0), (2, d, 3), (3, f"{c}\n{d}", 2), (3, f"{d}\n{c}", 0), (3, f"{d}\n{c}", 0)])


# near duplicates

def test_near_duplicates_equal_brute_force(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 16)  # small blocks, so that the cluster spans several
    draw = random.Random(12)
    base = words(draw, 200, 10**6)
    texts = [" ".join(words(draw, 60, 10**6)) for _ in range(60)]
    for _ in range(70):
        changed = list(base)
        for _ in range(draw.randrange(6)):
            changed[draw.randrange(200)] = f"x{draw.random()}"
        texts.append(" ".join(changed))
    texts += [texts[0]] * 5 + ["a b", "a b", "a b c", ""]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts, 100)], DOCS)
    sets = {i: frozenset(zip(*(t.split()[k:] for k in range(5)))) or frozenset([t] if t else []) for i, t in enumerate(texts, 100)}
    linked = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs.unionByName(odd)).collect()}
    for i in sets:
        assert got[i].n_links == len(linked[i])
        reached, new = {i}, [i]
        while new:
            new = [j for k in new for j in linked[k] if j not in reached]
            reached.update(new)
        assert got[i].class_id == min(reached)
    assert None not in got and got[1].class_id == 1 and got[2].n_links == 0
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_among_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 8)  # the template's texts stay in large groups
    draw = random.Random(15)
    template, rows = words(draw, 160, 10**6), []
    for i in range(0, 400, 2):
        own = template + words(draw, 50, 10**6)
        rows += [(i, " ".join(own)), (i + 1, " ".join(own + words(draw, 40, 10**6)))]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (i - i % 2, 1) for i in range(400)}


def test_repeated_rows_count_once_each(spark):
    draw = random.Random(20)
    text = " ".join(words(draw, 100, 10**6))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text + " end"), (3, "other")], "doc_id long, text string")
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 0)]


def test_runs_make_up_for_every_split():
    draw, splits = np.random.default_rng(16), near_duplicates.MAX_DEPTH
    agreeing = draw.binomial(near_duplicates.POSITIONS, near_duplicates.SIMILARITY, 50_000)
    met = np.zeros(len(agreeing), bool)
    for _ in range(near_duplicates.runs_needed()):
        groups = np.ones(len(agreeing), int)
        for _ in range(splits):
            groups = draw.binomial(groups * agreeing, 1 / (near_duplicates.SIMILARITY * near_duplicates.POSITIONS))
        met |= groups > 0
    assert met.mean() > near_duplicates.RECALL - 0.0005


# mixing

def test_mixture_meets_its_targets(spark, odd, empty):
    draw = random.Random(13)
    rows = [(i, "x" * draw.randrange(20, 400) + draw.choice(["", " license", " me@example.org"]),
             draw.choice(["en", "en", "en", "de", "fr"]), draw.choice(["big"] * 6 + ["a", "b", "c"]), None) for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("factor", F.lit(1))
    got = mixing.calibrated(docs, language_targets={"en": 0.4, "de": 0.3, "fr": 0.3}).toPandas()
    assert len(got) == 4000 and got.probability.between(0, 1).all() and got.probability.max() == pytest.approx(1)
    weight = got.n_tokens * got.probability / (got.n_tokens * got.probability).sum()
    assert weight.groupby(got.lang).sum().to_dict() == pytest.approx({"en": 0.4, "de": 0.3, "fr": 0.3}, abs=1e-3)
    shares = got.groupby("topic").n_tokens.sum() / got.n_tokens.sum()
    assert weight.groupby(got.topic).sum().to_dict() == pytest.approx(shares.to_dict(), abs=1e-3)
    sources = mixing.tempered((got.groupby("source").n_tokens.sum() / got.n_tokens.sum()).to_dict())
    assert weight.groupby(got.source).sum().to_dict() == pytest.approx(sources, abs=1e-3)
    assert got.sampled.mean() == pytest.approx(got.probability.mean(), abs=0.03)
    assert mixing.calibrated(odd).count() == len(ODD) and mixing.calibrated(empty).count() == 0


def test_tiny_source_does_not_shrink_the_mixture(spark):
    draw = random.Random(17)
    rows = [(i, "x" * draw.randrange(200, 600), draw.choice(["en", "en", "en", "de"]), f"big{i % 2}", None)
            for i in range(6000)] + [(6000, "x" * 40, "en", "tiny", None)]
    got = mixing.calibrated(spark.createDataFrame(rows, DOCS), budget=0.5).toPandas()
    drawn = got.n_tokens * got.probability
    assert drawn.sum() == pytest.approx(0.5 * got.n_tokens.sum(), rel=1e-3)
    assert got.probability[got.source == "tiny"].min() == pytest.approx(1)
    want = mixing.tempered((got.groupby("lang").n_tokens.sum() / got.n_tokens.sum()).to_dict())
    assert (drawn.groupby(got.lang).sum() / drawn.sum()).to_dict() == pytest.approx(want, abs=2e-3)


def test_checksum_matches_ids(spark):
    row = packing.pack_documents(spark.createDataFrame([(1, "some text")], "doc_id long, text string"),
                                 packing.default_ranks()).withColumn("crc", F.crc32("ids")).first()
    assert row.crc == zlib.crc32(row.ids)
