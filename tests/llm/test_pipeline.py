"""The corpus pipeline on made-up documents."""

import random

import pytest

import corpus_pipeline
from stationlab.session import materialize

DOCS = "doc_id long, text string, lang string, source string, n_chars long, topic string, score int, gone int"


@pytest.mark.parametrize("filled", [True, False])
def test_stages_pass_documents_on(spark, tmp_path, filled):
    draw = random.Random(1)
    rows = [(i, " ".join(f"w{draw.randrange(10**5)}" for _ in range(80)), "en", "s", 1, "mine", 7, 8) for i in range(40)]
    rows += [(100 + i, rows[i][1], "en", "s", 1, "mine", 7, 8) for i in range(5)]
    rows += [(200, None, None, None, None, None, None, None), (201, "", "en", "s", 0, "mine", 7, 8),
             (None, "no id", "en", "s", 5, "mine", 7, 8)]
    docs = spark.createDataFrame(rows if filled else [], DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i in range(30)] + [(200, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, kept, str(tmp_path)), name)
        assert kept.columns == docs.columns
        if filled and name == "near_duplicates":
            # copies of the first five are gone, all else is there
            assert {r.doc_id for r in kept.collect()} == {*range(40), 200, 201, None}
            assert {(r.topic, r.score, r.gone) for r in kept.filter("doc_id < 200").collect()} == {("mine", 7, 8)}
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in kept.collect()}
