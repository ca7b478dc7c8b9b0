"""From raw documents to packed training windows.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go on,
with the columns they came with; the last returns the pieces of the windows.
Columns beyond those of ``documents`` pass through untouched, whatever their
names. Stages keep what they cannot judge: documents without text or id.
``run`` writes every stage as Parquet and reads it again, so a lost executor or a
restarted stage never repeats earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm import line_chunks, mixing, near_duplicates, packing, toxicity
from stationlab.llm.quality import labelled_texts
from stationlab.session import materialize, table_path


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def sheltered(stage: Callable) -> Callable:
    """Hand ``stage`` the known columns only, with all others folded into one."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, sf_dir).select(*docs.columns)
        folded = docs.select(*COLUMNS, F.struct(*others).alias("__others"))
        return stage(spark, folded, sf_dir).select(*COLUMNS, "__others.*").select(*docs.columns)

    return run_stage


@sheltered
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.fit_toxicity(labelled_texts(docs, labels, "toxic", toxicity.FIT_ROWS))
    scored = toxicity.score_toxicity(docs.withColumn("__scored", F.col("text")), model, "__scored")
    return scored.filter("predicted = 0")


@sheltered
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those of which nothing is left go."""
    cleaned = line_chunks.remove_repeated_chunks(docs)
    length = F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return (cleaned.filter((F.col("removed_lines") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


@sheltered
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class; documents without id stay."""
    classes = near_duplicates.near_duplicate_classes(docs)
    others = classes.filter("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


@sheltered
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of the documents in which sources, languages and topics have their target shares."""
    return mixing.calibrated(docs).filter("sampled")


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training windows, one row per piece."""
    return packing.pack_documents(docs, packing.default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
