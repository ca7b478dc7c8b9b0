"""Remove passages of lines that several documents share.

A rolling hash over the hashes of neighbouring lines cuts every document into
chunks. The cuts depend on the lines around them alone, so a long shared passage
falls into the same chunks wherever it stands. What reaches from the last such
cut to a passage's edge is found by its pairs of neighbouring lines, which the
rolling hash runs over anyway. Chunks, pairs and very long lines whose hash occurs
more than once are compared byte by byte, and all but the first occurrence are
taken out of their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.key_sets import among
from ..session import materialize, scratch_tables, table_path
from .common import let

LONG_LINE = 250
CHUNK_LINES = 4

# Size of the set of documents that is sent to all tasks: 8 MB, whatever the input.
SET_BITS = 1 << 26

DOCUMENT = ["doc_id", "__version"]


def line_passages(text: Column) -> Column:
    """Chunks, pairs of neighbouring lines and long lines: ``start``, ``end`` (line numbers) and their hash ``code``.

    Blank lines do not count; those between two lines belong to the passage.
    ``whole`` marks chunks. Chunks of two lines are left to the pairs.
    """
    def passage(first: Column, last: Column, code: Column, whole: bool = False) -> Column:
        return F.struct(first["at"].alias("start"), last["at"].alias("end"), code.alias("code"), F.lit(whole).alias("whole"))

    def chunks(lines: Column, pairs: Column) -> Column:
        cuts = F.filter(F.sequence(F.lit(1), F.size(pairs)), lambda k: F.get(pairs, k - 1)["code"] % CHUNK_LINES == 0)
        spans = let(cuts, lambda c: F.zip_with(F.concat(F.array(F.lit(0)), c), F.concat(c, F.array(F.size(lines))),
                                               lambda start, end: F.struct(start.alias("start"), end.alias("end"))))
        return F.transform(F.filter(spans, lambda s: s["end"] - s["start"] > 2), lambda s: passage(
            F.get(lines, s["start"]), F.get(lines, s["end"] - 1),
            F.xxhash64(F.slice(lines, s["start"] + 1, s["end"] - s["start"])["line"]), True))

    def find(lines: Column) -> Column:
        pairs = F.transform(F.slice(lines, 1, F.greatest(F.size(lines) - 1, F.lit(0))), lambda line, k: let(
            F.get(lines, k + 1), lambda following: passage(line, following, F.xxhash64(line["line"], following["line"]))))
        long = F.transform(F.filter(lines, lambda line: F.char_length(line["line"]) >= LONG_LINE),
                           lambda line: passage(line, line, F.xxhash64(line["line"])))
        return let(pairs, lambda p: F.concat(p, long, F.when(F.size(p) > 1, chunks(lines, p)).otherwise(F.slice(p, 1, 0))))

    numbered = F.transform(F.split(text, "\n"), lambda line, at: F.struct(line.alias("line"), at.alias("at")))
    return let(F.filter(numbered, lambda line: line["line"].rlike(r"\S")), find)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that stand elsewhere already, and ``removed_lines``.

    A passage is a run of two or more lines, or one long line; blank lines within
    make no difference. Its first occurrence stays: the one in the document with the
    smallest ``doc_id``, and the first there. A document of which only blank lines
    are left has an empty text.

    Null and empty texts, and documents without ``doc_id``, stay as they are.
    Rows that repeat a document count as one; different texts with one ``doc_id``
    count as several. A column named ``removed_lines`` is replaced.
    """
    kept = [c for c in docs.columns if c != "removed_lines"]
    docs = docs.select(*kept, F.xxhash64("text").alias("__version"))
    texts = docs.filter(F.col("doc_id").isNotNull()).select(*DOCUMENT, "text")
    with scratch_tables(docs.sparkSession) as store:
        # Passages are stored so that Spark can split a very common one in the join.
        places = store(texts.select(*DOCUMENT, F.inline(line_passages(F.col("text")))), "passages")
        codes = store(places.groupBy("code").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
                      .filter("n > 1").drop("n"), "repeated-codes")
        # A chunk that an earlier document has goes as a whole, so pairs within it need no comparison of their own.
        gone = F.when(F.col("whole") & (F.col("doc_id") != F.col("first_id")), F.col("end"))
        reach = F.max(gone).over(Window.partitionBy(*DOCUMENT).orderBy("start"))
        marked = store(places.join(codes, "code").withColumn("reach", reach)
                       .filter(F.col("whole") | F.col("reach").isNull() | (F.col("end") > F.col("reach")))
                       .groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "end", "code")).alias("marked")), "marked")
        written = F.array_join(F.filter(F.slice("lines", F.col("start") + 1, F.col("end") - F.col("start") + 1),
                                        lambda line: line.rlike(r"\S")), "\n")
        suspects = store(among(texts, marked, ["doc_id"], SET_BITS)[0].join(marked, DOCUMENT)
                         .select(*DOCUMENT, F.split("text", "\n").alias("lines"), F.inline("marked"))
                         .select(*DOCUMENT, "start", "end", "code", written.alias("passage"))
                         .withColumn("mark", F.md5("passage")), "repeated-passages")
        # Grouping by the text itself is the comparison of bytes.
        first = store(suspects.groupBy("code", "mark", "passage").agg(
            F.min(F.struct(*DOCUMENT, "start", "end")).alias("first"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1").select("code", "mark", "first"), "first-passages")
        # An occurrence that overlaps the first one is part of it, as in a line that stands three times in a row.
        again = (F.struct(*DOCUMENT) != F.struct(*[F.col(f"first.{c}").alias(c) for c in DOCUMENT])) | (
            F.col("start") > F.col("first.end"))
        removed = materialize(
            suspects.drop("passage").join(first, ["code", "mark"]).filter(again).groupBy(*DOCUMENT).agg(F.array_distinct(
                F.flatten(F.collect_set(F.sequence("start", "end")))).alias("__gone")), "removed-lines")

    left = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone")), lambda i: F.get(lines, i)), "\n"))
    left = let(left, lambda t: F.when(t.rlike(r"\S"), t).otherwise(""))
    changed, same = among(docs, removed, ["doc_id"], SET_BITS)
    return changed.join(removed, DOCUMENT, "left").select(
        *[F.when(F.col("__gone").isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else F.col(c)
          for c in kept],
        F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")).cast("long").alias("removed_lines")).union(
        same.select(*kept, F.lit(0).cast("long").alias("removed_lines")))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages of lines that an earlier document has."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return remove_repeated_chunks(docs.select("doc_id", "text"))
