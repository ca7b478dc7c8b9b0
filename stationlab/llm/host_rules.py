"""Quality rules for documents, with verdicts on the hosts they come from.

Each document is measured and judged by itself. The failures of every rule are
then counted by host, and each host's failure rate is shrunk towards the rate
of all hosts by a beta prior fitted to them: a host with few documents is judged
much like the average one, a large host by its own record. Documents of a host
that fails go with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, table_path
from .common import let

SYMBOLS = "#*$%&|<>"
SPAN = 5
MAX_HOST_RATE = 0.5


def words_of(text: Column) -> Column:
    """The words of a text: what stands between blanks, tabs and line ends."""
    return F.array_remove(F.split(text, "[ \t-\r]+"), "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of five words that the text has more than once.

    Windows are compared by a 64-bit hash. Overlapping windows count each of
    their words once.
    """
    def covered(codes: Column) -> Column:
        def again(ordered: Column) -> Column:
            return F.filter(ordered, lambda x, i: F.get(ordered, i - 1)["code"].eqNullSafe(x["code"])
                            | F.get(ordered, i + 1)["code"].eqNullSafe(x["code"]))

        placed = F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.cast("long").alias("at")))
        positions = F.array_sort(F.transform(let(F.sort_array(placed), again), lambda x: x["at"]))
        start = F.struct(F.lit(-SPAN).cast("long").alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(
            positions, start,
            lambda a, at: F.struct(at.alias("last"), (a["total"] + F.least(F.lit(SPAN), at - a["last"])).alias("total")),
            lambda a: a["total"])

    codes = F.transform(F.sequence(F.lit(0), F.size(words) - SPAN),
                        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SPAN)]))
    return F.when(F.size(words) < SPAN, F.lit(0).cast("long")).otherwise(let(codes, lambda c: F.when(
        F.size(F.array_distinct(c)) == F.size(c), F.lit(0).cast("long")).otherwise(covered(c))))


def text_measures(text: Column) -> list[Column]:
    """Counts over a whole text, a null counting as an empty one.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words`` (see :func:`repeated_words`).
    """
    text = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    of_words = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).alias("n_repeat_words")))
    of_lines = let(filled, lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")))
    return [
        of_words.alias("of_words"), of_lines.alias("of_lines"),
        F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
    ]


#: Rules whose failures are counted by host.
HOST_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "same_lines": "10 * n_dup_lines > 3 * n_lines",
}


def host_verdicts(measured: DataFrame, host: str, rules: dict[str, str],
                  max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per non-null ``host``: documents, the shrunken failure rate of each rule, and ``host_failed``.

    The beta prior has the hosts' overall failure rate as its mean; its weight
    comes from how much the rates differ between hosts beyond chance. A host
    fails when any of its shrunken rates is above ``max_rate``.
    """
    hosts = materialize(
        measured.filter(F.col(host).isNotNull()).groupBy(host).agg(
            F.count(F.lit(1)).alias("host_docs"),
            *[F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in rules.items()]), "host-failures")

    moments = hosts.agg(F.sum("host_docs").alias("docs"), F.avg(1 / F.col("host_docs")).alias("per_host"), *[
        column for name in rules for column in (
            F.sum(name).alias(name), F.var_pop(F.col(name) / F.col("host_docs")).alias(f"{name}_spread"))]).first()

    def shrunken(name: str) -> Column:
        mean = (moments[name] or 0) / max(moments["docs"] or 0, 1)
        chance = mean * (1 - mean)
        spread = (moments[f"{name}_spread"] or 0) - chance * (moments["per_host"] or 0)
        weight = min(max(chance / spread - 1, 1), 1e6) if spread > 0 else 1e6 if chance else 1
        return (F.col(name) + mean * weight) / (F.col("host_docs") + weight)

    rates = hosts.select(host, "host_docs", *[shrunken(name).alias(f"{name}_rate") for name in rules])
    return rates.withColumn("host_failed", F.greatest(*[F.col(f"{n}_rate") for n in rules], F.lit(0.0)) > max_rate)


def judge_documents(docs: DataFrame, host: str = "source", rules: dict[str, str] | None = None) -> DataFrame:
    """The measures of each document, ``base_failed`` for its own faults and ``kept`` after its host's verdict.

    ``docs`` has ``doc_id``, ``text`` and ``host``. A null or empty text has no
    words and fails. A document without host is judged by itself. Repeated rows
    are judged each; an empty table gives no rows; other columns are ignored.
    """
    rules = rules or HOST_RULES
    measured = materialize(
        docs.select("doc_id", F.col(host).alias("host"), *text_measures(F.col("text")))
        .select("doc_id", "host", "of_words.n_words", "of_words.word_chars", "n_symbols", "of_lines.n_dup_lines",
                "of_words.n_repeat_words", "of_lines.n_lines")
        .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")), "text-measures")
    hosts = host_verdicts(measured, "host", rules)
    return measured.join(hosts, "host", "left").select(
        *[c for c in measured.columns if c not in ("host", "n_lines")],
        (~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept"),
        "n_lines", F.col("host").alias(host), *[f"{name}_rate" for name in rules])


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and verdict, its host being its source."""
    return judge_documents(spark.read.parquet(table_path(root, "documents")))
