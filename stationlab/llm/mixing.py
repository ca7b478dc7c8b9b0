"""Mix a corpus to target weights of its sources, languages and topics.

The tokens of every combination of source, language and topic are added up once.
Iterative proportional fitting (raking) then finds a factor for each source,
language and topic so that the weighted tokens meet all three sets of target
shares. Sources can be many, so their factors stay in a distributed table;
languages and topics are few. Documents are drawn with a probability
proportional to the product of their three factors.

Where a few small groups would hold the mixture below its token budget, they are
taken whole and the others are raked to their targets within the budget.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, table_path

POWER = 0.7
BUDGET = 1 / 3
TOLERANCE = 1e-4
MAX_PASSES = 40
GRAIN = 1 << 40

#: Topics and the condition for each; the first that holds names the topic, else ``prose``.
TOPICS = {
    "legal": "text LIKE '%icense%' OR text LIKE '%opyright%'",
    "contact": "text LIKE '%@%'",
    "listing": "text LIKE '% | %'",
}


def report_rest(moved: float) -> None:
    logging.getLogger(__name__).warning(
        "Raking ended after %d passes; the last one still changed a factor by %.3g%%", MAX_PASSES, 100 * moved)


def topic_of(topics: dict[str, str] | None = None) -> Column:
    column = F.lit("prose")
    for name, condition in reversed((topics or TOPICS).items()):
        column = F.when(F.expr(condition), F.lit(name)).otherwise(column)
    return column


def tempered(shares: dict[str, float], power: float = POWER) -> dict[str, float]:
    """Shares raised to ``power`` and scaled to one: large ones give way to small ones."""
    total = sum(s ** power for s in shares.values() if s > 0)
    return {k: s ** power / total for k, s in shares.items() if s > 0}


def water_level(budget: float, sums: Callable[[float], tuple[float, float]]) -> float:
    """The factor for all targets at which groups, none beyond its own tokens, hold ``budget`` tokens together.

    ``sums`` gives, for a factor, the tokens of groups that it uses up and the targets of all others.
    """
    level = 0.0
    while True:
        whole, targets = sums(level)
        higher = (budget - whole) / targets if targets else math.inf
        if higher <= level * (1 + 1e-9) or higher == math.inf:
            return max(level, higher)
        level = higher


def calibrated(docs: DataFrame, seed: int = 11, topics: dict[str, str] | None = None,
               language_targets: Callable | dict[str, float] = tempered,
               topic_targets: Callable | dict[str, float] = dict, source_power: float = POWER,
               budget: float = BUDGET) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens``, ``probability`` and ``sampled``.

    Targets are shares by name, or a function from the corpus's shares to them;
    a source's target is its share raised to ``source_power``. By default large
    languages give way to small ones and topics keep their shares. The weighted
    tokens of the drawn documents meet the targets in expectation, or come near
    them after ``MAX_PASSES`` passes where the corpus cannot meet all, with a
    warning that says how much the last pass still changed. The largest
    probability is 1. The draw depends on ``seed`` and ``doc_id`` alone.

    The mixture holds at least the share ``budget`` of the corpus's tokens, in
    expectation. Groups too small for their target at that size are drawn whole,
    and the others share what those leave over.

    A null source or language is a group of its own, named ``''``. A null text
    has no tokens and counts as one. Names without a target are never drawn.
    Repeated rows are drawn alike, as are all rows without ``doc_id``. Columns of the four new names are replaced.
    """
    new = ("topic", "n_tokens", "probability", "sampled")
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"__{c}") for c in ("source", "lang")]
    # Byte-pair tokens are about four bytes long.
    tokens = F.greatest(F.lit(1), F.coalesce(F.octet_length("text"), F.lit(0)) / 4).cast("long")
    marked = docs.select(*[c for c in docs.columns if c not in new], *keys,
                         topic_of(topics).alias("topic"), tokens.alias("n_tokens"))

    cells = marked.groupBy("__source", "__lang", "topic").agg(F.sum("n_tokens").cast("double").alias("tokens"))
    sources = materialize(cells.groupBy("__source").agg(
        F.collect_list(F.struct(F.col("__lang").alias("lang"), "topic", "tokens")).alias("cells"),
        F.pow(F.sum("tokens"), F.lit(source_power)).alias("target")), "source-cells")

    def by_cell(factor: Column) -> dict[tuple[str, str], float]:
        rows = (sources.select(factor.alias("factor"), F.explode("cells").alias("c"))
                .groupBy("c.lang", "c.topic").agg(F.sum(F.col("factor") * F.col("c.tokens")).alias("n")).collect())
        return {(lang, topic): n for lang, topic, n in rows}

    def margin(table, axis, factors=None):
        sums: dict[str, float] = {}
        for key, n in table.items():
            sums[key[axis]] = sums.get(key[axis], 0.0) + n * (factors[key[1 - axis]] if factors else 1.0)
        return sums

    counted = by_cell(F.lit(1.0))
    total = sum(counted.values())
    wanted = []
    for axis, target in enumerate((language_targets, topic_targets)):
        shares = {k: n / total for k, n in margin(counted, axis).items()}
        target = target(shares) if callable(target) else target
        known = sum(target.get(k, 0.0) for k in shares)
        wanted.append({k: target.get(k, 0.0) / known if known else 0.0 for k in shares})
    factors = [{k: float(s > 0) for k, s in w.items()} for w in wanted]

    def lookup(names: dict[str, float], key: Column) -> Column:
        column = F.lit(0.0)
        for name, value in names.items():
            column = F.when(key == name, F.lit(value)).otherwise(column)
        return column

    def source_factor() -> Column:
        reached = F.aggregate("cells", F.lit(0.0), lambda a, c: a + c["tokens"] * lookup(
            factors[0], c["lang"]) * lookup(factors[1], c["topic"]))
        return F.when(reached > 0, F.col("target") / reached).otherwise(0.0)

    # Each pass meets the source targets exactly, then languages and topics in
    # turn; it ends when the last two no longer have to move. Where no factors
    # meet all targets, such as a language found in one source only, they would
    # move for ever.
    for _ in range(MAX_PASSES if counted else 0):
        table = by_cell(source_factor())
        scale = sum(n * factors[0][lang] * factors[1][topic] for (lang, topic), n in table.items())
        moved = 0.0
        for _ in range(20):
            for axis in (0, 1):
                for name, n in margin(table, axis, factors[1 - axis]).items():
                    new_factor = wanted[axis][name] * scale / n if n else 0.0
                    old = factors[axis][name]
                    moved = max(moved, abs(new_factor - old) / max(new_factor, old, 1e-300))
                    factors[axis][name] = new_factor
        if moved < TOLERANCE or not scale:
            break
    else:
        if counted:
            report_rest(moved)

    def weight_of(lang: Column, topic: Column) -> Column:
        return lookup(factors[0], lang) * lookup(factors[1], topic)

    most = F.array_max(F.transform("cells", lambda c: weight_of(c["lang"], c["topic"])))
    largest, reached = sources.select(source_factor().alias("factor"), most.alias("most"), "target").agg(
        F.max(F.col("factor") * F.col("most")), F.sum(F.when(F.col("factor") > 0, F.col("target")))).first()
    largest = largest or 1.0
    factor = source_factor() / largest

    drawable = {k: n for k, n in counted.items() if factors[0][k[0]] * factors[1][k[1]] > 0}
    tokens_wanted = min(budget * total, sum(drawable.values()))
    if (reached or 0.0) / largest < tokens_wanted:
        def goals(axis: int) -> dict[str, float]:
            own = margin(drawable, axis)
            level = water_level(tokens_wanted, lambda x: (
                sum(n for k, n in own.items() if n <= x * wanted[axis][k]),
                sum(wanted[axis][k] for k, n in own.items() if n > x * wanted[axis][k])))
            return {k: min(n, level * wanted[axis][k]) for k, n in own.items()}

        goal = [goals(0), goals(1)]
        own = F.aggregate("cells", F.lit(0.0), lambda a, c: a + F.when(
            weight_of(c["lang"], c["topic"]) > 0, c["tokens"]).otherwise(0.0))
        sources = materialize(sources.withColumn("own", own).filter("own > 0"), "drawable-sources")

        def source_sums(level: float) -> tuple[float, float]:
            whole = F.col("own") <= F.col("target") * level
            row = sources.agg(F.sum(F.when(whole, F.col("own"))), F.sum(F.when(~whole, F.col("target")))).first()
            return row[0] or 0.0, row[1] or 0.0

        source_goal = F.least("own", F.col("target") * water_level(tokens_wanted, source_sums))

        def bounded_factor() -> Column:
            # The cells with the largest weights reach probability 1 first; the others share the rest of the goal.
            cells = F.sort_array(F.filter(F.transform("cells", lambda c: F.named_struct(
                F.lit("w"), weight_of(c["lang"], c["topic"]), F.lit("n"), c["tokens"])), lambda c: c["w"] > 0), asc=False)
            start = F.named_struct(F.lit("goal"), source_goal, F.lit("reached"), F.aggregate(
                cells, F.lit(0.0), lambda a, c: a + c["w"] * c["n"]))
            shared = F.aggregate(cells, start, lambda a, c: F.when(a["goal"] * c["w"] >= a["reached"], F.named_struct(
                F.lit("goal"), a["goal"] - c["n"], F.lit("reached"), a["reached"] - c["w"] * c["n"])).otherwise(a),
                lambda a: F.when(a["reached"] > 0, a["goal"] / a["reached"]).otherwise(0.0))
            return F.when(source_goal >= F.col("own") * (1 - 1e-9), 1 / F.element_at(cells, -1)["w"]).otherwise(shared)

        for _ in range(MAX_PASSES):
            drawn = F.col("c.tokens") * F.least(F.lit(1.0), F.col("factor") * weight_of(F.col("c.lang"), F.col("c.topic")))
            table = {(lang, topic): n for lang, topic, n in sources.select(
                bounded_factor().alias("factor"), F.explode("cells").alias("c"))
                .groupBy("c.lang", "c.topic").agg(F.sum(drawn)).collect()}
            moved = 0.0
            for axis in (0, 1):
                ratio = {k: goal[axis][k] / n if n else 1.0 for k, n in margin(table, axis).items() if k in goal[axis]}
                moved = max([moved, *(abs(r - 1) for r in ratio.values())])
                factors[axis] = {k: f * ratio.get(k, 1.0) for k, f in factors[axis].items()}
                table = {k: n * ratio.get(k[axis], 1.0) for k, n in table.items()}
            if moved < TOLERANCE:
                break
        else:
            report_rest(moved)
        factor = bounded_factor()

    of_source = sources.select("__source", factor.alias("__factor"))
    weight = F.coalesce("__factor", F.lit(0.0)) * weight_of(F.col("__lang"), F.col("topic"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(GRAIN)) / GRAIN
    return (marked.join(of_source, "__source", "left")
            .withColumn("probability", F.least(F.lit(1.0), weight))
            .withColumn("sampled", draw < F.col("probability"))
            .select(*[c for c in docs.columns if c not in new], *new))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its probability in the mixture, and whether it was drawn."""
    return calibrated(spark.read.parquet(table_path(root, "documents"))).drop("text", "n_chars")
