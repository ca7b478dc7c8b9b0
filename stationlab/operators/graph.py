"""Connected components of an edge list that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame, src: str = "id1", dst: str = "id2") -> DataFrame:
    """``(id, group_id)`` for every vertex, ``group_id`` being the smallest vertex of its component.

    Two steps alternate until no edge changes. In the large-star step every
    vertex points its larger neighbours to the smallest vertex it knows; in the
    small-star step it does so with itself and its smaller neighbours. Paths
    shrink at each step, so even long chains end after a number of passes that
    grows with the logarithm of their length. Each pass is written once to the
    checkpoint folder, which keeps plans short. Loops at one vertex and rows
    with a null are ignored.
    """
    def links(df: DataFrame, name: str) -> DataFrame:
        return materialize(df.where(F.col("hi") != F.col("lo")).distinct(), name)

    def mark(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()

    current = links(edges.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
                    .where(F.col(src).isNotNull() & F.col(dst).isNotNull()), "edges")
    before = mark(current)
    while True:
        both = current.select(F.col("lo").alias("v"), F.col("hi").alias("u")).union(current.select("hi", "lo"))
        smallest = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = (current.join(smallest.withColumnRenamed("v", "lo"), "lo")
                 .select("hi", F.col("m").alias("lo")).where(F.col("hi") != F.col("lo")).distinct())
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").select(F.explode(F.array(
            F.struct(F.col("hi"), F.col("m").alias("lo")),
            F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")).select("e.hi", "e.lo")
        current = links(small, "edges")
        after = mark(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("lo").alias("id"), F.col("lo").alias("group_id")).distinct()
    return current.select(F.col("hi").alias("id"), F.col("lo").alias("group_id")).union(roots)
