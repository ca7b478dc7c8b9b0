"""Telling rows that may meet another table apart from those that cannot, without moving either."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def among(rows: DataFrame, some: DataFrame, keys: list[str], bits: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``keys`` may be in ``some``, and those whose are not.

    The keys in ``some`` become bits of a set of fixed size, which all tasks get.
    Only the first part needs to be shuffled to meet ``some``. By default the set takes
    8 to 16 bits for each row of ``some``, a stored table, so few rows are in the first part by chance.
    """
    bits = bits or 1 << max(20, (8 * some.count()).bit_length())
    slot = F.pmod(F.xxhash64(*keys), F.lit(bits)) + 1
    marks = (some.select(F.bitmap_bucket_number(slot).alias("__bucket"), F.bitmap_bit_position(slot).alias("bit"))
             .repartition("__bucket").groupBy("__bucket").agg(F.bitmap_construct_agg("bit").alias("__bits"))
             # A row's look-up copies a binary value as a whole, but not an array.
             .select("__bucket", F.transform(F.sequence(F.lit(1), F.length("__bits"), F.lit(8)), lambda i: F.conv(
                 F.hex(F.substr("__bits", i, F.lit(8))), 16, -10).cast("long")).alias("__bits")))
    place = F.bitmap_bit_position(slot).cast("int")
    # The first of a word's eight bytes holds its highest bits.
    word, bit = F.shiftright(place, 6), (7 - F.shiftright(place, 3) % 8) * 8 + place % 8
    marked = rows.withColumn("__bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(marks), "__bucket", "left").withColumn(
        "__in", F.coalesce(F.getbit(F.get("__bits", word), bit) == 1, F.lit(False)))
    return tuple(marked.filter(part).drop("__bucket", "__bits", "__in") for part in (F.col("__in"), ~F.col("__in")))
