"""Rows that cannot meet a table of keys are told apart without a shuffle."""

from pyspark.sql import functions as F

from stationlab.operators.key_sets import among


def test_rows_without_a_key_stay_where_they_are(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).alias("n"))
    some = rows.where("cast(k as int) % 50 = 3")
    inside, outside = among(rows, some, ["k", "n"], 1 << 16)
    assert inside.join(some, ["k", "n"]).count() == 400 and outside.join(some, ["k", "n"]).count() == 0
    assert inside.count() + outside.count() == 20_000 and inside.count() < 800
    assert "hashpartitioning(k" not in outside._jdf.queryExecution().executedPlan().toString()
