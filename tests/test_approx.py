"""Approximate aggregates stay within their stated error bounds on the real tables."""

import math
import os

from pyspark.sql import functions as F

from stationlab.plans import observations as plans
from stationlab.sources import tables


def test_distinct_stations_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {r.year: r.approx_stations for r in plans.approx_distinct_stations_by_year(spark, root).collect()}
    exact = {r.year: r.n for r in tables.daily(spark, root).where(F.col("year").isNotNull())
             .groupBy("year").agg(F.count_distinct("id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for y, n in exact.items():
        assert approx[y] >= 1 and abs(approx[y] - n) <= 0.05 * n


def test_percentiles_rank_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.element: r for r in plans.approx_element_value_percentiles(spark, root).collect()}
    values = {}
    for r in tables.daily(spark, root).where(F.col("value").isNotNull()).select("element", "value").collect():
        values.setdefault(r.element, []).append(r.value)
    assert set(got) == set(values)
    for element, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[element]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (element, q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (element, q)
