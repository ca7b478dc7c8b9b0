"""Station series against plain Python over small made-up networks."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import NormalDist, mean, stdev

import numpy as np
import pytest

from stationlab.operators import climate, indices, rainfall, world
from tests.compare import diff

DAY = dt.date(2020, 1, 1)
DAILY = "id string, element string, obs_date date, value double, quality_flag string"
PAIRS = "id string, neighbour_id string, distance_km double"


def both_ways(pairs):
    return [(*ends, km) for a, b, km in pairs for ends in ((a, b), (b, a))]


def naive_breaks(values, start=0):
    n, best = len(values), (10.0, None, None)
    if n >= 24 and (s := stdev(values)) > 1e-9:
        m = mean(values)
        for k in range(12, n - 11):
            a, b = mean(values[:k]), mean(values[k:])
            strength = (k * (a - m) ** 2 + (n - k) * (b - m) ** 2) / s ** 2
            if strength > best[0] * (1 + 1e-12):
                best = strength, k, b - a
    strength, k, shift = best
    return [] if k is None else [(start + k, shift, strength), *naive_breaks(values[:k], start),
                                 *naive_breaks(values[k:], start + k)]


def test_incomplete_gamma_equals_numeric_integration():
    for shape in (0.3, 1.0, 2.5, 40.0, 900.0):
        for x in np.array([0.01, 0.5, 0.99, 1.0, 1.2, 3.0]) * shape:
            # With t = u^(1/shape) the density has no pole at 0.
            u = (np.arange(400_000) + 0.5) / 400_000 * x ** shape if shape < 1 else None
            t = (np.arange(400_000) + 0.5) / 400_000 * x
            area = (np.exp(-u ** (1 / shape)).mean() * x ** shape / shape / math.gamma(shape) if u is not None else
                    np.exp((shape - 1) * np.log(t) - t - math.lgamma(shape)).mean() * x)
            assert float(rainfall.gamma_share(shape, x)) == pytest.approx(area, rel=1e-6, abs=1e-12)
    assert rainfall.gamma_share(2.0, 0.0) == 0 and rainfall.gamma_share(2.0, 1e6) == 1


def test_drought_scores_equal_plain_python(spark):
    draw = random.Random(42)
    rows = [("S", "PRCP", dt.date(y, m, d), draw.choice([0.0, 0.0, draw.uniform(1, 200)]) * (y % 4 > 0 or m > 3))
            for y in range(1990, 2008) for m in range(1, 13) if (y, m) != (1999, 7) for d in (1, 9, 20)]
    rows += [("same", "PRCP", dt.date(y, m, 1), 7.0) for y in range(1990, 2008) for m in (5, 6, 7)]
    got = rainfall.drought_index(spark.createDataFrame(rows, "id string, element string, obs_date date, value double")).collect()
    rain = defaultdict(list)
    for s, _, day, v in rows:
        rain[s, day.year * 12 + day.month - 1].append(v)
    length = lambda k: (dt.date((k + 1) // 12, (k + 1) % 12 + 1, 1) - dt.date(k // 12, k % 12 + 1, 1)).days
    total = {(s, k): mean(v) * length(k) for (s, k), v in rain.items()}
    sums = {(s, k): sum(total[s, k - i] for i in (2, 1, 0)) for s, k in total if (s, k - 1) in total and (s, k - 2) in total}
    want = []
    for (s, k), x in sums.items():
        alike = [v for (o, j), v in sums.items() if o == s and j % 12 == k % 12]
        wet, score = [v for v in alike if v > 0], None
        if len(wet) >= 10 and max(wet) > min(wet) * (1 + 1e-9):
            a = math.log(mean(wet)) - mean(map(math.log, wet))
            shape, dry = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a), 1 - len(wet) / len(alike)
            score = NormalDist().inv_cdf(dry + (1 - dry) * float(rainfall.gamma_share(shape, x * shape / mean(wet))))
        want.append((s, k // 12, k % 12 + 1, x, score))
    assert diff(got, want, rel=1e-7) is None
    assert any(r.drought_index is None for r in got) and sum(r.drought_index is not None for r in got) > 150


def test_return_levels(spark):
    # Yearly maxima of 10 to 100 give these moments: b0 = 55, L = 55/3, t = 0, so the levels follow by hand.
    rows = [("S", dt.date(1990 + i, 5, 1), 10.0 * (i * 7 % 10 + 1)) for i in range(10)]
    rows += [("S", r[1] + dt.timedelta(1), 1.0) for r in rows] + [("same", r[1], 3.0) for r in rows] + [("short", r[1], r[2]) for r in rows[:9]]
    got = {r.id: r for r in rainfall.rainfall_return_levels(spark.createDataFrame(rows, "id string, obs_date date, value double")).collect()}
    c = 2 / 3 - math.log(2) / math.log(3)
    k = 7.859 * c + 2.9554 * c * c
    alpha = 55 / 3 * k / ((1 - 2 ** -k) * math.gamma(1 + k))
    for years in (10, 100):
        level = 55 + alpha * (math.gamma(1 + k) - (-math.log(1 - 1 / years)) ** k) / k
        assert got["S"][f"level_{years}"] == pytest.approx(level)
    assert set(got) == {"S", "same"} and got["same"].level_10 == got["same"].level_100 == 3.0


def test_storms_equal_chains_of_links(spark):
    draw = random.Random(43)
    stations = [f"S{i}" for i in range(12)]
    near = both_ways([(a, b, 50.0) for a in stations for b in stations if a < b and draw.random() < 0.15])
    rows = {(s, DAY + dt.timedelta(draw.randrange(90))): draw.choice([20.0, 100.0, 150.0, 300.0]) for s in stations * 14}
    got = rainfall.storm_events(spark.createDataFrame([(s, d, v) for (s, d), v in rows.items()], "id string, obs_date date, value double"),
                                spark.createDataFrame(near, PAIRS)).collect()
    left, want, close = {key for key, v in rows.items() if v >= 100}, [], {(a, b) for a, b, _ in near}
    while left:
        event, new = set(), {left.pop()}
        while new:
            event |= new
            new = {(s, d) for s, d in left for t, e in new if abs((d - e).days) <= 1 and (s == t or (s, t) in close)}
            left -= new
        start = min(d for _, d in event)
        want.append((start, min(s for s, d in event if d == start), max(d for _, d in event), len({s for s, _ in event}),
                     len(event), max(rows[x] for x in event)))
    assert diff(got, want) is None and max(w[4] for w in want) > 3


def test_world_anomaly_by_hand(spark):
    columns = "id string, latitude double, longitude double"
    stations = spark.createDataFrame([("pole", 90.0, 180.0), ("pole", 86.0, -180.0), ("two", 0.0, 0.0), ("two", -0.1, 0.0),
                                      ("out", 91.0, 0.0)], columns)
    cells = {tuple(r) for r in world.station_cells(stations).collect()}
    assert cells == {("pole", 85, -180, True), ("two", 0, 0, False), ("two", -5, 0, True)}
    monthly = [("pole", 2000, 10.0), ("pole", 2030, 40.0), ("two", 2010, 5.0), ("two", 2030, 8.0), ("out", 2010, 1.0), ("new", 2030, 1.0)]
    table = spark.createDataFrame([(s, "TMAX", y, 1, v) for s, y, v in monthly], "id string, element string, year int, month int, value double")
    got = world.world_anomaly(world.cell_anomalies(table, world.station_cells(stations))).where("year = 2030").collect()
    pole, equator = math.cos(math.radians(87.5)), math.cos(math.radians(2.5))
    assert diff(got, [("TMAX", 2030, 1, (30 * pole + 3 * equator * 2) / (pole + 2 * equator), 3, 2)]) is None


@pytest.mark.parametrize("different", [0, 1, 3, 5, 200])
def test_zones_are_those_of_the_nearest_centre(spark, different):
    draw = np.random.default_rng(44)
    profiles = draw.normal(size=(max(different, 1), 36)) + 4 * draw.integers(0, 4, (max(different, 1), 1))
    rows = [(f"S{i}", profiles[i % different].tolist()) for i in range(300 if different else 0)]
    got = world.climate_zones(spark.createDataFrame(rows, "id string, profile array<double>").repartition(3)).collect()
    zone = {r.id: r.zone for r in got}
    assert len(zone) == len(got) == len(rows) and set(zone.values()) == set(range(1, min(different, 5) + 1))
    centres = {z: np.mean([p for s, p in rows if zone[s] == z], axis=0) for z in set(zone.values())}
    for station, profile in rows:
        away = {z: np.linalg.norm(np.array(profile) - centre) for z, centre in centres.items()}
        assert away[zone[station]] <= 1.01 * min(away.values()) + 1e-9


def test_climate_indices_at_the_turn_of_the_year(spark):
    def day(i):
        return dt.date(2020, 12, 29) + dt.timedelta(i)

    rain = [20.0, 30.0, 5.0, 40.0, 50.0, 60.0, None, 70.0]  # a wet spell crosses New Year, a missing day ends the next
    rows = [("A", "PRCP", day(i), v, None) for i, v in enumerate(rain) if v is not None]
    rows += [("A", "PRCP", day(1), 30.0, None), ("A", "TMIN", day(0), -4.0, None), ("A", "TMIN", day(0), 2.0, None),
             ("A", "TMAX", day(9), 251.0, None), ("A", "TMAX", day(10), 251.0, "X"), ("B", "TMAX", day(0), -1.0, None),
             ("C", "PRCP", day(0), -9999.0, None), (None, "TMIN", day(0), 201.0, None)]
    got = indices.station_climate_indices(spark.createDataFrame(rows, DAILY))
    want = [("A", 2020, 1, 0, None, None, 30.0, None, 1, 2), ("A", 2021, None, None, 0, 1, 70.0, 185.0, 0, 3),
            ("B", 2020, None, None, 1, 0, None, None, None, None), (None, 2020, 0, 1, None, None, None, None, None, None)]
    assert diff(got.collect(), want) is None


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_summaries_shuffle_observations_once(spark):
    days = spark.createDataFrame([("S", "TMAX", dt.date(2020, 1, 1), 5.0, None)],
                                 "id string, element string, obs_date date, value double, quality_flag string")
    assert _plan(climate.monthly_summaries(days)).count("Exchange ") == 1
