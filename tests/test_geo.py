"""Distance operators against brute force on small made-up station sets."""

import itertools
import math
import random

import pytest

from stationlab.operators import graph
from stationlab.session import materialize

SCHEMA = ("id string, latitude double, longitude double, elevation double, state string, name string, "
          "gsn_flag string, hcn_crn_flag string, wmo_id string, country_code string")


def haversine(a, b, radius=6373.0):
    p1, q1, p2, q2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((q2 - q1) / 2) ** 2
    h = min(h, 1.0)
    return 2 * radius * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _sites():
    """Made-up sites: clusters, co-located stations, a station with two sites, poles, the antimeridian."""
    rng = random.Random(7)
    sites = []
    for i in range(60):
        lat = rng.uniform(-89.9, 89.9)
        lon = rng.uniform(-180, 180)
        sites.append((f"R{i:03d}", lat, lon))
    for i in range(15):
        sites.append((f"C{i:03d}", -41.0 + rng.uniform(-0.05, 0.05), 174.0 + rng.uniform(-0.05, 0.05)))
    sites += [("D001", 10.0, 20.0), ("D002", 10.0, 20.0), ("D003", 10.0, 20.0),
              ("M001", 50.0, 179.999), ("M002", 50.0, -179.999), ("P001", 89.99, 0.0), ("P002", 89.99, 180.0),
              ("T001", -10.0, -10.0), ("T001", -10.005, -10.0), ("T002", -10.0, -10.004),
              ("L001", 0.0, 0.0), ("L002", None, 1.0)]
    return sites


@pytest.fixture(scope="module")
def stations(spark):
    rows = [(i, la, lo, 0.0, None, f"N {i}", None, None, None, i[:2]) for i, la, lo in _sites()]
    rows.append(rows[0])
    return spark.createDataFrame(rows, SCHEMA)


def _clean_sites():
    return sorted({(i, la, lo) for i, la, lo in _sites() if la is not None and lo is not None})


def test_long_shuffled_chain_is_one_component(spark, monkeypatch):
    writes = []

    def counted(df, name):
        writes.append(name)
        return materialize(df, name)

    monkeypatch.setattr(graph, "materialize", counted)
    ids = [f"v{i:04d}" for i in range(1000)]
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame([*zip(ids, ids[1:]), ("a", "b"), ("c", "c"), (None, "d")], "id1 string, id2 string")
    got = {r.id: r.group_id for r in graph.connected_components(edges).collect()}
    assert got == {**dict.fromkeys(ids, "v0000"), "a": "a", "b": "a"}
    assert len(writes) < 30
