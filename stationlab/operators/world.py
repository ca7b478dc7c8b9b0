"""Worldwide summaries of station series: gridded anomalies and climate zones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.operators.geo import station_sites

CELL_DEGREES = 5
ZONES = 5


def station_cells(stations: DataFrame, degrees: int = CELL_DEGREES) -> DataFrame:
    """The grid cells that a station has sites in, by their lower edges; ``first`` marks one cell per station.

    Latitude 90 belongs to the topmost cells, longitude 180 is -180.
    """
    latitude = F.least(F.floor((F.col("latitude") + 90) / degrees), F.lit(180 // degrees - 1)) * degrees - 90
    longitude = F.floor((F.col("longitude") + 180) / degrees) % (360 // degrees) * degrees - 180
    cells = (station_sites(stations).where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
             .select("id", latitude.cast("int").alias("cell_latitude"), longitude.cast("int").alias("cell_longitude"))
             .distinct())
    place = F.row_number().over(Window.partitionBy("id").orderBy("cell_latitude", "cell_longitude"))
    return cells.withColumn("first", place == 1)


def cell_anomalies(monthly: DataFrame, cells: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """The mean anomaly of the stations of each cell, element, year and month.

    A station's anomaly is its monthly value less its mean for that calendar month
    in the base years. ``stations`` counts a station in one of its cells only, so
    that sums over cells count it once; ``members`` counts it in each.
    """
    usual = F.avg(F.when(F.col("year").between(first_year, last_year), F.col("value"))).over(
        Window.partitionBy("id", "element", "month"))
    anomalies = monthly.select("id", "element", "year", "month", (F.col("value") - usual).alias("anomaly"))
    return (anomalies.where(F.col("anomaly").isNotNull()).join(cells, "id")
            .groupBy("element", "year", "month", "cell_latitude", "cell_longitude")
            .agg(F.avg("anomaly").alias("anomaly"), F.count_if("first").alias("stations"), F.count(F.lit(1)).alias("members")))


def world_anomaly(cells: DataFrame, degrees: int = CELL_DEGREES) -> DataFrame:
    """The mean over cells per element, year and month, weighted by the area of a cell at its latitude."""
    weight = F.cos(F.radians(F.col("cell_latitude") + degrees / 2))
    return (cells.groupBy("element", "year", "month")
            .agg((F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"), F.count(F.lit(1)).alias("cells"),
                 F.sum("stations").alias("stations")))


def station_profiles(temperatures: DataFrame, rainfall: DataFrame) -> DataFrame:
    """``profile``: a station's mean TMAX, TMIN and PRCP in each calendar month, standardised over all stations.

    Stations that lack one of the 36 means are left out.
    """
    keys = [(element, month) for element in ("TMAX", "TMIN", "PRCP") for month in range(1, 13)]
    names = [f"{element.lower()}_{month}" for element, month in keys]
    rows = temperatures.select("id", "element", "obs_date", "value").union(
        rainfall.select("id", "element", "obs_date", "value"))
    means = rows.groupBy("id", "element", F.month("obs_date").alias("month")).agg(F.avg("value").alias("value"))
    wide = means.groupBy("id").agg(*[
        F.max(F.when((F.col("element") == element) & (F.col("month") == month), F.col("value"))).alias(name)
        for (element, month), name in zip(keys, names)]).dropna()
    spread = wide.agg(*[F.struct(F.avg(n).alias("mean"), F.stddev_pop(n).alias("deviation")).alias(n) for n in names]).first()
    return wide.select("id", F.array(*[
        (F.col(n) - spread[n].mean) / spread[n].deviation if spread[n].deviation else F.lit(0.0) for n in names]).alias("profile"))


def _distances(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(((profiles[:, None] - centres) ** 2).sum(2))


def nearest_centres(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """``profiles`` with ``zone``, the nearest centre's number from 1, and ``away``, the distance to it."""
    def assign(batches):
        for batch in batches:
            rows = np.stack(batch.column("profile").to_numpy(zero_copy_only=False)) if len(batch) else np.zeros((0, centres.shape[1]))
            far = _distances(rows, centres)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(far.argmin(1) + 1, pa.int32()), pa.array(far.min(1), pa.float64())],
                names=["id", "profile", "zone", "away"])

    return profiles.select("id", "profile").mapInArrow(assign, "id string, profile array<double>, zone int, away double")


def climate_zones(profiles: DataFrame, zones: int = ZONES, tolerance: float = 0.001, passes: int = 1000) -> DataFrame:
    """Stations in ``zones`` groups of similar profiles (k-means).

    The first centres are profiles far from each other. Each pass moves the centres
    to the mean profile of their stations, until no station is closer to another
    centre than to its own by more than ``tolerance``. A zone that loses all its
    stations starts again at the profile farthest from its centre. Fewer different
    profiles than zones give fewer zones. ``profiles`` should be a stored table,
    since every pass reads it.
    """
    first = profiles.orderBy("id").first()
    if first is None:
        return profiles.select("id", F.lit(0).alias("zone"))
    centres = np.array([first.profile])

    def farthest():
        return nearest_centres(profiles, centres).orderBy(F.desc("away"), "id").first()

    while len(centres) < zones and (far := farthest()).away > 0:
        centres = np.vstack([centres, far.profile])
    for _ in range(passes):
        assigned = nearest_centres(profiles, centres)
        means = {r.zone: r.centre for r in assigned.groupBy("zone").agg(
            F.array(*[F.avg(F.col("profile")[i]) for i in range(centres.shape[1])]).alias("centre")).collect()}
        moved = np.array([means.get(zone, centres[zone - 1]) for zone in range(1, len(centres) + 1)])
        lost = [zone for zone in range(1, len(centres) + 1) if zone not in means]
        if lost:
            moved[lost[0] - 1] = farthest().profile
        elif not _misplaced(assigned, moved, tolerance):
            return assigned.select("id", "zone")
        centres = moved
    raise RuntimeError(f"zones still change after {passes} passes")


def _misplaced(assigned: DataFrame, centres: np.ndarray, tolerance: float) -> int:
    """How many stations are farther from the centre of their zone than from another one."""
    def count(batches):
        for batch in batches:
            if len(batch):
                far = _distances(np.stack(batch.column("profile").to_numpy(zero_copy_only=False)), centres)
                own = far[np.arange(len(far)), batch.column("zone").to_numpy() - 1]
                yield pa.RecordBatch.from_arrays([pa.array([int((own > far.min(1) * (1 + tolerance)).sum())])], names=["n"])

    return assigned.select("profile", "zone").mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0
