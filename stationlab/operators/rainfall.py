"""Dry and wet extremes from daily rainfall: drought scores, return levels, storms."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.operators import nearby
from stationlab.operators.graph import connected_components
from stationlab.session import materialize

HEAVY_RAIN = 100


def gamma_share(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The share of a gamma distribution with scale 1 that lies below ``x`` (regularised incomplete gamma function).

    A power series serves up to the distribution's bulk, a continued fraction beyond it.
    """
    shape, x = np.broadcast_arrays(np.asarray(shape, float), np.asarray(x, float))
    front = np.exp(shape * np.log(np.maximum(x, 1e-300)) - x - np.vectorize(math.lgamma, otypes=[float])(shape))
    out = np.zeros(x.shape)

    low = (x > 0) & (x < shape + 1)
    a, z = shape[low], x[low]
    term = total = 1 / a
    step = 0
    while term.size and (term > total * 1e-16).any():
        step += 1
        term = term * z / (a + step)
        total = total + term
    out[low] = front[low] * total

    high = x >= shape + 1
    a, z = shape[high], x[high]
    b = z + 1 - a
    c, d = np.full(z.shape, 1e300), 1 / b
    fraction, step, change = d, 0, np.full(z.shape, 2.0)
    while change.size and (np.abs(change - 1) > 1e-15).any() and step < 100_000:
        step += 1
        factor, b = -step * (step - a), b + 2
        d, c = 1 / (factor * d + b), b + factor / c
        change = c * d
        fraction = fraction * change
    out[high] = 1 - front[high] * fraction
    return out


def drought_index(day_values: DataFrame, least: int = 10) -> DataFrame:
    """Three-month rainfall as a standard normal score among the same months of all years.

    A month's rainfall is its mean day value times its days. A gamma distribution
    is fitted to the positive sums of each station and calendar month. The score is
    null with fewer than ``least`` of them, or if they are all equal.
    """
    month_start = F.trunc("obs_date", "month")
    months = (day_values.groupBy("id", month_start.alias("start"))
              .agg((F.avg("value") * F.day(F.last_day("start"))).alias("rain")))
    # Three rows ending here span three months only if none is missing.
    order = Window.partitionBy("id").orderBy("start")
    sums = months.select(
        "id", F.year("start").alias("year"), F.month("start").alias("month"),
        F.sum("rain").over(order.rowsBetween(-2, 0)).alias("prcp_3m"),
        (F.lag("start", 2).over(order) == F.add_months("start", -2)).alias("whole")).where("whole").drop("whole")

    alike = Window.partitionBy("id", "month")
    positive = F.when(F.col("prcp_3m") > 0, F.col("prcp_3m"))
    fitted = sums.withColumns({
        "n": F.count(positive).over(alike), "dry": 1 - F.count(positive).over(alike) / F.count(F.lit(1)).over(alike),
        "mean": F.avg(positive).over(alike), "logs": F.avg(F.ln(positive)).over(alike),
        "varies": F.min(positive).over(alike) < F.max(positive).over(alike)})
    a = F.ln("mean") - F.col("logs")
    shape = F.when((F.col("n") >= least) & F.col("varies") & (a > 1e-12), (1 + F.sqrt(1 + 4 * a / 3)) / (4 * a))

    @F.pandas_udf("double")
    def score(shape: pd.Series, x: pd.Series, dry: pd.Series) -> pd.Series:
        known = shape.notna()
        share = dry[known] + (1 - dry[known]) * gamma_share(shape[known], x[known])
        # Beyond double precision the share is 0 or 1, whose scores would be infinite.
        inner = share.clip(5e-324, 1 - 2 ** -53)
        return inner.map(NormalDist().inv_cdf).astype(float).reindex(shape.index)

    return fitted.withColumn("shape", shape).select(
        "id", "year", "month", "prcp_3m",
        score("shape", F.col("prcp_3m") * F.col("shape") / F.col("mean"), "dry").alias("drought_index"))


def rainfall_return_levels(day_values: DataFrame, least: int = 10) -> DataFrame:
    """Daily rainfall exceeded once in 10 and once in 100 years, on average.

    A generalised extreme value distribution is fitted by L-moments to the yearly
    maxima of stations that have at least ``least`` of them.
    """
    maxima = day_values.groupBy("id", F.year("obs_date").alias("year")).agg(F.max("value").alias("x"))
    station = Window.partitionBy("id")
    j, n = F.row_number().over(station.orderBy("x")), F.count(F.lit(1)).over(station)
    moments = (maxima.select("id", "x", j.alias("j"), n.alias("n")).where(F.col("n") >= least).groupBy("id", "n")
               .agg(F.avg("x").alias("b0"), F.avg(F.expr("x * (j - 1) / (n - 1)")).alias("b1"),
                    F.avg(F.expr("x * (j - 1) * (j - 2) / ((n - 1) * (n - 2))")).alias("b2"),
                    (F.min("x") == F.max("x")).alias("constant")))

    @F.pandas_udf("level_10 double, level_100 double")
    def levels(b0: pd.Series, b1: pd.Series, b2: pd.Series, constant: pd.Series) -> pd.DataFrame:
        spread = (2 * b1 - b0).where(~constant)
        c = 2 / (3 + (6 * b2 - 6 * b1 + b0) / spread) - math.log(2) / math.log(3)
        k = 7.859 * c + 2.9554 * c ** 2
        # At 0 the formulas have a limit, which a tiny value reaches to within rounding.
        k = k.where(k.abs() > 1e-9, 1e-9)
        g = (1 + k.fillna(0)).map(math.gamma)
        scale = spread * k / ((1 - 2 ** -k) * g)
        found = {f"level_{years}": (b0 + scale * (g - (-math.log(1 - 1 / years)) ** k) / k).where(~constant, b0)
                 for years in (10, 100)}
        return pd.DataFrame(found)

    return moments.select("id", F.col("n").alias("years"), levels("b0", "b1", "b2", "constant").alias("l")).select(
        "id", "years", "l.*")


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` points, the smallest one that chains of the links ``a`` to ``b`` lead to."""
    label = np.arange(n)
    while True:
        apart = label[a] != label[b]
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label[label] != label).any():
            label = label[label]


def storm_events(day_values: DataFrame, neighbours: DataFrame, heavy: float = HEAVY_RAIN) -> DataFrame:
    """Days of heavy rain at stations close in space and time, chained into events.

    Two heavy station-days belong together if they are at most a day apart and of
    the same station or of neighbours. They are chained within each area and year
    first. What remains are links between such parts of events that share a station-day.
    """
    # The first day of a year is in the year before, too, to meet its last day.
    years = F.array_distinct(F.array(F.year("obs_date"), F.year(F.date_sub("obs_date", 1))))
    series = (day_values.where(F.col("value") >= heavy).select("id", "obs_date", "value", F.explode(years).alias("part"))
              .groupBy("id", "part").agg(F.collect_list(F.struct(F.unix_date("obs_date").alias("at"), "value")).alias("steps")))

    def chain(group: pa.Table) -> pa.Table:
        row, at, value = nearby.steps(group)
        order = np.lexsort((pc.rank(group["id"].combine_chunks(), tiebreaker="dense").to_numpy()[row], at))
        row, at, value = row[order], at[order], value[order]
        dates, column = np.unique(at, return_inverse=True)
        # One more column stands for days on which nothing was reported.
        place = np.full((len(group), len(dates) + 1), -1)
        place[row, column] = np.arange(len(row))
        following = np.where(np.diff(dates, append=dates[-1:]) == 1, np.arange(1, len(dates) + 1), len(dates))
        next_day = place[row, following[column]]
        links = [np.stack([np.flatnonzero(next_day >= 0), next_day[next_day >= 0]])]
        for station, others, _ in nearby.neighbourhoods(group):
            days = np.flatnonzero(place[station, :-1] >= 0)
            for there in (place[np.ix_(others, days)], place[np.ix_(others, following[days])]):
                other, day = np.nonzero(there >= 0)
                links.append(np.stack([place[station, days[day]], there[other, day]]))
        first = smallest_linked(len(row), *np.concatenate(links, 1))
        return pa.table({"id": group["id"].take(row), "at": at, "value": value, "own": group["own"].take(row),
                         "first_id": group["id"].take(row[first]), "first_at": at[first]})

    def place(at: str, station: str) -> Column:
        return F.concat((F.col(at) + 20_000_000).cast("string"), station)

    chained = nearby.beside_neighbours(series, neighbours, chain,
                                       "id string, at int, value double, own boolean, first_id string, first_at int")
    chained = materialize(chained.select("id", "at", "value", "own", place("at", "id").alias("place"),
                                         place("first_at", "first_id").alias("part")), "storm-parts")
    shared = chained.groupBy("place").agg(F.min("part").alias("part"), F.max("part").alias("last"), F.collect_set("part").alias("parts"))
    links = shared.where(F.col("part") < F.col("last")).select("part", F.explode("parts").alias("other"))
    groups = connected_components(links, "part", "other").withColumnRenamed("id", "part")
    # The smallest place of an event names its first day and the smallest id on it.
    return (chained.where("own").dropDuplicates(["place"]).join(groups, "part", "left")
            .withColumn("event", F.coalesce("group_id", "part")).groupBy("event")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count_distinct("id").alias("stations"),
                 F.count(F.lit(1)).alias("station_days"), F.max("value").alias("max_prcp"))
            .select(F.date_from_unix_date("first").alias("start_date"), F.substring("event", 9, 1000).alias("first_id"),
                    F.date_from_unix_date("last").alias("end_date"), "stations", "station_days", "max_prcp"))
