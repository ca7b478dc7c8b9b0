"""Yearly indices of climate extremes per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.operators.series import usable_climate

WET_DAY = 10


def station_climate_indices(daily: DataFrame) -> DataFrame:
    """Frost, heat, heaviest rain, and dry and wet spells of every station and year.

    A day counts with the mean of its usable values. Counts and spells are 0
    when no day qualifies, and null when the station has no value of their
    element in that year. A date without rainfall value ends a spell, and so
    does the year; five days of rain may begin in the year before.

    The first aggregation leaves one row per station and date. All running
    values then share one sort of a station's dates, which are bounded by the calendar.
    """
    days = usable_climate(daily).groupBy("id", "obs_date").agg(
        *[F.avg(F.when(F.col("element") == e, F.col("value"))).alias(e.lower()) for e in ("TMAX", "TMIN", "PRCP")])
    by_date = Window.partitionBy("id").orderBy(F.unix_date("obs_date"))
    five = by_date.rangeBetween(-4, 0)
    wet = F.col("prcp") >= WET_DAY
    goes_on = ((F.lag("obs_date").over(by_date) == F.date_sub("obs_date", 1)) & (F.lag(wet).over(by_date) == wet)
               & (F.dayofyear("obs_date") > 1))
    runs = days.select(
        "id", "obs_date", "tmax", "tmin", "prcp",
        F.when(F.count("prcp").over(five) == 5, F.sum("prcp").over(five)).alias("five_days"),
        F.when(~F.coalesce(goes_on, F.lit(False)), F.col("obs_date")).alias("begins"))
    length = F.datediff("obs_date", F.last("begins", ignorenulls=True).over(by_date)) + 1
    runs = runs.withColumn("length", length.cast("long"))

    def days_with(element: str, condition):
        return F.when(F.count(element) > 0, F.count_if(condition))

    def longest(condition):
        return F.when(F.count("prcp") > 0, F.coalesce(F.max(F.when(condition, F.col("length"))), F.lit(0)))

    return runs.groupBy("id", F.year("obs_date").alias("year")).agg(
        days_with("tmin", F.col("tmin") < 0).alias("frost_days"),
        days_with("tmin", F.col("tmin") > 200).alias("tropical_nights"),
        days_with("tmax", F.col("tmax") < 0).alias("ice_days"),
        days_with("tmax", F.col("tmax") > 250).alias("summer_days"),
        F.max("prcp").alias("max_1day_prcp"),
        F.max("five_days").alias("max_5day_prcp"),
        longest(~wet).alias("longest_dry_spell"),
        longest(wet).alias("longest_wet_spell"))
