"""Station metadata: lookups, counts and enrichment.

All inputs are parsed tables (see ``stationlab.sources.fixed_width``). The
country and state lookups have one row per two-letter code and are broadcast,
so joining them never shuffles the station side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


STATION_COLUMNS = ("id", "latitude", "longitude", "elevation", "state", "name", "gsn_flag",
                   "hcn_crn_flag", "wmo_id", "country_code")


# Countries and states have two-letter codes, one line each, so their lists are
# always small enough to broadcast.

def stations_with_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Every station row plus ``country_name``; unknown countries give NULL."""
    names = F.broadcast(countries.select(F.col("code").alias("country_code"),
                                                F.col("name").alias("country_name"))
                               .where(F.col("country_code").isNotNull()))
    return stations.join(names, "country_code", "left").select(*STATION_COLUMNS, "country_name")


def stations_with_state(stations: DataFrame, states: DataFrame, code: str = "US") -> DataFrame:
    """Stations of one country only, plus ``state_name``; missing states give NULL."""
    names = F.broadcast(states.select(F.col("code").alias("state"),
                                             F.col("name").alias("state_name"))
                               .where(F.col("state").isNotNull()))
    return (stations.where(F.col("country_code") == code)
            .join(names, "state", "left").select(*STATION_COLUMNS, "state_name"))


def stations_missing_wmo(stations: DataFrame) -> DataFrame:
    """Station rows without a WMO identifier (blank or cut off)."""
    return stations.where(F.col("id").isNotNull() & F.col("wmo_id").isNull()).select("id", "name")


def network_station_counts(stations: DataFrame) -> DataFrame:
    """Rows flagged GSN, HCN and CRN, in one pass."""
    return stations.agg(
        F.count_if(F.col("gsn_flag") == "GSN").alias("gsn"),
        F.count_if(F.col("hcn_crn_flag") == "HCN").alias("hcn"),
        F.count_if(F.col("hcn_crn_flag") == "CRN").alias("crn"),
    )


def stations_per_country(stations: DataFrame) -> DataFrame:
    return (stations.where(F.col("id").isNotNull()).groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("stations")))


def stations_per_state(stations: DataFrame) -> DataFrame:
    """Stations per state of every country; stations without a state form a NULL group."""
    return (stations.where(F.col("id").isNotNull()).groupBy("state")
            .agg(F.count(F.lit(1)).alias("stations")))


def countries_with_station_count(countries: DataFrame, stations: DataFrame) -> DataFrame:
    """Every country with its station count; NULL (not 0) when it has none."""
    counts = stations_per_country(stations).withColumnRenamed("country_code", "code")
    return countries.join(counts, "code", "left").select("code", "name", "stations")


def states_with_station_count(states: DataFrame, stations: DataFrame) -> DataFrame:
    """Every state with its station count across all countries; NULL when none."""
    counts = (stations_per_state(stations).where(F.col("state").isNotNull())
              .withColumnRenamed("state", "code"))
    return states.join(counts, "code", "left").select("code", "name", "stations")


def stations_without_inventory(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct station ids with no inventory line of exactly the same id."""
    listed = stations.where(F.col("id").isNotNull()).select("id").distinct()
    covered = inventory.where(F.col("id").isNotNull()).select("id")
    return (listed.join(covered, "id", "left_anti")
            .select("id", F.substring("id", 1, 2).alias("country_code")))


def enrich_stations(stations: DataFrame, summary: DataFrame) -> DataFrame:
    """Every station row with its inventory summary (NULLs when it has none)."""
    return stations.join(summary.where(F.col("id").isNotNull()), "id", "left").select(
        *STATION_COLUMNS, "elements", "first_year", "last_year", "element_count")


def enrich_daily(daily: DataFrame, enriched: DataFrame) -> DataFrame:
    """Every observation with its station's enriched metadata (left join on id).

    Spark broadcasts the station table while its size in bytes allows;
    otherwise the join shuffles on ``id`` and AQE splits the partitions of hot
    stations. A station listed twice doubles its observations.
    """
    right = enriched.where(F.col("id").isNotNull())
    station_cols = [c for c in enriched.columns if c != "id"]
    return daily.join(right, "id", "left").select(*daily.columns, *station_cols)


def orphan_observation_stations(daily_raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily station ids that are not in the station list, with their row counts.

    Observations are aggregated per id first (partial aggregation runs
    before the shuffle), so the anti join only sees one row per id.
    """
    per_id = daily_raw.groupBy("id").agg(F.count(F.lit(1)).alias("observations"),
                                         F.min("date").alias("first_date"),
                                         F.max("date").alias("last_date"))
    listed = stations.where(F.col("id").isNotNull()).select("id")
    return per_id.join(listed, "id", "left_anti")


def country_coverage_summary(daily: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country code: name, listed and reporting stations, observations, years."""
    listed = (stations.where(F.col("id").isNotNull())
              .groupBy("country_code").agg(F.count_distinct("id").alias("stations_listed")))
    reporting = (daily.withColumn("country_code", F.substring("id", 1, 2))
                 .groupBy("country_code")
                 .agg(F.count_distinct("id").alias("stations_reporting"),
                      F.count(F.lit(1)).alias("observations"),
                      F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    names = countries.where(F.col("code").isNotNull()).select(
        F.col("code").alias("country_code"), F.col("name").alias("country_name"))
    joined = names.join(listed, "country_code", "full").join(reporting, "country_code", "full")
    return joined.select(
        "country_code", "country_name",
        F.coalesce("stations_listed", F.lit(0)).alias("stations_listed"),
        F.coalesce("stations_reporting", F.lit(0)).alias("stations_reporting"),
        F.coalesce("observations", F.lit(0)).alias("observations"),
        "first_year", "last_year")


def network_coverage_by_country(stations: DataFrame, daily: DataFrame) -> DataFrame:
    """Listed and reporting stations per country and network (GSN, HCN, CRN).

    A station belongs to GSN by its GSN flag and to HCN or CRN by its
    HCN/CRN flag; it reports when the daily table has any row for it. The
    daily side is reduced to its distinct station ids (map-side) and meets
    the station-network pairs, a bounded table broadcast after a size
    check, so the observations are never shuffled in full.
    """
    networks = F.array(F.when(F.col("gsn_flag") == "GSN", F.lit("GSN")),
                       F.when(F.col("hcn_crn_flag") == "HCN", F.lit("HCN")),
                       F.when(F.col("hcn_crn_flag") == "CRN", F.lit("CRN")))
    members = (stations.where(F.col("id").isNotNull())
               .select("id", "country_code", F.explode(networks).alias("network"))
               .where(F.col("network").isNotNull()).distinct())
    listed = members.groupBy("country_code", "network").agg(F.count(F.lit(1)).alias("stations"))
    reporting_ids = daily.select("id").distinct()
    reporting = (reporting_ids.join(members, "id", "inner")
                 .groupBy("country_code", "network")
                 .agg(F.count(F.lit(1)).alias("reporting_stations")))
    return (listed.join(reporting, ["country_code", "network"], "left")
            .select("country_code", "network", "stations",
                    F.coalesce("reporting_stations", F.lit(0)).alias("reporting_stations")))
