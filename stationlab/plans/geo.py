"""Jobs measuring distances between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.constants import DEFAULT_COUNTRY
from stationlab.operators import geo as geo_ops
from stationlab.plans.parsed_sql import haversine_sql, with_parsed
from stationlab.sources import tables


def sample_station_distances(spark: SparkSession, root: str) -> DataFrame:
    """Trial of the distance measure: ordered pairs of the first five stations."""
    return geo_ops.sample_station_distances(tables.stations(spark, root), 5)


SAMPLE_STATION_DISTANCES_SQL = with_parsed(f"""
, f as (select * from pstations where id is not null
        order by id asc nulls last, latitude asc nulls last, longitude asc nulls last,
                 name asc nulls last limit 5),
p as (select a.id as id1, b.id as id2, a.name as station1, b.name as station2,
             {haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} as distance_km
      from f a, f b)
select * from p where distance_km > 0
""".replace("\n, f as", ", f as", 1), "pstations")


COUNTRY_STATION_DISTANCES_SQL = with_parsed(f"""
select a.id as id1, b.id as id2, a.name as station1, b.name as station2,
       {haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} as distance_km
from pstations a join pstations b on a.country_code = b.country_code
where a.country_code = 'NZ'
""", "pstations")


def farthest_station_pairs(spark: SparkSession, root: str, code: str = DEFAULT_COUNTRY) -> DataFrame:
    """The twenty farthest-apart ordered station pairs of one country."""
    return geo_ops.farthest_station_pairs(tables.stations(spark, root), code, 20)


FARTHEST_STATION_PAIRS_SQL = f"""
select * from ({COUNTRY_STATION_DISTANCES_SQL}) where distance_km is not null
order by round(distance_km, 3) desc, id1 asc nulls last, id2 asc nulls last,
         station1 asc nulls last, station2 asc nulls last
limit 20
"""


def nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """For every station site, the nearest site of another station, worldwide."""
    return geo_ops.nearest_station(tables.stations(spark, root))


_SITES_SQL = """sites as (select distinct id, latitude, longitude from pstations
         where id is not null and latitude is not null and longitude is not null)"""

NEAREST_STATION_SQL = with_parsed(f"""
, {_SITES_SQL},
p as (select a.id, a.latitude, a.longitude, b.id as neighbour_id,
             {haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} as distance_km
      from sites a join sites b on a.id <> b.id)
select id, latitude, longitude, arg_min(neighbour_id, (distance_km, neighbour_id)) as neighbour_id,
       min(distance_km) as distance_km
from p group by id, latitude, longitude
""".replace("\n, sites", ", sites", 1), "pstations")


def stations_within_distance(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct stations within 25 km of each other, worldwide."""
    return geo_ops.stations_within_distance(tables.stations(spark, root), 25.0)


STATIONS_WITHIN_DISTANCE_SQL = with_parsed(f"""
, {_SITES_SQL},
p as (select a.id as id1, b.id as id2,
             {haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} as distance_km
      from sites a join sites b on a.id < b.id)
select id1, id2, min(distance_km) as distance_km from p
group by id1, id2 having min(distance_km) <= 25.0
""".replace("\n, sites", ", sites", 1), "pstations")


def colocated_station_groups(spark: SparkSession, root: str) -> DataFrame:
    """Stations chained together by sites within 1 km: likely duplicates or moves."""
    return geo_ops.colocated_station_groups(tables.stations(spark, root), 1.0)
