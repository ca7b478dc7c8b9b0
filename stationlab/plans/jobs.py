"""Jobs that store their results: enriched stations, CSV exports, Parquet conversion.

Each job writes to a path the caller gives. The ``(spark, root)`` forms pick a
fresh folder under the session's output root (see ``stationlab.session``)
and return the stored table read back, which proves the round trip and cuts
the lineage of everything computed before the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

from stationlab.constants import DEFAULT_COUNTRY
from stationlab.operators import climate as cl_ops
from stationlab.operators import geo as geo_ops
from stationlab.operators import inventory as inv_ops
from stationlab.operators import observations as obs_ops
from stationlab.operators import stations as st_ops
from stationlab.plans import parsed_sql
from stationlab.plans.climate import COUNTRY_TEMPERATURE_TREND_SQL
from stationlab.plans.geo import COUNTRY_STATION_DISTANCES_SQL
from stationlab.plans.parsed_sql import with_parsed
from stationlab.session import fresh_output_path, materialize
from stationlab.sources import daily as daily_source
from stationlab.sources import sinks, tables

EXPORT_SCHEMA = StructType(list(daily_source.RAW_DAILY_SCHEMA.fields)
                           + [StructField("year", IntegerType(), True)])


# --- enriched stations -------------------------------------------------------

def build_enriched_stations_to(spark: SparkSession, root: str, stations_path: str,
                               countries_path: str) -> DataFrame:
    """Store every station with its inventory summary as Parquet, and the countries as CSV.

    Fails, before anything is written, when either output path exists.
    """
    for path in (stations_path, countries_path):
        if sinks.path_exists(spark, path):
            raise FileExistsError(path)
    stations = tables.stations(spark, root)
    summary = inv_ops.inventory_summary(tables.inventory(spark, root))
    enriched = st_ops.enrich_stations(stations, summary)
    sinks.write_parquet(enriched, stations_path)
    sinks.write_csv(tables.countries(spark, root), countries_path)
    return spark.read.parquet(stations_path)


def build_enriched_stations(spark: SparkSession, root: str) -> DataFrame:
    return build_enriched_stations_to(spark, root, fresh_output_path(spark, "enriched_stations"),
                                      fresh_output_path(spark, "countries_csv"))


BUILD_ENRICHED_STATIONS_SQL = with_parsed("""
, summary as (
  select id, coalesce(list_sort(list_distinct(list(element) filter (where element is not null))), []) as elements,
         min(first_year) as first_year, max(last_year) as last_year, count(element) as element_count
  from pinventory where id is not null group by id)
select s.*, m.elements, m.first_year, m.last_year, m.element_count
from pstations s left join summary m on s.id = m.id
""".replace("\n, summary", ", summary", 1), "pstations", "pinventory")


def enrich_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every observation with its station's enriched metadata; unknown stations kept.

    The stations are stored first. Spark can then split the observations of a station
    that has very many, which it cannot do while the join's other side is a join itself.
    """
    summary = inv_ops.inventory_summary(tables.inventory(spark, root))
    enriched = materialize(st_ops.enrich_stations(tables.stations(spark, root), summary), "enriched-stations")
    return st_ops.enrich_daily(tables.daily(spark, root), enriched)


ENRICH_DAILY_SQL = f"""
with e as ({BUILD_ENRICHED_STATIONS_SQL}), d as ({parsed_sql.PARSED_DAILY_SQL})
select d.*, e.latitude, e.longitude, e.elevation, e.state, e.name, e.gsn_flag, e.hcn_crn_flag,
       e.wmo_id, e.country_code, e.elements, e.first_year, e.last_year, e.element_count
from d left join e on d.id = e.id
"""


# --- CSV exports of counts and distances -------------------------------------

def countries_with_station_count_to(spark: SparkSession, root: str, path: str) -> DataFrame:
    out = st_ops.countries_with_station_count(tables.countries(spark, root), tables.stations(spark, root))
    sinks.write_csv(out, path)
    return sinks.read_csv_folder(spark, path, out.schema)


def countries_with_station_count(spark: SparkSession, root: str) -> DataFrame:
    """Every country with its station count (NULL when none), stored as CSV."""
    return countries_with_station_count_to(spark, root, fresh_output_path(spark, "countries_counts"))


COUNTRIES_WITH_STATION_COUNT_SQL = with_parsed("""
select c.code, c.name, n.stations from pcountries c
left join (select country_code, count(*) as stations from pstations where id is not null
           group by country_code) n on n.country_code = c.code
""", "pcountries", "pstations")


def states_with_station_count_to(spark: SparkSession, root: str, path: str) -> DataFrame:
    out = st_ops.states_with_station_count(tables.states(spark, root), tables.stations(spark, root))
    sinks.write_csv(out, path)
    return sinks.read_csv_folder(spark, path, out.schema)


def states_with_station_count(spark: SparkSession, root: str) -> DataFrame:
    """Every state with its station count across all countries, stored as CSV."""
    return states_with_station_count_to(spark, root, fresh_output_path(spark, "states_counts"))


STATES_WITH_STATION_COUNT_SQL = with_parsed("""
select t.code, t.name, n.stations from pstates t
left join (select state, count(*) as stations from pstations where id is not null and state is not null
           group by state) n on n.state = t.code
""", "pstates", "pstations")


def country_station_distances_to(spark: SparkSession, root: str, path: str,
                                 code: str = DEFAULT_COUNTRY) -> DataFrame:
    pairs = geo_ops.country_station_distances(tables.stations(spark, root), code)
    sinks.write_csv(pairs.orderBy(F.col("distance_km").desc_nulls_last()), path)
    return sinks.read_csv_folder(spark, path, pairs.schema)


def country_station_distances(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered pair of one country's stations with its distance, stored as CSV."""
    return country_station_distances_to(spark, root, fresh_output_path(spark, "station_distances"))


# --- country temperature extract and report -----------------------------------

def export_country_temperatures_to(spark: SparkSession, root: str, path: str,
                                   code: str = DEFAULT_COUNTRY) -> DataFrame:
    """Store one country's TMAX/TMIN rows (raw text plus year) as CSV with a header."""
    extract = obs_ops.country_temperatures_raw(tables.daily_raw(spark, root), code)
    sinks.write_csv(extract, path)
    return sinks.read_csv_folder(spark, path, EXPORT_SCHEMA)


def export_country_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return export_country_temperatures_to(spark, root, fresh_output_path(spark, "country_temperatures"))


EXPORT_COUNTRY_TEMPERATURES_SQL = with_parsed("""
select id, date, element, value, measurement_flag, quality_flag, source_flag, observation_time, year
from (select d.*, p.year from daily d, lateral (select case when regexp_full_match(substr(d.date, 1, 4), '[0-9]{4}')
                                                  then cast(substr(d.date, 1, 4) as integer) end as year) p)
where starts_with(id, 'NZ') and element in ('TMAX', 'TMIN')
""", "pdaily")


def temperature_report(extract_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-station yearly means and the country's yearly trend from an exported extract."""
    extract = daily_source.parse_daily(extract_raw.select(*daily_source.RAW_COLUMNS))
    return cl_ops.station_yearly_temperatures(extract), cl_ops.country_temperature_trend(extract)


def read_temperature_extract(spark: SparkSession, path: str) -> DataFrame:
    """An exported country extract, read from its CSV folder with the header row."""
    return sinks.read_csv_folder(spark, path, EXPORT_SCHEMA)


def country_temperature_report_to(spark: SparkSession, root: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Store one country's extract, its stations' yearly means and its yearly trend under ``path``.

    Both tables come from the same stored extract. Returns them as read back.
    """
    export_country_temperatures_to(spark, root, f"{path}/extract")
    stored = []
    for name, table in zip(("stations", "trend"), temperature_report(read_temperature_extract(spark, f"{path}/extract"))):
        sinks.write_parquet(table, f"{path}/{name}")
        stored.append(spark.read.parquet(f"{path}/{name}"))
    return stored[0], stored[1]


def country_temperature_report(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean TMAX and TMIN per station; the country's trend is stored beside it."""
    return country_temperature_report_to(spark, root, fresh_output_path(spark, "temperature_report"))[0]


COUNTRY_TEMPERATURE_REPORT_SQL = with_parsed("""
select id, year, avg(value) filter (where element = 'TMAX') as avg_tmax,
       avg(value) filter (where element = 'TMIN') as avg_tmin
from pdaily where starts_with(id, 'NZ') and element in ('TMAX', 'TMIN') and year is not null
group by id, year
""", "pdaily")

COUNTRY_TEMPERATURE_REPORT_TREND_SQL = COUNTRY_TEMPERATURE_TREND_SQL


# --- Parquet conversion with quarantine --------------------------------------

# Columns of the stored conversion; rows are partitioned by ``valid``, then ``year``.
CONVERTED_SCHEMA = StructType([StructField("id", StringType()), StructField("date", StringType()),
                               StructField("element", StringType()), StructField("value", DoubleType()),
                               StructField("rejected_value", StringType())]
                              + [StructField(c, StringType()) for c in daily_source.RAW_COLUMNS[4:]]
                              + [StructField("obs_date", DateType()), StructField("reason", StringType()),
                                 StructField("valid", BooleanType()), StructField("year", IntegerType())])


def converted_rows(raw: DataFrame) -> DataFrame:
    """Raw daily rows validated and laid out as ``CONVERTED_SCHEMA``; also for streams."""
    valid = F.col("reason").isNull()
    return (daily_source.classify_daily(raw)
            .withColumn("rejected_value", F.when(~valid, F.col("value")))
            .withColumn("value", F.when(valid, F.col("parsed_value")))
            .withColumn("valid", valid).select(*CONVERTED_SCHEMA.names))


def convert_daily_to_parquet_to(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Validate raw daily rows and store them in one pass; returns the valid ones as stored.

    ``path/valid=true`` is the table of valid rows, partitioned by year, and
    ``path/valid=false`` the quarantine, whose rows keep their text and say why they
    failed. One write replaces both, so a rerun never adds rows and every row is in
    exactly one of them.
    """
    sinks.write_partitioned_by(converted_rows(raw), path, "valid", "year")
    return read_converted_daily(spark, path)


def read_quarantined_daily(spark: SparkSession, path: str) -> DataFrame:
    """Rows that a conversion stored at ``path`` rejected, as they were, with the reason."""
    names = [F.col("rejected_value").alias("value") if c == "value" else F.col(c) for c in daily_source.RAW_COLUMNS]
    return spark.read.schema(CONVERTED_SCHEMA).parquet(path).where("not valid").select(*names, "reason")


def read_converted_daily(spark: SparkSession, path: str) -> DataFrame:
    """The valid rows stored at ``path``, with the columns of parsed daily observations."""
    return spark.read.schema(CONVERTED_SCHEMA).parquet(path).where("valid").select(*daily_source.PARSED_COLUMNS)


def convert_daily_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Valid daily rows stored as a year-partitioned Parquet table, read back."""
    return convert_daily_to_parquet_to(spark, tables.daily_raw(spark, root), fresh_output_path(spark, "daily_by_year"))


CONVERT_DAILY_TO_PARQUET_SQL = with_parsed(
    "select * from pdaily where obs_date is not null and value is not null", "pdaily")
