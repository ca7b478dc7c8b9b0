"""Jobs over station metadata: parsing, lookups, counts and inventory checks.

Each job takes a session and a data folder and returns a DataFrame.
Reference SQL beside a job states the same result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import inventory as inv_ops
from stationlab.operators import observations as obs_ops
from stationlab.operators import stations as st_ops
from stationlab.plans.parsed_sql import (PARSED_COUNTRIES_SQL, PARSED_INVENTORY_SQL,
                                         PARSED_STATES_SQL, PARSED_STATIONS_SQL, with_parsed)
from stationlab.sources import tables


def read_stations(spark: SparkSession, root: str) -> DataFrame:
    """Station lines sliced into typed fields plus the country code."""
    return tables.stations(spark, root)


def read_states(spark: SparkSession, root: str) -> DataFrame:
    return tables.states(spark, root)


def read_countries(spark: SparkSession, root: str) -> DataFrame:
    return tables.countries(spark, root)


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    return tables.inventory(spark, root)


READ_STATIONS_SQL = PARSED_STATIONS_SQL
READ_STATES_SQL = PARSED_STATES_SQL
READ_COUNTRIES_SQL = PARSED_COUNTRIES_SQL
READ_INVENTORY_SQL = PARSED_INVENTORY_SQL


def stations_with_country(spark: SparkSession, root: str) -> DataFrame:
    """Every station with its country name (NULL when the code is unknown)."""
    return st_ops.stations_with_country(tables.stations(spark, root), tables.countries(spark, root))


STATIONS_WITH_COUNTRY_SQL = with_parsed("""
select s.*, c.name as country_name
from pstations s left join pcountries c on s.country_code = c.code
""", "pstations", "pcountries")


def stations_with_state(spark: SparkSession, root: str) -> DataFrame:
    """US stations only, with their state name (NULL when missing or unknown)."""
    return st_ops.stations_with_state(tables.stations(spark, root), tables.states(spark, root), "US")


STATIONS_WITH_STATE_SQL = with_parsed("""
select s.*, t.name as state_name
from pstations s left join pstates t on s.state = t.code
where s.country_code = 'US'
""", "pstations", "pstates")


def stations_missing_wmo(spark: SparkSession, root: str) -> DataFrame:
    return st_ops.stations_missing_wmo(tables.stations(spark, root))


STATIONS_MISSING_WMO_SQL = with_parsed(
    "select id, name from pstations where id is not null and wmo_id is null", "pstations")


def network_station_counts(spark: SparkSession, root: str) -> DataFrame:
    return st_ops.network_station_counts(tables.stations(spark, root))


NETWORK_STATION_COUNTS_SQL = with_parsed("""
select count(*) filter (where gsn_flag = 'GSN') as gsn,
       count(*) filter (where hcn_crn_flag = 'HCN') as hcn,
       count(*) filter (where hcn_crn_flag = 'CRN') as crn
from pstations
""", "pstations")


def stations_per_country(spark: SparkSession, root: str) -> DataFrame:
    return st_ops.stations_per_country(tables.stations(spark, root))


STATIONS_PER_COUNTRY_SQL = with_parsed("""
select country_code, count(*) as stations from pstations where id is not null group by country_code
""", "pstations")


def stations_per_state(spark: SparkSession, root: str) -> DataFrame:
    return st_ops.stations_per_state(tables.stations(spark, root))


STATIONS_PER_STATE_SQL = with_parsed("""
select state, count(*) as stations from pstations where id is not null group by state
""", "pstations")


def stations_without_inventory(spark: SparkSession, root: str) -> DataFrame:
    return st_ops.stations_without_inventory(tables.stations(spark, root), tables.inventory(spark, root))


STATIONS_WITHOUT_INVENTORY_SQL = with_parsed("""
select distinct id, substr(id, 1, 2) as country_code from pstations s
where id is not null and not exists (select 1 from pinventory i where i.id = s.id)
""", "pstations", "pinventory")


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station: sorted element set, year span and element lines."""
    return inv_ops.inventory_summary(tables.inventory(spark, root))


INVENTORY_SUMMARY_SQL = with_parsed("""
select id,
       coalesce(list_sort(list_distinct(list(element) filter (where element is not null))), []) as elements,
       min(first_year) as first_year, max(last_year) as last_year, count(element) as element_count
from pinventory group by id
""", "pinventory")


def core_element_counts(spark: SparkSession, root: str) -> DataFrame:
    return inv_ops.core_element_counts(tables.inventory(spark, root))


CORE_ELEMENT_COUNTS_SQL = with_parsed("""
select id, count(*) as core_elements from pinventory
where element in ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') group by id
""", "pinventory")


def other_element_counts(spark: SparkSession, root: str) -> DataFrame:
    return inv_ops.other_element_counts(tables.inventory(spark, root))


OTHER_ELEMENT_COUNTS_SQL = with_parsed("""
select id, count(*) as other_elements from pinventory
where element is not null and element not in ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') group by id
""", "pinventory")


def temperature_element_counts(spark: SparkSession, root: str) -> DataFrame:
    return inv_ops.temperature_element_counts(tables.inventory(spark, root))


TEMPERATURE_ELEMENT_COUNTS_SQL = with_parsed("""
select id, count(*) as temperature_elements from pinventory
where element in ('TMAX', 'TMIN') group by id
""", "pinventory")


def stations_with_all_core(spark: SparkSession, root: str) -> DataFrame:
    return inv_ops.stations_with_all_core(tables.inventory(spark, root))


STATIONS_WITH_ALL_CORE_SQL = with_parsed("""
select id, count(*) as core_elements from pinventory
where element in ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') group by id having count(*) = 5
""", "pinventory")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each metadata source and of the daily table."""
    return obs_ops.table_row_counts({
        "stations": tables.lines(spark, root, "station_lines"),
        "states": tables.lines(spark, root, "state_lines"),
        "countries": tables.lines(spark, root, "country_lines"),
        "inventory": tables.lines(spark, root, "inventory_lines"),
        "daily": tables.daily_raw(spark, root).select("id"),
    })


TABLE_ROW_COUNTS_SQL = """
select 'stations' as source, count(*) as rows from station_lines
union all select 'states', count(*) from state_lines
union all select 'countries', count(*) from country_lines
union all select 'inventory', count(*) from inventory_lines
union all select 'daily', count(*) from daily
"""


def distinct_station_count(spark: SparkSession, root: str) -> DataFrame:
    return obs_ops.distinct_station_count(tables.stations(spark, root), tables.daily_raw(spark, root))


DISTINCT_STATION_COUNT_SQL = with_parsed("""
select 'stations' as source, count(distinct id) as stations from pstations
union all select 'daily', count(distinct id) from daily
""", "pstations")


def inventory_daily_span_check(spark: SparkSession, root: str) -> DataFrame:
    """Inventory year spans next to the years seen in the observations."""
    return inv_ops.inventory_daily_span_check(tables.inventory(spark, root), tables.daily(spark, root))


INVENTORY_DAILY_SPAN_CHECK_SQL = with_parsed("""
, claimed as (
  select id, element, min(first_year) as inv_first_year, max(last_year) as inv_last_year
  from pinventory where id is not null and element is not null group by id, element),
seen as (
  select id, element, min(year) as obs_first_year, max(year) as obs_last_year
  from pdaily where year is not null group by id, element)
select coalesce(c.id, s.id) as id, coalesce(c.element, s.element) as element,
       inv_first_year, inv_last_year, obs_first_year, obs_last_year
from claimed c full outer join seen s on c.id = s.id and c.element = s.element
""".replace("\n, claimed", ", claimed", 1), "pinventory", "pdaily")


def orphan_observation_stations(spark: SparkSession, root: str) -> DataFrame:
    """Daily station ids missing from the station list, with their row counts."""
    return st_ops.orphan_observation_stations(tables.daily_raw(spark, root), tables.stations(spark, root))


ORPHAN_OBSERVATION_STATIONS_SQL = with_parsed("""
select id, count(*) as observations, min(date) as first_date, max(date) as last_date
from daily d
where not exists (select 1 from pstations s where s.id = d.id)
group by id
""", "pstations")


def country_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per country: listed and reporting stations, observations and years covered."""
    return st_ops.country_coverage_summary(tables.daily(spark, root), tables.stations(spark, root),
                                           tables.countries(spark, root))


COUNTRY_COVERAGE_SUMMARY_SQL = with_parsed("""
, codes as (
  select code as country_code from pcountries where code is not null
  union select country_code from pstations where id is not null
  union select substr(id, 1, 2) from pdaily),
listed as (select country_code, count(distinct id) as n from pstations where id is not null group by 1),
rep as (select substr(id, 1, 2) as country_code, count(distinct id) as n, count(*) as obs,
               min(year) as fy, max(year) as ly from pdaily group by 1)
select k.country_code, c.name as country_name, coalesce(l.n, 0) as stations_listed,
       coalesce(r.n, 0) as stations_reporting, coalesce(r.obs, 0) as observations,
       r.fy as first_year, r.ly as last_year
from codes k
left join pcountries c on c.code = k.country_code
left join listed l on l.country_code = k.country_code
left join rep r on r.country_code = k.country_code
""".replace("\n, codes", ", codes", 1), "pcountries", "pstations", "pdaily")


def network_coverage_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Listed and reporting GSN, HCN and CRN stations per country."""
    return st_ops.network_coverage_by_country(tables.stations(spark, root), tables.daily_raw(spark, root))


NETWORK_COVERAGE_BY_COUNTRY_SQL = with_parsed("""
, members as (
  select distinct id, country_code, 'GSN' as network from pstations where id is not null and gsn_flag = 'GSN'
  union select distinct id, country_code, hcn_crn_flag from pstations
  where id is not null and hcn_crn_flag in ('HCN', 'CRN'))
select m.country_code, m.network, count(*) as stations, count(r.id) as reporting_stations
from members m left join (select distinct id from daily) r on r.id = m.id group by 1, 2
""".replace("\n, members", ", members", 1), "pstations")
