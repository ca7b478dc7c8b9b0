"""Jobs computing temperature trends and the rainfall map's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.constants import DEFAULT_COUNTRY
from stationlab.operators import climate as cl_ops
from stationlab.operators import observations as obs_ops
from stationlab.plans.parsed_sql import with_parsed
from stationlab.sources import tables


def station_yearly_tmax(spark: SparkSession, root: str) -> DataFrame:
    """Mean TMAX per station and year, raw units."""
    return cl_ops.station_yearly_tmax(tables.daily(spark, root))


STATION_YEARLY_TMAX_SQL = with_parsed("""
select id, year, avg(value) as avg_tmax from pdaily
where element = 'TMAX' and year is not null group by id, year
""", "pdaily")


def station_yearly_tmin(spark: SparkSession, root: str) -> DataFrame:
    return cl_ops.station_yearly_tmin(tables.daily(spark, root))


STATION_YEARLY_TMIN_SQL = with_parsed("""
select id, year, avg(value) as avg_tmin from pdaily
where element = 'TMIN' and year is not null group by id, year
""", "pdaily")


def country_temperature_trend(spark: SparkSession, root: str, code: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's yearly mean TMAX and TMIN over all of its observations."""
    extract = obs_ops.country_temperatures(tables.daily(spark, root), code)
    return cl_ops.country_temperature_trend(extract)


COUNTRY_TEMPERATURE_TREND_SQL = with_parsed("""
select year, avg(value) filter (where element = 'TMAX') as avg_tmax,
       avg(value) filter (where element = 'TMIN') as avg_tmin
from pdaily where starts_with(id, 'NZ') and element in ('TMAX', 'TMIN') and year is not null
group by year
having count(*) filter (where element = 'TMAX') > 0 and count(*) filter (where element = 'TMIN') > 0
""", "pdaily")


def country_yearly_mean(spark: SparkSession, root: str) -> DataFrame:
    return cl_ops.country_yearly_mean(tables.daily(spark, root))


COUNTRY_YEARLY_MEAN_SQL = with_parsed("""
select substr(id, 1, 2) as country_code, year, element, count(value) as observations,
       avg(value) as mean_value
from pdaily where element in ('TMAX', 'TMIN') and year is not null group by 1, 2, 3
""", "pdaily")


def country_monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    return cl_ops.country_monthly_climatology(tables.daily(spark, root))


COUNTRY_MONTHLY_CLIMATOLOGY_SQL = with_parsed("""
select substr(id, 1, 2) as country_code, month(obs_date) as month,
       avg(value) filter (where element = 'TMAX') as mean_tmax,
       avg(value) filter (where element = 'TMIN') as mean_tmin,
       avg(value) filter (where element = 'PRCP') as mean_prcp
from pdaily where obs_date is not null and element in ('TMAX', 'TMIN', 'PRCP') group by 1, 2
""", "pdaily")


def station_yearly_precipitation(spark: SparkSession, root: str) -> DataFrame:
    return cl_ops.station_yearly_precipitation(tables.daily(spark, root))


STATION_YEARLY_PRECIPITATION_SQL = with_parsed("""
select id, year(obs_date) as year, sum(value) as total_prcp,
       count(distinct obs_date) as observed_days,
       count(distinct obs_date) filter (where value > 0) as wet_days
from pdaily where element = 'PRCP' and value is not null and obs_date is not null group by 1, 2
""", "pdaily")


def station_tmax_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    return cl_ops.station_tmax_trend_slope(station_yearly_tmax(spark, root))


STATION_TMAX_TREND_SLOPE_SQL = f"""
select id, count(*) as years, avg(avg_tmax) as mean_tmax,
       covar_pop(year, avg_tmax) / var_pop(year) as slope_per_year
from ({STATION_YEARLY_TMAX_SQL}) where avg_tmax is not null group by id having count(*) >= 3
"""


def country_yearly_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily precipitation per named country and year."""
    return cl_ops.country_yearly_precipitation(tables.daily(spark, root), tables.countries(spark, root))


COUNTRY_YEARLY_PRECIPITATION_SQL = with_parsed("""
select c.name as country_name, p.year, sum(p.value) / count(*) as avg_prec
from pdaily p join pcountries c on substr(p.id, 1, 2) = c.code
where p.element = 'PRCP' and p.value is not null and p.year is not null
group by c.name, p.year
""", "pdaily", "pcountries")


def cumulative_rainfall(spark: SparkSession, root: str) -> DataFrame:
    return cl_ops.cumulative_rainfall(country_yearly_precipitation(spark, root))


CUMULATIVE_RAINFALL_SQL = f"""
select country_name, year, avg_prec,
       sum(avg_prec) over (partition by country_name order by year
                           range between unbounded preceding and current row) as csum_rain
from ({COUNTRY_YEARLY_PRECIPITATION_SQL}) where avg_prec is not null
"""


def country_average_rainfall(spark: SparkSession, root: str) -> DataFrame:
    return cl_ops.country_average_rainfall(cumulative_rainfall(spark, root))


COUNTRY_AVERAGE_RAINFALL_SQL = f"""
select country_name, max(csum_rain) as cumm_rainfall, count(*) as years,
       cast(max(csum_rain) as double) / cast(count(*) as double) as average_rainfall
from ({CUMULATIVE_RAINFALL_SQL}) group by country_name
"""


def match_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Average rainfall attached to map regions by name, with a match status."""
    return cl_ops.match_country_names(country_average_rainfall(spark, root).select(
        "country_name", "average_rainfall"), tables.map_regions(spark, root))


def _name_key_sql(c: str) -> str:
    return f"upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


MATCH_COUNTRY_NAMES_SQL = f"""
with a as ({COUNTRY_AVERAGE_RAINFALL_SQL})
select a.country_name, a.average_rainfall, r.region_id, r.region_name,
       case when a.country_name is not null and r.region_id is not null then 'matched'
            when r.region_id is null then 'value_only' else 'region_only' end as match_status
from a full outer join map_regions r on {_name_key_sql("a.country_name")} = {_name_key_sql("r.region_name")}
"""


def rainfall_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each country's average rainfall in one of nine equal-width classes."""
    return cl_ops.rainfall_classes(country_average_rainfall(spark, root))


RAINFALL_CLASSES_SQL = f"""
with a as ({COUNTRY_AVERAGE_RAINFALL_SQL}),
b as (select min(average_rainfall) as lo, max(average_rainfall) as hi from a)
select country_name, average_rainfall,
       cast(case when average_rainfall is null then null
                 when average_rainfall = lo or hi = lo then 1
                 else least(greatest(ceil(((average_rainfall - lo) / (hi - lo)) * 9), 1), 9) end as integer) as class
from a, b
"""


def world_rainfall_map(spark: SparkSession, root: str) -> DataFrame:
    """The rainfall map table: regions and countries with value, status and class."""
    return cl_ops.world_rainfall_map(country_average_rainfall(spark, root), tables.map_regions(spark, root))


WORLD_RAINFALL_MAP_SQL = f"""
with k as ({RAINFALL_CLASSES_SQL})
select k.country_name, k.average_rainfall, r.region_id, r.region_name,
       case when k.country_name is not null and r.region_id is not null then 'matched'
            when r.region_id is null then 'value_only' else 'region_only' end as match_status,
       k.class
from k full outer join map_regions r on {_name_key_sql("k.country_name")} = {_name_key_sql("r.region_name")}
"""


def station_monthly_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean TMAX/TMIN per station minus its long-term mean for that month."""
    return cl_ops.station_monthly_anomalies(tables.daily(spark, root))


STATION_MONTHLY_ANOMALIES_SQL = with_parsed("""
, monthly as (
  select id, year(obs_date) as year, month(obs_date) as month,
         sum(value) filter (where element = 'TMAX') as xs, count(*) filter (where element = 'TMAX') as xn,
         sum(value) filter (where element = 'TMIN') as ns, count(*) filter (where element = 'TMIN') as nn
  from pdaily where element in ('TMAX', 'TMIN') and obs_date is not null and value is not null
  group by 1, 2, 3),
clim as (
  select id, month, case when sum(xn) > 0 then sum(xs) / sum(xn) end as clim_tmax,
         case when sum(nn) > 0 then sum(ns) / sum(nn) end as clim_tmin
  from monthly group by 1, 2)
select m.id, m.year, m.month,
       case when xn > 0 then xs / xn end as mean_tmax, case when nn > 0 then ns / nn end as mean_tmin,
       c.clim_tmax, c.clim_tmin,
       case when xn > 0 then xs / xn end - c.clim_tmax as tmax_anomaly,
       case when nn > 0 then ns / nn end - c.clim_tmin as tmin_anomaly
from monthly m join clim c on c.id = m.id and c.month = m.month
""".replace("\n, monthly", ", monthly", 1), "pdaily")


def snow_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Snow-cover days, first and last snow day and total snowfall per station and season."""
    return cl_ops.snow_season_summary(tables.daily(spark, root), tables.stations(spark, root))


SNOW_SEASON_SUMMARY_SQL = with_parsed("""
, hemisphere as (select id, max(latitude) < 0 as southern from pstations where id is not null group by id),
days as (
  select id, obs_date, max(value) filter (where element = 'SNWD') as depth,
         sum(value) filter (where element = 'SNOW') as snowfall
  from pdaily where element in ('SNOW', 'SNWD') and obs_date is not null and value is not null
  group by 1, 2)
select d.id,
       case when coalesce(h.southern, false) then year(d.obs_date)
            when month(d.obs_date) >= 7 then year(d.obs_date) else year(d.obs_date) - 1 end as season,
       min(d.obs_date) filter (where d.depth > 0) as first_snow_day,
       max(d.obs_date) filter (where d.depth > 0) as last_snow_day,
       count(*) filter (where d.depth > 0) as snow_cover_days,
       sum(d.snowfall) as total_snowfall
from days d left join hemisphere h on h.id = d.id group by 1, 2
""".replace("\n, hemisphere", ", hemisphere", 1), "pstations", "pdaily")


def station_record_days(spark: SparkSession, root: str) -> DataFrame:
    """Days that set a new TMAX high or TMIN low for their station."""
    return cl_ops.station_record_days(tables.daily(spark, root))


STATION_RECORD_DAYS_SQL = with_parsed("""
, days as (
  select id, element, obs_date,
         case when element = 'TMAX' then max(value) else min(value) end as value
  from pdaily where element in ('TMAX', 'TMIN') and obs_date is not null and value is not null
  group by 1, 2, 3),
running as (
  select *, case when element = 'TMAX'
                 then max(value) over (partition by id, element order by obs_date
                                       rows between unbounded preceding and 1 preceding)
                 else min(value) over (partition by id, element order by obs_date
                                       rows between unbounded preceding and 1 preceding) end as previous_record
  from days)
select id, element, obs_date, value, previous_record from running
where previous_record is not null
  and ((element = 'TMAX' and value > previous_record) or (element = 'TMIN' and value < previous_record))
""".replace("\n, days", ", days", 1), "pdaily")


def station_daily_normals(spark: SparkSession, root: str) -> DataFrame:
    """Each station's mean TMAX, TMIN and PRCP per calendar day over 1991 to 2020."""
    return cl_ops.station_daily_normals(tables.daily(spark, root))


STATION_DAILY_NORMALS_SQL = with_parsed("""
select id, cast(month(obs_date) as integer) as month, cast(day(obs_date) as integer) as day,
       avg(value) filter (where element = 'TMAX') as mean_tmax,
       avg(value) filter (where element = 'TMIN') as mean_tmin,
       avg(value) filter (where element = 'PRCP') as mean_prcp,
       coalesce(list_sort(list(distinct year) filter (where element = 'TMAX')), []) as tmax_years,
       coalesce(list_sort(list(distinct year) filter (where element = 'TMIN')), []) as tmin_years,
       coalesce(list_sort(list(distinct year) filter (where element = 'PRCP')), []) as prcp_years
from pdaily where element in ('TMAX', 'TMIN', 'PRCP') and value is not null
  and obs_date between date '1991-01-01' and date '2020-12-31'
group by 1, 2, 3
""", "pdaily")


def heat_wave_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each station's runs of three or more days above its 90th percentile for the month."""
    return cl_ops.heat_wave_spells(tables.daily(spark, root))


HEAT_WAVE_SPELLS_SQL = with_parsed("""
, days as (
  select id, obs_date, month(obs_date) as month, max(value) as value from pdaily
  where element = 'TMAX' and obs_date is not null and value is not null group by 1, 2),
ranked as (
  select id, month, value, count(*) over (partition by id, month order by value) as up_to,
         count(*) over (partition by id, month) as n from days),
limits as (select id, month, min(value) as threshold from ranked where 10 * up_to >= 9 * n group by 1, 2),
hot as (
  select d.id, d.obs_date,
         d.obs_date - cast(row_number() over (partition by d.id order by d.obs_date) as integer) as run
  from days d join limits l on l.id is not distinct from d.id and l.month = d.month where d.value > l.threshold)
select id, min(obs_date) as start_date, max(obs_date) as end_date, count(*) as days
from hot group by id, run having count(*) >= 3
""".replace("\n, days", ", days", 1), "pdaily")
