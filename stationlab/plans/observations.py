"""Jobs over daily observations: reading, extracts, counts, quality and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.constants import DEFAULT_COUNTRY, NZ_ID_PATTERN
from stationlab.operators import observations as obs_ops
from stationlab.operators import profiles as prof_ops
from stationlab.plans.parsed_sql import PARSED_DAILY_SQL, with_parsed
from stationlab.sources import daily as daily_source
from stationlab.sources import tables

CORE_IN = "('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')"


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """All daily rows with typed value, observation date and year."""
    return tables.daily(spark, root)


READ_DAILY_SQL = PARSED_DAILY_SQL


def invalid_daily_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing validation with their reason: the conversion job's quarantine."""
    return daily_source.invalid_rows(daily_source.classify_daily(tables.daily_raw(spark, root)))


INVALID_DAILY_ROWS_SQL = """
with d as (
  select *,
    case when regexp_full_match(date, '[0-9]{8}') then cast(try_strptime(date, '%Y%m%d') as date) end as obs_date,
    case when regexp_full_match(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         then 1 end as value_ok
  from daily)
select id, date, element, value, measurement_flag, quality_flag, source_flag, observation_time,
       case when obs_date is null then 'bad_date'
            when value is null or regexp_replace(value, '\\s', '', 'g') = '' then 'missing_value'
            else 'bad_value' end as reason
from d where obs_date is null or value_ok is null
"""


def observation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in 2015, in 2020 and in 2015-2020, from one scan."""
    return obs_ops.observation_counts(tables.daily(spark, root))


OBSERVATION_COUNTS_SQL = with_parsed("""
select r.year_from, r.year_to, count(p.year) as observations
from (values (2015, 2015), (2020, 2020), (2015, 2020)) r(year_from, year_to)
left join pdaily p on p.year between r.year_from and r.year_to
group by r.year_from, r.year_to
""", "pdaily")


def core_observation_counts(spark: SparkSession, root: str) -> DataFrame:
    return obs_ops.core_observation_counts(tables.daily_raw(spark, root))


CORE_OBSERVATION_COUNTS_SQL = f"""
select element, count(*) as observations from daily where element in {CORE_IN} group by element
"""


def station_day_temperature_counts(spark: SparkSession, root: str) -> DataFrame:
    return obs_ops.station_day_temperature_counts(tables.daily_raw(spark, root))


STATION_DAY_TEMPERATURE_COUNTS_SQL = """
select id, date, count(*) filter (where element = 'TMAX') as tmax_count,
       count(*) filter (where element = 'TMIN') as tmin_count
from daily where element in ('TMAX', 'TMIN') group by id, date
"""


def tmin_without_tmax(spark: SparkSession, root: str) -> DataFrame:
    return obs_ops.tmin_without_tmax(tables.daily_raw(spark, root))


TMIN_WITHOUT_TMAX_SQL = f"select * from ({STATION_DAY_TEMPERATURE_COUNTS_SQL}) where tmin_count > tmax_count"


def tmin_without_tmax_summary(spark: SparkSession, root: str) -> DataFrame:
    return obs_ops.tmin_without_tmax_summary(tables.daily_raw(spark, root))


TMIN_WITHOUT_TMAX_SUMMARY_SQL = f"""
select count(*) as station_days, count(distinct id) as stations from ({TMIN_WITHOUT_TMAX_SQL})
"""


def country_temperatures(spark: SparkSession, root: str, code: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's TMAX and TMIN rows with their year (prefix match on the id)."""
    return obs_ops.country_temperatures(tables.daily(spark, root), code)


COUNTRY_TEMPERATURES_SQL = with_parsed("""
select id, date, element, value, year from pdaily
where starts_with(id, 'NZ') and element in ('TMAX', 'TMIN')
""", "pdaily")


def regex_country_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """TMAX and TMIN rows whose id contains N, Z, a capital letter and a digit."""
    return obs_ops.regex_country_temperatures(tables.daily(spark, root), NZ_ID_PATTERN)


REGEX_COUNTRY_TEMPERATURES_SQL = with_parsed("""
select id, date, element, value, year from pdaily
where regexp_matches(id, 'NZ[A-Z][0-9]') and element in ('TMAX', 'TMIN')
""", "pdaily")


def year_coverage(spark: SparkSession, root: str) -> DataFrame:
    return obs_ops.year_coverage(country_temperatures(spark, root))


YEAR_COVERAGE_SQL = f"""
select count(*) as observations, min(year) as first_year, max(year) as last_year,
       count(distinct year) as years from ({COUNTRY_TEMPERATURES_SQL})
"""


def distinct_years(spark: SparkSession, root: str) -> DataFrame:
    return obs_ops.distinct_years(country_temperatures(spark, root))


DISTINCT_YEARS_SQL = f"""
select distinct year from ({COUNTRY_TEMPERATURES_SQL}) where year is not null order by year
"""


def drop_flagged_observations(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows without a failing quality flag; NULL flags always stay."""
    return obs_ops.drop_flagged_observations(tables.daily(spark, root))


DROP_FLAGGED_OBSERVATIONS_SQL = with_parsed("""
select * from pdaily
where quality_flag is null
   or quality_flag not in ('D','G','I','K','L','M','N','O','R','S','T','W','X','Z')
""", "pdaily")


def quality_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    return obs_ops.quality_flag_counts(tables.daily_raw(spark, root))


QUALITY_FLAG_COUNTS_SQL = """
select element, quality_flag, count(*) as observations from daily group by element, quality_flag
"""


def duplicate_observation_keys(spark: SparkSession, root: str) -> DataFrame:
    return obs_ops.duplicate_observation_keys(tables.daily_raw(spark, root))


DUPLICATE_OBSERVATION_KEYS_SQL = with_parsed("""
, raw as (
  select d.*, p.value as parsed_value
  from daily d,
       lateral (select case when regexp_full_match(regexp_replace(d.value, '^\\s+|\\s+$', '', 'g'),
                                                   '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                       then cast(regexp_replace(d.value, '^\\s+|\\s+$', '', 'g') as double) end as value) p)
select id, date, element, count(*) as rows, count(distinct parsed_value) as distinct_values,
       count(distinct (value, measurement_flag, quality_flag, source_flag, observation_time)) = 1 as identical
from raw group by id, date, element having count(*) >= 2
""".replace("\n, raw", ", raw", 1), "pdaily")


def daily_sample(spark: SparkSession, root: str) -> DataFrame:
    """The first 1,000 raw rows in a total order: a reproducible development sample."""
    return obs_ops.daily_sample(tables.daily_raw(spark, root))


DAILY_SAMPLE_SQL = """
select * from daily
order by id asc nulls first, date asc nulls first, element asc nulls first, value asc nulls first,
         measurement_flag asc nulls first, quality_flag asc nulls first,
         source_flag asc nulls first, observation_time asc nulls first
limit 1000
"""


def element_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return obs_ops.element_year_counts(tables.daily(spark, root))


ELEMENT_YEAR_COUNTS_SQL = with_parsed("""
select element, year, count(*) as observations, count(distinct id) as stations
from pdaily where year is not null group by element, year
""", "pdaily")


def approx_distinct_stations_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated reporting stations per year (within 5% of the exact count)."""
    return obs_ops.approx_distinct_stations_by_year(tables.daily(spark, root))


def approx_element_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each element's values."""
    return obs_ops.approx_element_value_percentiles(tables.daily(spark, root))


def station_day_wide(spark: SparkSession, root: str) -> DataFrame:
    return prof_ops.station_day_wide(tables.daily(spark, root))


STATION_DAY_WIDE_SQL = with_parsed(f"""
select id, obs_date,
       avg(value) filter (where element = 'PRCP') as prcp,
       avg(value) filter (where element = 'SNOW') as snow,
       avg(value) filter (where element = 'SNWD') as snwd,
       avg(value) filter (where element = 'TMAX') as tmax,
       avg(value) filter (where element = 'TMIN') as tmin,
       count(*) as core_rows
from pdaily where obs_date is not null and element in {CORE_IN} group by id, obs_date
""", "pdaily")


def daily_temperature_range(spark: SparkSession, root: str) -> DataFrame:
    return prof_ops.daily_temperature_range(tables.daily(spark, root))


DAILY_TEMPERATURE_RANGE_SQL = with_parsed("""
select id, obs_date, tmax, tmin, tmax - tmin as temperature_range from (
  select id, obs_date, avg(value) filter (where element = 'TMAX') as tmax,
         avg(value) filter (where element = 'TMIN') as tmin
  from pdaily where obs_date is not null and value is not null group by id, obs_date)
where tmax is not null and tmin is not null
""", "pdaily")


def station_annual_extremes(spark: SparkSession, root: str) -> DataFrame:
    return prof_ops.station_annual_extremes(tables.daily(spark, root))


STATION_ANNUAL_EXTREMES_SQL = with_parsed("""
, t as (select id, year(obs_date) as year, element, value, obs_date from pdaily
        where obs_date is not null and value is not null and element in ('TMAX', 'TMIN'))
select id, year,
       max(value) filter (where element = 'TMAX') as max_tmax,
       arg_min(obs_date, (-value, obs_date)) filter (where element = 'TMAX') as max_tmax_date,
       min(value) filter (where element = 'TMIN') as min_tmin,
       arg_min(obs_date, (value, obs_date)) filter (where element = 'TMIN') as min_tmin_date
from t group by id, year
""".replace("\n, t as", ", t as", 1), "pdaily")


def station_element_coverage(spark: SparkSession, root: str) -> DataFrame:
    return prof_ops.station_element_coverage(tables.daily(spark, root))


STATION_ELEMENT_COVERAGE_SQL = with_parsed("""
select id, element, year, days_observed, days_in_year,
       days_observed / days_in_year as coverage from (
  select id, element, year(obs_date) as year, count(distinct obs_date) as days_observed,
         case when (year(obs_date) % 4 = 0 and year(obs_date) % 100 <> 0) or year(obs_date) % 400 = 0
              then 366 else 365 end as days_in_year
  from pdaily where obs_date is not null group by id, element, year(obs_date))
""", "pdaily")


def station_longest_gap(spark: SparkSession, root: str) -> DataFrame:
    return prof_ops.station_longest_gap(tables.daily(spark, root))


STATION_LONGEST_GAP_SQL = with_parsed("""
, d as (select distinct id, element, obs_date from pdaily where obs_date is not null),
g as (select *, date_diff('day', lag(obs_date) over w, obs_date) - 1 as gap,
             lag(obs_date) over w + 1 as gap_first_day
      from d window w as (partition by id, element order by obs_date))
select id, element, min(obs_date) as first_date, max(obs_date) as last_date,
       count(*) as observed_days,
       cast(coalesce(max(gap) filter (where gap > 0), 0) as integer) as longest_gap_days,
       arg_min(gap_first_day, (-gap, gap_first_day)) filter (where gap > 0) as gap_start
from g group by id, element
""".replace("\n, d as", ", d as", 1), "pdaily")
