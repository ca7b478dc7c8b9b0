"""Jobs over the correction feed: batch merge into daily, and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import updates as upd_ops
from stationlab.session import fresh_output_path
from stationlab.sources import sinks, tables


def apply_daily_updates_to(spark: SparkSession, daily_raw: DataFrame, updates: DataFrame,
                           table_root: str, version: int) -> DataFrame:
    """Merge the feed into daily and store the result as a new table version in one commit."""
    merged = upd_ops.apply_daily_updates(daily_raw, updates)
    path = sinks.commit_version(merged, table_root, version)
    return spark.read.parquet(path)


def apply_daily_updates(spark: SparkSession, root: str) -> DataFrame:
    """The daily table after applying every correction message."""
    return apply_daily_updates_to(spark, tables.daily_raw(spark, root), tables.daily_updates(spark, root),
                                  fresh_output_path(spark, "daily_corrected"), 1)


APPLY_DAILY_UPDATES_SQL = """
with ranked as (
  select *, row_number() over (partition by id, date, element
                               order by published_at desc, update_id desc) as rk
  from daily_updates),
decided as (select * from ranked where rk = 1)
select d.* from daily d
where not exists (select 1 from decided u where u.id = d.id and u.date = d.date and u.element = d.element)
union all
select id, date, element, value, measurement_flag, quality_flag, source_flag, observation_time
from decided where action <> 'delete'
"""


def deciding_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each corrected key's deciding message."""
    return upd_ops.deciding_messages(tables.daily_updates(spark, root))


DECIDING_MESSAGES_SQL = """
select id, date, element, update_id, published_at, action, value, measurement_flag, quality_flag,
       source_flag, observation_time
from (select *, row_number() over (partition by id, date, element
                                   order by published_at desc, update_id desc) as rk
      from daily_updates)
where rk = 1
"""


def build_observation_history_to(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Store the history of all observations; fails when the path exists."""
    history = upd_ops.observation_history(tables.daily_raw(spark, root), tables.daily_updates(spark, root))
    sinks.write_parquet(history, path)
    return spark.read.parquet(path)


def build_observation_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version each observation has had under the correction feed, with the time it was valid.

    ``updates.daily_as_of`` rebuilds the daily table of any moment from it.
    """
    return build_observation_history_to(spark, root, fresh_output_path(spark, "observation_history"))


BUILD_OBSERVATION_HISTORY_SQL = """
with m as (
  select * exclude (valid_to), lead(published_at) over (partition by id, date, element order by published_at) as valid_to
  from (select *, null as valid_to, row_number() over (partition by id, date, element, published_at
                                                       order by update_id desc) as rk from daily_updates)
  where rk = 1),
f as (select id, date, element, min(published_at) as valid_to from daily_updates group by id, date, element)
select d.*, cast(null as bigint) as update_id, cast(null as timestamptz) as valid_from, f.valid_to
from daily d left join f on d.id = f.id and d.date = f.date and d.element = f.element
union all
select id, date, element, value, measurement_flag, quality_flag, source_flag, observation_time, update_id,
       published_at as valid_from, valid_to
from m where action <> 'delete'
"""


def update_feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Messages per publication month, and how many correct days over 30 days old."""
    return upd_ops.update_feed_lateness(tables.daily_updates(spark, root))


UPDATE_FEED_LATENESS_SQL = """
with u as (select distinct on (update_id) * from daily_updates),
l as (select strftime(cast(timezone('UTC', published_at) as date), '%Y-%m') as month,
             date_diff('day',
                       case when regexp_full_match(date, '[0-9]{8}') then cast(try_strptime(date, '%Y%m%d') as date) end,
                       cast(timezone('UTC', published_at) as date)) as lateness_days
      from u)
select month, count(*) as messages, count(*) filter (where lateness_days > 30) as late_messages,
       cast(max(lateness_days) as integer) as max_lateness_days
from l group by month
"""
