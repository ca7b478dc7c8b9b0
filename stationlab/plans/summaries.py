"""Monthly station summaries that are kept current as corrections arrive.

The stored table is partitioned by year. A batch of corrections names the
observations it changes, so only the station-months with such observations are
computed again, and only the files of their years are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from stationlab.operators import updates as upd_ops
from stationlab.operators.climate import monthly_summaries
from stationlab.operators.key_sets import among
from stationlab.operators.observations import rows_of_years
from stationlab.plans.parsed_sql import with_parsed
from stationlab.plans.updates import APPLY_DAILY_UPDATES_SQL
from stationlab.session import fresh_output_path, materialize
from stationlab.sources import sinks, tables
from stationlab.sources.daily import parse_daily

SUMMARY_SCHEMA = StructType([
    StructField("id", StringType()), StructField("year", IntegerType()), StructField("month", IntegerType()),
    *[StructField(c, DoubleType()) for c in ("mean_tmax", "mean_tmin", "total_prcp")],
    *[StructField(c, LongType()) for c in ("tmax_days", "tmin_days", "prcp_days")]])


@dataclass(frozen=True)
class SummaryPaths:
    decisions: str
    summaries: str


def read_monthly_summaries(spark: SparkSession, paths: SummaryPaths) -> DataFrame:
    return sinks.read_partitions(spark, paths.summaries, SUMMARY_SCHEMA).select(*SUMMARY_SCHEMA.names)


def publish_corrections(spark: SparkSession, daily_raw: DataFrame, updates: DataFrame, paths: SummaryPaths) -> None:
    """Bring the stored summaries up to date with a batch of corrections; the first batch computes them all.

    ``daily_raw`` is the uncorrected table. What earlier batches decided is kept
    beside the summaries. A batch that is published again, also after a run that
    failed half-way, changes nothing that it should not.
    """
    incoming = upd_ops.deciding_messages(updates)
    versions = sinks.committed_versions(spark, paths.decisions)
    if versions:
        current = spark.read.parquet(f"{paths.decisions}/v={versions[-1]}")
        incoming_all = upd_ops.merge_decisions(current, incoming)
    else:
        incoming_all = incoming.select(*upd_ops.MESSAGE_COLUMNS)
    stored = sinks.commit_version(incoming_all, paths.decisions, (versions or [0])[-1] + 1)
    decisions = spark.read.parquet(stored)

    if not sinks.path_exists(spark, f"{paths.summaries}/_SUCCESS"):
        corrected = upd_ops.apply_decisions(daily_raw, decisions)
        sinks.write_partitioned_by(monthly_summaries(parse_daily(corrected)), paths.summaries, "year")
        return

    month = F.substring("date", 1, 6).alias("touched_month")
    touched = materialize(incoming.select("id", month).distinct(), "touched-months")
    years = [r.year for r in touched.select(F.substring("touched_month", 1, 4).try_cast("int").alias("year"))
             .where(F.col("year").isNotNull()).distinct().collect()]
    if not years:
        return

    def of_touched(rows: DataFrame) -> DataFrame:
        perhaps, _ = among(rows_of_years(rows, years).withColumn("touched_month", month), touched, ["id", "touched_month"])
        return perhaps.join(touched, ["id", "touched_month"], "left_semi").drop("touched_month")

    renewed = monthly_summaries(parse_daily(upd_ops.apply_decisions(of_touched(daily_raw), of_touched(decisions))))
    same_month = F.concat(F.lpad(F.col("year").cast("string"), 4, "0"), F.lpad(F.col("month").cast("string"), 2, "0"))
    others = (read_monthly_summaries(spark, paths).where(F.col("year").isin(*years)).withColumn("touched_month", same_month)
              .join(touched, ["id", "touched_month"], "left_anti").drop("touched_month"))
    # Stored apart first: the table must not be read while its partitions are replaced.
    sinks.replace_partitions(materialize(others.unionByName(renewed), "renewed-years"), paths.summaries, "year", years)


def publish_monthly_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Every station's monthly summary from corrected observations.

    Published with all corrections before the feed's last month, then brought up to
    date with that month's.
    """
    base = fresh_output_path(spark, "monthly_summaries")
    paths = SummaryPaths(decisions=f"{base}/decisions", summaries=f"{base}/summaries")
    daily, updates = tables.daily_raw(spark, root), tables.daily_updates(spark, root)
    last = updates.agg(F.date_trunc("month", F.max("published_at"))).first()[0]
    for batch in (updates.where(F.col("published_at") < F.lit(last)), updates.where(F.col("published_at") >= F.lit(last))):
        publish_corrections(spark, daily, batch, paths)
    return read_monthly_summaries(spark, paths)


PUBLISH_MONTHLY_SUMMARIES_SQL = f"with daily as ({APPLY_DAILY_UPDATES_SQL}),\n" + with_parsed("""
, days as (
  select id, element, obs_date, avg(value) as value from pdaily
  where element in ('TMAX', 'TMIN', 'PRCP') and obs_date is not null and value is not null
    and coalesce(quality_flag not in ('D', 'G', 'I', 'K', 'L', 'M', 'N', 'O', 'R', 'S', 'T', 'W', 'X', 'Z'), true)
  group by id, element, obs_date)
select id, cast(year(obs_date) as integer) as year, cast(month(obs_date) as integer) as month,
       avg(value) filter (where element = 'TMAX') as mean_tmax, avg(value) filter (where element = 'TMIN') as mean_tmin,
       sum(value) filter (where element = 'PRCP') as total_prcp, count(*) filter (where element = 'TMAX') as tmax_days,
       count(*) filter (where element = 'TMIN') as tmin_days, count(*) filter (where element = 'PRCP') as prcp_days
from days group by 1, 2, 3
""".replace("\n, days", ", days", 1), "pdaily").removeprefix("with ")
