"""Loading the named tables of a data folder.

A data folder holds one Parquet table per source: ``daily``,
``daily_updates``, ``station_lines``, ``inventory_lines``,
``country_lines``, ``state_lines`` and ``map_regions``. These helpers return
raw or parsed views; every later step stays lazy, so Catalyst pushes
filters and column pruning into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType)

from stationlab.session import table_path
from stationlab.sources import daily as daily_source
from stationlab.sources import fixed_width

UPDATE_SCHEMA = StructType([
    StructField("update_id", LongType(), True),
    StructField("published_at", TimestampType(), True),
    StructField("action", StringType(), True),
    *[StructField(c, StringType(), True) for c in daily_source.RAW_COLUMNS],
])

MAP_REGION_SCHEMA = StructType([
    StructField("region_id", LongType(), True),
    StructField("region_name", StringType(), True),
    StructField("continent", StringType(), True),
    StructField("iso_a3", StringType(), True),
])


def daily_raw(spark: SparkSession, root: str) -> DataFrame:
    return daily_source.read_daily_raw(spark, table_path(root, "daily"))


def daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_source.parse_daily(daily_raw(spark, root))


def daily_updates(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(UPDATE_SCHEMA).parquet(table_path(root, "daily_updates"))


def map_regions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MAP_REGION_SCHEMA).parquet(table_path(root, "map_regions"))


def lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    return fixed_width.read_lines(spark, table_path(root, name))


def stations(spark: SparkSession, root: str) -> DataFrame:
    return fixed_width.parse_stations(lines(spark, root, "station_lines"))


def states(spark: SparkSession, root: str) -> DataFrame:
    return fixed_width.parse_states(lines(spark, root, "state_lines"))


def countries(spark: SparkSession, root: str) -> DataFrame:
    return fixed_width.parse_countries(lines(spark, root, "country_lines"))


def inventory(spark: SparkSession, root: str) -> DataFrame:
    return fixed_width.parse_inventory(lines(spark, root, "inventory_lines"))
