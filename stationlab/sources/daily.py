"""The daily observation table: raw reading, typed parsing and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from stationlab.functions.columns import (observation_date, observation_year, parse_value,
                                          strip_whitespace)

RAW_COLUMNS = ("id", "date", "element", "value", "measurement_flag", "quality_flag",
               "source_flag", "observation_time")

# The declared eight-column schema: every field is text as the source holds it.
RAW_DAILY_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

PARSED_COLUMNS = RAW_COLUMNS + ("obs_date", "year")


def read_daily_raw(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw daily rows from a Parquet table, with the declared schema and no inference."""
    reader = spark.read.schema(RAW_DAILY_SCHEMA)
    return reader.parquet(*path) if isinstance(path, list) else reader.parquet(path)


def read_daily_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw daily rows from headerless (optionally gzip) CSV files.

    Every path of a list must exist. Fields stay text and come back unchanged,
    line breaks and quotes (doubled in the file) included; empty text is NULL.
    Gzip files do not split, which is why the conversion job stores the
    table as Parquet once.
    """
    return _csv_reader(spark).schema(RAW_DAILY_SCHEMA).csv(path)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return (spark.read.option("header", "false").option("escape", '"').option("multiLine", "true")
            .option("nullValue", "").option("emptyValue", ""))


def read_daily_years(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """Daily rows of the chosen years, or of all, from CSV files in folders ``year=2015`` and so on.

    A chosen year without a folder is an error. ``year`` is that of the folder, so
    filters on it skip the files of other years.
    """
    names = ["*"] if years is None else years
    rows = (_csv_reader(spark).schema(StructType(RAW_DAILY_SCHEMA.fields + [StructField("year", IntegerType())]))
            .option("basePath", root).csv([f"{root.rstrip('/')}/year={name}" for name in names]))
    return parse_daily(rows, F.col("year"))


def parse_daily(raw: DataFrame, year: Column | None = None) -> DataFrame:
    """Raw daily rows plus typed ``value``, ``obs_date`` and ``year``.

    Text columns are kept exactly as given. ``value`` becomes a double when
    it is a plain decimal after removing surrounding white space; sentinels
    such as -9999 stay values. ``year`` is taken from the date text unless it is given.
    """
    return raw.select(
        "id", "date", "element", parse_value("value").alias("value"),
        "measurement_flag", "quality_flag", "source_flag", "observation_time",
        observation_date("date").alias("obs_date"),
        (observation_year("date") if year is None else year).alias("year"),
    )


def read_daily(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Parsed daily observations from a raw Parquet table."""
    return parse_daily(read_daily_raw(spark, path))


def invalid_reason(raw_value: str = "value", parsed_value: str = "parsed_value",
                   parsed_date: str = "obs_date"):
    """Why a row fails validation, or NULL when it is valid.

    The first failing rule wins: a date that is not a calendar day, then a
    missing value, then a value that is not a number.
    """
    blank = F.col(raw_value).isNull() | (strip_whitespace(raw_value) == "")
    return (F.when(F.col(parsed_date).isNull(), F.lit("bad_date"))
            .when(blank, F.lit("missing_value"))
            .when(F.col(parsed_value).isNull(), F.lit("bad_value")))


def classify_daily(raw: DataFrame) -> DataFrame:
    """Raw rows with parsed columns and a ``reason`` column (NULL when valid)."""
    return (raw.select(*RAW_COLUMNS,
                       parse_value("value").alias("parsed_value"),
                       observation_date("date").alias("obs_date"),
                       observation_year("date").alias("year"))
            .withColumn("reason", invalid_reason()))


def valid_rows(classified: DataFrame) -> DataFrame:
    """Parsed daily columns of the rows that pass validation."""
    return (classified.where(F.col("reason").isNull())
            .select("id", "date", "element", F.col("parsed_value").alias("value"),
                    "measurement_flag", "quality_flag", "source_flag", "observation_time",
                    "obs_date", "year"))


def invalid_rows(classified: DataFrame) -> DataFrame:
    """Raw columns and reason of the rows that fail validation."""
    return classified.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
