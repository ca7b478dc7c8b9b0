"""Fixed-width metadata files sliced into typed columns.

Each file is plain text with one record per line. A layout lists each field's
1-based inclusive character positions and its kind. Slicing is one ``select``
of ``substring``/``trim`` expressions, so it is a narrow map over the scan:
no shuffle, and the text splits across tasks like any line-based file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.columns import blank_to_null, country_code, parse_decimal, parse_integer


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    end: int
    kind: str = "string"  # string, double or int

    def expr(self, line: Column) -> Column:
        text = blank_to_null(F.substring(line, self.start, self.end - self.start + 1))
        if self.kind == "double":
            text = parse_decimal(text)
        elif self.kind == "int":
            text = parse_integer(text)
        return text.alias(self.name)


# Field positions of the four metadata files.
STATION_LAYOUT = (
    Field("id", 1, 11),
    Field("latitude", 13, 20, "double"),
    Field("longitude", 22, 30, "double"),
    Field("elevation", 32, 37, "double"),
    Field("state", 39, 40),
    Field("name", 42, 71),
    Field("gsn_flag", 73, 75),
    Field("hcn_crn_flag", 77, 79),
    Field("wmo_id", 81, 85),
)
STATE_LAYOUT = (Field("code", 1, 2), Field("name", 4, 50))
COUNTRY_LAYOUT = (Field("code", 1, 2), Field("name", 4, 50))
INVENTORY_LAYOUT = (
    Field("id", 1, 11),
    Field("latitude", 13, 20, "double"),
    Field("longitude", 22, 30, "double"),
    Field("element", 32, 35),
    Field("first_year", 37, 40, "int"),
    Field("last_year", 42, 45, "int"),
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a metadata file as a one-column ``line`` table.

    Text files and folders are read with the text source; a Parquet table
    with a ``line`` column is read as is.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line")
    return spark.read.text(path).select(F.col("value").alias("line"))


def slice_fixed_width(lines: DataFrame, layout: tuple[Field, ...], column: str = "line") -> DataFrame:
    """One row per line with the layout's fields, trimmed and typed.

    Positions past the end of a short line are empty; every empty field is
    NULL; numbers that do not parse are NULL.
    """
    line = F.col(column)
    return lines.select(*[f.expr(line) for f in layout])


def parse_stations(lines: DataFrame) -> DataFrame:
    """Station lines to station fields plus ``country_code``."""
    return slice_fixed_width(lines, STATION_LAYOUT).withColumn("country_code", country_code("id"))


def parse_states(lines: DataFrame) -> DataFrame:
    return slice_fixed_width(lines, STATE_LAYOUT)


def parse_countries(lines: DataFrame) -> DataFrame:
    return slice_fixed_width(lines, COUNTRY_LAYOUT)


def parse_inventory(lines: DataFrame) -> DataFrame:
    return slice_fixed_width(lines, INVENTORY_LAYOUT)


def read_fixed_width(spark: SparkSession, path: str, layout: tuple[Field, ...]) -> DataFrame:
    return slice_fixed_width(read_lines(spark, path), layout)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    return parse_stations(read_lines(spark, path))


def read_states(spark: SparkSession, path: str) -> DataFrame:
    return parse_states(read_lines(spark, path))


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    return parse_countries(read_lines(spark, path))


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    return parse_inventory(read_lines(spark, path))
