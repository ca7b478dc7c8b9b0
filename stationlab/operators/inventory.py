"""Station inventory: element sets, year spans and element counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.constants import CORE_ELEMENTS, TEMPERATURE_ELEMENTS


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Per station id: sorted distinct elements, first and last year, element lines.

    The element set of one station is bounded by the number of element
    codes, so collecting it per group stays small.
    """
    return inventory.groupBy("id").agg(
        F.sort_array(F.collect_set("element")).alias("elements"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.count("element").alias("element_count"),
    )


def _lines_per_station(inventory: DataFrame, condition, name: str) -> DataFrame:
    return inventory.where(condition).groupBy("id").agg(F.count(F.lit(1)).alias(name))


def core_element_counts(inventory: DataFrame) -> DataFrame:
    """Core-element lines per station; stations without any are absent."""
    return _lines_per_station(inventory, F.col("element").isin(*CORE_ELEMENTS), "core_elements")


def other_element_counts(inventory: DataFrame) -> DataFrame:
    """Lines of non-core, non-NULL elements per station."""
    cond = F.col("element").isNotNull() & ~F.col("element").isin(*CORE_ELEMENTS)
    return _lines_per_station(inventory, cond, "other_elements")


def temperature_element_counts(inventory: DataFrame) -> DataFrame:
    cond = F.col("element").isin(*TEMPERATURE_ELEMENTS)
    return _lines_per_station(inventory, cond, "temperature_elements")


def stations_with_all_core(inventory: DataFrame) -> DataFrame:
    """Stations with exactly five core lines (lines are counted, not elements)."""
    return core_element_counts(inventory).where(F.col("core_elements") == 5)


def inventory_daily_span_check(inventory: DataFrame, daily: DataFrame) -> DataFrame:
    """Claimed inventory years next to the years present in the observations.

    Both sides are reduced to one row per (id, element) before the full
    outer join, so the join never sees raw observations.
    """
    claimed = (inventory.where(F.col("id").isNotNull() & F.col("element").isNotNull())
               .groupBy("id", "element")
               .agg(F.min("first_year").alias("inv_first_year"),
                    F.max("last_year").alias("inv_last_year")))
    seen = (daily.where(F.col("year").isNotNull()).groupBy("id", "element")
            .agg(F.min("year").alias("obs_first_year"), F.max("year").alias("obs_last_year")))
    return claimed.join(seen, ["id", "element"], "full").select(
        "id", "element", "inv_first_year", "inv_last_year", "obs_first_year", "obs_last_year")
