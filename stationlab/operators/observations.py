"""Daily observations: extracts, counts, quality and sampling.

``daily`` means parsed daily rows (``stationlab.sources.daily.parse_daily``)
unless a function says it takes raw rows. Filters use ``isin`` and
``startswith`` so that Parquet scans can push them down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.constants import (CORE_ELEMENTS, NZ_ID_PATTERN, QUALITY_FLAGS, SAMPLE_ROWS,
                                  TEMPERATURE_ELEMENTS)
from stationlab.functions.columns import observation_year, parse_value
from stationlab.sources.daily import RAW_COLUMNS


def filter_elements(daily: DataFrame, elements) -> DataFrame:
    return daily.where(F.col("element").isin(*elements))


def exclude_elements(daily: DataFrame, elements) -> DataFrame:
    """Rows of other, non-NULL elements."""
    return daily.where(F.col("element").isNotNull() & ~F.col("element").isin(*elements))


def filter_country(df: DataFrame, code: str, column: str = "id") -> DataFrame:
    """Rows whose station id starts with the country code (case-sensitive)."""
    return df.where(F.col(column).startswith(code))


def year_range_filter(lo: int, hi: int, date_col: str = "date") -> Column:
    """A Parquet-pushable superset filter for years ``lo..hi`` on the date text.

    Any text whose first four characters are a year in range sorts between
    ``str(lo)`` and ``str(hi + 1)``, so this can only skip rows that the
    exact year test would drop too.
    """
    return (F.col(date_col) >= F.lit(f"{lo:04d}")) & (F.col(date_col) < F.lit(f"{hi + 1:04d}"))


def rows_of_years(daily_raw: DataFrame, years: list[int | None]) -> DataFrame:
    """Rows dated in one of ``years``; None stands for dates without a year."""
    known, year = [year for year in years if year is not None], observation_year("date")
    if None in years:
        return daily_raw.where(year.isNull() | year.isin(known))
    return daily_raw.where(year.isin(known) & year_range_filter(min(known, default=0), max(known, default=0)))


def country_temperatures(daily: DataFrame, code: str) -> DataFrame:
    """One country's TMAX and TMIN rows with their year."""
    return (filter_elements(filter_country(daily, code), TEMPERATURE_ELEMENTS)
            .select("id", "date", "element", "value", "year"))


def regex_country_temperatures(daily: DataFrame, pattern: str = NZ_ID_PATTERN) -> DataFrame:
    """TMAX and TMIN rows whose id contains a match of an unanchored regex."""
    return (filter_elements(daily, TEMPERATURE_ELEMENTS).where(F.col("id").rlike(pattern))
            .select("id", "date", "element", "value", "year"))


def country_temperatures_raw(daily_raw: DataFrame, code: str) -> DataFrame:
    """One country's TMAX and TMIN rows: the eight raw text columns plus year."""
    return (filter_elements(filter_country(daily_raw, code), TEMPERATURE_ELEMENTS)
            .select(*RAW_COLUMNS, observation_year("date").alias("year")))


def observation_counts(daily: DataFrame, ranges=((2015, 2015), (2020, 2020), (2015, 2020))) -> DataFrame:
    """Rows per inclusive year range, all ranges in one scan.

    Returns one row per range, 0 when no row falls in it.
    """
    lo = min(a for a, _ in ranges)
    hi = max(b for _, b in ranges)
    scoped = daily.where(year_range_filter(lo, hi)).where(F.col("year").between(lo, hi))
    counts = scoped.agg(*[F.count_if(F.col("year").between(a, b)).alias(f"r{i}")
                          for i, (a, b) in enumerate(ranges)])
    rows = F.array(*[F.struct(F.lit(a).cast("int").alias("year_from"),
                              F.lit(b).cast("int").alias("year_to"),
                              F.col(f"r{i}").alias("observations"))
                     for i, (a, b) in enumerate(ranges)])
    return counts.select(F.inline(rows))


def core_observation_counts(daily: DataFrame) -> DataFrame:
    return (filter_elements(daily, CORE_ELEMENTS).groupBy("element")
            .agg(F.count(F.lit(1)).alias("observations")))


def station_day_temperature_counts(daily: DataFrame) -> DataFrame:
    """TMAX and TMIN row counts per station and date text.

    Only three narrow columns reach the shuffle.
    """
    return (filter_elements(daily, TEMPERATURE_ELEMENTS).select("id", "date", "element")
            .groupBy("id", "date")
            .agg(F.count_if(F.col("element") == "TMAX").alias("tmax_count"),
                 F.count_if(F.col("element") == "TMIN").alias("tmin_count")))


def tmin_without_tmax(daily: DataFrame) -> DataFrame:
    """Station-days with more TMIN rows than TMAX rows."""
    return station_day_temperature_counts(daily).where(F.col("tmin_count") > F.col("tmax_count"))


def tmin_without_tmax_summary(daily: DataFrame) -> DataFrame:
    return tmin_without_tmax(daily).agg(F.count(F.lit(1)).alias("station_days"),
                                        F.count_distinct("id").alias("stations"))


def year_coverage(extract: DataFrame) -> DataFrame:
    """Rows, first and last year and distinct years of an extract, in one pass."""
    return extract.agg(F.count(F.lit(1)).alias("observations"),
                       F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                       F.count_distinct("year").alias("years"))


def distinct_years(extract: DataFrame) -> DataFrame:
    """Distinct non-NULL years, ascending; the order is part of the result."""
    return extract.where(F.col("year").isNotNull()).select("year").distinct().orderBy("year")


def sample_rows(df: DataFrame, n: int, order_by) -> DataFrame:
    """The first ``n`` rows in a total order (nulls first).

    Each task keeps only its own top ``n`` before the final merge, so the
    sample is cheap and does not depend on how the input is split.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def daily_sample(daily_raw: DataFrame, n: int = SAMPLE_ROWS) -> DataFrame:
    return sample_rows(daily_raw.select(*RAW_COLUMNS), n, RAW_COLUMNS)


def element_year_counts(daily: DataFrame) -> DataFrame:
    return (daily.where(F.col("year").isNotNull()).groupBy("element", "year")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct("id").alias("stations")))


def quality_flag_counts(daily: DataFrame) -> DataFrame:
    """Rows per element and quality flag; a NULL flag is the group of passed rows."""
    return (daily.groupBy("element", "quality_flag")
            .agg(F.count(F.lit(1)).alias("observations")))


def filter_quality_flags(daily: DataFrame, flags=QUALITY_FLAGS, keep: bool = True) -> DataFrame:
    """Keep (or drop) rows flagged with one of the letters; NULL flags are never flagged."""
    flagged = F.coalesce(F.col("quality_flag").isin(*flags), F.lit(False))
    return daily.where(flagged if keep else ~flagged)


def drop_flagged_observations(daily: DataFrame, flags=QUALITY_FLAGS) -> DataFrame:
    return filter_quality_flags(daily, flags, keep=False)


def duplicate_observation_keys(daily_raw: DataFrame) -> DataFrame:
    """(id, date, element) keys reported more than once, and whether repeats disagree.

    Equal rows are counted first, which shrinks the table in one hash
    aggregation; a key is identical when a single different row is left. One
    shuffle by the key serves both steps.
    """
    keys = ["id", "date", "element"]
    different = (daily_raw.select(*RAW_COLUMNS).repartition(*keys).groupBy(*RAW_COLUMNS)
                 .agg(F.count(F.lit(1)).alias("_rows")).withColumn("parsed_value", parse_value("value")))
    return (different.groupBy(*keys)
            .agg(F.sum("_rows").alias("rows"),
                 F.size(F.collect_set("parsed_value")).cast("long").alias("distinct_values"),
                 (F.count(F.lit(1)) == 1).alias("identical"))
            .where(F.col("rows") >= 2))


def distinct_station_count(stations: DataFrame, daily_raw: DataFrame) -> DataFrame:
    listed = stations.agg(F.count_distinct("id").alias("stations")).select(
        F.lit("stations").alias("source"), "stations")
    reporting = daily_raw.agg(F.count_distinct("id").alias("stations")).select(
        F.lit("daily").alias("source"), "stations")
    return listed.unionByName(reporting)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_stations_by_year(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of reporting stations per year.

    Sketches merge map-side, so the shuffle carries one small sketch per
    year and task. With ``rsd=0.01`` estimates stay well within 5%.
    """
    return (daily.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.greatest(F.approx_count_distinct("id", rsd), F.lit(1)).alias("approx_stations")))


def approx_element_value_percentiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 per element, plus the exact row count.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank
    error is at most n/accuracy, here 0.0001·n.
    """
    pct = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (daily.where(F.col("value").isNotNull()).groupBy("element")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
            .select("element", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                    F.col("p")[2].alias("p99")))
