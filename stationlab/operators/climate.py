"""Temperature and rainfall summaries, and the data behind the rainfall map.

Means are per observation in raw source units (tenths of a degree, tenths
of a millimetre): a country mean weights every observation once rather
than averaging station means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.constants import RAINFALL_CLASSES, TEMPERATURE_ELEMENTS
from stationlab.operators.observations import drop_flagged_observations
from stationlab.operators.series import days_by_month, known


def _station_yearly_mean(daily: DataFrame, element: str, name: str) -> DataFrame:
    return (daily.where((F.col("element") == element) & F.col("year").isNotNull())
            .groupBy("id", "year").agg(F.avg("value").alias(name)))


def station_yearly_tmax(daily: DataFrame) -> DataFrame:
    return _station_yearly_mean(daily, "TMAX", "avg_tmax")


def station_yearly_tmin(daily: DataFrame) -> DataFrame:
    return _station_yearly_mean(daily, "TMIN", "avg_tmin")


def _temperature_means(extract: DataFrame, keys) -> DataFrame:
    return (extract.where(F.col("year").isNotNull() & F.col("element").isin(*TEMPERATURE_ELEMENTS))
            .groupBy(*keys)
            .agg(F.avg(F.when(F.col("element") == "TMAX", F.col("value"))).alias("avg_tmax"),
                 F.avg(F.when(F.col("element") == "TMIN", F.col("value"))).alias("avg_tmin"),
                 F.count_if(F.col("element") == "TMAX").alias("_tmax_rows"),
                 F.count_if(F.col("element") == "TMIN").alias("_tmin_rows")))


def country_temperature_trend(extract: DataFrame) -> DataFrame:
    """Yearly mean TMAX and TMIN of a country extract; years need rows of both.

    Equivalent to joining the two yearly means on year, but in one pass.
    """
    return (_temperature_means(extract, ["year"])
            .where((F.col("_tmax_rows") > 0) & (F.col("_tmin_rows") > 0))
            .select("year", "avg_tmax", "avg_tmin"))


def station_yearly_temperatures(extract: DataFrame) -> DataFrame:
    """Yearly mean TMAX and TMIN per station of an extract (NULL when absent)."""
    return _temperature_means(extract, ["id", "year"]).select("id", "year", "avg_tmax", "avg_tmin")


def country_yearly_mean(daily: DataFrame) -> DataFrame:
    """Observations and mean value per country, year and temperature element."""
    return (daily.where(F.col("element").isin(*TEMPERATURE_ELEMENTS) & F.col("year").isNotNull())
            .select(F.substring("id", 1, 2).alias("country_code"), "year", "element", "value")
            .groupBy("country_code", "year", "element")
            .agg(F.count("value").alias("observations"), F.avg("value").alias("mean_value")))


def country_monthly_climatology(daily: DataFrame) -> DataFrame:
    """Mean TMAX, TMIN and PRCP per country and calendar month over all years."""
    rows = (daily.where(F.col("obs_date").isNotNull()
                        & F.col("element").isin("TMAX", "TMIN", "PRCP"))
            .select(F.substring("id", 1, 2).alias("country_code"),
                    F.month("obs_date").alias("month"), "element", "value"))

    def mean(e):
        return F.avg(F.when(F.col("element") == e, F.col("value")))

    return (rows.groupBy("country_code", "month")
            .agg(mean("TMAX").alias("mean_tmax"), mean("TMIN").alias("mean_tmin"),
                 mean("PRCP").alias("mean_prcp")))


def station_yearly_precipitation(daily: DataFrame) -> DataFrame:
    """Yearly precipitation total, reporting days and wet days per station.

    Two plain aggregations (per day, then per year) replace two distinct
    counts, which Spark would otherwise expand into duplicated rows.
    """
    per_day = (daily.where((F.col("element") == "PRCP") & F.col("value").isNotNull()
                           & F.col("obs_date").isNotNull())
               .groupBy("id", F.year("obs_date").alias("year"), "obs_date")
               .agg(F.sum("value").alias("day_total"), F.max("value").alias("day_max")))
    return (per_day.groupBy("id", "year")
            .agg(F.sum("day_total").alias("total_prcp"),
                 F.count(F.lit(1)).alias("observed_days"),
                 F.count_if(F.col("day_max") > 0).alias("wet_days")))


def station_tmax_trend_slope(yearly_tmax: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares slope of yearly mean TMAX against year, per station."""
    return (yearly_tmax.where(F.col("avg_tmax").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("years"), F.avg("avg_tmax").alias("mean_tmax"),
                 (F.covar_pop("year", "avg_tmax") / F.var_pop("year")).alias("slope_per_year"))
            .where(F.col("years") >= min_years))


def country_yearly_precipitation(daily: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean daily PRCP per country name and year.

    Observations are summed per (code, year) before the lookup join, so the
    join and the final aggregation see one row per country and year.
    """
    per_code = (daily.where((F.col("element") == "PRCP") & F.col("value").isNotNull()
                            & F.col("year").isNotNull())
                .groupBy(F.substring("id", 1, 2).alias("code"), "year")
                .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")))
    names = F.broadcast(countries.where(F.col("code").isNotNull())
                               .select("code", F.col("name").alias("country_name")))
    return (per_code.join(names, "code", "inner").groupBy("country_name", "year")
            .agg((F.sum("total") / F.sum("n")).alias("avg_prec")))


def cumulative_rainfall(precipitation: DataFrame, order_by: str = "year") -> DataFrame:
    """Running total of ``avg_prec`` within each country, in year order.

    Each window partition is one country's years, a small bounded group.
    """
    w = (Window.partitionBy("country_name").orderBy(order_by)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (precipitation.where(F.col("avg_prec").isNotNull())
            .withColumn("csum_rain", F.sum("avg_prec").over(w)))


def country_average_rainfall(cumulative: DataFrame) -> DataFrame:
    """Largest running total divided by the number of years, per country."""
    return (cumulative.groupBy("country_name")
            .agg(F.max("csum_rain").alias("cumm_rainfall"), F.count(F.lit(1)).alias("years"))
            .withColumn("average_rainfall",
                        F.col("cumm_rainfall").cast("double") / F.col("years").cast("double")))


def _name_key(c: str):
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def match_country_names(values: DataFrame, regions: DataFrame,
                        value_cols=("average_rainfall",)) -> DataFrame:
    """Attach per-country values to map regions by trimmed, upper-cased name.

    A full outer join keeps countries without a region ('value_only') and
    regions without a country ('region_only'); NULL names match nothing.
    """
    left = values.select("country_name", *value_cols, *[c for c in values.columns
                                                         if c not in ("country_name", *value_cols)],
                         _name_key("country_name").alias("_lkey"), F.lit(True).alias("_lhs"))
    right = regions.select("region_id", "region_name", _name_key("region_name").alias("_rkey"),
                           F.lit(True).alias("_rhs"))
    joined = left.join(right, F.col("_lkey") == F.col("_rkey"), "full")
    status = (F.when(F.col("_lhs") & F.col("_rhs"), F.lit("matched"))
              .when(F.col("_lhs"), F.lit("value_only")).otherwise(F.lit("region_only")))
    extra = [c for c in values.columns if c not in ("country_name", *value_cols)]
    return joined.select("country_name", *value_cols, "region_id", "region_name",
                         status.alias("match_status"), *extra)


def equal_width_classes(df: DataFrame, column: str, n: int = RAINFALL_CLASSES,
                        name: str = "class") -> DataFrame:
    """Assign each value to one of ``n`` equal-width classes closed on the right.

    The bounds come from a one-row aggregate that is broadcast and joined on
    a constant key. The minimum (and every value when all are equal) is in
    class 1; NULL stays NULL.
    """
    x = F.col(column)
    bounds = df.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi")).withColumn("_k", F.lit(1))
    width = F.col("_hi") - F.col("_lo")
    raw = F.ceil(((x - F.col("_lo")) / width) * F.lit(n))
    klass = (F.when(x.isNull(), F.lit(None))
             .when((x == F.col("_lo")) | (width == 0), F.lit(1))
             .otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(n))))
    return (df.withColumn("_k", F.lit(1)).join(F.broadcast(bounds), "_k", "inner")
            .withColumn(name, klass.cast("int")).drop("_k", "_lo", "_hi"))


def rainfall_classes(average: DataFrame, n: int = RAINFALL_CLASSES) -> DataFrame:
    return equal_width_classes(average.select("country_name", "average_rainfall"),
                               "average_rainfall", n)


def world_rainfall_map(average: DataFrame, regions: DataFrame, n: int = RAINFALL_CLASSES) -> DataFrame:
    """Map regions and countries with average rainfall, match status and class.

    Classes are computed over all countries before matching, so unmatched
    countries still shape the class bounds; region-only rows get NULL.
    """
    classified = rainfall_classes(average, n)
    return match_country_names(classified, regions).select(
        "country_name", "average_rainfall", "region_id", "region_name", "match_status", "class")


def _safe_mean(total, n):
    return F.when(n > 0, total / n)


def station_monthly_anomalies(daily: DataFrame) -> DataFrame:
    """Monthly mean TMAX and TMIN per station, next to the station's long-term
    mean for that calendar month and the difference between them.

    Observations are summed per station, year and month first (map-side), so
    the climatology window over a station's calendar month sees one row per
    year: no window group grows with the number of observations. The
    long-term mean weights every observation once.
    """
    def total(e):
        return F.sum(F.when(F.col("element") == e, F.col("value")))

    def count(e):
        return F.count_if(F.col("element") == e)

    monthly = (daily.where(F.col("element").isin(*TEMPERATURE_ELEMENTS)
                           & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
               .groupBy("id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
               .agg(total("TMAX").alias("_xs"), count("TMAX").alias("_xn"),
                    total("TMIN").alias("_ns"), count("TMIN").alias("_nn")))
    w = Window.partitionBy("id", "month")
    mean_tmax = _safe_mean(F.col("_xs"), F.col("_xn"))
    mean_tmin = _safe_mean(F.col("_ns"), F.col("_nn"))
    clim_tmax = _safe_mean(F.sum("_xs").over(w), F.sum("_xn").over(w))
    clim_tmin = _safe_mean(F.sum("_ns").over(w), F.sum("_nn").over(w))
    return (monthly.select("id", "year", "month", mean_tmax.alias("mean_tmax"),
                           mean_tmin.alias("mean_tmin"), clim_tmax.alias("clim_tmax"),
                           clim_tmin.alias("clim_tmin"))
            .withColumn("tmax_anomaly", F.col("mean_tmax") - F.col("clim_tmax"))
            .withColumn("tmin_anomaly", F.col("mean_tmin") - F.col("clim_tmin")))


def monthly_summaries(daily: DataFrame) -> DataFrame:
    """Mean TMAX and TMIN, total PRCP and days with each, per station and month.

    Rows that failed a quality check do not count. Repeats within a day are
    averaged first, so every day weighs the same.
    """
    elements = {"TMAX": "tmax", "TMIN": "tmin", "PRCP": "prcp"}
    days = days_by_month(known(drop_flagged_observations(daily), *elements))

    def of(element):
        return F.when(F.col("element") == element, F.col("value"))

    return (days.groupBy("id", "month_start")
            .agg(F.avg(of("TMAX")).alias("mean_tmax"), F.avg(of("TMIN")).alias("mean_tmin"),
                 F.sum(of("PRCP")).alias("total_prcp"),
                 *[F.count(of(element)).alias(f"{name}_days") for element, name in elements.items()])
            .withColumns({"year": F.year("month_start"), "month": F.month("month_start")})
            .select("id", "year", "month", "mean_tmax", "mean_tmin", "total_prcp", *[f"{name}_days" for name in elements.values()]))


def snow_season_summary(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """First and last day with snow on the ground, snow-cover days and total
    snowfall per station and winter season.

    A northern-hemisphere season runs from 1 July to 30 June and is named by
    the year it starts in; a station whose listed sites all lie south of the
    equator uses the calendar year, which holds its whole winter. Unlisted
    stations count as northern. SNWD is the snow depth, SNOW the day's
    snowfall; only parsed values count.

    Rows are first reduced to one per station-day, then joined with the
    station hemisphere and summed per season.
    """
    per_day = (daily.where(F.col("element").isin("SNOW", "SNWD") & F.col("obs_date").isNotNull()
                           & F.col("value").isNotNull())
               .groupBy("id", "obs_date")
               .agg(F.max(F.when(F.col("element") == "SNWD", F.col("value"))).alias("depth"),
                    F.sum(F.when(F.col("element") == "SNOW", F.col("value"))).alias("snowfall")))
    hemisphere = (stations.where(F.col("id").isNotNull()).groupBy("id")
                  .agg((F.max("latitude") < 0).alias("southern")))
    year, month = F.year("obs_date"), F.month("obs_date")
    season = (F.when(F.col("southern"), year).when(month >= 7, year).otherwise(year - 1))
    covered = F.col("depth") > 0
    return (per_day.join(hemisphere, "id", "left").withColumn("season", season)
            .groupBy("id", "season")
            .agg(F.min(F.when(covered, F.col("obs_date"))).alias("first_snow_day"),
                 F.max(F.when(covered, F.col("obs_date"))).alias("last_snow_day"),
                 F.count_if(covered).alias("snow_cover_days"),
                 F.sum("snowfall").alias("total_snowfall")))


def station_record_days(daily: DataFrame) -> DataFrame:
    """Days on which a station beat every earlier TMAX high or TMIN low.

    A day's TMAX is its highest reported value and its TMIN its lowest. A
    record needs an earlier day to beat, so a station's first day is not
    one, and ties with the standing record are not records. The running
    record is a window over each station's earlier days; reducing rows to
    one per station, element and day before it (map-side, so repeated rows
    of a busy station collapse before the shuffle) bounds each window group
    by the number of days on record.
    """
    is_tmax = F.col("element") == "TMAX"
    per_day = (daily.where(F.col("element").isin(*TEMPERATURE_ELEMENTS)
                           & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
               .groupBy("id", "element", "obs_date")
               .agg(F.when(is_tmax, F.max("value")).otherwise(F.min("value")).alias("value")))
    earlier = (Window.partitionBy("id", "element").orderBy("obs_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    previous = F.when(is_tmax, F.max("value").over(earlier)).otherwise(F.min("value").over(earlier))
    beaten = F.when(is_tmax, F.col("value") > F.col("previous_record")).otherwise(
        F.col("value") < F.col("previous_record"))
    return (per_day.withColumn("previous_record", previous)
            .where(F.col("previous_record").isNotNull() & beaten)
            .select("id", "element", "obs_date", "value", "previous_record"))


def station_daily_normals(daily: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """Mean TMAX, TMIN and PRCP per station and calendar day over a span of years.

    The years that contributed are kept as bits of a number until the end, so
    the aggregation runs in hash maps and shuffles one small row per station
    and calendar day. A span can have at most 63 years.
    """
    if not 0 <= last_year - first_year < 63:
        raise ValueError(f"a span of 1 to 63 years is needed, not {first_year} to {last_year}")
    elements = {"TMAX": "tmax", "TMIN": "tmin", "PRCP": "prcp"}
    year_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.year("obs_date") - first_year)

    def of(element, value):
        return F.when(F.col("element") == element, value)

    def years(bits):
        return F.filter(F.sequence(F.lit(first_year), F.lit(last_year)),
                        lambda year: F.getbit(F.coalesce(bits, F.lit(0).cast("long")), year - first_year) == 1)

    # The range on the date text selects the same rows and reaches the Parquet scan.
    days = (daily.where(F.col("element").isin(*elements) & F.col("value").isNotNull() & F.col("obs_date").isNotNull()
                        & F.col("date").between(f"{first_year:04}0101", f"{last_year:04}1231"))
            .groupBy("id", F.month("obs_date").alias("month"), F.day("obs_date").alias("day"))
            .agg(*[F.avg(of(e, F.col("value"))).alias(f"mean_{name}") for e, name in elements.items()],
                 *[F.bit_or(of(e, year_bit)).alias(f"{name}_bits") for e, name in elements.items()]))
    return days.select("id", "month", "day", *[f"mean_{name}" for name in elements.values()],
                       *[years(F.col(f"{name}_bits")).alias(f"{name}_years") for name in elements.values()])


def heat_wave_spells(daily: DataFrame, percent: int = 90, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days hotter than the station's usual range for the month.

    A day's temperature is its highest TMAX. It is hot when at least ``percent``
    in a hundred of the station's days in that calendar month, over all years,
    were cooler; that is, when it exceeds the month's percentile. Windows see one
    row per station and day, so busy stations do not enlarge them.
    """
    per_day = (daily.where((F.col("element") == "TMAX") & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
               .groupBy("id", "obs_date").agg(F.max("value").alias("value"))
               .withColumn("month", F.month("obs_date")))
    month = Window.partitionBy("id", "month")
    cooler = F.rank().over(month.orderBy("value")) - 1
    hot = (per_day.select("id", "obs_date", cooler.alias("cooler"), F.count(F.lit(1)).over(month).alias("days"))
           .where(F.col("cooler") * 100 >= F.col("days") * percent))
    # Consecutive days less their row numbers give the same date.
    place = F.row_number().over(Window.partitionBy("id").orderBy("obs_date"))
    return (hot.select("id", "obs_date", F.date_sub("obs_date", place).alias("run")).groupBy("id", "run")
            .agg(F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
                 F.count(F.lit(1)).alias("days"))
            .where(F.col("days") >= min_days).drop("run"))
