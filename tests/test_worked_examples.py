"""Profiles, summaries and spans on small made-up tables with results worked out by hand."""

import datetime as dt
import itertools
import random

import pytest

from stationlab.operators import climate, inventory, stations, updates
from stationlab.sources.daily import RAW_DAILY_SCHEMA, parse_daily
from stationlab.sources.tables import UPDATE_SCHEMA

STATION_SCHEMA = ("id string, latitude double, longitude double, elevation double, state string, "
                  "name string, gsn_flag string, hcn_crn_flag string, wmo_id string, country_code string")


def _daily(spark, rows):
    """rows: (id, date, element, value) text tuples."""
    full = [(i, d, e, v, None, None, None, None) for i, d, e, v in rows]
    return parse_daily(spark.createDataFrame(full, RAW_DAILY_SCHEMA))


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_country_coverage(spark):
    daily = _daily(spark, [("NZ1", "20190101", "TMAX", "1"), ("NZ1", "20210101", "TMAX", "1"),
                           ("NZ9", "bad", "TMAX", "1"), ("XX1", "20200101", "PRCP", "1")])
    listed = spark.createDataFrame(
        [(i, 0.0, 0.0, 0.0, None, i, None, None, None, i[:2]) for i in ("NZ1", "NZ2", "NZ2", "AU1")], STATION_SCHEMA)
    countries = spark.createDataFrame([("NZ", "New Zealand"), ("FJ", "Fiji")], "code string, name string")
    assert _rows(stations.country_coverage_summary(daily, listed, countries)) == {
        ("NZ", "New Zealand", 2, 2, 3, 2019, 2021), ("FJ", "Fiji", 0, 0, 0, None, None),
        ("AU", None, 1, 0, 0, None, None), ("XX", None, 0, 1, 1, 2020, 2020)}


def test_inventory_spans_beside_observed_spans(spark):
    claimed = spark.createDataFrame([("A", "TMAX", 1990, 2000), ("A", "TMAX", 1980, 1985), ("A", "PRCP", 1990, 1991),
                                     (None, "TMAX", 1, 2)],
                                    "id string, element string, first_year int, last_year int")
    daily = _daily(spark, [("A", "19950101", "TMAX", "1"), ("A", "20050101", "TMAX", "x"), ("B", "20000101", "SNOW", "1")])
    assert _rows(inventory.inventory_daily_span_check(claimed, daily)) == {
        ("A", "TMAX", 1980, 2000, 1995, 2005), ("A", "PRCP", 1990, 1991, None, None),
        ("B", "SNOW", None, None, 2000, 2000)}


def test_yearly_precipitation_counts_days(spark):
    daily = _daily(spark, [("A", "20200101", "PRCP", "3"), ("A", "20200101", "PRCP", "4"), ("A", "20200102", "PRCP", "0"),
                           ("A", "20200103", "PRCP", "x"), ("A", "20200104", "SNOW", "9")])
    assert _rows(climate.station_yearly_precipitation(daily)) == {("A", 2020, 7.0, 2, 1)}


def test_trend_slope_needs_three_years(spark):
    yearly = spark.createDataFrame([("A", 2000, 1.0), ("A", 2001, 3.0), ("A", 2003, 7.0), ("A", 2004, None),
                                    ("B", 2000, 1.0), ("B", 2001, 2.0)], "id string, year int, avg_tmax double")
    row, = climate.station_tmax_trend_slope(yearly).collect()
    assert (row.id, row.years) == ("A", 3)
    assert row.mean_tmax == pytest.approx(11 / 3) and row.slope_per_year == pytest.approx(2.0)


def test_monthly_climatology_pools_years_and_stations(spark):
    daily = _daily(spark, [("NZ1", "20190105", "TMAX", "10"), ("NZ2", "20200106", "TMAX", "20"), ("NZ2", "20200107", "TMAX", "60"),
                           ("NZ1", "20200201", "PRCP", "5"), ("AU1", "20200101", "TMIN", "1")])
    assert _rows(climate.country_monthly_climatology(daily)) == {
        ("NZ", 1, 30.0, None, None), ("NZ", 2, None, None, 5.0), ("AU", 1, None, 1.0, None)}


def test_feed_lateness_counts_redelivered_messages_once(spark):
    utc = dt.timezone.utc

    def message(n, published, day):
        return (n, published, "upsert", "A", day, "TMAX", "1", None, None, None, None)

    late = message(1, dt.datetime(2020, 3, 31, 23, 30, tzinfo=utc), "20200229")   # 31 days
    feed = spark.createDataFrame([late, late, message(2, dt.datetime(2020, 3, 31, tzinfo=utc), "20200301"),   # 30 days
                                  message(3, dt.datetime(2020, 4, 1, tzinfo=utc), "nonsense")], UPDATE_SCHEMA)
    assert _rows(updates.update_feed_lateness(feed)) == {("2020-03", 2, 1, 31), ("2020-04", 1, 0, None)}
