"""Monthly anomalies, snow seasons, record days and network coverage on small hand-made tables."""

import datetime as dt

import pytest

from stationlab.operators import climate, stations
from stationlab.sources.daily import RAW_DAILY_SCHEMA, parse_daily

STATION_SCHEMA = ("id string, latitude double, longitude double, elevation double, state string, "
                  "name string, gsn_flag string, hcn_crn_flag string, wmo_id string, country_code string")


def _daily(spark, rows):
    """rows: (id, date, element, value) text tuples."""
    full = [(i, d, e, v, None, None, None, None) for i, d, e, v in rows]
    return parse_daily(spark.createDataFrame(full, RAW_DAILY_SCHEMA))


def _stations(spark, rows):
    """rows: (id, latitude, gsn_flag, hcn_crn_flag)."""
    full = [(i, lat, 0.0, 1.0, None, f"S {i}", g, h, None, i[:2] if i else None) for i, lat, g, h in rows]
    return spark.createDataFrame(full, STATION_SCHEMA)


def test_monthly_anomaly_weights_observations_and_keeps_missing_element(spark):
    rows = [("A", "20190105", "TMAX", "10"), ("A", "20190106", "TMAX", "20"),
            ("A", "20200107", "TMAX", "40"),
            ("A", "20200108", "TMIN", "-5"),
            ("A", "20200109", "TMIN", "x"),          # unparseable, ignored
            ("A", "20200210", "TMAX", "7")]
    got = {(r.year, r.month): r for r in climate.station_monthly_anomalies(_daily(spark, rows)).collect()}
    assert set(got) == {(2019, 1), (2020, 1), (2020, 2)}
    jan19, jan20, feb20 = got[(2019, 1)], got[(2020, 1)], got[(2020, 2)]
    # January climatology: (10 + 20 + 40) / 3 observations.
    assert jan19.clim_tmax == pytest.approx(70 / 3) and jan20.clim_tmax == pytest.approx(70 / 3)
    assert jan19.tmax_anomaly == pytest.approx(15 - 70 / 3)
    assert jan20.tmax_anomaly == pytest.approx(40 - 70 / 3)
    assert jan19.mean_tmin is None and jan19.tmin_anomaly is None and jan19.clim_tmin == -5
    assert jan20.tmin_anomaly == 0
    assert feb20.tmax_anomaly == 0 and feb20.clim_tmin is None


def test_snow_season_boundaries_and_hemisphere(spark):
    rows = [("N1", "20190630", "SNWD", "5"),        # season 2018
            ("N1", "20190701", "SNWD", "0"),        # season 2019, no cover
            ("N1", "20191201", "SNWD", "30"), ("N1", "20191201", "SNOW", "12"),
            ("N1", "20191201", "SNWD", "30"),       # repeated row: one day
            ("N1", "20200315", "SNWD", "2"), ("N1", "20200315", "SNOW", "3"),
            ("S1", "20190630", "SNWD", "40"), ("S1", "20190801", "SNWD", "10"),
            ("S1", "20190802", "SNOW", "4"),
            ("X1", "20200101", "SNOW", "1")]        # not listed: northern
    st = _stations(spark, [("N1", 45.0, None, None), ("S1", -45.0, None, None), ("S1", None, None, None)])
    got = {(r.id, r.season): r for r in climate.snow_season_summary(_daily(spark, rows), st).collect()}
    assert set(got) == {("N1", 2018), ("N1", 2019), ("S1", 2019), ("X1", 2019)}
    n18, n19 = got[("N1", 2018)], got[("N1", 2019)]
    assert n18.first_snow_day == n18.last_snow_day == dt.date(2019, 6, 30)
    assert n18.total_snowfall is None
    assert (n19.first_snow_day, n19.last_snow_day) == (dt.date(2019, 12, 1), dt.date(2020, 3, 15))
    assert n19.snow_cover_days == 2 and n19.total_snowfall == 15
    s19 = got[("S1", 2019)]
    assert (s19.first_snow_day, s19.last_snow_day, s19.snow_cover_days) == (
        dt.date(2019, 6, 30), dt.date(2019, 8, 1), 2)
    assert s19.total_snowfall == 4
    x = got[("X1", 2019)]
    assert x.snow_cover_days == 0 and x.first_snow_day is None and x.total_snowfall == 1


def _brute_force_records(rows):
    per_day = {}
    for i, d, e, v in rows:
        try:
            x = float(v)
        except ValueError:
            continue
        key = (i, e, d)
        per_day[key] = x if key not in per_day else (max if e == "TMAX" else min)(per_day[key], x)
    out = set()
    for i, e, d in per_day:
        earlier = [x for (i2, e2, d2), x in per_day.items() if (i2, e2) == (i, e) and d2 < d]
        if not earlier:
            continue
        best = max(earlier) if e == "TMAX" else min(earlier)
        x = per_day[(i, e, d)]
        if (e == "TMAX" and x > best) or (e == "TMIN" and x < best):
            out.add((i, e, d, x, best))
    return out


def test_record_days_match_brute_force(spark):
    rows = [("A", "20200101", "TMAX", "10"), ("A", "20200102", "TMAX", "12"),
            ("A", "20200103", "TMAX", "12"),            # tie: not a record
            ("A", "20200104", "TMAX", "5"), ("A", "20200104", "TMAX", "13"),   # day's highest counts
            ("A", "20200105", "TMAX", "bad"),
            ("A", "20200101", "TMIN", "0"), ("A", "20200102", "TMIN", "-1"),
            ("A", "20200103", "TMIN", "3"), ("A", "20200103", "TMIN", "-4"),   # day's lowest counts
            ("B", "19991231", "TMAX", "1"), ("B", "20000101", "TMAX", "2"),
            ("B", "20000101", "TMAX", "2"),
            ("C", "20200101", "PRCP", "99")]
    got = {(r.id, r.element, r.obs_date.strftime("%Y%m%d"), r.value, r.previous_record)
           for r in climate.station_record_days(_daily(spark, rows)).collect()}
    assert got == _brute_force_records(rows)
    assert ("A", "TMAX", "20200104", 13.0, 12.0) in got and len(got) == 5


def test_network_coverage_counts_each_station_once(spark):
    st = _stations(spark, [("USA1", 1.0, "GSN", "HCN"), ("USA1", 1.0, "GSN", "HCN"),
                           ("USA2", 1.0, None, "CRN"), ("NZA3", 1.0, "GSN", None),
                           ("NZA4", 1.0, None, None)])
    daily = _daily(spark, [("USA1", "20200101", "TMAX", "1"), ("USA1", "20200102", "TMAX", "1"),
                           ("NZA4", "20200101", "TMAX", "1"), ("ZZA9", "20200101", "TMAX", "1")])
    got = {(r.country_code, r.network): (r.stations, r.reporting_stations)
           for r in stations.network_coverage_by_country(st, daily).collect()}
    assert got == {("US", "GSN"): (1, 1), ("US", "HCN"): (1, 1), ("US", "CRN"): (1, 0),
                   ("NZ", "GSN"): (1, 0)}


def test_daily_normals_use_the_span_only(spark):
    rows = [("A", "19910229", "TMAX", "99"),        # not a day
            ("A", "19901231", "TMAX", "99"), ("A", "20210101", "TMAX", "99"),
            ("A", "19910101", "TMAX", "10"), ("A", "20200101", "TMAX", "20"), ("A", "20200101", "TMAX", "20"),
            ("A", "20000101", "PRCP", "4"), ("A", "20000229", "TMIN", "-9999"), ("A", "20000301", "TMIN", "x")]
    got = {(r.month, r.day): r for r in climate.station_daily_normals(_daily(spark, rows)).collect()}
    assert set(got) == {(1, 1), (2, 29)}
    new_year, leap = got[(1, 1)], got[(2, 29)]
    assert new_year.mean_tmax == pytest.approx(50 / 3) and new_year.mean_prcp == 4 and new_year.mean_tmin is None
    assert (new_year.tmax_years, new_year.tmin_years, new_year.prcp_years) == ([1991, 2020], [], [2000])
    assert leap.mean_tmin == -9999 and leap.tmin_years == [2000]
    with pytest.raises(ValueError):
        climate.station_daily_normals(_daily(spark, rows), 1900, 2000)


def test_heat_waves_run_over_month_ends_and_stop_at_gaps(spark):
    day = dt.date(2019, 1, 1)
    hot = {dt.date(2019, 1, 30), dt.date(2019, 1, 31), dt.date(2019, 2, 1),           # over the month's end
           dt.date(2019, 3, 10), dt.date(2019, 3, 11),                                # too short
           dt.date(2019, 5, 10), dt.date(2019, 5, 11), dt.date(2019, 5, 13)}          # a day without temperature between
    rows = []
    for _ in range(181):
        if day != dt.date(2019, 5, 12):
            rows += [("A", f"{day:%Y%m%d}", "TMAX", "300" if day in hot else "100"), ("A", f"{day:%Y%m%d}", "TMAX", "90")]
        day += dt.timedelta(1)
    got = climate.heat_wave_spells(_daily(spark, rows + rows)).collect()
    assert [tuple(r) for r in got] == [("A", dt.date(2019, 1, 30), dt.date(2019, 2, 1), 3)]
    # Nine of ten days may not exceed the threshold, so the tenth is hot and an equal one is not.
    ten = [("B", f"201907{i:02}", "TMAX", str(i)) for i in range(1, 11)]
    assert [r.days for r in climate.heat_wave_spells(_daily(spark, ten), min_days=1).collect()] == [1]
