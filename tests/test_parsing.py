"""Parsing rules for fixed-width lines and daily text, on small hand-made rows."""

import datetime as dt

from pyspark.sql import Row

from stationlab.functions.columns import observation_date, observation_year, parse_value
from stationlab.sources import daily as daily_source
from stationlab.sources import fixed_width as fw

def _layout(*fields):
    """Place (start, text) pairs at their 1-based columns, padding with spaces."""
    line = ""
    for start, text in fields:
        line = line.ljust(start - 1) + text
    return line


# A made-up station line laid out like the station file.
FULL = _layout((1, "NZM00000002"), (13, "-43.5259"), (22, " 172.5500"), (32, " 123.4"), (39, "CA"),
               (42, "STATION NAME".ljust(30)), (73, "GSN"), (77, "HCN"), (81, "12345"))


def _lines(spark, *lines):
    return spark.createDataFrame([Row(line=x) for x in lines], "line string")


def test_station_line_padded_and_trimmed(spark):
    padded = FULL[:80] + "     "
    trimmed = FULL[:79]
    rows = fw.parse_stations(_lines(spark, padded, trimmed)).collect()
    assert [r.wmo_id for r in rows] == [None, None]
    assert rows[0].hcn_crn_flag == "HCN" and rows[1].hcn_crn_flag == "HCN"


def test_station_fields_and_country(spark):
    r = fw.parse_stations(_lines(spark, FULL + " trailing free text")).first()
    assert r.id == "NZM00000002" and r.country_code == "NZ"
    assert r.latitude == -43.5259 and r.longitude == 172.55 and r.elevation == 123.4
    assert r.state == "CA" and r.name == "STATION NAME" and r.gsn_flag == "GSN" and r.wmo_id == "12345"


def test_blank_and_malformed_numbers(spark):
    blank_elev = FULL[:31] + "      " + FULL[37:]
    bad_lat = FULL[:12] + "-4x.5259" + FULL[20:]
    rows = fw.parse_stations(_lines(spark, blank_elev, bad_lat, "", "AB")).collect()
    assert rows[0].elevation is None
    assert rows[1].latitude is None and rows[1].longitude == 172.55
    assert rows[2].id is None and rows[3].id == "AB" and rows[3].country_code == "AB"


def test_sentinel_elevation_kept(spark):
    line = FULL[:31] + "-999.9" + FULL[37:]
    assert fw.parse_stations(_lines(spark, line)).first().elevation == -999.9


def test_code_name_lines(spark):
    rows = fw.parse_countries(_lines(spark, "NZ New  Zealand      ", "ÅX Ålandic", "Q")).collect()
    assert [(r.code, r.name) for r in rows] == [("NZ", "New  Zealand"), ("ÅX", "Ålandic"), ("Q", None)]


def test_inventory_years(spark):
    line = "NZM00000002 -43.5259  172.5500 TMAX 2020 2010"
    short = "NZM00000002 -43.5259  172.5500 PRCP      1999"
    rows = fw.parse_inventory(_lines(spark, line, short)).collect()
    assert (rows[0].first_year, rows[0].last_year) == (2020, 2010)
    assert (rows[1].first_year, rows[1].last_year) == (None, 1999)


def _raw(spark, values, dates=None):
    dates = dates or ["20200101"] * len(values)
    rows = [(f"ID{i:09d}", d, "TMAX", v, None, None, "S", "0700") for i, (v, d) in enumerate(zip(values, dates))]
    return spark.createDataFrame(rows, daily_source.RAW_DAILY_SCHEMA)


def test_value_parsing(spark):
    values = ["1.5", "oops", " 12", "+0030", "NaN", "٣٤", "-9999", None, "12a", "", "7.", "Infinity"]
    got = [r.value for r in daily_source.parse_daily(_raw(spark, values)).collect()]
    assert got == [1.5, None, 12.0, 30.0, None, None, -9999.0, None, None, None, 7.0, None]


def test_signs_points_and_suffixes(spark):
    values = [".5", "-.5", "+.5", ".", "+", "-", "1-2", "1.2.3", "--1", "1e3", "1d", "0x10", "\t-3\n"]
    got = [r.value for r in daily_source.parse_daily(_raw(spark, values)).collect()]
    assert got == [0.5, -0.5, 0.5, None, None, None, None, None, None, None, None, None, -3.0]


def test_date_with_trailing_line_break_is_not_a_day(spark):
    rows = daily_source.parse_daily(_raw(spark, ["1"] * 3, ["20200101\n", " 20200101", "2020-1-1"])).collect()
    assert [r.obs_date for r in rows] == [None, None, None]
    assert [r.year for r in rows] == [2020, None, 2020]


def test_dates_and_years(spark):
    dates = ["20200229", "20200230", "2021011", "abcd0101", "20191231"]
    rows = daily_source.parse_daily(_raw(spark, ["1"] * 5, dates)).collect()
    assert [r.obs_date for r in rows] == [dt.date(2020, 2, 29), None, None, None, dt.date(2019, 12, 31)]
    assert [r.year for r in rows] == [2020, 2020, 2021, None, 2019]
    assert rows[0].observation_time == "0700"


def test_invalid_reasons(spark):
    raw = _raw(spark, ["1", None, "  ", "x", "2"], ["20200101", "20200101", "20200101", "20200101", "2020013"])
    classified = daily_source.classify_daily(raw)
    reasons = [r.reason for r in daily_source.invalid_rows(classified).collect()]
    assert sorted(reasons) == ["bad_date", "bad_value", "missing_value", "missing_value"]
    assert daily_source.valid_rows(classified).count() == 1


def test_overlong_numbers_are_null(spark):
    rows = spark.createDataFrame([("9" * 400,), ("-" + "9" * 400,), ("12",)], "v string")
    assert [r[0] for r in rows.select(parse_value("v")).collect()] == [None, None, 12.0]


def test_dates_and_years_take_digits_only(spark):
    texts = ["20200229", "20200230", "2020022 ", "2020022T", "2020 229", "202002+9", "+2020229", " 2020229", "2020-1-1", "12.30101",
             "00000101", "202", "2020", "\u0661\u0662\u0663\u0664", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "d string")
    found = {r.d: (str(r.day) if r.day else None, r.year) for r in rows.select(
        "d", observation_date("d").cast("string").alias("day"), observation_year("d").alias("year")).collect()}
    assert {d: day for d, (day, _) in found.items() if day} == {"20200229": "2020-02-29", "00000101": "0000-01-01"}
    assert {d for d, (_, year) in found.items() if year is None} == {"+2020229", " 2020229", "12.30101", "202", texts[13], "", None}
    assert found["00000101"][1] == 0


def test_values_too_large_for_a_double(spark):
    texts = {"9" * 308: float("9" * 308), "9" * 309: None, "-" + "9" * 400: None, "0" * 400 + "7": 7.0, "\t-1.5\r\n": -1.5,
             "1 2": None, "1e3": None, "12\u2028": None, "\x0012": None, "5d": None}
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    assert {r.v: r.x for r in rows.select("v", parse_value("v").alias("x")).collect()} == texts
