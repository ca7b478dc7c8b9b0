"""Meaning of counts, joins, means, classes and flags, on small hand-made tables."""

import pytest

from stationlab.operators import climate, inventory, observations, stations
from stationlab.sources.daily import RAW_DAILY_SCHEMA, parse_daily

STATION_SCHEMA = ("id string, latitude double, longitude double, elevation double, state string, "
                  "name string, gsn_flag string, hcn_crn_flag string, wmo_id string, country_code string")


def _stations(spark, rows):
    full = [(r[0], 0.0, 0.0, 1.0, r[1], f"S {r[0]}", None, None, None, r[0][:2] if r[0] else None)
            for r in rows]
    return spark.createDataFrame(full, STATION_SCHEMA)


def _daily(spark, rows):
    """rows: (id, date, element, value) text tuples."""
    full = [(i, d, e, v, None, None, None, None) for i, d, e, v in rows]
    return parse_daily(spark.createDataFrame(full, RAW_DAILY_SCHEMA))


def test_non_core_excludes_null_element(spark):
    inv = spark.createDataFrame([("A", "TMAX"), ("A", "TAVG"), ("A", None)], "id string, element string")
    assert [tuple(r) for r in inventory.other_element_counts(inv).collect()] == [("A", 1)]
    assert [tuple(r) for r in inventory.core_element_counts(inv).collect()] == [("A", 1)]


def test_country_without_station_gets_null_and_null_state_group(spark):
    countries = spark.createDataFrame([("NZ", "New Zealand"), ("ZZ", "Nowhere")], "code string, name string")
    st = _stations(spark, [("NZA1", None), ("NZA2", None), ("USA3", "CA")])
    counts = {r.code: r.stations for r in stations.countries_with_station_count(countries, st).collect()}
    assert counts == {"NZ": 2, "ZZ": None}
    per_state = {r.state: r.stations for r in stations.stations_per_state(st).collect()}
    assert per_state == {None: 2, "CA": 1}


def test_state_join_keeps_only_us(spark):
    states = spark.createDataFrame([("CA", "California")], "code string, name string")
    st = _stations(spark, [("USA1", "CA"), ("USA2", "ZZ"), ("CAX3", "CA"), ("USA4", None)])
    got = {r.id: r.state_name for r in stations.stations_with_state(st, states).collect()}
    assert got == {"USA1": "California", "USA2": None, "USA4": None}


def test_tmin_more_than_tmax_counts(spark):
    rows = [("A", "20200101", "TMIN", "1"),
            ("A", "20200102", "TMIN", "1"), ("A", "20200102", "TMAX", "1"),
            ("A", "20200103", "TMIN", "1"), ("A", "20200103", "TMIN", "1"), ("A", "20200103", "TMAX", "1"),
            ("A", "20200104", "TMAX", "1")]
    got = sorted(r.date for r in observations.tmin_without_tmax(_daily(spark, rows)).collect())
    assert got == ["20200101", "20200103"]


def test_prefix_and_regex_extracts(spark):
    rows = [(i, "20200101", "TMAX", "1") for i in ("NZ000000001", "NZM00000002", "USNZA100003")]
    d = _daily(spark, rows)
    assert sorted(r.id for r in observations.country_temperatures(d, "NZ").collect()) == [
        "NZ000000001", "NZM00000002"]
    assert sorted(r.id for r in observations.regex_country_temperatures(d).collect()) == [
        "NZM00000002", "USNZA100003"]


def test_country_mean_weights_observations(spark):
    rows = [("NZA", "19950101", "TMAX", "10"), ("NZA", "19950102", "TMAX", "20"),
            ("NZB", "19950101", "TMAX", "60"), ("NZA", "19950101", "TMIN", "5"),
            ("NZA", "19960101", "TMIN", "5")]
    trend = climate.country_temperature_trend(observations.country_temperatures(_daily(spark, rows), "NZ"))
    assert [(r.year, r.avg_tmax, r.avg_tmin) for r in trend.collect()] == [(1995, 30.0, 5.0)]


@pytest.mark.parametrize("values, expected", [([2, 4, 6], 4.0), ([5, -3], 2.5), ([2, None, 4], 3.0)])
def test_average_rainfall_formula(spark, values, expected):
    rows = [("C", 2000 + i, v if v is None else float(v)) for i, v in enumerate(values)]
    prec = spark.createDataFrame(rows, "country_name string, year int, avg_prec double")
    avg = climate.country_average_rainfall(climate.cumulative_rainfall(prec)).first()
    assert avg.average_rainfall == pytest.approx(expected)


def test_equal_width_classes(spark):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate([0.0, 1.0, 1.5, 9.0, None])],
                               "country_name string, average_rainfall double")
    got = [r["class"] for r in climate.equal_width_classes(df, "average_rainfall").orderBy("country_name").collect()]
    assert got == [1, 1, 2, 9, None]
    same = spark.createDataFrame([("a", 3.0), ("b", 3.0)], "country_name string, average_rainfall double")
    assert [r["class"] for r in climate.equal_width_classes(same, "average_rainfall").collect()] == [1, 1]


def test_drop_flagged_keeps_null_flag(spark):
    raw = spark.createDataFrame([("A", "20200101", "TMAX", "1", None, "D", None, None),
                                 ("A", "20200101", "TMAX", "1", None, None, None, None),
                                 ("A", "20200101", "TMAX", "1", None, "d", None, None)], RAW_DAILY_SCHEMA)
    kept = observations.drop_flagged_observations(parse_daily(raw)).collect()
    assert sorted((r.quality_flag or "") for r in kept) == ["", "d"]


def test_sample_independent_of_partitioning(spark):
    rows = [(f"ID{i % 37:03d}", f"2020{i % 12 + 1:02d}01", "TMAX", str(i), None, None, None, None)
            for i in range(2000)]
    raw = spark.createDataFrame(rows, RAW_DAILY_SCHEMA)
    a = [tuple(r) for r in observations.daily_sample(raw.repartition(7), 100).collect()]
    b = [tuple(r) for r in observations.daily_sample(raw.coalesce(1), 100).collect()]
    assert a == b and len(a) == 100


def test_duplicate_keys_identical_flag(spark):
    raw = spark.createDataFrame([
        ("A", "20200101", "TMAX", "1", None, None, None, None),
        ("A", "20200101", "TMAX", "1", None, None, None, None),
        ("B", "20200101", "TMAX", "1", None, None, None, None),
        ("B", "20200101", "TMAX", "1.0", None, None, None, None),
        ("C", "20200101", "TMAX", None, None, None, None, None),
        ("C", "20200101", "TMAX", None, "T", None, None, None),
        ("D", "20200101", "TMAX", "1", None, None, None, None)], RAW_DAILY_SCHEMA)
    got = {r.id: (r.rows, r.distinct_values, r.identical)
           for r in observations.duplicate_observation_keys(raw).collect()}
    assert got == {"A": (2, 1, True), "B": (2, 1, False), "C": (2, 0, False)}


def test_match_names_trim_and_case(spark):
    values = spark.createDataFrame([("New Zealand ", 1.0), ("Atlantis", 2.0), (None, 3.0)],
                                   "country_name string, average_rainfall double")
    regions = spark.createDataFrame([(1, "NEW ZEALAND"), (2, "Mars"), (3, None)],
                                    "region_id bigint, region_name string")
    got = sorted((r.match_status, r.region_id or 0) for r in climate.match_country_names(values, regions).collect())
    assert got == [("matched", 1), ("region_only", 2), ("region_only", 3), ("value_only", 0), ("value_only", 0)]


def test_observation_counts_zero_when_empty(spark):
    d = _daily(spark, [("A", "20150101", "TMAX", "1"), ("A", "20170101", "TMAX", "1"), ("A", "2015x", "TMAX", "1")])
    got = {(r.year_from, r.year_to): r.observations for r in observations.observation_counts(d).collect()}
    assert got == {(2015, 2015): 2, (2020, 2020): 0, (2015, 2020): 3}


def test_no_python_evaluation_in_plans(spark, data_dir):
    from stationlab.plans import climate as plans
    df = plans.country_temperature_trend(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_duplicate_keys_group_null_keys_and_compare_all_columns(spark):
    rows = [("A", "20200101", "TMAX", "1", None, None, "S", None),
            ("A", "20200101", "TMAX", "1", None, None, "S", None),
            ("A", "20200102", "TMAX", "1", None, None, "S", None),
            ("A", "20200102", "TMAX", "1.0", None, None, "S", None),
            ("A", "20200103", "TMAX", "2", None, None, "S", None),
            (None, "20200104", "TMAX", "x", None, None, "S", None),
            (None, "20200104", "TMAX", "y", None, "Q", "S", None)]
    raw = spark.createDataFrame(rows, RAW_DAILY_SCHEMA)
    got = {(r.id, r.date): (r.rows, r.distinct_values, r.identical)
           for r in observations.duplicate_observation_keys(raw).collect()}
    assert got == {("A", "20200101"): (2, 1, True), ("A", "20200102"): (2, 1, False),
                   (None, "20200104"): (2, 0, False)}
