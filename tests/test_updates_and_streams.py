"""Correction-feed merge laws, streaming restarts, and stored-table round trips."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from stationlab.operators import climate, updates as upd
from stationlab.plans import jobs, summaries
from stationlab.sources import daily as daily_source
from stationlab.sources import tables
from stationlab.streaming import ingest, updates as stream_updates
from tests.compare import diff


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _msg(uid, ts, action, key, value, otime=None):
    return (uid, dt.datetime(2024, 1, 1) + dt.timedelta(days=ts), action, *key, value, None, None, "S", otime)


@pytest.fixture(scope="module")
def small(spark):
    daily = spark.createDataFrame([
        ("A", "20200101", "TMAX", "1", None, None, None, None),
        ("A", "20200101", "TMAX", "1", None, None, None, None),
        ("B", "20200101", "TMAX", "2", None, None, None, None),
        ("C", "20200101", "TMAX", "3", None, None, None, None),
        ("E", "20200101", "TMAX", "5", None, None, None, None)], daily_source.RAW_DAILY_SCHEMA)
    ka, kb, kc, kd = (("A", "20200101", "TMAX"), ("B", "20200101", "TMAX"), ("C", "20200101", "TMAX"),
                      ("D", "20200101", "TMAX"))
    msgs = [_msg(1, 1, "update", ka, "10"), _msg(2, 3, "update", ka, "11", "0700"),
            _msg(3, 2, "update", ka, "12"),                       # older, arrives later
            _msg(4, 1, "delete", kb, None), _msg(5, 1, "update", kb, "20"),  # same time: larger id wins
            _msg(6, 1, "delete", kc, None), _msg(6, 1, "delete", kc, None),  # redelivered copy
            _msg(7, 4, "insert", kd, "40")]
    updates = spark.createDataFrame(msgs, tables.UPDATE_SCHEMA)
    return daily, updates


def test_apply_updates_rules(spark, small):
    daily, updates = small
    got = sorted(_rows(upd.apply_daily_updates(daily, updates)), key=str)
    assert got == sorted([("A", "20200101", "TMAX", "11", None, None, "S", "0700"),
                          ("B", "20200101", "TMAX", "20", None, None, "S", None),
                          ("D", "20200101", "TMAX", "40", None, None, "S", None),
                          ("E", "20200101", "TMAX", "5", None, None, None, None)], key=str)


def test_apply_updates_idempotent_and_order_free(spark, small):
    daily, updates = small
    once = upd.apply_daily_updates(daily, updates)
    twice = upd.apply_daily_updates(once, updates)
    shuffled = upd.apply_daily_updates(daily, updates.orderBy(F.rand(3)).repartition(3))
    assert diff(once.collect(), twice.collect()) is None
    assert diff(once.collect(), shuffled.collect()) is None


def test_update_stream_with_restart_equals_batch(spark, small, tmp_path):
    daily, updates = small
    src = tmp_path / "feed"
    base = str(tmp_path / "out")
    paths = stream_updates.UpdatePaths(state=f"{base}/state", daily=f"{base}/daily", checkpoint=f"{base}/ckpt")
    # The newest messages arrive first; older ones come in later files.
    ordered = updates.orderBy(F.col("published_at").desc()).collect()
    parts = [ordered[:3], ordered[3:6], ordered[6:]]
    for i, part in enumerate(parts[:2]):
        spark.createDataFrame(part, tables.UPDATE_SCHEMA).coalesce(1).write.parquet(str(src / f"f{i}"))
    # First run sees two files, then stops.
    stream_updates.run_update_stream(spark, str(src) + "/*", daily, paths, max_files_per_trigger=1)
    spark.createDataFrame(parts[2], tables.UPDATE_SCHEMA).coalesce(1).write.parquet(str(src / "f2"))
    # A restart with the same checkpoint picks up only the new file.
    state = stream_updates.run_update_stream(spark, str(src) + "/*", daily, paths, max_files_per_trigger=1)
    expected = upd.deciding_messages(updates)
    assert diff(state.collect(), expected.select(*state.columns).collect()) is None
    merged = stream_updates.read_merged_daily(spark, paths)
    assert diff(merged.collect(), upd.apply_daily_updates(daily, updates).collect()) is None


def test_ingest_stream_restart_equals_conversion(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    raw = tables.daily_raw(spark, root)
    src = tmp_path / "incoming"
    rows = raw.collect()
    random.Random(1).shuffle(rows)
    thirds = [rows[i::3] for i in range(3)]
    base = str(tmp_path / "ingest")
    paths = ingest.IngestPaths(table=f"{base}/daily", checkpoint=f"{base}/ckpt")
    for i, part in enumerate(thirds):
        spark.createDataFrame(part, daily_source.RAW_DAILY_SCHEMA).coalesce(1).write.parquet(str(src / f"b{i}"))
        ingest.run_daily_ingest(spark, str(src) + "/*", paths, max_files_per_trigger=1)
    # Running again with nothing new adds nothing.
    got = ingest.run_daily_ingest(spark, str(src) + "/*", paths)
    classified = daily_source.classify_daily(raw)
    assert diff(got.collect(), daily_source.valid_rows(classified).collect()) is None
    quarantine = jobs.read_quarantined_daily(spark, paths.table)
    assert diff(quarantine.collect(), daily_source.invalid_rows(classified).collect()) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conversion_rerun_replaces(spark, data_dir, tmp_path, folder):
    raw = tables.daily_raw(spark, os.path.join(data_dir, folder))
    out = str(tmp_path / "conv")
    jobs.convert_daily_to_parquet_to(spark, raw, out)
    again = jobs.convert_daily_to_parquet_to(spark, raw, out)
    classified = daily_source.classify_daily(raw)
    assert diff(again.collect(), daily_source.valid_rows(classified).collect()) is None
    rejected = jobs.read_quarantined_daily(spark, out)
    assert diff(rejected.collect(), daily_source.invalid_rows(classified).collect()) is None
    assert jobs.read_converted_daily(spark, out).count() == again.count()


def test_conversion_without_valid_rows(spark, data_dir, tmp_path):
    raw = tables.daily_raw(spark, os.path.join(data_dir, "sf0.001")).limit(3).withColumn("value", F.lit("oops"))
    assert jobs.convert_daily_to_parquet_to(spark, raw, str(tmp_path / "bad")).count() == 0
    assert {r.value for r in jobs.read_quarantined_daily(spark, str(tmp_path / "bad")).collect()} == {"oops"}
    assert jobs.convert_daily_to_parquet_to(spark, raw.limit(0), str(tmp_path / "none")).count() == 0


def test_export_round_trip_keeps_text(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    out = str(tmp_path / "export")
    got = jobs.export_country_temperatures_to(spark, root, out)
    expected = (tables.daily_raw(spark, root).where(F.col("id").startswith("NZ")
                                                    & F.col("element").isin("TMAX", "TMIN")))
    norm = [tuple(None if v == "" else v for v in r) for r in got.drop("year").collect()]
    exp = [tuple(None if v == "" else v for v in r) for r in expected.collect()]
    assert sorted(norm, key=str) == sorted(exp, key=str)
    with pytest.raises(Exception):
        jobs.export_country_temperatures_to(spark, root, out)
    stations_means, trend = jobs.temperature_report(got)
    assert stations_means.count() > 0 and trend.count() > 0


def _aged(folder, days):
    """Date every file in ``folder`` back, as a copy that keeps its timestamps would."""
    for path in folder.rglob("*"):
        if path.is_file():
            old = path.stat().st_mtime - days * 86400
            os.utime(path, (old, old))


def test_streams_store_files_with_old_timestamps_once(spark, small, data_dir, tmp_path):
    daily, updates = small
    raw = tables.daily_raw(spark, os.path.join(data_dir, "sf0.001")).limit(60).collect()
    base = str(tmp_path / "out")
    ingest_paths = ingest.IngestPaths(table=f"{base}/ingested", checkpoint=f"{base}/c1")
    feed_paths = stream_updates.UpdatePaths(state=f"{base}/state", daily=f"{base}/daily", checkpoint=f"{base}/c2")
    messages = updates.collect()
    for i, days in enumerate((0, 400)):
        files, feed = tmp_path / "files" / f"f{i}", tmp_path / "feed" / f"f{i}"
        spark.createDataFrame(raw[i::2], daily_source.RAW_DAILY_SCHEMA).coalesce(1).write.parquet(str(files))
        spark.createDataFrame(messages[i::2], tables.UPDATE_SCHEMA).coalesce(1).write.parquet(str(feed))
        _aged(files, days)
        _aged(feed, days)
        ingest.run_daily_ingest(spark, str(tmp_path / "files") + "/*", ingest_paths)
        state = stream_updates.run_update_stream(spark, str(tmp_path / "feed") + "/*", daily, feed_paths)
    assert spark.read.parquet(ingest_paths.table).count() == len(raw)
    assert diff(state.collect(), upd.deciding_messages(updates).select(*state.columns).collect()) is None


def test_daily_table_is_current_after_every_batch(spark, small, tmp_path):
    daily, updates = small
    messages = updates.collect()
    paths = stream_updates.UpdatePaths(*(str(tmp_path / n) for n in ("state", "daily", "checkpoint")))
    merge = stream_updates._merge_batch(spark, daily, paths)
    for batch_id in (0, 1, 1):  # the last one is replayed, as after a lost commit entry
        merge(spark.createDataFrame(messages[batch_id::2], tables.UPDATE_SCHEMA), batch_id)
        seen = spark.createDataFrame([m for i in range(batch_id + 1) for m in messages[i::2]], tables.UPDATE_SCHEMA)
        stored = stream_updates.read_merged_daily(spark, paths)
        assert diff(stored.collect(), upd.apply_daily_updates(daily, seen).collect()) is None


def _files(folder):
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_batch_leaves_files_of_other_years(spark, tmp_path):
    rows = [(f"S{i}", f"{2010 + i}0301", "TMAX", "5") + (None,) * 4 for i in range(4)] + [("S9", "someday", "TMAX", "5") + (None,) * 4]
    daily = spark.createDataFrame(rows, daily_source.RAW_DAILY_SCHEMA)
    paths = stream_updates.UpdatePaths(*(str(tmp_path / n) for n in ("state", "daily", "checkpoint")))
    merge = stream_updates._merge_batch(spark, daily, paths)
    batches = [[_msg(1, 1, "insert", ("S1", "20110302", "TMAX"), "10")], [_msg(2, 2, "delete", ("S2", "20120301", "TMAX"), None)],
               [_msg(3, 3, "update", ("S9", "someday", "TMAX"), "7")], [_msg(4, 4, "insert", ("S2", "20120305", "TMAX"), "10")]]
    before, seen = {}, []
    for batch_id, (batch, kept) in enumerate(zip(batches, [0, 4, 4, 4])):
        merge(spark.createDataFrame(batch, tables.UPDATE_SCHEMA), batch_id)
        seen += batch
        want = upd.apply_daily_updates(daily, spark.createDataFrame(seen, tables.UPDATE_SCHEMA))
        assert diff(stream_updates.read_merged_daily(spark, paths).collect(), want.collect()) is None
        after = _files(tmp_path / "daily")
        assert len(before.items() & after.items()) == kept
        before = after


def test_summaries_stay_equal_to_a_rebuild(spark, tmp_path):
    rows = [(f"S{i % 3}", f"{2010 + i % 4}{1 + i % 2:02}{1 + i % 28:02}", element, str(i)) + (None,) * 4
            for i in range(200) for element in ("TMAX", "PRCP")]
    daily = spark.createDataFrame(rows, daily_source.RAW_DAILY_SCHEMA)
    paths = summaries.SummaryPaths(str(tmp_path / "decisions"), str(tmp_path / "summaries"))
    gone = [_msg(10 + i, 5, "delete", (r[0], r[1], r[2]), None) for i, r in enumerate(rows) if r[1][:4] == "2013"]
    batches = [[_msg(1, 1, "insert", ("S7", "20110302", "TMAX"), "10")], [_msg(2, 2, "update", ("S1", "20120301", "TMAX"), "99")],
               [_msg(2, 2, "update", ("S1", "20120301", "TMAX"), "99")], gone, [_msg(3, 3, "insert", ("S1", "nonsense", "TMAX"), "10")],
               [_msg(4, 6, "insert", ("S1", "20130101", "TMAX"), "10")]]
    seen, before = [], {}
    for batch, changed in zip(batches, [{"2010", "2011", "2012", "2013"}, {"2012"}, {"2012"}, {"2013"}, set(), {"2013"}]):
        summaries.publish_corrections(spark, daily, spark.createDataFrame(batch, tables.UPDATE_SCHEMA), paths)
        seen += batch
        corrected = upd.apply_daily_updates(daily, spark.createDataFrame(seen, tables.UPDATE_SCHEMA))
        want = climate.monthly_summaries(daily_source.parse_daily(corrected))
        assert diff(summaries.read_monthly_summaries(spark, paths).collect(), want.collect()) is None
        after = _files(tmp_path / "summaries")
        assert {name[5:9] for name, _ in after.items() - before.items()} == changed
        before = after


def test_history_rebuilds_the_table_of_any_moment(spark, small):
    daily, updates = small
    history = upd.observation_history(daily, updates).cache()
    moments = [r[0] for r in updates.select("published_at").distinct().orderBy("published_at").collect()]
    for moment in (moments[0] - dt.timedelta(1), moments[0], moments[len(moments) // 2], moments[-1]):
        want = upd.apply_daily_updates(daily, updates.where(F.col("published_at") <= F.lit(moment)))
        assert diff(upd.daily_as_of(history, moment).collect(), want.collect()) is None


def test_temperature_report_stores_both_tables(spark, data_dir, tmp_path):
    stations, trend = jobs.country_temperature_report_to(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "r"))
    assert stations.count() > 0 and set(stations.columns) == {"id", "year", "avg_tmax", "avg_tmin"}
    assert trend.count() == stations.select("year").distinct().count()
