"""Loading yearly gzip CSV files, written here by hand."""

import gzip

import pytest

from stationlab.sources.daily import read_daily_years


def test_chosen_years_and_missing_year(spark, tmp_path):
    lines = {2019: 'S1,20190102,TMAX, 12,,,"a ""b"", c",0700\n', 2020: "S1,20200102,TMIN,-5,,,\\,\n" * 2}
    for year, text in lines.items():
        (tmp_path / f"year={year}").mkdir()
        with gzip.open(tmp_path / f"year={year}" / "part.csv.gz", "wt") as out:
            out.write(text)
    assert read_daily_years(spark, str(tmp_path)).count() == 3
    row, = read_daily_years(spark, str(tmp_path), [2019]).collect()
    assert (row.value, row.year, row.source_flag, row.observation_time, row.quality_flag) == (12.0, 2019, 'a "b", c', "0700", None)
    assert {r.source_flag for r in read_daily_years(spark, str(tmp_path), [2020]).collect()} == {"\\"}
    with pytest.raises(Exception):
        read_daily_years(spark, str(tmp_path), [2019, 2021]).count()


def test_filter_on_year_reads_only_its_folder(spark, tmp_path):
    for year in (2019, 2020):
        (tmp_path / f"year={year}").mkdir()
    with gzip.open(tmp_path / "year=2019" / "part.csv.gz", "wt") as out:
        out.write("S1,20190102,TMAX,12,,,,\n")
    # Made up for the test: a file that cannot be unpacked.
    (tmp_path / "year=2020" / "part.csv.gz").write_bytes(b"not gzip")
    assert [r.id for r in read_daily_years(spark, str(tmp_path)).where("year = 2019").collect()] == ["S1"]
