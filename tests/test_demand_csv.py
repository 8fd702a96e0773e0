"""Reading the flat demand file from CSV; the rows here are made up for the test."""

import datetime as dt

from rakecast import schemas
from rakecast.sources import extract_file, files


def test_text_comes_back_and_is_typed_alike_in_any_time_zone(spark, tmp_path):
    row = ["D1", " a\n\"b\", c ", "", None, "2020-03-08 02:30:00", None, "NaT", "M", "Z/D/A", "CEMT", " 45.0", "1", "Z/D/B"]
    bad = [*row[:10], "45\n", *row[11:]]
    text = spark.createDataFrame([row, bad], schemas.DEMAND_TEXT)
    text.write.option("header", True).options(**files.PLAIN).csv(str(tmp_path / "csv"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        read = extract_file.read_demand_csv(spark, str(tmp_path / "csv"))
        assert sorted(map(repr, map(list, read.collect()))) == sorted(map(repr, (row, bad)))
        valid, quarantine = extract_file.validate(read)
        got = valid.collect()
        assert [(r.raised_at, r.qty) for r in got] == [(dt.datetime(2020, 3, 8, 2, 30), 45)]
        assert [r.reason for r in quarantine.collect()] == ["qty"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
