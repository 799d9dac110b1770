"""Trip file loads: the parser against a character-level model, and the load laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import loads
from ridgeline.sources import trip_csv
from ridgeline.sources.trip_csv import WIDE_COLUMNS, parse_lines, split_fields
from tests import csv_model as model
from tests.conftest import assert_same, normalise

# Made-up lines covering the dirty cases: quotes, doubled quotes, escaped commas,
# padding, short and long rows, bad numbers, a header, both time formats and ';'.
ODD_LINES = [
    '312,"2018-01-01 15:52:11.0000","2018-01-01 15:57:23.0000",3825,"Straße 7 & Reed St",40.75,-73.94,2056,"A ""B"" C",40.6,-73.9,25287,"Annual Member","Subscriber",1997,1',
    '  612 ,"3/4/2018 18:17:02","3/4/2018 18:20:38",36,Reed\\, St,40.6,-73.9,,,,,9,Annual\\, Member,Customer,1980,2',
    '100,2019-02-30 00:00:00,2019-03-01 00:00:00,1,a,1,1,2,b,2,2,3,c,d,1990,1',
    '100,2019-02-01 00:00:00,2019-03-01 00:00:00,1,a,1,1,2,b,2,2,3x,c,d,1990,1',
    'tripduration,starttime,stoptime,start station id,name,lat,lon,end id,name,lat,lon,bikeid,membership,usertype,birth year,gender',
    '5,"2020-01-01 00:00:00","2020-01-01 00:00:05",1,"",,,2',
    '5,"2020-01-01 00:00:00","2020-01-01 00:00:05",1,"x",1.5,2.5,2,"y",3,4,7,"m","u",1990,1,extra,fields',
    '1245;"2021-12-26 15:20:06.0000";"2021-12-26 15:40:51.0000";3999,"W 112 St",40.8,-73.9,1685,"W 83",40.8,-74.0,18362,"Plan","Subscriber",1983,2',
    '"7","2020-05-05 05:05:05.5","2020-05-05 05:06:05",+3,"  padded  ",.5,-1e1,4,"q\\,r",0,0,8,"","Customer",1970,0',
]


def test_parser_matches_character_model(spark, sf01):
    table = [r.line for r in spark.read.parquet(f"{sf01}/trip_lines.parquet").select("line").collect()]
    lines = table + ODD_LINES
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n long, line string")
    got = {r.n: (r.accepted, tuple(r[c] for c in WIDE_COLUMNS))
           for r in parse_lines(df).select("n", "accepted", *WIDE_COLUMNS).collect()}
    for i, line in enumerate(lines):
        ok, values = model.parse(line)
        assert got[i][0] == ok, line
        if ok:
            assert normalise([got[i][1]]) == normalise([values]), line


def test_listing_matches_sql(spark, sf01, duck):
    got = loads.stage_file_listing(spark, sf01).collect()
    assert_same(got, duck.sql(loads.STAGE_FILE_LISTING_SQL).fetchall())


def _rows(df):
    return normalise(df.select(*WIDE_COLUMNS).collect())


@pytest.fixture(scope="module")
def full_load(spark, sf01):
    return _rows(loads.trips_csv_load(spark, sf01))


def test_full_load_keeps_accepted_lines_of_every_landing(spark, sf01, full_load):
    raw = spark.read.parquet(f"{sf01}/trip_lines.parquet").collect()
    expected = [v for ok, v in (model.parse(r.line) for r in raw) if ok]
    assert full_load == normalise(expected)


def test_incremental_and_truncate_reload_equal_one_full_load(spark, sf01, full_load):
    assert _rows(loads.trips_incremental_load(spark, sf01)) == full_load
    assert _rows(loads.trips_truncate_reload(spark, sf01)) == full_load


@pytest.mark.parametrize("duration,start", [
    ("+7", "2019-12-31 23:59:59"), ("-3", "12/31/2019 23:59:59"), ("1.0", "2019-12-31 23:59:59"),
    ("1e3", "2019-12-31 23:59:59"), ("9223372036854775808", "2019-12-31 23:59:59"),
    ("5", "2019-1-05 00:00:00"), ("5", "2019-12-31 23:59:59.1234567"), ("5", " 2019-12-31 23:59:59 "),
    ("5", "2019-02-29 00:00:00"), ("5", "2020-02-29 00:00:00.5"), ("5", "1/2/2019 3:04:05"),
    ("5", "2019-12-31T23:59:59"), (" 12 ", "1/2/2019 03:04:05"), ("", ""), ("5", "2019-12-31 24:00:00"),
])
def test_number_and_time_fields_match_model(spark, duration, start):
    line = f'{duration},"{start}",,1,"a",1.5,2.5,2,"b",3,4,9,"m","u",1990,1'
    df = spark.createDataFrame([(line,)], "line string")
    row = parse_lines(df).select("accepted", *WIDE_COLUMNS).first()
    ok, values = model.parse(line)
    assert row.accepted == ok
    if ok:
        assert normalise([tuple(row[c] for c in WIDE_COLUMNS)]) == normalise([values])


def test_fields_split_like_the_model(spark):
    """Lines with unclosed, doubled and very many quotes, made up for the test."""
    rng = random.Random(8)
    lines = ['a,"b', '"a""', '"a"",b', 'x"y,z"w,v', '""",', "\\,a\\b,", '"\\,",c', "", ",", "\u0001,b", '"",""""', '"' + '""' * 100_000 + '",end', "a,b\n"]
    lines += ["".join(rng.choice('ab",\\ ') for _ in range(rng.randint(1, 14))) for _ in range(500)]
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select("line", split_fields(F.col("line")).alias("f")).collect()
    for row in rows:
        assert row.f == model.split(row.line), row.line[:80]


def test_one_large_file_is_numbered_by_many_tasks(spark, tmp_path):
    from ridgeline.sources.files import read_landed_lines
    (tmp_path / "in").mkdir()
    lines = [f"line {i} " + "x" * (i % 50) for i in range(20_000)]
    (tmp_path / "in" / "one.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "in" / "two.csv").write_text("a\n\nb")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        found = read_landed_lines(spark, str(tmp_path / "in"), str(tmp_path / "in")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(r.file_path, r.line_number, r.line) for r in found} == {
        *(("one.csv", i, line) for i, line in enumerate(lines, 1)), ("two.csv", 1, "a"), ("two.csv", 2, ""), ("two.csv", 3, "b")}
    assert len(found) == 20_003


def test_long_time_fractions_are_cut(spark):
    times = ["2019-01-02 03:04:05.1234567", "2019-01-02 03:04:05.123456789", "2019-01-02 03:04:05", "2019-01-02 03:04:05.12345x789"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(trip_csv._timestamp(F.col("t"))).collect()
    assert [r[0] and r[0].microsecond for r in rows] == [123456, 123456, 0, None]
