"""CSV state-vector lines: header-driven mapping, quoting and quarantine, checked against SQL."""

from __future__ import annotations

import os

from skyframe.jobs import lines as line_jobs
from tests.compare import assert_same_bag

STANDARD = ("alert,baroaltitude,callsign,geoaltitude,heading,icao24,lastcontact,lastposupdate,lat,lon,"
            "onground,spi,squawk,time,velocity,vertrate")
REORDERED = ("time,icao24,lat,lon,velocity,heading,vertrate,callsign,onground,alert,spi,squawk,"
             "baroaltitude,geoaltitude,lastposupdate,lastcontact")

# Made-up CSV files for the test: one in file order with carriage returns, one in another column order
# with quoted callsigns, plus blank lines, a repeated header, a short line and a trailing comma.
FILE_A = [
    STANDARD + "\r",
    "false,100.0,ABC1  ,110.5,90.0,140023,1936139039.5,1936139039.2,10.5,20.5,false,false,0123,1936139040,200.0,0.0\r",
    "true,NaN,,NaN,,14e512,,,NaN,1.0,true,false,,1936139041,,\r",
    "\r",
    STANDARD + "\r",
    "false,100.0,SHORT,110.5\r",
    "false,1,X,1,1,abc123,1,1,1,1,false,false,7700,1936139042,1,1,\r",
    "false,1,X,1,1,,1,1,1,1,false,false,7700,1936139043,1,1\r",
    "maybe,x1,Y,1e3,inf,abc124,1,1,1,1,no,true,1,notatime,1,1",
]
FILE_B = [
    REORDERED,
    '1936160000,"0a0001",45.0,-99.0,170.5,10.0,-1.5,"ZRV,582 ",false,false,false,"6671",3642.36,3802.38,1936159999.1,1936159999.5',
    '1936160001,"",45.0,-99.0,170.5,10.0,-1.5,"",false,false,false,"",,,,',
    "",
    '1936160002,0a0002,45.0,-99.0,170.5,10.0,-1.5,"A,B,C",false,false,false,1200,1,2,3',
]


def _write_lines(spark, tmp_dir):
    rows = [("states_2031-05-10-01.111.csv", i + 1, t) for i, t in enumerate(FILE_A)]
    rows += [("states_2031-05-10-14.222.csv", i + 1, t) for i, t in enumerate(FILE_B)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    df.coalesce(1).write.parquet(os.path.join(tmp_dir, "state_lines.parquet"))
    return tmp_dir


def test_lines_match_sql(spark, tmp_dir):
    d = _write_lines(spark, tmp_dir)
    assert assert_same_bag(line_jobs.read_state_lines(spark, d), line_jobs.READ_STATE_LINES_SQL, d) == 6
    assert assert_same_bag(line_jobs.csv_line_quarantine(spark, d), line_jobs.CSV_LINE_QUARANTINE_SQL, d) == 6
    assert assert_same_bag(line_jobs.drop_null_ids(spark, d), line_jobs.DROP_NULL_IDS_SQL, d) == 4


def test_fields_follow_the_header(spark, tmp_dir):
    d = _write_lines(spark, tmp_dir)
    rows = {(r.file, r.line_no): r for r in line_jobs.read_state_lines(spark, d).collect()}
    a = rows[("states_2031-05-10-01.111.csv", 2)]
    assert (a.icao24, a.squawk, a.callsign, a.time, a.hour) == ("140023", "0123", "ABC1  ", 1936139040, 1936141200)
    b = rows[("states_2031-05-10-14.222.csv", 2)]
    assert (b.icao24, b.callsign, b.squawk, b.baroaltitude, b.lastcontact, b.hour) == (
        "0a0001", "ZRV,582 ", "6671", 3642.36, 1936159999.5, 1936188000)
    bad = rows[("states_2031-05-10-01.111.csv", 9)]
    assert (bad.alert, bad.baroaltitude, bad.geoaltitude, bad.onground, bad.spi, bad.time) == (
        None, None, 1000.0, None, True, None)
    reasons = sorted((r.file[-7:-4], r.line_no, r.reason) for r in line_jobs.csv_line_quarantine(spark, d).collect())
    assert reasons == [("111", 4, "blank"), ("111", 5, "header"), ("111", 6, "field_count"),
                       ("111", 7, "field_count"), ("222", 4, "blank"), ("222", 5, "field_count")]
