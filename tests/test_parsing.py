"""Line, log and JSON parsing on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
from tessera.operators.trips import split_trips

HEADER = "Trip Id,Trip  Duration,Start Station Id,Start Time,Start Station Name,End Station Id,End Time,End Station Name,Bike Id,User Type"


def _lines(spark, lines):
    return spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string"
    )


def test_trip_repairs_and_types(spark):
    # Made-up trip lines covering the repair rules.
    lines = [
        HEADER,
        "17204456415,NULL,07/19/2021 06:05,NULLARBOR Rd,88,07/19/2021 06:12,\"Old Mill\",NULL,Member\r",
        "9318804338,41,5/6/2021 8:15,Pier,88,2021-05-06 08:21:00,Dock,12,Casual",
        "10350127,833,7000,1/2/2020 7:03,A,7001,1/2/2020 7:30,B,5,Casual",
        "900000160,7239,7000,1/2/2020 7:03,A,7001,1/2/2020 7:30,B,5,Casual",
        "10000086,100,7000,03.01.2020 10:00,A,7001,1/2/2020 7:30,B,5,Casual",
        "10000087,100,7000",
        "10000088,100,7000,1/2/2020 7:03,A,7001,1/2/2020 7:30,\"B, C\",5,Casual",
    ]
    good, bad = split_trips(_lines(spark, lines))
    rows = {r.Trip_Id: r for r in good.collect()}
    assert rows[17204456].Trip__Duration == 415
    assert rows[17204456].Start_Station_Id is None and rows[17204456].Bike_Id is None
    assert rows[17204456].Start_Time == dt.datetime(2021, 7, 19, 6, 5)
    assert rows[17204456].Start_Station_Name == "NULLARBOR Rd"
    assert rows[17204456].End_Station_Name == "Old Mill"
    assert rows[17204456].User_Type == "Member"
    assert rows[9318804].Trip__Duration == 338
    assert rows[9318804].End_Time == dt.datetime(2021, 5, 6, 8, 21)
    assert rows[10350127].Trip__Duration == 833
    assert rows[900000160].Trip__Duration == 7239
    reasons = {r.line_no: r.reason for r in bad.collect()}
    # a quoted comma still splits, shifting the bike id onto text
    assert set(reasons) == {6, 7, 8}
    assert "Bike_Id" in reasons[8]
    assert "Start_Time" in reasons[6]
    assert "fewer than 10" in reasons[7]
    assert good.count() + bad.count() == len(lines) - 1


def _records(spark, payloads: list[bytes]):
    return spark.createDataFrame(
        [(p, dt.datetime(2024, 3, 4, 0, 0, i)) for i, p in enumerate(payloads)], "value binary, record_time timestamp"
    )
