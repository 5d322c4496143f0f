"""Level series and daily figures against results worked out by hand."""

import datetime as dt

from tests.fixtures import UTC
from tidewater.operators import history, series

FAULT = 2147483647  # what a broken sensor sends
HOUR, DAY = 3600, 86400


def at(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def utc(df, name):
    return df.withColumn(name, df[name].cast("long"))


def test_hours_without_readings_are_interpolated(spark):
    readings = [("a", HOUR, 8), ("a", HOUR + 9, 12), ("a", 4 * HOUR, 40), ("b", -HOUR, -1), (None, 0, 1), (None, 2 * HOUR, 2)]
    df = spark.createDataFrame(readings, "sensor_id string, ts long, vc int")
    want = sorted([("a", HOUR, 2, 10.0), ("a", 2 * HOUR, 0, 20.0), ("a", 3 * HOUR, 0, 30.0), ("a", 4 * HOUR, 1, 40.0),
                   ("b", -HOUR, 1, -1.0), (None, 0, 1, 1.0), (None, HOUR, 0, 1.5), (None, 2 * HOUR, 1, 2.0)], key=str)
    for rows_per_chunk in (2, 1000):  # a long series is spread over several tasks
        assert rows(utc(series.hourly_series(df, rows_per_chunk), "hour_start")) == want
    assert series.hourly_series(df.limit(0)).count() == 0


def test_long_gaps_are_filled(spark):
    df = spark.createDataFrame([("a", 0, 0), ("a", 5000 * HOUR, 5000)], "sensor_id string, ts long, vc int")
    got = rows(utc(series.hourly_series(df), "hour_start"))
    assert len(got) == 5001 and all(abs(level - start / HOUR) < 1e-9 for _, start, _, level in got)


def test_late_readings_restate_a_day(spark):
    readings = [("a", 5, 10, at(6)), ("a", 7, 40, at(DAY)), ("a", DAY + 1, 1, at(DAY + 2)), ("a", DAY + 5, 2, at(3)),
                ("b", 5, 7, at(3 * DAY)), (None, 9, FAULT, at(DAY)), (None, 9, 1, at(DAY - 1))]
    df = spark.createDataFrame(readings, "sensor_id string, ts long, vc int, arrival_time timestamp")
    assert rows(utc(series.restatements(df), "day_start")) == sorted(
        [("a", 0, 1, 10.0, 10, 2, 25.0, 40), ("b", 0, 0, None, None, 1, 7.0, 7), (None, 0, 1, 1.0, 1, 2, (FAULT + 1) / 2, FAULT)], key=str)


def test_errors_of_yesterdays_hour(spark):
    readings = [("a", 0, 10), ("a", 9, 20), ("a", DAY, 12), ("a", DAY + 1, 19), ("a", DAY + HOUR, 99), ("a", 3 * DAY, 5),
                ("b", 0, FAULT), ("b", DAY, -1), (None, 1, 4), (None, DAY, 4)]
    df = spark.createDataFrame(readings, "sensor_id string, ts long, vc int")
    # 12 and 19 are compared with 15; the other hours have no reading a day before.
    assert rows(utc(series.forecast_errors(df), "day_start")) == sorted(
        [("a", DAY, 2, 15.5, 15.0, 3.5), ("b", DAY, 1, -1.0, float(FAULT), FAULT + 1.0), (None, DAY, 1, 4.0, 4.0, 0.0)], key=str)


def test_history_tells_what_delivered_a_reading(spark):
    readings = spark.createDataFrame([("a", 1, 5), ("a", 1, 5), ("A", 1, 5), (None, 1, 5), ("a", 2, None)], "sensor_id string, ts long, vc int")
    lines = spark.createDataFrame([(1, "a 1 +5"), (2, "a 1 5 x"), (3, " 1 5"), (4, "a 1 5\r"), (5, "")], "line_id long, value string")
    log = [("t:0:1", "gauge-raw", "a 1 5", "committed"), ("t:0:2", "gauge-raw", "b 1 5", "aborted"), ("t:0:3", "gauge-raw", None, "committed"),
           ("t:0:3", "gauge-raw", None, "committed"), ("t:0:4", "numbers", "c 1 5", "committed")]
    records = spark.createDataFrame(log, "record_id string, topic string, value string, txn_status string")
    texts = history.landed_texts(lines, records)
    assert rows(history.consolidated(readings, texts)) == sorted(
        [("a", 1, 5, True, True, True), ("A", 1, 5, True, False, False), (None, 1, 5, True, False, False), ("", 1, 5, False, True, False)], key=str)
    assert rows(history.quarantine(texts)) == sorted([("files", "4", "a 1 5\r"), ("files", "5", ""), ("log", "t:0:3", None)], key=str)
