"""Validated levels, prices at a moment, repaired lines and forecasts against hand-worked rows."""

import datetime as dt
import math
import random

from tests.fixtures import UTC
from tidewater.functions.parsing import repair_sensor_line
from tidewater.operators import forecast, market, validation

DAY = 86400


def at(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def test_levels_are_judged_by_their_neighbours_in_time(spark):
    gauges = spark.createDataFrame([("a",), ("b",)], "gauge_id string")
    readings = [
        (1, "a", 10, 5, "valid"), (2, "a", 20, 30, "spike"), (3, "a", 30, 6, "valid"), (9, "a", 25, None, "no_level"),
        (8, "a", 26, 2147483647, "fault"), (4, "a", 40, -20, "spike"), (5, "a", 50, 0, "valid"), (6, "a", 60, 99, "valid"),
        (7, "A", 20, 5, "unknown_sensor"), (10, None, 1, None, "unknown_sensor"), (11, "b", 1, 500, "valid")]
    df = spark.createDataFrame([r[:4] for r in readings + readings[:3]], "seq long, sensor_id string, ts long, vc int")
    for rows_per_chunk in (2, 1000):  # a long history is spread over several tasks
        got = validation.judged(df, gauges, rows_per_chunk=rows_per_chunk).collect()
        assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(readings, key=lambda r: r[0])
    assert validation.judged(df.limit(0), gauges).count() == 0


def test_prices_at_the_moment_of_a_request(spark):
    chance = random.Random(1)
    offers = [(i, chance.choice(["p", "p", "q"]), chance.choice(["s", "t", "u", None]), chance.choice([None, 1, 2, 2, 3, 0]),
               at(chance.randrange(30))) for i in range(60)]
    asked = [(i, chance.choice(["p", "q", "none", None]), at(chance.randrange(-1, 32))) for i in range(40)]
    want = {}
    for request, product, moment in asked:
        current = {}
        for offer, name, seller, price, listed in sorted(offers, key=lambda o: (o[4], o[0])):
            if name == product and price is not None and listed <= moment:
                current[seller] = (price, offer, seller)
        price, offer, seller = min(current.values(), key=lambda c: c[:2]) if current else (None, None, None)
        want[request] = (len(current), offer, seller, price)
    offers = spark.createDataFrame(offers, "offer_id long, product string, seller string, price int, listed_at timestamp")
    asked = spark.createDataFrame(asked, "request_id long, product string, requested_at timestamp")
    for rows_per_chunk in (7, 1000):
        got = market.best_prices(asked, offers, rows_per_chunk).collect()
        assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)
    assert {tuple(r[1:]) for r in market.best_prices(asked, offers.limit(0)).collect()} == {(0, None, None, None)}


def test_lines_with_other_separators_are_repaired(spark):
    lines = {" a, 1\t2.0\r": ("a", 1, 2), "Ä,+1,-2.00": ("Ä", 1, -2), "a 1 2.5": None, "a 1": None, "a 1 2 3": None, "": None, " ,": None,
             "a 1 2147483648": None, "a 1. 2": None, "a 1 2\n": None, None: None}
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    for value, repaired in df.select("value", repair_sensor_line("value")).collect():
        assert (tuple(repaired)[1:] if repaired.valid else None) == lines[value], value


def test_forecast_follows_the_tide(spark):
    def tide(ts):
        return 100 + 10 * math.sin(2 * math.pi * ts / forecast.TIDE)

    readings = [("a", ts, round(tide(ts)), at(ts)) for ts in range(0, 9 * DAY, 1800)]
    readings += [("a", 5, 2147483647, at(6)), ("a", 7, None, at(8)), (None, 5, -7, at(5)), ("late", 5, 1, at(8 * DAY))]
    df = spark.createDataFrame(readings, "sensor_id string, ts long, vc int, arrival_time timestamp")
    got = forecast.next_day(df).select("sensor_id", forecast.F.unix_seconds("hour_start"), "forecast").collect()
    assert sorted((str(r[0]), r[1]) for r in got) == sorted((k, 8 * DAY + h * 3600) for k in ("a", "None") for h in range(24))
    assert all(r[2] == -7 if r[0] is None else abs(r[2] - tide(r[1] + 1800)) < 1 for r in got)
    assert forecast.next_day(df.limit(0)).count() == 0
    assert forecast.next_day(df, dt.date(1970, 1, 1)).count() == 0
