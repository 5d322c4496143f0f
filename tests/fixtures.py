"""Small hand-made inputs with their expected results, plus odd rows."""

import datetime as dt

UTC = dt.timezone.utc
READING_SCHEMA = "seq BIGINT, sensor_id STRING, ts BIGINT, vc INT, arrival_time TIMESTAMP, source STRING"

# Eight readings of two sensors; arrival time equals event time. Expected
# per-reading state is worked out by hand below.
KEYED = [(1, "s1", 1, 5), (2, "s2", 2, 20), (3, "s1", 3, 15), (4, "s1", 4, 26),
         (5, "s2", 5, 20), (6, "s1", 9, 26), (7, "s1", 15, 3), (8, "s1", 16, 30)]

EXPECTED_JUMP_SEQS = [2, 4, 7, 8]
EXPECTED_TOP3 = {1: [5], 2: [20], 3: [15, 5], 4: [26, 15, 5], 5: [20, 20], 6: [26, 26, 15],
                 7: [26, 26, 15], 8: [30, 26, 26]}
EXPECTED_VALUE_COUNT = {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 1, 8: 1}
EXPECTED_SUM = {1: 5, 2: 20, 3: 20, 4: 46, 5: 40, 6: 72, 7: 75, 8: 105}
EXPECTED_MEAN = {1: 5.0, 2: 20.0, 3: 10.0, 4: 46 / 3, 5: 20.0, 6: 18.0, 7: 15.0, 8: 17.5}
EXPECTED_TTL = {1: None, 2: None, 3: 5, 4: 15, 5: 20, 6: None, 7: None, 8: 3}


def reading_rows(rows, source="feed-0"):
    return [(seq, sid, ts, vc, dt.datetime.fromtimestamp(ts, UTC), source) for seq, sid, ts, vc in rows]


def keyed_df(spark, extra=()):
    """The keyed fixture, with a redelivered row added (made-up odd rows may be appended)."""
    rows = reading_rows(KEYED) + reading_rows([(4, "s1", 4, 26)]) + list(extra)
    return spark.createDataFrame(rows, READING_SCHEMA)
