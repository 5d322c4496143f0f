"""Tables kept by streams: the same for any batching and after restarts, and no larger than their keys need."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.fixtures import READING_SCHEMA, reading_rows
from tidewater.operators import custom
from tidewater.streaming import boards, closing, merged
from tidewater.streaming.runner import finish

HOUR = 3600
RECORDS = "record_id string, topic string, kafka_partition int, kafka_offset long, record_key binary, value binary, txn_status string"


def land(spark, folder, parts, schema):
    """Files that a stream reads one after another."""
    for i, rows in enumerate(parts):
        path = f"{folder}/part{len(os.listdir(folder)) if os.path.isdir(folder) else 0}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))


def silent(readings, timeout=6 * HOUR, delay=3):
    """Alerts found by following the readings one by one."""
    last, done, out = {}, set(), []
    for seq, sensor, ts, _ in sorted(readings, key=lambda r: r[0]):
        last[sensor] = max(ts, last.get(sensor, ts))
        progress = max(last.values()) - delay
        for key, latest in last.items():
            if progress > latest + timeout and (key, latest) not in done:
                done.add((key, latest))
                out.append((key, latest, seq))
    return sorted(out, key=str)


def test_silence_alerts_for_any_batching(spark, tmp_path):
    draw, now, readings = random.Random(2), 0, []
    for seq in range(300):
        now += draw.choice([600, 3600, 7200])
        late = draw.choice([0, 0, 0, HOUR, 8 * HOUR, 50 * HOUR, -HOUR])  # also readings long after or before their time
        readings.append((seq, draw.choice(["a", "a", "a", "b", "b", "c", None, "d" if seq < 40 else "a"]), now - late, None))
    want = silent(readings)
    assert len(want) > 20
    for n, cuts in enumerate(([300], [100, 101, 200, 300], [150, 300])):
        source, out, parts = f"{tmp_path}/in{n}", f"{tmp_path}/out{n}", []
        for low, high in zip([0, *cuts], cuts):
            parts.append(reading_rows(readings[low:high] + readings[max(0, low - 5) : low]))  # some are delivered again
        land(spark, source, parts[:2], READING_SCHEMA)
        finish(boards.silence_stream(spark, f"{source}/*/*.parquet", out, max_files_per_trigger=1))
        if parts[2:]:  # goes on after a stop
            land(spark, source, parts[2:], READING_SCHEMA)
            finish(boards.silence_stream(spark, f"{source}/*/*.parquet", out, max_files_per_trigger=1))
        alerts = spark.read.parquet(f"{out}/alerts")
        assert sorted((tuple(r) for r in alerts.select("sensor_id", "last_ts", "alert_seq").collect()), key=str) == want
        assert all(r.alerted_at == r.seen for r in alerts.join(
            spark.createDataFrame(reading_rows(readings), READING_SCHEMA).select(F.col("seq").alias("alert_seq"), F.col("arrival_time").alias("seen")),
            "alert_seq").collect())


def test_silence_alerts_need_readings_in_order(spark, tmp_path):
    land(spark, f"{tmp_path}/in", [reading_rows([(5, "a", 1, 1)]), reading_rows([(4, "a", 1, 1)])], READING_SCHEMA)
    with pytest.raises(StreamingQueryException, match="seq order"):
        finish(boards.silence_stream(spark, f"{tmp_path}/in/*/*.parquet", f"{tmp_path}/out", max_files_per_trigger=1))


def test_deleted_keys_stay_deleted(spark, tmp_path):
    def record(offset, key, value, partition=0, status="committed", topic="t"):
        encoded = [None if x is None else x.encode() for x in (key, value)]
        return (f"{topic}:{partition}:{offset}", topic, partition, offset, *encoded, status)

    first = [record(5, "a", None), record(3, "b", "old"), record(4, "c", ""), record(1, None, "x"), record(9, "b", "no", status="aborted")]
    second = [record(2, "a", "late"), record(3, "b", "old"), record(7, "b", "new"), record(1, "a", "other", 1), record(8, "c", "y", topic="u")]
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    for part in (first, second):
        land(spark, source, [part], RECORDS)
        finish(boards.topic_table_stream(spark, f"{source}/*/*.parquet", out, "t"))
    rows = boards.topic_table(out).read(spark).select("kafka_partition", "record_key", "kafka_offset", "value").collect()
    assert sorted(map(tuple, rows), key=str) == [(0, "a", 5, None), (0, "b", 7, "new"), (0, "c", 4, ""), (1, "a", 1, "other")]


def test_status_board(spark, tmp_path):
    parts = [[(1, "a", 100, 5), (2, "b", 50, 9), (3, "a", 100, 7)], [(4, "a", 90, 99), (5, "x", 200, 1), (6, "b", 300, None)], [(1, "a", 100, 5)]]
    land(spark, f"{tmp_path}/in", [reading_rows(p) for p in parts], READING_SCHEMA)
    finish(boards.status_stream(spark, f"{tmp_path}/in/*/*.parquet", f"{tmp_path}/out", max_files_per_trigger=1))
    gauges = spark.createDataFrame([("a", "n", 7), ("b", "n", None), ("c", "s", 1)], "gauge_id string, basin string, alert_level int")
    board = boards.status_board(gauges, boards.status_table(f"{tmp_path}/out").read(spark))
    assert sorted(map(tuple, board.collect())) == [
        ("a", "n", 100, 7, True, 100), ("b", "n", 50, 9, None, 150), ("c", "s", None, None, None, None)]


def test_old_versions_are_merged_away(spark, tmp_path):
    def newest(rows):
        return rows.groupBy("key").agg(F.max("value").alias("value"))

    def batch(i):
        return spark.createDataFrame([("a", i), ("a", 0), (f"k{i % 2}", i)], "key string, value long")

    table = merged.MergedTable(f"{tmp_path}/t", newest, batches_per_snapshot=3)
    assert table.read(spark) is None
    for i in [0, 1, 2, 3, 3, 4, 5, 6, 6, 7]:  # two batches run again after a failure
        if i == 6:
            table = merged.MergedTable(f"{tmp_path}/t", newest, batches_per_snapshot=3)
        table.write(batch(i), i)
        assert {r.key: r.value for r in table.read(spark).collect()}["a"] == i
        assert i == 0 or {r.key: r.value for r in table.read(spark, before=i).collect()}["a"] == i - 1
    assert {r.key: r.value for r in table.read(spark).collect()} == {"a": 7, "k0": 6, "k1": 7}
    assert not os.path.exists(f"{tmp_path}/t/batches/_batch_id=1")


def test_windows_close_once(spark, tmp_path):
    """Arrival times are event times here: windows of 5 s, over three batches with redeliveries."""
    parts = [[(1, "a", 1, 5), (2, "b", 2, 7), (3, "a", 4, 1)], [(3, "a", 4, 1), (4, "a", 4, 2), (5, "a", 6, 3)], [(5, "a", 6, 3), (4, "a", 4, 2), (6, "b", 11, 9)]]
    land(spark, f"{tmp_path}/in", [reading_rows(p) for p in parts], READING_SCHEMA)
    finish(closing.window_stream(spark, f"{tmp_path}/in/*/*.parquet", f"{tmp_path}/out", max_files_per_trigger=1))

    def rows(df):
        return sorted((r.sensor_id, int(r.window_start.timestamp()), r.ts, r.total_vc) for r in df.collect())

    closed = spark.read.parquet(f"{tmp_path}/out/closed")
    assert rows(closed) == [("a", 0, 4, 8), ("a", 5, 6, 3), ("b", 0, 2, 7)]
    assert {r.ts: r._batch_id for r in closed.collect()} == {4: 1, 2: 1, 6: 2}
    assert rows(closing.all_windows(spark, f"{tmp_path}/out")) == [*rows(closed), ("b", 10, 11, 9)]


def test_accumulators_are_merged(spark):
    rows = spark.createDataFrame(reading_rows([(i, "a", i % 5, 1) for i in range(40)]), READING_SCHEMA).repartition(4)
    count = custom.aggregate_windows(
        rows, F.col("arrival_time"), "5 seconds", "vc", F.struct(F.lit(0).alias("n"), F.lit(0).alias("merged")),
        lambda acc, v: F.struct((acc["n"] + v).alias("n"), acc["merged"].alias("merged")),
        lambda a, b: F.struct((a["n"] + b["n"]).alias("n"), (a["merged"] + b["merged"] + 1).alias("merged")), lambda acc: acc)
    assert [tuple(r.result) for r in count.collect()] == [(40, 3)]


def test_silence_alerts_do_not_remember_every_reading_in_state(spark, tmp_path):
    land(spark, f"{tmp_path}/in", [reading_rows([(1, "a", 1, 5), (1, "a", 1, 5), (2, "b", 9 * HOUR, 5)])], READING_SCHEMA)
    finish(boards.silence_stream(spark, f"{tmp_path}/in/*/*.parquet", f"{tmp_path}/out"))
    assert [r.alert_seq for r in spark.read.parquet(f"{tmp_path}/out/alerts").collect()] == [2]
    assert not os.path.exists(f"{tmp_path}/out/_checkpoint/state")
